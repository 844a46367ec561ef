"""Token and term extraction for normalised text. A term is an n-gram of one to three tokens."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKEN_LENGTH = 2
MAX_TERM_WORDS = 3


def tokens(normalised_text: Column | str) -> Column:
    """Split the text into tokens, preserving order and dropping single characters."""
    return F.regexp_extract_all(
        normalised_text, F.lit(f"[a-z_]{{{MIN_TOKEN_LENGTH},}}"), 0
    )


def extract_terms(normalised_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel (row index, term) arrays for every term occurrence in an Arrow batch.

    Lets a task aggregate each comment's terms locally without exploding them into rows.
    """
    word_lists = pc.ascii_split_whitespace(normalised_texts.cast(pa.string()))
    words = word_lists.flatten()
    is_token = pc.greater_equal(pc.binary_length(words), MIN_TOKEN_LENGTH)
    words = words.filter(is_token)
    row_indices = word_lists.value_parent_indices().filter(is_token).to_numpy()
    row_index_arrays = [row_indices]
    term_arrays = [words]
    for last_offset in range(1, MAX_TERM_WORDS):
        starts = np.flatnonzero(row_indices[last_offset:] == row_indices[:-last_offset])
        ngram_words = [words.take(starts + offset) for offset in range(last_offset + 1)]
        row_index_arrays.append(row_indices[starts])
        term_arrays.append(pc.binary_join_element_wise(*ngram_words, " "))
    return np.concatenate(row_index_arrays), pa.concat_arrays(term_arrays)


def count_document_frequencies(
    normalised_texts: pa.Array,
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms in a batch and their document frequencies."""
    row_indices, terms = extract_terms(normalised_texts)
    terms = terms.dictionary_encode()
    flat_indices = np.sort(
        terms.indices.to_numpy().astype(np.int64) * len(normalised_texts) + row_indices
    )
    unique_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return terms.dictionary, np.bincount(unique_indices // len(normalised_texts))


def compute_tfidf_vectors(
    normalised_texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in sorted COO format: (row index, term index, value)."""
    row_indices, terms = extract_terms(normalised_texts)
    term_indices = _lookup_term_indices(terms, vocabulary)
    flat_indices, counts = np.unique(
        (row_indices * len(idf) + term_indices)[term_indices >= 0], return_counts=True
    )
    rows, cols = np.divmod(flat_indices, max(len(idf), 1))
    tfidf = counts * idf[cols]
    return rows, cols, tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1. The hash table is built from the smaller side."""
    if len(vocabulary) <= len(terms):
        return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    encoded = terms.dictionary_encode()
    vocab_to_batch = pc.index_in(vocabulary, encoded.dictionary)
    batch_to_vocab = np.full(len(encoded.dictionary), -1)
    batch_to_vocab[vocab_to_batch.drop_null().to_numpy()] = pc.indices_nonzero(
        vocab_to_batch.is_valid()
    ).to_numpy()
    return batch_to_vocab[encoded.indices.to_numpy()]
