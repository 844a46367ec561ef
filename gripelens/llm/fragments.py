"""Tokenise a batch of texts by encoding only its distinct fragments.

Byte-level BPE first splits a text into words, and no token crosses a word boundary. Most of those
boundaries can be detected from two or three bytes. Splitting there gives fragments that can be
encoded independently, and each fragment occurs about eight times in a block of prose.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gripelens.llm.arrays import (
    binary_array,
    balanced_slices,
    flatten_bytes,
    flatten_lists,
    list_array,
)

# The pre-tokenisation pattern of the GPT-2 family of tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 18 * 2**20
PORTION_BYTES = 2**19

Encoder = Callable[[pa.Array], pa.ListArray]

# The leading UTF-8 bytes of the whitespace characters.
_MAY_BE_SPACE = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_IS_NON_SPACE = ~np.isin(np.arange(256), list(_MAY_BE_SPACE))


def split_into_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``block_bytes`` to bound task memory usage."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def encode_by_fragments(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Compute the result of ``encode(texts)`` with a single call on the distinct fragments."""
    return encode_distinct(*_split_fragments(texts), encode)


def encode_in_portions(
    batches: Sequence[pa.Array], encode: Encoder
) -> Iterator[pa.ListArray]:
    """Encode each batch like ``encode_by_fragments``, deduplicating fragments across batches.

    Only the distinct fragments and the token ids of a single batch are held in memory at a time.
    """
    fragments, offsets_by_batch = zip(*map(_split_fragments, batches))
    dict_encoded = pa.chunked_array(fragments).dictionary_encode()
    del fragments
    if not len(dict_encoded):
        yield from (
            list_array(np.empty(0, np.int32), offsets) for offsets in offsets_by_batch
        )
        return
    distinct = dict_encoded.chunks[-1].dictionary
    start = 0
    token_lookup = pa.concat_arrays(
        [
            encode(distinct[block])
            for block in split_into_blocks(distinct, PORTION_BYTES)
        ]
    )
    indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
    for offsets in offsets_by_batch:
        token_ids, token_offsets = flatten_lists(
            token_lookup.take(indices.slice(start, offsets[-1]))
        )
        start += offsets[-1]
        yield list_array(token_ids, token_offsets[offsets])


def encode_distinct(
    fragments: pa.Array, offsets: np.ndarray, encode: Encoder
) -> pa.ListArray:
    """Encode each distinct fragment once, and concatenate token ids for each ``offsets`` range."""
    if not len(fragments):
        return list_array(np.empty(0, np.int32), offsets)
    dict_encoded = fragments.dictionary_encode()
    token_ids, token_offsets = flatten_lists(
        encode(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    return list_array(token_ids, token_offsets[offsets])


def spaced_word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag the spaces that start a word regardless of the preceding text.

    The mask has one entry per byte, plus one for the end position.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_NON_SPACE[data[spaces + 1]]
    return is_start


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all ``texts``, and each text's offset into the fragment array."""
    data, offsets = flatten_bytes(texts)
    is_start = spaced_word_start_mask(data)
    is_letter = (data | 0x20) - ord("a") < 26
    is_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
