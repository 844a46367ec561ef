"""Language identification using TF-IDF over hashed character n-grams.

Document frequencies are computed over all labelled texts. A sparse multinomial logistic regression
is trained on a bounded sample, with a tenth of that sample held out for probability calibration.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions.literals import lookup
from gripelens.llm.documents import utf8
from gripelens.llm.ftrl import Ftrl, fit_temperature, softmax
from gripelens.operators.relational import top_k_per_group
from gripelens.sources.frames import collect_small
from gripelens.sources.scratch import pin

UNDETERMINED = "und"

# These limits cap the size of the model (1 MiB per language), which is sent to every executor.
FEATURE_BITS = 18
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 10
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

_VECTOR_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` stores only non-zero rows; ``features`` has their indices."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        Ties go to the language that sorts first. Returns ``und`` with score 0 if the text is null or
        has no letters, or if the model was trained without any labelled rows.
        """

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros((len(self.idf), len(self.languages)), np.float32)
            weights[self.features] = self.weights / self.temperature

            def predict_text(raw: bytes) -> tuple[str, float]:
                if not (
                    self.languages
                    and any(map(str.isalpha, raw.decode(errors="replace")))
                ):
                    return UNDETERMINED, 0.0
                features, values = _tfidf(raw, self.idf)
                probabilities = softmax(
                    values.astype(np.float64) @ weights.take(features, axis=0)
                )
                return self.languages[probabilities.argmax()], probabilities.max()

            for texts in batches:
                yield pa.array(
                    (predict_text(text.as_py()) for text in texts), _PREDICTION_TYPE
                )

        return predict_batches(utf8(text))


def train_language_model(
    docs: DataFrame, max_examples: int = 16_000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    The regression uses a hash-based sample of at most ``max_examples`` full texts, deduplicated and
    stratified with an equal quota per language. Raises an error if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    doc_counts = dict(
        collect_small(labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES)
    )
    languages = sorted(doc_counts)
    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()))

    @F.arrow_udf("struct<features: array<int>, values: array<float>>")
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.array((_tfidf(text.as_py(), idf) for text in texts), _VECTOR_TYPE)

    quota = max(1, max_examples // max(1, len(doc_counts)))
    n_shards = (
        sum(min(n, quota) for n in doc_counts.values()) // optimiser.shard_examples + 1
    )
    shard_id = (F.col("draw") % n_shards).cast("int")
    sharded = _sample_per_language(labelled, doc_counts, quota).repartitionById(
        n_shards, shard_id
    )
    sample = sharded.select(
        lookup(
            {lang: code for code, lang in enumerate(languages)}, "lang", "int"
        ).alias("label"),
        (F.col("position") % _CALIBRATION_STRIDE == 0).alias("calibrates"),
        "draw",
        vectorise(utf8()).alias("vector"),
    )
    examples = pin(sample.select("*", "vector.*").drop("vector"))
    weights = optimiser.fit(
        examples.filter("NOT calibrates"), n_shards, (len(idf), len(languages))
    )
    temperature = fit_temperature(
        *_compute_logits(examples.filter("calibrates"), weights)
    )
    features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(languages, idf, features, weights[features], temperature)


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Hash character n-grams to feature indices, ignoring case, digits and ASCII punctuation."""
    normalised = text.translate(_NON_LETTERS_TO_SPACES).decode(errors="replace").lower()
    code_points = np.frombuffer(f" {normalised} ".encode("utf-32-le"), "<u4").clip(
        min=ord(" ")
    )
    is_non_space = code_points != ord(" ")
    code_points = code_points[np.append(True, is_non_space[1:] | is_non_space[:-1])]
    hashes = [code_points * _HASH_MULTIPLIER]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER)
    return (np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32)


def _tfidf(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and L2-normalised TF-IDF values of ``text``, with sublinear TF."""
    features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _inverse_document_frequencies(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**FEATURE_BITS, np.int64)
        for text in (text for batch in batches for text in batch["text"]):
            # NumPy increments a repeated index only once, so a feature counts once per document.
            doc_counts[_hash_ngrams(text.as_py()).astype(np.intp)] += 1
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "holders": doc_counts[features]})

    partials = labelled.select(utf8().alias("text")).mapInArrow(
        count_docs, "feature long, holders long"
    )
    features, doc_counts = (
        partials.groupBy("feature").agg(F.sum("holders")).toArrow().columns
    )
    frequencies = np.bincount(
        features.to_numpy(), doc_counts.to_numpy(), 2**FEATURE_BITS
    )
    return (np.log((1 + n_docs) / (1 + frequencies)) + 1).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, ranked in ``position``.

    Rows above the sampling threshold are filtered out at the scan to avoid shuffling the corpus.
    """
    fractions = {lang: quota / n for lang, n in doc_counts.items()}
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 1)
    )
    candidates = hashed.filter(
        F.col("draw") / 2.0**63 <= lookup(fractions, "lang", "double")
    )
    return top_k_per_group(candidates.distinct(), ["lang"], ["draw"], quota)


def _compute_logits(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute logits and collect them with their labels. ``examples`` must fit on the driver."""

    @F.arrow_udf("array<float>")
    def score_batch(features: pa.Array, values: pa.Array) -> pa.Array:
        pairs = zip(features, values)
        rows = (v.values.to_numpy() @ weights[f.values.to_numpy()] for f, v in pairs)
        return pa.array(rows, pa.list_(pa.float32()))

    rows = examples.select(
        score_batch("features", "values").alias("logits"), "label"
    ).collect()
    logits = np.array([row.logits for row in rows]).reshape(len(rows), weights.shape[1])
    return logits, np.array([row.label for row in rows], int)
