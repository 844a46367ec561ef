"""TF-IDF of word 1- to 3-grams, as joins and aggregations over a vocabulary of any size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gripelens.functions.terms import extract_terms, compute_tfidf_vectors, tokens
from gripelens.operators.relational import with_columns_no_pushdown, number_rows
from gripelens.session import get_shuffle_partitions
from gripelens.sources.scratch import pin, pin_with_metrics

# Building a broadcast makes several copies of the data, and each Python worker keeps its own copy.
MAX_BROADCAST_BYTES = 20 * 2**20
TERM_BYTES = "octet_length(term) + 28"
TEXTS_PER_BUNDLE = 2**15

# A common term appears in at least one text per bundle on average. Regardless of corpus size, the
# number of common terms is bounded by the total number of terms in an average bundle.
_IS_COMMON = f"idf <= ln({TEXTS_PER_BUNDLE}) + 1"


def explode_terms(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per term occurrence in normal_text, with ``keep``, term and n_words."""
    # With a plain posexplode, Spark would infer a filter that computes the n-grams a second time.
    return (
        _with_ngrams(rows, tokens("normal_text"), keep)
        .selectExpr(*keep, "posexplode_outer(ngrams) AS (extra_words, terms)")
        .selectExpr(*keep, "explode(terms) AS term", "extra_words + 1 AS n_words")
    )


def count_terms(rows: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Count term frequencies per ``key``, returning ``key``, ``keep``, term, n_words and tf.

    Shuffles the texts rather than their far more numerous terms. Terms are sorted and counted
    within each row, so a task only holds the terms of one key at a time.
    """
    group_cols = [key, *keep]
    by_key = rows.repartition(get_shuffle_partitions(rows.sparkSession), key).groupBy(
        *group_cols
    )
    texts = by_key.agg(F.collect_list("normal_text").alias("texts"))
    # Append a null to each text so that n-grams spanning two texts become null.
    words = F.flatten(
        F.transform("texts", lambda text: F.concat(tokens(text), F.lit([None])))
    )
    sorted_terms = F.expr("sort_array(array_compact(flatten(ngrams)))")
    terms = with_columns_no_pushdown(
        _with_ngrams(texts, words, group_cols), terms=sorted_terms
    )
    run_boundaries = (
        "filter(sequence(0, size(terms)), n -> NOT get(terms, n - 1) <=> get(terms, n))"
    )
    term_counts = """transform(
        slice(cuts, 2, size(cuts)),
        (cut, n) -> struct(terms[cut - 1] AS term, bigint(cut - cuts[n]) AS tf))"""
    return (
        with_columns_no_pushdown(terms, cuts=F.expr(run_boundaries))
        .selectExpr(*group_cols, f"inline({term_counts})")
        .selectExpr(
            *group_cols,
            "term",
            "length(term) - length(replace(term, ' ')) + 1 AS n_words",
            "tf",
        )
    )


def fit_idf(rows: DataFrame, n_rows: int, **sum_cols: Column) -> DataFrame:
    """Compute each term's document frequency (df) and smoothed idf over ``n_rows`` texts.

    Each of ``sum_cols`` is a numeric column that is summed over the texts containing the term.
    """
    return (
        _with_ngrams(rows.withColumns(sum_cols), tokens("normal_text"), list(sum_cols))
        .selectExpr("explode(array_distinct(flatten(ngrams))) AS term", *sum_cols)
        .groupBy("term")
        .agg(F.count("*").alias("df"), *(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("idf", F.expr(f"ln({1 + n_rows:d}D / (1 + df)) + 1"))
    )


def select_top_terms(
    terms: DataFrame, min_df: int = 1, max_terms: int | None = None
) -> DataFrame:
    """Return the top ``max_terms`` terms by document frequency, dropping any below ``min_df``."""
    terms = terms.filter(f"df >= {min_df:d}")
    return (
        terms
        if max_terms is None
        else terms.orderBy(F.desc("df"), "term").limit(max_terms)
    )


def index_terms(terms: DataFrame) -> DataFrame:
    """Add a zero-based term_index, assigned in code point order."""
    return number_rows(terms, ["term"], name="term_index").rows


def apply_with_term_lookup(
    rows: DataFrame,
    terms: DataFrame,
    output_ddl: str,
    compute: Callable[[pa.RecordBatch, pa.Table], pa.Array],
    extra_keys: Sequence[str] = (),
    at_hand: Broadcast | None = None,
) -> DataFrame:
    """Add the column defined by ``output_ddl``, using a ``terms`` table too large to broadcast.

    ``compute`` receives a bundle of up to ``TEXTS_PER_BUNDLE`` rows and the ``terms`` matching
    their normal_text and ``extra_keys``. Terms are deduplicated per bundle to avoid join skew.
    Terms in the broadcast table ``at_hand`` skip the join, since ``compute`` already has them.
    """
    (field,) = StructType.fromDDL(output_ddl)
    columns = rows.columns
    join_keys = [*extra_keys, "term"]

    def get_distinct_terms(bundle: pa.Table) -> pa.Table:
        text_idx, term = extract_terms(bundle["normal_text"].combine_chunks())
        bundle_terms = (
            bundle.select(["bundle_no", *extra_keys])
            .take(text_idx)
            .append_column("term", term)
        )
        bundle_terms = bundle_terms.group_by(
            bundle_terms.column_names, use_threads=False
        ).aggregate([])
        if at_hand is not None:
            bundle_terms = bundle_terms.filter(
                pc.invert(pc.is_in(bundle_terms["term"], at_hand.value["term"]))
            )
        # Adjacent sorted terms share prefixes, which improves shuffle compression.
        return bundle_terms.sort_by("term")

    def extract_lookup_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A bundle's rows are contiguous within one partition, so grouping them needs no shuffle.
        chunks = (
            batch.filter(pc.equal(batch["bundle_no"], bundle_id))
            for batch in batches
            for bundle_id in batch["bundle_no"].unique()
        )
        for _, bundle in groupby(chunks, lambda chunk: chunk["bundle_no"][0]):
            yield from get_distinct_terms(pa.Table.from_batches(bundle)).to_batches()

    def append_output_column(bundle: pa.Table, matched_terms: pa.Table) -> pa.Table:
        (batch,) = bundle.select(columns).combine_chunks().to_batches()
        return pa.table(batch).append_column(field.name, compute(batch, matched_terms))

    bundle_no = F.expr(f"monotonically_increasing_id() div {TEXTS_PER_BUNDLE}")
    bundled = pin(rows.withColumn("bundle_no", bundle_no))
    texts = bundled.select("bundle_no", *extra_keys, "normal_text")
    lookup_schema = texts.withColumnRenamed("normal_text", "term").schema
    lookup_keys = texts.mapInArrow(extract_lookup_keys, lookup_schema)
    # Force a sort-merge join: terms compress so well that Spark would underestimate one side and
    # build a broadcast of it on the driver.
    terms_by_bundle = lookup_keys.join(terms.hint("merge"), join_keys).groupBy(
        "bundle_no"
    )
    schema = StructType([*rows.schema, field])
    return (
        bundled.groupBy("bundle_no")
        .cogroup(terms_by_bundle)
        .applyInArrow(append_output_column, schema)
    )


class Vocabulary:
    """Terms with their idf and term_index, used to convert texts to TF-IDF vectors.

    If the measured size fits the limit, the terms are broadcast and no text is shuffled or
    exploded. Otherwise they remain a DataFrame: only the common terms are broadcast, subject to
    the same limit, and each bundle of texts is joined with the remaining terms it contains.
    """

    def __init__(
        self, terms: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        terms, metrics = pin_with_metrics(
            terms.withColumn("term_index", F.monotonically_increasing_id()),
            n_terms="count(*)",
            n_bytes=f"nvl(sum({TERM_BYTES}), 0)",
            common_bytes=f"nvl(sum(IF({_IS_COMMON}, {TERM_BYTES}, 0)), 0)",
        )
        self.size = metrics["n_terms"]
        self._shared = None
        self._shares_common = 0 < metrics["common_bytes"] <= max_broadcast_bytes
        self._numbering = Lock()
        if metrics["n_bytes"] > max_broadcast_bytes:
            self._terms = terms.drop("term_index")
            return
        broadcast = terms.sparkSession.sparkContext.broadcast
        table = terms.select("term", "idf", "term_index").toArrow().sort_by("term")
        self._shared = broadcast(
            (table["term"].combine_chunks().cast(pa.string()), table["idf"].to_numpy())
        )
        index_lookup = broadcast(
            np.unique(table["term_index"].to_numpy(), return_index=True)
        )

        @F.arrow_udf("bigint")
        def to_term_index(row_ids: pa.Array) -> pa.Array:
            sorted_ids, indices = index_lookup.value
            return pa.array(indices[np.searchsorted(sorted_ids, row_ids.to_numpy())])

        self._terms = terms.withColumn("term_index", to_term_index("term_index"))

    @property
    def terms(self) -> DataFrame:
        """The terms with term_index. A large vocabulary is sorted once, on first access."""
        with self._numbering:
            if "term_index" not in self._terms.columns:
                self._terms = index_terms(self._terms)
        return self._terms

    @property
    def unnumbered_terms(self) -> DataFrame:
        """The terms without term_index, which avoids a sort."""
        return self._terms.drop("term_index")

    def vectors(self, examples: DataFrame, feature: str = "term_index") -> DataFrame:
        """Add a vector column, mapping ``feature`` to TF-IDF value, to rows with normal_text.

        ``feature`` is term_index or term. An example with no vocabulary terms gets an empty map.
        Entries are summed in sorted order, so identical texts get bitwise-identical vectors.
        """
        broadcast_vocab = self._shared
        by_term = feature == "term"
        data_type = f"map<{'string' if by_term else 'bigint'}, double>"

        if broadcast_vocab is None:
            return self._joined_vectors(examples, feature, data_type)

        @F.arrow_udf(data_type)
        def vectorise(texts: pa.Array) -> pa.Array:
            terms, idf = broadcast_vocab.value
            return _to_tfidf_maps(texts, terms, idf, terms if by_term else None)

        return with_columns_no_pushdown(examples, vector=vectorise("normal_text"))

    def _joined_vectors(
        self, examples: DataFrame, feature: str, data_type: str
    ) -> DataFrame:
        if feature == "term":
            terms = self.unnumbered_terms.select("term", "idf")
        else:
            terms = self.terms.select("term", "idf", "term_index")
        common_terms = None
        if self._shares_common:
            common_terms = terms.sparkSession.sparkContext.broadcast(
                terms.filter(_IS_COMMON).toArrow()
            )
            terms = terms.filter(f"({_IS_COMMON}) IS NOT TRUE")

        def vectorise_bundle(bundle: pa.RecordBatch, vocab: pa.Table) -> pa.Array:
            if common_terms is not None:
                schema = common_terms.value.schema
                vocab = pa.concat_tables(
                    [vocab.select(schema.names).cast(schema), common_terms.value]
                )
            vocab = vocab.sort_by(feature)
            vocab_terms = vocab["term"].combine_chunks()
            keys = vocab[feature].combine_chunks()
            return _to_tfidf_maps(
                bundle["normal_text"], vocab_terms, vocab["idf"].to_numpy(), keys
            )

        return apply_with_term_lookup(
            examples,
            terms,
            f"vector {data_type}",
            vectorise_bundle,
            at_hand=common_terms,
        )


def _with_ngrams(rows: DataFrame, words: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and ngrams, which holds the unigram, bigram and trigram arrays of ``words``."""

    def extend_ngrams(terms: str, n_words: int) -> str:
        last_words = f"slice(words, {n_words}, size(words))"
        prefixes = f"slice({terms}, 1, greatest(size({terms}) - 1, 0))"
        return (
            f"zip_with({prefixes}, {last_words}, (start, word) -> start || ' ' || word)"
        )

    return (
        rows.select(*keep, words.alias("words"))
        .selectExpr("*", f"{extend_ngrams('words', 2)} AS pairs")
        .selectExpr(
            *keep, f"array(words, pairs, {extend_ngrams('pairs', 3)}) AS ngrams"
        )
    )


def _to_tfidf_maps(
    texts: pa.Array, terms: pa.Array, idf: np.ndarray, keys: pa.Array | None
) -> pa.Array:
    """Return a TF-IDF map per text, keyed by ``keys`` if given and by term index otherwise."""
    text_idx, term_idx, tfidf = compute_tfidf_vectors(texts, terms, idf)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets, term_idx if keys is None else keys.take(term_idx), tfidf
    )
