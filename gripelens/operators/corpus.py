"""Labelled corpora: label encoding, dataset preparation and train/test splitting."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gripelens.functions.literals import lookup
from gripelens.functions.text import StopWords, clean
from gripelens.operators.relational import with_columns_no_pushdown, share_of_total
from gripelens.operators.responses import with_normal_text
from gripelens.routes import Route
from gripelens.sources.frames import MAX_SMALL_ROWS, collect_small

SEED = 123
TEST_FRACTION = Fraction(3, 10)

_DIGEST_DIGITS = 32
_PREFIX_STEP_DIGITS = 2
_DIGEST_UPPER_BOUND = "g"

_BucketCounts = dict[str, dict[str, int]]


def is_incomplete(route: Route) -> Column:
    """Return whether a corpus row has a null comment or label."""
    return F.expr(f"comments IS NULL OR {route.label_column} IS NULL")


def select_labelled_examples(corpus_df: DataFrame, route: Route) -> DataFrame:
    """Select (example_id, comments, label), dropping incomplete rows and excluded labels."""
    examples_df = corpus_df.filter(~is_incomplete(route)).selectExpr(
        "example_id", "comments", f"{route.label_column} AS label"
    )
    return examples_df.filter(~F.col("label").isin(*route.excluded_labels))


def normalise_examples(df: DataFrame, route: Route, stop_words: StopWords) -> DataFrame:
    """Add normal_text and drop examples that are empty after normalisation."""
    return with_normal_text(df, stop_words, route=route.name).filter(
        "normal_text != ''"
    )


def filter_nonempty_examples(
    df: DataFrame, route: Route, stop_words: StopWords
) -> DataFrame:
    """Return the same rows as ``normalise_examples`` without adding normal_text.

    Stems are never empty, so cleaning alone is enough to identify these rows.
    """
    cleaned_df = with_columns_no_pushdown(
        df, clean_text=clean(F.col("comments"), route.name, stop_words)
    )
    return cleaned_df.filter("clean_text != ''").drop("clean_text")


def build_label_table(df: DataFrame) -> DataFrame:
    """Return the class code y (in code point order), row count and share per route and label."""
    class_code = F.row_number().over(Window.partitionBy("route").orderBy("label")) - 1
    counts_df = df.groupBy("route", "label").agg(F.count("*").alias("n_rows"))
    return counts_df.select(
        "route",
        "label",
        class_code.alias("y"),
        "n_rows",
        share_of_total("n_rows", "route").alias("share"),
    )


def with_class_codes(df: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Add y, the label's zero-based index in ``labels`` sorted by code point."""
    codes = {label: y for y, label in enumerate(sorted(labels))}
    return df.withColumn("y", lookup(codes, "label", "int"))


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each label, sorted by label."""
    return dict(sorted(collect_small(df.groupBy("label").count(), "labels")))


class TrainTestSplit(NamedTuple):
    """A dataset with a split column, plus the class sizes of its training and test sets.

    A label without training rows is absent from ``train_sizes``; ``test_sizes`` has every label.
    """

    rows: DataFrame
    train_sizes: dict[str, int]
    test_sizes: dict[str, int]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter("split = 'test'")


def allocate_test_counts(
    sizes: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Allocate test rows to labels proportionally, using the largest remainder method."""
    total = sum(sizes.values())
    n_test = math.ceil(test_fraction * total)
    test_counts = {label: n_test * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def sampling_hash(seed: int = SEED) -> Column:
    """Return a seeded hash of example_id, giving a sampling order independent of input order."""
    return F.expr(f"md5(concat(example_id, ':{seed:d}'))")


def split_dataset(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Hold out exactly ``test_fraction`` of the rows, stratified by label.

    The rows are not sorted or shuffled: a row is held out if its hash is below its label's
    threshold. Finding the thresholds scans ``df`` a few times, so it should be stored or pinned.
    """
    row_hash = sampling_hash(seed)
    buckets = _count_by_hash_prefix(df, row_hash, _PREFIX_STEP_DIGITS)
    sizes = {
        label: sum(prefix_counts.values()) for label, prefix_counts in buckets.items()
    }
    test_sizes = allocate_test_counts(sizes, test_fraction)
    thresholds = _find_hash_thresholds(df, row_hash, buckets, test_sizes)
    split_col = F.when(
        row_hash < lookup(thresholds, "label", "string"), "test"
    ).otherwise("train")
    train_sizes = {
        label: n - test_sizes[label]
        for label, n in sizes.items()
        if n > test_sizes[label]
    }
    return TrainTestSplit(df.withColumn("split", split_col), train_sizes, test_sizes)


def _find_hash_thresholds(
    df: DataFrame,
    row_hash: Column,
    buckets: _BucketCounts,
    target_counts: Mapping[str, int],
) -> dict[str, str]:
    """Find a threshold per label with exactly ``target_counts`` hashes in ``buckets`` below it.

    If a threshold falls inside a bucket, that bucket is recounted with a longer prefix.
    """
    thresholds, remaining_counts = {}, {}
    for label, prefix_counts in buckets.items():
        thresholds[label], remaining = _DIGEST_UPPER_BOUND, target_counts[label]
        for prefix, size in prefix_counts.items():
            if size > remaining:
                thresholds[label] = prefix
                break
            remaining -= size
        if remaining:
            remaining_counts[label] = remaining
    if not remaining_counts:
        return thresholds

    boundary_prefixes = {label: thresholds[label] for label in remaining_counts}
    prefix_length = max(map(len, boundary_prefixes.values())) + _PREFIX_STEP_DIGITS
    if prefix_length > _DIGEST_DIGITS:
        raise ValueError("example_id must not repeat")
    if all(
        buckets[label][prefix] <= 16**_PREFIX_STEP_DIGITS
        for label, prefix in boundary_prefixes.items()
    ):
        prefix_length = _DIGEST_DIGITS
    boundary_df = df.filter(
        row_hash.startswith(lookup(boundary_prefixes, "label", "string"))
    )
    return thresholds | _find_hash_thresholds(
        df,
        row_hash,
        _count_by_hash_prefix(boundary_df, row_hash, prefix_length),
        remaining_counts,
    )


def _count_by_hash_prefix(
    df: DataFrame, row_hash: Column, prefix_length: int
) -> _BucketCounts:
    """Count rows per label and hash prefix of ``prefix_length`` digits, in sorted order."""
    counts_df = df.groupBy("label", F.left(row_hash, F.lit(prefix_length))).count()
    buckets = defaultdict(dict)
    for label, prefix, size in sorted(
        collect_small(counts_df, "buckets", 10 * MAX_SMALL_ROWS)
    ):
        buckets[label][prefix] = size
    return buckets
