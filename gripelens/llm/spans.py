"""Find and mask text spans with Spark built-in functions, row by row and without a shuffle.

Runtime is roughly linear in the text length, even for long texts with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping regex matches that satisfy ``predicate``.

    Each is a struct of start, exclusive end and match. Positions are 0-based code point offsets.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        accepted = F.filter(spans, lambda span: predicate(span["match"]))
        return F.when(
            F.exists(matches, lambda match: predicate(match)), accepted
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the (start, end) ``spans`` with ``mask``, merging overlapping or adjacent spans."""

    def build_masked_text(utf32: Column, starts: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), part), "UTF-32")

        def build_segment(start: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            is_new_interval = (index == 0) | (start > previous_end)
            return F.when(
                is_new_interval, F.concat(slice_text(previous_end, start), F.lit(mask))
            )

        head = F.array_join(F.transform(starts, build_segment), "")
        return F.concat(head, slice_text(F.element_at(max_ends, -1), F.length(text)))

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 needs a scan from the start each time.
        inputs = F.struct(
            F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"),
            sorted_spans["start"].alias("starts"),
            _prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
        )
        return let(
            inputs, lambda x: build_masked_text(x["wide"], x["starts"], x["reach"])
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(spans), mask_sorted_spans)
    ).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            ),
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1)
        return F.aggregate(levels, initial.cast("array<int>"), scan_level)

    return let(values, scan)
