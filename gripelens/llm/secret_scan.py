"""Detect and redact secrets using regex rules and a token randomness score.

All logic is built from native column expressions, so a scan is a single pass with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gripelens.llm.randomness import TOKEN_CHARACTER, RandomnessModel
from gripelens.llm.spans import find_match_spans, mask_spans

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# Patterns for credential assignments, cloud access key ids and long hex strings.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "[0-9a-f]{32,}"


def find_secrets(
    text: Column | str,
    model: RandomnessModel,
    min_chars: int = 16,
    min_score: float = 12.0,
) -> Column:
    """Return all secrets in ``text`` as an array of (kind, start, end, secret_start) structs.

    Each kind is matched independently, left to right and without overlaps, so spans of different
    kinds may overlap. Assignments whose value is too short are filtered out after matching.
    The ``random`` kind covers tokens of at least ``min_chars`` characters with a ``model`` score
    of at least ``min_score``.

    Spans are sorted by start, then in ``KINDS`` order. Offsets are zero-based code point positions
    with an exclusive end. An assignment's span includes its name, and secret_start marks the start
    of its value. Null or empty text returns an empty array.
    """
    text = F.coalesce(text, F.lit(""))

    def value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2))

    def find_spans(
        kind: str,
        pattern: str,
        predicate: Callable[[Column], Column] = F.isnotnull,
        secret_length: Callable[[Column], Column] = F.length,
    ) -> Column:
        return F.transform(
            find_match_spans(text, pattern, predicate),
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("turn"),
                F.struct(
                    F.lit(kind).alias("kind"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                    (span["end"] - secret_length(span["match"])).alias("secret_start"),
                ).alias("secret"),
            ),
        )

    token_pattern = f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{min_chars},}}"
    spans = F.concat(
        find_spans(
            "assign",
            ASSIGNMENT,
            lambda m: value_length(m) >= MIN_ASSIGNED_CHARS,
            value_length,
        ),
        find_spans("access", ACCESS_KEY),
        find_spans("hex", HEX_STRING),
        find_spans(
            "random", token_pattern, lambda match: model.score(match) >= min_score
        ),
    )
    return F.sort_array(spans)["secret"]


def redact(text: Column | str, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each merged span of ``secrets`` in ``text`` with ``mask``, keeping assignment names.

    Null text and text without secrets are returned unchanged.
    """
    secret_spans = F.transform(
        secrets,
        lambda span: F.struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return mask_spans(
        F.col(text) if isinstance(text, str) else text, secret_spans, mask
    )
