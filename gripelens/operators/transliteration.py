"""Character-by-character transliteration of any script to ASCII.

Spark collects the distinct characters, a set bounded by the size of Unicode. The ICU library that
ships with Spark transliterates each one once, and built-in functions apply the lookup table.
"""

import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions.literals import typed_literal
from gripelens.sources.frames import collect_small

# Symbols that ICU leaves unchanged: currency signs (mapped to ISO 4217 codes) and the degree sign.
SYMBOL_REPLACEMENTS = {
    "€": "EUR",
    "£": "GBP",
    "¥": "JPY",
    "₡": "CRC",
    "₩": "KRW",
    "₱": "PHP",
    "₲": "PYG",
    "₹": "INR",
    "₽": "RUB",
    "°": "deg",
}

_ICU_RULES = "NFKC; Any-Latin; Latin-ASCII"
_SMALL_KANA_MARK = "~"
_FIRST_PLACEHOLDER_CODE_POINT = 0xE000
_SEGMENT_PATTERN = r"[\x00-\x7F]+|[^\x00-\x7F]"


def transliterate(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: ``input_col`` in ASCII. Unmapped symbols such as emoji become spaces."""
    non_ascii = F.array_distinct(
        F.regexp_extract_all(input_col, F.lit(r"[^\x00-\x7F]"), 0)
    )
    characters_df = df.select(F.explode(non_ascii)).distinct()
    characters = [
        row[0] for row in collect_small(characters_df, "characters", sys.maxunicode)
    ]
    replacements = _transliterate_characters(df.sparkSession, sorted(characters))
    # ``translate`` only maps single characters, so use placeholders that index the replacements.
    placeholders = "".join(
        chr(_FIRST_PLACEHOLDER_CODE_POINT + i) for i in range(len(replacements))
    )
    encoded = F.translate(input_col, "".join(replacements), placeholders)
    lookup = typed_literal(list(replacements.values()), "array<string>")
    ascii_segments = F.transform(
        F.regexp_extract_all(encoded, F.lit(_SEGMENT_PATTERN), 0),
        lambda segment: F.coalesce(
            F.get(lookup, F.ascii(segment) - _FIRST_PLACEHOLDER_CODE_POINT), segment
        ),
    )
    return df.withColumn(output_col, F.array_join(ascii_segments, ""))


def _transliterate_characters(
    spark: SparkSession, characters: Sequence[str]
) -> dict[str, str]:
    """Transliterate each character separately, since ICU rules are context-sensitive."""
    icu = getattr(spark._jvm, "com.ibm.icu.text.Transliterator").getInstance(_ICU_RULES)

    def to_ascii(character: str) -> str:
        ascii_text = icu.transliterate(character).encode("ascii", "ignore").decode()
        if character.isalpha():
            ascii_text = ascii_text.replace(_SMALL_KANA_MARK, "")
        return (
            SYMBOL_REPLACEMENTS.get(character)
            or ascii_text
            or _fallback_transliteration(character)
        )

    return {character: to_ascii(character) for character in characters}


def _fallback_transliteration(character: str) -> str:
    """Return the Unicode name for a currency sign and a space for other symbols.

    Letters, marks and format characters are dropped so that they do not split a word.
    """
    category = unicodedata.category(character)
    if category == "Sc":
        return unicodedata.name(character).removesuffix(" SIGN").lower()
    return "" if category[0] in "LM" or category == "Cf" else " "
