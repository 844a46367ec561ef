"""Snowball stemming for Spanish and Portuguese.

Spark has no built-in stemmer, so this is an Arrow UDF. It stems each distinct word once per batch
and uses Arrow to split and join the text, so no explode or shuffle is needed.

A suffix is removed only if the remaining stem is long enough. Reversing the word puts the suffix
first and turns that condition into a lookahead, so each language compiles to a single regex.
The input is folded text (see ``functions.text``), so the suffix lists are unaccented, and any
non-vowel character is treated as a consonant.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gripelens.functions.patterns import any_word, optional, any_of

# The three Snowball regions, expressed as lookaheads on the remaining stem. R1 requires a vowel
# followed by a consonant, and R2 requires two such pairs. RV requires at least three letters,
# including a consonant and a vowel that is not the first letter.
_PAIR = "[aeiou]*+[^aeiou]++[aeiou]"
_R1 = f"(?={_PAIR})"
_R2 = f"(?={_PAIR}{_PAIR})"
_RV = r"(?!(?:.{0,2}|[^aeiou]*+[aeiou]?|[aeiou]++)\Z)"


def _suffix_pattern(suffixes: str, region: str = "") -> str:
    """Build a regex for the longest of the space-separated ``suffixes`` within ``region``."""
    return any_word(suffix[::-1] for suffix in suffixes.split()) + region


def _preceded_by(*patterns: str) -> str:
    """Build a lookahead that requires the remaining stem to end in one of ``patterns``."""
    return f"(?={any_of(*patterns)})"


# Derivational suffixes shared by the published Spanish and Portuguese algorithms.
_ADVERB = _suffix_pattern("amente", _R1) + optional(
    _suffix_pattern("iv", _R2) + optional(_suffix_pattern("at", _R2)),
    _suffix_pattern("os ic ad", _R2),
)
_ADJECTIVE = _suffix_pattern("iva ivo ivas ivos", _R2) + optional(
    _suffix_pattern("at", _R2)
)

# Unaccented suffixes from the Snowball Spanish algorithm, grouped by step.
_SPANISH_PRONOUN = _suffix_pattern(
    "me se sela selo selas selos la le lo las les los nos"
) + _preceded_by(
    _suffix_pattern("ando iendo ar er ir", _RV), _suffix_pattern("yendo", _RV) + "u"
)
_SPANISH_DERIVATION = any_of(
    _suffix_pattern(
        "anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas "
        "oso osa osos osas amiento amientos imiento imientos",
        _R2,
    ),
    _suffix_pattern("adora ador adoras adores aciones ante antes ancia ancias", _R2)
    + optional(_suffix_pattern("ic", _R2)),
    _suffix_pattern("ciones") + _preceded_by(_suffix_pattern("u", _R2)),
    _ADVERB,
    _suffix_pattern("mente", _R2) + optional(_suffix_pattern("ante able ible", _R2)),
    _suffix_pattern("idad idades", _R2) + optional(_suffix_pattern("abil ic iv", _R2)),
    _ADJECTIVE,
)
_SPANISH_VERB = any_of(
    _suffix_pattern("ya ye yan yen yeron yendo yo yas yes yais yamos", _RV)
    + _preceded_by("u"),
    _suffix_pattern(
        "aremos eremos iremos aba ada ida ara iera ad ed id ase iese aste iste an aban aran ieran "
        "asen iesen aron ieron ado ido ando iendo ar er ir as abas adas idas aras ieras ases "
        "ieses abais arais ierais aseis ieseis asteis isteis ados idos amos imos",
        _RV,
    ),
    _suffix_pattern("en es emos", _RV) + optional("u" + _preceded_by("g")),
)
_SPANISH_RESIDUE = any_of(
    _suffix_pattern("os a o", _RV),
    _suffix_pattern("e", _RV) + optional(_suffix_pattern("u", _RV) + _preceded_by("g")),
)
_SPANISH = (
    optional(_SPANISH_PRONOUN)
    + optional(_SPANISH_DERIVATION, _SPANISH_VERB)
    + optional(_SPANISH_RESIDUE)
)

# Suffixes from the Snowball Portuguese algorithm, with accents removed.
_PORTUGUESE_DERIVATION = any_of(
    _suffix_pattern(
        "eza ezas ico ica icos icas ismo ismos avel ivel ista istas oso osa osos osas amento "
        "amentos imento imentos adora ador acao adoras adores acoes ante antes ancia",
        _R2,
    ),
    _suffix_pattern("ia ias") + _preceded_by(_suffix_pattern("log", _R2)),
    _suffix_pattern("cao coes") + _preceded_by(_suffix_pattern("u", _R2)),
    _ADVERB,
    _suffix_pattern("mente", _R2) + optional(_suffix_pattern("ante avel ivel", _R2)),
    _suffix_pattern("idade idades", _R2) + optional(_suffix_pattern("abil ic iv", _R2)),
    _ADJECTIVE,
    _suffix_pattern("a as") + _preceded_by(_suffix_pattern("ir", _RV) + "e"),
)
_PORTUGUESE_VERB = _suffix_pattern(
    "ada ida ia aria eria iria ara era ira ava asse esse isse aste este iste ei arei erei irei am "
    "iam ariam eriam iriam aram eram iram avam em arem erem irem assem essem issem ado ido ando "
    "endo indo arao erao irao ar er ir as adas idas ias arias erias irias aras eras iras avas es "
    "ardes erdes irdes ares eres ires asses esses isses astes estes istes is ais eis ieis arieis "
    "erieis irieis areis ereis ireis asseis esseis isseis aveis ados idos amos aramos eramos "
    "iramos avamos iamos ariamos eriamos iriamos emos aremos eremos iremos assemos essemos "
    "issemos imos armos ermos irmos eu iu ou",
    _RV,
)
_SOFT_I = _suffix_pattern("i", _RV) + _preceded_by("c")
_PORTUGUESE = optional(
    any_of(_PORTUGUESE_DERIVATION, _PORTUGUESE_VERB) + optional(_SOFT_I),
    _suffix_pattern("os a i o", _RV),
) + optional(
    _suffix_pattern("e", _RV)
    + optional(_suffix_pattern("u", _RV) + _preceded_by("g"), _SOFT_I)
)

_SUFFIX_PATTERNS = {
    "es": re.compile(_SPANISH, re.DOTALL),
    "pt": re.compile(_PORTUGUESE, re.DOTALL),
}

# -encia to -ent is the only rule in either language that needs a replacement, not just truncation.
_ENCIA = re.compile(_suffix_pattern("encia encias", _R2))


def stem(text: Column, language: str) -> Column:
    """Stem each space-separated word in folded text. ``language`` is 'es' or 'pt'."""

    @F.arrow_udf(StringType())
    def stem_batch(texts: pa.Array) -> pa.Array:
        word_lists = pc.split_pattern(texts.cast(pa.string()), " ")
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        stems = pa.array(
            [stem_word(word, language) for word in distinct_words], pa.string()
        )
        stemmed = pa.ListArray.from_arrays(
            word_lists.offsets, stems.take(words.indices), mask=texts.is_null()
        )
        return pc.binary_join(stemmed, " ")

    return stem_batch(text)


def stem_word(word: str, language: str) -> str:
    """Return the stem of a single folded word."""
    reversed_word = word[::-1]
    if encia_match := _ENCIA.match(reversed_word):
        return word[: -encia_match.end()] + "ent"
    return word[: len(word) - _SUFFIX_PATTERNS[language].match(reversed_word).end()]
