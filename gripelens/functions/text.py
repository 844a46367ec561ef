"""The text normaliser through which every model input passes."""

import re
import string
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gripelens.functions.patterns import TOKEN_END, any_word
from gripelens.functions.stemming import stem

StopWords = Mapping[str, Iterable[str]]

WHITE_SPACE = " \t\n\r"
STEMMED_ROUTE = "es"

# Letters that Unicode does not decompose, and how they are spelled in a-z.
CHAR_REPLACEMENTS = {"ß": "ss", "æ": "ae", "œ": "oe", "º": "o", "ª": "a"}

# Portuguese chat shorthand and spoken forms, by the word they stand for.
PORTUGUESE_SHORTHAND = {
    "esta": "ta",
    "estou": "to",
    "hoje": "hj",
    "mensagem": "msg",
    "mesmo": "msm",
    "muito": "mt mto",
    "nao": "naum",
    "para": "pra pro pras pros",
    "porque": "pq",
    "quando": "qdo",
    "que": "q",
    "tambem": "tb tbm",
    "voce": "vc vcs",
}

_ENCLITIC = "-(?<=[a-z]-)(?:me|te|se|lhes?|nos|vos|[ln]?[oa]s?)(?![a-z])"
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
# The angstrom sign is the last character that decomposes canonically to a Latin letter.
_LAST_LATIN_LETTER = 0x212B


def fold_text(text: Column) -> Column:
    """Lower-case Latin letters, drop their accents and spell out ligatures."""
    folded = F.translate(text, *_FOLD_TABLE)
    for letter, spelling in CHAR_REPLACEMENTS.items():
        if len(spelling) > 1:
            folded = F.replace(folded, F.lit(letter), F.lit(spelling))
    return folded


def strip(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def keep_letters(text: Column, any_whitespace: bool = False) -> Column:
    """Turn the digits, punctuation, symbols and other scripts in folded text into spaces.

    Tabs and line breaks stay glued to their neighbours, which is how the stored models were
    trained. With ``any_whitespace`` they become spaces too.
    """
    kept = string.ascii_lowercase + "_" + (" " if any_whitespace else WHITE_SPACE)
    return F.regexp_replace(text, f"[^{kept}]", " ")


def drop_words(text: Column, words: Iterable[str]) -> Column:
    """Remove the space-separated pieces that are empty or equal one of ``words`` exactly."""
    pieces = ["", *(word for word in words if " " not in word)]
    padded = F.concat(F.lit(" "), text)
    return F.ltrim(F.regexp_replace(padded, f" {any_word(pieces)}{TOKEN_END}", ""))


def clean(
    text: Column,
    route: Column | str,
    stop_words: StopWords,
    any_whitespace: bool = False,
) -> Column:
    """Fold ``text``, keep its letters and drop the stop words of its route.

    ``route`` is either the name of a route or a column of such names.
    """
    return strip(_extract_content_words(text, route, stop_words, any_whitespace))


def normalise(
    text: Column,
    route: Column | str,
    stop_words: StopWords,
    any_whitespace: bool = False,
) -> Column:
    """Like ``clean``, and on the Spanish route also stem what is left."""
    words = _extract_content_words(text, route, stop_words, any_whitespace)
    stemmed = route == STEMMED_ROUTE
    if isinstance(route, str):
        return strip(stem(words, route) if stemmed else words)
    # A UDF sees every row, whichever branch it stands in. The other routes send it null.
    return strip(F.coalesce(stem(F.when(stemmed, words), STEMMED_ROUTE), words))


def normalise_portuguese(text: Column, stop_words: Iterable[str]) -> Column:
    """Normalise with Portuguese language rules on top of the shared cleaning.

    Pronouns hyphenated to a verb are cut off, chat shorthand is written out, stop words match
    with or without their accents, and the remaining words are stemmed.
    """
    words = keep_letters(
        F.regexp_replace(fold_text(text), _ENCLITIC, ""), any_whitespace=True
    )
    dropped = set(map(_strip_accents, stop_words))
    for word, spellings in PORTUGUESE_SHORTHAND.items():
        shorthand = spellings.split()
        if word in dropped:
            dropped.update(shorthand)
        else:
            words = F.regexp_replace(
                words, f"(?<![^ ]){any_word(shorthand)}{TOKEN_END}", word
            )
    return stem(drop_words(words, dropped), "pt")


def _extract_content_words(
    text: Column, route: Column | str, stop_words: StopWords, any_whitespace: bool
) -> Column:
    letters = keep_letters(strip(fold_text(text)), any_whitespace)
    if isinstance(route, str):
        return drop_words(letters, stop_words.get(route, ()))
    words = drop_words(letters, ())
    for name, route_words in sorted(stop_words.items()):
        words = F.when(route == name, drop_words(letters, route_words)).otherwise(words)
    return words


def _strip_accents(text: str) -> str:
    return re.sub(f"[{_COMBINING_MARKS}]", "", unicodedata.normalize("NFD", text))


def _build_fold_table() -> tuple[str, str]:
    """Arguments of ``translate``. The marks come last and have no partner, which deletes them."""
    table = {}
    for letter in map(chr, range(_LAST_LATIN_LETTER + 1)):
        plain = _strip_accents(letter).lower()
        if len(CHAR_REPLACEMENTS.get(plain, "")) == 1:
            plain = CHAR_REPLACEMENTS[plain]
        if plain != letter and (
            re.fullmatch("[a-z]", plain) or plain in CHAR_REPLACEMENTS
        ):
            table[letter] = plain
    return "".join(table) + _COMBINING_MARKS, "".join(table.values())


_FOLD_TABLE = _build_fold_table()
