"""Regex building blocks compatible with both Java and Python."""

import re
from collections.abc import Iterable
from itertools import groupby

TOKEN_END = "(?![^ ])"


def any_of(*patterns: str) -> str:
    """Build an alternation that tries ``patterns`` in order."""
    return f"(?:{'|'.join(patterns)})"


def optional(*patterns: str) -> str:
    """Build an alternation that tries ``patterns`` in order, then the empty string."""
    return any_of(*patterns, "")


def any_word(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words``, preferring the longest.

    Words are grouped by common prefix, as in a trie, so a mismatch costs only a few character
    comparisons regardless of the number of words.
    """
    sorted_words = sorted(set(words))
    if not sorted_words:
        return "(?!)"
    if len(sorted_words) == 1:
        return re.escape(sorted_words[0])
    branches = [
        re.escape(first_char) + any_word(word[1:] for word in group)
        for first_char, group in groupby(
            filter(None, sorted_words), key=lambda word: word[0]
        )
    ]
    return optional(*branches) if sorted_words[0] == "" else any_of(*branches)
