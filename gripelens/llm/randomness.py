"""Telling random strings from ordinary identifiers with two character Markov models.

Each model gives the probability of a character after the one before it. A token's score is the
log-likelihood ratio of the two. Counting and scoring use built-in functions only.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.functions.literals import typed_literal
from gripelens.llm.spans import let
from gripelens.sources.frames import collect_small

TOKEN_CHARACTER = "[A-Za-z0-9+/_=-]"

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_CLASS_OF = {character: members for members in _CLASSES for character in members}
_START = " "
_CODES = 128

# A transition is pulled towards that of the character classes by this many made-up observations,
# and by this share of the real ones, so that words of an unseen language still look ordinary.
_PRIOR_COUNT = 20
_PRIOR_SHARE = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """``log(P_random / P_ordinary)`` of each transition, at ``128 * previous + current``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """How many nats likelier the ASCII ``token`` is as a random string than as a name."""
        table = typed_literal(self.log_ratios, "array<double>")

        def total(padded: Column) -> Column:
            def code(place: Column) -> Column:
                return F.ascii(F.substring(padded, place, 1).cast("string"))

            def step(place: Column) -> Column:
                return F.coalesce(
                    F.get(table, code(place) * _CODES + code(place + 1)), F.lit(0.0)
                )

            places = F.sequence(F.lit(1), F.length(padded))
            return F.aggregate(
                places, F.lit(0.0), lambda so_far, place: so_far + step(place)
            )

        return let(F.concat(F.lit(_START), token).cast("binary"), total)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to rows of ``token`` and ``is_random``. Rows with a null are left out.

    Only the counts of the fewer than 10,000 possible transitions are collected. Without samples the
    two models are equal, and every token scores zero.
    """
    transitions = f"(?=((?:^{_START}|{TOKEN_CHARACTER}){TOKEN_CHARACTER}))"
    pairs = F.regexp_extract_all(
        F.concat(F.lit(_START), "token"), F.lit(transitions), 1
    )
    seen = samples.select("is_random", F.explode(pairs).alias("pair")).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in collect_small(
        seen.groupBy(*seen.columns).count(), "transitions"
    ):
        counts[is_random][pair] = count
    random = _transition_probabilities(counts[True])
    ordinary = _transition_probabilities(counts[False])
    log_ratios = [0.0] * _CODES**2
    for (previous, current), probability in random.items():
        ratio = probability / ordinary[previous + current]
        log_ratios[ord(previous) * _CODES + ord(current)] = round(math.log(ratio), 3)
    return RandomnessModel(tuple(log_ratios))


def labelled_samples(docs: DataFrame, sample_documents: int = 500) -> DataFrame:
    """Rows of ``token`` and ``is_random`` for a corpus that comes without labelled secrets.

    They are made from about ``sample_documents`` whole texts, chosen by hash. The ordinary ones are
    the texts' plain words, joined in threes in the usual styles of identifiers. The random ones are
    digests of those, in the usual alphabets of keys.
    """
    one_in = max(1, math.ceil(docs.count() / sample_documents))
    texts = (
        docs.select("text")
        .filter(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
        .distinct()
    )
    plain_word = f"(?<!{TOKEN_CHARACTER})[A-Za-z][a-z]*(?!{TOKEN_CHARACTER})"

    def in_threes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(3))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, 3), " ")
        )

    phrases = let(F.regexp_extract_all("text", F.lit(plain_word), 0), in_threes)
    rows = texts.select(F.explode(phrases).alias("phrase")).filter("phrase != ''")
    phrase = F.col("phrase")
    both = F.stack(
        F.lit(2),
        _generate_identifier(phrase),
        F.lit(False),
        _generate_secret(phrase),
        F.lit(True),
    )
    return rows.select(both.alias("token", "is_random"))


def _generate_identifier(phrase: Column) -> Column:
    def joined(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.pmod(F.xxhash64(phrase), F.lit(10**6)).cast("string")
    return _choose_by_hash(
        phrase,
        joined(phrase, ""),
        joined(phrase, "_"),
        joined(phrase, "-"),
        joined(phrase, "/"),
        joined(F.initcap(phrase), ""),
        joined(F.upper(phrase), "_"),
        F.concat(joined(F.initcap(phrase), ""), number),
        F.concat_ws("-", number, joined(phrase, "_"), number),
    )


def _generate_secret(phrase: Column) -> Column:
    digest = F.sha1(phrase)
    in_base64 = F.base64(F.unhex(digest))
    alphanumeric = F.regexp_replace(in_base64, "[+/=]", "")
    return _choose_by_hash(
        phrase,
        digest,
        F.upper(digest),
        in_base64,
        F.translate(in_base64, "+/=", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def _choose_by_hash(seed: Column, *choices: Column) -> Column:
    return F.elt(F.pmod(F.hash(seed), F.lit(len(choices))) + 1, *choices)


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """The smoothed probability of each two-character transition."""
    by_class = Counter()
    for (previous, current), count in counts.items():
        by_class[_CLASS_OF.get(previous), _CLASS_OF[current]] += count
    probabilities = {}
    for previous in (_START, *_CLASS_OF):
        class_counts = {
            to: by_class[_CLASS_OF.get(previous), to] + 1 for to in _CLASSES
        }
        seen = sum(counts[previous + current] for current in _CLASS_OF)
        pull = _PRIOR_COUNT + _PRIOR_SHARE * seen
        for current, members in _CLASS_OF.items():
            prior = class_counts[members] / sum(class_counts.values()) / len(members)
            pair = previous + current
            probabilities[pair] = (counts[pair] + pull * prior) / (seen + pull)
    return probabilities
