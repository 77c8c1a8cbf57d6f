"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters used in identifiers and in hex, base32, base62, base64 and URL-safe base64 keys.
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_CODE_POINTS = range(ord(min(_CHAR_TO_CLASS)), ord(max(_CHAR_TO_CLASS)) + 1)
# Weights of the character bigram, character-class bigram and uniform estimates, in that order.
_INTERPOLATION_WEIGHTS = (0.75, 0.24, 0.01)


class RandomnessModel(NamedTuple):
    """Per-bigram log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: dict[str, float]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a string of ``TOKEN_CHARACTER``."""
        return self._sums(token)["total"]

    def best_log_ratio(self, token: Column) -> Column:
        """Return the maximum log ratio of any substring, so surrounding text cannot offset it."""
        return self._sums(token)["best"]

    def _sums(self, token: Column) -> Column:
        bigrams = (
            chr(first) + chr(second)
            for first, second in product(_CODE_POINTS, _CODE_POINTS)
        )
        lookup = F.lit(
            np.round([self.log_ratios.get(bigram, 0.0) for bigram in bigrams], 2)
        )
        codes = F.transform(
            F.split(token, ""), lambda char: F.ascii(char) - _CODE_POINTS[0]
        )

        def accumulate(acc: Column, code: Column) -> Column:
            ratio = F.coalesce(
                F.get(lookup, acc["last"] * len(_CODE_POINTS) + code), F.lit(0.0)
            )
            max_suffix_sum = F.greatest(acc["stretch"] + ratio, F.lit(0.0))
            return F.struct(
                code.alias("last"),
                (acc["total"] + ratio).alias("total"),
                max_suffix_sum.alias("stretch"),
                F.greatest(acc["best"], max_suffix_sum).alias("best"),
            )

        initial_sums = (F.lit(0.0).alias(name) for name in ("total", "stretch", "best"))
        return F.aggregate(
            codes,
            F.struct(F.lit(None).cast("int").alias("last"), *initial_sums),
            accumulate,
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit one Markov chain per ``is_random`` label from the character bigrams in ``token``.

    Rows with a null token or label are dropped. If either label has no samples, every ratio is 0.
    """
    tokens = samples.select("is_random", "token").dropna().where("length(token) > 1")
    positions = tokens.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    )
    bigrams = positions.groupBy(
        "is_random", F.expr("substring(token, place, 2) as pair")
    ).count()
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in bigrams.where(
        F.col("pair").rlike(TOKEN_CHARACTER * 2)
    ).collect():
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return RandomnessModel({})
    p_random = _estimate_transition_probabilities(counts[True])
    p_ordinary = _estimate_transition_probabilities(counts[False])
    return RandomnessModel(
        {bigram: math.log(p_random[bigram] / p_ordinary[bigram]) for bigram in p_random}
    )


def samples_from_corpus(docs: DataFrame) -> DataFrame:
    """Generate labelled samples (``token``, ``is_random``) from an unlabelled corpus.

    The first three words of a line, formatted in a common naming convention, give an ordinary
    identifier in the corpus's languages. Their digest, in a common key encoding, gives a random string.
    """
    line_prefixes = F.regexp_extract_all(
        "text", F.lit("(?m)^[A-Za-z]{1,30}(?: [A-Za-z]{1,30}){2}"), 0
    )
    phrases = docs.select(F.explode(line_prefixes).alias("phrase"))
    phrase = F.lower("phrase")
    phrase_hash = F.abs(F.hash("phrase").cast("long"))
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    identifiers = [
        F.replace(phrase, F.lit(" "), F.lit(sep)) for sep in ("", "_", "-", "/")
    ]
    identifiers += [
        pascal_case,
        F.upper(identifiers[1]),
        F.upper(identifiers[0]),
        F.concat(pascal_case, phrase_hash % 1000),
    ]

    digest = F.md5("phrase")
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(21))
    base62 = F.replace(F.replace(base64, F.lit("+")), F.lit("/"))
    keys = [digest, F.upper(digest), base64, F.translate(base64, "+/", "-_")]
    keys += [base62, F.lower(base62), F.upper(base62)]

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        token = F.elt((phrase_hash % len(variants) + 1).cast("int"), *variants)
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(pick_sample(identifiers, False), pick_sample(keys, True)))
    )


def _estimate_transition_probabilities(bigram_counts: Counter) -> dict[str, float]:
    """Estimate P(second character | first character) for every bigram.

    Interpolating with character-class transitions, such as digit to lowercase, prevents words in
    languages missing from the samples from scoring as random.
    """
    char_counts = Counter()
    class_bigram_counts = Counter()
    class_counts = Counter()
    for (char, next_char), count in bigram_counts.items():
        char_counts[char] += count
        class_bigram_counts[_CHAR_TO_CLASS[char], _CHAR_TO_CLASS[next_char]] += count
        class_counts[_CHAR_TO_CLASS[char]] += count
    probabilities = {}
    p_uniform = 1 / len(_CHAR_TO_CLASS)
    for (char, char_class), (next_char, next_class) in product(
        _CHAR_TO_CLASS.items(), repeat=2
    ):
        p_class = (
            class_bigram_counts[char_class, next_class] / len(next_class) + p_uniform
        ) / (class_counts[char_class] + 1)
        p_bigram = (bigram_counts[char + next_char] + p_class / p_uniform) / (
            char_counts[char] + 1 / p_uniform
        )
        probabilities[char + next_char] = sum(
            map(operator.mul, _INTERPOLATION_WEIGHTS, (p_bigram, p_class, p_uniform))
        )
    return probabilities
