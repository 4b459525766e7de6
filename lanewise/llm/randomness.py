"""Statistical randomness tests for short tokens, implemented as column expressions.

Each token is assigned the smallest encoding that contains all its characters. Three statistics are
computed over that alphabet: chi-squared uniformity, the number of character class runs, and serial
correlation. A generated key must pass all three tests.

These tests have low power on short tokens, so passing them proves little. The ``evidence`` score
measures how far the token is from natural text, which repeats characters more often and switches
character class less often.
"""

import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    cbrt,
    get,
    greatest,
    hypot,
    lit,
    octet_length,
    position,
    replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    zip_with,
)

from lanewise.llm.columns import bind_once

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_CHAR_CLASSES = {
    symbol: symbols[0] for symbols in (_DIGITS, _UPPER, _LOWER) for symbol in symbols
}

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "upper": _UPPER,
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "letters": _UPPER + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed": _UPPER + _LOWER + _DIGITS + "+/-_",
}

# Natural text model: the index of coincidence is 1.7 times that of a random string, as in English,
# and at least 5.5%. The character class switches at most 0.6 times as often as in a random string.
NATURAL_TEXT_COINCIDENCE_RATIO = 1.7
NATURAL_TEXT_MIN_COINCIDENCE = 0.055
NATURAL_TEXT_SWITCH_RATIO = 0.6


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of two or more characters from the ``mixed`` alphabet.

    Returns a struct with ``encoding``, ``length``, ``chi_squared`` and four z-scores:
    ``uniformity_z``, ``runs_z`` and ``serial_z`` under the null hypothesis that the token is
    random, and ``evidence`` under the null hypothesis that it is natural text.
    """
    encodings = array(
        *(_encoding_struct(name, alphabet) for name, alphabet in ENCODINGS.items())
    )
    smallest = get(
        F.filter(encodings, lambda enc: btrim(token, enc["alphabet"]) == ""), 0
    )
    return bind_once(
        smallest,
        lambda encoding: bind_once(
            _compute_token_stats(token, encoding),
            lambda stats: _compute_test_scores(stats, encoding),
        ),
    )


def _encoding_struct(name: str, alphabet: str) -> Column:
    """Build a struct of an alphabet, its character classes and its expected switch statistics.

    If the alphabet has only one character class, its two halves are used as the classes.
    """
    classes = [_CHAR_CLASSES.get(symbol, "+") for symbol in alphabet]
    is_multiclass = len(set(classes)) > 1
    if not is_multiclass:
        classes = ["ab"[2 * idx // len(alphabet)] for idx in range(len(alphabet))]
    class_probs = [count / len(alphabet) for count in Counter(classes).values()]
    p_same, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    fields = {
        "name": name,
        "alphabet": alphabet,
        "classes": "".join(classes),
        "switch_rate": 1 - p_same,
        "switch_covariance": p_same_triple - p_same**2,
        "written_switch_rate": (1 - p_same)
        * (NATURAL_TEXT_SWITCH_RATIO if is_multiclass else 1),
    }
    return struct(*(lit(value).alias(field) for field, value in fields.items()))


def _compute_token_stats(token: Column, encoding: Column) -> Column:
    """Compute the length, counts of equal pairs and class switches, and lag-1 product sum."""
    alphabet = encoding["alphabet"]
    length = F.length(token).cast("double")
    midpoint = (F.length(alphabet) + 1) / 2

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def sum_adjacent_pairs(values: Column, pair_fn) -> Column:
        def map_pairs(items: Column) -> Column:
            count = size(items) - 1
            return zip_with(F.slice(items, 1, count), F.slice(items, 2, count), pair_fn)

        return array_sum(bind_once(values, map_pairs))

    def squared_count(symbol: Column) -> Column:
        return F.pow(octet_length(token) - octet_length(replace(token, symbol)), 2)

    def build_stats(symbols: Column) -> Column:
        positions = transform(symbols, lambda symbol: position(symbol, alphabet))
        classes = transform(
            positions, lambda pos: substr(encoding["classes"], pos, lit(1))
        )
        centred = transform(positions, lambda pos: pos - midpoint)
        sum_squares = array_sum(transform(array_distinct(symbols), squared_count))
        return struct(
            length.alias("length"),
            ((sum_squares - length) / 2).alias("equal_pairs"),
            sum_adjacent_pairs(classes, lambda a, b: (a != b).cast("double")).alias(
                "switches"
            ),
            sum_adjacent_pairs(centred, lambda a, b: a * b).alias("products"),
        )

    return bind_once(split(token, ""), build_stats)


def _compute_test_scores(stats: Column, encoding: Column) -> Column:
    n = stats["length"]
    k = F.length(encoding["alphabet"]).cast("double")

    # For tokens shorter than the alphabet, chi-squared is more skewed than its asymptotic
    # distribution, so fit the Wilson-Hilferty transform to its exact variance and skewness.
    chi_squared = k * (2 * stats["equal_pairs"] + n) / n - n
    stddev = sqrt(2 * (k - 1) * (n - 1) / n)
    skew = 2 * (k + 2 * n - 6) / (n * stddev)
    uniformity_z = (
        6 / skew * (cbrt(1 + skew * (chi_squared - k + 1) / stddev / 2) - 1) + skew / 6
    )

    rate = encoding["switch_rate"]
    switch_variance = (n - 1) * rate * (1 - rate) + 2 * (n - 2) * encoding[
        "switch_covariance"
    ]
    return struct(
        encoding["name"].alias("encoding"),
        n.cast("int").alias("length"),
        chi_squared.alias("chi_squared"),
        uniformity_z.alias("uniformity_z"),
        ((stats["switches"] - (n - 1) * rate) / sqrt(switch_variance)).alias("runs_z"),
        (stats["products"] / ((k * k - 1) / 12) / sqrt(n - 1)).alias("serial_z"),
        _combined_z_score(stats, encoding).alias("evidence"),
    )


def _combined_z_score(stats: Column, encoding: Column) -> Column:
    """Combine the diversity and class switch z-scores using Stouffer's method.

    Both are measured against natural text and weighted by the score of a typical random token.
    """
    n = stats["length"]
    k = F.length(encoding["alphabet"])
    n_pairs = n * (n - 1) / 2
    coincidence = greatest(
        NATURAL_TEXT_COINCIDENCE_RATIO / k, lit(NATURAL_TEXT_MIN_COINCIDENCE)
    )
    # Variance-to-mean ratio. Unequal letter frequencies make overlapping pairs correlated.
    dispersion = 1 - coincidence + (n - 2) * coincidence / 2
    rate = encoding["written_switch_rate"]

    def diversity_z(equal_pairs: Column) -> Column:
        return 2 * (sqrt(n_pairs * coincidence) - sqrt(equal_pairs)) / sqrt(dispersion)

    def switch_z(switches: Column) -> Column:
        return (switches - (n - 1) * rate) / sqrt((n - 1) * rate * (1 - rate))

    weights = diversity_z(n_pairs / k), switch_z((n - 1) * encoding["switch_rate"])
    combined = weights[0] * diversity_z(stats["equal_pairs"]) + weights[1] * switch_z(
        stats["switches"]
    )
    return combined / hypot(*weights)
