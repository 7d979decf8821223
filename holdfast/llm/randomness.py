"""Statistical tests of whether a string is drawn at random from its alphabet, implemented as Spark expressions."""

import math
import re
import string
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    cbrt,
    coalesce,
    create_map,
    hypot,
    instr,
    lit,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from holdfast.llm.expressions import array_sum, let

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-"
    + string.digits
    + string.ascii_uppercase
    + "_"
    + string.ascii_lowercase,
}


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the token's characters, or null."""
    matches = [
        when(token.rlike(f"^[{re.escape(alphabet)}]++$"), name)
        for name, alphabet in ALPHABETS.items()
    ]
    return coalesce(*matches)


def randomness_scores(token: Column, encoding: Column) -> Column:
    """Return a struct of three z-scores, each approximately standard normal if the token is random in its encoding.

    ``uniformity`` is Pearson's chi-square of the character counts with the Wilson-Hilferty transform. ``runs`` is a
    runs test on the lower and upper halves of the alphabet, and ``serial`` tests the lag-1 serial correlation.
    """
    alphabet = create_map(*[lit(part) for pair in ALPHABETS.items() for part in pair])[
        encoding
    ]

    def compute_z_scores(codes: Column, alphabet_size: Column) -> Column:
        length = size(codes).cast("double")

        def sum_adjacent_pairs(term: Callable[[Column, Column], Column]) -> Column:
            indices = sequence(lit(1), size(codes) - 1)
            return array_sum(transform(indices, lambda i: term(codes[i - 1], codes[i])))

        symbols = array_distinct(codes)
        sum_squares = array_sum(
            transform(
                symbols, lambda s: F.pow(size(F.filter(codes, lambda c: c == s)), 2)
            )
        )
        chi_square = sum_squares * alphabet_size / length - length
        cbrt_variance = 2 / (9 * (alphabet_size - 1))
        mean = (alphabet_size - 1) / 2
        variance = (alphabet_size * alphabet_size - 1) / 12
        transitions = sum_adjacent_pairs(
            lambda left, right: ((left > mean) != (right > mean)).cast("double")
        )
        sum_products = sum_adjacent_pairs(
            lambda left, right: (left - mean) * (right - mean)
        )
        return struct(
            (
                (cbrt(chi_square / (alphabet_size - 1)) - 1 + cbrt_variance)
                / sqrt(cbrt_variance)
            ).alias("uniformity"),
            ((2 * transitions - (length - 1)) / sqrt(length - 1)).alias("runs"),
            (sum_products / variance / sqrt(length - 1)).alias("serial"),
        )

    def score_token(alphabet_chars: Column) -> Column:
        codes = transform(
            split(token, ""), lambda character: instr(alphabet_chars, character) - 1
        )
        return let(
            codes,
            lambda bound_codes: compute_z_scores(bound_codes, F.length(alphabet_chars)),
        )

    return let(alphabet, score_token)


def distance_from_random(scores: Column) -> Column:
    """Return the z-scores' L2 norm. For a random token its square is roughly chi-square with 3 degrees of freedom."""
    return let(
        scores,
        lambda z_scores: reduce(
            hypot, [z_scores[name] for name in ("uniformity", "runs", "serial")]
        ),
    )


def benjamini_hochberg_cutoff(
    histogram: Iterable[tuple[float, int]], max_fdr: float
) -> float:
    """Apply the Benjamini-Hochberg procedure to a histogram of z-scores, treating low scores as discoveries.

    Returns the highest score cutoff that keeps the false discovery rate at or below ``max_fdr``.
    """
    histogram = sorted(histogram)
    total_count = sum(count for _, count in histogram)
    cumulative_count = 0
    cutoff = -math.inf
    for score, count in histogram:
        cumulative_count += count
        if (
            total_count * math.erfc(-score / math.sqrt(2)) / 2
            <= max_fdr * cumulative_count
        ):
            cutoff = score
    return cutoff
