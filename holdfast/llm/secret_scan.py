"""Detect and redact credentials using native Spark expressions.

Three regex patterns match secrets with a known format. Every other long token goes through the randomness tests for
its encoding. Names, paths and other non-secret tokens deviate more from randomness as they get longer, so a token that
looks random is evidence of a secret, and stronger evidence the longer it is. Score cutoffs control the false discovery
rate per stratum (encoding and length bucket), and are computed from a histogram of all candidates in the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from holdfast.llm.expressions import (
    chunk_text,
    count_leading,
    substring_from_chunks,
    let,
    regex_match_spans,
)
from holdfast.llm.randomness import (
    randomness_scores,
    benjamini_hochberg_cutoff,
    distance_from_random,
    infer_encoding,
)

# Known secret formats: kind -> (regex, trailing capture group that holds the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
PLACEHOLDER = "[SECRET]"

# Exclude plain words and numbers: a candidate needs a letter and a digit, or a capital after a lowercase letter.
_MIXED_CHARS_PATTERN = r"^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]|[a-z][A-Z]"
# Only one in ten thousand random tokens exceeds this distance.
_MAX_DISTANCE_FROM_RANDOM = 4.6
_SCORE_STEPS = 20
_SCORE_RANGE = 8


@dataclass(frozen=True)
class Sensitivity:
    """Detection settings: the minimum token length (``min_length``) and target false discovery rate (``false_share``).

    For a non-secret token of n characters, the distance from random is modelled as ``drift * sqrt(n)`` with a
    standard deviation of 1.
    """

    min_length: int = 20
    false_share: float = 0.05
    drift: float = 0.9


def find_secrets(
    docs: DataFrame,
    sensitivity: Sensitivity = Sensitivity(),
    *,
    with_names: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (``start``, ``end``, ``kind``) for every row.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then in ``PATTERNS`` order with ``RANDOM``
    last. Spans from different patterns may overlap; the randomness tests skip tokens already covered by a pattern.
    An assignment's span covers only its value, or the whole match including the name if ``with_names`` is set.

    Null text is treated as empty. Every row is scanned and counted, so null and duplicate ids are preserved.
    Other columns are ignored, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", _detect_spans(docs, sensitivity, with_names).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    sensitivity: Sensitivity = Sensitivity(),
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with one placeholder, keeping all rows, columns and nulls."""
    return docs.withColumn(
        "text",
        _replace_spans(
            col("text").cast("string"), _detect_spans(docs, sensitivity), placeholder
        ),
    )


def _detect_spans(
    docs: DataFrame, sensitivity: Sensitivity, with_names: bool = False
) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    cutoffs = _compute_cutoffs(docs, text, sensitivity)

    def append_random_spans(pattern_spans: Column) -> Column:
        random_tokens = F.filter(
            _score_candidates(text, pattern_spans, sensitivity),
            lambda token: token["score"] <= try_element_at(cutoffs, token["stratum"]),
        )
        return concat(
            flatten(pattern_spans),
            transform(random_tokens, lambda token: _match_to_span(token, RANDOM)),
        )

    spans = sort_array(let(_find_pattern_spans(text, with_names), append_random_spans))
    return transform(spans, lambda span: span.dropFields("rank"))


def _match_to_span(match: Column, kind: str) -> Column:
    rank = lit([*PATTERNS, RANDOM].index(kind)).alias("rank")
    return struct(
        match["start"].alias("start"),
        rank,
        match["end"].alias("end"),
        lit(kind).alias("kind"),
    )


def _find_pattern_spans(text: Column, with_names: bool = False) -> Column:
    """Return one array of sorted, non-overlapping spans per pattern."""

    def adjust_start(match: Column) -> Column:
        return (
            match
            if with_names
            else match.withField("start", match["end"] - F.length(match["value"]))
        )

    def match_pattern(kind: str, pattern: str, group: int, min_length: int) -> Column:
        matches = F.filter(
            regex_match_spans(text, pattern, group),
            lambda match: F.length(match["value"]) >= min_length,
        )
        return transform(
            matches, lambda match: _match_to_span(adjust_start(match), kind)
        )

    return array(*[match_pattern(kind, *rule) for kind, rule in PATTERNS.items()])


def _token_pattern(sensitivity: Sensitivity) -> str:
    return rf"(?<![\w+/-])[\w+/-]{{{sensitivity.min_length},}}+"


def _score_candidates(
    text: Column, pattern_spans: Column, sensitivity: Sensitivity
) -> Column:
    """Return tokens not covered by a pattern, each with a stratum and a score (standard normal for non-secrets)."""

    def is_candidate(token: Column) -> Column:
        def covers_token(spans: Column) -> Column:
            num_started = count_leading(
                spans, lambda span: span["start"] <= token["start"]
            )
            return coalesce(
                get(spans, num_started - 1)["end"] >= token["end"], lit(False)
            )

        return (
            token["value"].rlike(_MIXED_CHARS_PATTERN)
            & infer_encoding(token["value"]).isNotNull()
            & ~exists(pattern_spans, covers_token)
        )

    def score_token(token: Column, encoding: Column) -> Column:
        length = token["end"] - token["start"]

        def distance_to_score(distance: Column) -> Column:
            rounded_up = (
                ceil((distance - sensitivity.drift * sqrt(length)) * _SCORE_STEPS)
                / _SCORE_STEPS
            )
            is_plausible = distance <= _MAX_DISTANCE_FROM_RANDOM
            return when(
                is_plausible, greatest(rounded_up, lit(-_SCORE_RANGE))
            ).otherwise(_SCORE_RANGE)

        return struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            concat_ws(" ", encoding, floor(log2(length))).alias("stratum"),
            let(
                distance_from_random(randomness_scores(token["value"], encoding)),
                distance_to_score,
            ).alias("score"),
        )

    tokens = F.filter(
        regex_match_spans(text, _token_pattern(sensitivity)), is_candidate
    )
    return transform(
        tokens,
        lambda token: let(
            infer_encoding(token["value"]),
            lambda encoding: score_token(token, encoding),
        ),
    )


def _compute_cutoffs(docs: DataFrame, text: Column, sensitivity: Sensitivity) -> Column:
    """Return a map from each stratum to its highest accepted score. The collected histogram is bounded in size."""
    candidate_docs = docs.filter(text.rlike(_token_pattern(sensitivity)))
    candidates = let(
        _find_pattern_spans(text),
        lambda pattern_spans: _score_candidates(text, pattern_spans, sensitivity),
    )
    histograms: dict[str, list[tuple[float, int]]] = {}
    for stratum, score, count in (
        candidate_docs.select(inline(candidates))
        .groupBy("stratum", "score")
        .count()
        .collect()
    ):
        histograms.setdefault(stratum, []).append((score, count))
    cutoffs = [
        benjamini_hochberg_cutoff(histogram, sensitivity.false_share)
        for histogram in histograms.values()
    ]
    return map_from_arrays(
        lit(list(histograms)).cast("array<string>"), lit(cutoffs).cast("array<double>")
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with the placeholder, merging those that overlap or touch.

    Starts and ends are sorted independently, and text is kept wherever an end precedes the next start.
    """

    def join_gaps(chunks: Column, secret_spans: Column) -> Column:
        gap_starts = concat(array(lit(0)), sort_array(secret_spans["end"])).alias(
            "start"
        )
        gap_ends = concat(secret_spans["start"], array(F.length(text))).alias("end")

        def extract_gap(gap: Column, index: Column) -> Column:
            is_outermost = (index == 0) | (index == size(secret_spans))
            return when(
                is_outermost | (gap["start"] < gap["end"]),
                substring_from_chunks(chunks, gap["start"], gap["end"]),
            )

        return array_join(
            transform(arrays_zip(gap_starts, gap_ends), extract_gap), placeholder
        )

    def redact(secret_spans: Column) -> Column:
        return when(
            size(secret_spans) > 0,
            let(chunk_text(text), lambda chunks: join_gaps(chunks, secret_spans)),
        ).otherwise(text)

    return let(spans, redact)
