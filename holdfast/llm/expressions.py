"""Column helpers for operators that use only native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), body)[0]


def array_sum(values: Column, sql_type: str = "double") -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0).cast(sql_type), lambda acc, x: acc + x)


def cumulative_sum(values: Column) -> Column:
    """Return the running totals of a non-empty integer array, computed in blocks because appending copies the array."""

    def scan_block(array: Column, offset: Column) -> Column:
        initial_total = F.array(array_sum(F.slice(array, 1, offset), "int"))
        totals = aggregate(
            F.slice(array, offset + 1, _BLOCK),
            initial_total,
            lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x)),
        )
        return F.slice(totals, 2, _BLOCK)

    def scan_blocks(array: Column) -> Column:
        return transform(
            sequence(lit(0), size(array) - 1, lit(_BLOCK)),
            lambda offset: scan_block(array, offset),
        )

    return flatten(let(values, scan_blocks))


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the length of the array prefix that satisfies ``predicate``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(lit([2**power for power in reversed(range(30))]), lit(0), advance)


def chunk_text(text: Column) -> Column:
    """Split text into chunks for ``substring_from_chunks``. Spark's substring always scans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK}}}"), 0)


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract code points ``[start, end)`` from chunked text, in time proportional to the substring length."""
    chunk_indices = sequence(
        *[(position / _BLOCK).cast("int") for position in (start, end)]
    )
    joined_chunks = array_join(transform(chunk_indices, lambda i: get(chunks, i)), "")
    return substring(joined_chunks, start % _BLOCK + 1, end - start)


def regex_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches, with offsets in code points.

    Spark does not return positions with the matches, so they are cumulative sums of the match and gap lengths.
    The offsets cover the whole match, and the value is the capture group ``group``.
    """

    def build_span(end: Column, match: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(size(matches) > 0, zip_with(ends, matches, build_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
