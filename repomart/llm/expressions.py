"""Row-level column expressions for sampling and text offsets, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_SUMS_PER_CHUNK = 64


def in_sample(fraction: Column | float) -> Column:
    """Return a hash-based predicate that samples about ``fraction`` of documents and is stable across task retries."""
    return pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52 < fraction


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array column.

    Appending to an array copies it, so sums are computed within small chunks and then across chunks.
    """
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SUMS_PER_CHUNK))
        return transform(starts, lambda start: F.slice(values, start, _SUMS_PER_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        return bind_once(
            scan(chunk_totals, zero),
            lambda offsets: transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, offsets[i]), 2, _SUMS_PER_CHUNK),
            ),
        )

    return flatten(bind_once(bind_once(numbers, split_into_chunks), scan_chunks))


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Each match is a struct of ``value``, ``start`` and ``end``, with zero-based code point offsets and an exclusive end.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans)
