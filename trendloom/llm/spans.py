"""Find regex match offsets using only Spark SQL expressions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``array<struct<start, end, match>>``.

    Offsets are in code points, and ``end`` is exclusive. The pattern must not match the empty
    string. Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(size(matches) > 0, bind(lengths, _prefix_sums)).otherwise(array())
        return zip_with(matches, ends, build_span)

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) doubling passes; appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    levels = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(levels, values, add_shifted)
