"""Column expressions over whole texts. All run in the JVM, in near-linear time in the text length."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so Catalyst does not inline it into later filters and projections."""
    return explode(F.array(value))


def record(**fields: Column) -> Column:
    """Build a struct with the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``condition``."""
    return size(F.filter(values, lambda value: condition(value))).cast("long")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. Doubling the stride avoids copying a growing array."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has its ``value``, its ``start`` and exclusive ``end`` in code points, and up to
    ``context_chars`` characters ``before`` and ``after`` it, truncated at the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = running(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: record(
                start=end - length(values[i]),
                end=end,
                value=values[i],
                before=right(gaps[i], lit(context_chars)),
                after=left(gaps[i + 1], lit(context_chars)),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start and then by position in ``kinds``."""
    entries = transform(
        spans,
        lambda span: record(
            start=span["start"],
            rank=array_position(lit(list(kinds)), span["kind"]),
            entry=concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )
    return array_join(sort_array(entries)["entry"], ",")
