"""Find and replace text spans using only built-in Spark functions.

Positions are zero-based code point offsets, and ends are exclusive. All functions run in
near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexwarden.functions.logic import let

CONTEXT_CHARS = 40

_MATCHES_SCHEMA = (
    "array<struct<start:int,end:int,value:string,before:string,after:string>>"
)
_PAGE_CHARS = 1024


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match has a `start`, `end` and `value`, plus the context `before` and `after` it, truncated
    at `CONTEXT_CHARS` or the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of an array of non-negative ints by recursive doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(int_values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(int_values))) - 1)
        return F.aggregate(exponents, int_values, scan_step)

    return let(values.cast("array<int>"), scan)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement(span)`. Overlapping spans share the first replacement.

    Spans must be structs with `start` and `end` fields, sorted by ascending start.
    """

    def paged_substring(pages: Column, start: Column, end: Column) -> Column:
        first_page = F.floor(start / _PAGE_CHARS)
        n_pages = F.floor((end - start) / _PAGE_CHARS) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int") + 1, n_pages.cast("int")), ""
        )
        return page_text.substr(start % _PAGE_CHARS + 1, end - start)

    def apply_replacements(
        span_array: Column, pages: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = paged_substring(pages, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(gap, replacement(span)))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(span_array, build_segment), ""), suffix
        )

    def replace_if_nonempty(span_array: Column) -> Column:
        # Indexing into UTF-8 requires a scan from the start, so split the text into pages.
        pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        max_ends = running(span_array["end"], F.greatest)
        result = let(
            pages,
            lambda page_array: let(
                max_ends, lambda ends: apply_replacements(span_array, page_array, ends)
            ),
        )
        return F.when(F.size(span_array) > 0, result).otherwise(text)

    return let(spans, replace_if_nonempty)
