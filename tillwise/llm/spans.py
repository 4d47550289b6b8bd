"""Find, extract and replace text spans using only built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

type Excerpt = Callable[[Column, Column], Column]

# Without this byte order mark prepended, the decoder would strip a U+FEFF at the start of a slice.
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern`` and filters them with ``accept``.

    Every match must contain the literal ``clue``, which is used as a prefilter: texts without it are skipped.
    """

    kind: str
    pattern: str
    clue: str = ""
    accept: Callable[[Column], Column] = lambda _: lit(True)

    def spans(self, text: Column) -> Column:
        matches = regex_match_spans(
            when(text.contains(self.clue), text).otherwise(""), self.pattern
        )
        accepted = F.filter(matches, lambda span: self.accept(span["value"]))
        return transform(accepted, lambda span: span.withField("kind", lit(self.kind)))


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detected spans in text order, each with its ``value`` and ``kind``. Different kinds may overlap."""
    return sort_array(concat(*(detector.spans(text) for detector in detectors)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), body)[0]


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each match of ``pattern``, which must not match the empty string.

    Spark returns matches without offsets, so these are derived from the cumulative lengths of the matches and gaps.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)), add
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    empty_spans = array().cast("array<struct<start: int, end: int, value: string>>")
    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        values,
        lambda matches: when(size(matches) > 0, to_spans(matches)).otherwise(
            empty_spans
        ),
    )


def with_text_slicer(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    Slices come from a fixed-width UTF-32 copy, since ``substring`` on UTF-8 scans from the beginning on every call.
    """

    def apply_body(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        return body(slice_text)

    return let(encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start, in ``text``. Overlap with earlier spans is trimmed first."""

    def rewrite(slice_text: Excerpt, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            start = greatest(span["start"], max_ends[index])
            new_text = when(
                span["end"] > start, replacement(span.withField("start", start))
            ).otherwise("")
            return concat(slice_text(max_ends[index], start), new_text)

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
    rewritten = with_text_slicer(
        text,
        lambda slice_text: let(ends, lambda max_ends: rewrite(slice_text, max_ends)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(log n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(numbers, scan)
