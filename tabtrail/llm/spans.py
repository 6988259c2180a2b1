"""Column expressions for arrays of zero-based, half-open spans, ``struct<start, end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabtrail.functions.binding import let

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return F.struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty array of spans."""
    return F.coalesce(spans, F.array().cast(SPANS_SCHEMA))


def total_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than
    the previous end.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.struct(
            *[F.sort_array(spans[field]).alias(field) for field in ("start", "end")]
        ),
        lambda bounds: merge_sorted_bounds(bounds["start"], bounds["end"]),
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from binary ``data``."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(data, start, end - start).cast("string"),
        )

    return F.array_join(let(data, extract_gaps), "").cast("binary")


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps the sorted byte ``spans``; null text stays null."""

    def remove_chars(data: Column) -> Column:
        def align_to_chars(byte_span: Column) -> Column:
            return span(
                _nearest_char_boundary(data, byte_span["start"], -1),
                _nearest_char_boundary(data, byte_span["end"], 1),
            )

        return let(
            F.transform(spans, align_to_chars),
            lambda aligned_spans: remove_byte_spans(data, aligned_spans),
        )

    text = text.cast("string")
    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), remove_chars).cast("string")
    ).otherwise(text)


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return data.substr((start + 1).cast("int"), length.cast("int"))


def _nearest_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    offsets = [position + direction * distance for distance in range(4)]
    continuation_flags = [
        _slice_bytes(data, offset, F.lit(1)).between(b"\x80", b"\xbf")
        for offset in offsets
    ]
    boundaries = [
        F.when((offset >= 0) & ~is_continuation, offset)
        for offset, is_continuation in zip(offsets, continuation_flags)
    ]
    return F.coalesce(*boundaries, position)
