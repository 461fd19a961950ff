"""A learned index that maps the rank of a token or line boundary to its offset in the text.

Offsets grow almost linearly with rank, so a few linear segments predict all of them within a fixed
error bound (Ferragina and Vinciguerra, 2020). Each residual is stored in one byte. Segments are
fitted on the executors; offset lookups are plain SQL and do not read the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfproof.llm.batches import (
    append_per_sequence,
    byte_lengths,
    from_binaries,
    offsets,
    chunk_by_size,
    to_binaries,
    to_lists,
)

# A token is a run of A-Z and a-z, or any other single character. A line includes its line feed.
UNITS = ("token", "line")
MAX_ERROR = 127

_INDEX_SCHEMA = """n BIGINT, segments ARRAY<STRUCT<rank: BIGINT, offset: BIGINT, slope: DOUBLE>>,
    residuals BINARY"""
_BATCH_BYTES = 1 << 18


class Segments(NamedTuple):
    """A piecewise linear fit: each segment's start index and slope, and each value's residual."""

    firsts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray


def build_boundary_index(
    text: Column | str, unit: str = "token", max_error: int = 63
) -> Column:
    """Build a text's index: its unit count ``n``, ``segments``, and ``n + 1`` ``residuals``.

    A null or empty text has no units and a single boundary at 0. Fitting takes about 60 bytes of
    memory per unit of the longest text, and O(n log n) time in the worst case.
    """
    if unit not in UNITS or not 0 <= max_error <= MAX_ERROR:
        raise ValueError(
            f"unit must be one of {UNITS}, and max_error from 0 to {MAX_ERROR}"
        )

    @F.arrow_udf(_INDEX_SCHEMA)
    def fit(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = chunk_by_size(byte_lengths(texts) + 1, _BATCH_BYTES)
        return pa.concat_arrays(
            [_indexes(texts[chunk], unit, max_error) for chunk in chunks]
        )

    return fit(text)


def predicted_offset(index: Column, rank: Column) -> Column:
    """Predict the offset of the boundary at ``rank`` from the segment that covers it."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        prediction = segment["offset"] + F.floor(
            segment["slope"] * (rank - segment["rank"])
        )
        return F.when(segment["rank"] <= rank, prediction).otherwise(acc)

    return F.aggregate(index["segments"], F.lit(None).cast("bigint"), apply_segment)


def boundary_offset(index: Column, rank: Column) -> Column:
    """Return the code point count of the first ``rank`` units; null unless ``0 <= rank <= n``."""
    residual_byte = F.substring(index["residuals"], (rank + 1).cast("int"), F.lit(1))
    residual = F.conv(F.hex(residual_byte), 16, 10).cast("bigint") - MAX_ERROR
    return predicted_offset(index, rank) + residual


def fit_segments(values: np.ndarray, lengths: np.ndarray, max_error: int) -> Segments:
    """Fit linear segments to non-empty integer sequences, with errors of at most ``max_error``.

    Each segment interpolates its endpoints. One that exceeds the bound is split at its largest
    error, with the split point clamped to its middle half to keep the number of passes logarithmic.
    """
    residuals = np.empty(len(values), np.int64)
    fitted = []
    segment_starts = offsets(lengths)[:-1]
    while len(segment_starts):
        slopes = (
            values[segment_starts + lengths - 1] - values[segment_starts]
        ) / np.maximum(lengths - 1, 1)
        flat_offsets = offsets(lengths)
        steps = np.arange(flat_offsets[-1]) - np.repeat(flat_offsets[:-1], lengths)
        indices = np.repeat(segment_starts, lengths) + steps
        deltas = (np.repeat(slopes, lengths) * steps).astype(np.int64)
        residuals[indices] = errors = (
            values[indices] - np.repeat(values[segment_starts], lengths) - deltas
        )
        packed_max = np.maximum.reduceat(
            np.abs(errors) << 32 | steps, flat_offsets[:-1]
        )
        accepted = packed_max >> 32 <= max_error
        fitted.append((segment_starts[accepted], slopes[accepted]))
        segment_starts = segment_starts[~accepted]
        lengths = lengths[~accepted]
        splits = packed_max[~accepted] & 0xFFFFFFFF
        min_lengths = np.maximum(lengths // 4, 1)
        splits = np.clip(splits, min_lengths, lengths - min_lengths)
        segment_starts = np.append(segment_starts, segment_starts + splits)
        lengths = np.append(splits, lengths - splits)
    segment_starts, slopes = map(np.concatenate, zip(*fitted))
    order = np.argsort(segment_starts)
    return Segments(segment_starts[order], slopes[order], residuals)


def _find_boundaries(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of all unit boundaries and the number of boundaries in each text."""
    data, _ = append_per_sequence(*from_binaries(texts, np.uint8), ord("\n"))
    lead_bytes = data[data & 0xC0 != 0x80]
    text_starts = offsets(pc.utf8_length(texts).to_numpy() + 1)
    if unit == "line":
        is_boundary = np.roll(lead_bytes == ord("\n"), 1)
        is_boundary[text_starts[1:] - 1] = True
    else:
        is_letter = (lead_bytes | 0x20) - ord("a") < 26
        is_boundary = ~(is_letter & np.roll(is_letter, 1))
    boundaries = np.flatnonzero(is_boundary)
    counts = np.diff(np.searchsorted(boundaries, text_starts))
    return boundaries - np.repeat(text_starts[:-1], counts), counts


def _indexes(texts: pa.Array, unit: str, max_error: int) -> pa.Array:
    boundaries, counts = _find_boundaries(texts, unit)
    segment_starts, slopes, residuals = fit_segments(boundaries, counts, max_error)
    text_starts = offsets(counts)
    segment_counts = np.diff(np.searchsorted(segment_starts, text_starts))
    fields = [
        segment_starts - np.repeat(text_starts[:-1], segment_counts),
        boundaries[segment_starts],
        slopes,
    ]
    segments = pa.StructArray.from_arrays(fields, ["rank", "offset", "slope"])
    residual_bytes = to_binaries((residuals + MAX_ERROR).astype(np.uint8), counts)
    fields = [counts - 1, to_lists(segments, segment_counts), residual_bytes]
    return pa.StructArray.from_arrays(fields, ["n", "segments", "residuals"])
