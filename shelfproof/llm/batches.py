"""Array helpers for tasks, which take their texts a few megabytes at a time.

Sequences of unequal length are held as one flat array of values and an array of their lengths.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """The words of some texts, as ``codes`` into ``distinct``, and how many each text has."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. ``distinct`` may hold the empty string, which no code uses."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    real = byte_lengths(flat) > 0
    encoded = flat.dictionary_encode()
    lengths = sum_per_sequence(real, parts.value_lengths().to_numpy(), np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy()[real], lengths)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value, 0 for a null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The unsigned XXH64 of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, raw), np.uint64, len(raw))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items that add up to at most ``limit``; a larger item is a run alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        fitting = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """The same rows in batches of at most ``limit`` bytes of ``text``, or of one longer text."""
    for batch in batches:
        yield from (
            batch[run] for run in chunk_by_size(byte_lengths(batch["text"]), limit)
        )
        # An idle worker would otherwise hold on to this memory while later stages need it.
        pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_per_sequence(
    values: np.ndarray, lengths: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """The sum of each sequence, 0 for an empty one."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    filled = lengths > 0
    if filled.any():
        sums[filled] = np.add.reduceat(
            values, offsets(lengths)[:-1][filled], dtype=dtype
        )
    return sums


def append_per_sequence(
    values: np.ndarray, lengths: np.ndarray, last
) -> tuple[np.ndarray, np.ndarray]:
    """The sequences with ``last`` added to each, and their new lengths."""
    return np.insert(values, offsets(lengths)[1:], last), lengths + 1


def to_lists(values, lengths: np.ndarray) -> pa.Array:
    """One Arrow list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The raw bytes of each sequence."""
    bounds = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, bounds.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binaries(binaries: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values and lengths of sequences held as raw bytes."""
    binaries = binaries.cast(pa.large_binary())
    _, bounds, data = binaries.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize
