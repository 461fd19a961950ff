"""Token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first. Level 0 holds the first chunk of every
id, and level k + 1 holds the next chunk of ids that need more bits. A continuation bitmap flags
those ids, and the number of set bits before a position (its rank) gives the id's position on the
next level. A rank directory stores the rank of every 512th position, so looking up an id takes
three small reads per level and decodes no other ids.

All numbers are little-endian. File layout, in order:

    "DACIDS01", document count, level count, then each level's chunk width and count (u64 each)
    per document: doc_id (i64), has_id flag (u8), token count (i64)
    per level: packed chunks, then (except on the last) the bitmap and rank directory (u64 entries)
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfproof.llm.batches import offsets

MAGIC = b"DACIDS01"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
RANK_BITS = 512

_HEADER, _HEADER_BYTES = "<8sQQ", 24
_LEVEL, _LEVEL_BYTES = "<QQ", 16


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, including bitmaps and rank directories."""
    n_bits = max(1, int(ids.max(initial=0)).bit_length())
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << low) for low in range(1, n_bits)),
    ]
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        candidates = []
        for high, (cost, widths) in best.items():
            bits_per_chunk = high - low + (1 + 64 / RANK_BITS if widths else 0)
            candidates.append(
                (cost + chunk_counts[low] * bits_per_chunk, [high - low, *widths])
            )
        best[low] = min(candidates)
    return best[0][1]


def encode(documents: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """Yield the file sections for ``documents`` (dtype ``DOCUMENT``) and their token ``ids``."""
    widths = find_optimal_widths(ids)
    sections = []
    remaining = ids
    yield struct.pack(_HEADER, MAGIC, len(documents), len(widths))
    for level, width in enumerate(widths, 1):
        yield struct.pack(_LEVEL, width, len(remaining))
        sections.append(_pack(remaining & ((1 << width) - 1), width))
        if level < len(widths):
            remaining = remaining >> width
            has_more = remaining > 0
            bitmap = np.packbits(
                np.pad(has_more, (0, -len(remaining) % RANK_BITS)), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, RANK_BITS // 64)
                .sum(axis=1)
            )
            sections += [
                bitmap.tobytes(),
                offsets(popcounts)[:-1].astype("<u8").tobytes(),
            ]
            remaining = np.compress(has_more, remaining)
    yield documents.tobytes()
    yield from sections


class DacFile:
    """Random-access reader for an open DAC file. Only the header is held in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        magic, self._n_documents, n_levels = struct.unpack(
            _HEADER, self._read(0, _HEADER_BYTES)
        )
        if magic != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        level_bytes = self._read(_HEADER_BYTES, n_levels * _LEVEL_BYTES)
        level_headers = list(struct.iter_unpack(_LEVEL, level_bytes))
        self.widths = [width for width, _ in level_headers]
        self.size = level_headers[0][1]
        self._documents_at = _HEADER_BYTES + n_levels * _LEVEL_BYTES
        self._sections, chunks_offset = (
            [],
            self._documents_at + self._n_documents * DOCUMENT.itemsize,
        )
        for width, count in level_headers:
            n_blocks = -(-count // RANK_BITS)
            bitmap_offset = chunks_offset + -(-count // 8) * width
            ranks_offset = bitmap_offset + n_blocks * RANK_BITS // 8
            self._sections.append((chunks_offset, bitmap_offset, ranks_offset))
            chunks_offset = ranks_offset + 8 * n_blocks

    def documents(self) -> np.ndarray:
        """Read the document records (dtype ``DOCUMENT``) in file order."""
        size = self._n_documents * DOCUMENT.itemsize
        return np.frombuffer(self._read(self._documents_at, size), DOCUMENT)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, counted from the file's first id."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"{start}:{stop} is outside a file of {self.size} ids")
        return self._decode(0, start, stop) if stop > start else np.empty(0, np.uint32)

    def _decode(self, level: int, start: int, stop: int) -> np.ndarray:
        width, (chunks_offset, bitmap_offset, ranks_offset) = (
            self.widths[level],
            self._sections[level],
        )
        start_group = start // 8
        stop_group = -(-stop // 8)
        chunks = _unpack(
            self._read(
                chunks_offset + start_group * width, (stop_group - start_group) * width
            ),
            width,
        )
        values = chunks[start - 8 * start_group : stop - 8 * start_group]
        if level + 1 == len(self.widths):
            return values
        block, start_bit = divmod(start, RANK_BITS)
        block_offset = block * RANK_BITS // 8
        bitmap = np.frombuffer(
            self._read(bitmap_offset + block_offset, stop_group - block_offset),
            np.uint8,
        )
        has_more = np.unpackbits(
            bitmap, count=start_bit + stop - start, bitorder="little"
        ).view(bool)
        if len(continued := np.flatnonzero(has_more[start_bit:])):
            rank = int.from_bytes(self._read(ranks_offset + 8 * block, 8), "little")
            rank += int(np.count_nonzero(has_more[:start_bit]))
            values[continued] |= (
                self._decode(level + 1, rank, rank + len(continued)) << width
            )
        return values

    def _read(self, offset: int, size: int) -> bytes:
        data = self._source.read_at(size, offset)
        if len(data) != size:
            raise EOFError("the file of token ids is cut short")
        return data


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes, least significant bits first."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros((-(-width // 8), len(groups)), "<u8")
    for i in range(8):
        word, shift = divmod(i * width, 64)
        column = groups[:, i].astype(np.uint64)
        words[word] |= column << shift
        if shift + width > 64:
            words[word + 1] |= column >> (64 - shift)
    return words.T.copy().view(np.uint8)[:, :width].tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    padded = packed + bytes(8)
    groups = np.empty((len(packed) // width, 8), np.uint32)
    for i in range(8):
        byte_offset, shift = divmod(i * width, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (width,))
        groups[:, i] = (words >> shift) & ((1 << width) - 1)
    return groups.ravel()
