"""Encode text as token ids using a pretrained tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import batched, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfproof.llm.batches import (
    append_per_sequence,
    byte_lengths,
    from_binaries,
    hash_strings,
    offsets,
    split_words,
    sum_per_sequence,
    to_binaries,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_PIECES = 1_500_000

_JOINED_WORDS = 512
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
# Sample text used to detect whether a word's token ids depend on its context.
_PROBE_TEXT = " One  two,\tthree.\n\nIt's 45 (café)... ok?! #a b$%&*;: x\r\ny "


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace and splits at a word's trailing punctuation, a text's ids
    are the concatenated ids of its pieces. Each distinct piece is then encoded once and cached,
    which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._cache = _PieceCache()
        probe = pa.array([_PROBE_TEXT])
        self.by_piece = np.array_equal(self._by_piece(probe)[0], self._whole(probe)[0])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, appending ``end_id`` to each; return flat uint32 ids and lengths."""
        return append_per_sequence(
            *(self._by_piece if self.by_piece else self._whole)(texts), end_id
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), []
        for batch in batched(texts.fill_null("").to_numpy(zero_copy_only=False), 16):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        pieces = _split_trailing_punctuation(words.distinct).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, lengths = from_binaries(self._cache.ids.take(cache_indices), np.uint32)
        word_ids = to_binaries(ids, lengths[::2] + lengths[1::2])
        ids, lengths = from_binaries(word_ids.take(words.codes), np.uint32)
        return ids, sum_per_sequence(lengths, words.lengths, np.int64)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``pieces``, encoding and caching any misses."""
        if len(self._cache.ids) > MAX_CACHED_PIECES:
            self._cache = _PieceCache()
        hashes = hash_strings(pieces)
        cache_indices = self._cache.find(pieces, hashes)
        is_word = np.asarray(pc.utf8_is_alpha(pieces))
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        batches = (
            word_misses[i : i + _JOINED_WORDS]
            for i in range(0, len(word_misses), _JOINED_WORDS)
        )
        encoded = [self._words(pieces.take(batch)) for batch in batches]
        encoded.append(self._whole(pieces.take(other_misses)))
        misses = np.concatenate([word_misses, other_misses])
        cache_indices[misses] = self._cache.add(
            pieces.take(misses), hashes[misses], starmap(to_binaries, encoded)
        )
        return cache_indices

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one text to halve the cost, or separately if word boundaries are lost."""
        ids, _ = self._whole(pa.array([" ".join(words.to_numpy(zero_copy_only=False))]))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._whole(words)
        )


class _PieceCache:
    """Caches pieces and their ``ids`` in flat arrays, using a third of the memory of a dict."""

    def __init__(self):
        self._pieces = pa.array([""])
        self.ids = pa.array([b""])
        self._hashes = hash_strings(self._pieces)
        self._places = np.zeros(1, np.int32)

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each piece, or -1 on a miss."""
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(pc.equal(self._pieces.take(indices), pieces), indices, -1)

    def add(
        self, pieces: pa.Array, hashes: np.ndarray, ids: Iterable[pa.Array]
    ) -> np.ndarray:
        """Insert new pieces and return their cache indices."""
        order = np.argsort(hashes)
        indices = len(self.ids) + np.arange(len(pieces))
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(self._places, insertion_points, indices[order])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, *ids])
        return indices


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: a stem, and the trailing punctuation after an ASCII letter, if any."""
    data, lengths = from_binaries(words, np.uint8)
    stem_lengths = byte_lengths(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    last_bytes = (
        np.append(data, np.uint8(0))[offsets(lengths)[:-1] + stem_lengths - 1] | 0x20
    )
    stem_lengths = np.where(
        (stem_lengths > 0) & (last_bytes >= ord("a")) & (last_bytes <= ord("z")),
        stem_lengths,
        lengths,
    )
    return to_binaries(
        data, np.column_stack([stem_lengths, lengths - stem_lengths]).ravel()
    ).cast(pa.string())


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder, created lazily and reused across a job's tasks.

    The tokenizer file is read on the driver and broadcast. ``path`` defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]

    return get_encoder
