"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and store one bit per language in each slot, so the AND of an n-gram's slots is a bitmask
of all languages that contain it. A text is assigned to the language with the highest hit rate,
after correcting for the false positive rate of each filter.

The hit rate of a valid text depends on the script and the training sample size: it is near 1 for
alphabets and low for scripts with thousands of characters. The score threshold is therefore
calibrated per language on held-out labelled texts.
"""

import json
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfproof.llm.batches import (
    Batches,
    byte_lengths,
    offsets,
    chunk_by_size,
    sum_per_sequence,
    split_text_batches,
)
from shelfproof.llm.corpus import (
    doc_id,
    sample_by_label,
    select_with_barrier,
    with_seen_flag,
    configure_session,
)
from shelfproof.operators.lineage import checkpoint_to_parquet

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 5)
MAX_EXAMPLES_PER_LANGUAGE = 2000
# The filters are broadcast, so cap their size. Beyond it, more n-grams raise the fill ratio.
MAX_FILTER_BYTES = 1 << 24
MAX_LANGUAGES = 1 << 13
# Minimum frequency for an n-gram to enter a language's filter, relative to its highest in any language.
MIN_RELATIVE_RATE = 0.25
# A language's score threshold is this fraction of a low quantile of its held-out scores.
CALIBRATION_MARGIN = 0.8
CALIBRATION_QUANTILE = 0.005
# Texts scoring below this fraction of their language's median are treated as mislabelled.
MISLABEL_THRESHOLD = 0.25
# Score threshold for languages with no held-out text to calibrate on.
DEFAULT_MIN_SCORE = 0.1

_TRAINING_FRACTION = 0.8
_SLOTS_PER_NGRAM = 8
_NUM_PROBES = 2
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = ord(" ")
_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``slices[plane, slot]`` has a bit for each of eight ``languages``."""

    languages: Sequence[str]
    orders: Sequence[int]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        lang_indices = range(len(self.languages))
        fill_ratios = [
            np.mean((self.slices[index // 8] >> index % 8) & 1)
            for index in lang_indices
        ]
        return np.array(fill_ratios) ** _NUM_PROBES

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the false-positive-corrected hit rate.

        The result is ``und`` with score 0 if the text is null or has no letters, or if no language
        was trained. Ties go to the language with the most training text.
        """
        fp_rates = self.false_positive_rates()
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])

        @F.arrow_udf("lang_pred STRING, score DOUBLE")
        def predict(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(fp_rates))
            best_scores = np.zeros(len(texts))
            row_sizes = byte_lengths(texts) + 64 * len(self.slices)
            for chunk in (
                chunk_by_size(row_sizes, _BATCH_BYTES) if len(fp_rates) else ()
            ):
                code_points, lengths, has_letter = _to_normalized_code_points(
                    texts[chunk]
                )
                hit_rates = self._hit_rates(code_points, lengths)
                scores = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
                scores = np.clip(scores, 0, 1) * has_letter[:, None]
                label_indices[chunk] = np.where(
                    has_letter, scores.argmax(axis=1), len(fp_rates)
                )
                best_scores[chunk] = scores.max(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), best_scores], ["lang_pred", "score"]
            )

        return predict(text)

    def _hit_rates(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the n-gram hit rate per text and language with a histogram-based popcount."""
        slot_bits = self.slices.shape[1].bit_length() - 1
        histograms = np.zeros((len(self.slices), 256 * len(lengths)), np.int64)
        for hashes, counts in _iter_ngram_hashes(code_points, lengths, self.orders):
            bin_offsets = np.repeat(256 * np.arange(len(lengths)), counts)
            slots = [
                (hashes >> shift) & ((1 << slot_bits) - 1)
                for shift in _probe_shifts(slot_bits)
            ]
            for plane, histogram in zip(self.slices, histograms):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                histogram += np.bincount(bin_offsets + masks, minlength=len(histogram))
        mask_counts = histograms.reshape(len(self.slices), len(lengths), 256)
        hits = np.hstack(mask_counts @ ((np.arange(256)[:, None] >> np.arange(8)) & 1))
        return (
            hits[:, : len(self.languages)]
            / np.maximum(mask_counts[0].sum(axis=1), 1)[:, None]
        )


def fit_filters(
    docs: DataFrame,
    max_per_language: int | None = MAX_EXAMPLES_PER_LANGUAGE,
    orders: Sequence[int] = NGRAM_ORDERS,
    slot_bits: int | None = None,
) -> LanguageFilters:
    """Fit filters on ``text``, using up to ``max_per_language`` rows per ``lang`` (None for all).

    Rows with a null id or language are ignored. Rows with duplicate ids each count towards their
    own language. Unless ``slot_bits`` is given, the filters are sized from the n-gram counts.
    Raises ``ValueError`` above ``MAX_LANGUAGES`` languages, which exceeds the number of ISO codes.
    """
    return _fit_from_examples(
        _sample_training_examples(docs, max_per_language, 1), orders, slot_bits
    )


def fit_calibrated(
    docs: DataFrame,
    max_per_language: int | None = MAX_EXAMPLES_PER_LANGUAGE,
    orders: Sequence[int] = NGRAM_ORDERS,
) -> tuple[LanguageFilters, dict[str, float]]:
    """Fit filters and calibrate a score threshold for each language.

    At least 20% of each language's rows are held out. Its threshold is calibrated on all correctly
    classified held-out texts, excluding duplicates of training texts. Smaller held-out sets get a
    wider safety margin.
    """
    examples = _sample_training_examples(docs, max_per_language, _TRAINING_FRACTION)
    filters = _fit_from_examples(examples, orders, None)
    labelled = docs.select("lang", "text").dropna()
    columns = [
        "lang",
        "xxhash64(text) AS text_hash",
        filters.identify("text").alias("found"),
    ]
    scored = with_seen_flag(select_with_barrier(labelled, *columns), examples)
    correct_holdout = scored.filter("lang = found.lang_pred AND NOT seen")
    histogram = correct_holdout.groupBy(
        "lang", F.round("found.score", 3).alias("score")
    ).count()
    median = F.expr("percentile(score, 0.5, count) OVER (PARTITION BY lang)")
    valid_scores = histogram.withColumn("median", median).filter(
        f"score >= {MISLABEL_THRESHOLD} * median"
    )
    threshold_expr = f"{CALIBRATION_MARGIN} * sum(count) / (sum(count) + 1) * percentile(score, {CALIBRATION_QUANTILE}, count)"
    thresholds = dict(
        valid_scores.groupBy("lang").agg(F.expr(threshold_expr)).collect()
    )
    return filters, dict.fromkeys(filters.languages, DEFAULT_MIN_SCORE) | thresholds


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document.

    Texts are not truncated: time is linear in length, and memory is about 60 bytes per character.
    """
    configure_session(docs.sparkSession)
    predictions = docs.select("doc_id", filters.identify("text").alias("found"))
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame, filters: LanguageFilters, min_scores: Mapping[str, float]
) -> DataFrame:
    """Keep rows whose predicted language is in ``min_scores`` and scores above its threshold.

    Rows are returned unchanged. If no language was trained, every text with a letter is kept.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    configure_session(docs.sparkSession)
    predictions = select_with_barrier(
        docs, F.struct("*").alias("row"), filters.identify("text").alias("found")
    )
    thresholds = F.from_json(F.lit(json.dumps(dict(min_scores))), "MAP<STRING, DOUBLE>")
    return predictions.filter(
        F.col("found.score") > thresholds[F.col("found.lang_pred")]
    ).select("row.*")


def _sample_training_examples(
    docs: DataFrame, max_per_language: int | None, fraction: float
) -> DataFrame:
    configure_session(docs.sparkSession)
    labelled = docs.select(doc_id(), "text", F.col("lang").alias("label"))
    return checkpoint_to_parquet(
        sample_by_label(labelled, max_per_language, fraction).select("text", "label")
    )


def _fit_from_examples(
    examples: DataFrame, orders: Sequence[int], slot_bits: int | None
) -> LanguageFilters:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 2 << 20):
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for hashes, _ in _iter_ngram_hashes(
                    *_to_normalized_code_points(texts)[:2], orders
                ):
                    ngrams, counts = pc.value_counts(hashes).flatten()
                    columns = [pa.repeat(label, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    partial_counts = examples.mapInArrow(
        count_ngrams, "lang STRING, gram BIGINT, count BIGINT"
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    lang_stats = counts.groupBy("lang").agg(
        F.sum("count").alias("total"), F.count("*").alias("grams")
    )
    lang_stats = lang_stats.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_stats:
        return LanguageFilters([], tuple(orders), np.zeros((0, 8), np.uint8))
    n_planes = -(-len(lang_stats) // 8)
    target_slots = max(
        2 * _SLOTS_PER_NGRAM * max(row.grams for row in lang_stats), 1 << 16
    )
    slot_bits = (
        slot_bits or min(target_slots, MAX_FILTER_BYTES // n_planes).bit_length() - 1
    )
    indexed_langs = [
        row.asDict() | {"number": index} for index, row in enumerate(lang_stats)
    ]
    indexed_langs = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(indexed_langs)
    )
    rate = F.col("count") / F.col("total")
    relative_rate = rate / F.max(rate).over(Window.partitionBy("gram"))
    ngram_rates = counts.join(F.broadcast(indexed_langs), "lang").withColumn(
        "relative", relative_rate
    )
    slot_mask = (1 << slot_bits) - 1
    slot_exprs = [
        f"shiftright(gram, {shift}) & {slot_mask}" for shift in _probe_shifts(slot_bits)
    ]
    set_bits = ngram_rates.filter(F.col("relative") >= MIN_RELATIVE_RATE).selectExpr(
        "number DIV 8 AS plane",
        "number % 8 AS bit",
        f"explode(array({', '.join(slot_exprs)})) AS slot",
    )
    packed_word = F.expr("bit_or(shiftleft(1L, int(8 * (slot % 8) + bit)))")
    words = set_bits.groupBy("plane", F.expr("slot DIV 8")).agg(packed_word).toArrow()
    planes, word_indices, values = (column.to_numpy() for column in words.columns)
    slices = np.zeros((n_planes, 1 << slot_bits), np.uint8)
    slices.view("<i8")[planes, word_indices] = values
    return LanguageFilters([row.lang for row in lang_stats], tuple(orders), slices)


def _probe_shifts(slot_bits: int) -> list[int]:
    return [64 - slot_bits * probe for probe in range(1, _NUM_PROBES + 1)]


def _to_normalized_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points, with a single space around each run of letters.

    Returns the code points, their count per text, and whether each text contains a letter.
    """
    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    raw_code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    char_counts = np.bincount(raw_code_points)
    char_map = np.full(len(char_counts), _SPACE, np.uint64)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    code_points = char_map.take(raw_code_points)
    starts = offsets(lengths)[:-1]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    has_letter = np.logical_or.reduceat(is_letter.take(raw_code_points), starts)
    return (
        code_points[keep_mask],
        sum_per_sequence(keep_mask, lengths, np.int64),
        has_letter,
    )


def _iter_ngram_hashes(
    code_points: np.ndarray, lengths: np.ndarray, orders: Sequence[int]
) -> Iterator:
    """For each order, yield the signed hashes and the count of the n-grams within each text."""
    hashes = np.zeros(len(code_points), np.uint64)
    in_bounds = np.ones(len(code_points), bool)
    ends = offsets(lengths)[1:]
    for order in range(1, max(orders) + 1):
        next_code_points = code_points[order - 1 :]
        hashes[: len(next_code_points)] += next_code_points
        hashes *= _HASH_MULTIPLIER
        if order == 1 and order in orders:
            is_letter = code_points != _SPACE
            yield hashes[is_letter].view(np.int64), sum_per_sequence(
                is_letter, lengths, np.int64
            )
        elif order in orders:
            yield hashes[in_bounds].view(np.int64), np.maximum(lengths - order + 1, 0)
        in_bounds[ends[lengths >= order] - order] = False
