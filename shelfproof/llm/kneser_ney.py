"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), built by joining count tables.

A model is stored as one weight per n-gram: the log ratio of its interpolated probability to its
backoff-only probability, plus its log backoff weight as the context of the next word. The log
probability of a text is then its token count times the unseen-word log probability, plus the
weights of all its n-grams.

Words and n-grams are identified by 64-bit hashes. In a count table, ``w0`` is the predicted word
and ``w1``, ``w2`` and so on are the preceding words, nearest first.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfproof.llm.batches import (
    Batches,
    TokenizedTexts,
    append_per_sequence,
    hash_strings,
    offsets,
    split_words,
    sum_per_sequence,
    split_text_batches,
    to_lists,
)
from shelfproof.llm.corpus import configure_session, filter_top_ranked
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet

Normalizer = Callable[[pa.Array], pa.Array]

# Used when an order's counts of counts are too sparse to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_BROADCAST_NGRAMS = 1_500_000

_BEGIN = xxh64_intdigest(b" begin")
_END = xxh64_intdigest(b" end")
_BLOOM_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (0, 6, 12)


def extract_ngrams(
    docs: DataFrame,
    order: int,
    normalizer: Normalizer,
    stemmer: Normalizer | None = None,
) -> DataFrame:
    """Explode ``text`` into one row per token, with its context words and the other columns.

    ``normalizer`` maps words to tokens. If ``stemmer`` is given, a ``stem`` hash column is added.
    """

    def explode_tokens(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 1 << 20):
            words = split_words(batch["text"])
            tokens, lengths = _hash_with_boundary_tokens(words, normalizer)
            hash_cols = dict(
                zip(_words(0, order), _iter_lagged_tokens(tokens, lengths, order))
            )
            hash_cols |= (
                {"stem": _hash_with_boundary_tokens(words, stemmer)[0]}
                if stemmer
                else {}
            )
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            passthrough_cols = {
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "text"
            }
            signed_cols = {
                name: hashes.view(np.int64) for name, hashes in hash_cols.items()
            }
            yield pa.record_batch(passthrough_cols | signed_cols).filter(
                tokens != _BEGIN
            )

    configure_session(docs.sparkSession)
    hash_fields = [
        f"{name} BIGINT" for name in _words(0, order) + (["stem"] if stemmer else [])
    ]
    return docs.mapInArrow(
        explode_tokens, ", ".join([*_get_non_text_fields(docs), *hash_fields])
    )


def build_count_tables(
    ngrams: DataFrame, order: int, sum_cols: Sequence[str] = ()
) -> list[DataFrame]:
    """Build a checkpointed table per order, unigrams first, with ``count`` and ``sum_cols`` totals.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    words that precede the n-gram.
    """
    tables = []
    stem_cols = {"stem"}.intersection(ngrams.columns)
    for length in range(order, 0, -1):
        agg_exprs = [
            F.count("*").alias("count"),
            *(F.sum(name).alias(name) for name in sum_cols),
        ]
        ngrams = checkpoint_to_parquet(
            ngrams.groupBy(*_words(0, length), *stem_cols).agg(*agg_exprs)
        )
        tables.insert(0, ngrams)
    return tables


def discounts(table: DataFrame) -> tuple[float, float, float]:
    """Estimate the discounts for counts of one, two, and three or more."""
    count_freqs = table.selectExpr(
        *(f"count_if(count = {k})" for k in (1, 2, 3, 4))
    ).first()
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = tuple(
        k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class Stems(NamedTuple):
    """A table with the number of distinct ``words`` per ``stem``, and the stemming function."""

    table: DataFrame
    stemming: Normalizer


@dataclass(frozen=True)
class KneserNey:
    """One or more named models over the same n-grams, each stored as a column of ``weights``."""

    weights: DataFrame
    log_unseen: dict[str, float]
    order: int
    spelling: Normalizer
    stemming: Normalizer | None

    @classmethod
    def estimate(
        cls,
        tables: Sequence[DataFrame],
        scales: Mapping[str, str],
        normalizer: Normalizer,
        stems: Stems | None = None,
    ) -> "KneserNey":
        """Fit one model per entry of ``scales``, a SQL multiplier for n-gram counts and discounts.

        Unigrams back off to a uniform distribution over the vocabulary plus one unseen word. With
        ``stems``, each stem also gets an unseen word, and its words are weighted by its scale.
        """
        per_model = partial(_format_per_model, scales)
        ngrams = _apply_discounts(tables[0], 1, scales)
        sum_exprs = per_model("sum(cut_{m}) AS freed_{m}") + per_model(
            "sum(own_{m} + cut_{m}) AS total_{m}"
        )
        unigram_totals = (
            ngrams.selectExpr("count(*) + 1 AS shares", *sum_exprs).first().asDict()
        )
        unigram_totals = {name: total or 1.0 for name, total in unigram_totals.items()}
        vocab_sizes, weight_dfs = (
            dict.fromkeys(scales, unigram_totals.pop("shares")),
            [],
        )
        if stems:
            scaled_stems = stems.table.selectExpr(
                "stem", "words", *per_model("{scale} AS scale_{m}")
            )
            vocab_size_exprs = per_model(
                "nvl(sum(scale_{m} * (words + 1)), 0) + 1 AS {m}"
            )
            vocab_sizes = scaled_stems.selectExpr(*vocab_size_exprs).first()
            weight_dfs.append(
                scaled_stems.selectExpr("~stem", "words", *per_model("ln(scale_{m})"))
            )
            ngrams = lookup(ngrams, scaled_stems, "stem")
        base_probs = {
            m: (F.col(f"scale_{m}") if stems else F.lit(1)) / vocab_sizes[m]
            for m in scales
        }
        ngrams = ngrams.withColumns(
            {f"lower_{m}": prob for m, prob in base_probs.items()}
        )
        probs = _interpolate_probabilities(
            ngrams.withColumns({c: F.lit(v) for c, v in unigram_totals.items()}), scales
        )
        for order, table in enumerate(tables[1:], 2):
            probs = checkpoint_to_parquet(probs)
            ngrams = _apply_discounts(table, order, scales)
            contexts = checkpoint_to_parquet(
                ngrams.groupBy("context").agg(*map(F.expr, sum_exprs))
            )
            weight_dfs.append(probs.select("gram", "expected", *scales))
            weight_dfs.append(
                contexts.selectExpr(
                    "context", "0D", *per_model("ln(freed_{m} / total_{m})")
                )
            )
            lower_order_probs = probs.selectExpr(
                "gram AS suffix", *per_model("p_{m} AS lower_{m}")
            )
            ngrams = lookup(
                lookup(ngrams, contexts, "context"), lower_order_probs, "suffix"
            )
            probs = _interpolate_probabilities(ngrams, scales)
        unioned = reduce(
            DataFrame.union, weight_dfs, probs.select("gram", "expected", *scales)
        )
        weights = unioned.groupBy("gram").agg(
            *(F.sum(c).alias(c) for c in ["expected", *scales])
        )
        log_unseen = {
            m: math.log(
                unigram_totals[f"freed_{m}"]
                / unigram_totals[f"total_{m}"]
                / vocab_sizes[m]
            )
            for m in scales
        }
        return cls(
            checkpoint_to_parquet(weights),
            log_unseen,
            len(tables),
            normalizer,
            stems and stems.stemming,
        )

    def scorer(
        self, max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform replacing ``text`` with ``n_tokens`` and each model's log probability.

        Each text's n-grams are joined with the partitioned weights. Two size-bounded broadcasts
        remove most rows from that join without changing the result. One holds the half of the
        n-grams most likely to recur, capped at ``max_broadcast_ngrams``, which would otherwise be
        hot join keys. The other is a Bloom filter that drops most unseen n-grams.
        """
        model_names = list(self.log_unseen)
        order = self.order
        normalizer, stemmer = self.spelling, self.stemming
        ngram_count = self.weights.count()
        rank_expr = "floor(64 * log2(expected)) + (gram & 15)"
        hot_ngrams = filter_top_ranked(
            self.weights.where("expected > 0"),
            rank_expr,
            min(max_broadcast_ngrams, ngram_count // 2),
        )
        keys, *values = (
            c.to_numpy()
            for c in hot_ngrams.select("gram", *model_names).toArrow().columns
        )
        lookup_data = (
            pd.Index(keys),
            np.column_stack(values),
            self._bloom_filter(ngram_count),
        )
        lookup_broadcast = self.weights.sparkSession.sparkContext.broadcast(lookup_data)

        def score_hot_ngrams(batches: Batches) -> Batches:
            index, weights, bloom = lookup_broadcast.value
            for batch in split_text_batches(batches, 2 << 20):
                words = split_words(batch["text"])
                tokens, lengths = _hash_with_boundary_tokens(words, normalizer)
                key_cols = list(_iter_ngram_keys(tokens, lengths, order))
                key_cols += (
                    [~_hash_with_boundary_tokens(words, stemmer)[0]] if stemmer else []
                )
                ngrams = np.column_stack(key_cols).ravel()
                is_candidate = _may_contain(bloom, ngrams)
                ngrams = ngrams[is_candidate]
                candidate_counts = sum_per_sequence(
                    is_candidate, lengths * len(key_cols), np.int64
                )
                positions = index.get_indexer(ngrams.view(np.int64))
                match_counts = sum_per_sequence(
                    positions >= 0, candidate_counts, np.int64
                )
                weight_sums = sum_per_sequence(
                    weights[positions[positions >= 0]], match_counts
                )
                unmatched_ngrams = to_lists(
                    ngrams[positions < 0].view(np.int64),
                    candidate_counts - match_counts,
                )
                passthrough_cols = {
                    name: batch[name] for name in batch.schema.names if name != "text"
                }
                new_cols = {"n_tokens": lengths - 1, "rest": unmatched_ngrams} | dict(
                    zip(model_names, weight_sums.T.copy())
                )
                yield pa.record_batch(passthrough_cols | new_cols)

        def score(docs: DataFrame) -> DataFrame:
            configure_session(docs.sparkSession)
            new_fields = [
                "n_tokens BIGINT",
                "rest ARRAY<BIGINT>",
                *(f"{m} DOUBLE" for m in model_names),
            ]
            partial_scores = docs.mapInArrow(
                score_hot_ngrams, ", ".join([*_get_non_text_fields(docs), *new_fields])
            )
            partial_scores = checkpoint_to_parquet(
                partial_scores.withColumn("row", F.monotonically_increasing_id())
            )
            joined = lookup(
                partial_scores.selectExpr("row", "explode(rest) AS gram"),
                self.weights,
                "gram",
            )
            remaining_scores = joined.groupBy("row").agg(
                *(F.sum(m).alias(f"rest_{m}") for m in model_names)
            )
            log_prob_exprs = [
                f"n_tokens * {log_unseen}D + {m} + nvl(rest_{m}, 0) AS {m}"
                for m, log_unseen in self.log_unseen.items()
            ]
            passthrough_cols = docs.drop("text").columns
            return partial_scores.join(remaining_scores, "row", "left").selectExpr(
                *passthrough_cols, "n_tokens", *log_prob_exprs
            )

        return score

    def _bloom_filter(self, ngram_count: int) -> np.ndarray:
        """Build a blocked Bloom filter that sets three bits of one 64-bit word per n-gram."""
        n_blocks = min(_BLOOM_FILTER_WORDS, 1 << (ngram_count // 4).bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int((gram >> {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
        by_block = self.weights.groupBy(F.expr(f"(gram >> 32) & {n_blocks - 1}"))
        block_indices, blocks = (
            by_block.agg(F.expr(f"bit_or({mask_expr})")).toArrow().columns
        )
        bloom = np.zeros(n_blocks, np.int64)
        bloom[block_indices.to_numpy()] = blocks.to_numpy()
        return bloom.view(np.uint64)


def _format_per_model(scales: Mapping[str, str], template: str) -> list[str]:
    return [template.format(m=name, scale=scale) for name, scale in scales.items()]


def _apply_discounts(
    table: DataFrame, order: int, scales: Mapping[str, str]
) -> DataFrame:
    """Add the join keys and each model's discounted count (``own``) and discount (``cut``)."""
    d1, d2, d3_plus = discounts(table)
    discount_expr = (
        f"CASE count WHEN 1 THEN {d1}D WHEN 2 THEN {d2}D ELSE {d3_plus}D END"
    )
    return table.withColumn("discount", F.expr(discount_expr)).selectExpr(
        "*",
        f"{_key(0, order)} AS gram",
        f"{_key(1, order)} AS context",
        f"{_key(0, order - 1)} AS suffix",
        "count - discount AS expected",
        *_format_per_model(scales, "(count - discount) * ({scale}) AS own_{m}"),
        *_format_per_model(scales, "discount * ({scale}) AS cut_{m}"),
    )


def _interpolate_probabilities(
    ngrams: DataFrame, scales: Mapping[str, str]
) -> DataFrame:
    """Compute each n-gram's probability ``p`` and its log ratio to the backoff-only probability."""
    return ngrams.selectExpr(
        "gram",
        "expected",
        *_format_per_model(scales, "log1p(own_{m} / (freed_{m} * lower_{m})) AS {m}"),
        *_format_per_model(
            scales, "(own_{m} + freed_{m} * lower_{m}) / total_{m} AS p_{m}"
        ),
    )


def _may_contain(bloom: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    blocks = bloom.take(((ngrams >> 32) & (len(bloom) - 1)).view(np.int64))
    all_bits_set = 1
    for shift in _BLOOM_FILTER_SHIFTS:
        all_bits_set &= blocks >> ((ngrams >> shift) & 63)
    return all_bits_set.astype(bool)


def _hash_with_boundary_tokens(
    words: TokenizedTexts, normalizer: Normalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and token count of each text, including begin and end tokens."""
    hashes = hash_strings(normalizer(words.distinct))
    tokens, lengths = append_per_sequence(hashes[words.codes], words.lengths, _END)
    return np.insert(tokens, offsets(lengths)[:-1], _BEGIN), lengths + 1


def _iter_lagged_tokens(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the tokens at lags 0 to ``order - 1``, left-padding each text with begin tokens."""
    for _ in range(order):
        yield tokens
        tokens = np.roll(tokens, 1)
        tokens[offsets(lengths)[:-1]] = _BEGIN


def _iter_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, shortest first. Must match ``_key``."""
    key = 0
    for lag, hashes in enumerate(_iter_lagged_tokens(tokens, lengths, order)):
        key = key ^ ((hashes << lag) | (hashes >> (-lag % 64)))
        yield key


def _key(start: int, stop: int) -> str:
    """Build the SQL key of words ``[start, stop)``: the XOR of their hashes rotated by position."""
    rotated_hashes = [
        f"(({w} << {n}) | ({w} >>> {-n % 64}))"
        for n, w in enumerate(_words(start, stop))
    ]
    return " ^ ".join(rotated_hashes) or "0L"


def _words(start: int, stop: int) -> list[str]:
    return [f"w{lag}" for lag in range(start, stop)]


def _get_non_text_fields(docs: DataFrame) -> list[str]:
    return [f"{name} {dtype}" for name, dtype in docs.dtypes if name != "text"]
