"""Score documents with a hidden Markov language model trained on the corpus by Baum-Welch.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. States emit
symbols. Every token that meets the minimum count gets a dedicated symbol, with no cap on vocabulary
size. The rest are hashed by spelling into shared symbols, whose probability is split by token count
with some mass reserved for unseen tokens. The emission table stays distributed. Only the rows for
the most frequent tokens are broadcast, which removes hot keys from the join on the remaining ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.batches import (
    Batches,
    TokenizedTexts,
    append_per_sequence,
    from_binaries,
    offsets,
    chunk_by_size,
    split_words,
    sum_per_sequence,
    split_text_batches,
    to_binaries,
    to_lists,
)
from shelfproof.llm.corpus import (
    TRAINING_SPARK_CONF,
    doc_id,
    configure_session,
    filter_top_ranked,
)
from shelfproof.llm.hmm import Hmm
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.session import with_defaults

PSEUDO_COUNT = 0.1
NUM_SHARED_SYMBOLS = 1024

_END_TOKEN = ""
_MULTIPLIER, _PRIME = 2654435761, 2**32 - 5
_TOKENS_PER_BATCH = 1 << 19
_PRIOR_TOKENS = 2000
_SEED_DOCS = 256
_SEED_SYMBOLS = 256


class EncodedCorpus(NamedTuple):
    """Checkpointed symbol sequences (``rows``) and rare-token data (``rare``), keyed by ``row``.

    Rare tokens are those that are not broadcast. They are encoded as shared symbols in ``symbols``,
    and ``asks`` lists the position (``place``) and ``symbol`` of those with a dedicated symbol.
    """

    rows: DataFrame
    rare: DataFrame


class DistributedHmm(NamedTuple):
    """An HMM whose emissions are split into a broadcast ``head`` and a distributed ``tail``.

    ``tail`` holds each remaining ``symbol``, its smoothed count ``mass`` and per-state ``emission``.
    """

    head: Hmm
    tail: DataFrame


@dataclass(frozen=True)
class Vocabulary:
    """Training ``counts`` for all tokens, with the ``frequent`` ones collected for broadcast.

    ``symbol_mass`` holds the smoothed counts of the shared symbols, followed by those of the
    frequent tokens' dedicated symbols.
    """

    counts: DataFrame
    frequent: pa.Table
    symbol_mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(
        cls, docs: DataFrame, broadcast_limit: int, min_count: int
    ) -> "Vocabulary":
        """Count the tokens in ``docs`` and collect up to ``max(broadcast_limit, 256)`` of them.

        Beyond the first 256, the rarest eighth of the symbols is never collected, so the same query
        plan runs regardless of corpus size.
        """

        def count_tokens(batches: Batches) -> Batches:
            for batch in split_text_batches(batches):
                tokens = _tokenize(batch["text"])
                freqs = np.bincount(tokens.codes, minlength=len(tokens.distinct))
                yield pa.record_batch(
                    {"token": tokens.distinct, "count": freqs}
                ).filter(freqs > 0)

        partial_counts = docs.select("text").mapInArrow(
            count_tokens, "token STRING, count BIGINT"
        )
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        counts = checkpoint_to_parquet(
            counts.withColumn("number", F.monotonically_increasing_id())
        )
        counts = counts.withColumn("rank", F.floor(16 * F.log2("count")))
        is_shared = F.col("count") < min_count
        hash_udf = F.arrow_udf(
            lambda tokens: pa.array(hash_to_shared_symbols(tokens)), "bigint"
        )
        by_symbol = counts.groupBy(
            F.when(is_shared, hash_udf("token")).otherwise(NUM_SHARED_SYMBOLS)
        )
        sizes = np.zeros((2, NUM_SHARED_SYMBOLS + 1), np.int64)
        for symbol, *stats in by_symbol.agg(F.sum("count"), F.count("*")).collect():
            sizes[:, symbol] = stats
        n_symbols = int(sizes[1, -1])
        totals = sizes.sum(axis=1).tolist()
        limit = max(min(broadcast_limit, n_symbols - n_symbols // 8), _SEED_SYMBOLS)
        frequent = filter_top_ranked(counts.drop("number"), "rank", limit)
        frequent = frequent.toArrow().sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        frequent_mass = (
            frequent.filter(pc.field("count") >= min_count)["count"].to_numpy()
            + PSEUDO_COUNT
        )
        min_rank = frequent["rank"][-1].as_py() if len(frequent) else math.inf
        in_tail = ~is_shared & (F.col("rank") < min_rank)
        symbol = F.when(
            in_tail, F.col("number") + NUM_SHARED_SYMBOLS + len(frequent_mass)
        ).alias("symbol")
        symbol_mass = np.append(
            sizes[0, :-1] + PSEUDO_COUNT * (sizes[1, :-1] + 1), frequent_mass
        )
        return cls(
            counts.select("token", "count", symbol), frequent, symbol_mass, *totals
        )

    @property
    def total_mass(self) -> float:
        """The total smoothed token count, including one unseen token."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def encode(self, docs: DataFrame) -> EncodedCorpus:
        """Encode ``text`` as a symbol sequence. ``log_counts`` sums over frequent tokens only."""
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            self.frequent.combine_chunks()
        )
        n_dedicated = len(self.symbol_mass) - NUM_SHARED_SYMBOLS

        def encode_batches(batches: Batches) -> Batches:
            frequent = frequent_bc.value
            log_counts = np.append(
                np.log10(frequent["count"].to_numpy() + PSEUDO_COUNT), 0
            )
            for batch in split_text_batches(batches):
                distinct, codes, lengths = _tokenize(batch["text"])
                rank = (
                    pc.index_in(distinct, frequent["token"])
                    .fill_null(len(frequent))
                    .to_numpy()
                )
                symbols = np.where(
                    rank < n_dedicated,
                    NUM_SHARED_SYMBOLS + rank,
                    hash_to_shared_symbols(distinct),
                )
                is_rare = (rank == len(frequent))[codes]
                n_rare = sum_per_sequence(is_rare, lengths, np.int64)
                positions = np.flatnonzero(is_rare) - np.repeat(
                    offsets(lengths)[:-1], n_rare
                )
                columns = {
                    name: batch[name] for name in ("doc_id", "held_out", "draw")
                } | {
                    "n_tokens": lengths,
                    "symbols": to_binaries(symbols.astype(np.uint32)[codes], lengths),
                    "log_counts": sum_per_sequence(log_counts[rank][codes], lengths),
                    "token": to_lists(distinct.take(codes[is_rare]), n_rare),
                    "place": to_lists(positions.astype(np.int32), n_rare),
                }
                yield pa.record_batch(columns)

        schema = """doc_id BIGINT, held_out BOOLEAN, draw BIGINT, n_tokens BIGINT, symbols BINARY,
            log_counts DOUBLE, token ARRAY<STRING>, place ARRAY<INT>"""
        hashed_docs = docs.withColumn("draw", F.xxhash64("doc_id", "text"))
        rows = hashed_docs.mapInArrow(encode_batches, schema)
        rows = checkpoint_to_parquet(
            rows.withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens = rows.selectExpr("row", "inline(arrays_zip(token, place))")
        rare_stats = (
            lookup(rare_tokens, self.counts, "token", "left")
            .groupBy("row")
            .agg(
                F.expr(
                    f"sum(log10(nvl(count, 0) + {PSEUDO_COUNT}D)) AS rare_log_counts"
                ),
                F.expr("count_if(count IS NULL) AS n_unknown"),
                F.expr(
                    "collect_list(IF(symbol IS NULL, NULL, struct(place, symbol))) AS asks"
                ),
            )
        )
        return EncodedCorpus(
            rows.drop("token", "place"), checkpoint_to_parquet(rare_stats)
        )


def compute_hmm_scores(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    iterations: int = 3,
    broadcast_limit: int = 300_000,
    min_count: int = 16,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score the full text of every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and two log10 probabilities: ``base_score`` under an add-0.1 unigram model and
    ``score`` under the HMM. Tokens seen at least ``min_count`` times get dedicated emissions. The
    default corresponds to two occurrences per state; use 1 to include every token.
    ``broadcast_limit`` caps the number of broadcast tokens and affects only rounding in the results.

    A null or empty text consists of just the end token. Duplicate rows are counted separately,
    including in training. With no training data, all symbols are equally likely. The recursions are
    vectorised across texts, so a text much longer than the rest costs about 5 microseconds per
    token in each recursion.
    """
    configure_session(docs.sparkSession)
    rows = docs.select(doc_id(), held_out.eqNullSafe(True).alias("held_out"), "text")
    with with_defaults(docs.sparkSession, TRAINING_SPARK_CONF):
        vocabulary = Vocabulary.count(
            rows.filter("NOT held_out"), broadcast_limit, min_count
        )
        encoded = vocabulary.encode(rows)
        train_corpus = encoded._replace(rows=encoded.rows.filter("NOT held_out"))
        model = fit_baum_welch(train_corpus, vocabulary, states, iterations)
    return score(encoded, vocabulary, model)


def fit_baum_welch(
    encoded: EncodedCorpus, vocabulary: Vocabulary, states: int, iterations: int
) -> DistributedHmm:
    """Fit an HMM by re-estimating it from expected counts aggregated across partitions."""
    model = _initialise_model(encoded.rows, vocabulary, states)
    prior = _PRIOR_TOKENS / vocabulary.total_mass
    for _ in range(iterations):
        (start, transitions, emissions), tail = expected_counts(encoded, model)
        emissions = emissions + prior * vocabulary.symbol_mass[:, None]
        smoothed = F.transform("emission", lambda count: count + prior * F.col("mass"))
        tail = tail.withColumn("emission", smoothed)
        model = _normalise_counts(
            DistributedHmm(Hmm(start + 1, transitions + PSEUDO_COUNT, emissions), tail)
        )
    return model


def expected_counts(encoded: EncodedCorpus, model: DistributedHmm) -> DistributedHmm:
    """Run one E-step and return the expected start, transition and emission counts.

    Each task pre-aggregates to one row per state and broadcast symbol, regardless of input size.
    """
    head_float32 = tuple(param.astype(np.float32) for param in model.head)
    head_bc = encoded.rows.sparkSession.sparkContext.broadcast(head_float32)
    n_head, n_states = model.head.emission.shape
    state_cols = [f"state_{i}" for i in range(n_states)]

    def to_record_batch(symbols: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = np.ascontiguousarray(counts.T, np.float32)
        return pa.record_batch([symbols, *columns], ["symbol", *state_cols])

    def count_partition(batches: Batches) -> Batches:
        """Yield partial counts, using negative symbol ids for start and transition counts."""
        totals = np.zeros((1 + n_states + n_head, n_states))
        for _, local_model, sequences, tail_symbols in _iter_local_models(
            batches, Hmm(*head_bc.value)
        ):
            starts, transitions, emissions = local_model.expected_counts(*sequences)
            totals[:-n_head] += np.vstack([starts, transitions])
            totals[-n_head:] += emissions[:n_head]
            yield to_record_batch(tail_symbols, emissions[n_head:])
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield to_record_batch(nonzero_rows - 1 - n_states, totals[nonzero_rows])

    schema = ", ".join(["symbol BIGINT", *(f"{name} FLOAT" for name in state_cols)])
    sequences = _with_emissions(encoded, model.tail).select(
        "n_tokens", "symbols", "joined"
    )
    partial_counts = sequences.mapInArrow(count_partition, schema)
    sum_exprs = (F.sum(name).cast("float").alias(name) for name in state_cols)
    total_counts = checkpoint_to_parquet(
        partial_counts.groupBy("symbol").agg(*sum_exprs)
    )
    head_bc.unpersist()
    symbols, *sums = total_counts.filter(F.col("symbol") < n_head).toArrow().columns
    counts = np.zeros((1 + n_states + n_head, n_states))
    counts[symbols.to_numpy() + 1 + n_states] = np.column_stack(
        [c.to_numpy() for c in sums]
    )
    # State posteriors sum to 1 per occurrence, so summing over states recovers the symbol count.
    mass_expr = f"round({' + '.join(state_cols)}) + {PSEUDO_COUNT}D AS mass"
    tail = total_counts.filter(F.col("symbol") >= n_head)
    tail = tail.selectExpr(
        "symbol", mass_expr, f"array({', '.join(state_cols)}) AS emission"
    )
    head = Hmm(counts[0], counts[1 : 1 + n_states], counts[1 + n_states :])
    return DistributedHmm(head, tail)


def score(
    encoded: EncodedCorpus, vocabulary: Vocabulary, model: DistributedHmm
) -> DataFrame:
    """Score a corpus encoded with ``vocabulary``. See ``compute_hmm_scores`` for the columns."""
    # Divide emissions by symbol mass here; each token's count is multiplied in via log_counts.
    head, tail = model
    head = head._replace(emission=head.emission / vocabulary.symbol_mass[:, None])
    tail = tail.withColumn(
        "emission", F.expr("transform(emission, chance -> chance / mass)")
    )
    head_bc = encoded.rows.sparkSession.sparkContext.broadcast(tuple(head))
    passthrough = encoded.rows.drop("symbols", "draw")
    passthrough_cols = passthrough.columns

    def score_partition(batches: Batches) -> Batches:
        for batch, local_model, sequences, _ in _iter_local_models(
            batches, Hmm(*head_bc.value)
        ):
            log_likelihoods = pa.array(local_model.log10_likelihoods(*sequences))
            yield batch.select(passthrough_cols).append_column(
                "log_paths", log_likelihoods
            )

    schema = f"{passthrough.schema.toDDL()}, log_paths DOUBLE"
    scored = _with_emissions(encoded, tail).mapInArrow(score_partition, schema)
    log_counts = "log_counts + nvl(rare_log_counts, 0)"
    return scored.join(encoded.rare.drop("asks"), "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_tokens - nvl(n_unknown, 0) AS n_known",
        f"{vocabulary.n_tokens}L AS train_tokens",
        f"{log_counts} - n_tokens * {math.log10(vocabulary.total_mass)}D AS base_score",
        f"{log_counts} + log_paths AS score",
    )


def hash_to_shared_symbols(tokens: pa.Array) -> np.ndarray:
    """MinHash each token's byte trigrams so that similar spellings tend to share a symbol."""
    data, lengths = append_per_sequence(*from_binaries(tokens, np.uint8), 0)
    padded = np.append(data, [0, 0]).astype(np.int64)
    bounds = offsets(lengths)
    hashes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * _MULTIPLIER % _PRIME
    hashes[bounds[1:] - 1] = hashes[bounds[1:] - 2] = _PRIME
    return np.minimum.reduceat(hashes, bounds[:-1]) % NUM_SHARED_SYMBOLS


def _with_emissions(encoded: EncodedCorpus, tail: DataFrame) -> DataFrame:
    """Add a ``joined`` column listing the emissions of each document's tail tokens."""
    tail_tokens = encoded.rare.select("row", F.inline("asks"))
    emissions = tail.select("symbol", F.col("emission").cast("ARRAY<FLOAT>"))
    emission_list = F.collect_list(F.struct("place", "symbol", "emission")).alias(
        "joined"
    )
    # Spark badly underestimates the size of array columns, so this side must not be broadcast.
    doc_emissions = (
        lookup(tail_tokens, emissions, "symbol")
        .repartition("row")
        .groupBy("row")
        .agg(emission_list)
    )
    return encoded.rows.join(doc_emissions.hint("merge"), "row", "left")


def _iter_local_models(batches: Batches, head: Hmm) -> Iterator[tuple]:
    """Yield ``(batch, local_model, sequences, tail_symbols)`` for each length bucket.

    The local model extends ``head`` with one symbol per tail token occurrence, and the sequences
    are remapped to match. ``tail_symbols`` holds the global id of each added symbol.
    """
    for batch in _bucket_by_length(batches):
        symbols, lengths = from_binaries(batch["symbols"], np.uint32)
        positions, tail_symbols, emissions = batch["joined"].flatten().flatten()
        starts = offsets(lengths)[pc.list_parent_indices(batch["joined"]).to_numpy()]
        symbols = symbols.copy()
        symbols[starts + positions.to_numpy()] = len(head.emission) + np.arange(
            len(tail_symbols)
        )
        tail_emissions = emissions.flatten().to_numpy().reshape(-1, len(head.start))
        local_model = head._replace(emission=np.vstack([head.emission, tail_emissions]))
        yield batch, local_model, (symbols, lengths), tail_symbols.to_numpy()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    distinct, codes, lengths = split_words(pc.ascii_lower(texts))
    tokens_with_end = pa.concat_arrays(
        [distinct, pa.array([_END_TOKEN], distinct.type)]
    )
    return TokenizedTexts(
        tokens_with_end, *append_per_sequence(codes, lengths, len(distinct))
    )


def _bucket_by_length(batches: Batches) -> Batches:
    """Bucket sequences by length so that few vectorised steps run on a nearly empty batch."""
    for batch in batches:
        sorted_batch = batch.sort_by([("n_tokens", "descending")])
        yield from (
            sorted_batch[chunk]
            for chunk in chunk_by_size(
                sorted_batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            )
        )


def _normalise_counts(counts: DistributedHmm) -> DistributedHmm:
    (start, transition, emission), tail = counts
    state_cols = [F.col("emission")[state] for state in range(len(start))]
    totals = emission.sum(axis=0) + [
        total or 0 for total in tail.agg(*map(F.sum, state_cols)).first()
    ]
    emission_probs = (
        column / total for column, total in zip(state_cols, totals.tolist())
    )
    tail = tail.withColumn("emission", F.array(*emission_probs))
    transition_probs = transition / transition.sum(axis=1, keepdims=True)
    return DistributedHmm(
        Hmm(start / start.sum(), transition_probs, emission / totals), tail
    )


def _initialise_model(
    rows: DataFrame, vocabulary: Vocabulary, states: int
) -> DistributedHmm:
    """Initialise a sticky HMM with each state biased towards one cluster of sampled documents.

    Documents are clustered by their frequencies of the most common symbols. This only serves to
    break symmetry, which would take Baum-Welch many iterations from a random initialisation.
    """
    ranks = vocabulary.frequent["rank"].to_numpy()
    mass = vocabulary.symbol_mass
    n_common = (
        np.sum(ranks > ranks[_SEED_SYMBOLS])
        if len(ranks) > _SEED_SYMBOLS
        else len(ranks)
    )
    common = slice(NUM_SHARED_SYMBOLS, min(len(mass), NUM_SHARED_SYMBOLS + n_common))

    def compute_frequencies(batches: Batches) -> Batches:
        for raw in (value.as_py() for batch in batches for value in batch["symbols"]):
            counts = np.bincount(np.frombuffer(raw, np.uint32), minlength=common.stop)
            yield pa.record_batch({"shares": pa.array([counts[common] / counts.sum()])})

    long_docs = rows.filter("n_tokens >= 50").select("symbols", "draw")
    sample = long_docs.filter(
        F.col("draw") % max(1, long_docs.count() // (2 * _SEED_DOCS)) == 0
    )
    seeds = (
        sample.orderBy("draw")
        .limit(_SEED_DOCS)
        .mapInArrow(compute_frequencies, "shares ARRAY<DOUBLE>")
    )
    rng = np.random.default_rng(0)
    emission = np.tile(mass[:, None], states)
    emission[common] *= rng.uniform(0.9, 1.1, emission[common].shape)
    if frequencies := sorted(row.shares for row in seeds.collect()):
        centroids = _fit_kmeans(np.sqrt(frequencies), states, rng)
        emission[common] = (
            0.1 * emission[common] + vocabulary.total_mass * centroids.T**2
        )
    tail = vocabulary.counts.dropna().selectExpr(
        "symbol", f"count + {PSEUDO_COUNT}D AS mass"
    )
    tail = tail.withColumn("emission", F.array_repeat("mass", states))
    head = Hmm(np.ones(states), np.eye(states) + 0.01 / states, emission)
    return _normalise_counts(DistributedHmm(head, tail))


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ initialisation and return the centroids."""

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < n_clusters:
        weights = squared_distances(centroids).min(axis=1) + 1e-12
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(10):
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return np.array(centroids)
