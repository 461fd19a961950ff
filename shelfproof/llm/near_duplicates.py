"""Cluster near-duplicate documents using SimHash fingerprints and vantage-point trees."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfproof.llm.batches import Batches
from shelfproof.llm.corpus import doc_key, filter_by_keys, configure_session
from shelfproof.llm.vantage import HALF_MASKS, ShardTree, find_component_roots
from shelfproof.operators.graph import connected_components
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.session import get_shuffle_partitions

SEED = 42
SHARD_SIZE = 250_000
MAX_SAMPLE = 2_000_000

_MIN_SHARD_SIZE = 512
_SAMPLES_PER_SHARD = 32
_HASH_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased, split on ASCII whitespace and turned into space-joined shingles.
    A bit is set if it is set in more than half of their XXH64 hashes. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint 0. The
    full word list is held in memory, even for long texts.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        values = [
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in binary_texts
        ]
        return pa.array(values, pa.int64())

    return fingerprints(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_hashes).tobytes(), "little", signed=True
    )


def find_hamming_edges(
    points: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``radius`` bits.

    ``points`` must be a materialised table of distinct ``fingerprint`` values. The trees' upper
    levels are fitted on a sample of at most ``MAX_SAMPLE`` rows, which affects only shard balance.
    Each fingerprint is replicated to every shard whose boundary it overlaps. Each shard builds the
    rest of its tree, searches the leaves exactly and returns a spanning forest instead of all pairs.
    """
    n_points = points.count()
    n_partitions = get_shuffle_partitions(points.sparkSession)
    shard_size = min(shard_size, max(_MIN_SHARD_SIZE, n_points // n_partitions))
    sample_interval = max(
        1, shard_size // _SAMPLES_PER_SHARD, -(-n_points // MAX_SAMPLE)
    )
    sample_table = (
        points.filter(F.xxhash64("fingerprint") % sample_interval == 0)
        .limit(MAX_SAMPLE)
        .toArrow()
    )
    sample = np.sort(_to_uint64(sample_table["fingerprint"]))
    leaf_size = max(1, shard_size // sample_interval)
    trees = [
        tuple(ShardTree.fit(sample, mask, radius, leaf_size)) for mask in HALF_MASKS
    ]
    trees_bc = points.sparkSession.sparkContext.broadcast(trees)

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            for tree_index, tree in enumerate(trees_bc.value):
                leaves, members = ShardTree(*tree).route(
                    _to_uint64(batch["fingerprint"])
                )
                shards = leaves.astype(np.int64) * len(HALF_MASKS) + tree_index
                yield pa.record_batch(
                    {"shard": shards, "fingerprint": members.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.sort(_to_uint64(shard["fingerprint"]))
        mask = HALF_MASKS[shard["shard"][0].as_py() % len(HALF_MASKS)]
        signed = members.view(np.int64)
        roots = signed[find_component_roots(members, mask, radius)]
        return pa.table({"a": roots[roots != signed], "b": signed[roots != signed]})

    sharded = points.select("fingerprint").mapInArrow(
        assign_shards, "shard BIGINT, fingerprint BIGINT"
    )
    by_shard = sharded.repartition(n_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(find_shard_edges, "a BIGINT, b BIGINT").distinct()


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Texts without words
    share fingerprint 0 and are linked like any others. Identical fingerprints are deduplicated
    before the search.
    """
    components = _assign_components(docs, shingle_words, max_distance, shard_size)
    return components.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. If rows tie, only one is kept.
    """
    components = _assign_components(docs, shingle_words, max_distance, shard_size)
    key_counts = components.groupBy("key", F.expr("key = first").alias("wins")).count()
    duplicate_keys = checkpoint_to_parquet(key_counts.filter("NOT wins OR count > 1"))
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    if (tied_keys := duplicate_keys.filter("wins")).isEmpty():
        return unique_docs
    tied_docs = filter_by_keys(docs, tied_keys, "left_semi")
    keyed_docs = tied_docs.select(doc_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``first``)."""
    configure_session(docs.sparkSession)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = checkpoint_to_parquet(docs.select(doc_key().alias("key"), fingerprint))
    min_key = F.expr("min_by(key, struct(key.doc_id IS NULL, key))")
    points = checkpoint_to_parquet(
        rows.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components = connected_components(
        find_hamming_edges(points, max_distance, shard_size)
    )
    members = checkpoint_to_parquet(
        points.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_keys = members.groupBy("component").agg(min_key.alias("first"))
    key_mapping = lookup(members, canonical_keys, "component").select(
        "fingerprint", "first"
    )
    labels = points.join(key_mapping, "fingerprint", "left")
    return lookup(
        rows,
        labels.selectExpr("fingerprint", "nvl(first, key) AS first"),
        "fingerprint",
    )
