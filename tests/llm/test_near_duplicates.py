import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfproof.llm import queries
from shelfproof.llm.near_duplicates import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from shelfproof.llm.vantage import HALF_MASKS, ShardTree, find_close_pairs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    reference_connected_components,
    stored,
)


def reference_fingerprint(text) -> int:
    words = split_lowercase_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> set:
    unsigned = points.view(np.uint64)
    a, b = np.nonzero(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius, 1)
    )
    return set(zip(points[a].tolist(), points[b].tolist()))


def reference_components(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    component_map = reference_connected_components(
        brute_force_close_pairs(np.unique(np.array(fingerprints, np.uint64)), 3)
    )
    components = [
        component_map.get(fingerprint, fingerprint) for fingerprint in fingerprints
    ]
    doc_components = sorted(
        (row[0], component)
        for row, component in zip(rows, components)
        if row[0] is not None
    )
    min_doc_ids = {component: doc_id for doc_id, component in reversed(doc_components)}
    return [
        (row[0], fingerprint, min_doc_ids.get(component))
        for row, fingerprint, component in zip(rows, fingerprints, components)
    ]


def clustered_points() -> np.ndarray:
    """Generate random points, near-neighbor chains and a dense cluster sharing its upper 32 bits."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**64, 1500, np.uint64).tolist()
    for _ in range(2000):
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(points + rng.integers(0, 2**14, 900).tolist(), np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_pairs_from_overlapping_shards_match_brute_force(radius):
    points = clustered_points()
    pairs = set()
    max_shard_size = 0
    for half_mask in HALF_MASKS:
        shards, routed = ShardTree.fit(points[::9], half_mask, radius, 100).route(
            points
        )
        for shard_points in (routed[shards == shard] for shard in np.unique(shards)):
            max_shard_size = max(max_shard_size, len(shard_points))
            for a, b in find_close_pairs(shard_points, half_mask, radius):
                pairs |= set(zip(shard_points[a].tolist(), shard_points[b].tolist()))
    assert (
        pairs == brute_force_close_pairs(points, radius)
        and max_shard_size < len(points) / 3
    )


def test_tree_with_many_shards_is_compact_and_colocates_close_pairs():
    rng = np.random.default_rng(0)
    tree = ShardTree.fit(
        rng.integers(0, 2**64, 20_000, np.uint64), HALF_MASKS[0], 3, 32
    )
    assert len(tree.inner) > 3000
    assert sum(field.nbytes for field in (tree.inner, *tree.splits)) == 22 * len(
        tree.inner
    )
    points = rng.integers(0, 2**64, 20_000, np.uint64)
    neighbors = points ^ (np.uint64(1) << rng.integers(0, 32, len(points), np.uint64))
    a, b = (
        {*zip(shards, routed >> 32)}
        for shards, routed in map(tree.route, (points, neighbors))
    )
    assert {upper_bits for _, upper_bits in a & b} == set(points >> 32) and len(
        a
    ) < 5 * len(points)


def test_hamming_edges_preserve_components_without_listing_all_pairs(spark):
    points = clustered_points().view(np.int64)
    fingerprints_df = create_dataframe(
        spark, "fingerprint BIGINT", [(value,) for value in points.tolist()]
    )
    edges = find_hamming_edges(fingerprints_df, 3, shard_size=300).collect()
    pairs = brute_force_close_pairs(points, 3)
    assert (
        reference_connected_components(edges) == reference_connected_components(pairs)
        and len(edges) < len(pairs) / 2
    )


def test_edge_case_fingerprints_and_components_match_reference(spark):
    long_text = generate_text("original", 4000)
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(3),
        (70, long_text, None),
        (60, f"{long_text.upper()} more", None),
    ]
    expected = reference_components(rows)
    assert expected[-2][2] == 60
    expected_signed = [
        (doc_id, value - (value >> 63 << 64), component)
        for doc_id, value, component in expected
    ]
    assert_rows_equal(find_near_duplicates(documents(spark, rows)), expected_signed)


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    duplicates = [
        (doc_id, generate_text("copied"), "north")
        for doc_id in [None, *range(100, 400)]
    ]
    expected = [
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[3:9],
        *EDGE_CASE_ROWS[10:],
        duplicates[1],
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + duplicates)
    )
    assert_rows_equal(deduplicated_df, documents(spark, expected).collect())


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_components_match_brute_force(spark, sample):
    expected = reference_components(
        [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert_rows_equal(queries.simhash_components(spark, sample), expected_hex)
