import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfproof.llm import queries
from shelfproof.llm.linear_grouping import (
    Run,
    pack_best_fit,
    split_into_equal_groups,
    consolidate_free_space,
    plan_sequences,
)
from shelfproof.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    unpack_token_ids,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe

HISTOGRAMS = st.dictionaries(st.integers(1, 100), st.integers(1, 30) | st.just(10**9))


def assert_gapless(packed_rows, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=150, deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([0.04, 0.2, 0.5]))
def test_plan_assigns_each_chunk_once_within_capacity(histogram, epsilon):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 100, epsilon):
        assert (
            0
            < sum(length * per_sequence for length, per_sequence in run.contents)
            == 100 - run.free
            <= 100
        )
        for length, per_sequence in run.contents:
            assigned_counts[length] += per_sequence * run.count
    assert assigned_counts == histogram


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 50)))
def test_best_fit_on_runs_matches_per_chunk_best_fit(lengths):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_spaces if space >= length), default=50)
        if best_fit < 50:
            free_spaces.remove(best_fit)
        free_spaces.append(best_fit - length)
    runs = pack_best_fit([], Counter(lengths), 50)
    assert [run.free for run in runs for _ in range(run.count)] == sorted(free_spaces)


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the exact optimum by minimizing (sequence count, last sequence length) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        subproblems = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(lengths)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, used + length) if used + length <= capacity else (n + 1, length)
                for (n, used), length in subproblems
            )
        )
    return best[-1][0]


def test_small_plans_are_almost_always_optimal():
    rng, optimality_gaps = random.Random(0), Counter()
    for _ in range(200):
        lengths = [rng.randint(1, rng.choice([40, 60, 100])) for _ in range(11)]
        num_sequences = sum(
            run.count for run in plan_sequences(Counter(lengths), 100, 0.04)
        )
        optimality_gaps[num_sequences - optimal_sequence_count(lengths, 100)] += 1
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 194


def test_groups_have_equal_cardinality_and_round_up():
    groups = split_into_equal_groups({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(group) for size, group in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


def test_planner_outperforms_best_fit_on_adversarial_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(run.count for run in pack_best_fit([], histogram, 100)) == 1100
    assert sum(run.count for run in plan_sequences(histogram, 100, 0.1)) == 900


def test_chunk_swaps_consolidate_fragmented_free_space():
    runs = [Run(2, ((60, 1), (38, 1)), 5), Run(3, ((57, 1), (40, 1)), 3)]
    assert sorted(consolidate_free_space(runs, usable=4)) == [
        Run(0, ((60, 1), (40, 1)), 3),
        Run(2, ((60, 1), (38, 1)), 2),
        Run(5, ((57, 1), (38, 1)), 3),
    ]


@pytest.mark.parametrize("copies", [1, 1_000_003])
def test_plan_is_near_optimal_and_compact_regardless_of_chunk_count(copies):
    rng = random.Random(0)
    length_counts = Counter(
        min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(40_000)
    )
    histogram = {length: n * copies for length, n in length_counts.items()}
    plan = plan_sequences(histogram, 2048, 0.04)
    lower_bound = sum(length * n for length, n in histogram.items()) / 2048
    assert sum(run.count for run in plan) <= lower_bound * 1.0005
    assert len(plan) < 30_000


def test_documents_round_trip_through_packed_sequences(spark):
    boundary_rows = [(500 + n, "a " * n, None) for n in (254, 255, 256, 511)]
    rows = EDGE_CASE_ROWS + generate_corpus(10, 40) + boundary_rows
    packed_df = pack_sequences(
        chunk_documents(documents(spark, rows), 256, end_id=0), 256
    )
    chunks = packed_df.collect()
    assert_gapless(chunks, 256)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], *sequences[row.sequence_id][row.offset :][: row.length])
        for row in chunks
    ]
    encoded = [(doc_id, [*reference_token_ids(text), 0]) for doc_id, text, _ in rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start // 256, start, *ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )


def test_duplicate_rows_get_distinct_slots_and_preserve_columns(spark):
    chunks_df = (
        with_conflicting_columns(spark.range(999))
        .drop("id")
        .withColumn("length", F.lit(3))
    )
    packed_rows = pack_sequences(chunks_df, 10).collect()
    assert_gapless(packed_rows, 10)
    assert len({row.sequence_id for row in packed_rows}) == 333
    assert [(row.rank, row.row) for row in packed_rows] == [("extra", "extra")] * 999


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_sequences(
        chunk_documents(documents(spark, []), 8, end_id=0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_dataframe(spark, "length BIGINT", [(0,), (8,), (9,), (None,)]), 8
        )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample):
    packed_rows = queries.packed_sequences(spark, sample).collect()
    assert_gapless(packed_rows, 2048)
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert len({row.sequence_id for row in packed_rows}) <= lower_bound * 1.005
