"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfproof.llm.prefix_trie import (
    compute_end_digests,
    build_message_paths,
    build_prefix_trie,
    build_turn_paths,
)
from shelfproof.llm.trie_forest import STEP_BYTES
from shelfproof.operators.ordering import HOT_GROUP_ROWS_SETTING
from shelfproof.session import with_defaults
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe

CHAT_SCHEMA = "conv_id BIGINT, messages ARRAY<STRUCT<role: STRING, text: STRING>>"
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def reference_trie(chats) -> list[tuple]:
    """Return one row per distinct prefix, with its counts and a digest of the IDs ending there."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, messages in chats:
        terminal_ids[tuple(messages)].append(conv_id)
        for depth in range(len(messages) + 1):
            ids_by_prefix[tuple(messages[:depth])].append(conv_id)
    for node in ids_by_prefix:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return [
        (
            min(conv_ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(conv_ids),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(
                (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                for descendant in subtrees[node]
                if descendant
            ),
            digest(terminal_ids[node]),
        )
        for node, conv_ids in ids_by_prefix.items()
    ]


def digest(conv_ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def normalize_trie(trie):
    nodes = trie.nodes.join(compute_end_digests(trie.ends), "node", "left")
    return nodes.drop("node", "parent").fillna(digest([]))


def assert_is_trie_of(trie, chats) -> None:
    assert_rows_equal(normalize_trie(trie), reference_trie(chats))
    nodes = {bytes(row.node): row for row in trie.nodes.collect()}
    for row in (row for row in nodes.values() if row.depth):
        parent = nodes[bytes(row.parent)]
        assert (parent.depth, parent.conv_id) == (row.depth - 1, row.parent_conv_id)


def random_chats(count: int) -> list[tuple]:
    """Generate chats: a third share a prefix, a third are duplicates, many are prefixes of others."""
    rng = random.Random(count)
    turns = [(role, text) for role in ("user", "bot") for text in ("", "hi", "né😀")]
    chats = []
    for index, conv_id in enumerate(rng.sample(range(-(10**6), 10**6), count)):
        random_turns = rng.choices(turns, k=rng.randrange(7))
        chats.append(
            (conv_id, [random_turns, turns[:3] + random_turns, turns[2:]][index % 3])
        )
    return chats


@pytest.mark.parametrize("count, slice_turns", [(600, 10**6), (600, 100), (25, 1)])
def test_trie_is_independent_of_slice_size(spark, count, slice_turns):
    chats = random_chats(count)
    paths = build_message_paths(
        with_conflicting_columns(spark.createDataFrame(chats, CHAT_SCHEMA))
    )
    trie = build_prefix_trie(paths, slice_turns)
    assert_is_trie_of(trie, chats)


def branching_chats() -> list[tuple]:
    """Generate one long chat and shorter ones that end or diverge at varying prefix depths."""
    rng = random.Random(7)
    turns = [("user", text) for text in ("", "a", "né😀")]
    chats = [rng.choices(turns, k=240), []]
    for _ in range(30):
        prefix = rng.choice(chats)[: rng.randrange(25)]
        chats.append(prefix + rng.choices(turns, k=rng.randrange(7)))
    chats += [chats[0][:12], chats[0][:12], chats[0][:60] + turns]
    return list(zip(rng.sample(range(-500, 500), len(chats)), chats))


@pytest.mark.parametrize("segment_turns, hot_rows", [(1, 10**6), (4, 10)])
def test_splits_long_conversations_into_segments(spark, segment_turns, hot_rows):
    chats = branching_chats()
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in chats
        for n, turn in enumerate(turns)
    ]
    ids_df = create_dataframe(
        spark, "conv_id BIGINT", [(conv_id,) for conv_id, _ in chats * 2] + [(None,)]
    )
    with with_defaults(spark, {HOT_GROUP_ROWS_SETTING: str(hot_rows)}):
        paths = build_turn_paths(
            create_dataframe(spark, TURN_SCHEMA, rows), ids_df, segment_turns
        )
        trie = build_prefix_trie(paths)
    assert (
        paths.selectExpr("max(length(path))").first()[0] == segment_turns * STEP_BYTES
    )
    assert_is_trie_of(trie, chats)


def test_edge_case_turns_match_reference_trie(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "bot", long_text),
        (1, None, None, None),
        (2, 1, "", ""),
        (2, 9, "bot", long_text),
    ]
    rows += [(3, 0, "a", "b:c"), (4, 0, "a:b", "c"), (5, 0, "u", "x"), (5, 0, "u", "x")]
    rows += [(None, 0, "u", "no conversation")]
    chats = [(conv_id, [("", ""), ("bot", long_text)]) for conv_id in (1, 2)]
    chats += [(3, [("a", "b:c")]), (4, [("a:b", "c")]), (5, [("u", "x")] * 2)]
    trie = build_prefix_trie(
        build_turn_paths(
            with_conflicting_columns(create_dataframe(spark, TURN_SCHEMA, rows))
        )
    )
    assert_rows_equal(normalize_trie(trie), reference_trie(chats))


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")]
    assert (
        build_turn_paths(create_dataframe(spark, TURN_SCHEMA, rows))
        .select("path")
        .distinct()
        .count()
        == 1
    )


def test_handles_very_long_and_empty_conversations(spark):
    long_chat = [("u", "ab")] * 20_000
    chats = spark.createDataFrame(
        [(1, long_chat), (2, long_chat[1:]), (3, None), (4, [])], CHAT_SCHEMA
    )
    nodes = normalize_trie(build_prefix_trie(build_message_paths(chats)))
    assert nodes.count() == 20_001
    assert_rows_equal(
        nodes.filter("depth = 0"), [(1, 0, None, 4, 1, 1, 2 * 19_999, digest([3, 4]))]
    )


def test_large_group_digest_matches_reference(spark):
    ends = spark.range(-300_000, 300_000, 3).selectExpr(
        "id AS conv_id", "X'01' AS node"
    )
    assert compute_end_digests(ends.repartition(7)).first()[1] == digest(
        range(-300_000, 300_000, 3)
    )


def test_handles_empty_input(spark):
    assert normalize_trie(
        build_prefix_trie(build_turn_paths(create_dataframe(spark, TURN_SCHEMA, [])))
    ).isEmpty()
