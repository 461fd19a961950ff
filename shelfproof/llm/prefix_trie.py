"""Build a prefix trie of conversations to measure the storage saved by prefix sharing.

Each conversation is encoded as a path of 16 bytes per turn, so no text is shuffled. Paths are
deduplicated and range-partitioned into balanced slices, even when many share a prefix, and each
slice builds its own forest. Only the few nodes that span a slice boundary are then incomplete.
Those hold partial subtree totals and are merged across slices.

A long conversation is split into segments. Each is a separate path rooted at its stem, the node
where the previous segment ends. A node ID is the XOR of one hash per segment, so all stems come
from a single running XOR and no step depends on the depth of the trie.
"""

import hashlib
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfproof.llm.batches import Batches
from shelfproof.llm.corpus import configure_session
from shelfproof.llm.trie_forest import (
    HASH_BYTES,
    LENGTH_BYTES,
    NODE_ID_BYTES,
    STEP_BYTES,
    Forest,
    TriePath,
)
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.ordering import (
    has_hot_group,
    running_count,
    running_sum,
    running_xor,
    scan_groups,
)

TURNS_PER_SLICE = 500_000
TURNS_PER_SEGMENT = 1024

_TAIL_COLUMNS = ["n_children", "more_leaves", "saved_chars"]
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
_FOREST_SCHEMA = f"""node BINARY, parent BINARY, parent_conv_id BIGINT, is_open BOOLEAN, conv_id BIGINT,
    depth BIGINT, {', '.join(f'{name} BIGINT' for name in _COUNT_COLUMNS)}"""
_ID_RANGE_BITS = 16
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has an ID ``node``, a ``parent`` (null for the root), a ``depth`` and ``n_children``.
    ``conv_id`` and ``parent_conv_id`` are the minimum conversation IDs passing through the node and
    its parent, and ``n_convs`` counts the conversations passing through it. ``n_leaves`` counts the
    leaves in its subtree, including itself, and ``saved_chars`` the code points saved in that
    subtree by storing text once instead of per conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_message_paths(chats: DataFrame) -> DataFrame:
    """Encode each row as one segment from the ``role`` and ``text`` of its ``messages``.

    A null role, text or messages array is treated as empty. Duplicate rows are counted separately.
    """
    encoded_turns = F.transform(
        "messages", lambda message: _encode_turn(message["role"], message["text"])
    )
    start = F.lit(0).cast("bigint").alias("start")
    segments = _with_segment_hashes(
        chats.select(
            F.col("conv_id").cast("bigint"), start, _encode_path(encoded_turns)
        )
    )
    return _with_node_ids(
        segments.selectExpr("*", "high AS end_high", "low AS end_low"), is_last="true"
    )


def build_turn_paths(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Encode rows of ``turn``, ``role`` and ``text`` as segments of up to ``turns_per_segment`` turns.

    Null turns sort first, and ties are broken by hash. A duplicate row counts as an additional
    turn. A null role or text is treated as empty. Conversations in ``conv_ids`` are included even
    if they have no turns. A long conversation is never collected into one row, and the turns of a
    hot key are numbered in slices.
    """
    if turns_per_segment < 1:
        raise ValueError(f"a segment must hold a turn: {turns_per_segment}")
    configure_session(turns.sparkSession)
    conv_id = F.col("conv_id").cast("bigint")
    encoded_turn = F.unhex(_encode_turn(F.col("role"), F.col("text")))
    encoded_turns = turns.select(conv_id, "turn", encoded_turn.alias("step"))
    if conv_ids is not None:
        encoded_turns = encoded_turns.unionByName(
            conv_ids.select(conv_id).distinct(), allowMissingColumns=True
        )
    encoded_turns = checkpoint_to_parquet(encoded_turns.where("conv_id IS NOT NULL"))
    is_skewed = has_hot_group(encoded_turns, ["conv_id"])
    turn_number = running_count("step IS NOT NULL")
    numbered_turns = scan_groups(
        encoded_turns, ["conv_id"], ["turn", "step"], is_skewed, place=turn_number
    )
    # Follow each full segment with another, possibly empty, so a stem includes all its conversations.
    current_start = (
        f"IF(place > 0, place - 1 - (place - 1) % {turns_per_segment}, NULL)"
    )
    next_start = f"IF(place % {turns_per_segment} = 0, place, NULL)"
    collected_turns = F.expr(
        "collect_list(struct(place, IF(place > start, hex(step), NULL) AS step))"
    )
    segments = (
        numbered_turns.selectExpr(
            "*", f"explode(array({current_start}, {next_start})) AS start"
        )
        .where("start IS NOT NULL")
        .groupBy("conv_id", "start")
        .agg(_encode_path(F.sort_array(collected_turns)["step"]))
    )
    end_hashes = {f"end_{half}": running_xor(half) for half in ("high", "low")}
    hashed_segments = scan_groups(
        _with_segment_hashes(segments), ["conv_id"], ["start"], is_skewed, **end_hashes
    )
    return _with_node_ids(
        hashed_segments, is_last=f"length(path) < {turns_per_segment * STEP_BYTES}"
    )


def build_prefix_trie(
    paths: DataFrame, turns_per_slice: int = TURNS_PER_SLICE
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of ``paths``, including the empty prefix.

    The paths must come from a single call to ``build_turn_paths`` or ``build_message_paths``. Rows
    with a null ID are dropped. If there are no conversations, the trie has no root. Each task holds
    about ``turns_per_slice`` nodes, or one segment's nodes if that is more, regardless of text
    length.
    """
    configure_session(paths.sparkSession)
    paths = checkpoint_to_parquet(paths.where("conv_id IS NOT NULL"))
    tail_segments = paths.where("start > 0")
    tail_counts = (
        None
        if tail_segments.isEmpty()
        else checkpoint_to_parquet(
            _aggregate_tail_counts(tail_segments, turns_per_slice)
        )
    )
    nodes = _nodes(paths.where("start = 0"), tail_counts, turns_per_slice)
    if tail_counts is not None:
        # Slices are balanced by row count, so keep long tail segments separate from short chats.
        nodes = nodes.union(
            _nodes(tail_segments, tail_counts, turns_per_slice).where(
                "parent IS NOT NULL"
            )
        )
    return PrefixTrie(nodes, paths.where("is_last").select("conv_id", "node"))


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Return each ``node`` in ``ends`` with ``ends_sha256``, the hash of its sorted, comma-joined IDs.

    Hashing is sequential, so ID ranges are serialized in parallel and then streamed through the
    hash in ascending order, without holding all of a node's IDs in memory.
    """

    def compute_digests(batches: Batches) -> Batches:
        def hash_id_ranges(node: bytes, id_ranges) -> dict:
            hasher = hashlib.sha256()
            for index, (_, ids) in enumerate(id_ranges):
                hasher.update(b"," + ids if index else ids)
            return {"node": node, "ends_sha256": hasher.hexdigest()}

        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (hash_id_ranges(*group) for group in groupby(rows, itemgetter(0)))
        for digest_batch in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(digest_batch))

    serialized_ids = F.expr(
        "binary(array_join(sort_array(collect_list(conv_id)), ',')) AS ids"
    )
    id_ranges = ends.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ).agg(serialized_ids)
    sorted_ranges = id_ranges.repartition("node").sortWithinPartitions("node", "range")
    return sorted_ranges.select("node", "ids").mapInArrow(
        compute_digests, "node BINARY, ends_sha256 STRING"
    )


def _encode_turn(role: Column, text: Column) -> Column:
    """Hex-encode a turn's hash and text length. The role is length-prefixed to avoid ambiguity."""
    role = F.nvl(role, F.lit(""))
    text = F.nvl(text, F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    length = F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")
    return F.concat(F.substring(digest, 1, 2 * HASH_BYTES), length)


def _encode_path(encoded_turns: Column) -> Column:
    return F.unhex(F.concat_ws("", encoded_turns)).alias("path")


def _with_segment_hashes(segments: DataFrame) -> DataFrame:
    """Add the ``high`` and ``low`` halves of the hash XORed into the node ID (zero if the segment is empty)."""
    digest = f"sha2(concat({_pack_bytes_sql('start')}, path), 256)"
    hash_half_sql = f"IF(length(path) = 0, 0L, bigint(conv(substr({digest}, {{}}, 16), 16, -10)))".format
    return segments.selectExpr(
        "*", f"{hash_half_sql(1)} AS high", f"{hash_half_sql(17)} AS low"
    )


def _with_node_ids(segments: DataFrame, is_last: str) -> DataFrame:
    """Add the IDs of each segment's ``stem``, at depth ``start``, and the ``node`` its ``path`` ends at."""
    return segments.selectExpr(
        "conv_id",
        f"{_pack_bytes_sql('end_high ^ high', 'end_low ^ low')} AS stem",
        "start",
        "path",
        f"{_pack_bytes_sql('end_high', 'end_low')} AS node",
        f"{is_last} AS is_last",
    )


def _pack_bytes_sql(*exprs: str) -> str:
    hex_parts = ", ".join(f"lpad(hex({expr}), 16, '0')" for expr in exprs)
    return f"unhex(concat({hex_parts}))"


def _aggregate_tail_counts(tail_segments: DataFrame, turns_per_slice: int) -> DataFrame:
    """Aggregate the counts that ``tail_segments`` (``start > 0``) contribute to each stem ``node``.

    The counts of a stem's own segments are assigned to its minimum conversation ID. Each
    conversation then takes a reverse running sum of its assigned counts, so summing over a stem's
    conversations counts its whole subtree exactly once.
    """
    stems = _nodes(tail_segments, None, turns_per_slice).where("parent IS NULL")
    stem_counts = stems.selectExpr(
        "node AS stem",
        "conv_id",
        "n_children",
        "n_leaves - 1 AS leaves",
        "saved_chars AS chars",
    )
    assigned_counts = tail_segments.select("stem", "conv_id", "start").join(
        stem_counts, ["stem", "conv_id"], "left"
    )
    running_sums = {
        "more_leaves": running_sum("leaves"),
        "saved_chars": running_sum("chars"),
    }
    suffix_sums = scan_groups(
        assigned_counts.fillna(0), ["conv_id"], [F.desc("start")], **running_sums
    )
    return suffix_sums.groupBy(F.col("stem").alias("node")).agg(
        *(F.sum(name).alias(name) for name in _TAIL_COLUMNS)
    )


def _nodes(
    paths: DataFrame, tail_counts: DataFrame | None, turns_per_slice: int
) -> DataFrame:
    """Build the trie nodes for ``paths``, plus an extra parentless node for each stem."""
    n_turns = paths.selectExpr(f"nvl(sum(length(path)), 0) DIV {STEP_BYTES}").first()[0]
    n_slices = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        -(-n_turns // turns_per_slice),
    )
    distinct_paths = paths.groupBy(
        F.concat("stem", "path").alias("route"), "start", "node"
    ).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    if tail_counts is None:
        distinct_paths = distinct_paths.withColumns(
            dict.fromkeys(_TAIL_COLUMNS, F.lit(0))
        )
    else:
        distinct_paths = distinct_paths.join(tail_counts, "node", "left").fillna(
            0, _TAIL_COLUMNS
        )
    # Checkpoint to pin the range boundaries, which are resampled every time the sort is planned.
    partitioned_paths = distinct_paths.drop("node").repartitionByRange(
        n_slices, "route"
    )
    sliced_paths = checkpoint_to_parquet(
        partitioned_paths.withColumn("slice", F.spark_partition_id())
    )
    return _merge_forests(checkpoint_to_parquet(_build_forests(sliced_paths, n_slices)))


def _build_forests(sliced_paths: DataFrame, n_slices: int) -> DataFrame:
    """Build the nodes of each slice. ``parent_conv_id`` is null where the parent ``is_open``."""
    schema = to_arrow_schema(StructType.fromDDL(_FOREST_SCHEMA))

    def build_forest(slice_table: pa.Table, boundary_table: pa.Table) -> pa.Table:
        path_columns = (
            slice_table.sort_by("route")
            .select(["route", "start", *TriePath._fields[1:]])
            .to_pydict()
        )
        neighbours = [
            boundary_table[side][0].as_py() or b"" for side in ("before", "after")
        ]
        nodes = []
        by_stem = groupby(
            zip(*path_columns.values()), lambda row: (row[0][:NODE_ID_BYTES], row[1])
        )
        for (stem, start), stem_rows in by_stem:
            paths = [
                TriePath(route[NODE_ID_BYTES:], *counts)
                for route, _, *counts in stem_rows
            ]
            boundary_paths = (
                route[NODE_ID_BYTES:] if route.startswith(stem) else None
                for route in neighbours
            )
            nodes.extend(Forest(stem, start, paths, *boundary_paths))
        parents = [node.parent for node in nodes]
        columns = [
            [node.name for node in nodes],
            [parent and parent.name for parent in parents],
            [
                parent.conv_id if parent and not parent.is_open else None
                for parent in parents
            ],
            *(list(map(attrgetter(name), nodes)) for name in schema.names[3:]),
        ]
        return pa.table(columns, schema=schema)

    slice_window = Window.orderBy("slice")
    boundaries = sliced_paths.groupBy("slice").agg(
        F.lag(F.max("route")).over(slice_window).alias("before"),
        F.lead(F.min("route")).over(slice_window).alias("after"),
    )
    grouped_paths, grouped_boundaries = (
        df.toDF(*df.columns).repartitionById(n_slices, "slice").groupBy("slice")
        for df in (sliced_paths, boundaries)
    )
    return grouped_paths.cogroup(grouped_boundaries).applyInArrow(
        build_forest, _FOREST_SCHEMA
    )


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Sum the partial counts of open nodes and fill in ``parent_conv_id`` for their children."""
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    ]
    merged_nodes = (
        forests.where("is_open").groupBy("node", "parent", "depth").agg(*aggregations)
    )
    unresolved_children = forests.where(
        "NOT is_open AND parent_conv_id IS NULL"
    ).select(*merged_nodes.columns)
    parent_conv_ids = merged_nodes.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    resolved_nodes = lookup(
        unresolved_children.union(merged_nodes), parent_conv_ids, "parent", "left"
    )
    columns = ["node", "parent", "conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS]
    return (
        forests.where("parent_conv_id IS NOT NULL")
        .select(*columns)
        .unionByName(resolved_nodes)
    )
