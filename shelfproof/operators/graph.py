"""Chain resolution and connected components, in a logarithmic number of iterations."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint, checkpoint_to_parquet

# Each iteration multiplies the distance covered by this factor. Organisation trees need only one.
STRIDE = 8


class ResolvedChains(NamedTuple):
    """The nodes that resolved to an end node, and their row count."""

    rows: DataFrame
    size: int


def resolve_chains(links: DataFrame, keep_path: bool = False) -> ResolvedChains:
    """Resolve every node to the end of its chain using pointer jumping.

    ``links`` has one row per ``node``, with its ``next`` node and an ``is_end`` flag. It is read
    several times, so it should be cheap to compute. The result has ``node``, ``end_node`` and
    ``hops``, plus the ``path`` of subsequent nodes if ``keep_path`` is set. Nodes that lead to a
    missing node or a cycle are dropped.
    """
    state = links.selectExpr(
        "node",
        "IF(is_end, node, next) AS end_node",
        "IF(is_end, 0L, 1L) AS hops",
        "coalesce(is_end, false) AS arrived",
        *(["IF(is_end, array(), array(next)) AS path"] if keep_path else []),
    )
    hop_limit = 1
    while True:
        hop_limit *= STRIDE
        state = checkpoint(_jump_pointers(state))
        n_resolved, max_hops = (
            state.filter("arrived").selectExpr("count(*)", "max(hops)").first()
        )
        # Chains below the limit are resolved. A longer one would have a suffix of hop_limit - 1 hops.
        if max_hops != hop_limit - 1:
            return ResolvedChains(state.filter("arrived").drop("arrived"), n_resolved)
        state = checkpoint_to_parquet(state)


def _jump_pointers(state: DataFrame) -> DataFrame:
    aliases = [f"step_{i}" for i in range(STRIDE)]
    columns = [
        f"{aliases[0]}.node",
        f"{aliases[-1]}.end_node",
        f"{' + '.join(f'{alias}.hops' for alias in aliases)} AS hops",
        f"{aliases[-1]}.arrived",
    ]
    if "path" in state.columns:
        columns.append(
            f"concat({', '.join(f'{alias}.path' for alias in aliases)}) AS path"
        )
    joins = " ".join(
        f"JOIN {{state}} {alias} ON {prev_alias}.end_node = {alias}.node"
        for prev_alias, alias in zip(aliases, aliases[1:])
    )
    query = f"SELECT {', '.join(columns)} FROM {{state}} {aliases[0]} {joins}"
    return state.sparkSession.sql(query, state=state)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node of its ``component``.

    Each iteration links every node to its minimum neighbour and contracts the resulting trees into
    their roots, then repeats on the edges between different roots. Self-loops are ignored.
    """
    remaining = checkpoint_to_parquet(edges.select("a", "b").filter("a != b"))
    labels = roots = _find_local_min_roots(remaining)
    while True:
        root_pairs = lookup(remaining, roots.toDF("a", "root_a"), "a")
        root_pairs = lookup(root_pairs, roots.toDF("b", "root_b"), "b").filter(
            "root_a != root_b"
        )
        remaining = checkpoint_to_parquet(
            root_pairs.selectExpr("root_a AS a", "root_b AS b").distinct()
        )
        if remaining.isEmpty():
            return labels
        roots = _find_local_min_roots(remaining)
        remapped = lookup(labels, roots.toDF("component", "root"), "component", "left")
        labels = checkpoint_to_parquet(
            remapped.selectExpr("node", "coalesce(root, component) AS component")
        )


def _find_local_min_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the local minimum reached by repeatedly following the minimum neighbour."""
    links = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min("neighbour").alias("next"))
        .selectExpr("node", "next", "next > node AS is_end")
    )
    return resolve_chains(checkpoint_to_parquet(links)).rows.selectExpr(
        "node", "end_node AS component"
    )
