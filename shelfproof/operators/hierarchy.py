"""Traverse the organisation tree, allowing for any depth, extra roots, orphans and cycles."""

from pyspark.sql import DataFrame

from shelfproof.operators.graph import resolve_chains
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import broadcast_if_small

ROOT_UNIT = 1


def unit_systems(org_unit: DataFrame, root_id: int = ROOT_UNIT) -> DataFrame:
    """Map each unit (``circ_lib``) to its ``system_id``, the child of the root at or above it.

    Units that belong to no system are dropped. The result is counted, and broadcast if small.
    """
    links = org_unit.selectExpr(
        "id AS node", "parent_ou AS next", f"parent_ou = {int(root_id)} AS is_end"
    )
    chains = resolve_chains(links)
    systems = chains.rows.selectExpr("node AS circ_lib", "end_node AS system_id")
    return broadcast_if_small(systems, chains.size)


def unit_ancestors(org_unit: DataFrame, root_id: int = ROOT_UNIT) -> DataFrame:
    """Return each unit under the root with its ancestor at every ``depth``, including itself."""
    links = org_unit.selectExpr(
        "id AS node", "parent_ou AS next", f"id = {int(root_id)} AS is_end"
    )
    ancestors = resolve_chains(links, keep_path=True).rows.selectExpr(
        "node AS unit_id",
        "hops AS unit_depth",
        "posexplode(reverse(concat(array(node), path))) AS (depth, ancestor_id)",
    )
    names = org_unit.selectExpr("id AS ancestor_id", "shortname AS ancestor_shortname")
    return lookup(ancestors, names, "ancestor_id").selectExpr(
        "unit_id",
        "BIGINT(depth) AS depth",
        "ancestor_id",
        "ancestor_shortname",
        "unit_depth",
    )
