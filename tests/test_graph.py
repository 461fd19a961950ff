import random

import pytest

from shelfproof.operators.graph import connected_components, resolve_chains
from shelfproof.operators.hierarchy import unit_ancestors, unit_systems
from shelfproof.sources.tables import SCHEMAS
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    reference_connected_components,
)

LINK_SCHEMA = "node BIGINT, next BIGINT, is_end BOOLEAN"


@pytest.mark.parametrize("length", [0, 7, 8, 64, 600])
def test_resolves_chains_of_any_length_and_drops_cycles_and_dangling_links(
    spark, length
):
    chain = [(node, node - 1, node == 0) for node in range(length + 1)]
    cycle_with_tail = [
        (-10, -11, False),
        (-11, -10, False),
        (-12, -10, False),
        (-13, -13, None),
    ]
    dangling_links = [(-20, -99, False), (-21, None, False)]
    resolved = resolve_chains(
        create_dataframe(spark, LINK_SCHEMA, chain + cycle_with_tail + dangling_links)
    )
    assert_rows_equal(resolved.rows, [(node, 0, node) for node in range(length + 1)])
    assert resolved.size == length + 1


def test_connected_components_match_reference(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1400), 400)
    edges = list(zip(path, path[1:]))
    edges += [(5000, leaf) for leaf in range(2000, 2300)]
    edges += [(rng.randint(-50, 250), rng.randint(-50, 250)) for _ in range(150)]
    edges += [(9000, 9000), edges[0], edges[0][::-1]]
    components_df = connected_components(
        create_dataframe(spark, "a BIGINT, b BIGINT", edges)
    )
    assert_rows_equal(components_df, reference_connected_components(edges).items())


def test_empty_graph_has_no_components(spark):
    assert_rows_equal(
        connected_components(create_dataframe(spark, "a BIGINT, b BIGINT", [])), []
    )


def test_any_unit_can_be_the_root(spark):
    tree = [(1, None, "", "A"), (2, 1, "", "B"), (3, 2, "", "C"), (4, 3, "", None)]
    units_df = create_dataframe(spark, SCHEMAS["org_unit"], tree)
    assert_rows_equal(unit_systems(units_df, root_id=2), [(3, 3), (4, 3)])
    assert_rows_equal(
        unit_ancestors(units_df, root_id=3),
        [(3, 0, 3, "C", 0), (4, 0, 3, "C", 1), (4, 1, 4, None, 1)],
    )
    assert_rows_equal(unit_ancestors(units_df, root_id=9), [])
