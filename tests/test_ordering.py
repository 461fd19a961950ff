import random
from itertools import accumulate, groupby
from operator import xor

import pytest
from pyspark.sql import functions as F

from shelfproof.operators import ordering
from tests.support import assert_rows_equal, create_dataframe, settings

SCHEMA = "team BIGINT, step BIGINT, value STRING"


@pytest.fixture(scope="module")
def rows():
    """Return one hot group and several small ones. Some partitions have only null values."""
    rng = random.Random(5)
    return [
        (
            rng.choice([5] * 30 + list(range(10))),
            step,
            f"v{step}" if step % 97 == 3 else None,
        )
        for step in rng.sample(range(400), 400)
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_group_scans_match_sequential_reference(spark, rows, sliced):
    expected_rows = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (r[0], -r[1])), key=lambda r: r[0]
    ):
        group_rows, last_value = list(group_rows), None
        steps = [None, *(row[1] for row in group_rows), None]
        for i, row in enumerate(group_rows):
            last_value = row[2] or last_value
            expected_rows.append(
                (*row, i + 1, len(group_rows), steps[i], steps[i + 2], last_value)
            )
    result_df = ordering.scan_groups(
        create_dataframe(spark, SCHEMA, rows),
        ["team"],
        [F.desc("step")],
        sliced,
        number=ordering.row_number(),
        size=ordering.group_size(),
        before=ordering.lag("step"),
        after=ordering.lead("step"),
        seen=ordering.last_non_null("value"),
    )
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_carry_across_partition_boundaries(spark, rows, sliced):
    expected_rows = []
    for team, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        steps = [row[1] for row in group_rows]
        expected_rows += [
            (team, *row)
            for row in zip(steps, accumulate(steps), accumulate(steps, xor))
        ]
    scans = {
        "total": ordering.running_sum("step"),
        "bits": ordering.running_xor("step"),
    }
    df = create_dataframe(spark, SCHEMA, rows).drop("value")
    assert_rows_equal(
        ordering.scan_groups(df, ["team"], ["step"], sliced, **scans), expected_rows
    )


def test_hot_group_is_detected_and_split_across_partitions(spark, rows):
    df = create_dataframe(spark, SCHEMA, rows)
    assert not ordering.has_hot_group(df, ["team"])
    with settings(spark, {ordering.HOT_GROUP_ROWS_SETTING: "10"}):
        assert ordering.has_hot_group(df, ["team"])
        assert not ordering.has_hot_group(df, ["step"])
    partition_sizes_df = (
        ordering.range_partition_rows(df, ["team", "step"]).groupBy("_slice").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < len(rows) / 4


@pytest.mark.parametrize("limit", [0, 2, 5000])
def test_top_n_per_group(spark, rows, limit):
    groups = (
        list(group_rows)
        for _, group_rows in groupby(sorted(rows), key=lambda row: row[0])
    )
    expected_rows = [
        (*row, i + 1)
        for group_rows in groups
        for i, row in enumerate(group_rows[:limit])
    ]
    df = create_dataframe(spark, SCHEMA, rows)
    assert_rows_equal(
        ordering.top_n_per_group(df, ["team"], ["step"], limit, "number"), expected_rows
    )
