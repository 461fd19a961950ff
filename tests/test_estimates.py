"""Check that sketches and samples stay within their error bounds of the exact results."""

from collections import defaultdict
from math import ceil, sqrt

import pytest

from shelfproof.analytics import queries
from shelfproof.analytics.estimates import sample_dismissed_findings
from tests.support import assert_rows_equal, expected, fetch_records


@pytest.fixture(params=["sample", "tangled"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_title_counts_are_within_tolerance(spark, folder):
    exact_counts = {
        row["system_id"]: row
        for row in fetch_records(expected(folder, "exact_title_coverage"))
    }
    estimates = queries.flagged_titles_approx(spark, folder).collect()
    assert sorted(row.system_id for row in estimates) == sorted(exact_counts)
    for row in estimates:
        assert row.live_copies == exact_counts[row.system_id]["live_copies"]
        for column in ("held_bibs", "flagged_bibs"):
            assert row[column] == pytest.approx(
                exact_counts[row.system_id][column], rel=0.05
            )


def test_age_quantiles_are_within_rank_error(spark, folder):
    ages = defaultdict(list)
    for report, age in expected(folder, "finding_ages").fetchall():
        ages[report].append(age)
    rows = queries.finding_age_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (r, p) for r in sorted(ages) for p in (50, 90, 99)
    ]
    for report, percentile, finding_count, age in rows:
        assert finding_count == len(ages[report]) and age in ages[report]
        assert (
            100 * sum(other < age for other in ages[report])
            <= (percentile + 1) * finding_count
        )
        assert (
            100 * sum(other <= age for other in ages[report])
            >= (percentile - 1) * finding_count
        )


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    findings_df = spark.range(8000).selectExpr(
        "'r' AS report_name",
        "id AS copy_id",
        "1L AS system_id",
        "id AS bib_id",
        "true AS suppressed",
    )
    sampled_rows = sample_dismissed_findings(findings_df).collect()
    assert abs(sum(row.copy_id < 4000 for row in sampled_rows) - 200) <= 2.5 * sqrt(400)
    assert_rows_equal(
        sample_dismissed_findings(findings_df.repartition(5)), sampled_rows
    )
    assert (
        len(
            set(sample_dismissed_findings(findings_df, seed=1).collect())
            & set(sampled_rows)
        )
        < 100
    )
