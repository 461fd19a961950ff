"""Boundary tests using hand-built catalogs at and just below each analysis threshold."""

from datetime import date, datetime

from shelfproof.analytics import queries as analytics
from shelfproof.quality import queries as quality
from tests.support import NORTH, SOUTH, ConsortiumBuilder, assert_rows_equal


def test_modifier_outliers_require_75_percent_majority(spark, tmp_path):
    builder = ConsortiumBuilder()
    at_threshold_id = builder.bib()
    below_threshold_id = builder.bib()
    for modifier in ["Book", " BOOK", "book ", "", None]:
        builder.copy(modifier=modifier, bib=at_threshold_id)
    outlier_id = builder.copy(modifier="Kit", bib=at_threshold_id)
    for modifier in ["Book", "Book", "Kit"]:
        builder.copy(modifier=modifier, bib=below_threshold_id)
    outliers_df = quality.modifier_outliers(spark, builder.write(tmp_path))
    assert_rows_equal(
        outliers_df, [(outlier_id, NORTH, at_threshold_id, "kit", "book", 4)]
    )


def test_suspect_bibs_require_80_percent_flagged_across_two_systems(spark, tmp_path):
    builder = ConsortiumBuilder()
    suspect_id = builder.bib()
    below_threshold_id = builder.bib()
    single_system_bib_id = builder.bib()
    flagged_libraries_by_bib = {
        suspect_id: [NORTH, NORTH, NORTH, SOUTH],
        below_threshold_id: [NORTH, NORTH, SOUTH],
        single_system_bib_id: [NORTH] * 5,
    }
    for bib_id, libraries in flagged_libraries_by_bib.items():
        builder.copy(bib=bib_id, circ_lib=None)
        for library in libraries:
            builder.copy("MUSIC", bib=bib_id, circ_lib=library)
    suspects_df = analytics.suspect_bibs(spark, builder.write(tmp_path))
    assert_rows_equal(suspects_df, [("music_mismatch", suspect_id, "book", 5, 4, 2)])


def test_trailing_sum_uses_twelve_month_window(spark, tmp_path):
    builder = ConsortiumBuilder()
    for edit_date in [datetime(2024, 1, 31, 23, 59), datetime(2025, 1, 1), None]:
        builder.copy("MUSIC", edit_date=edit_date)
    trend_df = analytics.findings_monthly_trend(spark, builder.write(tmp_path)).drop(
        "report_name"
    )
    empty_months = [(date(2024, month, 1), 0, 1, 1) for month in range(2, 13)]
    assert_rows_equal(
        trend_df,
        [(date(2024, 1, 1), 1, 1, 1), *empty_months, (date(2025, 1, 1), 1, 1, 2)],
    )


def test_merge_chains_are_classified_as_resolved_dead_end_or_loop(spark, tmp_path):
    builder = ConsortiumBuilder()
    builder.bib(id=1, deleted=None, merged_to=6)
    for bib_id, merged_to in {2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6, 8: None}.items():
        builder.bib(id=bib_id, deleted=True, merged_to=merged_to)
    builder.copy(call_number=builder.call_number(bib=3, deleted=True))
    unresolved = {4: "dead_end", 5: "dead_end", 6: "loop", 7: "loop", 8: "dead_end"}
    assert_rows_equal(
        quality.bib_merge_survivors(spark, builder.write(tmp_path)),
        [(2, "resolved", 1, 1, 0), (3, "resolved", 1, 2, 1)]
        + [(bib_id, outcome, None, None, 0) for bib_id, outcome in unresolved.items()],
    )
