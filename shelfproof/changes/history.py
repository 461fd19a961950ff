"""Copy history as validity periods (SCD Type 2), and as-of joins against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.changes.copy_table import VERSION_ORDER_SQL, union_versions
from shelfproof.operators.ordering import (
    lead,
    has_hot_group,
    last_non_null,
    lag,
    row_number,
    scan_groups,
)

# A change to any of these columns starts a new period.
AUDITED_COLUMNS = ["call_number", "circ_lib", "location", "circ_modifier", "deleted"]


def build_validity_periods(copies: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per period in which a copy's audited columns were unchanged.

    Undated versions are dropped, and versions sharing an ``edit_date`` are deduplicated to the
    latest. ``valid_to`` is exclusive, and null for the last period. Unedited copies bypass the
    window functions.
    """
    copies, edits = (df.filter("edit_date IS NOT NULL") for df in (copies, edits))
    edited_ids = edits.select("copy_id").distinct()
    is_skewed = has_hot_group(edits, ["copy_id"])
    states = (
        union_versions(copies.join(edited_ids, "copy_id", "left_semi"), edits)
        .groupBy("copy_id", F.col("edit_date").alias("valid_from"))
        .agg(
            F.expr(
                f"max_by(struct({', '.join(AUDITED_COLUMNS)}), {VERSION_ORDER_SQL}) AS state"
            )
        )
    )
    with_previous = scan_groups(
        states, ["copy_id"], ["valid_from"], is_skewed, before=lag("state")
    )
    period_starts = with_previous.filter("state IS DISTINCT FROM before").drop("before")
    edited_periods = scan_groups(
        period_starts,
        ["copy_id"],
        ["valid_from"],
        is_skewed,
        period_no=row_number(),
        valid_to=lead("valid_from"),
    )
    unedited_copies = copies.join(edited_ids, "copy_id", "left_anti")
    return edited_periods.select(
        "copy_id", "period_no", "state.*", "valid_from", "valid_to"
    ).union(
        unedited_copies.selectExpr(
            "copy_id", "1L", *AUDITED_COLUMNS, "edit_date", "NULL"
        )
    )


def join_period_as_of(
    events: DataFrame, time_col: str, copies: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add a ``period`` struct with the copy's validity period as of ``time_col``, or null if none.

    Events and periods are sorted into one timeline per copy and the latest period is
    forward-filled. This avoids pairing every event with every period of a heavily edited copy.
    """
    copy_ids = events.select("copy_id").distinct()
    history = build_validity_periods(
        *(df.join(copy_ids, "copy_id", "left_semi") for df in (copies, edits))
    )
    timeline = history.selectExpr(
        "copy_id",
        "valid_from AS _moment",
        "false AS _is_event",
        "struct(*) AS _starting",
    ).unionByName(
        events.selectExpr("*", f"{time_col} AS _moment", "true AS _is_event"),
        allowMissingColumns=True,
    )
    filled = scan_groups(
        timeline,
        ["copy_id"],
        ["_moment", "_is_event"],
        period=last_non_null("_starting"),
    )
    return filled.filter("_is_event").select(*events.columns, "period")
