"""Backfill daily audit results from the change feeds without running one audit per day.

Each row version carries a bitmask of the days on which it is effective. All versions are audited
together, and each finding gets the intersection of its copy, call number and bib masks.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.changes.copy_table import COPY_COLUMNS, VERSION_ORDER_SQL
from shelfproof.changes.versions import (
    Versions,
    catalog_to_versions,
    get_latest_versions,
)
from shelfproof.dismissals.submissions import get_accepted_entries
from shelfproof.operators.joins import semi_join
from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet
from shelfproof.operators.suppression import ENTRY_KEY, FINDING_KEY
from shelfproof.plans.audit import LIVE_HOLDING_CONDITION, WORKLIST_KEY, Audit

# Each day in a pass uses one bit, starting at bit 1. Bit 0 holds the state before the first day.
DAYS_PER_PASS = 62


def compute_daily_backlogs(
    audit: Audit,
    edits: Versions,
    submissions: DataFrame,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Compute ``open_findings`` and a breakdown of changes per ``audit_day``, report and system.

    An audit day is any day on which an edit was logged or a form was received. Findings open on the
    previous audit day count as ``dismissed`` if now suppressed, or ``cleared`` if no longer found.
    """
    edit_dates = [feed.selectExpr("DATE(logged_at)") for feed in edits.values()]
    audit_dates = reduce(
        DataFrame.union, edit_dates, submissions.selectExpr("DATE(received_at)")
    ).distinct()
    days = sorted(day for (day,) in audit_dates.collect())
    offsets = range(0, max(1, len(days)), days_per_pass)
    backlogs = (
        _compute_backlogs_for_days(
            audit, edits, submissions, days[i : i + days_per_pass]
        )
        for i in offsets
    )
    return reduce(DataFrame.union, backlogs)


def _compute_backlogs_for_days(
    audit: Audit, edits: Versions, submissions: DataFrame, days: Sequence[date]
) -> DataFrame:
    audit_dates = F.lit(list(days)).cast("array<date>")

    def with_start_bit(df: DataFrame, timestamp_col: str) -> DataFrame:
        arrival_date = F.col(timestamp_col).cast("date")
        start_bit = F.array_position(audit_dates, arrival_date).cast("int")
        return (
            df.filter(arrival_date <= F.array_max(audit_dates))
            .withColumn("since", start_bit)
            .drop(timestamp_col)
        )

    versions = {
        table: _with_effective_days(snapshot, with_start_bit(edits[table], "logged_at"))
        for table, snapshot in catalog_to_versions(audit.catalog).items()
    }
    entries = with_start_bit(get_accepted_entries(submissions), "received_at").select(
        *ENTRY_KEY, "since"
    )
    entries = entries.union(audit.ignore.selectExpr(*ENTRY_KEY, "0")).dropna()
    dismissal_masks = entries.groupBy(*FINDING_KEY).agg(
        F.expr("shiftleft(-1L, min(since)) AS hidden")
    )
    mask_counts = (
        _findings(audit, versions)
        .groupBy(*FINDING_KEY, "system_id")
        .agg(F.expr("bit_or(days) AS found"))
        .join(dismissal_masks, FINDING_KEY, "left")
        .groupBy(
            *WORKLIST_KEY, "found", F.expr("found & ~nvl(hidden, 0L)").alias("open")
        )
        .count()
    )
    daily_states = mask_counts.select(
        "*", F.posexplode(audit_dates).alias("day", "audit_day")
    ).selectExpr(
        "*",
        "bit_get(open, day) was",
        "bit_get(open, day + 1) now",
        "bit_get(found, day + 1) seen",
    )
    metrics = {
        "open_findings": "now",
        "opened": "now * (1 - was)",
        "dismissed": "was * (seen - now)",
        "cleared": "was * (1 - seen)",
    }
    by_day = daily_states.filter("was + now > 0").groupBy("audit_day", *WORKLIST_KEY)
    return by_day.agg(
        *(F.expr(f"sum(count * {expr}) AS {name}") for name, expr in metrics.items())
    )


def _with_effective_days(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Return versions from ``snapshot`` and ``edits`` that take effect, with a ``days`` bitmask."""
    edited_ids = edits.select("id")
    edit_count = edits.count()
    unedited = snapshot.join(
        broadcast_if_small(edited_ids.distinct(), edit_count), "id", "left_anti"
    )
    # Deduplicate to one version per day to bound the window size for frequently edited rows.
    daily_versions = get_latest_versions(
        semi_join(snapshot, edited_ids, edit_count)
        .selectExpr("*", "0 since")
        .union(edits),
        "id",
        "since",
    )
    window_sql = "OVER (PARTITION BY id ORDER BY since)"
    with_latest_flag = daily_versions.selectExpr(
        "*", f"{VERSION_ORDER_SQL} = max({VERSION_ORDER_SQL}) {window_sql} AS leads"
    )
    days_mask_sql = f"shiftleft(-1L, since) ^ nvl(shiftleft(-1L, lead(since) {window_sql}), 0L) AS days"
    edited = with_latest_flag.filter("leads").selectExpr(
        *snapshot.columns, days_mask_sql
    )
    return checkpoint_to_parquet(edited).union(unedited.selectExpr("*", "-1L"))


def _findings(audit: Audit, versions: Versions) -> DataFrame:
    """Return findings across all versions, each with a bitmask of the ``days`` it applies to."""
    bib_key = ["id AS bib_id", "days & format_days AS bib_days"]
    formats = versions["formats"].selectExpr("id", "formats", "days AS format_days")
    unindexed_days = formats.groupBy("id").agg(
        F.expr("~bit_or(format_days) AS format_days")
    )
    formats = formats.unionByName(unindexed_days, allowMissingColumns=True)
    bibs = (
        versions["record_entry"].join(formats, "id", "left").fillna({"format_days": -1})
    )
    bibs = bibs.filter("days & format_days != 0")
    bib_cols = (f"{name} AS bib_{name}" for name in ("deleted", "creator", "editor"))
    bib_flags = audit.bib_flags(
        bibs.selectExpr(*bib_key, "marc", "merged_to", *bib_cols),
        bibs.selectExpr(*bib_key, "explode(formats) AS format"),
    )
    call_numbers = versions["call_number"].selectExpr(
        "id AS call_number",
        "record AS bib_id",
        "label AS call_number_label",
        "deleted AS call_number_deleted",
        "days AS label_days",
    )
    audit = audit.using(
        audit.shelves_of(call_numbers, bib_flags).filter("label_days & bib_days != 0")
    )
    copies = versions["item_copy"].selectExpr("id AS copy_id", *COPY_COLUMNS, "days")
    matches = audit.matches(copies).withColumn(
        "days", F.expr("days & label_days & bib_days")
    )
    matches = checkpoint_to_parquet(matches.filter("days != 0"))
    live_holdings = matches.filter(
        f"{audit.watched or 'false'} AND {LIVE_HOLDING_CONDITION}"
    )
    held_bibs = live_holdings.groupBy("bib_id").agg(F.expr("bit_or(days) AS held_days"))
    findings = audit.confirmed(matches, held_bibs)
    if held_bib_reports := [rule.name for rule in audit.rules if rule.on_held_bibs]:
        held_days_mask = F.when(
            F.col("report_name").isin(held_bib_reports), F.expr("days & held_days")
        )
        findings = findings.withColumn("days", F.coalesce(held_days_mask, "days"))
    return findings
