"""Change-feed jobs that run on a folder of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.changes.backfill import compute_daily_backlogs
from shelfproof.changes.copy_table import CopyTable
from shelfproof.changes.episodes import build_finding_episodes
from shelfproof.changes.history import build_validity_periods, join_period_as_of
from shelfproof.changes.incremental import (
    IncrementalFindings,
    split_by_log_time,
    compute_edit_impact,
    compute_log_time_ranges,
)
from shelfproof.changes.live_catalog import LiveCatalog
from shelfproof.changes.versions import read_edits
from shelfproof.dismissals.submissions import dismissals
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.plans.audit import Audit
from shelfproof.session import new_scratch_folder
from shelfproof.sources.tables import read_table


def copy_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edits into the stored copy table, so that the next audit needs no new export."""
    table = CopyTable(spark, new_scratch_folder(spark, "copies"))
    table.load_export(Catalog.from_folder(spark, data_dir).copies)
    table.apply("feed", read_table(spark, data_dir, "copy_edits"))
    return table.read()


def copy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each copy's audited columns as validity periods."""
    copies = Catalog.from_folder(spark, data_dir).copies
    return build_validity_periods(copies, read_table(spark, data_dir, "copy_edits"))


def dismissed_copy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's state as of its dismissal, and when it next changed."""
    dismissed = checkpoint_to_parquet(
        dismissals(read_table(spark, data_dir, "submissions"))
    )
    copies = Catalog.from_folder(spark, data_dir).copies
    edits = read_table(spark, data_dir, "copy_edits")
    return join_period_as_of(dismissed, "received_at", copies, edits).selectExpr(
        "submission_id",
        "copy_id",
        "report_name",
        "period IS NOT NULL AS known",
        "period.call_number",
        "period.location",
        "period.circ_modifier",
        "period.deleted",
        "period.valid_to AS changed_at",
    )


def findings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open findings before and after the logged edits: new, resolved, moved or standing."""
    audit = Audit.from_folder(spark, data_dir)
    return compute_edit_impact(audit, read_table(spark, data_dir, "copy_edits"))


def findings_incremental(
    spark: SparkSession, data_dir: str, n_batches: int = 4
) -> DataFrame:
    """Store all findings, update them incrementally per batch, and return the final table."""
    audit = Audit.from_folder(spark, data_dir)
    table = IncrementalFindings(audit, new_scratch_folder(spark, "findings"))
    for label, edits in split_by_log_time(
        read_table(spark, data_dir, "copy_edits"), n_batches
    ):
        table.apply(label, edits)
    return table.read()


def findings_follow_record_edits(
    spark: SparkSession, data_dir: str, n_batches: int = 4
) -> DataFrame:
    """Store the catalog and its findings, and update both incrementally from all edit feeds."""
    catalog = LiveCatalog(
        Audit.from_folder(spark, data_dir), new_scratch_folder(spark, "catalog")
    )
    feeds = read_edits(spark, data_dir)
    timestamps = reduce(
        DataFrame.union, (feed.select("logged_at") for feed in feeds.values())
    )
    for label, predicate in compute_log_time_ranges(timestamps, n_batches):
        catalog.apply(
            label, {entity: feed.filter(predicate) for entity, feed in feeds.items()}
        )
    return catalog.findings()


def audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily backlog per report and system, with reductions by fix or dismissal."""
    submissions = read_table(spark, data_dir, "submissions")
    return compute_daily_backlogs(
        Audit.from_folder(spark, data_dir), read_edits(spark, data_dir), submissions
    )


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each mismatch on an edited copy was introduced and fixed, and by which editor."""
    return build_finding_episodes(
        Audit.from_folder(spark, data_dir), read_table(spark, data_dir, "copy_edits")
    )
