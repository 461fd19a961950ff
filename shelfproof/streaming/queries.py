"""Queries that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.dismissals.store import IgnoreStore
from shelfproof.plans.audit import Audit
from shelfproof.session import new_scratch_folder
from shelfproof.sources.tables import table_path
from shelfproof.streaming.dismissals import (
    DismissalActivity,
    EditsAfterDismissal,
    SubmissionIngest,
)
from shelfproof.streaming.edits import CopyStates, EditAlerts, EditSessions
from shelfproof.streaming.job import read_parquet_stream
from shelfproof.streaming.worklists import LiveWorklists


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    # The file source requires a folder or a glob; a glob also matches single-file tables.
    return read_parquet_stream(
        spark, table_path(data_dir, f"{{{table_name}}}"), table_name
    )


def submissions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming form submissions and append each selected copy to the ignore store once."""
    folder = new_scratch_folder(spark, "ingest")
    job = SubmissionIngest(spark, folder, IgnoreStore(spark, f"{folder}/ignore"))
    return job.catch_up(_read_table_stream(spark, data_dir, "submissions"))


def worklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top findings per system and report, refilling worklists as dismissals arrive."""
    job = LiveWorklists(
        Audit.from_folder(spark, data_dir), new_scratch_folder(spark, "worklists")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "submissions"))


def dismissal_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissals per system and report in sliding one-week windows to find noisy rules."""
    job = DismissalActivity(spark, new_scratch_folder(spark, "activity"))
    return job.catch_up(_read_table_stream(spark, data_dir, "submissions"))


def edits_after_dismissal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dismissals whose copy was edited within the following week and may need review."""
    job = EditsAfterDismissal(spark, new_scratch_folder(spark, "follow-ups"))
    return job.catch_up(
        _read_table_stream(spark, data_dir, "submissions"),
        _read_table_stream(spark, data_dir, "copy_edits"),
    )


def copy_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edited copy's latest state, handling late, duplicate and out-of-order edits."""
    job = CopyStates(spark, new_scratch_folder(spark, "copy-states"))
    return job.catch_up(_read_table_stream(spark, data_dir, "copy_edits"))


def edit_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for edits that leave a copy mismatched."""
    job = EditAlerts(
        Audit.from_folder(spark, data_dir), new_scratch_folder(spark, "alerts")
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "copy_edits"))


def edit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's edits to help detect bulk updates."""
    job = EditSessions(spark, new_scratch_folder(spark, "sessions"))
    return job.catch_up(_read_table_stream(spark, data_dir, "copy_edits"))
