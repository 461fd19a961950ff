"""Dismissal jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.dismissals.compaction import CompactIgnoreList
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.dismissals.submissions import validate_posts
from shelfproof.dismissals.upkeep import classify_dismissals
from shelfproof.plans.audit import Audit
from shelfproof.session import new_scratch_folder
from shelfproof.sources.tables import read_table


def _build_updated_store(spark: SparkSession, data_dir: str) -> IgnoreStore:
    store = IgnoreStore(spark, new_scratch_folder(spark, "ignore"))
    store.append("0-initial", read_table(spark, data_dir, "ignore_list"))
    store.ingest(read_table(spark, data_dir, "submissions"))
    return store


def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated posts with cleaned report and system, copy count and rejection reason."""
    posts = read_table(spark, data_dir, "submissions")
    summary = validate_posts(posts).selectExpr(
        "submission_id",
        "clean_report_name AS report_name",
        "clean_system_id AS system_id",
        "ticked_copies",
        "reason",
    )
    return summary.distinct()


def submissions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the form posts into an ignore store and return the new entries."""
    store = IgnoreStore(spark, new_scratch_folder(spark, "ignore"))
    store.ingest(read_table(spark, data_dir, "submissions"))
    return store.submitted()


def ignore_list_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the form posts to the stored ignore list and return the list for the next run."""
    return _build_updated_store(spark, data_dir).load()


def ignore_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ignore list into a keyed table and upsert the form posts into it."""
    compact_list = CompactIgnoreList(spark, new_scratch_folder(spark, "compact-ignore"))
    compact_list.catch_up(_build_updated_store(spark, data_dir))
    return compact_list.read()


def suppression_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dismissals by whether they are still active, need review or can be removed."""
    return classify_dismissals(Audit.from_folder(spark, data_dir))
