"""Convert dismissal form posts to typed ignore entries. Supports batch and streaming input."""

from pyspark.sql import DataFrame

from shelfproof.functions.forms import cleaned, leading_integer, strict_id
from shelfproof.functions.times import truncate_to_seconds


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add the cleaned report name and system ID, the copy count and any rejection ``reason``."""
    return posts.selectExpr(
        "*",
        f"{cleaned('report_name')} AS clean_report_name",
        f"{strict_id(cleaned('system_id'))} AS clean_system_id",
        "BIGINT(coalesce(array_size(copy_ids), 0)) AS ticked_copies",
    ).selectExpr(
        "*",
        """CASE WHEN report_name IS NULL THEN 'missing_report'
                WHEN system_id IS NULL THEN 'missing_system'
                WHEN clean_system_id IS NULL THEN 'invalid_system' END AS reason""",
    )


def get_accepted_entries(posts: DataFrame) -> DataFrame:
    """Return one entry per selected copy in each valid post. Posts are not deduplicated."""
    selected_copies = (
        validate_posts(posts)
        .filter("reason IS NULL")
        .selectExpr("*", "posexplode(copy_ids) AS (place, ticked)")
    )
    return selected_copies.selectExpr(
        "submission_id",
        "place + 1L AS position",
        "clean_report_name AS report_name",
        "clean_system_id AS system_id",
        f"{leading_integer('ticked')} AS copy_id",
        f"{truncate_to_seconds('received_at')} AS stored_at",
        "received_at",
        "ticked_copies",
    )


def get_rejected_posts(posts: DataFrame) -> DataFrame:
    """Return the raw posts that fail validation, with their rejection ``reason``."""
    return (
        validate_posts(posts)
        .filter("reason IS NOT NULL")
        .select(*posts.columns, "reason")
    )


def dismissals(posts: DataFrame) -> DataFrame:
    """Return one row per accepted submission and distinct copy, with its report and timestamp."""
    entries = get_accepted_entries(posts).select(
        "submission_id", "copy_id", "report_name", "received_at"
    )
    return entries.dropDuplicates()
