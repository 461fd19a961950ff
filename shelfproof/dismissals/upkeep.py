"""Identify which stored dismissals still suppress a finding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.functions.text import is_in
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import Audit


def classify_dismissals(audit: Audit) -> DataFrame:
    """Return the ``status`` of each dismissed report and copy, auditing only those copies."""
    dismissed = (
        audit.ignore.dropna(subset=FINDING_KEY)
        .groupBy(*FINDING_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.count("system_id").alias("entries_with_system"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    copy_ids = audit.ignore.select("copy_id").distinct()
    copies = checkpoint_to_parquet(
        audit.catalog.copies.join(copy_ids, "copy_id", "left_semi")
    )
    known_copies = copies.selectExpr("copy_id", "edit_date", "true AS copy_known")
    flagged = audit.flagged(copies).selectExpr(*FINDING_KEY, "true AS still_flagged")
    status_sql = f"""CASE
        WHEN NOT {is_in("report_name", audit.report_names)} THEN 'other_report'
        WHEN entries_with_system = 0 THEN 'no_system'
        WHEN copy_known IS NULL THEN 'unknown_copy'
        WHEN still_flagged IS NULL THEN 'obsolete'
        WHEN edit_date > last_stored_at THEN 'edited_since'
        ELSE 'active' END"""
    joined = lookup(
        dismissed.join(flagged, FINDING_KEY, "left"), known_copies, "copy_id", "left"
    )
    return joined.selectExpr(
        *FINDING_KEY, "entries", "last_stored_at", f"{status_sql} AS status"
    )
