"""Evaluate report accuracy using staff shelf checks as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.operators.joins import semi_join, lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.plans.audit import Audit

ALL_REPORTS_LABEL = "all"


def checked_copies(catalog: Catalog, checks: DataFrame) -> DataFrame:
    """Return live copies that have a shelf check result, with a ``faulty`` flag.

    Uses each copy's latest check with at least one non-null result. A copy is faulty if its shelf
    or loan type was wrong, or if the observed format matches none of its bib's formats
    (case-insensitive).
    """
    mismatch_sql = "NOT nvl(fits_shelf, true) OR NOT nvl(fits_modifier, true)"
    verdict_sql = f"struct({mismatch_sql} AS unfit, lower(seen_format) AS format)"
    latest_checks = (
        checks.dropna("all", subset=["seen_format", "fits_shelf", "fits_modifier"])
        .groupBy("copy_id")
        .agg(F.expr(f"max_by({verdict_sql}, struct(checked_at, check_id)) AS verdict"))
    )
    copies = semi_join(catalog.live_copies, checks.select("copy_id"), checks.count())
    copies = copies.join(latest_checks.select("copy_id", "verdict.*"), "copy_id")
    copies = lookup(copies, catalog.call_numbers, "call_number", "left")
    formats = catalog.format_rows.selectExpr(
        "bib_id", "lower(format) AS format", "true AS agrees"
    )
    return lookup(copies, formats.distinct(), ["bib_id", "format"], "left").selectExpr(
        *catalog.copies.columns,
        "unfit OR format IS NOT NULL AND agrees IS NULL AS faulty",
    )


def compute_report_accuracy(audit: Audit, checks: DataFrame) -> DataFrame:
    """Compute precision, recall and dismissed faults on checked copies, per report and overall."""
    copies = checkpoint_to_parquet(checked_copies(audit.catalog, checks))
    checked_count, faulty_count = copies.selectExpr(
        "count(*)", "count_if(faulty)"
    ).first()
    report_names_sql = (
        f"explode(array(report_name, '{ALL_REPORTS_LABEL}')) AS report_name"
    )
    findings = audit.around(copies, checked_count).findings(copies)
    counts = (
        findings.selectExpr(report_names_sql, "copy_id", "faulty", "suppressed")
        .groupBy("report_name", "copy_id", "faulty")
        .agg(F.every("suppressed").alias("hidden"))
        .groupBy("report_name")
        .agg(
            F.expr("count(*) AS flagged"),
            F.expr("count_if(faulty) AS flagged_faulty"),
            F.expr("count_if(hidden) AS dismissed"),
            F.expr("count_if(hidden AND faulty) AS dismissed_faulty"),
        )
    )
    per_report = (
        audit.reports()
        .selectExpr(report_names_sql)
        .distinct()
        .join(counts, "report_name", "left")
    )
    return per_report.fillna(0).selectExpr(
        "report_name",
        f"{checked_count}L AS checked_copies",
        f"{faulty_count}L AS faulty_copies",
        *counts.columns[1:],
        "try_divide(flagged_faulty, flagged) AS precision",
        f"try_divide(flagged_faulty, {faulty_count}) AS recall",
    )
