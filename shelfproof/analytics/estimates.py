"""Approximate metrics based on sketches and sampling.

Sampling hashes each row's key with a seed, so it is independent of row order and deterministic
across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.operators.holdings import get_shelved_copies
from shelfproof.operators.ordering import group_size, row_number, scan_groups
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import WORKLIST_KEY, Audit

# 2^15 registers give a standard error of about 0.6%.
_APPROX_DISTINCT_BIBS_SQL = "hll_sketch_estimate(hll_sketch_agg(bib_id, 15))"
_SAMPLING_RANGE = 2**40


def estimate_title_coverage(audit: Audit) -> DataFrame:
    """Estimate how many distinct titles each system holds and how many have an open finding."""
    catalog = audit.catalog
    held_counts = (
        catalog.with_system(get_shelved_copies(catalog).filter("bib_id > 0"))
        .groupBy("system_id")
        .agg(
            F.expr("count(*) AS live_copies"),
            F.expr(f"{_APPROX_DISTINCT_BIBS_SQL} AS held_bibs"),
        )
    )
    flagged_counts = (
        audit.open_findings(catalog.live_copies)
        .filter("NOT call_number_deleted AND bib_id > 0")
        .groupBy("system_id")
        .agg(F.expr(f"{_APPROX_DISTINCT_BIBS_SQL} AS flagged_bibs"))
    )
    return held_counts.join(flagged_counts, "system_id", "left").fillna(
        0, ["flagged_bibs"]
    )


def estimate_age_quantiles(
    audit: Audit, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate age percentiles of open findings per report.

    Age is the number of days from the copy's last edit to the latest copy edit in the catalog.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    last_edit_day = audit.catalog.copies.selectExpr(
        "unix_date(DATE(max(edit_date)))"
    ).scalar()
    # Negating the edit day orders findings by age without needing the latest edit day first.
    negated_day = F.expr("-unix_date(DATE(edit_date))")
    return (
        audit.open_findings()
        .filter("edit_date IS NOT NULL")
        .groupBy("report_name")
        .agg(
            F.count("*").alias("findings"),
            F.percentile_approx(negated_day, probabilities).alias("days"),
        )
        .selectExpr("*", "posexplode(days) AS (place, day)")
        .select(
            "report_name",
            F.get(F.lit(list(percentiles)), "place")
            .cast("bigint")
            .alias("percentile_no"),
            "findings",
            (last_edit_day + F.col("day")).cast("bigint").alias("age_days"),
        )
    )


def estimate_mismatch_rates(
    audit: Audit, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each report's mismatch rate from a random ``fraction`` of the live copies."""
    hash_sql = f"pmod(xxhash64({int(seed)}L, copy_id), {_SAMPLING_RANGE})"
    sample = audit.catalog.live_copies.filter(
        f"{hash_sql} < {int(fraction * _SAMPLING_RANGE)}"
    )
    sample_size = sample.count()
    flagged_counts = (
        audit.around(sample, sample_size)
        .open_findings(sample)
        .groupBy("report_name")
        .count()
    )
    return (
        audit.reports()
        .join(flagged_counts, "report_name", "left")
        .selectExpr(
            "report_name",
            f"{sample_size}L AS sampled_copies",
            "coalesce(count, 0) AS flagged_copies",
        )
        .selectExpr("*", "try_divide(flagged_copies, sampled_copies) AS rate")
    )


def sample_dismissed_findings(
    findings: DataFrame, interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample dismissed findings, stratified by report and system.

    A stratum of ``n`` findings contributes exactly ``ceil(n / interval)`` rows, so at least one.
    """
    dismissed = findings.filter("suppressed").select(
        *FINDING_KEY, "system_id", "bib_id"
    )
    random_order = [F.expr(f"xxhash64({int(seed)}L, report_name, copy_id)"), "copy_id"]
    ranked = scan_groups(
        dismissed,
        WORKLIST_KEY,
        random_order,
        draw_no=row_number(),
        group_size=group_size(),
    )
    return ranked.filter(f"(draw_no - 1) * {int(interval)} < group_size").drop(
        "draw_no"
    )
