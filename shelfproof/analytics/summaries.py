"""Aggregate findings by report, system, month and org unit.

Findings and copies are aggregated separately before being joined. Window functions run only on
those aggregates, whose size is bounded by the number of reports, systems and calendar months.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.functions.text import string_array, literal
from shelfproof.operators.hierarchy import unit_ancestors
from shelfproof.operators.joins import lookup
from shelfproof.plans.audit import DEFAULT_CAP, WORKLIST_KEY, Audit


def summarize_run(audit: Audit, cap: int = DEFAULT_CAP) -> DataFrame:
    """Count the rows found, suppressed and shown within the per-system ``cap`` for each report."""
    per_system = (
        audit.findings()
        .groupBy(*WORKLIST_KEY)
        .agg(F.expr("count(*) AS found"), F.expr("count_if(NOT suppressed) AS open"))
    )
    per_report = per_system.groupBy("report_name").agg(
        F.expr("sum(found) AS candidates"),
        F.expr("sum(found - open) AS suppressed"),
        F.expr("sum(open) AS open_findings"),
        F.expr("count_if(open > 0) AS systems"),
        F.expr(f"sum(least(open, {int(cap)})) AS shown"),
    )
    return audit.reports().join(per_report, "report_name", "left").fillna(0)


def compute_system_mismatch_rates(audit: Audit) -> DataFrame:
    """Compute each system's fraction of live copies with open findings, per report and overall."""
    catalog = audit.catalog
    live_counts = (
        catalog.with_system(catalog.live_copies)
        .groupBy("system_id")
        .agg(F.expr("count(*) AS live_copies"))
    )
    flagged_counts = (
        flagged_copies(audit, "system_id")
        .selectExpr("system_id", "explode(array_append(reports, 'all')) AS report_name")
        .groupBy(*WORKLIST_KEY)
        .agg(F.expr("count(*) AS flagged_copies"))
    )
    report_names_sql = string_array([*audit.report_names, "all"])
    rank_sql = "BIGINT(rank() OVER (PARTITION BY report_name ORDER BY rate DESC))"
    return (
        catalog.systems.join(live_counts, "system_id", "left")
        .selectExpr(
            "system_id", "live_copies", f"explode({report_names_sql}) AS report_name"
        )
        .join(flagged_counts, ["system_id", "report_name"], "left")
        .fillna(0, ["live_copies", "flagged_copies"])
        .selectExpr("*", "try_divide(flagged_copies, live_copies) AS rate")
        .selectExpr("*", f"IF(rate IS NULL, NULL, {rank_sql}) AS rate_rank")
    )


def flagged_copies(audit: Audit, *columns: str) -> DataFrame:
    """Return one row per live copy with open findings: ``copy_id``, ``columns`` and ``reports``."""
    findings = audit.open_findings(audit.catalog.live_copies)
    return findings.groupBy("copy_id", *columns).agg(
        F.expr("sort_array(collect_list(report_name)) AS reports")
    )


def compute_monthly_trend(findings: DataFrame) -> DataFrame:
    """Count findings per report and month of the copy's last edit, filling gaps with zero."""
    monthly_counts = (
        findings.filter("edit_date IS NOT NULL")
        .groupBy("report_name", F.expr("trunc(DATE(edit_date), 'month') AS month"))
        .count()
    )
    next_month_sql = "lead(month) OVER (PARTITION BY report_name ORDER BY month)"
    window_template = "PARTITION BY report_name ORDER BY edit_month ROWS {} PRECEDING"
    return (
        monthly_counts.selectExpr(
            "*", f"coalesce(add_months({next_month_sql}, -1), month) AS until"
        )
        .selectExpr(
            "*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS edit_month"
        )
        .selectExpr(
            "report_name", "edit_month", "IF(edit_month = month, count, 0) AS findings"
        )
        .selectExpr(
            "*",
            f"sum(findings) OVER ({window_template.format(11)}) AS last_12_months",
            f"sum(findings) OVER ({window_template.format('UNBOUNDED')}) AS running_total",
        )
    )


def roll_up_findings_by_org_unit(audit: Audit) -> DataFrame:
    """Count open findings for each org unit, both on its own and including its descendants."""
    ancestors = unit_ancestors(audit.catalog.table("org_unit"), audit.catalog.root_id)
    # Each copy has one library and one bib, so distinct copy counts are additive at this grain.
    per_title = (
        audit.open_findings()
        .groupBy("circ_lib", "bib_id")
        .agg(
            F.expr("count(*) AS findings"), F.expr("count(DISTINCT copy_id) AS copies")
        )
    )
    ancestor_lists = ancestors.groupBy(F.col("unit_id").alias("circ_lib")).agg(
        F.collect_list("ancestor_id").alias("line")
    )
    totals = (
        lookup(per_title, ancestor_lists, "circ_lib")
        .selectExpr("*", "explode(line) AS unit_id")
        .groupBy("unit_id")
        .agg(
            F.expr("sum(IF(unit_id = circ_lib, findings, 0)) AS own_findings"),
            F.expr("sum(findings) AS total_findings"),
            F.expr("sum(copies) AS total_copies"),
            F.expr("count(DISTINCT bib_id) AS total_bibs"),
        )
    )
    units = ancestors.filter("depth = unit_depth").select("unit_id", "depth")
    return units.join(totals, "unit_id", "left").fillna(0)


def compute_report_overlap(audit: Audit) -> DataFrame:
    """Count the copies flagged by both reports of each pair, and those dismissed in only one.

    Each copy is reduced to two bitmasks, and copies are counted by mask before reports are paired.
    """
    report_names = sorted(audit.report_names)
    report_bit_sql = f"shiftleft(1L, INT(array_position({string_array(report_names)}, report_name)) - 1)"
    mask_counts = (
        audit.findings()
        .groupBy("copy_id")
        .agg(
            F.expr(f"bit_or({report_bit_sql}) AS found"),
            F.expr(f"bit_or(IF(suppressed, {report_bit_sql}, 0)) AS hidden"),
        )
        .groupBy("found", "hidden")
        .count()
    )
    # A zero-count row keeps every pair in the result even when there are no findings.
    zero_row = audit.catalog.spark.sql("SELECT 0L, 0L, 0L")
    pairs_sql = ", ".join(
        f"struct({literal(report_a)} AS report_a, {literal(report_b)} AS report_b, {a} AS a, {b} AS b)"
        for (a, report_a), (b, report_b) in combinations(enumerate(report_names), 2)
    )
    in_a = "bit_get(found, a) = 1"
    in_b = "bit_get(found, b) = 1"
    conditions = {
        "shared": f"{in_a} AND {in_b}",
        "only_a": f"{in_a} AND NOT {in_b}",
        "only_b": f"{in_b} AND NOT {in_a}",
        "half_dismissed": f"{in_a} AND {in_b} AND bit_get(hidden, a) != bit_get(hidden, b)",
    }
    return (
        mask_counts.union(zero_row)
        .selectExpr("*", f"inline(array({pairs_sql}))")
        .groupBy("report_a", "report_b")
        .agg(
            *(
                F.expr(f"sum(IF({cond}, count, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .selectExpr(
            "* EXCEPT (half_dismissed)",
            "try_divide(shared, shared + only_a + only_b) AS jaccard",
            "half_dismissed",
        )
    )
