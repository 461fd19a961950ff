"""Root-cause analysis: the users, bibs and shelving locations where a fix has the most impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.analytics.summaries import flagged_copies
from shelfproof.operators.holdings import with_format, with_holdings
from shelfproof.operators.joins import lookup
from shelfproof.operators.ordering import top_n_per_group
from shelfproof.plans.audit import Audit

_UNPIVOT_ROLES_SQL = """stack(4,
    'copy_creator', creator, 'copy_editor', editor,
    'bib_creator', bib_creator, 'bib_editor', bib_editor) AS (staff_role, user_id)"""


def compute_staff_mismatch_rates(audit: Audit) -> DataFrame:
    """Count live copies per user and role, and compute the fraction with an open finding."""
    catalog = audit.catalog
    user_cols = ["creator", "editor", "bib_creator", "bib_editor"]
    call_number_bibs = lookup(catalog.call_numbers, catalog.bibs, "bib_id")
    copies = lookup(catalog.live_copies, call_number_bibs, "call_number", "left")
    flagged = (
        audit.open_findings(catalog.live_copies)
        .select("copy_id", *user_cols)
        .distinct()
    )
    indicators = copies.selectExpr(*user_cols, "1 AS copies", "0 AS flagged").union(
        flagged.selectExpr(*user_cols, "0", "1")
    )
    return (
        indicators.selectExpr(_UNPIVOT_ROLES_SQL, "copies", "flagged")
        .groupBy("user_id", "staff_role")
        .agg(F.expr("sum(copies) AS copies"), F.expr("sum(flagged) AS flagged_copies"))
        .join(catalog.table("usr").withColumnRenamed("id", "user_id"), "user_id")
        .select("user_id", "staff_role", "email", "copies", "flagged_copies")
        .selectExpr("*", "flagged_copies / copies AS rate")
    )


def find_suspect_bibs(
    audit: Audit, min_systems: int = 2, min_percent: int = 80
) -> DataFrame:
    """Find likely incorrect bibs, where one report flags most copies across multiple systems."""
    catalog = audit.catalog
    flagged_counts = (
        audit.open_findings(catalog.live_copies)
        .filter("NOT call_number_deleted AND bib_id > 0")
        .groupBy("report_name", "bib_id")
        .agg(
            F.expr("count(*) AS flagged_copies"),
            F.expr("count(DISTINCT system_id) AS systems"),
        )
        .filter(f"systems >= {int(min_systems)}")
    )
    suspect_bibs = with_holdings(flagged_counts, catalog).filter(
        f"100 * flagged_copies >= {int(min_percent)} * live_copies"
    )
    return with_format(suspect_bibs, catalog).select(
        "report_name", "bib_id", "format", "live_copies", "flagged_copies", "systems"
    )


def get_top_flagged_locations(audit: Audit, top_n: int = 5) -> DataFrame:
    """Return each system's ``top_n`` locations by flagged copies, with their most common report."""
    catalog = audit.catalog
    location_key = ["system_id", "location"]
    # Count each copy under its first report only, so the sum equals the distinct copy count.
    flagged_counts = (
        flagged_copies(audit, *location_key)
        .selectExpr(*location_key, "posexplode(reports) AS (place, report_name)")
        .groupBy(*location_key, "report_name")
        .agg(F.expr("count(*) AS findings"), F.expr("count_if(place = 0) AS copies"))
        .groupBy(*location_key)
        .agg(
            F.expr("sum(copies) AS flagged_copies"),
            F.expr("min_by(report_name, struct(-findings, report_name)) AS top_report"),
        )
        .join(catalog.locations, "location")
    )
    order_by = [F.desc("flagged_copies"), "location"]
    live_counts = (
        catalog.with_system(catalog.live_copies).groupBy(*location_key).count()
    )
    return (
        top_n_per_group(flagged_counts, ["system_id"], order_by, top_n, "position")
        .join(live_counts, location_key)
        .selectExpr(
            "system_id",
            "position",
            "location AS location_id",
            "location_name",
            "count AS live_copies",
            "flagged_copies",
            "top_report",
        )
    )
