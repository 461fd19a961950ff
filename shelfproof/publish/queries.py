"""Publishing jobs that read a folder of tables and write their output to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.functions.text import format_report_title
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import DEFAULT_CAP, WORKLIST_KEY, Audit
from shelfproof.plans.custom import EXAMPLE_REPORTS_DIR, combine_reports, load_reports
from shelfproof.plans.details import get_display_columns, with_details
from shelfproof.publish.links import LinkPaths, build_links
from shelfproof.publish.outputs import read_findings, write_findings
from shelfproof.publish.run import (
    export_findings,
    precompute_findings,
    run_audit,
    run_custom_reports,
    worklists,
)
from shelfproof.publish.site import Site
from shelfproof.session import new_scratch_folder
from shelfproof.sources.tables import read_table, table_path

RUN_COLUMNS = "report_name system_id system_shortname row_no bib_id copy_id circ_lib library_name".split()
EXPORT_COLUMNS = (
    "report_name system_id bib_id copy_id circ_lib library_name call_number_label format marc "
    "barcodes creator_id creator_email editor_id editor_email deletor_id deletor_email"
).split()


def audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all reports, publish each system's capped findings, and return the stored rows."""
    catalog = Catalog.from_folder(spark, data_dir)
    output_folder = new_scratch_folder(spark, "audit")
    return run_audit(
        catalog, table_path(data_dir, "ignore_list"), output_folder
    ).select(*RUN_COLUMNS)


def audit_rerun_after_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish before and after ingesting form submissions, and return each finding's status."""
    catalog = Catalog.from_folder(spark, data_dir)
    ignore_folder = new_scratch_folder(spark, "ignore")
    output_folder = new_scratch_folder(spark, "audit")
    store = IgnoreStore(spark, ignore_folder)
    store.append("0-initial", read_table(spark, data_dir, "ignore_list"))
    join_keys = [*FINDING_KEY, "system_id"]
    flagged_df = precompute_findings(catalog)
    first_run_df = run_audit(catalog, ignore_folder, output_folder, flagged=flagged_df)
    before_df = checkpoint(
        first_run_df.selectExpr(*join_keys, "row_no AS row_no_before")
    )
    store.ingest(read_table(spark, data_dir, "submissions"))
    second_run_df = run_audit(catalog, ignore_folder, output_folder, flagged=flagged_df)
    after_df = second_run_df.selectExpr(*join_keys, "row_no AS row_no_after")
    return before_df.join(after_df, join_keys, "full").selectExpr(
        "*",
        """CASE WHEN row_no_after IS NULL THEN 'dismissed'
                WHEN row_no_before IS NULL THEN 'promoted' ELSE 'kept' END AS status""",
    )


def _publish_site(spark: SparkSession, data_dir: str) -> Site:
    catalog = Catalog.from_folder(spark, data_dir)
    results = worklists(catalog, read_table(spark, data_dir, "ignore_list"))
    site = Site(results.rows, results.columns, catalog.systems)
    site.write(new_scratch_folder(spark, "site"))
    return site


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the site and return its pages, one per system and report."""
    return _publish_site(spark, data_dir).pages


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the site and return the links on its root index and on each system's index."""
    links_df = _publish_site(spark, data_dir).index_links
    return links_df.select("page", "position", "system_id", "target", "link_text")


def findings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every system's uncapped findings as CSV and JSON, and read back the CSV."""
    exports = export_findings(
        Audit.from_folder(spark, data_dir), new_scratch_folder(spark, "export")
    )
    return exports["csv"].select(*EXPORT_COLUMNS)


def findings_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write open finding IDs to Parquet, partitioned by system and report, and read them back."""
    findings_df = Audit.from_folder(spark, data_dir).open_findings()
    findings_df = checkpoint(
        findings_df.select(*FINDING_KEY, "system_id", "bib_id", "circ_lib")
    )
    output_folder = new_scratch_folder(spark, "findings")
    write_findings(findings_df, output_folder)
    return read_findings(spark, output_folder, findings_df.schema)


def custom_sql_reports(
    spark: SparkSession, data_dir: str, reports_folder: str = EXAMPLE_REPORTS_DIR
) -> DataFrame:
    """Run and store every SQL report in a folder, defaulting to the two bundled examples."""
    title_sql = f"{format_report_title('report_name')} AS title"
    return _run_and_store_reports(
        spark, data_dir, reports_folder, DEFAULT_CAP
    ).selectExpr("report_name", title_sql, "system_id", "row_no", "copy_id", "circ_lib")


def custom_bib_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and publish the two bib-level example reports, including their pages and indexes."""
    reports = load_reports(EXAMPLE_REPORTS_DIR / "on_bibs")
    output_folder = new_scratch_folder(spark, "audit")
    catalog = Catalog.from_folder(spark, data_dir)
    ignore_folder = table_path(data_dir, "ignore_list")
    findings_df = run_audit(
        catalog, ignore_folder, output_folder, rules=(), sql_reports=reports
    )
    return findings_df.select(*WORKLIST_KEY, "row_no", "bib_id", "copies", "branches")


def custom_reports_any_table(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Run and store the two example reports that read shelf checks and call number edits."""
    findings_df = _run_and_store_reports(
        spark, data_dir, EXAMPLE_REPORTS_DIR / "on_other_tables", cap
    )
    report_columns = ["failed_checks", "last_failed_at", "edits", "last_edited_at"]
    return findings_df.select(*WORKLIST_KEY, "copy_id", "circ_lib", *report_columns)


def custom_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all tables, run the two example scripts on the snapshot, and store all findings."""
    ignore_folder = table_path(data_dir, "ignore_list")
    output_folder = new_scratch_folder(spark, "audit")
    findings_df = run_custom_reports(
        spark, data_dir, EXAMPLE_REPORTS_DIR / "scripts", ignore_folder, output_folder
    )
    return findings_df.select(
        *WORKLIST_KEY, "row_no", "copy_id", "checks", "bib_id", "copies"
    )


def _run_and_store_reports(
    spark: SparkSession, data_dir: str, reports_folder: str, cap: int | None
) -> DataFrame:
    audit = Audit.from_folder(spark, data_dir)
    output_folder = new_scratch_folder(spark, "custom-reports")
    report_dfs = [
        report.run(audit.catalog, audit.ignore, cap)
        for report in load_reports(reports_folder)
    ]
    findings_df = checkpoint(combine_reports(report_dfs))
    write_findings(findings_df, output_folder)
    return read_findings(spark, output_folder, findings_df.schema)


def entity_links(
    spark: SparkSession, data_dir: str, paths: LinkPaths = LinkPaths()
) -> DataFrame:
    """Return the URL for each linkable ID and email address in the open findings."""
    audit = Audit.from_folder(spark, data_dir)
    columns = ["system_id", *filter(paths.url, get_display_columns(audit.rules))]
    findings_df = with_details(
        audit.open_findings(), audit.catalog, audit.rules, columns
    )
    return build_links(
        lookup(findings_df, audit.catalog.systems, "system_id"), FINDING_KEY, paths
    )


def system_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open finding counts per system and report, with the report title."""
    counts_df = (
        Audit.from_folder(spark, data_dir)
        .open_findings()
        .groupBy(*WORKLIST_KEY)
        .count()
    )
    title_sql = f"{format_report_title('report_name')} AS title"
    return counts_df.selectExpr(
        "system_id", "report_name", title_sql, "count AS findings"
    )


def systems_with_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the systems with at least one open finding."""
    audit = Audit.from_folder(spark, data_dir)
    system_ids_df = audit.open_findings().select("system_id").distinct()
    return audit.catalog.systems.join(system_ids_df, "system_id", "left_semi")


def report_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report name in the ignore list, with its title and entry count."""
    ignore_df = read_table(spark, data_dir, "ignore_list").filter(
        "report_name IS NOT NULL"
    )
    title_sql = f"{format_report_title('report_name')} AS title"
    return (
        ignore_df.groupBy("report_name")
        .count()
        .selectExpr("report_name", title_sql, "count AS entries")
    )
