"""End-to-end audit pipeline, from the catalog to the published output."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.functions.text import string_array
from shelfproof.operators.hierarchy import ROOT_UNIT
from shelfproof.operators.lineage import checkpoint, checkpoint_to_parquet
from shelfproof.plans.audit import DEFAULT_CAP, Audit
from shelfproof.plans.custom import SqlReport, combine_reports, load_reports, numbered
from shelfproof.plans.details import get_display_columns, shown_from
from shelfproof.plans.rules import STANDARD_RULES, Rule
from shelfproof.publish.outputs import read_findings, write_findings
from shelfproof.publish.site import Site, SiteOptions
from shelfproof.session import run_concurrently, new_scratch_folder
from shelfproof.sources.folders import OutputFolder
from shelfproof.sources.snapshot import SnapshotStore


@dataclass(frozen=True)
class Worklists:
    """A run's numbered, checkpointed findings and the ordered columns of each report."""

    rows: DataFrame
    columns: dict[str, Sequence[str]]

    def row_counts(self) -> DataFrame:
        """Return the row count per report, including reports with no rows."""
        report_names_df = self.rows.sparkSession.sql(
            f"SELECT explode({string_array(self.columns)}) report_name"
        )
        counts_df = self.rows.groupBy("report_name").count()
        return report_names_df.join(counts_df, "report_name", "left").selectExpr(
            "report_name", "coalesce(count, 0) AS row_count"
        )


class _PrecomputedAudit(Audit):
    """An audit that reuses precomputed findings, leaving only suppression and the cap to apply."""

    def __init__(
        self,
        catalog: Catalog,
        ignore: DataFrame,
        rules: Sequence[Rule],
        flagged: DataFrame,
    ):
        super().__init__(catalog, ignore, rules)
        self._flagged = flagged

    def flagged(
        self, copies: DataFrame | None = None, held: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._flagged
            if copies is None and held is None
            else super().flagged(copies, held)
        )


def precompute_findings(
    catalog: Catalog, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Checkpoint all findings of ``rules`` before suppression, for reuse on the same catalog."""
    source_columns = [shown_from(column) for column in get_display_columns(rules)]
    flagged_df = Audit(catalog, rules=rules).showing(*source_columns).flagged()
    required_columns = {"report_name", "circ_lib", "edit_date", *source_columns}
    return checkpoint_to_parquet(
        flagged_df.select(
            *(column for column in flagged_df.columns if column in required_columns)
        )
    )


def worklists(
    catalog: Catalog,
    ignore: DataFrame,
    cap: int = DEFAULT_CAP,
    rules: Sequence[Rule] = STANDARD_RULES,
    sql_reports: Sequence[SqlReport] = (),
    flagged: DataFrame | None = None,
) -> Worklists:
    """Run the rules and custom SQL reports, keeping up to ``cap`` findings per report and system.

    To skip rule evaluation, pass the output of ``precompute_findings`` for the same catalog and
    rules as ``flagged``.
    """
    report_names = [report.name for report in (*rules, *sql_reports)]
    if (
        not report_names
        or len(set(report_names)) < len(report_names)
        or "index" in report_names
    ):
        raise ValueError(
            "a run needs reports with different names, none of them 'index'"
        )
    audit_factory = (
        Audit if flagged is None else partial(_PrecomputedAudit, flagged=flagged)
    )
    report_dfs = (
        [audit_factory(catalog, ignore, rules).report_rows(int(cap))] if rules else []
    )
    columns_by_report = {rule.name: rule.columns for rule in rules}
    for report in sql_reports:
        report_dfs.append(report.run(catalog, ignore, int(cap)))
        columns_by_report[report.name] = (
            report_dfs[-1].drop("report_name", "row_no").columns
        )
    return Worklists(checkpoint(combine_reports(report_dfs)), columns_by_report)


def run_audit(
    catalog: Catalog,
    ignore_folder: str,
    output_folder: str,
    cap: int = DEFAULT_CAP,
    rules: Sequence[Rule] = STANDARD_RULES,
    sql_reports: Sequence[SqlReport] = (),
    site: SiteOptions = SiteOptions(),
    flagged: DataFrame | None = None,
) -> DataFrame:
    """Audit the catalog, publish the results and return the stored findings.

    Overwrites three datasets under ``output_folder``: ``findings`` (partitioned by system and
    report), ``site`` (pages and indexes) and ``row_counts``. No output is modified until all
    findings are computed, and a run that fails mid-write can be recovered by rerunning it.
    Runs that differ only in their dismissals or cap can share the output of
    ``precompute_findings`` by passing it as ``flagged``.
    """
    spark = catalog.spark
    ignore_df = IgnoreStore(spark, ignore_folder).load()
    results = worklists(catalog, ignore_df, cap, rules, sql_reports, flagged)
    findings_df = results.rows.join(catalog.systems.drop("system_name"), "system_id")
    counts_df = results.row_counts()
    report_site = Site(results.rows, results.columns, catalog.systems, site)
    write_tasks = [
        lambda: write_findings(findings_df, f"{output_folder}/findings"),
        lambda: report_site.write(f"{output_folder}/site"),
        lambda: OutputFolder(spark, f"{output_folder}/row_counts").replace_table(
            counts_df
        ),
    ]
    run_concurrently(spark, lambda task: task(), write_tasks)
    return read_findings(spark, f"{output_folder}/findings", findings_df.schema)


def run_custom_reports(
    spark: SparkSession,
    source_folder: str,
    reports_folder: str,
    ignore_folder: str,
    output_folder: str,
    cap: int | None = None,
    snapshot_folder: str | None = None,
    root_id: int = ROOT_UNIT,
) -> DataFrame:
    """Run SQL reports on a full snapshot of ``source_folder`` and return the stored findings.

    Once all findings are computed, overwrites two datasets under ``output_folder``: ``findings``
    (partitioned by system and report, sorted by ``row_no``) and ``row_counts``. The snapshot is
    written to ``snapshot_folder``, which defaults to a scratch folder in the shared folder.
    """
    if not (reports := load_reports(reports_folder)):
        raise FileNotFoundError(f"no SQL files in {reports_folder}")
    store = SnapshotStore(
        spark, snapshot_folder or new_scratch_folder(spark, "snapshots")
    )
    catalog = Catalog.from_folder(
        spark, store.take_from_folder(source_folder, whole=True), root_id
    )
    ignore_df = IgnoreStore(spark, ignore_folder).load()

    def run_report(report: SqlReport) -> DataFrame:
        report_df = report.run(catalog, ignore_df, cap)
        return numbered(report_df, None) if cap is None else report_df

    report_dfs = run_concurrently(spark, run_report, reports)
    columns_by_report = {
        report.name: df.columns for report, df in zip(reports, report_dfs)
    }
    results = Worklists(checkpoint(combine_reports(report_dfs)), columns_by_report)
    write_findings(results.rows, f"{output_folder}/findings", capped=cap is not None)
    OutputFolder(spark, f"{output_folder}/row_counts").replace_table(
        results.row_counts()
    )
    return read_findings(spark, f"{output_folder}/findings", results.rows.schema)


def export_findings(
    audit: Audit, folder: str, formats: Sequence[str] = ("csv", "json")
) -> dict[str, DataFrame]:
    """Write all open findings to ``folder/<format>`` and return the reloaded exports by format.

    Raises OSError if an export's row count or checksum differs from that of the findings.
    """
    spark = audit.catalog.spark
    findings_df = checkpoint_to_parquet(audit.report_rows())
    expected_checksum = _compute_checksum(findings_df)

    def write_and_verify(file_format: str) -> DataFrame:
        write_findings(findings_df, f"{folder}/{file_format}", file_format)
        exported_df = read_findings(
            spark, f"{folder}/{file_format}", findings_df.schema, file_format
        )
        if _compute_checksum(exported_df) != expected_checksum:
            raise OSError(
                f"the export in {folder}/{file_format} does not read back as written"
            )
        return exported_df

    return dict(zip(formats, run_concurrently(spark, write_and_verify, formats)))


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent hash of the rows."""
    return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
