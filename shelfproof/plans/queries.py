"""Entry points for running audit reports on a directory of tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfproof.operators.suppression import drop_suppressed, mark_suppressed
from shelfproof.plans.audit import DEFAULT_CAP, FINDING_COLUMNS, WORKLIST_KEY, Audit
from shelfproof.plans.custom import EXAMPLE_REPORTS_DIR, SqlReport, load_reports
from shelfproof.plans.details import shown_from, with_details
from shelfproof.plans.rules import STANDARD_RULES, standard_rule


def _run_report(
    spark: SparkSession, data_dir: str, name: str, cap: int | None
) -> DataFrame:
    rule = standard_rule(name)
    return (
        Audit.from_folder(spark, data_dir, [rule])
        .report_rows(cap)
        .select(*rule.columns)
    )


def dvd_mismatch(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with DVD keywords on a single-format, non-DVD bib, and vice versa."""
    return _run_report(spark, data_dir, "dvd_mismatch", cap)


def vhs_mismatch(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with VHS keywords on a single-format, non-VHS bib, and vice versa."""
    return _run_report(spark, data_dir, "vhs_mismatch", cap)


def video_mismatch(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with video keywords on a bib with no video format, and vice versa."""
    return _run_report(spark, data_dir, "video_mismatch", cap)


def music_mismatch(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with music keywords on a bib with no music format, and vice versa."""
    return _run_report(spark, data_dir, "music_mismatch", cap)


def large_print_item_on_other_bib(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with large-print keywords on a bib with no large-print format."""
    return _run_report(spark, data_dir, "large_print_item_on_other_bib", cap)


def other_item_on_large_print_bib(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies without large-print keywords on a large-print bib."""
    return _run_report(spark, data_dir, "other_item_on_large_print_bib", cap)


def audio_item_on_other_bib(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies shelved and circulated as audio on a bib with no audio format."""
    return _run_report(spark, data_dir, "audio_item_on_other_bib", cap)


def other_item_on_audio_bib(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find copies with no audio keyword or modifier on a spoken-audio bib (per its MARC leader)."""
    return _run_report(spark, data_dir, "other_item_on_audio_bib", cap)


def eaudio_bib_with_items(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find physical copies attached to an e-audiobook bib."""
    return _run_report(spark, data_dir, "eaudio_bib_with_items", cap)


def ebook_bib_with_items(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Find physical copies attached to a non-deleted e-book bib."""
    return _run_report(spark, data_dir, "ebook_bib_with_items", cap)


def all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings from all ten reports, with dismissed ones flagged as ``suppressed``."""
    return Audit.from_folder(spark, data_dir).findings().select(*FINDING_COLUMNS)


def suppress_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that remain when each dismissal is scoped to the system that made it."""
    audit = Audit.from_folder(spark, data_dir)
    remaining = drop_suppressed(audit.flagged(), audit.ignore, own_system=True)
    findings = mark_suppressed(remaining, audit.ignore, "dismissed_elsewhere")
    return findings.select(
        "report_name", "copy_id", "system_id", "bib_id", "dismissed_elsewhere"
    )


def suppress_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open findings, i.e. those that no system has dismissed."""
    findings = Audit.from_folder(spark, data_dir).open_findings()
    return findings.select("report_name", "copy_id", "system_id", "bib_id", "circ_lib")


def union_directions(
    spark: SparkSession, data_dir: str, report: str = "video_mismatch"
) -> DataFrame:
    """Return a bidirectional report's open findings and which side matched (item or bib)."""
    rule = standard_rule(report)
    claimed_by = f"IF({rule.cues['format'].found()}, 'bib', 'item') AS claimed_by"
    return _run_report(spark, data_dir, report, None).selectExpr(
        "copy_id", "bib_id", claimed_by
    )


def finding_projection(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "copy_id",
        "call_number_label",
        "barcodes",
        "library_name",
    ),
) -> DataFrame:
    """Select ``columns`` for all open findings. Columns a report does not use are null."""
    audit = Audit.from_folder(spark, data_dir).showing(*map(shown_from, columns))
    return with_details(audit.open_findings(), audit.catalog, audit.rules, columns)


def number_findings(
    spark: SparkSession, data_dir: str, report: str = "music_mismatch"
) -> DataFrame:
    """Return one report's open findings, numbered from 1 per system in worklist order."""
    audit = Audit.from_folder(spark, data_dir, [standard_rule(report)])
    return audit.numbered().select(
        "system_id", "row_no", "bib_id", "copy_id", "edit_date"
    )


def prioritize_findings(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the top ``cap`` findings per report and system, ordered by most recent copy edit."""
    rules = [replace(rule, newest_first=True) for rule in STANDARD_RULES]
    audit = Audit.from_folder(spark, data_dir, rules)
    latest_findings = audit.capped(audit.open_findings(), cap)
    return latest_findings.select(*WORKLIST_KEY, "row_no", "copy_id", "edit_date")


def cap_per_system(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the IDs of the top ``cap`` open findings per report and system."""
    audit = Audit.from_folder(spark, data_dir)
    capped_findings = audit.capped(audit.open_findings(), cap)
    return capped_findings.select(*WORKLIST_KEY, "row_no", "bib_id", "copy_id")


def order_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capped findings sorted by system, report and row number."""
    return cap_per_system(spark, data_dir).orderBy("system_id", "report_name", "row_no")


def run_reports(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return capped findings with display columns for all ten reports, without publishing them."""
    return Audit.from_folder(spark, data_dir).report_rows(cap)


def sql_report(
    spark: SparkSession,
    data_dir: str,
    report: SqlReport | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Return a custom SQL report's open findings. Defaults to the barcode example, uncapped."""
    report = report or load_reports(EXAMPLE_REPORTS_DIR)[0]
    audit = Audit.from_folder(spark, data_dir)
    return report.run(audit.catalog, audit.ignore, cap)
