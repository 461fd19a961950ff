"""Entry points that run the finding and keyword analytics on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.analytics import accuracy, causes, estimates, summaries, tuning
from shelfproof.catalog import Catalog
from shelfproof.plans.audit import Audit
from shelfproof.plans.rules import standard_rule
from shelfproof.plans.vocabulary import STRICT_LARGE_PRINT, Vocabulary
from shelfproof.sources.tables import read_table


def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows found, suppressed and shown within the row cap for each report."""
    return summaries.summarize_run(Audit.from_folder(spark, data_dir))


def mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank systems by the fraction of their live copies with open findings."""
    return summaries.compute_system_mismatch_rates(Audit.from_folder(spark, data_dir))


def findings_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open findings by month of last edit, to distinguish old backlog from new errors."""
    return summaries.compute_monthly_trend(
        Audit.from_folder(spark, data_dir).open_findings()
    )


def findings_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open findings for each org unit, including its descendants."""
    return summaries.roll_up_findings_by_org_unit(Audit.from_folder(spark, data_dir))


def report_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies flagged by both reports of each pair, and those dismissed in only one."""
    return summaries.compute_report_overlap(Audit.from_folder(spark, data_dir))


def staff_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute open findings to the users who created or last edited the copies and bibs."""
    return causes.compute_staff_mismatch_rates(Audit.from_folder(spark, data_dir))


def suspect_bibs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bibs whose copies share a finding across systems, where one fix clears them all."""
    return causes.find_suspect_bibs(Audit.from_folder(spark, data_dir))


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's five shelving locations with the most flagged copies."""
    return causes.get_top_flagged_locations(Audit.from_folder(spark, data_dir))


def flagged_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct titles each system holds and how many have open findings."""
    return estimates.estimate_title_coverage(Audit.from_folder(spark, data_dir))


def finding_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of days since last edit for each report's open findings."""
    return estimates.estimate_age_quantiles(Audit.from_folder(spark, data_dir))


def mismatch_rate_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate each report's mismatch rate from a 10% random sample of live copies."""
    return estimates.estimate_mismatch_rates(
        Audit.from_folder(spark, data_dir), seed=seed
    )


def spot_check_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 5% of dismissed findings per system and report for independent review."""
    return estimates.sample_dismissed_findings(
        Audit.from_folder(spark, data_dir).findings(), seed=seed
    )


def item_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the keyword families each copy matches, distinguishing unknown (null) from false."""
    return tuning.compute_cue_flags(Catalog.from_folder(spark, data_dir))


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies matching each keyword per field, as a substring, word prefix and whole word."""
    return tuning.count_keyword_hits(
        Catalog.from_folder(spark, data_dir), tuning.get_cue_keywords()
    )


def vocabulary_trial(
    spark: SparkSession,
    data_dir: str,
    report_name: str = "large_print_item_on_other_bib",
    vocabulary: Vocabulary = STRICT_LARGE_PRINT,
) -> DataFrame:
    """Return the findings that an alternative vocabulary would add to or drop from a report."""
    catalog = Catalog.from_folder(spark, data_dir)
    baseline = standard_rule(report_name)
    candidate = standard_rule(report_name, vocabulary)
    return tuning.compare_rules(
        catalog, read_table(spark, data_dir, "ignore_list"), baseline, candidate
    )


def frequent_label_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each system's frequent label prefixes, as a basis for choosing its keywords."""
    return tuning.find_frequent_prefixes(Catalog.from_folder(spark, data_dir))


def cue_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that reliably predict a format, as candidates for new keywords."""
    return tuning.mine_format_association_rules(Catalog.from_folder(spark, data_dir))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's precision and recall against staff shelf checks."""
    checks = read_table(spark, data_dir, "shelf_checks")
    return accuracy.compute_report_accuracy(Audit.from_folder(spark, data_dir), checks)
