"""Entry points for running the catalog data quality checks on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.plans.audit import Audit
from shelfproof.plans.rules import standard_rule
from shelfproof.quality import bibs, copies, integrity, matching, records
from shelfproof.session import new_scratch_folder


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's orphaned foreign key values."""
    return integrity.find_orphaned_foreign_keys(Catalog.from_folder(spark, data_dir))


def audit_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live copies that reports skip because of missing or null data, with every reason."""
    return integrity.find_skipped_copies(Catalog.from_folder(spark, data_dir))


def items_on_deleted_bibs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live copies on a deleted bib or call number, which patrons can no longer find."""
    return integrity.stranded_copies(Catalog.from_folder(spark, data_dir))


def duplicate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live copies with duplicate barcodes, which can scan as the wrong item."""
    return copies.find_duplicate_barcodes(Catalog.from_folder(spark, data_dir))


def modifier_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies that deviate from the dominant circulation modifier for their system and bib."""
    return copies.find_modifier_outliers(Catalog.from_folder(spark, data_dir))


def bibs_with_live_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live bibs as held, online-only or empty."""
    return bibs.classify_holding_status(Catalog.from_folder(spark, data_dir))


def bibs_without_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live bibs that have no format and need reindexing, with affected copy counts."""
    return bibs.find_unindexed_bibs(Catalog.from_folder(spark, data_dir))


def marc_format_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bibs whose indexed format conflicts with their leader, a cause of false positives."""
    return bibs.find_format_conflicts(Catalog.from_folder(spark, data_dir))


def bib_merge_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deleted bib to the surviving record that its remaining copies should move to."""
    return bibs.resolve_merge_survivors(Catalog.from_folder(spark, data_dir))


def marc_fixed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the codes and flags used by the reports from each bib's MARC record."""
    return records.extract_fixed_fields(Catalog.from_folder(spark, data_dir).bibs)


def marc_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per MARC subfield, quarantining records that cannot be parsed."""
    bibs_df = Catalog.from_folder(spark, data_dir).bibs
    parsed_df, _ = records.parse_and_store(bibs_df, new_scratch_folder(spark, "marc"))
    return records.explode_subfields(parsed_df)


def marc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return structural validation errors in the MARC records of live bibs."""
    live_bibs_df = Catalog.from_folder(spark, data_dir).bibs.filter("NOT bib_deleted")
    return records.find_validation_errors(live_bibs_df)


def duplicate_bib_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bibs linked by shared ISBNs to identify merge candidates."""
    return matching.group_bibs_by_isbn(
        Catalog.from_folder(spark, data_dir).bibs.filter("bib_id > 0")
    )


def rehome_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each copy on the wrong bib, suggest a bib of the same work in the expected format."""
    audit = Audit.from_folder(
        spark, data_dir, [*map(standard_rule, matching.EXPECTED_FORMATS)]
    )
    return matching.suggest_target_bibs(audit.open_findings(), audit.catalog)
