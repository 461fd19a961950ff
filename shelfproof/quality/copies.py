"""Consistency checks across copies. Groups are aggregated first, then joined back to the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.operators.holdings import get_shelved_copies
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet


def find_duplicate_barcodes(catalog: Catalog) -> DataFrame:
    """Return live copies that share a barcode, ignoring case and leading or trailing spaces."""
    copies_df = catalog.live_copies.selectExpr(
        "copy_id", "circ_lib", "upper(trim(barcode)) AS barcode_key"
    ).filter("barcode_key != ''")
    duplicate_keys_df = copies_df.groupBy("barcode_key").count().filter("count > 1")
    duplicates_df = checkpoint_to_parquet(
        lookup(copies_df, duplicate_keys_df, "barcode_key", "left_semi")
    )
    barcode_stats_df = duplicates_df.groupBy("barcode_key").agg(
        F.expr("count(*) AS sharing_copies"),
        F.expr("count(DISTINCT circ_lib) AS sharing_libraries"),
        F.expr("min(copy_id) AS first_copy_id"),
    )
    return lookup(duplicates_df, barcode_stats_df, "barcode_key").drop("circ_lib")


def find_modifier_outliers(catalog: Catalog, min_percent: int = 75) -> DataFrame:
    """Return copies whose circulation modifier differs from the mode for their system and bib.

    The mode must cover at least ``min_percent`` percent of the group's copies that have a modifier.
    """
    group_keys = ["system_id", "bib_id"]
    copies_df = checkpoint_to_parquet(
        catalog.with_system(get_shelved_copies(catalog).filter("bib_id > 0"))
        .selectExpr("copy_id", *group_keys, "lower(trim(circ_modifier)) AS modifier")
        .filter("modifier != ''")
    )
    dominant_modifiers_df = (
        copies_df.groupBy(*group_keys, "modifier")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("max_by(modifier, count) AS usual_modifier"),
            F.expr("sum(count) AS group_copies"),
            F.expr("max(count) AS usual"),
        )
        .filter(
            f"usual < group_copies AND 100 * usual >= {int(min_percent)} * group_copies"
        )
    )
    return lookup(copies_df, dominant_modifiers_df.drop("usual"), group_keys).filter(
        "modifier != usual_modifier"
    )
