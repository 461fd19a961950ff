"""Data quality checks for empty, unindexed, incorrectly indexed and merged bibs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions import marc
from shelfproof.functions.text import is_in
from shelfproof.operators.formats import filter_without_format
from shelfproof.operators.graph import resolve_chains
from shelfproof.operators.holdings import live_call_numbers, with_holdings
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet

# Maps groups of MARC leader record types to the formats that require one of those types.
FORMATS_BY_RECORD_TYPE = {
    ("a", "t"): ("book", "lpbook", "ebook"),
    ("g",): ("dvd", "vhs", "blu-ray"),
    ("i",): ("cdaudiobook", "casaudiobook", "playaway", "eaudio"),
    ("j",): ("cdmusic", "casmusic"),
}


def classify_holding_status(catalog: Catalog) -> DataFrame:
    """Classify each live bib as ``held``, ``online`` only, or ``empty`` (ready to be purged)."""
    bibs_df = catalog.live_bibs.selectExpr(
        "bib_id", f"{marc.has_online_link()} AS online"
    )
    return with_holdings(bibs_df, catalog).selectExpr(
        "bib_id",
        "live_call_numbers",
        "live_copies",
        """CASE WHEN live_copies > 0 THEN 'held'
                WHEN online THEN 'online' ELSE 'empty' END AS status""",
    )


def find_unindexed_bibs(catalog: Catalog) -> DataFrame:
    """Return live bibs without a format row, with counts of affected copies and libraries."""
    unindexed_df = filter_without_format(
        catalog.live_bibs.select("bib_id"), catalog.format_rows
    )
    call_numbers_df = lookup(live_call_numbers(catalog), unindexed_df, "bib_id")
    counts_df = (
        lookup(catalog.live_copies, call_numbers_df, "call_number")
        .groupBy("bib_id")
        .agg(
            F.expr("count(*) AS live_copies"),
            F.expr("count(DISTINCT circ_lib) AS libraries"),
        )
    )
    return unindexed_df.join(counts_df, "bib_id", "left").fillna(
        0, ["live_copies", "libraries"]
    )


def find_format_conflicts(catalog: Catalog) -> DataFrame:
    """Return each format of a live bib that conflicts with the record type in its MARC leader."""
    conflict_condition = " OR ".join(
        f"{is_in('format', formats)} AND NOT {is_in('record_type', record_types)}"
        for record_types, formats in FORMATS_BY_RECORD_TYPE.items()
    )
    record_types_df = catalog.live_bibs.selectExpr(
        "bib_id", f"{marc.RECORD_TYPE.code()} AS record_type"
    )
    conflicts_df = (
        lookup(catalog.format_rows, record_types_df, "bib_id")
        .filter(conflict_condition)
        .distinct()
    )
    return with_holdings(conflicts_df, catalog).drop("live_call_numbers")


def resolve_merge_survivors(catalog: Catalog) -> DataFrame:
    """Resolve each deleted bib to its surviving record and count the live copies left behind."""
    deleted_df = catalog.bibs.filter("bib_deleted").select("bib_id", "merged_to")
    targets_df = catalog.bibs.selectExpr(
        "bib_id AS merged_to", "bib_deleted IS TRUE AS target_deleted"
    )
    # A merge chain ends at its last deleted bib, whose target is either the survivor or missing.
    edges_df = checkpoint_to_parquet(
        lookup(deleted_df, targets_df, "merged_to", "left").selectExpr(
            "bib_id AS node",
            "merged_to AS next",
            "target_deleted IS NOT TRUE AS is_end",
            "IF(NOT target_deleted, merged_to, NULL) AS survivor_id",
        )
    )
    survivors_df = edges_df.selectExpr("node AS end_node", "survivor_id")
    chains_df = lookup(
        resolve_chains(edges_df).rows, survivors_df, "end_node"
    ).withColumnRenamed("node", "bib_id")
    call_numbers_df = lookup(catalog.call_numbers, deleted_df, "bib_id")
    copy_counts_df = (
        lookup(catalog.live_copies, call_numbers_df, "call_number")
        .groupBy("bib_id")
        .count()
    )
    return (
        deleted_df.join(chains_df, "bib_id", "left")
        .join(copy_counts_df, "bib_id", "left")
        .selectExpr(
            "bib_id",
            """CASE WHEN end_node IS NULL THEN 'loop'
                    WHEN survivor_id IS NULL THEN 'dead_end' ELSE 'resolved' END AS outcome""",
            "survivor_id",
            "IF(survivor_id IS NULL, NULL, hops + 1) AS hops",
            "coalesce(count, 0) AS stranded_copies",
        )
    )
