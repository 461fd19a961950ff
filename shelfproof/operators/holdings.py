"""Join copies to their call numbers and count holdings per bib."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.operators.formats import aggregate_formats, get_single_formats
from shelfproof.operators.joins import lookup


def live_call_numbers(catalog: Catalog) -> DataFrame:
    """Return non-deleted call numbers, excluding those with a null deletion flag."""
    return catalog.call_numbers.filter("NOT call_number_deleted")


def get_shelved_copies(catalog: Catalog) -> DataFrame:
    """Return live copies on live call numbers, with ``bib_id`` and ``call_number_label``."""
    return lookup(catalog.live_copies, live_call_numbers(catalog), "call_number")


def single_format_copies(catalog: Catalog) -> DataFrame:
    """Return shelved copies whose bib has exactly one ``format``, excluding placeholder bibs."""
    call_numbers = live_call_numbers(catalog).filter("bib_id > 0")
    call_numbers = lookup(
        call_numbers, get_single_formats(catalog.format_rows), "bib_id"
    )
    return lookup(catalog.live_copies, call_numbers, "call_number")


def with_format(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``format`` string of each row's bib, or null if it has none."""
    formats = aggregate_formats(catalog.format_rows).select("bib_id", "format")
    return lookup(df, formats, "bib_id", "left")


def held_bibs(call_numbers: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the ``bib_id`` of every bib with a live copy on a live call number."""
    with_copies = copies.filter("NOT deleted").select("call_number").distinct()
    live = call_numbers.filter("NOT call_number_deleted")
    return (
        live.join(with_copies, "call_number", "left_semi").select("bib_id").distinct()
    )


def with_holdings(bibs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add counts of each bib's ``live_call_numbers`` and their ``live_copies``, defaulting to 0."""
    per_call_number = catalog.live_copies.groupBy("call_number").count()
    per_bib = (
        live_call_numbers(catalog)
        .join(per_call_number, "call_number", "left")
        .groupBy("bib_id")
        .agg(
            F.count("*").alias("live_call_numbers"), F.sum("count").alias("live_copies")
        )
    )
    return bibs.join(per_bib, "bib_id", "left").fillna(
        0, ["live_call_numbers", "live_copies"]
    )


def denormalize_holdings(catalog: Catalog) -> DataFrame:
    """Return one wide row per copy with a matching call number, bib, location and library.

    Soft-deleted records are included.
    """
    bibs = with_format(catalog.bibs.select("bib_id", "bib_deleted"), catalog)
    df = lookup(
        catalog.copies, lookup(catalog.call_numbers, bibs, "bib_id"), "call_number"
    )
    df = lookup(
        lookup(df, catalog.locations, "location"), catalog.libraries, "circ_lib"
    )
    return catalog.with_system(df, "left").selectExpr(
        "copy_id",
        "call_number AS call_number_id",
        "bib_id",
        "circ_lib",
        "library_name",
        "system_id",
        "call_number_label",
        "location_name",
        "circ_modifier",
        "format",
        "coalesce(NOT (deleted OR call_number_deleted OR bib_deleted), false) AS is_live",
    )
