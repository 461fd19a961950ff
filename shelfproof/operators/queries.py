"""Standalone queries that run individual report operators on a directory of tables.

Useful for exploring the data while writing a rule. Defaults match the standard rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.functions import marc
from shelfproof.functions.keywords import FIELD_TEXT, Cue, Keywords
from shelfproof.functions.text import is_in
from shelfproof.operators.formats import (
    aggregate_formats,
    get_single_formats,
    filter_without_format,
)
from shelfproof.operators.hierarchy import ROOT_UNIT, unit_ancestors
from shelfproof.operators.holdings import (
    denormalize_holdings,
    get_shelved_copies,
    with_format,
)
from shelfproof.operators.joins import lookup
from shelfproof.plans.vocabulary import STANDARD_VOCABULARY as WORDS
from shelfproof.session import new_scratch_folder
from shelfproof.sources.folders import OutputFolder
from shelfproof.sources.tables import read_table, table_path


def holdings_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized holdings table used by custom reports and read it back."""
    holdings = denormalize_holdings(Catalog.from_folder(spark, data_dir))
    path = table_path(output_dir or new_scratch_folder(spark, "tables"), "holdings")
    return OutputFolder(spark, path).replace_table(holdings)


def org_ancestor_at_depth(
    spark: SparkSession, data_dir: str, root_id: int = ROOT_UNIT
) -> DataFrame:
    """Return each org unit's ancestor at every depth, for grouping findings at any level."""
    return unit_ancestors(read_table(spark, data_dir, "org_unit"), root_id)


def assign_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies that circulate within a library system, with the system's ID and names."""
    catalog = Catalog.from_folder(spark, data_dir)
    copies = catalog.with_system(catalog.copies.select("copy_id", "circ_lib"))
    return lookup(copies, catalog.systems, "system_id")


def live_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies visible to patrons.

    The copy, its call number and its bib must not be deleted. Placeholder bibs are excluded.
    """
    catalog = Catalog.from_folder(spark, data_dir)
    shelves = lookup(catalog.call_numbers, catalog.live_bibs, "bib_id", "left_semi")
    visible = lookup(
        catalog.live_copies, shelves.filter("NOT call_number_deleted"), "call_number"
    )
    return visible.select("copy_id", "call_number", "bib_id", "circ_lib")


def bib_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bib's aggregated format string and a single-format flag."""
    return aggregate_formats(Catalog.from_folder(spark, data_dir).format_rows)


def single_format_bibs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bibs with exactly one format. The DVD and VHS reports check only these."""
    return get_single_formats(Catalog.from_folder(spark, data_dir).format_rows)


def format_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call number with its bib's format string (null if the bib has no format)."""
    catalog = Catalog.from_folder(spark, data_dir)
    return with_format(catalog.call_numbers.drop("call_number_deleted"), catalog)


def format_test(
    spark: SparkSession, data_dir: str, cue: Cue = WORDS.video_format
) -> DataFrame:
    """Classify each bib's format against ``cue`` as ``has``, ``lacks`` or ``missing`` (null)."""
    catalog = Catalog.from_folder(spark, data_dir)
    outcome_expr = (
        f"IF(format IS NULL, 'missing', IF({cue.found()}, 'has', 'lacks')) AS outcome"
    )
    return with_format(catalog.bibs.select("bib_id"), catalog).selectExpr(
        "*", outcome_expr
    )


def bibs_lacking_format(
    spark: SparkSession, data_dir: str, cue: Cue = WORDS.large_print_format
) -> DataFrame:
    """Return bibs with no format matching ``cue``, including bibs without any format."""
    catalog = Catalog.from_folder(spark, data_dir)
    return filter_without_format(
        catalog.bibs.select("bib_id"), catalog.format_rows.filter(cue.found())
    )


def _load_shelf_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog.from_folder(spark, data_dir)
    copies = lookup(get_shelved_copies(catalog), catalog.locations, "location")
    return copies.select(
        "copy_id", "call_number_label", "location_name", "circ_modifier"
    )


def keyword_any(
    spark: SparkSession, data_dir: str, cue: Cue = WORDS.video_cue
) -> DataFrame:
    """Return shelved copies that match ``cue`` in any of its fields."""
    return _load_shelf_texts(spark, data_dir).filter(cue.found())


def keyword_none(
    spark: SparkSession, data_dir: str, cue: Cue = WORDS.video_cue
) -> DataFrame:
    """Return shelved copies that do not match ``cue``, excluding any with a null cue field."""
    return _load_shelf_texts(spark, data_dir).filter(f"NOT {cue.found()}")


def label_or_location_match(
    spark: SparkSession, data_dir: str, cue: Cue = WORDS.large_print_cue
) -> DataFrame:
    """Return shelved copies whose label or location matches ``cue``, with a flag for each field."""
    match_flags = _load_shelf_texts(spark, data_dir).selectExpr(
        "copy_id",
        f"{Cue(label=cue.label).found()} AS in_label",
        f"{Cue(location=cue.location).found()} AS in_location",
    )
    return match_flags.filter("in_label OR in_location")


def keyword_with_veto(
    spark: SparkSession, data_dir: str, keywords: Keywords = WORDS.music_cue.label
) -> DataFrame:
    """Return call numbers whose label matches a keyword and none of the exclusion terms."""
    call_numbers = Catalog.from_folder(spark, data_dir).call_numbers.drop(
        "call_number_deleted"
    )
    return call_numbers.filter(keywords.found_in(FIELD_TEXT["label"]))


def modifier_in_list(
    spark: SparkSession, data_dir: str, modifiers: Sequence[str] = WORDS.audio_modifiers
) -> DataFrame:
    """Flag whether each copy's circulation modifier exactly matches one of ``modifiers``.

    The flag is null for copies without a modifier.
    """
    listed_expr = f"{is_in('circ_modifier', modifiers)} AS listed"
    copies = Catalog.from_folder(spark, data_dir).copies
    return copies.selectExpr("copy_id", "circ_modifier", listed_expr)


def marc_fixed_field(
    spark: SparkSession,
    data_dir: str,
    position: marc.Position = marc.RECORD_TYPE,
    codes: str = marc.SPOKEN_AUDIO_TYPES,
) -> DataFrame:
    """Return bibs whose MARC text has one of ``codes`` at the given fixed-field position."""
    return (
        Catalog.from_folder(spark, data_dir)
        .bibs.filter(position.holds(codes))
        .select("bib_id")
    )


def marc_online_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bibs whose MARC text links to an online resource."""
    return (
        Catalog.from_folder(spark, data_dir)
        .bibs.filter(marc.has_online_link())
        .select("bib_id")
    )
