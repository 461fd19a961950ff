"""Referential integrity checks: orphaned foreign keys and copies that the reports skip."""

from functools import reduce

from pyspark.sql import DataFrame

from shelfproof.catalog import Catalog
from shelfproof.operators.joins import lookup

# Each entry is (referencing table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("item_copy", "call_number", "call_number"),
    ("item_copy", "circ_lib", "org_unit"),
    ("item_copy", "location", "copy_location"),
    ("item_copy", "creator", "usr"),
    ("item_copy", "editor", "usr"),
    ("call_number", "record", "record_entry"),
    ("record_attr_flat", "id", "record_entry"),
    ("record_entry", "creator", "usr"),
    ("record_entry", "editor", "usr"),
    ("record_entry", "merged_to", "record_entry"),
    ("org_unit", "parent_ou", "org_unit"),
)

# Conditions under which a report may silently skip a live copy, keyed by reason.
SKIP_CONDITIONS = {
    "no_call_number": "call_number_known IS NULL",
    "no_location": "location_known IS NULL",
    "no_creator": "creator_known IS NULL",
    "no_editor": "editor_known IS NULL",
    "no_system": "system_id IS NULL",
    "null_modifier": "circ_modifier IS NULL",
    "null_location_name": "location_known AND location_name IS NULL",
    "call_number_not_live": "call_number_known AND call_number_deleted IS NOT FALSE",
    "null_label": "unlabelled",
    "no_bib": "call_number_known AND bib_known IS NULL",
    "placeholder_bib": "bib_known AND bib_id <= 0",
}


def find_orphaned_foreign_keys(catalog: Catalog) -> DataFrame:
    """Return each orphaned foreign key value with the number of rows that reference it."""
    orphan_dfs = (
        catalog.table(table)
        .selectExpr(f"{column} AS id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
        .join(catalog.table(referenced_table), "id", "left_anti")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "id AS missing_id",
            "count AS referring_rows",
        )
        for table, column, referenced_table in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphan_dfs)


def find_skipped_copies(catalog: Catalog) -> DataFrame:
    """Return live copies skipped by at least one report, with one row per copy and reason."""
    call_numbers_df = catalog.call_numbers.selectExpr(
        "*", "true AS call_number_known", "call_number_label IS NULL AS unlabelled"
    )
    bibs_df = catalog.bibs.selectExpr("bib_id", "true AS bib_known")
    call_number_bibs_df = lookup(call_numbers_df, bibs_df, "bib_id", "left")
    locations_df = catalog.locations.selectExpr("*", "true AS location_known")
    copies_df = lookup(catalog.live_copies, call_number_bibs_df, "call_number", "left")
    copies_df = catalog.with_user(catalog.with_user(copies_df, "creator"), "editor")
    copies_df = catalog.with_system(
        lookup(copies_df, locations_df, "location", "left"), "left"
    )
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in SKIP_CONDITIONS.items()
    )
    return (
        copies_df.filter(" OR ".join(SKIP_CONDITIONS.values()))
        .selectExpr("copy_id", f"explode(array({reasons_sql})) AS reason", "circ_lib")
        .filter("reason IS NOT NULL")
    )


def stranded_copies(catalog: Catalog) -> DataFrame:
    """Return live copies on a deleted bib or call number, with the user who deleted the bib."""
    call_numbers_df = lookup(
        catalog.call_numbers.filter("bib_id > 0"), catalog.bibs, "bib_id"
    )
    call_numbers_df = call_numbers_df.filter(
        "bib_deleted OR call_number_deleted"
    ).selectExpr(
        "call_number",
        "bib_id",
        "call_number_label",
        """CASE WHEN bib_deleted AND call_number_deleted THEN 'both'
                WHEN bib_deleted THEN 'bib' ELSE 'call_number' END AS cause""",
        "IF(bib_deleted, bib_editor, NULL) AS deletor",
    )
    copies_df = catalog.with_system(
        lookup(catalog.live_copies, call_numbers_df, "call_number")
    )
    return catalog.with_user(copies_df, "deletor").selectExpr(
        "system_id",
        "bib_id",
        "copy_id",
        "circ_lib",
        "call_number_label",
        "cause",
        "deletor AS deletor_id",
        "deletor_email",
    )
