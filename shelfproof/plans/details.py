"""Enrich findings with display columns. These lookups run last, on the output rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfproof.catalog import Catalog
from shelfproof.functions.text import is_in
from shelfproof.operators.holdings import with_format
from shelfproof.operators.joins import semi_join, lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.plans.rules import Rule

# Maps aliased display columns to their source columns in the findings.
DISPLAY_COLUMN_SOURCES = {
    "barcodes": "barcode",
    "creator_id": "creator",
    "editor_id": "editor",
    "deletor_id": "bib_editor",
    "deletor_email": "bib_editor_email",
}
_LOOKUP_COLUMNS = {"library_name", "format", "marc"}


def shown_from(column: str) -> str:
    """Return the source column name for the display column ``column``."""
    return DISPLAY_COLUMN_SOURCES.get(column, column)


def get_display_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct display columns across ``rules``, in first-seen order."""
    return list(dict.fromkeys(column for rule in rules for column in rule.columns))


def with_details(
    findings: DataFrame, catalog: Catalog, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    """Enrich findings and select ``report_name``, ``row_no`` (if present) and ``columns``.

    Each of ``columns`` is null for reports that do not include it.
    """
    rank_cols = ["row_no"] if "row_no" in findings.columns else []
    source_cols = [
        shown_from(column) for column in columns if column not in _LOOKUP_COLUMNS
    ]
    df = findings.select(
        *dict.fromkeys(["report_name", "bib_id", "circ_lib", *rank_cols, *source_cols])
    )
    if rank_cols or "marc" in columns:
        df = checkpoint_to_parquet(df)
        catalog = _prune_catalog(catalog, df, _report_has_column_sql(rules, "marc"))
    if "format" in columns:
        df = with_format(df, catalog)
    if "library_name" in columns:
        df = lookup(df, catalog.libraries, "circ_lib", "left")
    if "marc" in columns:
        df = lookup(df, catalog.bibs.select("bib_id", "marc"), "bib_id", "left")
    display_exprs = [
        f"IF({_report_has_column_sql(rules, column)}, {shown_from(column)}, NULL) AS {column}"
        for column in columns
    ]
    return df.selectExpr("report_name", *rank_cols, *display_exprs)


def _report_has_column_sql(rules: Sequence[Rule], column: str) -> str:
    report_names = [rule.name for rule in rules if column in rule.columns]
    return (
        "true"
        if len(report_names) == len(rules)
        else is_in("report_name", report_names)
    )


def _prune_catalog(
    catalog: Catalog, findings: DataFrame, marc_condition: str
) -> Catalog:
    """Prune the catalog to the formats and MARC records needed by the checkpointed ``findings``."""
    row_count = findings.count()
    rows_by_table = {
        "record_attr_flat": findings,
        "record_entry": findings.filter(marc_condition),
    }
    return catalog.replacing(
        **{
            table: semi_join(
                catalog.table(table), df.selectExpr("bib_id AS id"), row_count
            )
            for table, df in rows_by_table.items()
        }
    )
