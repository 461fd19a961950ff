"""Versioned rows, keyed by ``id``, for the four catalog entities that the feeds edit.

A version holds the row's fields plus ``edit_date`` and ``edit_id``, and versions are ordered by
``VERSION_ORDER_SQL``. Exported rows have no ``edit_id``, and only exported copies have an
``edit_date``, so any edit supersedes an exported bib or call number. A bib's formats are versioned
separately from the bib, since an edit may leave them unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.changes.copy_table import VERSION_ORDER_SQL
from shelfproof.sources.tables import (
    BIB_FIELDS,
    CALL_NUMBER_FIELDS,
    COPY_FIELDS,
    read_table,
)

_EDIT_METADATA_FIELDS = "edit_date TIMESTAMP_NTZ, edit_id BIGINT"
VERSION_SCHEMAS = {
    "item_copy": f"id BIGINT, {COPY_FIELDS}, edit_id BIGINT",
    "call_number": f"id BIGINT, {CALL_NUMBER_FIELDS}, {_EDIT_METADATA_FIELDS}",
    "record_entry": f"id BIGINT, {BIB_FIELDS}, {_EDIT_METADATA_FIELDS}",
    "formats": f"id BIGINT, formats ARRAY<STRING>, {_EDIT_METADATA_FIELDS}",
}

Versions = dict[str, DataFrame]


def catalog_to_versions(catalog: Catalog) -> Versions:
    """Convert the catalog's tables to version rows."""
    formats_agg = F.expr("collect_list(struct(format)).format AS formats")
    formats = catalog.format_rows.groupBy(F.col("bib_id").alias("id")).agg(formats_agg)
    return {
        entity: _conform_to_schema(
            formats if entity == "formats" else catalog.table(entity), schema
        )
        for entity, schema in VERSION_SCHEMAS.items()
    }


def read_edits(spark: SparkSession, folder: str) -> Versions:
    """Read the three edit feeds in ``folder`` as version rows, keeping ``logged_at``."""
    bib_edits = read_table(spark, folder, "bib_edits")
    feeds = {
        "item_copy": (read_table(spark, folder, "copy_edits"), "copy_id"),
        "call_number": (
            read_table(spark, folder, "call_number_edits"),
            "call_number_id",
        ),
        "record_entry": (bib_edits, "bib_id"),
        "formats": (bib_edits.filter("formats IS NOT NULL"), "bib_id"),
    }
    return {
        entity: _conform_to_schema(
            df.withColumnRenamed(key, "id"), VERSION_SCHEMAS[entity], "logged_at"
        )
        for entity, (df, key) in feeds.items()
    }


def get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per ``keys``. A later join on those keys needs no extra shuffle."""
    fields = ", ".join(name for name in versions.columns if name not in keys)
    latest = versions.groupBy(*keys).agg(
        F.expr(f"max_by(struct({fields}), {VERSION_ORDER_SQL}) winner")
    )
    return latest.select(*keys, "winner.*").select(*versions.columns)


def versions_to_catalog(catalog: Catalog, versions: Versions) -> Catalog:
    """Return ``catalog`` with the corresponding tables replaced by ``versions``.

    ``versions`` must include the formats and hold one version per row.
    """
    tables = dict(versions)
    format_attrs = tables.pop("formats").selectExpr(
        "id", "'icon_format' attr", "explode(formats) value"
    )
    return catalog.replacing(**tables, record_attr_flat=format_attrs)


def _conform_to_schema(df: DataFrame, schema: str, *extra_columns: str) -> DataFrame:
    fields = (field.split() for field in schema.split(","))
    existing_columns = df.columns
    columns = [
        name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in fields
    ]
    return df.selectExpr(*columns, *extra_columns)
