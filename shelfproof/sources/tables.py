"""Table schemas and readers for folders that store each table as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COPY_FIELDS = (
    "call_number BIGINT, circ_lib BIGINT, location BIGINT, circ_modifier STRING, barcode STRING, "
    "creator BIGINT, editor BIGINT, edit_date TIMESTAMP_NTZ, deleted BOOLEAN"
)
CALL_NUMBER_FIELDS = "record BIGINT, label STRING, deleted BOOLEAN"
BIB_FIELDS = (
    "marc STRING, deleted BOOLEAN, creator BIGINT, editor BIGINT, merged_to BIGINT"
)
_TIMESTAMP_FIELDS = "edit_date TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
CATALOG_SCHEMAS = {
    "item_copy": f"id BIGINT, {COPY_FIELDS}",
    "call_number": f"id BIGINT, {CALL_NUMBER_FIELDS}",
    "record_entry": f"id BIGINT, {BIB_FIELDS}",
    "record_attr_flat": "id BIGINT, attr STRING, value STRING",
    "copy_location": "id BIGINT, name STRING",
    "usr": "id BIGINT, email STRING",
    "org_unit": "id BIGINT, parent_ou BIGINT, name STRING, shortname STRING",
}
SCHEMAS = CATALOG_SCHEMAS | {
    "ignore_list": "report_name STRING, system_id BIGINT, copy_id BIGINT, stored_at TIMESTAMP_NTZ",
    "submissions": (
        "submission_id BIGINT, received_at TIMESTAMP_NTZ, report_name STRING, system_id STRING, "
        "copy_ids ARRAY<STRING>"
    ),
    "copy_edits": f"edit_id BIGINT, copy_id BIGINT, {COPY_FIELDS}, logged_at TIMESTAMP_NTZ",
    "call_number_edits": (
        f"edit_id BIGINT, call_number_id BIGINT, {CALL_NUMBER_FIELDS}, editor BIGINT, {_TIMESTAMP_FIELDS}"
    ),
    "bib_edits": f"edit_id BIGINT, bib_id BIGINT, {BIB_FIELDS}, formats ARRAY<STRING>, {_TIMESTAMP_FIELDS}",
    "shelf_checks": (
        "check_id BIGINT, copy_id BIGINT, checker BIGINT, checked_at TIMESTAMP_NTZ, "
        "seen_format STRING, fits_shelf BOOLEAN, fits_modifier BOOLEAN"
    ),
}


class InvalidTableError(ValueError):
    """Raised when a table lacks the columns, types or keys that the audit requires."""


def table_path(folder: str, table: str) -> str:
    """Return the path of ``table`` in ``folder``, either a Parquet file or a directory."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def validate_schema(spark: SparkSession, folder: str, table: str) -> None:
    """Raise if a declared column is missing from the stored table or has the wrong type.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    df = spark.read.parquet(table_path(folder, table))
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise InvalidTableError(f"{table} has no column {field.name}")
        if actual_types[field.name] != expected_type:
            raise InvalidTableError(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Catalyst prune it from the plan."""
    return spark.createDataFrame([], schema).limit(0)
