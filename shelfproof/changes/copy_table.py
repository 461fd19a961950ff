"""Current state of every copy, built from the export and subsequent edits.

The version with the latest ``edit_date`` is kept, with nulls ordered first. Ties are broken by the
highest ``edit_id``; the exported row has none, so it ranks lowest. The result is therefore
unaffected by out-of-order or duplicate edits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import COPY_FIELDS

COPY_COLUMNS = [field.split()[0] for field in COPY_FIELDS.split(",")]
VERSION_COLUMNS = ["copy_id", *COPY_COLUMNS, "edit_id"]
# Structs compare field by field with nulls first, which matches the version ordering.
VERSION_ORDER_SQL = "struct(edit_date, edit_id)"


def copies_to_versions(copies: DataFrame) -> DataFrame:
    """Convert exported copies to version rows with a null ``edit_id``."""
    return copies.selectExpr("copy_id", *COPY_COLUMNS, "BIGINT(NULL) AS edit_id")


def union_versions(copies: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the exported rows with the edits, without deduplicating redelivered edits."""
    return copies_to_versions(copies).union(edits.select(*VERSION_COLUMNS))


def latest_version_sql() -> str:
    """Return the SQL aggregate that selects a group's latest version as a struct."""
    return f"max_by(struct({', '.join(VERSION_COLUMNS[1:])}), {VERSION_ORDER_SQL})"


def get_latest_applicable_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each copy's latest edit if it supersedes the ``current`` version or the copy is new.

    ``former_call_number`` and ``former_deleted`` come from the superseded version.
    """
    latest_edits = edits.groupBy("copy_id").agg(
        F.expr(latest_version_sql()).alias("version")
    )
    stored_versions = current.selectExpr(
        "copy_id",
        f"{VERSION_ORDER_SQL} AS stored",
        "call_number AS former_call_number",
        "deleted AS former_deleted",
    )
    return (
        latest_edits.select("copy_id", "version.*")
        .join(stored_versions, "copy_id", "left")
        .filter(f"stored IS NULL OR {VERSION_ORDER_SQL} > stored")
        .select(*VERSION_COLUMNS, "former_call_number", "former_deleted")
    )


def upsert_edits(current: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Upsert ``latest_edits`` into ``current`` by ``copy_id``."""
    unchanged = current.join(latest_edits, "copy_id", "left_anti")
    return unchanged.unionByName(latest_edits.select(*VERSION_COLUMNS))


class CopyTable(KeyedTable):
    """The stored copy table, with the ``edit_id`` that each row came from."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"copy_id BIGINT, {COPY_FIELDS}, edit_id BIGINT"
        super().__init__(spark, folder, schema, ["copy_id"])

    def load_export(self, copies: DataFrame) -> None:
        """Initialize the table from the exported copies, unless it is already initialized."""
        if not self.labels():
            self.replace("export", copies_to_versions(copies), size=copies.count())

    def winners(self, edits: DataFrame) -> DataFrame:
        """Return the latest applicable edits, reading only the stored rows of edited copies."""
        return get_latest_applicable_edits(
            self.matching(edits.select("copy_id")), edits
        )

    def apply(self, label: str, edits: DataFrame) -> None:
        """Upsert a batch of edits, writing only the changed rows."""
        self.merge(label, self.winners(edits))
