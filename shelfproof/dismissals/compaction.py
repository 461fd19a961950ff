"""The compacted ignore list: a keyed table with one row per report, system and copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.dismissals.store import IGNORE_COLUMNS, IgnoreStore
from shelfproof.operators.suppression import ENTRY_KEY
from shelfproof.sources.folders import BatchFolder
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import SCHEMAS

_SCHEMA = (
    "report_name STRING, system_id BIGINT, copy_id BIGINT, entries BIGINT, "
    "first_stored_at TIMESTAMP_NTZ, last_stored_at TIMESTAMP_NTZ, origin STRING"
)
_KEY_NOT_NULL_SQL = " AND ".join(f"{column} IS NOT NULL" for column in ENTRY_KEY)


class CompactIgnoreList:
    """An incrementally compacted copy of an ignore store that suppresses the same findings."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, f"{folder}/entries", _SCHEMA, ENTRY_KEY)
        self._keyless = BatchFolder(spark, f"{folder}/set_aside")

    def read(self) -> DataFrame:
        """Return each key with its entry count, first and last timestamps, and ``origin``."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the entries quarantined because a key column is null."""
        return self._keyless.read(SCHEMAS["ignore_list"])

    def catch_up(self, store: IgnoreStore) -> None:
        """Upsert each unmerged batch of ``store``, updating only the keys in that batch."""
        for batch in sorted(set(store.batches()) - set(self._table.labels())):
            entries = store.entries([batch])
            self._keyless.append(
                batch,
                entries.filter(f"NOT ({_KEY_NOT_NULL_SQL})").select(*IGNORE_COLUMNS),
            )
            updates = entries.filter(_KEY_NOT_NULL_SQL).selectExpr(
                *ENTRY_KEY,
                "1L AS entries",
                "stored_at AS first_stored_at",
                "stored_at AS last_stored_at",
                "IF(submission_id IS NULL, 'stored', 'submitted') AS origin",
            )
            updates = _aggregate_entries(updates)
            existing = self._table.matching(
                entries.filter(_KEY_NOT_NULL_SQL).select(*ENTRY_KEY)
            )
            self._table.merge(batch, _aggregate_entries(existing.unionByName(updates)))


def _aggregate_entries(df: DataFrame) -> DataFrame:
    return df.groupBy(*ENTRY_KEY).agg(
        F.sum("entries").alias("entries"),
        F.min("first_stored_at").alias("first_stored_at"),
        F.max("last_stored_at").alias("last_stored_at"),
        F.expr(
            """CASE WHEN every(origin = 'stored') THEN 'stored'
                    WHEN every(origin = 'submitted') THEN 'submitted' ELSE 'both' END AS origin"""
        ),
    )
