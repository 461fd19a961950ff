"""Audit successive batches of copies against an otherwise static catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import cache_or_checkpoint
from shelfproof.operators.suppression import ENTRY_KEY
from shelfproof.plans.audit import Audit
from shelfproof.plans.rules import BIB_ROLES, COPY_ROLES
from shelfproof.session import run_concurrently, new_scratch_folder
from shelfproof.sources.keyed_table import KeyedTable


class KeyedLookups:
    """Keyed lookup tables of users and dismissals, so each batch reads only the rows it needs."""

    def __init__(self, audit: Audit):
        users = audit.catalog.table("usr")
        dismissals = audit.ignore.select(*ENTRY_KEY).dropna().distinct()
        loaders = [
            lambda: _stored(users, users.count(), "id"),
            lambda: _stored(dismissals, audit.ignore.count(), *ENTRY_KEY),
        ]
        self._users, self._dismissals = run_concurrently(
            users.sparkSession, lambda load: load(), loaders
        )

    def narrowed(self, audit: Audit, copies: DataFrame, shelves: DataFrame) -> Audit:
        """Scope ``audit`` to ``copies`` and their ``shelves``, both already materialized."""
        copy_user_ids, bib_user_ids = (
            df.selectExpr(f"explode(array({', '.join(roles)})) AS id")
            for df, roles in ((copies, COPY_ROLES), (shelves, BIB_ROLES))
        )
        return audit.using(
            shelves,
            usr=self._users.matching(copy_user_ids.union(bib_user_ids)),
            ignore_list=self._dismissals.matching(copies.select("copy_id")),
        )


class BatchAudit:
    """An audit with bib and call number results precomputed and stored by call number."""

    def __init__(self, audit: Audit):
        self._audit, catalog = audit, audit.catalog
        loaders = [
            lambda: KeyedLookups(audit),
            lambda: _stored(audit.shelves, catalog.call_numbers.count(), "call_number"),
        ]
        self._lookups, self._shelves = run_concurrently(
            catalog.spark, lambda load: load(), loaders
        )

    def whole(self) -> Audit:
        """Return an audit backed by the full precomputed shelves table, usable for any copies."""
        return self._audit.using(self._shelves.read())

    def shelves(self, call_numbers: DataFrame) -> DataFrame:
        """Look up and materialize the shelf row for each ``call_number`` that has one."""
        return cache_or_checkpoint(
            self._shelves.matching(call_numbers.select("call_number"))
        )

    def of(self, copies: DataFrame, shelves: DataFrame) -> Audit:
        """Return an audit scoped to the materialized ``copies`` and their ``shelves``."""
        return self._lookups.narrowed(self._audit, copies, shelves)


def _stored(df: DataFrame, row_count: int, *keys: str) -> KeyedTable:
    """Write ``df`` to a keyed table in the shared folder, for lookup by the last of ``keys``."""
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    table = KeyedTable(
        spark, new_scratch_folder(spark, "lookup"), schema, keys, keys[-1:]
    )
    table.replace("all", df, row_count)
    return table


def compute_copy_count_deltas(
    copies: DataFrame, shelves: DataFrame, delta_sql: str = "1"
) -> DataFrame:
    """Return ``bib_id`` and ``delta_sql`` as ``stock`` for each live copy on a live call number."""
    live_shelves = shelves.filter("NOT call_number_deleted")
    live_holdings = lookup(copies.filter("NOT deleted"), live_shelves, "call_number")
    return live_holdings.selectExpr("bib_id", f"BIGINT({delta_sql}) AS stock")


class CopyCountTable(KeyedTable):
    """Count of live copies on live call numbers per watched bib. A bib is held if it has any."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "bib_id BIGINT, stock BIGINT", ["bib_id"])

    def load_export(self, audit: Audit) -> None:
        """Initialize the table from the audit's catalog, unless it is already initialized."""
        if not self.labels():
            deltas = compute_copy_count_deltas(
                audit.catalog.copies, audit.interdependent_shelves()
            )
            self.replace(
                "export", deltas.groupBy("bib_id").agg(F.sum("stock").alias("stock"))
            )
