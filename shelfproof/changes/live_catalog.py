"""A stored catalog and its findings, updated incrementally from bib, call number and copy edits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.changes.batch_audit import KeyedLookups
from shelfproof.changes.copy_table import VERSION_ORDER_SQL
from shelfproof.changes.incremental import FINDINGS_SCHEMA
from shelfproof.changes.versions import (
    VERSION_SCHEMAS,
    Versions,
    versions_to_catalog,
    catalog_to_versions,
    get_latest_versions,
)
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import FINDING_COLUMNS, Audit, marc_flags
from shelfproof.session import run_concurrently
from shelfproof.sources.folders import BatchFolder
from shelfproof.sources.keyed_table import KeyedTable

# The foreign key from each child table to its parent.
_PARENT_KEYS = {"item_copy": "call_number", "call_number": "record"}
_BIB_TABLES = ("record_entry", "formats")
_VERSION_ORDER_COLUMNS = ("edit_date", "edit_id")
# Copy columns that affect findings only if a rule references them.
_OPTIONAL_COLUMNS = ("barcode", *_VERSION_ORDER_COLUMNS)


class LiveCatalog:
    """Catalog tables keyed by id, with secondary indexes of copies and call numbers by parent.

    Each batch propagates its edits from parent to child rows and audits only the affected copies.
    It uses the parent indexes unless that would require a full index scan. MARC flags are computed
    once, when a record is stored, and audits read those instead of the MARC text.
    """

    def __init__(self, audit: Audit, folder: str):
        self._spark = spark = audit.catalog.spark
        self._audit = audit
        self._lookups = KeyedLookups(audit)
        rules_sql = " ".join(
            f"{rule.condition} {rule.on_held_bibs}" for rule in audit.rules
        ).lower()
        self._unused = [name for name in _OPTIONAL_COLUMNS if name not in rules_sql]
        self._batches = BatchFolder(spark, f"{folder}/batches")
        self._rows = {
            entity: KeyedTable(spark, f"{folder}/{entity}", schema, ["id"])
            for entity, schema in VERSION_SCHEMAS.items()
        }
        index_args = "parent BIGINT, id BIGINT", ["parent", "id"], ["parent"]
        self._lists = {
            k: KeyedTable(spark, f"{folder}/{k}_by_parent", *index_args)
            for k in _PARENT_KEYS
        }
        self._findings = KeyedTable(
            spark, f"{folder}/findings", FINDINGS_SCHEMA, FINDING_KEY, ["copy_id"]
        )
        flags_schema = (
            self._tested(self._rows["record_entry"].read()).schema.toNullable().toDDL()
        )
        self._marc_flags = KeyedTable(
            spark, f"{folder}/marc_flags", flags_schema, ["bib_id"]
        )
        if not self._findings.labels():
            self._start()
        elif not self._marc_flags.labels():
            self._marc_flags.replace(
                "export", self._tested(self._rows["record_entry"].read())
            )

    def findings(self) -> DataFrame:
        """Return the findings as of the last applied batch."""
        return self._findings.read()

    def applied_batches(self) -> list[str]:
        """Return the labels of the fully applied batches."""
        return [label for label in self._findings.labels() if label != "export"]

    def apply(self, label: str, edits: Versions) -> None:
        """Merge a batch of edits from all feeds into the catalog and update the findings.

        The applicable edits are first saved to a write-ahead log. Each table then commits them
        under ``label``, the findings table last. An interrupted batch is completed first.
        """
        logged_batches = self._batches.names()
        if logged_batches:
            self._finish(logged_batches[-1])
        if all(batch_name.partition("-")[2] != label for batch_name in logged_batches):
            with self._batches.staged(
                batch_name := f"{len(logged_batches):010d}-{label}"
            ) as path:
                run_concurrently(
                    self._spark,
                    lambda entity: self._record(entity, edits[entity], path),
                    edits,
                )
            self._finish(batch_name)

    def _start(self) -> None:
        """Store the export and its findings, reusing the bib count to size the per-bib tables."""
        audit = self._audit
        versions = catalog_to_versions(self._audit.catalog)
        n_bibs = versions["record_entry"].count()

        def load_table(entity: str) -> None:
            self._load(
                entity,
                versions[entity],
                n_bibs if entity in _BIB_TABLES else versions[entity].count(),
            )

        run_concurrently(self._spark, load_table, versions)
        self._marc_flags.replace(
            "export", self._tested(self._rows["record_entry"].read()), n_bibs
        )
        bib_flags = self._bib_flags(
            self._marc_flags.read(), self._rows["formats"].read()
        )
        shelves = audit.shelves_of(audit.catalog.call_numbers, bib_flags)
        copies = audit.catalog.table("item_copy").drop(*self._unused)
        self._findings.replace(
            "export", audit.using(shelves, item_copy=copies).findings()
        )

    def _load(self, entity: str, df: DataFrame, row_count: int) -> None:
        self._rows[entity].replace("export", df, row_count)
        if entity in _PARENT_KEYS:
            self._lists[entity].replace(
                "export", _build_parent_index(df, _PARENT_KEYS[entity]), row_count
            )

    def _record(self, entity: str, edits: DataFrame, path: str) -> None:
        """Log each row's latest edit, with its ``former`` parent, if newer than any stored version."""
        former_parent_sql = f"{_PARENT_KEYS.get(entity, 'BIGINT(NULL)')} AS former"
        stored_versions = self._rows[entity].matching(edits.select("id"))
        stored_versions = stored_versions.selectExpr(
            "id", f"{VERSION_ORDER_SQL} AS stored", former_parent_sql
        )
        latest_edits = get_latest_versions(edits, "id").join(
            stored_versions, "id", "left"
        )
        applicable_edits = latest_edits.filter(
            f"stored IS NULL OR {VERSION_ORDER_SQL} > stored"
        ).drop("stored")
        applicable_edits.write.parquet(f"{path}/{entity}", compression="zstd")

    def _finish(self, batch_name: str) -> None:
        if (label := batch_name.partition("-")[2]) in self._findings.labels():
            return
        latest_edits = {
            entity: self._batches.read(
                f"{schema}, former BIGINT", [f"{batch_name}/{entity}"]
            )
            for entity, schema in VERSION_SCHEMAS.items()
        }
        merges = [(self._rows[entity], df, None) for entity, df in latest_edits.items()]
        merges.append(
            (self._marc_flags, self._tested(latest_edits["record_entry"]), None)
        )
        for entity, parent_key in _PARENT_KEYS.items():
            reparented = latest_edits[entity].filter(
                f"{parent_key} IS DISTINCT FROM former"
            )
            index_changes = (
                _build_parent_index(reparented, column)
                for column in (parent_key, "former")
            )
            merges.append((self._lists[entity], *index_changes))
        run_concurrently(
            self._spark, lambda step: step[0].merge(label, *step[1:]), merges
        )
        copies, call_numbers, bib_flags = self._reached(latest_edits)
        stale_findings = self._findings.matching(copies.selectExpr("id AS copy_id"))
        recomputed = self._audit_of(copies, call_numbers, bib_flags).findings()
        self._findings.merge(label, *_diff_findings(recomputed, stale_findings))

    def _reached(
        self, latest_edits: Versions
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the affected copies, plus the call numbers and bib flags read to find them.

        A copy is affected if it is edited, descends from an edited row, or shares a watched bib
        with one. An edited copy that also descends from an edited row appears twice.
        """
        copies = latest_edits["item_copy"]
        call_numbers = latest_edits["call_number"]
        edited_bib_ids = _ids(*map(latest_edits.get, _BIB_TABLES))
        parent_call_numbers = checkpoint_to_parquet(
            self._fetch("call_number", copies, "call_number", "former").drop(
                *_VERSION_ORDER_COLUMNS
            )
        )
        parent_bib_ids = call_numbers.selectExpr("explode(array(record, former)) AS id")
        related_bib_ids = checkpoint_to_parquet(
            edited_bib_ids.union(parent_bib_ids)
            .union(parent_call_numbers.select("record"))
            .distinct()
        )
        bib_flags = checkpoint_to_parquet(self._flags_of(related_bib_ids))
        affected_bib_ids = checkpoint_to_parquet(
            edited_bib_ids.union(self._watched_among(bib_flags))
        )
        call_numbers = checkpoint_to_parquet(
            self._with_children("call_number", call_numbers, affected_bib_ids).drop(
                *_VERSION_ORDER_COLUMNS
            )
        )
        copies = checkpoint_to_parquet(
            self._with_children("item_copy", copies, call_numbers).drop(*self._unused)
        )
        return copies, call_numbers.union(parent_call_numbers).distinct(), bib_flags

    def _with_children(
        self, entity: str, latest_edits: DataFrame, parents: DataFrame
    ) -> DataFrame:
        """Union an entity's ``latest_edits`` with its stored rows that are children of ``parents``."""
        table = self._rows[entity]
        parent_index = self._lists[entity]
        n_parents = parents.count()
        if parent_index.is_read_whole(n_parents):
            children = table.scanned_for(
                parents.selectExpr(f"id AS {_PARENT_KEYS[entity]}"), n_parents
            )
        else:
            index_entries = parent_index.matching(parents.selectExpr("id AS parent"))
            children = table.matching(checkpoint_to_parquet(index_entries.select("id")))
        return children.union(latest_edits.select(*table.columns)).filter(
            "id IS NOT NULL"
        )

    def _audit_of(
        self, copies: DataFrame, call_numbers: DataFrame, bib_flags: DataFrame
    ) -> Audit:
        """Build an audit limited to ``copies``, which must include all copies of their watched bibs."""
        catalog = self._audit.catalog.replacing(
            item_copy=copies, call_number=call_numbers
        )
        audit = Audit(catalog, rules=self._audit.rules)
        shelves = checkpoint_to_parquet(
            audit.shelves_of(catalog.call_numbers, bib_flags)
        )
        return self._lookups.narrowed(audit, catalog.copies, shelves)

    def _flags_of(self, bib_ids: DataFrame) -> DataFrame:
        """Return the MARC and format flags for ``bib_ids``.

        The formats are checkpointed first so that no task has to sort both tables and aggregate.
        """
        bib_marc_flags = self._marc_flags.matching(bib_ids.selectExpr("id AS bib_id"))
        return self._bib_flags(
            bib_marc_flags,
            checkpoint_to_parquet(
                self._fetch("formats", bib_ids, "id").drop(*_VERSION_ORDER_COLUMNS)
            ),
        )

    def _tested(self, records: DataFrame) -> DataFrame:
        return marc_flags(self._audit.catalog.replacing(record_entry=records).bibs)

    def _bib_flags(self, bib_marc_flags: DataFrame, formats: DataFrame) -> DataFrame:
        catalog = versions_to_catalog(self._audit.catalog, {"formats": formats})
        return self._audit.with_format_flags(bib_marc_flags, catalog.format_rows)

    def _watched_among(self, bib_flags: DataFrame) -> DataFrame:
        return bib_flags.filter(self._audit.watched or "false").selectExpr(
            "bib_id AS id"
        )

    def _fetch(self, entity: str, df: DataFrame, *foreign_keys: str) -> DataFrame:
        lookup_keys = df.selectExpr(f"explode(array({', '.join(foreign_keys)})) AS id")
        return self._rows[entity].matching(lookup_keys)


def _diff_findings(
    recomputed: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the findings only in ``recomputed`` (upserts) and those only in ``stored`` (deletes)."""
    combined = recomputed.selectExpr(*FINDING_COLUMNS, "1 AS side").union(
        stored.selectExpr("*", "-1")
    )
    diff = combined.groupBy(*FINDING_COLUMNS).agg(
        F.expr("max(side) + min(side) AS side")
    )
    changed = checkpoint_to_parquet(diff.filter("side != 0"))
    return changed.filter("side > 0"), changed.filter("side < 0")


def _build_parent_index(df: DataFrame, parent_key: str) -> DataFrame:
    return df.selectExpr(f"{parent_key} AS parent", "id").dropna()


def _ids(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select("id") for df in dfs))
