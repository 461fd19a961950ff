"""Update findings incrementally by auditing only what a batch of edits can affect."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.changes.batch_audit import (
    BatchAudit,
    CopyCountTable,
    compute_copy_count_deltas,
)
from shelfproof.changes.copy_table import (
    CopyTable,
    copies_to_versions,
    upsert_edits,
    get_latest_applicable_edits,
)
from shelfproof.functions.text import is_in
from shelfproof.operators.holdings import held_bibs
from shelfproof.operators.joins import semi_join, lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import FINDING_COLUMNS, Audit
from shelfproof.session import run_concurrently
from shelfproof.sources.folders import BatchFolder
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import COPY_FIELDS

FINDINGS_SCHEMA = (
    "report_name STRING, copy_id BIGINT, system_id BIGINT, bib_id BIGINT, circ_lib BIGINT, "
    "suppressed BOOLEAN"
)
_LATEST_EDIT_SCHEMA = (
    f"copy_id BIGINT, {COPY_FIELDS}, edit_id BIGINT, "
    "former_call_number BIGINT, former_deleted BOOLEAN"
)


class IncrementalFindings:
    """An incrementally maintained findings table and the copy table it is derived from.

    Every table is read and written by the keys in the batch, and only edited copies are audited.
    Conditional findings, which apply only while their bib has holdings, are also stored by bib,
    whether active or not. That table is used to deactivate or reactivate them when a bib's count
    of live copies changes to or from zero.
    """

    def __init__(self, audit: Audit, folder: str):
        self._spark = spark = audit.catalog.spark
        self._watched = audit.watched or "false"
        self._asking = [rule.name for rule in audit.rules if rule.on_held_bibs]
        self._is_conditional = is_in("report_name", self._asking)
        self._winners = BatchFolder(spark, f"{folder}/batches")
        self._copies = CopyTable(spark, f"{folder}/copies")
        self._stock = CopyCountTable(spark, f"{folder}/stock")
        self._conditional = KeyedTable(
            spark,
            f"{folder}/conditional",
            FINDINGS_SCHEMA,
            ["bib_id", *FINDING_KEY],
            ["bib_id"],
        )
        self._findings = KeyedTable(
            spark, f"{folder}/findings", FINDINGS_SCHEMA, FINDING_KEY, ["copy_id"]
        )
        if self._winners.names() and not self._conditional.labels():
            raise ValueError(
                f"{folder} lacks its conditional findings; start in a new folder"
            )
        self._audits, _ = self._at_once(
            lambda: self._started(audit),
            lambda: self._copies.load_export(audit.catalog.copies),
        )

    def read(self) -> DataFrame:
        """Return the findings as of the last applied batch."""
        return self._findings.read()

    def applied_batches(self) -> list[str]:
        """Return the labels of the fully applied batches."""
        return [label for label in self._stock.labels() if label != "export"]

    def apply(self, label: str, edits: DataFrame) -> None:
        """Insert, update and delete the findings affected by a batch of edits.

        The applicable edits are first saved to a write-ahead log. Each table then commits them
        under ``label``, the copy count table last. An interrupted batch is completed first.
        """
        logged_batches = self._winners.names()
        if logged_batches:
            self._finish(logged_batches[-1])
        if all(batch_name.partition("-")[2] != label for batch_name in logged_batches):
            batch_name = f"{len(logged_batches):010d}-{label}"
            self._winners.append(batch_name, self._copies.winners(edits))
            self._finish(batch_name)

    def _started(self, audit: Audit) -> BatchAudit:
        """Create the ``BatchAudit`` and, if no batch has been logged yet, audit the full export."""
        batch_audit = BatchAudit(audit)
        if not self._winners.names():
            full_audit = batch_audit.whole()
            candidates, _ = self._at_once(
                lambda: checkpoint_to_parquet(
                    full_audit.candidates(audit.catalog.copies).select(*FINDING_COLUMNS)
                ),
                lambda: self._stock.load_export(full_audit),
            )
            row_count = candidates.count()
            active_findings = self._standing(candidates, self._stock.read())
            conditional = candidates.filter(self._is_conditional)
            self._at_once(
                lambda: self._findings.replace("export", active_findings, row_count),
                lambda: self._conditional.replace(
                    "export", conditional, conditional.count()
                ),
            )
        return batch_audit

    def _finish(self, batch_name: str) -> None:
        """Commit a logged batch to every table, unless it is already applied.

        Only the copy counts must be read in their pre-batch state, so they are committed last and
        the other tables can merge concurrently.
        """
        if (label := batch_name.partition("-")[2]) in self._stock.labels():
            return
        latest_edits = self._winners.read(_LATEST_EDIT_SCHEMA, [batch_name])
        superseded = latest_edits.selectExpr(
            "copy_id", "former_call_number AS call_number", "former_deleted AS deleted"
        )
        shelves = self._audits.shelves(
            superseded.union(latest_edits.select(*superseded.columns))
        )
        watched_shelves = shelves.filter(self._watched)
        edited_ids = latest_edits.select("copy_id")
        candidates, copy_counts, stale_findings, _ = self._at_once(
            lambda: self._candidates(latest_edits, shelves),
            lambda: self._stock_after(latest_edits, superseded, watched_shelves),
            lambda: self._findings.matching(edited_ids),
            lambda: self._copies.merge(label, latest_edits),
        )

        def merge_findings() -> None:
            toggled_bib_ids = copy_counts.filter("(stock > 0) != (before > 0)").select(
                "bib_id"
            )
            toggled_findings = self._conditional.matching(toggled_bib_ids).join(
                edited_ids, "copy_id", "left_anti"
            )
            active_findings = self._standing(
                candidates.unionByName(toggled_findings), copy_counts
            )
            self._findings.merge(
                label, active_findings, stale_findings.unionByName(toggled_findings)
            )

        def merge_conditional() -> None:
            report_name_col = F.explode(F.lit(self._asking).cast("array<string>"))
            deletes = lookup(superseded, watched_shelves, "call_number").withColumn(
                "report_name", report_name_col
            )
            self._conditional.merge(
                label, candidates.filter(self._is_conditional), deletes
            )

        self._at_once(merge_findings, merge_conditional)
        self._stock.merge(label, copy_counts.filter("stock != before"))

    def _candidates(self, copies: DataFrame, shelves: DataFrame) -> DataFrame:
        return checkpoint_to_parquet(
            self._audits.of(copies, shelves).candidates(copies).select(*FINDING_COLUMNS)
        )

    def _standing(self, candidates: DataFrame, copy_counts: DataFrame) -> DataFrame:
        """Return the ``candidates`` that are unconditional or whose bib has live copies."""
        bibs_with_copies = copy_counts.filter("stock > 0")
        conditional = candidates.filter(self._is_conditional)
        active_conditional = lookup(
            conditional, bibs_with_copies, "bib_id", "left_semi"
        )
        return candidates.filter(f"NOT ({self._is_conditional})").unionByName(
            active_conditional
        )

    def _stock_after(
        self, latest_edits: DataFrame, superseded: DataFrame, shelves: DataFrame
    ) -> DataFrame:
        """Count the copies of each bib in ``shelves`` ``before`` the batch and after (``stock``)."""
        deltas = compute_copy_count_deltas(latest_edits, shelves).union(
            compute_copy_count_deltas(superseded, shelves, "-1")
        )
        stored_counts = self._stock.matching(shelves.select("bib_id")).selectExpr(
            "*", "stock AS before"
        )
        by_bib = stored_counts.union(deltas.selectExpr("*", "0L")).groupBy("bib_id")
        return checkpoint_to_parquet(
            by_bib.agg(F.sum("stock").alias("stock"), F.sum("before").alias("before"))
        )

    def _at_once(self, *steps: Callable) -> list:
        return run_concurrently(self._spark, lambda step: step(), steps)


def _find_affected_copies(
    audit: Audit, current: DataFrame, latest_edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the copies whose findings may change, and their bibs with holdings after the edits.

    These are the edited copies, plus the other copies on an edited copy's old or new bib if any
    rule depends on whether that bib has holdings.
    """
    shelves = audit.interdependent_shelves()
    call_numbers = latest_edits.selectExpr(
        "explode(array(former_call_number, call_number)) AS call_number"
    )
    affected_bib_ids = (
        lookup(call_numbers, shelves, "call_number").select("bib_id").distinct()
    )
    sibling_copies = lookup(
        current, lookup(shelves, affected_bib_ids, "bib_id"), "call_number", "left_semi"
    )
    affected_copies = checkpoint_to_parquet(upsert_edits(sibling_copies, latest_edits))
    return affected_copies, held_bibs(shelves, affected_copies)


def split_by_log_time(
    edits: DataFrame, n_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split the feed into ``n_batches`` equal ``logged_at`` ranges, each labelled with its bounds."""
    return (
        (label, edits.filter(predicate))
        for label, predicate in compute_log_time_ranges(edits, n_batches)
    )


def compute_log_time_ranges(
    edits: DataFrame, n_ranges: int
) -> Iterator[tuple[str, str]]:
    """Yield labels and SQL predicates for equal-width ``logged_at`` ranges covering the feed."""
    min_time, max_time = edits.selectExpr("min(logged_at)", "max(logged_at)").first()
    if min_time is None:
        return
    span = max_time - min_time + timedelta(microseconds=1)
    for start, end in pairwise(
        min_time + span * i // n_ranges for i in range(n_ranges + 1)
    ):
        predicate = f"logged_at >= TIMESTAMP_NTZ '{start}' AND logged_at < TIMESTAMP_NTZ '{end}'"
        yield f"{start:%Y%m%dT%H%M%S%f}_{end:%Y%m%dT%H%M%S%f}", predicate


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each finding from two runs as ``new``, ``resolved``, ``moved`` or ``standing``."""
    return (
        before.selectExpr(*FINDING_KEY, "system_id AS system_before")
        .join(
            after.selectExpr(*FINDING_KEY, "system_id AS system_after"),
            FINDING_KEY,
            "full",
        )
        .selectExpr(
            *FINDING_KEY,
            """CASE WHEN system_before IS NULL THEN 'new'
                    WHEN system_after IS NULL THEN 'resolved'
                    WHEN system_before != system_after THEN 'moved'
                    ELSE 'standing' END AS status""",
            "system_before",
            "system_after",
        )
    )


def compute_edit_impact(audit: Audit, edits: DataFrame) -> DataFrame:
    """Compare the open findings before and after ``edits``, auditing unaffected copies once."""
    audit = audit.using(checkpoint_to_parquet(audit.shelves))
    exported = copies_to_versions(audit.catalog.copies)
    edited_copies = semi_join(exported, edits.select("copy_id"), edits.count())
    latest_edits = checkpoint_to_parquet(
        get_latest_applicable_edits(edited_copies, edits)
    )
    affected_copies, bibs_with_copies = _find_affected_copies(
        audit, exported, latest_edits
    )
    columns = [*FINDING_KEY, "system_id"]
    before = checkpoint_to_parquet(audit.open_findings().select(*columns))
    recomputed = audit.open_findings(affected_copies, bibs_with_copies).select(*columns)
    return compare_runs(
        before,
        before.join(affected_copies, "copy_id", "left_anti").unionByName(recomputed),
    )
