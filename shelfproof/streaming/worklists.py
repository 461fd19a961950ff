"""Top findings per system and report, updated incrementally as dismissals arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfproof.dismissals.submissions import get_accepted_entries
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import cache_or_checkpoint, checkpoint_to_parquet
from shelfproof.operators.ordering import top_n_per_group
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import DEFAULT_CAP, WORKLIST_KEY, Audit
from shelfproof.session import run_concurrently, shuffles_sized_for
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.streaming.job import StreamJob, write_idempotent_batches

SLICE_ROWS = 256

_FINDING_SCHEMA = (
    "report_name STRING, system_id BIGINT, copy_id BIGINT, bib_id BIGINT, place BIGINT"
)
# Lookahead multiplier, applied whenever too few open findings are found after a cursor.
_GROWTH_FACTOR = 16


class LiveWorklists(StreamJob):
    """Refills each worklist from its backlog as soon as visible findings are dismissed.

    Every finding is assigned its rank (``place``) once. Open findings are stored twice: by copy, to
    look up those that a batch closes, and in slices of consecutive ranks, which distribute even the
    largest backlog across the whole table. A worklist's cursor is its last visible rank, and gaps
    are filled from the slice right after it. Worklists without gaps only decrement ``remaining``.
    """

    def __init__(self, audit: Audit, folder: str, cap: int = DEFAULT_CAP):
        super().__init__(audit.catalog.spark, folder)
        self._audit, self._cap = audit, int(cap)
        sliced_schema = f"{_FINDING_SCHEMA}, slice BIGINT"
        slice_key = [*WORKLIST_KEY, "slice"]
        self._open = self._table("by_copy", sliced_schema, FINDING_KEY, ["copy_id"])
        self._backlog = self._table(
            "by_slice", sliced_schema, [*slice_key, "place"], slice_key
        )
        ranked_schema = f"{_FINDING_SCHEMA}, row_no BIGINT, remaining BIGINT"
        self._shown = self._table(
            "shown", ranked_schema, [*WORKLIST_KEY, "place"], WORKLIST_KEY
        )

    def result(self) -> DataFrame:
        return self._shown.read().select(
            *WORKLIST_KEY, "row_no", "copy_id", "bib_id", "remaining"
        )

    def _writer(self, submissions: DataFrame) -> DataStreamWriter:
        if not all(
            table.labels() for table in (self._open, self._backlog, self._shown)
        ):
            with shuffles_sized_for(self.spark, self._audit.catalog.copies.count()):
                self._load()
        return write_idempotent_batches(
            get_accepted_entries(submissions).select(*FINDING_KEY), self._close
        )

    def _load(self) -> None:
        position_exprs = ["row_no AS place", f"row_no DIV {SLICE_ROWS} AS slice"]
        findings = checkpoint_to_parquet(
            self._audit.numbered().selectExpr(
                "*", "backlog AS remaining", *position_exprs
            )
        )
        top_findings = findings.filter(F.col("row_no") <= self._cap)
        loads = [
            (self._open, findings),
            (self._backlog, findings),
            (self._shown, top_findings),
        ]
        run_concurrently(self.spark, lambda load: _start(*load), loads)

    def _close(self, label: str, dismissals: DataFrame) -> bool:
        """Remove the findings dismissed in a micro-batch and refill the affected worklists.

        The ``by_copy`` table is committed last, so a replayed batch closes the same findings.
        """
        closed = cache_or_checkpoint(self._open.matching(dismissals))
        tasks = [
            lambda: self._move_up(label, closed),
            lambda: self._backlog.merge(label, closed.limit(0), deletes=closed),
        ]
        run_concurrently(dismissals.sparkSession, lambda task: task(), tasks)
        return self._open.merge(label, closed.limit(0), deletes=closed)

    def _move_up(self, label: str, closed: DataFrame) -> None:
        """Refill affected worklists, skipping ``closed`` findings even if still in the backlog."""
        if label not in self._shown.labels():
            visible = cache_or_checkpoint(
                self._shown.matching(closed.select(*WORKLIST_KEY))
            )
            self._shown.merge(label, self._refilled(visible, closed), deletes=visible)

    def _refilled(self, visible: DataFrame, closed: DataFrame) -> DataFrame:
        """Return the ``visible`` worklists with ``closed`` findings replaced from the backlog."""
        candidates = retained = visible.join(closed, FINDING_KEY, "left_anti").drop(
            "row_no", "remaining"
        )
        cursors = cache_or_checkpoint(_compute_cursors(visible, closed, self._cap))
        gaps = cursors.filter("gaps > 0").select(*WORKLIST_KEY, "cursor", "gaps")
        lookahead = max(SLICE_ROWS // 4, self._cap)
        has_gaps = True
        while has_gaps:
            next_findings = cache_or_checkpoint(
                self._waiting(gaps, lookahead).join(closed, FINDING_KEY, "left_anti")
            )
            filled_worklists = (
                next_findings.groupBy(*WORKLIST_KEY, "gaps")
                .count()
                .filter("count >= gaps")
            )
            gaps = gaps.join(filled_worklists, WORKLIST_KEY, "left_anti")
            if has_gaps := not gaps.isEmpty():
                # Rare case. Truncate the lineage, or the plan would double with every iteration.
                gaps = checkpoint_to_parquet(gaps)
                lookahead = lookahead * _GROWTH_FACTOR
                next_findings = next_findings.join(gaps, WORKLIST_KEY, "left_anti")
            candidates = candidates.union(next_findings.select(*retained.columns))
        ranked = top_n_per_group(
            candidates, WORKLIST_KEY, ["place"], self._cap, "row_no"
        )
        return ranked.join(cursors, WORKLIST_KEY)

    def _waiting(self, gaps: DataFrame, lookahead: int) -> DataFrame:
        """Return backlog findings after each ``cursor``, from slices within ``lookahead`` ranks."""
        first_slice, last_slice = (
            f"(cursor + {offset}L) DIV {SLICE_ROWS}" for offset in (1, lookahead)
        )
        slices = gaps.selectExpr(
            *WORKLIST_KEY, f"explode(sequence({first_slice}, {last_slice})) AS slice"
        )
        return lookup(self._backlog.matching(slices), gaps, WORKLIST_KEY).filter(
            "place > cursor"
        )


def _start(table: KeyedTable, df: DataFrame) -> None:
    table.replace("start", df, df.count())


def _compute_cursors(visible: DataFrame, closed: DataFrame, cap: int) -> DataFrame:
    """Compute each worklist's ``cursor``, ``remaining`` count and number of fillable ``gaps``."""
    worklist_stats = visible.groupBy(*WORKLIST_KEY, "remaining").agg(
        F.max("place").alias("cursor"), F.count("*").alias("listed")
    )
    closed_by_worklist = lookup(closed, worklist_stats, WORKLIST_KEY).groupBy(
        *worklist_stats.columns
    )
    return closed_by_worklist.agg(
        F.expr("count(*) AS n"), F.expr("count_if(place <= cursor) lost")
    ).selectExpr(
        *WORKLIST_KEY,
        "cursor",
        "remaining - n AS remaining",
        f"least({cap}, remaining - n) - (listed - lost) AS gaps",
    )
