"""Streaming jobs that consume the copy edits stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfproof.changes.batch_audit import BatchAudit, CopyCountTable
from shelfproof.changes.copy_table import latest_version_sql
from shelfproof.functions.times import time_bucket
from shelfproof.operators.joins import lookup, unseen
from shelfproof.operators.lineage import cache_or_checkpoint
from shelfproof.plans.audit import Audit
from shelfproof.session import new_scratch_folder
from shelfproof.sources.folders import BatchFolder
from shelfproof.streaming.job import StreamJob, write_idempotent_batches


class CopyStates(StreamJob):
    """Maintains a table with the latest version and edit count of every edited copy."""

    _SCHEMA = (
        "copy_id BIGINT, edit_id BIGINT, call_number BIGINT, circ_lib BIGINT, location BIGINT, "
        "circ_modifier STRING, editor BIGINT, edit_date TIMESTAMP_NTZ, deleted BOOLEAN, "
        "edits BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = self._table("copies", self._SCHEMA, ["copy_id"])

    def result(self) -> DataFrame:
        return self._states.read()

    def _writer(self, edits: DataFrame) -> DataStreamWriter:
        states = (
            edits.dropDuplicates(["edit_id"])
            .groupBy("copy_id")
            .agg(
                F.expr(latest_version_sql()).alias("version"),
                F.count("*").alias("edits"),
            )
            .select("copy_id", "version.*", "edits")
        )
        return write_idempotent_batches(states, self._states.merge).outputMode("update")


class EditAlerts(StreamJob):
    """Audits each edit on arrival and stores an alert per report that flags the edited copy.

    Alerts are deterministic for a given edit, so deduplication only has to track the few edits
    that raised one. The stored alerts serve as that state.
    """

    _SCHEMA = (
        "edit_id BIGINT, report_name STRING, copy_id BIGINT, bib_id BIGINT, system_id BIGINT, "
        "editor BIGINT, edit_date TIMESTAMP_NTZ"
    )

    def __init__(self, audit: Audit, folder: str):
        super().__init__(audit.catalog.spark, folder)
        self._audit = audit
        self._alerts = BatchFolder(self.spark, f"{folder}/alerts")

    def result(self) -> DataFrame:
        return self._alerts.read(self._SCHEMA)

    def _writer(self, edits: DataFrame) -> DataStreamWriter:
        batch_audit = BatchAudit(self._audit)
        copy_counts = CopyCountTable(
            self.spark, new_scratch_folder(self.spark, "stock")
        )
        copy_counts.load_export(batch_audit.whole())
        return write_idempotent_batches(
            edits, partial(self._alert, batch_audit, copy_counts)
        )

    def _alert(
        self,
        batch_audit: BatchAudit,
        copy_counts: CopyCountTable,
        label: str,
        edits: DataFrame,
    ) -> bool:
        stored_alerts = self.result()
        new_edits = cache_or_checkpoint(unseen(edits, stored_alerts, "edit_id"))
        audit = batch_audit.of(new_edits, batch_audit.shelves(new_edits))
        bibs_with_copies = copy_counts.matching(
            audit.interdependent_shelves().select("bib_id")
        ).select("bib_id")
        alerts = audit.open_findings(new_edits, bibs_with_copies)
        return self._alerts.append(
            label, alerts.select(*stored_alerts.columns).distinct()
        )


class EditSessions(StreamJob):
    """Sessionizes each user's edits, ending a session after an inactivity gap.

    Spark's session windows either need a watermark or emit every session on each batch, and they
    send all of a bulk loader's edits to one task. Instead, edits are pre-aggregated to one span per
    user and time slot. A slot is as long as the gap, so no session can end inside one. Spans are
    merged with the stored sessions for the same days, and only affected sessions are re-aggregated.

    Edits are stored by day, and each session is stored under every day on which an edit could
    extend it. Even an edit that arrives years late therefore reads only the days of its session.
    """

    _LOG_SCHEMA = (
        "day BIGINT, editor BIGINT, edit_id BIGINT, slot BIGINT, edit_date TIMESTAMP_NTZ, "
        "copy_id BIGINT, deleted BOOLEAN"
    )
    _KEY = ["editor", "session_start"]
    _SCHEMA = (
        "day BIGINT, editor BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
        "edits BIGINT, copies BIGINT, deletions BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._gap = f"INTERVAL {int(gap_minutes)} MINUTES"
        self._log = self._table(
            "edits", self._LOG_SCHEMA, ["day", "editor", "edit_id"], ["day"]
        )
        self._sessions = self._table(
            "sessions", self._SCHEMA, ["day", *self._KEY], ["day"]
        )

    def result(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter(f"day = {_day_bucket('session_start')}")
            .drop("day")
        )

    def _writer(self, edits: DataFrame) -> DataStreamWriter:
        slot_expr = f"{time_bucket('edit_date', self._gap)} AS slot"
        day_expr = f"{_day_bucket('edit_date')} AS day"
        bucketed_edits = edits.dropna(subset=["editor", "edit_date"]).selectExpr(
            "*", slot_expr, day_expr
        )
        deduplicated_edits = bucketed_edits.select(*self._log.columns).dropDuplicates(
            ["edit_id"]
        )
        return write_idempotent_batches(deduplicated_edits, self._take_in)

    def _take_in(self, label: str, edits: DataFrame) -> bool:
        """Merge a micro-batch of edits into the sessions table and the edit log.

        The log is committed last, so a replayed batch is aggregated with the same earlier edits.
        """
        new_edits = cache_or_checkpoint(edits)
        spans = cache_or_checkpoint(self._growing_spans(new_edits))
        reopened_sessions = self._by_day(
            spans.filter("NOT is_new"), "span_start", "span_end"
        )
        candidate_edits = self._log.matching(
            reopened_sessions.select("day", "editor")
        ).union(new_edits)
        first_slot, last_slot = (
            time_bucket(time_col, self._gap) for time_col in ("span_start", "span_end")
        )
        slots = spans.selectExpr(
            *self._KEY, f"explode(sequence({first_slot}, {last_slot})) AS slot"
        )
        sessions = (
            lookup(candidate_edits, slots.distinct(), ["editor", "slot"])
            .groupBy(*self._KEY)
            .agg(
                F.expr("max(edit_date) AS session_end"),
                F.expr("count(*) AS edits"),
                F.expr("count(DISTINCT copy_id) AS copies"),
                F.expr("count_if(deleted) AS deletions"),
            )
        )
        superseded_keys = reopened_sessions.selectExpr(
            "day", "editor", "span_start AS session_start"
        )
        sessions = self._by_day(sessions, "session_start", "session_end")
        self._sessions.merge(label, sessions, deletes=superseded_keys)
        return self._log.merge(label, new_edits)

    def _by_day(self, spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Explode each span into one row per ``day`` within the inactivity gap of the span."""
        first_day = _day_bucket(f"({start_col} - {self._gap})")
        last_day = _day_bucket(f"({end_col} + {self._gap})")
        return spans.selectExpr(
            "*", f"explode(sequence({first_day}, {last_day})) AS day"
        )

    def _growing_spans(self, new_edits: DataFrame) -> DataFrame:
        """Return new spans and affected stored sessions, each with its updated ``session_start``."""
        new_spans = new_edits.groupBy("editor", "slot").agg(
            F.min("edit_date").alias("span_start"), F.max("edit_date").alias("span_end")
        )
        stored_sessions = self._sessions.matching(
            new_edits.select("day", "editor").distinct()
        )
        spans = new_spans.selectExpr(
            "editor", "span_start", "span_end", "true AS is_new"
        ).union(
            stored_sessions.selectExpr(
                "editor", "session_start", "session_end", "false"
            ).distinct()
        )
        editor_window = "PARTITION BY editor ORDER BY span_start, is_new"
        preceding_window = (
            f"{editor_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        start_expr = f"IF(span_start <= reached + {self._gap}, NULL, span_start)"
        return (
            spans.selectExpr("*", f"max(span_end) OVER ({preceding_window}) AS reached")
            .selectExpr(
                "*", f"max({start_expr}) OVER ({editor_window}) AS session_start"
            )
            .selectExpr(
                "*", "any(is_new) OVER (PARTITION BY editor, session_start) AS grows"
            )
            .filter("grows")
        )


def _day_bucket(time_expr: str) -> str:
    return time_bucket(time_expr, "INTERVAL 1 DAY")
