"""Streaming jobs for dismissal form submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfproof.dismissals.store import IgnoreStore
from shelfproof.dismissals.submissions import get_accepted_entries
from shelfproof.functions.times import time_bucket
from shelfproof.operators.intervals import range_join_events
from shelfproof.operators.lineage import cache_or_checkpoint
from shelfproof.sources.folders import BatchFolder
from shelfproof.streaming.job import StreamJob, write_idempotent_batches


class SubmissionIngest(StreamJob):
    """Appends each selected copy to the ignore store exactly once. The store is the only state."""

    def __init__(self, spark: SparkSession, folder: str, store: IgnoreStore):
        super().__init__(spark, folder)
        self._store = store

    def result(self) -> DataFrame:
        return self._store.submitted()

    def _writer(self, submissions: DataFrame) -> DataStreamWriter:
        return write_idempotent_batches(submissions, self._take_in)

    def _take_in(self, label: str, submissions: DataFrame) -> bool:
        """Ingest a micro-batch. ``label`` is unused, as the store deduplicates by submission ID."""
        self._store.ingest(submissions)
        return True


class DismissalActivity(StreamJob):
    """Counts dismissals per system and report in windows of ``days`` that slide daily at midnight.

    Streaming aggregations do not support distinct counts. Instead, each entry emits a submission
    marker and a copy marker for each of its windows, which are deduplicated and then summed.
    """

    _KEY = ["window_start", "system_id", "report_name"]
    _SCHEMA = (
        "window_start DATE, system_id BIGINT, report_name STRING, "
        "submissions BIGINT, entries BIGINT, copies BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._days = int(days)
        self._counts = self._table("activity", self._SCHEMA, self._KEY)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, submissions: DataFrame) -> DataStreamWriter:
        window_starts_sql = (
            f"sequence(DATE(received_at) - {self._days - 1}, DATE(received_at))"
        )
        unpivot_sql = "stack(2, false, submission_id, ticked_copies, true, copy_id, 0L)"
        markers = (
            get_accepted_entries(submissions)
            .selectExpr("*", f"{unpivot_sql} AS (is_copy, id, entries)")
            .filter("is_copy OR position = 1")
            .selectExpr("*", f"explode({window_starts_sql}) AS window_start")
            .select(*self._KEY, "is_copy", "id", "entries")
            .dropDuplicates()
        )
        counts = markers.groupBy(*self._KEY).agg(
            F.expr("count_if(NOT is_copy) AS submissions"),
            F.expr("sum(entries) AS entries"),
            F.expr("count_if(is_copy) AS copies"),
        )
        return write_idempotent_batches(counts, self._counts.merge).outputMode("update")


class EditsAfterDismissal(StreamJob):
    """Joins dismissals to edits of the same copy within the following ``days``.

    A stream-stream join would put all rows of a frequently edited copy in one state partition.
    Instead, both feeds are written to one event log, partitioned by time buckets of ``days``. Each
    micro-batch looks up its copies in the same and adjacent buckets, then uses a rank-based range
    join to avoid generating non-matching pairs.
    """

    _MATCH = (
        "submission_id BIGINT, edit_id BIGINT, copy_id BIGINT, report_name STRING, "
        "received_at TIMESTAMP_NTZ, edit_date TIMESTAMP_NTZ, editor BIGINT"
    )
    _EVENT_KEY = ["copy_id", "is_edit", "serial"]

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._span = f"INTERVAL {int(days)} DAYS"
        schema = f"{self._MATCH}, is_edit BOOLEAN, serial BIGINT, slot BIGINT"
        self._log = self._table("events", schema, ["slot", *self._EVENT_KEY], ["slot"])
        self._matches = BatchFolder(spark, f"{folder}/matches")

    def result(self) -> DataFrame:
        return self._matches.read(self._MATCH)

    def _writer(self, submissions: DataFrame, edits: DataFrame) -> DataStreamWriter:
        dated_edits = edits.filter("edit_date IS NOT NULL")
        events = get_accepted_entries(submissions).unionByName(
            dated_edits, allowMissingColumns=True
        )
        events = events.selectExpr(
            "*",
            "edit_id IS NOT NULL AS is_edit",
            "coalesce(edit_id, submission_id) AS serial",
            f"{time_bucket('coalesce(received_at, edit_date)', self._span)} AS slot",
        )
        deduplicated_events = events.select(*self._log.columns).dropDuplicates(
            self._EVENT_KEY
        )
        return write_idempotent_batches(deduplicated_events, self._take_in)

    def _take_in(self, label: str, events: DataFrame) -> bool:
        """Process a micro-batch. Commit the log last so a replay sees the same prior events."""
        new_events = cache_or_checkpoint(events)
        lookup_df = new_events.selectExpr(
            "copy_id", "explode(array(slot, slot + IF(is_edit, -1, 1))) slot"
        )
        prior_events = self._log.matching(lookup_df)
        # Side 0 joins new dismissals to all edits; side 1 joins prior dismissals to new edits.
        tagged_events = new_events.selectExpr(
            "*", "explode(IF(is_edit, array(0, 1), array(0))) AS side"
        ).union(prior_events.selectExpr("*", "IF(is_edit, 0, 1)"))
        join_keys = ["copy_id", "side"]
        matches = range_join_events(
            tagged_events.filter("NOT is_edit").select(
                *join_keys, "submission_id", "report_name", "received_at"
            ),
            tagged_events.filter("is_edit").select(
                *join_keys, "edit_id", "edit_date", "editor"
            ),
            join_keys,
            start="received_at",
            end=f"received_at + {self._span}",
            time="edit_date",
        )
        self._matches.append(label, matches.drop("side"))
        return self._log.merge(label, new_events)
