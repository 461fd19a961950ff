"""The ignore store: an append-only folder of dismissal batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfproof.dismissals.scripts import (
    read_scripts,
    parse_script_entries,
    split_statements,
)
from shelfproof.dismissals.submissions import get_accepted_entries, get_rejected_posts
from shelfproof.operators.joins import unseen
from shelfproof.operators.lineage import checkpoint, cache_or_checkpoint
from shelfproof.operators.suppression import ENTRY_KEY
from shelfproof.sources.folders import BatchFolder, new_batch_name
from shelfproof.sources.tables import SCHEMAS

IGNORE_COLUMNS = ["report_name", "system_id", "copy_id", "stored_at"]
SUBMITTED_COLUMNS = ["submission_id", "position", *IGNORE_COLUMNS]

_STATEMENT_KEY = ["script", "statement_no", "statement_hash"]
_ENTRY_SCHEMA = (
    f"{SCHEMAS['ignore_list']}, submission_id BIGINT, position BIGINT, "
    "script STRING, statement_no BIGINT, statement_hash BIGINT"
)
_REJECTED_SCHEMA = f"{SCHEMAS['submissions']}, reason STRING"
_INVALID_SCHEMA = (
    "script STRING, statement_no BIGINT, statement_hash BIGINT, statement STRING"
)


class IgnoreStore:
    """Append-only storage for dismissals. A missing or empty folder reads as an empty list.

    Each entry records its source submission or script statement, which makes ingestion idempotent
    without any separate state. Invalid input is quarantined in underscore-prefixed folders, which
    are hidden from readers of the list.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._entries = BatchFolder(spark, folder)
        self._rejected = BatchFolder(spark, f"{folder}/_set_aside/submissions")
        self._invalid = BatchFolder(spark, f"{folder}/_set_aside/statements")

    def batches(self) -> list[str]:
        """Return the names of the stored batches."""
        return self._entries.names()

    def entries(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Return the entries in ``batches`` (all by default), with their provenance columns."""
        return self._entries.read(_ENTRY_SCHEMA, batches)

    def load(self) -> DataFrame:
        """Return the full ignore list, including duplicates and nulls."""
        return self.entries().select(*IGNORE_COLUMNS)

    def entry_counts(self) -> DataFrame:
        """Count the ``entries`` per report, system and copy."""
        return (
            self.entries()
            .groupBy(*ENTRY_KEY)
            .count()
            .withColumnRenamed("count", "entries")
        )

    def submitted(self) -> DataFrame:
        """Return the entries ingested from form posts."""
        return (
            self.entries()
            .filter("submission_id IS NOT NULL")
            .select(*SUBMITTED_COLUMNS)
        )

    def rejected_submissions(self) -> DataFrame:
        """Return the quarantined posts with their rejection ``reason``."""
        return self._rejected.read(_REJECTED_SCHEMA)

    def invalid_statements(self) -> DataFrame:
        """Return the quarantined statements from imported scripts."""
        return self._invalid.read(_INVALID_SCHEMA)

    def append(self, batch: str, entries: DataFrame) -> None:
        """Write prepared ignore entries as ``batch``. Does nothing if that batch already exists."""
        self._entries.append(batch, entries.to(self.load().schema))

    def ingest(self, posts: DataFrame) -> None:
        """Clean the form posts not yet ingested and append one entry per selected copy."""
        processed_ids = self.submitted().filter("position = 1").select("submission_id")
        processed_ids = processed_ids.union(
            self.rejected_submissions().select("submission_id")
        )
        new_posts = cache_or_checkpoint(
            unseen(posts, processed_ids, "submission_id").distinct()
        )
        _append_if_not_empty(self._rejected, "rejected", get_rejected_posts(new_posts))
        _append_if_not_empty(
            self._entries,
            "submitted",
            get_accepted_entries(new_posts).select(*SUBMITTED_COLUMNS),
        )

    def import_scripts(
        self, folder: str, renames: Mapping[str, str] | None = None
    ) -> None:
        """Append entries from the insert statements in ``folder`` that are not yet imported.

        Statements are keyed by filename, position and text hash, so no data is lost when files
        share a name or were still being written. ``renames`` maps the report names used in the
        scripts to their current names.
        """
        processed_keys = (
            self.entries()
            .filter("script IS NOT NULL")
            .select(*_STATEMENT_KEY)
            .distinct()
        )
        processed_keys = processed_keys.union(
            self.invalid_statements().select(*_STATEMENT_KEY)
        )
        statements = split_statements(read_scripts(self._spark, folder))
        new_statements = checkpoint(
            statements.join(processed_keys, _STATEMENT_KEY, "left_anti")
        )
        entries = parse_script_entries(new_statements)
        if renames:
            entries = entries.replace(dict(renames), subset=["report_name"])
        invalid = new_statements.filter("NOT valid").select(
            *_STATEMENT_KEY, "statement"
        )
        _append_if_not_empty(self._invalid, "invalid", invalid)
        _append_if_not_empty(self._entries, "imported", entries)


def _append_if_not_empty(folder: BatchFolder, batch_type: str, df: DataFrame) -> None:
    if not df.isEmpty():
        folder.append(new_batch_name(batch_type), df)
