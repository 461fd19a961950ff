"""Test each streaming job across restarts, with out-of-order input split over several files."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfproof import Audit
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.session import get_checkpoint_folder
from shelfproof.sources.keyed_table import PART_ROWS_SETTING, KeyedTable
from shelfproof.sources.tables import SCHEMAS
from shelfproof.streaming.dismissals import (
    DismissalActivity,
    EditsAfterDismissal,
    SubmissionIngest,
)
from shelfproof.streaming.edits import CopyStates, EditAlerts, EditSessions
from shelfproof.streaming.job import read_parquet_stream
from shelfproof.streaming.worklists import SLICE_ROWS, LiveWorklists
from tests.support import (
    NORTH,
    SOUTH,
    ConsortiumBuilder,
    arrow_table,
    assert_rows_equal,
    assert_matches_duckdb,
    expected,
    rows_opened,
    settings,
    stop_at_commit,
    stored,
)

POSTS, EDITS = "submissions", "copy_edits"
NOON = datetime(2026, 1, 5, 12)


def ingest(spark, folder, catalog):
    return SubmissionIngest(spark, folder, IgnoreStore(spark, folder / "ignore"))


def audit_job_factory(job_class):
    return lambda spark, folder, catalog: job_class(
        Audit.from_folder(spark, catalog), folder
    )


def plain(job_class):
    return lambda spark, folder, catalog: job_class(spark, folder)


JOBS = {
    "submissions_stream_ingest": (ingest, [POSTS]),
    "worklist_stream": (audit_job_factory(LiveWorklists), [POSTS]),
    "dismissal_activity_stream": (plain(DismissalActivity), [POSTS]),
    "edits_after_dismissal_stream": (plain(EditsAfterDismissal), [POSTS, EDITS]),
    "copy_state_stream": (plain(CopyStates), [EDITS]),
    "edit_alerts_stream": (audit_job_factory(EditAlerts), [EDITS]),
    "edit_sessions_stream": (plain(EditSessions), [EDITS]),
}


def append_feed_files(spark, folder, table, *batches):
    """Append one Parquet file per batch of rows to a feed and return its streaming DataFrame."""
    feed_folder = folder / table
    feed_folder.mkdir(exist_ok=True)
    for rows in batches:
        name = f"{len(list(feed_folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(SCHEMAS[table], rows), folder / name)
        (folder / name).rename(feed_folder / name)
    return read_parquet_stream(spark, feed_folder, table, files_per_batch=1)


def list_leftover_resources(spark) -> set:
    """Return the table paths in the checkpoint folder and the IDs of persisted RDDs."""
    table_paths = Path(get_checkpoint_folder(spark).removeprefix("file:")).iterdir()
    return {*table_paths, *spark.sparkContext._jsc.getPersistentRDDs()}


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_across_restarts_and_compactions(
    spark, tangled, tmp_path, monkeypatch, name
):
    create_job, tables = JOBS[name]
    monkeypatch.setattr(
        "shelfproof.streaming.job.KeyedTable", partial(KeyedTable, max_changes=1)
    )

    def run_job(*splits):
        streams = [
            append_feed_files(
                spark,
                tmp_path,
                table,
                *(stored(tangled, table)[split::3] for split in splits),
            )
            for table in tables
        ]
        return create_job(spark, tmp_path / "job", tangled).catch_up(*streams)

    run_job(0)
    with stop_at_commit(1):
        run_job(1)
    with stop_at_commit(1, after=True):
        run_job()
    assert_matches_duckdb(run_job(2), expected(tangled, name))


@pytest.mark.parametrize(
    "name", ["worklist", "edits_after_dismissal", "edit_alerts", "edit_sessions"]
)
def test_late_event_reads_few_rows_and_leaks_no_resources(spark, tmp_path, name):
    create_job, feeds = JOBS[f"{name}_stream"]
    builder = ConsortiumBuilder()
    for week in range(300):
        copy_id = builder.copy("MUSIC")
        event_time = NOON + timedelta(weeks=week)
        builder.edit(copy_id, event_time, location=None)
        builder.rows[POSTS].append(
            (week, event_time, "dvd_mismatch", "10", [str(copy_id)])
        )
    history = {feed: list(builder.rows[feed]) for feed in feeds}
    late_events = {
        POSTS: (999, NOON, "music_mismatch", "10", [str(copy_id)]),
        EDITS: builder.edit(copy_id, NOON),
    }
    with settings(spark, {PART_ROWS_SETTING: "20"}):
        job = create_job(spark, tmp_path / "job", builder.write(tmp_path / "catalog"))
        streams = [
            append_feed_files(spark, tmp_path, feed, history[feed]) for feed in feeds
        ]
        query = job.start(*streams, every="1 second")
        try:
            query.processAllAvailable()
            resources_before = list_leftover_resources(spark)
            with rows_opened() as rows_by_file:
                append_feed_files(spark, tmp_path, feeds[-1], [late_events[feeds[-1]]])
                query.processAllAvailable()
        finally:
            query.stop()
    assert (
        0 < sum(rows_by_file.values()) < 100
        and list_leftover_resources(spark) <= resources_before
    )


def test_late_edit_merges_two_sessions(spark, tmp_path):
    def make_edit(minutes, copy_id):
        event_time = NOON + timedelta(minutes=minutes)
        return dict(
            edit_id=minutes,
            copy_id=copy_id,
            editor=2,
            edit_date=event_time,
            logged_at=NOON,
        )

    job = EditSessions(spark, tmp_path / "job")
    assert (
        job.catch_up(
            append_feed_files(
                spark, tmp_path, EDITS, [make_edit(0, 1), make_edit(60, 1)]
            )
        ).count()
        == 2
    )
    sessions_df = job.catch_up(
        append_feed_files(spark, tmp_path, EDITS, [make_edit(30, 2), make_edit(60, 1)])
    )
    assert_rows_equal(sessions_df, [(2, NOON, NOON + timedelta(hours=1), 3, 2, 0)])


def test_dismissal_promotes_next_finding_and_removes_empty_worklist(spark, tmp_path):
    builder = ConsortiumBuilder()
    first_id, second_id, _, south_copy_id = (
        builder.copy("MUSIC", circ_lib=s) for s in [NORTH] * 3 + [SOUTH]
    )
    job = LiveWorklists(
        Audit.from_folder(spark, builder.write(tmp_path)), tmp_path / "job", cap=1
    )
    submission = (1, NOON, "music_mismatch", "999", [str(first_id), str(south_copy_id)])
    worklists_df = job.catch_up(append_feed_files(spark, tmp_path, POSTS, [submission]))
    assert_rows_equal(
        worklists_df.drop("report_name", "bib_id"), [(NORTH, 1, second_id, 2)]
    )


def test_promotion_reads_extra_slices_only_to_skip_dismissed_findings(spark, tmp_path):
    builder = ConsortiumBuilder()
    copy_ids = [builder.copy("MUSIC") for _ in range(12 * SLICE_ROWS)]
    with settings(spark, {PART_ROWS_SETTING: "100"}):
        job = LiveWorklists(
            Audit.from_folder(spark, builder.write(tmp_path)), tmp_path / "job", 2
        )

    def dismiss_and_run(submission_id, dismissed_ids):
        submission = (
            submission_id,
            NOON,
            "music_mismatch",
            "10",
            list(map(str, dismissed_ids)),
        )
        worklist_df = job.catch_up(
            append_feed_files(spark, tmp_path, POSTS, [submission])
        )
        return worklist_df.select("row_no", "copy_id", "remaining")

    with rows_opened() as rows_by_file:
        worklist_df, remaining = dismiss_and_run(1, copy_ids[:1]), len(copy_ids) - 1
    assert_rows_equal(
        worklist_df, [(1, copy_ids[1], remaining), (2, copy_ids[2], remaining)]
    )
    assert (
        0
        < sum(n_rows for file, n_rows in rows_by_file.items() if "by_slice" in file)
        <= 2 * SLICE_ROWS
    )
    worklist_df, remaining = dismiss_and_run(2, copy_ids[2:700]), remaining - 698
    assert_rows_equal(
        worklist_df, [(1, copy_ids[1], remaining), (2, copy_ids[700], remaining)]
    )
