from datetime import datetime, timedelta

import pytest

from shelfproof import Audit, Catalog
from shelfproof.changes import queries
from shelfproof.changes.copy_table import CopyTable
from shelfproof.changes.incremental import IncrementalFindings, split_by_log_time
from shelfproof.plans.rules import standard_rule
from shelfproof.sources.keyed_table import PART_ROWS_SETTING
from shelfproof.sources.tables import read_table
from tests.support import (
    EBOOK,
    ConsortiumBuilder,
    assert_rows_equal,
    assert_matches_duckdb,
    expected,
    keyed_reads,
    rows_decoded,
    rows_opened,
    settings,
    stop_at_commit,
)

DAYS = [datetime(2026, 1, 1) + timedelta(days=day) for day in range(6)]


def expected_after_edits(data_dir: str, name: str):
    """Run the SQL statement ``name`` against the catalog with all copy edits applied."""
    export_projection = "copy_id AS id, * EXCLUDE (copy_id, edit_id)"
    merged = expected(data_dir, "copy_edits_merge").select(export_projection)
    return expected(data_dir, name, item_copy=merged.to_arrow_table())


def test_copy_table_merge_is_order_independent_and_idempotent(spark, tangled, tmp_path):
    table = CopyTable(spark, tmp_path)
    edits_df = read_table(spark, tangled, "copy_edits")
    table.load_export(Catalog.from_folder(spark, tangled).copies)
    for label, batch_df in [
        *reversed(list(split_by_log_time(edits_df, 2))),
        ("again", edits_df),
    ]:
        table.apply(label, batch_df)
    assert_matches_duckdb(table.read(), expected(tangled, "copy_edits_merge"))


def test_edit_propagates_to_other_copies_of_bib_after_restart(spark, tmp_path):
    tables = ConsortiumBuilder()
    source_bib = tables.bib(marc=EBOOK)
    target_bib = tables.bib(marc=EBOOK)
    tables.copy(call_number=tables.call_number(bib=source_bib, deleted=True))
    sibling_copy = tables.copy(
        call_number=tables.call_number(bib=target_bib, deleted=None)
    )
    moved_copy = tables.copy(bib=source_bib)
    tables.edit(moved_copy, DAYS[0], call_number=tables.call_number(bib=target_bib))
    data_dir = tables.write(tmp_path / "catalog")
    edits_df = read_table(spark, data_dir, "copy_edits")

    findings = IncrementalFindings(Audit.from_folder(spark, data_dir), tmp_path)
    with stop_at_commit(2):
        findings.apply("monday", edits_df)
    assert findings.applied_batches() == []

    restarted = IncrementalFindings(Audit.from_folder(spark, data_dir), tmp_path)
    for _ in range(2):
        restarted.apply("monday", edits_df)
    assert restarted.applied_batches() == ["monday"]
    assert_rows_equal(
        restarted.read().select("copy_id", "bib_id"),
        [(moved_copy, target_bib), (sibling_copy, target_bib)],
    )


def test_findings_track_bib_status_without_reauditing_unedited_copies(
    spark, tmp_path, monkeypatch
):
    tables = ConsortiumBuilder()
    bib = tables.bib(marc=EBOOK)
    active_cn = tables.call_number(bib=bib)
    deleted_cn = tables.call_number(bib=bib, deleted=True)
    active_copy, unedited_copy, moved_copy = (
        tables.copy(call_number=cn) for cn in (active_cn, deleted_cn, deleted_cn)
    )
    tables.edit(active_copy, DAYS[0], deleted=True)
    tables.edit(moved_copy, DAYS[1], call_number=tables.call_number())
    tables.edit(active_copy, DAYS[2], deleted=False)
    data_dir = tables.write(tmp_path / "catalog")
    edits_df = read_table(spark, data_dir, "copy_edits")
    audit = Audit.from_folder(spark, data_dir, [standard_rule("ebook_bib_with_items")])
    findings = IncrementalFindings(audit, tmp_path)
    audited_ids = set()
    original_matches = Audit.matches

    def spy_matches(self, copies):
        audited_ids.update(row.copy_id for row in copies.collect())
        return original_matches(self, copies)

    monkeypatch.setattr(Audit, "matches", spy_matches)
    findings.apply("emptied", edits_df.filter(edits_df.edit_date < DAYS[2]))
    assert findings.read().isEmpty()
    with stop_at_commit(4):
        findings.apply("restocked", edits_df)
    findings.apply("restocked", edits_df)
    assert_rows_equal(
        findings.read().select("copy_id"), [(active_copy,), (unedited_copy,)]
    )
    assert audited_ids == {active_copy, moved_copy}


def test_failed_batch_can_be_retried_after_another_batch(spark, tmp_path):
    tables = ConsortiumBuilder()
    copy_id = tables.copy()
    tables.edit(copy_id, DAYS[1], circ_modifier="Music")
    tables.edit(copy_id, DAYS[0], circ_modifier="Kit")
    data_dir = tables.write(tmp_path / "catalog")
    (_, older_df), (_, newer_df) = split_by_log_time(
        read_table(spark, data_dir, "copy_edits"), 2
    )
    audit = Audit.from_folder(spark, data_dir, [standard_rule("music_mismatch")])
    findings = IncrementalFindings(audit, tmp_path)
    with stop_at_commit(2):
        findings.apply("newer", newer_df)
    findings.apply("older", older_df)
    findings.apply("newer", newer_df)
    assert_rows_equal(findings.read().select("copy_id"), [(copy_id,)])


def test_single_edit_reads_small_fraction_of_stored_rows(spark, sample, tmp_path):
    with settings(spark, {PART_ROWS_SETTING: "400"}):
        findings = IncrementalFindings(Audit.from_folder(spark, sample), tmp_path)
    edit_df = (
        read_table(spark, sample, "copy_edits")
        .orderBy("edit_date", ascending=False)
        .limit(1)
    )
    with rows_opened() as row_counts:
        findings.apply("one", edit_df)
    assert (
        0
        < sum(row_counts.values())
        < read_table(spark, sample, "item_copy").count() / 5
    )
    assert len(list(tmp_path.glob("copies/*-one/*/part=*"))) == 1


def test_edits_across_all_partitions_decode_small_fraction_of_rows(
    spark, sample, tmp_path
):
    with settings(spark, {PART_ROWS_SETTING: "8000"}):
        findings = IncrementalFindings(Audit.from_folder(spark, sample), tmp_path)
    edits_df = (
        read_table(spark, sample, "copy_edits")
        .orderBy("edit_id", ascending=False)
        .limit(20)
    )
    with keyed_reads() as reads:
        findings.apply("some", edits_df)
    assert len(list(tmp_path.glob("copies/*-some/*/part=*"))) == 3
    assert (
        0
        < sum(map(rows_decoded, reads))
        < read_table(spark, sample, "item_copy").count() / 4
    )


def test_episodes_record_opening_and_closing_editors(spark, tmp_path):
    tables = ConsortiumBuilder()
    copy_id = tables.copy()
    for day, modifier in enumerate(["Music", "Music", "Book", "Music"]):
        tables.edit(copy_id, DAYS[day], circ_modifier=modifier, editor=day + 50)
    assert_rows_equal(
        queries.finding_episodes(spark, tables.write(tmp_path)).drop(
            "report_name", "copy_id"
        ),
        [(1, DAYS[0], 50, DAYS[2], 52, 2), (2, DAYS[3], 53, None, None, 1)],
    )
