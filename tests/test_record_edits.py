"""Compare jobs on all three edit feeds against full audits of a catalog edited row by row."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shelfproof import Audit
from shelfproof.changes import queries
from shelfproof.changes.live_catalog import LiveCatalog
from shelfproof.changes.versions import read_edits
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import SCHEMAS, read_table
from tests.support import (
    EBOOK,
    ConsortiumBuilder,
    arrow_table,
    assert_rows_equal,
    expected,
    keyed_reads,
    fetch_records,
    stop_at_commit,
    stored,
)

FEEDS = {
    "item_copy": ("copy_edits", "copy_id"),
    "call_number": ("call_number_edits", "call_number_id"),
    "record_entry": ("bib_edits", "bib_id"),
}
NOON = datetime(2026, 1, 5, 12)


def expected_findings_as_of(folder: str, day: date, include_submissions: bool = False):
    def get_edit_date(row):
        return row.get("edit_date") or datetime.min

    tables, formats = {}, {}
    for table, (feed, key) in FEEDS.items():
        rows = {row["id"]: row for row in stored(folder, table)}
        for edit in sorted(
            stored(folder, feed),
            key=lambda edit: (get_edit_date(edit), edit["edit_id"]),
        ):
            if edit["logged_at"].date() <= day and get_edit_date(edit) >= get_edit_date(
                rows.get(edit[key], {})
            ):
                rows[edit[key]] = edit | {"id": edit[key]}
                if edit.get("formats") is not None:
                    formats[edit[key]] = edit["formats"]
        tables[table] = rows.values()
    unchanged_attrs = [
        row for row in stored(folder, "record_attr_flat") if row["id"] not in formats
    ]
    updated_attrs = [
        (bib_id, "icon_format", value)
        for bib_id, values in formats.items()
        for value in values
    ]
    tables["record_attr_flat"] = unchanged_attrs + updated_attrs
    if include_submissions:
        submitted_entries = fetch_records(expected(folder, "submissions_ingest"))
        entries_to_date = [
            entry for entry in submitted_entries if entry["stored_at"].date() <= day
        ]
        tables["ignore_list"] = stored(folder, "ignore_list") + entries_to_date
    overrides = {
        table: arrow_table(SCHEMAS[table], rows) for table, rows in tables.items()
    }
    return expected(folder, "all_findings", **overrides)


def test_bib_and_call_number_edits_propagate_to_copy_findings_after_restart(
    spark, tmp_path
):
    builder = ConsortiumBuilder()
    edit_metadata = {"edit_id": 1, "logged_at": NOON}
    mismatched_bib_id = builder.bib()
    ebook_bib_id = builder.bib(marc=EBOOK)
    for _ in range(3):
        builder.copy("MUSIC", bib=mismatched_bib_id)
    indirectly_flagged_id = builder.copy(
        call_number=builder.call_number(bib=ebook_bib_id, deleted=True)
    )
    moved_id = builder.copy(call_number=(call_number_id := builder.call_number()))
    builder.add(
        "bib_edits",
        bib_id=mismatched_bib_id,
        deleted=False,
        formats=["cdmusic"],
        **edit_metadata,
    )
    builder.add(
        "call_number_edits",
        call_number_id=call_number_id,
        record=ebook_bib_id,
        deleted=False,
        **edit_metadata,
    )
    folder = builder.write(tmp_path / "source")
    audit = Audit.from_folder(spark, folder)
    edits = read_edits(spark, folder)

    catalog = LiveCatalog(audit, tmp_path)
    with stop_at_commit(4):
        catalog.apply("monday", edits)
    assert catalog.applied_batches() == [] and catalog.findings().count() == 3
    restarted = LiveCatalog(audit, tmp_path)
    for _ in range(2):
        restarted.apply("monday", edits)
    assert restarted.applied_batches() == ["monday"]
    assert_rows_equal(
        restarted.findings().select("copy_id"), [(indirectly_flagged_id,), (moved_id,)]
    )


def test_edit_with_unchanged_findings_skips_marc_read_and_index_rewrite(
    spark, tmp_path
):
    builder = ConsortiumBuilder()
    builder.edit(copy_id := builder.copy("MUSIC"), NOON, barcode="30000000000002")
    folder = builder.write(tmp_path / "source")
    catalog = LiveCatalog(Audit.from_folder(spark, folder), tmp_path)
    with keyed_reads() as reads:
        catalog.apply("monday", read_edits(spark, folder))
    assert_rows_equal(catalog.findings().select("copy_id"), [(copy_id,)])
    assert not any(
        f"{tmp_path}/record_entry/" in "".join(df.inputFiles()) for df in reads
    )
    (changes_file,) = tmp_path.glob("*/*-monday/changes/*/*.parquet")
    assert pq.read_table(changes_file)["barcode"].to_pylist() == ["30000000000002"]


@pytest.mark.parametrize("is_large", [False, True])
def test_batch_reads_marc_flags_once_and_parent_indexes_only_when_small(
    spark, tmp_path, monkeypatch, is_large
):
    monkeypatch.setattr(KeyedTable, "is_read_whole", lambda table, n_keys: is_large)
    builder = ConsortiumBuilder()
    edit_metadata = {"edit_id": 1, "logged_at": NOON}
    call_number_id = builder.call_number(None, bib_id := builder.bib())
    duplicated_id, moved_id, detached_id = (
        builder.copy(None, "Music", call_number=call_number_id) for _ in range(3)
    )
    builder.rows["item_copy"].append(builder.rows["item_copy"][0])
    builder.copy(call_number=call_number_id, id=None)
    builder.edit(moved_id, NOON, call_number=builder.call_number())
    builder.edit(detached_id, NOON, call_number=None)
    builder.edit(None, NOON, call_number=call_number_id)
    builder.add(
        "bib_edits", bib_id=bib_id, marc=EBOOK, deleted=False, editor=2, **edit_metadata
    )
    folder = builder.write(tmp_path / "source")
    catalog = LiveCatalog(Audit.from_folder(spark, folder), tmp_path)
    with keyed_reads() as reads:
        catalog.apply("monday", read_edits(spark, folder))
    ebook_findings_df = catalog.findings().filter(
        "report_name = 'ebook_bib_with_items'"
    )
    assert_rows_equal(
        ebook_findings_df.select("copy_id", "bib_id"), [(duplicated_id, bib_id)]
    )
    paths_per_read = ["".join(df.inputFiles()) for df in reads]
    assert sum(f"{tmp_path}/marc_flags/" in paths for paths in paths_per_read) == 1
    assert sum("_by_parent/" in paths for paths in paths_per_read) == (
        0 if is_large else 2
    )


def test_backfill_is_empty_without_feeds(spark, tmp_path):
    assert queries.audit_backfill(spark, ConsortiumBuilder().write(tmp_path)).isEmpty()
