"""Dismissal tests. All submissions and scripts, including the malicious ones, are synthetic."""

from datetime import datetime

import pytest

from shelfproof.dismissals.compaction import CompactIgnoreList
from shelfproof.dismissals.scripts import read_script_chunks
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.functions.forms import cleaned, leading_integer, strict_id
from shelfproof.operators.ordering import HOT_GROUP_ROWS_SETTING
from shelfproof.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, create_dataframe, settings

NOON = datetime(2026, 1, 5, 12)
INSERT = "INSERT INTO ignore_list\n VALUES\n"


def create_submissions(spark, *rows):
    timestamped_rows = [
        (submission_id, NOON.replace(microsecond=999_999), *rest)
        for submission_id, *rest in rows
    ]
    return create_dataframe(spark, SCHEMAS["submissions"], timestamped_rows)


@pytest.mark.parametrize(
    "function, results",
    [
        (
            cleaned,
            {
                "\0\v a\r\n": "a",
                "\fa\xa0": "\fa\xa0",
                "a\\_b\\\\c\\": "a_b\\c",
                "a\\ ": "a",
                "\\ a\\\nb": " a\nb",
                '<i>"it\'s"&amp;': "&lt;i&gt;&quot;it's&quot;&amp;amp;",
                None: None,
            },
        ),
        (
            strict_id,
            {"007": 7, "7\n": None, "+7": None, "７": None, "": None, str(2**63): None},
        ),
        (
            leading_integer,
            {
                "12abc": 12,
                "abc": 0,
                " \v+7": 7,
                "1e3": 1,
                "- 1": 0,
                "１２": 0,
                "": 0,
                None: 0,
            }
            | {"9" * 50: 2**63 - 1, "-" + "9" * 50: -(2**63), "0" * 50 + "5": 5},
        ),
    ],
)
def test_form_field_parsing(spark, function, results):
    input_df = create_dataframe(spark, "text STRING", [(text,) for text in results])
    assert_rows_equal(input_df.selectExpr("text", function("text")), results.items())


def test_ingest_is_idempotent_and_quarantines_invalid_submissions(spark, tmp_path):
    store = IgnoreStore(spark, tmp_path)
    store.append(
        "earlier",
        create_dataframe(spark, SCHEMAS["ignore_list"], [(None, 10, 1, None)] * 2),
    )
    initial_rows = [
        (1, "r", "10", ["5", "5"]),
        (1, "r", "10", ["5", "5"]),
        (2, "r", "1); DROP", ["6"]),
    ]
    store.ingest(create_submissions(spark, *initial_rows))
    store.ingest(create_submissions(spark, *initial_rows))
    assert len(store.batches()) == 2
    new_rows = [(3, "r", "20", [None]), (4, None, "1", []), (5, "r", "1", [])]
    store.ingest(create_submissions(spark, *initial_rows, *new_rows))
    assert_rows_equal(
        store.load(),
        [(None, 10, 1, None), ("r", 10, 5, NOON)] * 2 + [("r", 20, 0, NOON)],
    )
    rejected_df = store.rejected_submissions().select(
        "submission_id", "system_id", "reason"
    )
    assert_rows_equal(
        rejected_df, [(2, "1); DROP", "invalid_system"), (4, "1", "missing_report")]
    )


@pytest.mark.parametrize("folder", ["", "missing"])
def test_empty_or_missing_folder_loads_empty_ignore_list(spark, tmp_path, folder):
    ignore_df = IgnoreStore(spark, tmp_path / folder).load()
    assert ignore_df.columns == ["report_name", "system_id", "copy_id", "stored_at"]
    assert ignore_df.isEmpty()


def test_load_fails_on_corrupt_batch(spark, tmp_path):
    (tmp_path / "batch").mkdir()
    (tmp_path / "batch" / "part-0.parquet").write_text("not Parquet at all")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="part-0.parquet"):
            IgnoreStore(spark, tmp_path).load().collect()


def test_script_import_is_idempotent_and_quarantines_invalid_statements(
    spark, tmp_path
):
    scripts_dir = tmp_path / "scripts"
    scripts_dir.mkdir()
    name_with_sql = f"it's;\n{INSERT}('x',1,2),("
    invalid_statements = [
        f"{INSERT}{tuples};" for tuples in ("", "('it's',1,3)", f"('r',1,{'9' * 30})")
    ]
    invalid_statements.append("DROP TABLE t;")
    (scripts_dir / "20260105120000.sql").write_text(
        f"{INSERT}('Old-name',10,5),('Old-name',10,5);"
        + "".join(invalid_statements)
        + f"""{INSERT}('{name_with_sql.replace("'", "''")}',10,-6),('',10,7);\n"""
    )
    bulk_values = ",".join(f"('r',20,{copy_id})" for copy_id in range(20_000))
    (scripts_dir / "long.sql").write_text(f"{INSERT}{bulk_values};{INSERT}('cut")
    store = IgnoreStore(spark, tmp_path / "store")
    for _ in range(2):
        store.import_scripts(scripts_dir, renames={"Old-name": "new_name"})
    assert_rows_equal(
        store.load(),
        [("new_name", 10, 5, NOON)] * 2
        + [(name_with_sql, 10, -6, NOON), ("", 10, 7, NOON)]
        + [("r", 20, copy_id, None) for copy_id in range(20_000)],
    )
    quarantined_df = store.invalid_statements().select("statement")
    assert_rows_equal(
        quarantined_df, [(text,) for text in [*invalid_statements, f"{INSERT}('cut"]]
    )


def test_import_loses_no_rows_from_same_named_or_partially_written_files(
    spark, tmp_path
):
    store = IgnoreStore(spark, tmp_path / "store")
    full_script = f"{INSERT}('r',10,1);{INSERT}('r',10,2);"
    for folder, text in [
        ("a", full_script[:-4]),
        ("a", full_script),
        ("b", f"{INSERT}('r',10,3);"),
    ]:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "20260105120000.sql").write_text(text)
        store.import_scripts(tmp_path / folder)
    assert_rows_equal(store.load(), [("r", 10, copy_id, NOON) for copy_id in (1, 2, 3)])


def test_large_script_is_split_across_partitions(spark, tmp_path):
    names = [f"r{INSERT * (copy_id % 3)}" for copy_id in range(3000)]
    statements = (
        f"{INSERT}('{name}',10,{copy_id});" for copy_id, name in enumerate(names)
    )
    (tmp_path / "scripts").mkdir()
    (tmp_path / "scripts" / "large.sql").write_text("".join(statements))
    store = IgnoreStore(spark, tmp_path / "store")
    small_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "9001",
        HOT_GROUP_ROWS_SETTING: "0",
    }
    with settings(spark, small_partitions_conf):
        assert (
            read_script_chunks(spark, tmp_path / "scripts").rdd.getNumPartitions() > 20
        )
        store.import_scripts(tmp_path / "scripts")
    assert_rows_equal(
        store.load(), [(name, 10, copy_id, None) for copy_id, name in enumerate(names)]
    )
    assert store.invalid_statements().isEmpty()


def test_merging_submissions_is_idempotent(spark, tmp_path):
    store = IgnoreStore(spark, tmp_path / "store")
    compact_list = CompactIgnoreList(spark, tmp_path / "compact")
    entries = [("r", 10, 1, None), ("r", 10, 2, None), ("r", None, 3, NOON)]
    store.append("earlier", create_dataframe(spark, SCHEMAS["ignore_list"], entries))
    compact_list.catch_up(store)
    for _ in range(2):
        store.ingest(create_submissions(spark, (1, "r", "10", ["2", "4", "4"])))
        compact_list.catch_up(store)
        assert_rows_equal(
            compact_list.read().drop("report_name", "system_id"),
            [
                (1, 1, None, None, "stored"),
                (2, 2, NOON, NOON, "both"),
                (4, 2, NOON, NOON, "submitted"),
            ],
        )
    assert_rows_equal(compact_list.set_aside(), entries[2:])
