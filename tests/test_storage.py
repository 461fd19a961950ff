from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfproof.operators import lineage
from shelfproof.operators.queries import holdings_join
from shelfproof.sources.folders import BatchFolder, OutputFolder
from shelfproof.sources.keyed_table import PART_ROWS_SETTING, KeyedTable
from tests.support import (
    ConsortiumBuilder,
    assert_rows_equal,
    create_dataframe,
    rows_decoded,
    settings,
)

PAIR_SCHEMA = "id BIGINT, value STRING"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, tmp_path)
    folder.append("first", create_dataframe(spark, PAIR_SCHEMA, [(1, "a")]))
    failing_expr = "IF(id = 7, raise_error('lost'), 'x') AS value"
    failing_df = spark.range(0, 8, 1, 8).selectExpr("id", failing_expr)
    with pytest.raises(Exception, match="lost"):
        folder.append("second", failing_df)
    assert_rows_equal(folder.read(PAIR_SCHEMA), [(1, "a")])
    assert folder.append("second", create_dataframe(spark, PAIR_SCHEMA, [(2, "b")]))
    assert not folder.append("second", create_dataframe(spark, PAIR_SCHEMA, [(3, "c")]))
    assert_rows_equal(folder.read(PAIR_SCHEMA), [(1, "a"), (2, "b")])


def test_keyed_table_matches_dict_semantics_across_compaction(spark, tmp_path):
    table, expected_state = (
        KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"], max_changes=2),
        {},
    )
    steps = [
        ({1: "a", 2: "b", 3: None}, []),
        ({2: None, 4: "d"}, [1, 4, 9]),
        ({1: "back"}, [2]),
        ({3: "c"}, [3, 4]),
        ({}, []),
        ({5: ""}, [1]),
    ]
    for index, (upserts, deletes) in enumerate(steps):
        deletes_df = create_dataframe(spark, "id BIGINT", [(key,) for key in deletes])
        table.merge(
            f"step-{index}",
            create_dataframe(spark, PAIR_SCHEMA, upserts.items()),
            deletes_df,
        )
        expected_state = {
            key: value for key, value in expected_state.items() if key not in deletes
        } | upserts
        assert_rows_equal(table.read(), expected_state.items())
    table.merge("step-1", create_dataframe(spark, PAIR_SCHEMA, [(5, "replayed")]))
    assert_rows_equal(table.read(), expected_state.items())
    assert [Path(path).name[-1] for path in table.superseded()] == ["0", "1", "2"]


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    with settings(spark, {PART_ROWS_SETTING: "100"}):
        table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"], max_changes=1)
    table.replace("start", spark.range(1000).selectExpr("id", "'old' AS value"))
    for value in ("new", "newer"):
        table.merge(value, create_dataframe(spark, PAIR_SCHEMA, [(7, value)]))
    matched_df = table.matching(create_dataframe(spark, "id BIGINT", [(7,)]))
    assert_rows_equal(matched_df, [(7, "newer")])
    (affected_partition,) = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert len(list(tmp_path.glob("*-start/full/part=*"))) == 11
    assert [path.name for path in tmp_path.glob("*-newer/full/part=*")] == [
        affected_partition
    ]
    assert table.read().filter("value = 'old'").count() == 999


@pytest.mark.parametrize("n_keys, share", [(30, 0.06), (300, 0.25), (20_000, 1.01)])
def test_lookup_with_more_keys_than_partitions_uses_data_skipping(
    spark, tmp_path, n_keys, share
):
    with settings(spark, {PART_ROWS_SETTING: "20000"}):
        table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    table.replace(
        "start", spark.range(190_000).selectExpr("id", "'old' AS value"), 190_000
    )
    table.merge(
        "later",
        create_dataframe(spark, PAIR_SCHEMA, [(7, "new")]),
        create_dataframe(spark, "id BIGINT", [(0,)]),
    )
    matched_df = table.matching(spark.range(0, 7 * n_keys, 7))
    assert_rows_equal(
        matched_df, [(7, "new"), *((key, "old") for key in range(14, 7 * n_keys, 7))]
    )
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) >= 9
    assert n_keys <= rows_decoded(matched_df) < share * 190_000


def test_large_lookup_with_few_distinct_keys_uses_data_skipping(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id BIGINT", ["id"])
    table.replace("start", spark.range(400_000), 400_000)
    matched_df = table.matching(spark.range(50_000).selectExpr("id DIV 1000 AS id"))
    assert_rows_equal(matched_df, [(key,) for key in range(50)])
    assert rows_decoded(matched_df) < 0.15 * 400_000


def test_lookup_above_broadcast_limit_filters_rows_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lineage, "BROADCAST_ROW_LIMIT", 1000)
    with settings(spark, {PART_ROWS_SETTING: "40000"}):
        table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    table.replace(
        "start", spark.range(-500, 99_500).selectExpr("id", "'old' AS value"), 100_000
    )
    lookup_df = spark.range(6000).selectExpr(
        "INT(nullif(id % 3000, 0) * 7 - 500) AS id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.matching(lookup_df)
        assert_rows_equal(
            matched_df, [(7 * key - 500, "old") for key in range(1, 3000)]
        )
    nodes = [matched_df._jdf.queryExecution().executedPlan()]
    exchange_rows = Counter()
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        metric_by_node = {
            "Exchange": "shuffleRecordsWritten",
            "BroadcastExchange": "numOutputRows",
        }
        if metric := metric_by_node.get(node.nodeName()):
            exchange_rows[node.nodeName()] += node.metrics().apply(metric).value()
    assert (
        exchange_rows["BroadcastExchange"] <= 1000
        and exchange_rows["Exchange"] < 15_000
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 1])
def test_scan_by_value_returns_only_latest_rows(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lineage, "BROADCAST_ROW_LIMIT", broadcast_limit)
    table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["id"])
    table.replace(
        "start",
        create_dataframe(spark, PAIR_SCHEMA, enumerate(["a", "a", "a", "b", None])),
        5,
    )
    table.merge(
        "later",
        create_dataframe(spark, PAIR_SCHEMA, [(1, "b"), (3, "a")]),
        spark.range(2, 3),
    )
    lookup_df = create_dataframe(spark, "value STRING", [("a",), ("a",), (None,)])
    assert_rows_equal(table.scanned_for(lookup_df, 3), [(0, "a"), (3, "a")])
    assert table.is_read_whole(2000) and not table.is_read_whole(200)


def test_partition_count_grows_with_table_size(spark, tmp_path):
    with settings(spark, {PART_ROWS_SETTING: "100"}):
        table = KeyedTable(spark, tmp_path, "id BIGINT", ["id"])
    for batch_id, (start, end) in enumerate([(0, 1), (1, 500), (499, 501)]):
        table.merge(str(batch_id), spark.range(start, end))
    assert len(list(tmp_path.glob("*-2/full/part=*"))) == 6
    assert_rows_equal(table.matching(spark.range(1000)), spark.range(501).collect())


def test_holdings_join_overwrites_previous_table(spark, tangled, tmp_path):
    builder = ConsortiumBuilder()
    copy_id = builder.copy()
    holdings_join(spark, tangled, str(tmp_path))
    holdings_df = holdings_join(spark, builder.write(tmp_path / "small"), str(tmp_path))
    assert_rows_equal(holdings_df.select("copy_id"), [(copy_id,)])


def test_replace_table_rejects_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / ".htaccess").write_text("the operator's")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path / "site").replace_table(spark.range(1))
    assert (tmp_path / "site" / ".htaccess").exists()


@pytest.mark.parametrize("file", ["../page.html", "/page.html", "a/../../page.html"])
def test_replace_documents_rejects_path_traversal(spark, tmp_path, file):
    documents_df = create_dataframe(spark, "file STRING, text STRING", [(file, "")])
    with pytest.raises(Exception, match="not a path inside"):
        OutputFolder(spark, tmp_path / "site").replace_documents(documents_df)
