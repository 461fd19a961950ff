"""Check that the physical plans scale to a large catalog."""

import re
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shelfproof import Audit, Catalog
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    checkpoint,
    checkpoint_to_parquet,
)
from shelfproof.plans import queries
from shelfproof.session import (
    SKEW_SETTINGS,
    ROWS_PER_TASK_SETTING,
    get_checkpoint_folder,
    get_shuffle_partitions,
)
from tests.support import ConsortiumBuilder, assert_matches_duckdb, expected, settings

# Make Spark treat small tables as large, without forcing skew join optimization.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "40",
}


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_reports_share_one_scan_per_table_and_avoid_python_udfs(spark, sample):
    audit = Audit.from_folder(spark, sample)
    plan = final_plan(audit.matches(audit.catalog.copies))
    plan += final_plan(queries.cap_per_system(spark, sample))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    for column in ("marc#", "label#", "circ_modifier#", "record#"):
        assert sum(column in columns for columns in scans) == 1
    assert not any("barcode" in columns or "email" in columns for columns in scans)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan)


def test_full_audit_uses_eight_shuffles_without_broadcast(spark, sample):
    audit = Audit.from_folder(spark, sample)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            final_plan(audit.matches(audit.catalog.copies)).count("Exchange hash") == 8
        )
        downstream_inputs = "".join(audit.findings().inputFiles())
    assert not re.search("item_copy|call_number|record_", downstream_inputs)


def test_shuffle_partitions_scale_up_for_large_catalog(spark, tmp_path):
    builder = ConsortiumBuilder()
    for _ in range(200):
        builder.copy("MUSIC")
    audit = Audit.from_folder(spark, builder.write(tmp_path))
    low_parallelism_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16",
        "spark.sql.shuffle.partitions": "2",
        ROWS_PER_TASK_SETTING: "20",
    }
    with settings(spark, low_parallelism_conf):
        flagged_df = audit.flagged()
        assert get_shuffle_partitions(spark) == 2
    file_metadata = [pq.read_metadata(file) for file in flagged_df.inputFiles()]
    match_counts = [
        metadata.num_rows
        for metadata in file_metadata
        if "hits" in metadata.schema.names
    ]
    assert sum(match_counts) == flagged_df.count() == 200 and max(match_counts) <= 40


def test_subset_audit_uses_only_referenced_shelves(spark, sample):
    audit = Audit.from_folder(spark, sample)
    subset_df = audit.catalog.copies.filter("copy_id % 100 = 0")
    assert (
        0
        < audit.around(subset_df, subset_df.count()).shelves.count()
        <= subset_df.count()
    )


def test_single_report_pushes_down_filters_and_prunes_marc_column(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(queries.dvd_mismatch(spark, sample))
    assert "marc" not in plan
    assert (
        plan.count("EqualTo(deleted,true)") == 2 and "EqualTo(attr,icon_format)" in plan
    )


def test_findings_match_reference_without_broadcast(spark, tangled):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_duckdb(
            queries.run_reports(spark, tangled), expected(tangled, "run_reports")
        )


def test_skewed_join_is_split_between_two_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) key", "xxhash64(id) x"
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in final_plan(joined_df.groupBy("key").max("x", "count"))


def test_skewed_bib_call_number_and_user_joins_are_split(spark, tmp_path):
    small_catalog = Catalog.from_folder(spark, ConsortiumBuilder().write(tmp_path))
    ids_df = spark.range(1, 240_000, 1, 8)
    hot_key_template = "IF(pmod(hash(id, {}), 3) = 0, 2, id)"
    copy_exprs = [
        hot_key_template.format(2),
        "10L",
        "id",
        "''",
        "''",
        hot_key_template.format(3),
        "id",
        "NULL",
        "false",
    ]
    large_table_exprs = {
        "usr": ["''"],
        "copy_location": ["'DVD'"],
        "record_entry": ["''", "false", "id", "id", "id"],
        "call_number": [hot_key_template.format(1), "'FIC'", "false"],
        "item_copy": copy_exprs,
    }

    def load_table(name):
        if name not in large_table_exprs:
            return small_catalog.table(name)
        return checkpoint(
            ids_df.selectExpr("id", *large_table_exprs[name]).toDF(
                *small_catalog.table(name).columns
            )
        )

    with settings(spark, NO_BROADCAST_CONF):
        audit = Audit(Catalog(load_table))
        result_dfs = audit.matches(audit.catalog.copies), audit.open_findings()
        plan = "".join(final_plan(df.selectExpr("sum(copy_id)")) for df in result_dfs)
    skew_join_keys = set(re.findall(r"skew=true\) \[_(\w+)_key", plan))
    assert skew_join_keys >= {"bib_id", "call_number", "creator"}


def test_warns_when_skew_join_is_disabled(spark, tangled):
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        with pytest.warns(RuntimeWarning, match="skewJoin.enabled=true"):
            Catalog.from_folder(spark, tangled)


def test_skew_defaults_apply_only_to_unset_config_keys(spark, tangled):
    unset_key, overridden_key = (
        name for name, value in SKEW_SETTINGS.items() if value.endswith("m")
    )
    with settings(spark, {unset_key: "1m", overridden_key: "99m"}):
        spark.conf.unset(unset_key)
        Catalog.from_folder(spark, tangled)
        assert (spark.conf.get(unset_key), spark.conf.get(overridden_key)) == (
            SKEW_SETTINGS[unset_key],
            "99m",
        )


def test_broadcast_hint_respects_row_limit(spark):
    def has_broadcast_hint(row_count):
        return "broadcast" in str(
            broadcast_if_small(spark.range(1), row_count)._jdf.logicalPlan()
        )

    assert has_broadcast_hint(BROADCAST_ROW_LIMIT) and not has_broadcast_hint(
        BROADCAST_ROW_LIMIT + 1
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_folder(spark)).path
    files = checkpoint_to_parquet(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
