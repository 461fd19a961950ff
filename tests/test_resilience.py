"""Check that results stay exact when shuffle output is lost mid-query, as on executor failure."""

import threading
import time
from contextlib import contextmanager

import pytest

from shelfproof.operators.ordering import HOT_GROUP_ROWS_SETTING
from shelfproof.queries import discover_queries
from tests.support import assert_matches_duckdb, expected, settings


@contextmanager
def losing_shuffle_output(spark, every_seconds: float, times: int = 3):
    """Unregister all shuffle output periodically, staying below Spark's stage retry limit."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_shuffle_output_loss_forces_recomputation(spark):
    nano_time_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    initial_rows = nano_time_df.collect()
    assert nano_time_df.collect() == initial_rows
    with losing_shuffle_output(spark, 0):
        time.sleep(1)
    assert nano_time_df.collect() != initial_rows


@pytest.mark.parametrize("name", ["copy_history", "edit_sessions_stream"])
def test_shuffle_output_loss_does_not_change_results(spark, tangled, name):
    with settings(spark, {HOT_GROUP_ROWS_SETTING: "0"}), losing_shuffle_output(
        spark, 0.9
    ):
        assert_matches_duckdb(
            discover_queries()[name](spark, tangled), expected(tangled, name)
        )
