"""Spark session configuration and the shared checkpoint folder for intermediate data."""

import re
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Adaptive query execution (AQE) settings for skewed joins. The sizes are below Spark's defaults
# because shuffled rows are narrow and hot keys compress well, so small partitions hold many rows.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Without this setting, Spark averages shuffle block sizes above 2,000 partitions, hiding skew.
_ACCURATE_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# Recommended cluster settings. Jobs return the same results without them.
SETTINGS = SKEW_SETTINGS | {
    _ACCURATE_BLOCKS_SETTING: "5",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Reuse generated code across batches and reports.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Session setting for the target number of rows per task in a large shuffle.
ROWS_PER_TASK_SETTING = "spark.shelfproof.taskRows"
ROWS_PER_TASK = 200_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def session_builder(app_name: str = "shelfproof") -> SparkSession.Builder:
    """Return a builder with recommended settings. ``spark-submit`` sets the master and sizing."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults as in ``set_defaults``, then unset them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def configure_skew_handling(spark: SparkSession) -> None:
    """Apply the default skew settings and warn if the session still cannot split hot keys."""
    set_defaults(spark, SKEW_SETTINGS)
    required_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    disabled_keys = [
        key for key in required_keys if spark.conf.get(key).lower() != "true"
    ]
    if (
        get_shuffle_partitions(spark) > 2000
        and float(spark.conf.get(_ACCURATE_BLOCKS_SETTING, "0")) <= 0
    ):
        disabled_keys.append(_ACCURATE_BLOCKS_SETTING)
    if disabled_keys:
        suggested = ", ".join(f"{key}={SETTINGS[key]}" for key in disabled_keys)
        warnings.warn(
            f"hot keys will not be split; set {suggested}", RuntimeWarning, stacklevel=2
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if it is too low for ``n_rows``.

    AQE coalesces small partitions but never splits uniformly large ones.
    """
    n_tasks = n_rows // int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    with with_defaults(
        spark,
        (
            {_INITIAL_PARTITIONS_SETTING: str(n_tasks)}
            if n_tasks > get_shuffle_partitions(spark)
            else {}
        ),
    ):
        yield


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which is shared by all executors.

    The folder is under ``spark.checkpoint.dir``. If that is unset, local mode falls back to a
    temporary folder and any other master raises an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfproof-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an independent Spark ``action`` per item concurrently and return results in input order.

    Each call inherits the caller's job group and context variables, e.g. the current micro-batch.
    """
    with ThreadPoolExecutor() as pool:
        inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inheritable(action), item) for item in items
        ]
        return [future.result() for future in futures]
