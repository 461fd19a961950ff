"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.session import new_scratch_folder, get_checkpoint_folder, with_defaults

BROADCAST_ROW_LIMIT = 1_000_000

# Allow adaptive query execution to coalesce the small partitions of a cached result.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_cached_in_batch: ContextVar[list[DataFrame] | None] = ContextVar(
    "cached_in_batch", default=None
)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps do not recompute it."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet and read it back.

    This has more startup overhead than ``checkpoint`` but suits large results and loops: the data
    is compressed, columns can be pruned, and Spark gets accurate size statistics. A regular
    checkpoint keeps its source plan's size estimate, which every join in a loop multiplies.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def one_batch() -> Iterator[None]:
    """Scope caching to one batch of a long-running job, unpersisting on exit to avoid leaks."""
    token = _cached_in_batch.set(cached := [])
    try:
        yield
    finally:
        _cached_in_batch.reset(token)
        for df in reversed(cached):
            df.unpersist()


def cache_or_checkpoint(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` until the enclosing ``one_batch`` exits, or else checkpoint to Parquet.

    Cached partitions lost with an executor are recomputed from the source files.
    """
    if (cached := _cached_in_batch.get()) is None:
        return checkpoint_to_parquet(rows)
    with with_defaults(rows.sparkSession, _CACHE_SETTINGS):
        cached.append(rows.persist())
    return rows


def broadcast_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, a measured upper bound, is within the limit."""
    return F.broadcast(ids) if max_rows <= BROADCAST_ROW_LIMIT else ids
