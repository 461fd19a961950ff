"""Skew-tolerant window functions over ordered groups.

A regular window sends each group to one task. When a group is too large for that, the rows are
range-partitioned into evenly sized slices instead. Each slice evaluates the window on its own part
of the group, and the results are combined using one summary row per group and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfproof.operators.lineage import cache_or_checkpoint, checkpoint_to_parquet
from shelfproof.session import get_shuffle_partitions

# A group is hot if its row count exceeds both the average partition size and this session setting.
HOT_GROUP_ROWS_SETTING = "spark.shelfproof.hotGroupRows"
HOT_GROUP_ROWS = 20_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function and the expressions that combine its results across slices.

    ``within`` runs over the rows of one slice and ``across`` over the slices' ``summary`` values,
    each with its own frame. ``stitch`` combines the two through the ``{within}`` and ``{across}``
    placeholders.
    """

    within: str
    summary: str
    across: str
    stitch: str
    within_frame: tuple[int, int] | None = None
    across_frame: tuple[int, int] | None = None


def row_number() -> Scan:
    """Number the rows of each group, starting at 1."""
    combine = "{within} + coalesce({across}, 0)"
    return Scan(
        "count(*)",
        "count(*)",
        "sum({summary})",
        combine,
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
    )


def running_count(condition: str) -> Scan:
    """Count the rows matching ``condition``, up to and including the current row."""
    agg_expr = f"count_if({condition})"
    combine = "{within} + coalesce({across}, 0)"
    return Scan(
        agg_expr, agg_expr, "sum({summary})", combine, _RUNNING_FRAME, _PRECEDING_FRAME
    )


def running_sum(value: str) -> Scan:
    """Sum a non-null ``value``, up to and including the current row."""
    agg_expr = f"sum({value})"
    combine = "{within} + coalesce({across}, 0)"
    return Scan(
        agg_expr, agg_expr, "sum({summary})", combine, _RUNNING_FRAME, _PRECEDING_FRAME
    )


def running_xor(value: str) -> Scan:
    """XOR a non-null integer ``value``, up to and including the current row."""
    agg_expr = f"bit_xor({value})"
    combine = "{within} ^ coalesce({across}, 0)"
    return Scan(
        agg_expr,
        agg_expr,
        "bit_xor({summary})",
        combine,
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
    )


def group_size() -> Scan:
    """Count all rows in the group."""
    return Scan(
        "count(*)", "count(*)", "sum({summary})", "{across}", _FULL_FRAME, _FULL_FRAME
    )


def lag(value: str) -> Scan:
    """Get the previous row's ``value``, or null on the first. Wrap nullable values in a struct."""
    combine = "coalesce({within}, {across})"
    return Scan(f"lag({value})", f"max_by({value}, _place)", "lag({summary})", combine)


def lead(value: str) -> Scan:
    """Get the next row's ``value``, or null on the last. Wrap nullable values in a struct."""
    combine = "coalesce({within}, {across})"
    return Scan(
        f"lead({value})", f"min_by({value}, _place)", "lead({summary})", combine
    )


def last_non_null(value: str) -> Scan:
    """Get the last non-null ``value`` up to and including the current row (forward fill)."""
    summary = f"max_by({value}, IF({value} IS NULL, NULL, _place))"
    combine = "coalesce({within}, {across})"
    return Scan(
        f"last({value}, true)",
        summary,
        "last({summary}, true)",
        combine,
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
    )


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is large enough to cause a straggler. Triggers a count by key."""
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(HOT_GROUP_ROWS)))
    largest, total = (
        rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return largest is not None and largest > max(
        threshold, total / get_shuffle_partitions(spark)
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sliced: bool | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by non-null ``keys`` and ordered by ``order_by``.

    ``sliced`` enables slicing for hot groups. If None, the rows are materialised and counted to
    detect skew.
    """
    if sliced is None:
        rows = cache_or_checkpoint(rows)
        sliced = has_hot_group(rows, keys)
    if sliced:
        return _scan_slices(rows, list(keys), order_by, scans)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {
            name: _over(scan.within, window, scan.within_frame)
            for name, scan in scans.items()
        }
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to Spark's window group limit threshold, each task applies the limit before the shuffle, so
    a hot group costs no more than any other. Larger limits fall back to ``scan_groups``.
    """
    if limit < 0:
        raise ValueError(f"the limit must not be negative: {limit}")
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    in_top_n = f"{rank_col} <= {int(limit)}"
    if limit > threshold:
        return scan_groups(rows, keys, order_by, **{rank_col: row_number()}).filter(
            in_top_n
        )
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(in_top_n).withColumn(
        rank_col, F.expr(f"CAST({rank_col} AS BIGINT)")
    )


def range_partition_rows(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID ``_slice`` and row ID ``_place``.

    Both increase with ``order_by``. Checkpointing fixes the partition boundaries, so they stay the
    same across later reads and task retries.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = rows.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    return checkpoint_to_parquet(sorted_df.withColumns(position_cols))


def _scan_slices(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    scans: dict[str, Scan],
) -> DataFrame:
    sliced = range_partition_rows(rows, [*keys, *order_by])
    slice_keys = [*keys, "_slice"]
    within_window = Window.partitionBy(*slice_keys).orderBy("_place")
    across_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = []
    across = []
    within = {}
    combined = {}
    for name, scan in scans.items():
        summary_col, within_col, across_col = (
            f"_{name}_{suffix}" for suffix in ("summary", "within", "across")
        )
        summaries.append(F.expr(scan.summary).alias(summary_col))
        across_expr = _over(
            scan.across.format(summary=summary_col), across_window, scan.across_frame
        )
        across.append(across_expr.alias(across_col))
        within[within_col] = _over(scan.within, within_window, scan.within_frame)
        combined[name] = F.expr(
            scan.stitch.format(within=within_col, across=across_col)
        )
    across_df = sliced.groupBy(*slice_keys).agg(*summaries).select(*slice_keys, *across)
    joined = sliced.withColumns(within).join(across_df, slice_keys)
    return joined.withColumns(combined).select(*rows.columns, *scans)


def _over(expr: str, window, frame: tuple[int, int] | None) -> Column:
    return F.expr(expr).over(window.rowsBetween(*frame) if frame else window)
