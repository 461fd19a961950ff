"""Range join of events to intervals, with a cost that scales with the number of matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import cache_or_checkpoint
from shelfproof.operators.ordering import running_count, scan_groups

_SEQUENCE_CHUNK_SIZE = 10_000


def range_join_events(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time: str,
) -> DataFrame:
    """Join each distinct interval to events on ``keys``, where ``start < time <= end``.

    Events are numbered per key in ``time`` order. The running counts at an interval's endpoints
    give the event numbers it contains, which turns the range join into an equi-join. Non-matching
    pairs are never generated.
    """
    interval_expr = f"struct({', '.join(intervals.drop(*keys).columns)}) AS interval"
    endpoints = intervals.selectExpr(
        *keys, f"explode(array({start}, {end})) AS at", interval_expr
    )
    event_rows = events.selectExpr(
        *keys, f"{time} AS at", f"struct(* EXCEPT ({', '.join(keys)})) event"
    )
    timeline = endpoints.unionByName(event_rows, allowMissingColumns=True)
    order_by = ["at", F.expr("event IS NULL")]
    timeline = cache_or_checkpoint(
        scan_groups(timeline, keys, order_by, number=running_count("event IS NOT NULL"))
    )
    sequence_expr = f"sequence(first, least(first + {_SEQUENCE_CHUNK_SIZE - 1}, high))"
    exploded = (
        timeline.filter("event IS NULL")
        .groupBy(*keys, "interval")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .filter("high > low")
        .selectExpr(
            "*", f"explode(sequence(low + 1, high, {_SEQUENCE_CHUNK_SIZE}L)) AS first"
        )
        .selectExpr(*keys, "interval", f"explode({sequence_expr}) AS number")
    )
    numbered = timeline.filter("event IS NOT NULL").select(*keys, "number", "event")
    return lookup(exploded, numbered, [*keys, "number"]).select(
        *keys, "interval.*", "event.*"
    )
