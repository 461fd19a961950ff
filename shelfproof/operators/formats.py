"""Aggregate and filter bibs by their indexed formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_formats(format_rows: DataFrame) -> DataFrame:
    """Return one row per bib with its sorted, space-separated non-null formats and its row count.

    Duplicates are pre-aggregated, so each bib collects one entry per distinct format, not per row.
    """
    format_counts = format_rows.groupBy("bib_id", "format").count()
    repeated_format = "concat(format, repeat(concat(' ', format), INT(count - 1)))"
    return format_counts.groupBy("bib_id").agg(
        F.expr(
            f"listagg({repeated_format}, ' ') WITHIN GROUP (ORDER BY format) AS format"
        ),
        F.expr("sum(count) AS format_rows"),
        F.expr("sum(count) = 1 AS single_format"),
    )


def get_single_formats(format_rows: DataFrame) -> DataFrame:
    """Return the ``format`` of each bib that has exactly one format row, excluding nulls."""
    per_bib = format_rows.groupBy("bib_id").agg(
        F.expr("IF(count(*) = 1, max(format), NULL) AS format")
    )
    return per_bib.filter("format IS NOT NULL")


def filter_without_format(bibs: DataFrame, format_rows: DataFrame) -> DataFrame:
    """Return the ``bibs`` with no match in ``format_rows``."""
    return bibs.join(format_rows.select("bib_id").distinct(), "bib_id", "left_anti")
