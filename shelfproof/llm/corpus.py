"""Corpus table schemas and DataFrame transformations shared across operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet
from shelfproof.session import configure_skew_handling, set_defaults
from shelfproof.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
# Each Arrow batch sent to Python is buffered off-heap, twice by the JVM and once by the worker.
# At Spark's default of 64 MB, these copies account for most of a task's memory.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000k"}
# Training materializes each step's result, so its shuffle files can be deleted immediately.
# Otherwise they would accumulate until the next garbage collection.
TRAINING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_session(spark: SparkSession) -> None:
    """Apply defaults for skewed keys and long texts without overriding existing settings."""
    configure_skew_handling(spark)
    set_defaults(spark, TEXT_SPARK_CONF)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def doc_id() -> Column:
    """Return ``doc_id`` cast to the 64-bit integer type that tasks expect."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds (false for null ids)."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def doc_key() -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join to a materialized ``key`` table."""
    join_keys = broadcast_if_small(keys.select("key"), keys.count())
    keyed_docs = docs.select(doc_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(join_keys, "key", how).select("row.*")


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` so that each is computed exactly once per row.

    Catalyst inlines a plain projection into every filter and lambda that references it. A generator
    acts as an optimization barrier and also gets its own method in the generated code.
    """
    columns = [
        F.expr(column) if isinstance(column, str) else column for column in columns
    ]
    return df.select(*columns).selectExpr("inline(array(struct(*)))")


def compute_rank_cutoffs(
    df: DataFrame, keys: Sequence[str], limit: float, fraction: float = 1
) -> DataFrame:
    """Compute each group's lowest ``cutoff`` with at most ``limit`` rows where ``rank >= cutoff``.

    The cutoff is no lower than needed to retain ``fraction`` of the rows. ``weight`` is the group's
    row count divided by its retained row count. ``rank`` must have low cardinality: only its
    histogram is shuffled and sorted.
    """
    group_window = Window.partitionBy(*keys)
    windows = {"reached": group_window.orderBy(F.desc("rank")), "total": group_window}
    histogram = df.groupBy(*keys, "rank").count()
    totals = histogram.withColumns(
        {name: F.sum("count").over(w) for name, w in windows.items()}
    )
    is_needed = F.col("reached") - F.col("count") < fraction * F.col("total")
    retained = totals.filter((F.col("reached") <= limit) & is_needed).groupBy(*keys)
    return retained.agg(
        F.expr("min(rank) AS cutoff"), F.expr("min(total / reached) AS weight")
    )


def filter_top_ranked(df: DataFrame, rank_sql: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``rank_sql`` values, without splitting ties."""
    cutoff = (
        compute_rank_cutoffs(df.selectExpr(f"{rank_sql} AS rank"), [], limit)
        .first()
        .cutoff
    )
    return df.filter(F.expr(rank_sql) >= F.lit(cutoff))


def sample_by_label(
    df: DataFrame, max_per_label: int | None, fraction: float = 1.0
) -> DataFrame:
    """Sample about ``fraction`` of each ``label``, up to ``max_per_label`` rows, adding ``weight``.

    Sampling is based on the hash of ``doc_id``, so it does not depend on partitioning. Rows with a
    null id or label are excluded. Pass ``max_per_label=None`` for no limit.
    """
    labelled = df.dropna(subset=["doc_id", "label"])
    if max_per_label is None and fraction == 1:
        return labelled.withColumn("weight", F.lit(1.0))
    # Ranks are log-scaled: the fraction of ids at or above a rank halves every 16 ranks.
    uniform_sql = "(shiftrightunsigned(xxhash64(doc_id), 11) + 1) / pow(2, 53)"
    ranked = labelled.selectExpr("*", f"floor(-16 * log2({uniform_sql})) AS rank")
    limit = math.inf if max_per_label is None else max_per_label
    cutoffs = checkpoint_to_parquet(
        compute_rank_cutoffs(ranked, ["label"], limit, fraction)
    )
    with_cutoffs = ranked.join(broadcast_if_small(cutoffs, cutoffs.count()), "label")
    return with_cutoffs.filter("rank >= cutoff").select(*df.columns, "weight")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_label: int | None
) -> DataFrame:
    """Sample up to ``max_per_label`` ids per label, returning ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label``; it is deduplicated, and rows with a null in either are
    dropped. Texts with the same id share its labels. Pass ``max_per_label=None`` to include all
    labelled documents. The result is checkpointed.
    """
    configure_session(docs.sparkSession)
    sampled = checkpoint_to_parquet(
        sample_by_label(labels.select(doc_id(), "label").distinct(), max_per_label)
    )
    texts = docs.select(doc_id(), "text").join(
        broadcast_if_small(sampled, sampled.count()), "doc_id"
    )
    return checkpoint_to_parquet(texts.select("text", "label", "weight"))


def with_seen_flag(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace ``text_hash`` with ``seen``, true if the text is in the materialized ``sample``."""
    hashes = sample.selectExpr("xxhash64(text) AS text_hash", "true AS seen").distinct()
    flagged = df.join(broadcast_if_small(hashes, sample.count()), "text_hash", "left")
    return flagged.fillna({"seen": False}).drop("text_hash")
