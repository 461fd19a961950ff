"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from Parquet and fits any models or statistics on those
rows. The first four stages are filters: they leave all columns of the retained rows unchanged and
return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.llm.corpus import read_corpus
from shelfproof.llm.decontamination import decontaminate
from shelfproof.llm.language_id import fit_calibrated, filter_by_language
from shelfproof.llm.near_duplicates import drop_near_duplicates
from shelfproof.llm.packing import chunk_documents, pack_sequences
from shelfproof.llm.quality_rules import filter_by_quality, build_language_references
from shelfproof.llm.queries import SEQUENCE_TOKENS
from shelfproof.operators.lineage import checkpoint_to_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and texts without letters.

    A text must score nearly as well as the held-out labelled texts of its language. Rows with a
    null ``lang`` are classified by their text. If no row is labelled, all texts containing a letter
    are kept.
    """
    return filter_by_language(docs, *fit_calibrated(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and texts atypical of prose in their ``lang``.

    If ``lang`` is null or rare, only the length and repetition checks apply.
    """
    return filter_by_quality(docs, build_language_references(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents into sequences, returning each chunk's ids and position.

    A null text yields a single end-of-document token. Duplicate rows are packed separately.
    """
    return pack_sequences(
        chunk_documents(docs, SEQUENCE_TOKENS, end_id=0), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
