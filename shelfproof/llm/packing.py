"""Pack documents into training sequences, splitting only those longer than one sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.batches import Batches, offsets, split_text_batches, to_binaries
from shelfproof.llm.corpus import doc_id, configure_session
from shelfproof.llm.linear_grouping import Run, plan_sequences
from shelfproof.llm.tokens import broadcast_encoder
from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet
from shelfproof.operators.ordering import row_number, scan_groups

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "each",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` offset in the document,
    its ``length`` and its token ``ids`` as little-endian uint32. A null or empty text yields one
    chunk containing only ``end_id``. Texts are tokenized whole, so time and memory grow linearly
    with text length.
    """
    configure_session(docs.sparkSession)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            ids, doc_lengths = get_encoder().encode(batch["text"], end_id)
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_index = np.arange(len(doc_index)) - offsets(n_chunks)[doc_index]
            lengths = np.minimum(
                doc_lengths[doc_index] - chunk_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": lengths,
                    "ids": to_binaries(ids, lengths),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return docs.select(doc_id(), "text").mapInArrow(tokenize_and_chunk, schema)


def pack_sequences(
    chunks: DataFrame, capacity: int, epsilon: float = 0.04
) -> DataFrame:
    """Bin-pack chunks, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    To minimise the number of sequences, large lengths are rounded up within groups of equal
    cardinality and the best mix of configurations is found for the rounded sizes. The actual chunks
    then fill those slots, and small chunks are added by best fit. Planning needs only the histogram
    of ``length``, which has at most ``capacity`` rows. Each chunk is matched to a slot by its rank
    among chunks of the same length, however many there are.

    Offsets are contiguous from 0. Duplicate rows get separate slots. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Raises ``ValueError`` if a length
    is not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    rows = chunks.drop("sequence_id", "offset").select(
        valid_length, F.struct("*").alias("row")
    )
    rows = checkpoint_to_parquet(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_rows = np.array(
        list(_slots(plan_sequences(histogram, capacity, epsilon))), np.int64
    )
    columns = slot_rows.reshape(-1, len(_SLOT_COLUMNS)).T.copy()
    slots = spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
    ranked = scan_groups(
        rows.drop("row"), ["length"], ["serial"], sliced=True, rank=row_number()
    )
    assignments = (
        ranked.join(broadcast_if_small(slots, len(slot_rows)), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .selectExpr(
            "serial",
            "first_sequence + nth DIV each AS sequence_id",
            "first_offset + nth % each * length AS offset",
        )
    )
    return rows.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Returns the token ``ids``, plus the chunks' ``doc_ids`` and ``offsets`` for building attention
    masks. Row size is bounded by the sequence capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _slots(plan: list[Run]) -> Iterator[tuple]:
    """Yield a ``_SLOT_COLUMNS`` row per run and chunk length, mapping a rank range to its slots."""
    next_rank, sequence_id = {}, 0
    for run in plan:
        offset = 0
        for length, n_per_sequence in run.contents:
            rank = next_rank.get(length, 1)
            yield length, rank, n_per_sequence * run.count, n_per_sequence, sequence_id, offset
            next_rank[length] = rank + n_per_sequence * run.count
            offset += n_per_sequence * length
        sequence_id += run.count
