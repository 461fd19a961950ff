"""Store a tokenized corpus as directly addressable code (DAC) files, sorted by ``doc_id``.

Each task attempt writes to unique file names. The Parquet table ``manifest`` is written last and
lists only the files from successful attempts, so a lost executor or a speculative task can at worst
leave orphan files, which readers never open.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfproof.llm.batches import (
    Batches,
    offsets,
    chunk_by_size,
    split_text_batches,
    to_binaries,
)
from shelfproof.llm.corpus import doc_id, configure_session
from shelfproof.llm.dac import DOCUMENT, DacFile, encode
from shelfproof.llm.tokens import broadcast_encoder
from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet
from shelfproof.session import get_shuffle_partitions
from shelfproof.sources.folders import Folder

_FILES_SCHEMA = (
    "task BIGINT, file STRING, n_docs BIGINT, n_tokens BIGINT, start_in_task BIGINT"
)
_MANIFEST_SCHEMA = "file STRING, n_docs BIGINT, n_tokens BIGINT, start BIGINT"
_DECODE_BATCH_TOKENS = 1 << 18
_TOKENS_PER_BUCKET = 1 << 20


class TokenStore:
    """A token store in ``folder``, which must be accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._files_uri = f"{self._folder.uri()}/ids".replace("s3a://", "s3://", 1)

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer: str | None = None,
        file_tokens: int = 1 << 22,
    ) -> "TokenStore":
        """Tokenize each ``text``, append ``end_id``, and write the ids by ascending ``doc_id``.

        Files roll over once they reach ``file_tokens`` tokens; documents never span files. A null
        or empty text is stored as just the end id. Null document ids sort first, ties are broken by
        text hash, and rows are not deduplicated. The folder must be empty. Long texts are encoded
        in full, using time and memory linear in their length.
        """
        if self._folder.names():
            raise FileExistsError(f"{self._folder.path} is not empty")
        configure_session(self.spark)
        get_encoder = broadcast_encoder(self.spark, tokenizer)
        uri = self._files_uri

        def tokenize(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in split_text_batches(batches, file_tokens):
                ids, lengths = get_encoder().encode(batch["text"], end_id)
                doc_ids = batch["doc_id"]
                columns = [
                    np.asarray(doc_ids.fill_null(0)),
                    np.asarray(doc_ids.is_valid()),
                    lengths,
                ]
                yield np.rec.fromarrays(columns, dtype=DOCUMENT), ids

        def write_files(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            start = 0
            for documents, ids in _coalesce_parts(tokenize(batches), file_tokens):
                file_name = f"{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}.dac"
                _write_file(uri, file_name, encode(documents, ids))
                stats = {
                    "n_docs": len(documents),
                    "n_tokens": len(ids),
                    "start_in_task": start,
                }
                yield pa.RecordBatch.from_pylist(
                    [{"task": partition_id, "file": file_name} | stats]
                )
                start += len(ids)

        n_partitions = get_shuffle_partitions(self.spark)
        sort_keys = ["doc_id", F.xxhash64("text")]
        partitioned = docs.select(doc_id(), "text").repartitionByRange(
            n_partitions, *sort_keys
        )
        files = checkpoint_to_parquet(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_files, _FILES_SCHEMA
            )
        )
        task_totals = files.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        preceding_tokens = F.sum("total").over(Window.orderBy("task")) - F.col("total")
        task_offsets = broadcast_if_small(
            task_totals.select("task", preceding_tokens.alias("before")), n_partitions
        )
        manifest = files.join(task_offsets, "task").selectExpr(
            "file", "n_docs", "n_tokens", "before + start_in_task AS start"
        )
        manifest.write.parquet(f"{self._folder.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """List each ``file`` with its ``n_docs``, ``n_tokens`` and global ``start`` offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._folder.path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read back ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        uri = self._files_uri

        def read_files(batches: Batches) -> Batches:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with _open_file(uri, entry["file"]) as source:
                    yield from _read_documents(DacFile(source), entry["start"])

        partitioned = self.manifest().repartitionByRange(
            get_shuffle_partitions(self.spark), "start"
        )
        return partitioned.mapInArrow(
            read_files, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each global ``position`` in the corpus by random access.

        Null and out-of-range positions are dropped.
        """
        uri = self._files_uri

        def fetch_tokens(batches: Batches) -> Batches:
            for batch in batches:
                for file_name in pc.unique(batch["file"]):
                    file_requests = batch.filter(pc.equal(batch["file"], file_name))
                    with _open_file(uri, file_name.as_py()) as source:
                        file = DacFile(source)
                        ids = [
                            int(file.ids(offset, offset + 1)[0])
                            for offset in file_requests["place"].to_pylist()
                        ]
                    yield pa.record_batch(
                        {"position": file_requests["position"], "token_id": ids}
                    )

        buckets_sql = f"sequence(start DIV {_TOKENS_PER_BUCKET}, (start + n_tokens) DIV {_TOKENS_PER_BUCKET})"
        files = self.manifest().selectExpr("*", f"explode({buckets_sql}) AS bucket")
        requests = positions.selectExpr("CAST(position AS BIGINT) AS position")
        locations = (
            requests.join(files, F.expr(f"position DIV {_TOKENS_PER_BUCKET} = bucket"))
            .filter("position >= start AND position < start + n_tokens")
            .selectExpr("position", "file", "position - start AS place")
        )
        sorted_locations = locations.sortWithinPartitions("position")
        return sorted_locations.mapInArrow(
            fetch_tokens, "position BIGINT, token_id BIGINT"
        )


def _coalesce_parts(parts: Iterable[tuple], file_tokens: int) -> Iterator[tuple]:
    """Concatenate consecutive ``(documents, ids)`` parts until they reach ``file_tokens`` ids."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(ids) for _, ids in buffer) >= file_tokens:
            merged, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield merged
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_file(uri: str, file_name: str, sections: Iterable[bytes]) -> None:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{file_name}") as sink:
        for section in sections:
            sink.write(section)


def _open_file(uri: str, file_name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{folder}/{file_name}")


def _read_documents(file: DacFile, file_start: int) -> Batches:
    documents = file.documents()
    lengths = documents["n_tokens"].copy()
    starts = offsets(lengths)
    doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    for chunk in chunk_by_size(lengths, _DECODE_BATCH_TOKENS):
        ids = to_binaries(
            file.ids(int(starts[chunk.start]), int(starts[chunk.stop])), lengths[chunk]
        )
        columns = [doc_ids[chunk], file_start + starts[chunk], lengths[chunk], ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
