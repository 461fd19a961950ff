"""Folder utilities for any file system that Spark can write to."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfproof.operators.lineage import checkpoint
from shelfproof.sources.tables import empty_table

# Overwrite published output in full, and skip checksum files on locally mounted disks.
_PUBLISH_OPTIONS = {
    "partitionOverwriteMode": "static",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_RENAME_THREADS = 8
_STRICT_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class Folder:
    """A directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a folder must have a name")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(hadoop_conf)

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority resolved by Spark."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark hides. A missing folder is empty."""
        return sorted(self._visible())

    def read_text(self, relative_path: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        with closing(self._files.create(self._at(relative_path), False)) as stream:
            stream.write(text.encode())

    def _visible(self) -> Iterator[str]:
        if self._files.exists(self._at("")):
            names = (
                status.getPath().getName()
                for status in self._files.listStatus(self._at(""))
            )
            yield from (name for name in names if not name.startswith(("_", ".")))


class BatchFolder(Folder):
    """An append-only folder of atomically committed Parquet batches.

    Each batch is written to a hidden staging path and then renamed, so partial output from an
    interrupted job is never read. Requires atomic directory renames and a single writer at a time.
    """

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and commit it as ``name`` if the block succeeds."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self._rename(staging_name, name)

    def append(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as batch ``name`` unless it exists. Return whether it was written."""
        if self._files.exists(self._at(name)):
            return False
        with self.staged(name) as path:
            df.write.parquet(path)
        return True

    def read(self, schema: str, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or all current ones by default. Unreadable files fail the job."""
        if names is None:
            paths = [self.path] if any(self._visible()) else []
        else:
            paths = [f"{self.path}/{name}" for name in names]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .options(**_STRICT_READ_OPTIONS)
            .parquet(*paths)
        )

    def _rename(self, source: str, target: str) -> None:
        if self._files.exists(self._at(target)):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not publish {target} in {self.path}")


class OutputFolder(Folder):
    """An output dataset that is replaced on each run using Spark's overwrite mode.

    Only previous output is ever overwritten. An ownership marker next to the folder records that
    this library manages it, and writing to a non-empty folder without a marker raises an error.
    """

    def replace(self, writer: DataFrameWriter) -> None:
        """Overwrite the entire folder with the output of ``writer``."""
        folder = self._at("")
        marker = self._hadoop_path(
            folder.getParent(), f".shelfproof/{folder.getName()}"
        )
        if not self._files.exists(marker):
            if self._files.exists(folder) and len(self._files.listStatus(folder)):
                raise FileExistsError(
                    f"{self.path} holds files that are not earlier output"
                )
            self._files.mkdirs(marker)
        writer.options(**_PUBLISH_OPTIONS).mode("overwrite").save(self.path)

    def replace_table(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Overwrite the folder with ``df`` as a Parquet table and read it back."""
        self.replace(df.write.format("parquet").partitionBy(*partition_cols))
        return self.spark.read.schema(df.schema).parquet(self.path)

    def replace_documents(self, documents: DataFrame) -> None:
        """Overwrite the folder with one file per row, writing ``text`` to relative path ``file``.

        Spark's writers cannot set file names, so executors write each document to its own
        partition. The part file is then renamed to its target path and the empty partition
        directory is deleted. Only file names are collected to the driver.
        """
        documents = checkpoint(
            documents.selectExpr("sha1(file) AS document", "file", "text")
        )
        partition_by_file = dict(documents.select("file", "document").collect())
        for file in partition_by_file:
            if not {"", ".", ".."}.isdisjoint(file.split("/")):
                raise ValueError(f"not a path inside the folder: {file}")
        n_tasks = max(
            1, min(len(partition_by_file), self.spark.sparkContext.defaultParallelism)
        )
        writer = (
            documents.drop("file").repartition(n_tasks, "document").write.format("text")
        )
        self.replace(
            writer.partitionBy("document").option(_SUCCESS_MARKER_SETTING, "false")
        )

        def move_part_file(file: str) -> None:
            partition_dir = self._at(f"document={partition_by_file[file]}")
            (part_file,) = self._files.listStatus(partition_dir)
            if not self._files.rename(part_file.getPath(), self._at(file)):
                raise OSError(f"could not place {file} in {self.path}")
            self._files.delete(partition_dir, False)

        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(
                pool.map(
                    self._files.mkdirs,
                    map(self._at, set(map(posixpath.dirname, partition_by_file))),
                )
            )
            list(pool.map(move_part_file, partition_by_file))


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the ``NAME.parquet`` tables in a folder."""
    entries = Folder(spark, folder).names()
    return [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]


def new_batch_name(kind: str) -> str:
    """Return a timestamp-prefixed batch name that sorts in creation order."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{kind}"
