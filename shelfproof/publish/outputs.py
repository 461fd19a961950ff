"""Read and write findings as Parquet, CSV or JSON Lines, partitioned by system and report."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfproof.functions.text import quoted
from shelfproof.session import get_shuffle_partitions
from shelfproof.sources.folders import OutputFolder

PARTITION_COLUMNS = ["system_id", "report_name"]

# CSV follows RFC 4180 and preserves whitespace. Null is an empty field and an empty string is "".
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)


def write_findings(
    findings_df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    capped: bool | None = None,
) -> None:
    """Overwrite ``folder`` with the findings, partitioned by system and report.

    A system and report without findings has no partition directory. Each partition is sorted by
    ``row_no`` if present, otherwise by ID. ``capped`` findings (by default, those with a ``row_no``)
    produce one file per partition. Uncapped findings are range-partitioned, so a large system is
    written by many tasks and file name order matches row order. Range partitioning evaluates
    ``findings_df`` twice; checkpoint it if it is expensive to compute.
    """
    spark = findings_df.sparkSession
    sort_keys = PARTITION_COLUMNS + [
        name for name in ("row_no", "copy_id", "bib_id") if name in findings_df.columns
    ]
    if "row_no" in sort_keys if capped is None else capped:
        partitioned_df = findings_df.repartition(
            spark.sparkContext.defaultParallelism, *PARTITION_COLUMNS
        )
    else:
        partitioned_df = findings_df.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        )
    writer = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .write.format(file_format)
        .partitionBy(*PARTITION_COLUMNS)
    )
    OutputFolder(spark, folder).replace(writer.options(**_FORMAT_OPTIONS[file_format]))


def read_findings(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the output of ``write_findings``, preserving every value exactly."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv":
        # Spark reads "" as null by default. Use a null marker that never occurs in the data so
        # that only unquoted empty fields become null.
        reader = reader.options(multiLine="true", nullValue=uuid.uuid4().hex)
    return reader.load(str(folder)).select(*map(quoted, schema.names))
