"""Queries for reading and snapshotting the catalog in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.session import new_scratch_folder
from shelfproof.sources.tables import validate_schema, read_table


def catalog_scan(
    spark: SparkSession, data_dir: str, table: str = "item_copy"
) -> DataFrame:
    """Read a catalog table after validating it against its declared schema."""
    validate_schema(spark, data_dir, table)
    return read_table(spark, data_dir, table)
