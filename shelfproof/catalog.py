"""The seven catalog tables, and views of them with consistent join key names."""

from collections.abc import Callable, Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfproof.operators import hierarchy
from shelfproof.operators.joins import lookup
from shelfproof.session import configure_skew_handling
from shelfproof.sources.folders import list_tables
from shelfproof.sources.tables import CATALOG_SCHEMAS, read_table, table_path


class Catalog:
    """A library consortium's catalog.

    ``load_table`` returns a table by name and is called once for each table that a job needs.
    ``root_id`` is the consortium's root org unit; its children are the library systems.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], root_id: int = hierarchy.ROOT_UNIT
    ):
        self.table = cache(load_table)
        self.root_id = int(root_id)
        self.folder: str | None = None
        self._unit_systems = cache(
            lambda: hierarchy.unit_systems(self.table("org_unit"), root_id)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, root_id: int = hierarchy.ROOT_UNIT
    ) -> "Catalog":
        """Create a catalog from the ``NAME.parquet`` tables in ``folder``.

        Also applies any ``session.SKEW_SETTINGS`` that are not already set on the session.
        """
        configure_skew_handling(spark)
        catalog = cls(lambda name: read_table(spark, folder, name), root_id)
        catalog.folder = str(folder)
        return catalog

    def replacing(self, **tables: DataFrame) -> "Catalog":
        """Return a new catalog with the given table overrides, which must exclude ``org_unit``."""
        catalog = Catalog(
            lambda name: tables.get(name) or self.table(name), self.root_id
        )
        catalog._unit_systems, catalog.folder = self._unit_systems, self.folder
        return catalog

    def source_tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return source tables matching the lowercase ``names``, including undeclared columns."""
        if self.folder is None:
            return {name: self.table(name) for name in CATALOG_SCHEMAS if name in names}
        return {
            name.lower(): self.spark.read.parquet(table_path(self.folder, name))
            for name in list_tables(self.spark, self.folder)
            if name.lower() in names
        }

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.table("org_unit").sparkSession

    @cached_property
    def copies(self) -> DataFrame:
        """Physical items keyed by ``copy_id``, with the same column layout as the change feed."""
        return self.table("item_copy").withColumnRenamed("id", "copy_id")

    @cached_property
    def live_copies(self) -> DataFrame:
        """Non-deleted copies, excluding those with a null ``deleted`` flag."""
        return self.copies.filter("NOT deleted")

    @cached_property
    def call_numbers(self) -> DataFrame:
        """Shelf labels keyed by ``call_number``."""
        return self.table("call_number").selectExpr(
            "id AS call_number",
            "record AS bib_id",
            "label AS call_number_label",
            "deleted AS call_number_deleted",
        )

    @cached_property
    def bibs(self) -> DataFrame:
        """Bibliographic records keyed by ``bib_id``."""
        return self.table("record_entry").selectExpr(
            "id AS bib_id",
            "marc",
            "deleted AS bib_deleted",
            "creator AS bib_creator",
            "editor AS bib_editor",
            "merged_to",
        )

    @cached_property
    def live_bibs(self) -> DataFrame:
        """Non-deleted bibs, excluding null ``bib_deleted`` flags and placeholders (id <= 0)."""
        return self.bibs.filter("NOT bib_deleted AND bib_id > 0")

    @cached_property
    def format_rows(self) -> DataFrame:
        """One row per indexed ``format`` of a bib, including duplicates and nulls."""
        format_attrs = self.table("record_attr_flat").filter("attr = 'icon_format'")
        return format_attrs.selectExpr("id AS bib_id", "value AS format")

    @cached_property
    def locations(self) -> DataFrame:
        """Shelving locations keyed by ``location``."""
        return self.table("copy_location").selectExpr(
            "id AS location", "name AS location_name"
        )

    @cached_property
    def libraries(self) -> DataFrame:
        """Org unit names keyed by ``circ_lib``."""
        return self.table("org_unit").selectExpr(
            "id AS circ_lib", "name AS library_name"
        )

    @cached_property
    def systems(self) -> DataFrame:
        """Direct children of the root org unit, keyed by ``system_id``."""
        children = self.table("org_unit").filter(f"parent_ou = {self.root_id}")
        return children.selectExpr(
            "id AS system_id", "name AS system_name", "shortname AS system_shortname"
        )

    def with_system(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``system_id`` of each row's ``circ_lib``, dropping unmatched rows by default."""
        return lookup(df, self._unit_systems(), "circ_lib", how)

    def with_user(self, df: DataFrame, role: str) -> DataFrame:
        """Add ``<role>_email`` and ``<role>_known`` (true or null) for the user id in ``role``."""
        users = self.table("usr").selectExpr(
            f"id AS {role}", f"email AS {role}_email", f"true AS {role}_known"
        )
        return lookup(df, users, role, "left")
