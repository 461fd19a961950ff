"""Test helpers for building small catalogs and comparing results."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfproof.sources.folders import BatchFolder
from shelfproof.sources.keyed_table import KeyedTable
from shelfproof.sources.tables import SCHEMAS, table_path
from shelfproof.statements import statement

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

NORTH = 10
SOUTH = 20
NORTH_BRANCH = 11
NORTH_OUTPOST = 12
ONLINE_RESOURCE_FIELD = (
    '<datafield tag="856" ind1="4" ind2="0"><subfield code="u">x</subfield></datafield>'
)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as dicts or tuples."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def create_dataframe(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def marc_record(record_type: str = "am", item_form: str = " ", fields: str = "") -> str:
    """Build a MARCXML record with ``record_type`` at leader/06-07 and ``item_form`` at 008/23."""
    return (
        f"<record><leader>00000n{record_type} a2200000 a 4500</leader>"
        f'<controlfield tag="008">{"0" * 23}{item_form}{"0" * 16}</controlfield>{fields}</record>'
    )


def datafield(tag: str, text: str) -> str:
    subfield = f'<subfield code="a">{text}</subfield>'
    return f'<datafield tag="{tag}" ind1=" " ind2=" ">{subfield}</datafield>'


PRINT, AUDIO = marc_record(), marc_record("im")
EBOOK = marc_record("am", "o", ONLINE_RESOURCE_FIELD)
EAUDIO = marc_record("im", "o", ONLINE_RESOURCE_FIELD)


class Tables:
    """Synthetic test rows for every table, held as lists of dicts."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table: str, **values) -> dict:
        self.rows[table].append(values)
        return values

    def write(self, data_dir) -> str:
        Path(data_dir).mkdir(exist_ok=True)
        for table, rows in self.rows.items():
            pq.write_table(
                arrow_table(SCHEMAS[table], rows), table_path(data_dir, table)
            )
        return str(data_dir)


class ConsortiumBuilder(Tables):
    """Builder for a catalog of two library systems. Copies get valid defaults unless overridden."""

    def __init__(self):
        super().__init__()
        self._ids = count(100)
        for unit_id, parent_id, name in [
            (1, None, "Root"),
            (NORTH, 1, "North"),
            (SOUTH, 1, "South"),
            (NORTH_BRANCH, NORTH, "Branch"),
            (NORTH_OUTPOST, NORTH_BRANCH, "Outpost"),
        ]:
            self.add(
                "org_unit",
                id=unit_id,
                parent_ou=parent_id,
                name=name,
                shortname=name.upper(),
            )
        self.add("usr", id=1, email="admin@library.example")
        self.add("usr", id=2, email="staff@library.example")

    def bib(self, formats=("book",), marc=PRINT, **values) -> int:
        defaults = {"id": next(self._ids), "deleted": False, "creator": 2, "editor": 2}
        bib_id = self.add("record_entry", marc=marc, **defaults | values)["id"]
        for value in formats:
            self.add("record_attr_flat", id=bib_id, attr="icon_format", value=value)
        return bib_id

    def call_number(self, label="FIC", bib=None, deleted=False) -> int:
        bib_id = self.bib() if bib is None else bib
        call_number_id = next(self._ids)
        self.add(
            "call_number",
            id=call_number_id,
            record=bib_id,
            label=label,
            deleted=deleted,
        )
        return call_number_id

    def copy(
        self, label="FIC", shelf="Stacks", modifier="Book", bib=None, **values
    ) -> int:
        defaults = {
            "call_number": values.get("call_number") or self.call_number(label, bib),
            "location": self.add("copy_location", id=next(self._ids), name=shelf)["id"],
            "id": next(self._ids),
            "circ_lib": NORTH_BRANCH,
            "circ_modifier": modifier,
            "barcode": "30000000000001",
            "creator": 2,
            "editor": 2,
            "edit_date": datetime(2025, 1, 1),
            "deleted": False,
        }
        return self.add("item_copy", **defaults | values)["id"]

    def edit(self, copy_id: int, edited_at: datetime, **changes) -> dict:
        """Add an edit row containing the exported copy's values with ``changes`` applied."""
        exported = next(
            (row for row in self.rows["item_copy"] if row["id"] == copy_id), {}
        )
        metadata = {
            "edit_id": next(self._ids),
            "edit_date": edited_at,
            "logged_at": edited_at,
        }
        return self.add("copy_edits", copy_id=copy_id, **exported | metadata | changes)


def database(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view of each table in ``data_dir``, or of its override."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if table in overrides:
            connection.register(table, overrides[table])
        else:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def expected(
    data_dir: str, name: str, **overrides: pa.Table
) -> duckdb.DuckDBPyRelation:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    return database(data_dir, **overrides).sql(statement(name))


def fetch_records(relation: duckdb.DuckDBPyRelation) -> list[dict]:
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(result, expected_rows) -> None:
    actual_counts = to_multiset(result.collect())
    expected_counts = to_multiset(expected_rows)
    assert not (
        actual_counts - expected_counts or expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_duckdb(result, relation: duckdb.DuckDBPyRelation) -> None:
    """Assert that a Spark DataFrame and a DuckDB relation have the same columns, types and rows."""
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result.dtypes == list(zip(relation.columns, types)), result.dtypes
    assert_rows_equal(result, relation.fetchall())


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rows_opened():
    """Record the row count of each file read through ``BatchFolder.read`` within the block."""
    original_read, row_counts = BatchFolder.read, {}

    def spy_read(folder, *args):
        df = original_read(folder, *args)
        row_counts.update(
            {file: pq.read_metadata(file).num_rows for file in df.inputFiles()}
        )
        return df

    with patch.object(BatchFolder, "read", spy_read):
        yield row_counts


@contextmanager
def keyed_reads():
    """Record the result of every ``KeyedTable.matching`` key lookup within the block."""
    original_matching = KeyedTable.matching
    results = []

    def spy_matching(table, lookup_keys):
        results.append(df := original_matching(table, lookup_keys))
        return df

    with patch.object(KeyedTable, "matching", spy_matching):
        yield results


def rows_decoded(result) -> int:
    """Execute ``result`` and return the total output rows of its Parquet scans of stored tables."""
    with settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = result.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    table_scans = (
        scan
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        if "/part=" in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def reference_connected_components(edges) -> dict[int, int]:
    """Map each non-isolated node to the smallest node ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


@contextmanager
def stop_at_commit(number: int, after: bool = False):
    """Inject a failure just before, or just ``after``, the block's ``number``-th batch commit."""
    original_rename = BatchFolder._rename
    commit_counter = count(1)

    def rename_with_failure(folder, source, target):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_rename(folder, source, target)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(BatchFolder, "_rename", rename_with_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
