"""Load and run user-defined Spark SQL reports from a directory.

A report is a query, optionally preceded by setup statements: ``CREATE TEMP VIEW`` or ``TABLE name
AS ...``, and ``DROP``. Temporary views and tables are scoped to the report. A report can read every
source table and column, ``ignore_list``, the denormalized ``holdings``, ``unit_systems``
(``circ_lib``, ``system_id``) and ``unit_ancestors`` (``unit_id``, ``depth``, ``ancestor_id``).

The query must return ``copy_id`` (or just ``bib_id`` for a bib-level report) and either
``circ_lib`` or its own ``system_id``. It may add any display columns. The report name and cap are
bound as parameters, either named (``:report_name``, ``:cap``) or positional (two ``?``, in that
order). System assignment, suppression and the cap are applied to the result automatically.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions.text import quoted
from shelfproof.operators.hierarchy import unit_ancestors
from shelfproof.operators.holdings import denormalize_holdings
from shelfproof.operators.lineage import checkpoint
from shelfproof.operators.ordering import top_n_per_group, row_number, scan_groups
from shelfproof.operators.suppression import drop_suppressed
from shelfproof.plans.audit import WORKLIST_KEY

EXAMPLE_REPORTS_DIR = Path(__file__).with_name("example_reports")
# Value bound to ``:cap`` in an uncapped run: the largest LIMIT that Spark accepts.
NO_CAP = 2**31 - 1

_GENERATED_COLUMNS = ("report_name", "system_name", "system_shortname", "row_no")
# Matches comments (except hints), or captures a quoted token or a single non-whitespace character.
_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*(?!\+).*?\*/
    |(\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|\S)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_PATTERN = r"(?P<name>\w+|`[^`]+`)"
_CREATE_PATTERN = re.compile(
    rf"""CREATE\s+(?P<replace>OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+(?:VIEW|(?P<table>TABLE))\s+{_NAME_PATTERN}
    \s*(?P<columns>\([^()]*\))?\s*\bAS\b(?P<query>.*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_DROP_PATTERN = re.compile(
    rf"DROP\s+(?:VIEW|TABLE)\s+(?P<lenient>IF\s+EXISTS\s+)?{_NAME_PATTERN}",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class SqlReport:
    """A user-defined Spark SQL report."""

    name: str
    sql: str

    def run(
        self, catalog: Catalog, ignore_list: DataFrame, cap: int | None
    ) -> DataFrame:
        """Run the report and return its open findings.

        If ``cap`` is set, keep at most that many per system, lowest IDs first, numbered in
        ``row_no``. The ignore list is keyed by copy, so it does not apply to bib-level reports.
        """
        df = self._query(catalog, ignore_list, NO_CAP if cap is None else cap)
        report_cols = [quoted(column) for column in df.columns if column != "system_id"]
        if "system_id" not in df.columns:
            df = catalog.with_system(df)
        df = df.filter("system_id IS NOT NULL").withColumn(
            "report_name", F.lit(self.name)
        )
        has_copy_id = "copy_id" in df.columns
        df = (drop_suppressed(df, ignore_list) if has_copy_id else df).select(
            *WORKLIST_KEY, *report_cols
        )
        return df if cap is None else numbered(df, cap)

    def _query(self, catalog: Catalog, ignore_list: DataFrame, cap: int) -> DataFrame:
        """Run each statement as a subquery, so the script is read-only and leaves no temp views."""
        identifiers = set(re.findall(r"\w+", self.sql.lower()))
        tables = catalog.source_tables(identifiers) | {"ignore_list": ignore_list}
        table_builders = {
            "holdings": lambda: denormalize_holdings(catalog),
            "unit_ancestors": lambda: unit_ancestors(
                catalog.table("org_unit"), catalog.root_id
            ),
            "unit_systems": lambda: catalog.with_system(
                catalog.libraries.select("circ_lib")
            ),
        }
        tables |= {
            name: build()
            for name, build in table_builders.items()
            if name in identifiers
        }
        *setup_statements, final_query = _split_statements(self.sql) or [""]
        params = {"report_name": self.name, "cap": cap}
        temp_tables = {}
        for statement in setup_statements:
            match = _CREATE_PATTERN.fullmatch(statement) or _DROP_PATTERN.fullmatch(
                statement
            )
            name = match and match["name"].strip("`").lower()
            if (
                match
                and match.re is _CREATE_PATTERN
                and (match["replace"] or name not in temp_tables)
            ):
                query = f"SELECT * FROM (\n{match['query']}\n) AS prepared {match['columns'] or ''}"
                df = _run_query(catalog.spark, query, tables | temp_tables, params)
                temp_tables[name] = checkpoint(df) if match["table"] else df
            elif (
                match
                and match.re is _DROP_PATTERN
                and (match["lenient"] or name in temp_tables)
            ):
                temp_tables.pop(name, None)
            else:
                raise ValueError(f"report {self.name} cannot run {statement[:60]!r}")
        df = _run_query(catalog.spark, final_query, tables | temp_tables, params)
        columns = [column.lower() for column in df.columns]
        required_col_groups = {"copy_id", "bib_id"}, {"circ_lib", "system_id"}
        if any(group.isdisjoint(columns) for group in required_col_groups):
            expected = "copy_id or bib_id, and circ_lib or system_id"
            raise ValueError(f"report {self.name} must return {expected}")
        if len(set(columns)) < len(columns):
            raise ValueError(f"report {self.name} returns two columns of the same name")
        return df.toDF(*columns).drop(*_GENERATED_COLUMNS)


def numbered(findings: DataFrame, cap: int | None) -> DataFrame:
    """Add ``row_no`` to one report's findings by ascending ID per system, up to ``cap`` if set."""
    # Give user-defined columns safe aliases, and break ties on ID by sorting on every column.
    aliases = [
        c if c in WORKLIST_KEY else f"c{i}" for i, c in enumerate(findings.columns)
    ]
    id_index = findings.columns.index(
        "copy_id" if "copy_id" in findings.columns else "bib_id"
    )
    void_cols = [
        c for c, (_, data_type) in zip(aliases, findings.dtypes) if data_type == "void"
    ]
    df = findings.toDF(*aliases)
    sort_keys = [aliases[id_index], *aliases]
    if cap is None:
        typed_df = df.withColumns(
            {name: F.lit(None).cast("string") for name in void_cols}
        )
        df = scan_groups(typed_df, WORKLIST_KEY, sort_keys, row_no=row_number())
    else:
        df = top_n_per_group(df, WORKLIST_KEY, sort_keys, cap, "row_no")
    return df.toDF(*findings.columns, "row_no")


def _split_statements(script: str) -> list[str]:
    """Split a SQL script into statements.

    Comments are stripped and the first two ``?`` placeholders become named parameters.
    """
    param_names = iter([":report_name", ":cap"])
    statements = [""]
    offset = 0
    for token in _TOKEN_PATTERN.finditer(script):
        statements[-1] += script[offset : token.start()]
        if token[1] == ";":
            statements.append("")
        else:
            statements[-1] += (
                f" {next(param_names, '?')} " if token[1] == "?" else token[1] or " "
            )
        offset = token.end()
    return [statement.strip() for statement in statements if statement.strip()]


def _run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame], params: dict
) -> DataFrame:
    ctes = (
        f"{quoted(name)} AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(tables)
    )
    table_args = {f"t{i}": df for i, df in enumerate(tables.values())}
    body = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {', '.join(ctes)} SELECT * FROM (\n{body}\n)", params, **table_args
    )


def load_reports(reports_dir: str | Path) -> list[SqlReport]:
    """Load ``*.sql`` reports from a local directory, named by file name up to the first dot."""
    if not Path(reports_dir).is_dir():
        raise FileNotFoundError(f"no folder of reports at {reports_dir}")
    files = sorted(Path(reports_dir).glob("[!.]*.sql"))
    reports = [
        SqlReport(file.name.split(".")[0], file.read_text("utf-8")) for file in files
    ]
    if len({report.name for report in reports}) < len(reports):
        raise ValueError(f"two files in {reports_dir} give the same report name")
    return reports


def combine_reports(results: Sequence[DataFrame]) -> DataFrame:
    """Union report results by column name, allowing missing columns.

    Columns with conflicting types are cast to string, except for a mix of int and bigint.
    """
    column_types: dict[str, set[str]] = {}
    for name, data_type in (column for df in results for column in df.dtypes):
        column_types.setdefault(name, set()).add(data_type)
    conflicts = {
        name
        for name, types in column_types.items()
        if len(types) > 1 and types != {"int", "bigint"}
    }
    aligned_dfs = (
        df.withColumns(
            {c: df[quoted(c)].cast("string") for c in conflicts if c in df.columns}
        )
        for df in results
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )
