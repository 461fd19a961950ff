import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfproof import Audit
from shelfproof.cli import main
from shelfproof.operators.ordering import HOT_GROUP_ROWS_SETTING
from shelfproof.plans.custom import SqlReport, load_reports
from shelfproof.plans.queries import sql_report
from shelfproof.publish.run import run_audit
from shelfproof.sources.tables import table_path
from tests.support import (
    NORTH,
    NORTH_BRANCH,
    SOUTH,
    ConsortiumBuilder,
    assert_rows_equal,
    settings,
)


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    builder = ConsortiumBuilder()
    for copy_id in (1, 2, 3):
        builder.copy(id=copy_id)
    builder.add("ignore_list", report_name="it's", system_id=NORTH, copy_id=1)
    return Audit.from_folder(spark, builder.write(tmp_path_factory.mktemp("catalog")))


def test_name_and_cap_are_bound_as_parameters(spark, audit):
    sql = """-- Braces {like these} and a :colon in a comment are left alone.
        WITH live AS (SELECT * FROM Holdings WHERE is_live AND format RLIKE 'o{2}')
        SELECT Copy_ID, circ_lib, :report_name AS `Asked As`, :cap AS cap FROM live;"""
    result_df = SqlReport("it's", sql).run(audit.catalog, audit.ignore, cap=1)
    assert result_df.columns[2:] == ["copy_id", "circ_lib", "asked as", "cap", "row_no"]
    assert_rows_equal(result_df, [("it's", NORTH, 2, NORTH_BRANCH, "it's", 1, 1)])
    assert not spark.catalog.tableExists("holdings")


def test_report_supports_explicit_system_id_and_positional_parameters(audit):
    sql = "SELECT 20L AS system_id, id AS copy_id, ? AS asked FROM item_copy ORDER BY -id LIMIT ?"
    result_df = SqlReport("last", sql).run(audit.catalog, audit.ignore, cap=1)
    assert_rows_equal(result_df, [("last", SOUTH, 3, "last", 1)])


@pytest.mark.parametrize("cap, copies", [(None, [1, 2, 3]), (2, [1, 2])])
def test_report_supports_cap_in_limit_clause_and_trailing_comments(
    spark, audit, cap, copies
):
    sql = """SELECT id AS copy_id, circ_lib, '; --' || r'\\' AS note FROM item_copy
        ORDER BY id LIMIT :cap; -- that's all;
        /* really; */"""
    result_df = sql_report(spark, audit.catalog.folder, SqlReport("limited", sql), cap)
    assert_rows_equal(
        result_df.select("copy_id", "note"), [(copy_id, "; --\\") for copy_id in copies]
    )


def test_temp_views_are_scoped_to_their_script(spark, audit):
    sql = """DROP TABLE IF EXISTS picked; -- from an earlier run; harmless
        CREATE TEMP TABLE Picked (copy_id, circ_lib, asked) AS
            SELECT /*+ COALESCE(1) */ id, circ_lib, ? || ';?' FROM item_copy;;
        create temporary view item_copy as SELECT * FROM picked WHERE copy_id > 1;
        CREATE OR REPLACE TEMP VIEW `picked` AS (SELECT * FROM item_copy ORDER BY copy_id LIMIT ?);
        DROP VIEW item_copy;
        SELECT *, (SELECT count(*) FROM item_copy) AS among FROM picked;"""
    result_df = SqlReport("steps", sql).run(audit.catalog, audit.ignore, cap=1)
    assert_rows_equal(result_df, [("steps", NORTH, 2, NORTH_BRANCH, "steps;?", 3, 1)])
    assert not spark.catalog.tableExists("picked")


def test_report_folder_runs_uncapped_on_full_snapshot_and_overwrites_output(
    spark, tmp_path
):
    builder = ConsortiumBuilder()
    reports_dir = tmp_path / "reports"
    output_dir = tmp_path / "out"
    copy_ids = [builder.copy() for _ in range(40)]
    source = builder.write(tmp_path / "source")
    pq.write_table(
        pa.table({"id": copy_ids[5:], "a.b": [None] * 35}), table_path(source, "loans")
    )
    reports_dir.mkdir()
    lent_sql = "SELECT id AS copy_id, circ_lib, NULL AS `a.b` FROM item_copy JOIN loans USING (id)"
    (reports_dir / "lent.sql").write_text(lent_sql)
    (reports_dir / "titles.sql").write_text("SELECT bib_id, circ_lib FROM holdings")
    folders = dict(
        catalog=source, reports=reports_dir, ignore=tmp_path / "none", output=output_dir
    )
    command = [
        "own-reports",
        *(f"--{name}={folder}" for name, folder in folders.items()),
    ]

    def read_column_in_file_order(report: str, column: str) -> list:
        files = sorted(
            output_dir.glob(
                f"findings/system_id={NORTH}/report_name={report}/*.parquet"
            )
        )
        return [
            row[column]
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]

    with settings(spark, {HOT_GROUP_ROWS_SETTING: "0"}):
        main([*command, f"--snapshots={tmp_path}/snapshots"])
    assert read_column_in_file_order("lent", "copy_id") == copy_ids[5:]
    assert read_column_in_file_order("titles", "row_no") == list(range(1, 41))
    assert len(list(tmp_path.glob("snapshots/*/loans.parquet"))) == 1

    (reports_dir / "lent.sql").write_text(f"{lent_sql} WHERE false")
    main([*command, "--cap=3"])
    assert not read_column_in_file_order(
        "lent", "copy_id"
    ) and read_column_in_file_order("titles", "row_no") == [1, 2, 3]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/row_counts"), [("lent", 0), ("titles", 3)]
    )


def test_report_reads_undeclared_tables_and_columns(spark, tmp_path):
    builder = ConsortiumBuilder()
    copy_id = builder.copy()
    folder = builder.write(tmp_path)
    priced_copies = pq.read_table(table_path(folder, "item_copy")).append_column(
        "price_band", [[3]]
    )
    pq.write_table(priced_copies, table_path(folder, "item_copy"))
    pq.write_table(
        pa.table({"price_band": [3], "euros": [25]}), table_path(folder, "Prices")
    )
    sql = "SELECT id AS copy_id, circ_lib, euros FROM item_copy JOIN prices USING (price_band)"
    result_df = sql_report(spark, folder, SqlReport("dear", sql))
    assert_rows_equal(result_df, [("dear", NORTH, copy_id, NORTH_BRANCH, 25)])


def test_bib_report_is_published_with_links_and_no_form(audit, tmp_path):
    sql = """SELECT DISTINCT ancestor_id AS system_id, bib_id
        FROM holdings JOIN unit_ancestors ON unit_id = circ_lib AND depth = 1"""
    reports = [SqlReport("titles", sql)]
    findings = run_audit(
        audit.catalog, tmp_path / "ignore", tmp_path, 2, (), reports
    ).collect()
    page = (tmp_path / "site" / "NORTH" / "titles.html").read_text()
    assert len(findings) == 2 and all(
        f'/record/{row.bib_id}"' in page for row in findings
    )
    assert "<form" not in page and "Ignore" not in page
    assert "titles.html" in (tmp_path / "site" / "NORTH" / "index.html").read_text()


@pytest.mark.parametrize(
    "sql, complaint",
    [
        ("SELECT id, circ_lib FROM item_copy", "must return copy_id"),
        ("SELECT id AS copy_id FROM item_copy", "circ_lib or system_id"),
        ("SELECT id AS copy_id, circ_lib, 1 AS a, 2 AS A FROM item_copy", "same name"),
        ("DROP TABLE item_copy", "PARSE_SYNTAX_ERROR"),
        ("DROP TABLE item_copy; SELECT 1", "cannot run"),
        ("INSERT INTO usr VALUES (9, ''); SELECT 1", "cannot run"),
        (
            "CREATE TEMP VIEW a AS SELECT 1; CREATE TEMP VIEW a AS SELECT 2; SELECT 3",
            "cannot run",
        ),
    ],
)
def test_invalid_report_is_rejected(audit, sql, complaint):
    with pytest.raises(Exception, match=complaint):
        SqlReport("broken", sql).run(audit.catalog, audit.ignore, cap=1)


def test_reports_with_conflicting_schemas_are_published_together(audit, tmp_path):
    sql_template = "SELECT id AS copy_id, circ_lib, {} FROM item_copy"
    (tmp_path / "By-number.v1.sql").write_text(
        sql_template.format("7 AS note, NULL AS blank")
    )
    (tmp_path / "by_word.sql").write_text(
        sql_template.format("'<b>' AS note, edit_date AS `a.b`")
    )
    (tmp_path / "notes.txt").write_text("not a report")
    reports = load_reports(tmp_path)
    findings_df = run_audit(
        audit.catalog,
        tmp_path / "ignore",
        tmp_path,
        cap=1,
        rules=(),
        sql_reports=reports,
    )
    assert_rows_equal(
        findings_df.select("report_name", "note"),
        [("By-number", "7"), ("by_word", "<b>")],
    )
    page = (tmp_path / "site" / "NORTH" / "by_word.html").read_text()
    assert (
        "<td>&lt;b&gt;</td>" in page and "<th>a.b</th>" in page and "blank" not in page
    )
