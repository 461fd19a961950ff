"""The markup and unusual names in these tests are synthetic and exercise escaping."""

import csv
import random
from datetime import datetime
from html.parser import HTMLParser
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from shelfproof import Audit, Catalog
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.plans.queries import order_by_system
from shelfproof.plans.rules import standard_rule
from shelfproof.publish import queries
from shelfproof.publish.links import LinkPaths, build_links
from shelfproof.publish.outputs import FORMATS, read_findings, write_findings
from shelfproof.publish.run import (
    export_findings,
    precompute_findings,
    run_audit,
    worklists,
)
from shelfproof.publish.site import Site
from shelfproof.sources.tables import SCHEMAS
from tests.support import (
    NORTH,
    SOUTH,
    ConsortiumBuilder,
    assert_rows_equal,
    assert_matches_duckdb,
    expected,
    create_dataframe,
    fetch_records,
    settings,
)


class ParsedPage(HTMLParser):
    """Extract table rows, links, form inputs and headings from an HTML page."""

    def __init__(self, html: str):
        super().__init__()
        self.rows = []
        self.links = []
        self.inputs = []
        self.headings = []
        self._texts = None
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        attributes = dict(attributes)
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th", "h1", "h2"):
            self._texts = self.headings if tag[0] == "h" else self.rows[-1]
            self._texts.append("")
        elif tag == "a":
            self.links.append(attributes["href"])
        elif tag == "input":
            self.inputs.append((attributes["name"], attributes["value"]))

    def handle_endtag(self, tag):
        if tag != "a":
            self._texts = None

    def handle_data(self, text):
        if self._texts:
            self._texts[-1] += text


def visible_files(folder: Path) -> set[str]:
    files = (path.relative_to(folder) for path in folder.rglob("*") if path.is_file())
    return {str(path) for path in files if not path.name.startswith((".", "_"))}


def test_report_pages_contain_all_values_and_links(spark, tangled):
    expected_rows = sorted(
        fetch_records(expected(tangled, "run_reports")), key=lambda row: row["row_no"]
    )
    urls = {
        tuple(row[:3]): row[3] for row in expected(tangled, "entity_links").fetchall()
    }
    pages = queries.report_pages(spark, tangled).collect()
    assert sum(page.row_count for page in pages) == len(expected_rows)
    for page in pages:
        report, parsed = page.report_name, ParsedPage(page.html)
        columns = standard_rule(report).columns
        rows = [
            r
            for r in expected_rows
            if (r["report_name"], r["system_id"]) == (report, page.system_id)
        ]
        cells = [[r["row_no"], None, *(r[column] for column in columns)] for r in rows]
        assert parsed.rows[0] == ["#", "Ignore", *columns]
        assert parsed.rows[1:] == [
            ["" if v is None else str(v) for v in row] for row in cells
        ]
        expected_links = (
            urls.get((report, r["copy_id"], column)) for r in rows for column in columns
        )
        assert parsed.links == ["index.html", *filter(None, expected_links)]
        assert parsed.inputs == [
            ("reportName", report),
            ("systemID", str(page.system_id)),
            *(("copyID[]", str(r["copy_id"])) for r in rows),
        ]
        assert parsed.headings == [page.heading or "", report.replace("_", " ")]
        folder = {10: "N"}.get(page.system_id, page.system_id)
        assert page.path == f"{folder}/{report}.html"


def test_all_pages_are_inside_site_and_reachable_from_root(spark, tangled, tmp_path):
    run_audit(
        Catalog.from_folder(spark, tangled),
        tmp_path / "no-ignore-folder",
        tmp_path,
        cap=1,
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {"findings", "site", "row_counts", ".shelfproof"}
    site = tmp_path / "site"
    reachable_pages = {"index.html"}
    for system_link in ParsedPage((site / "index.html").read_text()).links:
        folder = unquote(system_link).lstrip("/")
        back_link, *report_links = ParsedPage(
            (site / folder / "index.html").read_text()
        ).links
        assert back_link == "../index.html"
        reachable_pages |= {
            f"{folder}/{page}" for page in ["index.html", *report_links]
        }
    assert visible_files(site) == reachable_pages


def test_page_paths_handle_special_system_names(spark, tmp_path):
    valid_names = [
        "A" * 100,
        "é" * 127,
        ".hidden",
        "_SUCCESS",
        "_temporary",
        "a:b %41\\*",
        "1006",
    ]
    invalid_names = ["é" * 128, ".", "index.html", "a/b", "a\0", "1000", "20"]
    builder, folders = ConsortiumBuilder(), {}
    for system_id, name in enumerate(valid_names + invalid_names, 1000):
        builder.add("org_unit", id=system_id, parent_ou=1, name=name, shortname=name)
        builder.copy("MUSIC", circ_lib=system_id)
        folders[system_id] = name if name in valid_names else str(system_id)
    source = builder.write(tmp_path / "catalog")
    audit = Audit.from_folder(spark, source)
    audit_worklists = worklists(audit.catalog, audit.ignore)
    site = Site(audit_worklists.rows, audit_worklists.columns, audit.catalog.systems)
    root = tmp_path / "site"
    site.write(root)
    for page in site.pages.collect():
        assert page.path == f"{folders[page.system_id]}/music_mismatch.html"
        assert (root / page.path).read_text().rstrip() == page.html
    expected_index = expected(source, "index_pages")
    assert_matches_duckdb(
        site.index_links.select(*expected_index.columns), expected_index
    )
    links = map(unquote, ParsedPage((root / "index.html").read_text()).links)
    assert list(links) == sorted(f"/{folder}" for folder in folders.values())
    assert all((root / folder / "index.html").exists() for folder in folders.values())


def test_writes_one_sorted_file_per_worklist_regardless_of_partition_count(
    spark, tmp_path
):
    columns = [
        "STRING(id % 2) report_name",
        "id DIV 2 % 2 system_id",
        "15 - id DIV 4 row_no",
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        write_findings(
            spark.range(60).selectExpr(*columns, "id AS copy_id"), tmp_path / "findings"
        )
    files = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    assert [file["row_no"].to_pylist() for file in files] == [list(range(1, 16))] * 4


def test_findings_are_sorted_by_system_report_and_row_number(spark, sample):
    rows = order_by_system(spark, sample).collect()
    keys = [(row.system_id, row.report_name, row.row_no) for row in rows]
    assert len(keys) > 1000 and keys == sorted(keys)


def test_precomputed_findings_give_same_worklists_for_dirty_and_duplicate_rows(
    spark, tangled
):
    audit = Audit.from_folder(spark, tangled)
    copies_df = audit.catalog.table("item_copy")
    catalog = audit.catalog.replacing(
        item_copy=copies_df.union(copies_df.filter("id % 3 = 0"))
    )
    expected_df = worklists(catalog, audit.ignore).rows
    precomputed_df = worklists(
        catalog, audit.ignore, flagged=precompute_findings(catalog)
    ).rows
    assert precomputed_df.dtypes == expected_df.dtypes
    assert_rows_equal(precomputed_df, expected_df.collect())


def test_rerun_after_submissions_scans_catalog_once(spark, tmp_path):
    builder = ConsortiumBuilder()
    first_id, *kept_ids, last_id = (builder.copy("MUSIC") for _ in range(16))
    # Synthetic form submission.
    submission = {
        "report_name": "music_mismatch",
        "system_id": str(NORTH),
        "copy_ids": [str(first_id)],
    }
    builder.add(
        "submissions", submission_id=1, received_at=datetime(2026, 1, 5), **submission
    )
    with patch.object(
        Audit, "matches", autospec=True, side_effect=Audit.matches
    ) as matches_spy:
        rerun_df = queries.audit_rerun_after_submissions(spark, builder.write(tmp_path))
    statuses = [
        (first_id, "dismissed"),
        (last_id, "promoted"),
        *((copy_id, "kept") for copy_id in kept_ids),
    ]
    assert_rows_equal(rerun_df.select("copy_id", "status"), statuses)
    assert matches_spy.call_count == 1


def test_rerun_removes_stale_output(spark, tmp_path):
    builder = ConsortiumBuilder()
    north_copy_id = builder.copy("MUSIC")
    south_copy_id = builder.copy("MUSIC", circ_lib=SOUTH)
    catalog = Catalog.from_folder(spark, builder.write(tmp_path / "catalog"))
    store = IgnoreStore(spark, tmp_path / "ignore")
    output = tmp_path / "output"

    def dismiss_and_run(batch_name, *copy_ids):
        entries = [("music_mismatch", NORTH, copy_id, None) for copy_id in copy_ids]
        store.append(
            batch_name, create_dataframe(spark, SCHEMAS["ignore_list"], entries)
        )
        return run_audit(catalog, tmp_path / "ignore", output).select("copy_id")

    assert_rows_equal(dismiss_and_run("none"), [(north_copy_id,), (south_copy_id,)])
    assert "SOUTH/music_mismatch.html" in visible_files(output / "site")
    (output / "notes.txt").write_text("kept by the operator")
    # Simulate partial output from a run interrupted while moving pages into place.
    (output / "site" / "document=half").mkdir()
    (output / "site" / "document=half" / "part-0.txt").write_text("half")

    assert_rows_equal(dismiss_and_run("south", south_copy_id), [(north_copy_id,)])
    pages = {"index.html", "NORTH/index.html", "NORTH/music_mismatch.html"}
    assert visible_files(output / "site") == pages
    assert [path.name for path in (output / "findings").glob("system_id=*")] == [
        "system_id=10"
    ]
    counts = dict(spark.read.parquet(f"{output}/row_counts").collect())
    assert len(counts) == 10 and counts["music_mismatch"] == sum(counts.values()) == 1

    assert_rows_equal(dismiss_and_run("north", north_copy_id), [])
    assert visible_files(output / "site") == {"index.html"}
    assert (output / "notes.txt").exists()


@pytest.mark.parametrize("file_format", FORMATS)
def test_findings_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format):
    rng = random.Random(7)
    tokens = [*",\"'\\\r\n\t #\0\ufeff\u2028é😀a", "\\N", "null"]
    texts = [None, "", "x" * 70_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)]
    rows = [(text, "007", n % 2, n, rng.choice(texts)) for n, text in enumerate(texts)]
    schema = "label STRING, report_name STRING, system_id BIGINT, copy_id BIGINT, marc STRING"
    findings_df = create_dataframe(spark, schema, rows)
    write_findings(findings_df, tmp_path, file_format)
    assert_rows_equal(
        read_findings(spark, tmp_path, findings_df.schema, file_format), rows
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    label = ' MUSIC, "live"\r\n\\'
    for index, library in enumerate([SOUTH, NORTH]):
        builder = ConsortiumBuilder()
        builder.copy(label, circ_lib=library)
        audit = Audit.from_folder(spark, builder.write(tmp_path / f"catalog-{index}"))
        export_findings(audit, tmp_path / "export")
    folders = {str(Path(file).parent) for file in visible_files(tmp_path / "export")}
    partition_path = "system_id=10/report_name=music_mismatch"
    assert folders == {f"csv/{partition_path}", f"json/{partition_path}"}
    with next((tmp_path / "export").rglob("*.csv")).open(newline="") as file:
        assert [row["call_number_label"] for row in csv.DictReader(file)] == [label]


def test_link_type_uses_first_matching_column_name_keyword(spark):
    schema = "system_shortname STRING, editor_id_email STRING, old_bib_id BIGINT, editor_id BIGINT"
    findings_df = create_dataframe(
        spark, schema, [("N", "", 5, 6), (None, "a b", 5, None)]
    )
    assert_rows_equal(
        build_links(
            findings_df,
            [],
            LinkPaths(bib="b.example/", copy="c.example/", patron="p.example/"),
        ),
        [
            ("editor_id_email", "mailto:"),
            ("old_bib_id", "https://N.b.example/5"),
            ("editor_id", "https://N.p.example/6/checkout"),
            ("editor_id_email", "mailto:a b"),
        ],
    )
