"""Generate the static site: a page per system and report, an index per system and a root index.

Aggregations are bounded: pages by the findings cap, and indexes by one link per report or system.
"""

import html
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import Formatter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfproof.functions.text import (
    escape_html,
    literal,
    is_in,
    quoted,
    format_report_title,
)
from shelfproof.plans.audit import WORKLIST_KEY
from shelfproof.publish.links import LinkPaths
from shelfproof.sources.folders import OutputFolder

_STYLE = (
    "body{font:15px system-ui,sans-serif;margin:2em}"
    "table{border-collapse:collapse;margin:1em 0}"
    "th,td{border:1px solid #ccd;padding:.3em .7em;text-align:left;white-space:pre-wrap}"
    "th{background:#eef}"
)
_DOCUMENT_TEMPLATE = (
    '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{title}</title>'
    "<style>{style}</style></head>\n<body>{body}</body></html>"
)
_REPORT_TEMPLATE = '<h1>{heading}</h1><h2>{title}</h2><p><a href="index.html">All reports</a></p>\n{table}'
_FORM_TEMPLATE = (
    '<form method="post" action="{action}">'
    '<input type="hidden" name="reportName" value="{report}">'
    '<input type="hidden" name="systemID" value="{system}">\n{table}'
    '<button type="submit">Leave the ticked copies out of later runs</button></form>'
)
_TABLE_TEMPLATE = "<table><thead><tr><th>#</th>{ignore}{header}</tr></thead>\n<tbody>{rows}</tbody></table>"
_FINDING_TEMPLATE = "<tr><td>{number}</td>{checkbox}{cells}</tr>\n"
_CHECKBOX_TEMPLATE = '<td><input type="checkbox" name="copyID[]" value="{copy}"></td>'
_SYSTEM_INDEX_TEMPLATE = (
    '<h1>{heading}</h1><p><a href="../index.html">All systems</a></p>\n<ul>{links}</ul>'
)
_ROOT_INDEX_TEMPLATE = "<h1>Catalog audit</h1>\n<ul>{links}</ul>"
_LINK_TEMPLATE = '<a href="{url}">{text}</a>'
# Limit in bytes on common file systems.
_MAX_FILE_NAME_LENGTH = 255


@dataclass(frozen=True)
class SiteOptions:
    """Link paths for ID columns and the action URL of the dismissal form."""

    links: LinkPaths = LinkPaths()
    form_action: str = "/dismiss"


class Site:
    """Render capped findings as HTML pages.

    ``findings_df`` has ``report_name``, ``system_id``, ``row_no`` and the report columns, which
    ``columns_by_report`` lists in display order. ``systems_df`` is ``Catalog.systems``.
    """

    def __init__(
        self,
        findings_df: DataFrame,
        columns_by_report: Mapping[str, Sequence[str]],
        systems_df: DataFrame,
        options: SiteOptions = SiteOptions(),
    ):
        self._shown = findings_df
        self._columns = columns_by_report
        self._systems = _with_folders(systems_df)
        self._options = options
        # Only copies can be dismissed, so bib-level reports have no form.
        self._on_copies = is_in(
            "report_name",
            [r for r in columns_by_report if "copy_id" in columns_by_report[r]],
        )

    @cached_property
    def pages(self) -> DataFrame:
        """One row per report and system, with the page's ``path`` and ``html``."""
        grouped_by_page = self._table_rows().groupBy(
            *WORKLIST_KEY, "system_name", "_folder"
        )
        tables_df = grouped_by_page.agg(
            F.count("*").alias("row_count"),
            F.expr("listagg(_row) WITHIN GROUP (ORDER BY row_no) AS rows"),
        )
        title_sql = format_report_title("report_name")
        table_sql = _render_template_sql(
            _TABLE_TEMPLATE,
            ignore=f"IF({self._on_copies}, '<th>Ignore</th>', '')",
            header=self._per_column(
                lambda column: literal(f"<th>{html.escape(column)}</th>")
            ),
            rows="rows",
        )
        form_sql = _render_template_sql(
            _FORM_TEMPLATE,
            action=escape_html(literal(self._options.form_action)),
            report=escape_html("report_name"),
            system="STRING(system_id)",
            table="_table",
        )
        body_sql = _render_template_sql(
            _REPORT_TEMPLATE,
            heading=escape_html("system_name"),
            title=escape_html(title_sql),
            table=f"IF({self._on_copies}, {form_sql}, _table)",
        )
        return tables_df.withColumn("_table", F.expr(table_sql)).selectExpr(
            *WORKLIST_KEY,
            "concat(_folder, '/', report_name, '.html') AS path",
            "system_name AS heading",
            f"{title_sql} AS title",
            "row_count",
            f"{_render_document_sql(title_sql, body_sql)} AS html",
        )

    @cached_property
    def index_links(self) -> DataFrame:
        """One row per index link, with its ``page`` and its ``position`` on that page."""
        reports_df = (
            self._shown.select(*WORKLIST_KEY)
            .distinct()
            .join(self._systems, "system_id")
        )
        report_links_df = reports_df.selectExpr(
            "concat(_folder, '/index.html') AS page",
            "system_id",
            "concat(report_name, '.html') AS target",
            f"{format_report_title('report_name')} AS link_text",
            f"concat({_url_encode_sql('report_name')}, '.html') AS url",
            "system_name AS heading",
        )
        system_links_df = reports_df.selectExpr(
            "'index.html' AS page",
            "system_id",
            "concat('/', _folder) AS target",
            "_folder AS link_text",
            f"concat('/', {_url_encode_sql('_folder')}) AS url",
            "STRING(NULL) AS heading",
        ).distinct()
        page_window = Window.partitionBy("page").orderBy("target", "system_id")
        position = F.row_number().over(page_window).cast("bigint")
        return report_links_df.union(system_links_df).withColumn("position", position)

    def write(self, folder: str) -> None:
        """Overwrite the site in ``folder``. The root index is written even if it is empty."""
        documents_df = self.pages.selectExpr("path AS file", "html AS text").union(
            self._indexes()
        )
        OutputFolder(documents_df.sparkSession, folder).replace_documents(documents_df)

    def _indexes(self) -> DataFrame:
        link_sql = _render_template_sql(
            f"<li>{_LINK_TEMPLATE}</li>\n", url="url", text=escape_html("link_text")
        )
        links_agg = F.expr(
            f"listagg({link_sql}) WITHIN GROUP (ORDER BY position) AS links"
        )
        root_body_sql = _render_template_sql(_ROOT_INDEX_TEMPLATE, links="links")
        root_index_df = (
            self.index_links.filter("page = 'index.html'")
            .agg(links_agg)
            .selectExpr(
                "'index.html'", _render_document_sql("'Catalog audit'", root_body_sql)
            )
        )
        system_body_sql = _render_template_sql(
            _SYSTEM_INDEX_TEMPLATE, heading=escape_html("heading"), links="links"
        )
        system_indexes_df = (
            self.index_links.filter("page != 'index.html'")
            .groupBy("page", "heading")
            .agg(links_agg)
            .selectExpr("page", _render_document_sql("heading", system_body_sql))
        )
        return root_index_df.union(system_indexes_df)

    def _table_rows(self) -> DataFrame:
        """Add each finding's HTML table row as ``_row``, rendering each column's cell only once."""
        all_columns = dict.fromkeys(
            column for columns in self._columns.values() for column in columns
        )
        cell_aliases = {
            column: f"_cell_{index}" for index, column in enumerate(all_columns)
        }
        copy_id_sql = (
            _escape_column_sql("copy_id") if "copy_id" in all_columns else "''"
        )
        row_sql = _render_template_sql(
            _FINDING_TEMPLATE,
            number="STRING(row_no)",
            checkbox=f"IF({self._on_copies}, {_render_template_sql(_CHECKBOX_TEMPLATE, copy=copy_id_sql)}, '')",
            cells=self._per_column(cell_aliases.get),
        )
        return (
            self._shown.join(self._systems, "system_id")
            .selectExpr(
                "*",
                *(
                    f"{self._cell(column)} AS {cell_aliases[column]}"
                    for column in all_columns
                ),
            )
            .selectExpr("*", f"{row_sql} AS _row")
        )

    def _cell(self, column: str) -> str:
        text_sql = _escape_column_sql(column)
        url_sql = self._options.links.url(column)
        if url_sql:
            text_sql = f"IF({url_sql} IS NULL, {text_sql}, {_render_template_sql(_LINK_TEMPLATE, url=escape_html(url_sql), text=text_sql)})"
        return _render_template_sql("<td>{text}</td>", text=text_sql)

    def _per_column(self, render_column: Callable[[str], str]) -> str:
        """Return SQL that concatenates ``render_column(column)`` over the row's report columns."""
        when_clauses = (
            f"WHEN {literal(report)} THEN concat({', '.join(map(render_column, columns))})"
            for report, columns in self._columns.items()
        )
        return f"CASE report_name {' '.join(when_clauses)} END"


def _with_folders(systems_df: DataFrame) -> DataFrame:
    """Add ``_folder``: the system's short name, or its ID if that is not a valid folder name.

    A short name is invalid if it is missing, allows path traversal, collides with the root index,
    another system's short name or a system ID, or would be rejected by the file system.
    """
    is_valid_name = f"""system_shortname NOT IN ('', '.', '..', 'index.html')
        AND system_shortname NOT RLIKE r'[/\\x00]'
        AND octet_length(system_shortname) <= {_MAX_FILE_NAME_LENGTH}
        AND count(*) OVER (PARTITION BY system_shortname) = 1 AND _id IS NULL"""
    system_ids_df = systems_df.selectExpr("STRING(system_id) AS _id")
    return systems_df.join(
        system_ids_df, F.expr("system_shortname = _id"), "left"
    ).selectExpr(
        *systems_df.columns,
        f"IF({is_valid_name}, system_shortname, STRING(system_id)) AS _folder",
    )


def _render_template_sql(template: str, **field_exprs: str) -> str:
    """Return SQL that fills each ``{name}`` in ``template`` with its expression, or '' if null."""
    concat_args = []
    for text, field_name, _, _ in Formatter().parse(template):
        concat_args += (
            [literal(text), f"coalesce({field_exprs[field_name]}, '')"]
            if field_name
            else [literal(text)]
        )
    return f"concat({', '.join(concat_args)})"


def _render_document_sql(title_sql: str, body_sql: str) -> str:
    return _render_template_sql(
        _DOCUMENT_TEMPLATE,
        title=escape_html(title_sql),
        style=literal(_STYLE),
        body=body_sql,
    )


def _escape_column_sql(column: str) -> str:
    return escape_html(f"STRING({quoted(column)})")


def _url_encode_sql(text_sql: str) -> str:
    return f"replace(url_encode({text_sql}), '+', '%20')"
