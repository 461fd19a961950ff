"""Build staff client links for the ID columns of a finding, based on column name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfproof.functions.text import literal, quoted


@dataclass(frozen=True)
class LinkPaths:
    """Bib, copy and patron URL paths, appended to ``https://<system short name>.``."""

    bib: str = "catalog.example/eg/staff/cat/catalog/record/"
    copy: str = "catalog.example/eg/staff/cat/item/"
    patron: str = "catalog.example/eg/staff/circ/patron/"

    def url(self, column: str) -> str | None:
        """Return a SQL expression for the URL of ``column``, or None if it is not linkable.

        The URL is null if the value is null, or if it requires ``system_shortname`` and that is null.
        """
        value_sql = f"STRING({quoted(column)})"
        if "email" in column:
            return f"concat('mailto:', {value_sql})"
        # The first key found in the column name determines the path before and after the value.
        routes = {
            "bib_id": (self.bib, ""),
            "copy_id": (self.copy, ""),
            "creator_id": (self.patron, "/checkout"),
            "editor_id": (self.patron, "/checkout"),
            "deletor_id": (self.patron, "/checkout"),
        }
        for pattern, (path, suffix) in routes.items():
            if pattern in column:
                url_parts = f"{literal('.' + path)}, {value_sql}, {literal(suffix)}"
                return f"concat('https://', system_shortname, {url_parts})"
        return None


def build_links(
    findings_df: DataFrame, key_columns: Sequence[str], paths: LinkPaths = LinkPaths()
) -> DataFrame:
    """Unpivot to one row per finding and linked column: ``key_columns``, ``column_name``, ``url``."""
    url_exprs = {column: paths.url(column) for column in findings_df.columns}
    stack_args = [
        f"{literal(column)}, {url}" for column, url in url_exprs.items() if url
    ]
    stack_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, url)"
    )
    return findings_df.selectExpr(*key_columns, stack_sql).filter("url IS NOT NULL")
