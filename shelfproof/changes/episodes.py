"""Track which edit introduced each mismatch and which one fixed it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.changes.copy_table import union_versions
from shelfproof.functions.text import string_array
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.ordering import (
    lead,
    group_size,
    has_hot_group,
    lag,
    row_number,
    scan_groups,
)
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import Audit

_VERSION_KEY = ["copy_id", "is_edit", "serial"]


def build_finding_episodes(audit: Audit, edits: DataFrame) -> DataFrame:
    """Return one row per run of consecutive versions of an edited copy that a report flags.

    Only transitions are kept: the versions at which a report starts or stops flagging the copy.
    Starts and stops alternate, so each odd transition opens an episode and the next one closes it.
    """
    is_skewed = has_hot_group(edits, ["copy_id"])
    versions = scan_groups(
        _audit_versions(audit, edits),
        ["copy_id"],
        ["edit_date", "is_edit", "serial"],
        is_skewed,
        version_no=row_number(),
        version_count=group_size(),
        reports_before=lag("reports"),
    )
    transitions = (
        versions.selectExpr("*", "reports ^ coalesce(reports_before, 0) AS turned")
        .filter("turned != 0")
        .selectExpr(
            "*", f"posexplode({string_array(audit.report_names)}) AS (bit, report_name)"
        )
        .filter("bit_get(turned, bit) = 1")
        .select(*FINDING_KEY, "version_no", "version_count", "edit_date", "editor")
    )
    paired_transitions = scan_groups(
        transitions,
        ["copy_id", "report_name"],
        ["version_no"],
        is_skewed,
        turn_no=row_number(),
        closing=lead("struct(version_no, edit_date, editor)"),
    )
    return paired_transitions.filter("turn_no % 2 = 1").selectExpr(
        *FINDING_KEY,
        "(turn_no + 1) DIV 2 AS episode_no",
        "edit_date AS opened_at",
        "editor AS opened_by",
        "closing.edit_date AS closed_at",
        "closing.editor AS closed_by",
        "coalesce(closing.version_no, version_count + 1) - version_no AS versions",
    )


def _audit_versions(audit: Audit, edits: DataFrame) -> DataFrame:
    """Audit each dated version of an edited copy; ``reports`` is a bitmask of matching reports."""
    exported = audit.catalog.copies.join(
        edits.select("copy_id").distinct(), "copy_id", "left_semi"
    )
    versions = checkpoint_to_parquet(
        union_versions(exported, edits.distinct())
        .filter("edit_date IS NOT NULL")
        .selectExpr(
            "*", "edit_id IS NOT NULL AS is_edit", "coalesce(edit_id, 0) AS serial"
        )
    )
    bit_index_sql = (
        f"INT(array_position({string_array(audit.report_names)}, report_name)) - 1"
    )
    flags = audit.flagged(versions).groupBy(*_VERSION_KEY)
    flags = flags.agg(F.expr(f"bit_or(shiftleft(1L, {bit_index_sql})) AS reports"))
    return versions.join(flags, _VERSION_KEY, "left").selectExpr(
        *_VERSION_KEY, "edit_date", "editor", "coalesce(reports, 0) AS reports"
    )
