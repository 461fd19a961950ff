"""Suppress findings using the ignore list.

By default, an entry suppresses a copy from its report in every system. Entries with a null report,
system or copy are skipped, and the rest are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDING_KEY = ["report_name", "copy_id"]
ENTRY_KEY = ["report_name", "system_id", "copy_id"]


def _get_dismissed_keys(ignore_list: DataFrame, join_keys: list[str]) -> DataFrame:
    return ignore_list.dropna(subset=ENTRY_KEY).select(*join_keys).distinct()


def drop_suppressed(
    findings: DataFrame, ignore_list: DataFrame, own_system: bool = False
) -> DataFrame:
    """Drop findings on the ignore list. With ``own_system``, ``system_id`` must also match."""
    join_keys = ENTRY_KEY if own_system else FINDING_KEY
    return findings.join(
        _get_dismissed_keys(ignore_list, join_keys), join_keys, "left_anti"
    )


def mark_suppressed(
    findings: DataFrame, ignore_list: DataFrame, flag_col: str = "suppressed"
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether any system has dismissed the finding."""
    dismissed_keys = _get_dismissed_keys(ignore_list, FINDING_KEY).withColumn(
        flag_col, F.lit(True)
    )
    return findings.join(dismissed_keys, FINDING_KEY, "left").fillna(False, [flag_col])
