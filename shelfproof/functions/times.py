"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""


def truncate_to_seconds(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to whole seconds."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def time_bucket(timestamp: str, interval: str) -> str:
    """Return SQL for the index of the ``interval``-wide bucket that contains ``timestamp``."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {interval})"
