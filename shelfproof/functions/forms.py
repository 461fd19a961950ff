"""SQL expressions that sanitize and parse dismissal form fields."""

from shelfproof.functions.text import escape_html, literal

# Characters trimmed from form fields: space, tab, carriage return, line feed, NUL and vertical tab.
TRIM_CHARS = " \t\r\n\0\v"
# HTML entities used in stored names. Apostrophes are not escaped.
FORM_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

_BACKSLASH_ESCAPE = literal(r"(?s)\\(.?)")
_LEADING_INTEGER = literal(r"\A\s*([+-]?[0-9]+)")
_ONLY_DIGITS = literal(r"\A[0-9]+\z")


def cleaned(field: str) -> str:
    """Return SQL that trims ``field``, strips backslash escapes and then HTML-escapes it."""
    trimmed = f"btrim({field}, {literal(TRIM_CHARS)})"
    return escape_html(
        f"regexp_replace({trimmed}, {_BACKSLASH_ESCAPE}, '$1')", FORM_ENTITIES
    )


def strict_id(text: str) -> str:
    """Return SQL that casts ``text`` to bigint; null unless it is all ASCII digits and in range."""
    return f"IF({text} RLIKE {_ONLY_DIGITS}, try_cast({text} AS BIGINT), NULL)"


def leading_integer(text: str) -> str:
    """Return SQL for the leading integer of ``text``, clamped to the bigint range; 0 if absent."""
    digits = f"regexp_extract(coalesce({text}, ''), {_LEADING_INTEGER}, 1)"
    fallback = f"CASE left({digits}, 1) WHEN '' THEN 0 WHEN '-' THEN {-2**63}L ELSE {2**63 - 1}L END"
    return f"coalesce(try_cast({digits} AS BIGINT), {fallback})"
