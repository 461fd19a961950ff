"""SQL helpers for literals, report titles and HTML escaping."""

from collections.abc import Iterable, Mapping

# The ampersand comes first so that entities are not escaped twice. HTML parsers normalize a raw
# carriage return to a line feed, so it must be escaped to be preserved.
HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "\r": "&#13;",
}


def literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    """Return SQL for an array of the given strings."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def is_in(text: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate: null for null ``text``, but false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({text} IN ({in_list}))" if in_list else "false"


def escape_html(text: str, entities: Mapping[str, str] = HTML_ENTITIES) -> str:
    """Return SQL that escapes ``text`` for HTML content and attribute values."""
    for character, entity in entities.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def format_report_title(name: str) -> str:
    """Return SQL for a report's display title, replacing dashes and underscores with spaces."""
    return f"translate({name}, '-_', '  ')"
