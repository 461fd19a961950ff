"""Keyword predicates on a copy's free-text fields. Null text evaluates to null, not false."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from shelfproof.functions.text import literal

# The SQL expression searched for each cue field. Formats are codes, so they are case-sensitive.
FIELD_TEXT = {
    "label": "lower(call_number_label)",
    "location": "lower(location_name)",
    "modifier": "lower(circ_modifier)",
    "format": "format",
}
# Bits available in a bigint, excluding the sign bit.
MASK_BITS = 63


@dataclass(frozen=True)
class Keywords:
    """Keyword matching rules for a single text field.

    ``anywhere`` matches any substring, ``leading`` only at the start or after a space, and
    ``words`` only with no letter a to z on either side. Any ``unless`` keyword prevents a match.
    """

    anywhere: tuple[str, ...] = ()
    leading: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()

    def found_in(self, text: str) -> str:
        """Return a SQL predicate that is true when ``text`` matches."""
        substrings = [*self.anywhere, *(f" {keyword}" for keyword in self.leading)]
        predicates = [f"contains({text}, {literal(keyword)})" for keyword in substrings]
        predicates += [
            f"startswith({text}, {literal(keyword)})" for keyword in self.leading
        ]
        if self.words:
            pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, self.words))})(?![a-z])"
            predicates.append(f"{text} RLIKE {literal(pattern)}")
        exclusions = [
            f"NOT contains({text}, {literal(keyword)})" for keyword in self.unless
        ]
        matches_any = f"({' OR '.join(predicates) or 'false'})"
        return f"({' AND '.join([matches_any, *exclusions])})"


@dataclass(frozen=True)
class Cue:
    """A group of related keywords, defined per field.

    A cue is true if any of its fields matches, otherwise null if any is null, and otherwise false.
    ``NOT cue`` is therefore true only for copies that are known not to match.
    """

    label: Keywords | None = None
    location: Keywords | None = None
    modifier: Keywords | None = None
    format: Keywords | None = None

    @classmethod
    def on_item(cls, keywords: Keywords) -> "Cue":
        """Create a cue that matches ``keywords`` in the label, location name or loan type."""
        return cls(label=keywords, location=keywords, modifier=keywords)

    @classmethod
    def on_shelf(cls, keywords: Keywords) -> "Cue":
        """Create a cue that matches ``keywords`` in the label or location name."""
        return cls(label=keywords, location=keywords)

    @classmethod
    def on_format(cls, *substrings: str) -> "Cue":
        """Create a cue that matches substrings of any of a bib's formats; false if it has none."""
        return cls(format=Keywords(substrings))

    @property
    def fields(self) -> dict[str, Keywords]:
        """The keywords by field name, omitting unset fields."""
        return {
            field: getattr(self, field) for field in FIELD_TEXT if getattr(self, field)
        }

    def found(self) -> str:
        """Return the SQL predicate for rows with the raw text columns, such as holdings rows."""
        field_exprs = FIELD_TEXT | {"format": "coalesce(format, '')"}
        predicates = (
            keywords.found_in(field_exprs[field])
            for field, keywords in self.fields.items()
        )
        return f"({' OR '.join(predicates) or 'false'})"


class CueMasks:
    """Evaluates cues on the source tables, before joining, and encodes the results as bitmasks.

    Labels are searched once per call number and location names once per location, rather than once
    per copy, and shuffles move an integer instead of the text.
    """

    def __init__(self, cues: Iterable[Cue]):
        self._bits = {
            cue: 1 << position for position, cue in enumerate(dict.fromkeys(cues))
        }
        if len(self._bits) > MASK_BITS:
            raise ValueError(f"one pass can test at most {MASK_BITS} distinct cues")

    def mask(self, field: str) -> str:
        """Return SQL for the bitmask of ``field``, null for null text. Alias as ``<field>_cues``."""
        bit_exprs = [
            f"CAST({cue.fields[field].found_in(FIELD_TEXT[field])} AS BIGINT) * {bit}L"
            for cue, bit in self._bits.items()
            if field in cue.fields
        ]
        return f"({' | '.join(bit_exprs) or '0L'})"

    def test(self, cue: Cue) -> str:
        """Return the SQL predicate for ``cue`` on rows with the bitmask columns."""
        predicates = (
            f"({field}_cues & {self._bits[cue]}L) != 0" for field in cue.fields
        )
        return f"({' OR '.join(predicates) or 'false'})"
