"""Fixed-position predicates on MARC XML. They match raw text, so malformed records work too."""

import re
from dataclasses import dataclass

from shelfproof.functions.text import literal


@dataclass(frozen=True)
class Position:
    """A character position at a zero-based ``offset`` after a case-sensitive ``marker``."""

    marker: str
    offset: int

    @property
    def _lead_in(self) -> str:
        return f"(?s){re.escape(self.marker)}.{{{self.offset}}}"

    def code(self, marc: str = "marc") -> str:
        """Return SQL for the character at this offset from the first marker; null if absent."""
        return (
            f"nullif(regexp_extract({marc}, {literal(self._lead_in + '(.)')}, 1), '')"
        )

    def holds(self, codes: str, marc: str = "marc") -> str:
        """Return a SQL predicate for one of ``codes`` at this offset from any marker occurrence."""
        pattern = literal(f"{self._lead_in}[{re.escape(codes)}]")
        return f"(contains({marc}, {literal(self.marker)}) AND {marc} RLIKE {pattern})"


# MARC 21 positions, and the opening tag of a link to the resource itself.
RECORD_TYPE = Position("<leader>", 6)
BIB_LEVEL = Position("<leader>", 7)
FORM_008 = Position('tag="008">', 23)
FORM_006 = Position('tag="006">', 6)
ONLINE_LINK = '<datafield tag="856" ind1="4" ind2="0">'

# MARC 21 codes at those positions.
SPOKEN_AUDIO_TYPES = "i"
TEXT_TYPES = "at"
BOOK_LEVELS = "acdm"
ELECTRONIC_FORMS = "oqs"


def has_online_link(marc: str = "marc") -> str:
    """Return a SQL predicate for records that link to an online resource."""
    return f"contains(lower({marc}), {literal(ONLINE_LINK)})"


def is_electronic(marc: str = "marc") -> str:
    """Return a SQL predicate for records with an electronic form of item and an online link."""
    has_electronic_form = " OR ".join(
        position.holds(ELECTRONIC_FORMS, marc) for position in (FORM_008, FORM_006)
    )
    return f"(({has_electronic_form}) AND {has_online_link(marc)})"


def is_spoken_audio(marc: str = "marc") -> str:
    """Return a SQL predicate for records whose leader indicates a non-musical sound recording."""
    return RECORD_TYPE.holds(SPOKEN_AUDIO_TYPES, marc)


def is_ebook(marc: str = "marc") -> str:
    """Return a SQL predicate for electronic records whose leader indicates non-serial text."""
    is_book = f"{RECORD_TYPE.holds(TEXT_TYPES, marc)} AND {BIB_LEVEL.holds(BOOK_LEVELS, marc)}"
    return f"({is_electronic(marc)} AND {is_book})"
