"""Declarative rule definitions for the ten standard reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from shelfproof.functions.keywords import Cue
from shelfproof.functions.text import is_in
from shelfproof.plans.vocabulary import STANDARD_VOCABULARY, Vocabulary

# The account that bulk loads run under.
ADMIN_USER_ID = 1
COPY_ROLES = ("creator", "editor")
BIB_ROLES = ("bib_creator", "bib_editor")


@dataclass(frozen=True)
class Rule:
    """Defines which copies a report flags and how they are displayed.

    ``condition`` is a Spark SQL predicate. It may reference the columns of ``Catalog.copies``,
    ``call_numbers`` and ``locations``; ``bib_deleted``, ``bib_creator`` and ``bib_editor``; the
    flags ``location_known``, ``single_format``, ``marc_spoken_audio``, ``marc_electronic`` and
    ``marc_ebook``; and a ``$name`` placeholder for each entry in ``cues``.

    A copy is reported only if the user for each role in ``users`` exists. ``on_held_bibs`` is an
    optional predicate on bib columns only. If set, the bib must satisfy it and be *held*, i.e. have
    a non-deleted copy on a non-deleted call number. This is the only case in which a finding
    depends on other copies.

    ``shows`` lists the display columns after the system, bib and copy IDs. Findings are sorted by
    bib, or by edit date descending if ``newest_first`` is set.
    """

    name: str
    condition: str
    shows: tuple[str, ...] = ("circ_lib", "library_name")
    cues: Mapping[str, Cue] = field(default_factory=dict)
    users: tuple[str, ...] = ()
    on_held_bibs: str | None = None
    newest_first: bool = False

    def __post_init__(self):
        if unknown_roles := set(self.users) - {*COPY_ROLES, *BIB_ROLES}:
            raise ValueError(
                f"{self.name} names unknown user roles: {sorted(unknown_roles)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All output columns of the report, in order."""
        return ("system_id", "bib_id", "copy_id", *self.shows)


_SHELVED_CONDITION = "NOT deleted AND NOT call_number_deleted AND location_known"
_CATALOGUED_CONDITION = f"{_SHELVED_CONDITION} AND bib_id > 0"
_MISMATCH_TEMPLATE = "IF($format, NOT $sign, $cue)"

_SHELF_COLUMNS = ("call_number_label", "format")
_CREATOR_COLUMNS = ("creator_id", "creator_email")
_STAFF_COLUMNS = (*_CREATOR_COLUMNS, "editor_id", "editor_email")


def standard_rules(words: Vocabulary = STANDARD_VOCABULARY) -> tuple[Rule, ...]:
    """Build the standard rules from a vocabulary. Their soft-delete filters differ by design."""
    has_audio_modifier = is_in("circ_modifier", words.audio_modifiers)
    return (
        Rule(
            "dvd_mismatch",
            f"{_CATALOGUED_CONDITION} AND single_format AND {_MISMATCH_TEMPLATE}",
            shows=(*_SHELF_COLUMNS, *_STAFF_COLUMNS, "library_name", "circ_lib"),
            cues={
                "cue": words.dvd_cue,
                "sign": words.dvd_sign,
                "format": words.dvd_format,
            },
            users=("creator", "editor"),
        ),
        Rule(
            "vhs_mismatch",
            f"{_CATALOGUED_CONDITION} AND single_format AND {_MISMATCH_TEMPLATE}",
            shows=(*_SHELF_COLUMNS, *_STAFF_COLUMNS, "library_name", "circ_lib"),
            cues={
                "cue": words.vhs_cue,
                "sign": words.vhs_sign,
                "format": words.vhs_format,
            },
            users=("creator", "editor"),
        ),
        Rule(
            "video_mismatch",
            f"{_CATALOGUED_CONDITION} AND {_MISMATCH_TEMPLATE}",
            shows=(*_SHELF_COLUMNS, *_STAFF_COLUMNS, "library_name", "circ_lib"),
            cues={
                "cue": words.video_cue,
                "sign": words.video_cue,
                "format": words.video_format,
            },
            users=("creator", "editor"),
        ),
        Rule(
            "music_mismatch",
            f"{_CATALOGUED_CONDITION} AND {_MISMATCH_TEMPLATE}",
            shows=(*_SHELF_COLUMNS, "circ_lib", "library_name"),
            cues={
                "cue": words.music_cue,
                "sign": words.music_sign,
                "format": words.music_format,
            },
        ),
        Rule(
            "large_print_item_on_other_bib",
            f"{_CATALOGUED_CONDITION} AND $cue AND NOT $format",
            shows=(*_SHELF_COLUMNS, "library_name", "circ_lib", *_CREATOR_COLUMNS),
            cues={"cue": words.large_print_cue, "format": words.large_print_format},
            users=("creator",),
            newest_first=True,
        ),
        Rule(
            "other_item_on_large_print_bib",
            f"{_CATALOGUED_CONDITION} AND $format AND NOT $sign",
            shows=(*_SHELF_COLUMNS, "circ_lib", "library_name", *_CREATOR_COLUMNS),
            cues={"sign": words.large_print_sign, "format": words.large_print_format},
            users=("creator",),
            newest_first=True,
        ),
        Rule(
            "audio_item_on_other_bib",
            f"{_SHELVED_CONDITION} AND NOT bib_deleted AND {has_audio_modifier} AND $cue AND NOT $format",
            shows=("marc", "barcodes", *_STAFF_COLUMNS, "circ_lib", "library_name"),
            cues={"cue": words.audio_cue, "format": words.audio_format},
            users=("creator", "editor"),
        ),
        Rule(
            "other_item_on_audio_bib",
            f"{_CATALOGUED_CONDITION} AND NOT bib_deleted AND marc_spoken_audio"
            f" AND NOT {has_audio_modifier} AND NOT $cue",
            shows=("marc", "barcodes", *_STAFF_COLUMNS, "circ_lib", "library_name"),
            cues={"cue": words.audio_cue},
            users=("creator", "editor"),
        ),
        Rule(
            "eaudio_bib_with_items",
            "NOT bib_deleted AND marc_spoken_audio AND marc_electronic",
            users=("bib_creator", "bib_editor"),
        ),
        Rule(
            "ebook_bib_with_items",
            "NOT deleted AND location_known",
            shows=(
                *_SHELF_COLUMNS,
                "library_name",
                "circ_lib",
                "deletor_id",
                "deletor_email",
            ),
            users=("bib_editor",),
            on_held_bibs=(
                f"NOT bib_deleted AND bib_id > 0 AND bib_editor != {ADMIN_USER_ID} AND marc_ebook"
            ),
        ),
    )


STANDARD_RULES = standard_rules()


def standard_rule(name: str, words: Vocabulary = STANDARD_VOCABULARY) -> Rule:
    """Return the standard rule with the given name."""
    return {rule.name: rule for rule in standard_rules(words)}[name]
