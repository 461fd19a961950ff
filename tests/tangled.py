"""Generate a random catalog of edge-case rows. All data, including corrupted text, is synthetic.

IDs come from small ranges to produce key collisions and dangling foreign keys. A third of the
rows share one hot key.
"""

import random
from datetime import datetime, timedelta

from shelfproof.plans.rules import STANDARD_RULES
from tests.support import ONLINE_RESOURCE_FIELD, Tables, datafield, marc_record

LABELS = [
    *[
        "FIC",
        "FIC",
        "FIC",
        "DVD 1",
        "J dvd",
        "XDVD",
        "J\tDVD",
        "J\xa0DVD",
        "ＤVD",
        "VHS",
        "movie",
    ],
    *[
        "LP 2",
        "Olga",
        "S.S.",
        "SASH",
        "large print",
        "LT",
        "salt",
        "CD 7",
        "CASS",
        "castle",
    ],
    *["FOLK", "music folktale", "Readalong", "", " ", "\n", "É 😀"],
    'a,"b"\\ <i>&amp;\r\n',
]
SHELVES = [
    "Stacks",
    "Stacks",
    "DVDs",
    "Video",
    "Large Type",
    "Display Case",
    "Music",
    "",
    None,
]
MODIFIERS = ["Book"] * 6 + ["CD"] * 2
MODIFIERS += ["book ", "DVD", "New dvd", "VHS", "AudioBooks", "cd", "", " "]
FORMATS = ["book", "book", "dvd", "vhs", "blu-ray", "lpbook", "cdmusic", "cdaudiobook"]
FORMATS += ["DVD", "", None]
BARCODES = [
    "30000000000001",
    "30000000000002\n",
    " temp ",
    "TEMP",
    "TEMP",
    "",
    "é,",
    "z",
]
REPORTS = [rule.name for rule in STANDARD_RULES] + [
    "missing-circ-modifier",
    "it's;('x',1,2)\n",
]
POSTED_REPORTS = [*REPORTS, " dvd\\_mismatch\0", '<b>"&\\\\\\', ""]
POSTED_SYSTEMS = ["10"] * 8 + [
    "20",
    " 30\n",
    "0010",
    "1\\0",
    "+10",
    "ten",
    "",
    "9" * 19,
    "１0",
]
POSTED_COPIES = ["12abc", "abc", " 7", "\f+8", "-3", "- 1", ""]
POSTED_COPIES += ["9" * 30, "-" + "9" * 30, "0" * 40 + "5"]
ISBN_SPELLINGS = [
    " 0-{}-45678-x (pbk.)",
    "0{}45678X",
    "0{}45678X",
    "{}",
    "ISBN 0{}45678X",
]
TITLES = ["The Sea /", "the  sea", "Th&#xE9; 2", "THÉ, 2", "...", "Hills &amp; dales"]

# The hierarchy has a cycle (the root descends from one of its own systems) and a 12-level chain.
UNITS = [
    (1, 31, "ROOT"),
    (10, 1, "N"),
    (20, 1, "TWIN"),
    (30, 1, "TWIN"),
    (40, 1, None),
    (50, 1, "../up"),
    (55, 1, "IDLE"),
    (31, 30, "N"),
    (60, None, "OTHER"),
    (61, 60, ""),
    (62, 999, "LOST"),
    (63, 64, "LOOP"),
    (64, 63, "LOOP"),
    *((70 + depth, 69 + depth if depth else 10, f"D{depth}") for depth in range(12)),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.05):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, low: int, high: int, hot: int) -> int:
        return hot if self.random() < 1 / 3 else self.randint(low, high)

    def deleted(self, probability: float = 0.2) -> bool | None:
        return self.maybe(self.random() < probability)

    def user(self) -> int | None:
        return self.maybe(self.key(1, 12, hot=2), 0.03)

    def moment(self) -> datetime:
        """Return a timestamp biased toward ties and 30-minute or one-week gaps, give or take a microsecond."""
        return datetime(2026, 3, 1, 1) + timedelta(
            days=self.choice([-400, 0, 0, 1, 7, 7, 14]),
            minutes=15 * self.randint(0, 12),
            microseconds=self.choice([0, 0, 1]),
        )

    def isbn(self) -> str:
        return self.choice(ISBN_SPELLINGS).format(self.randint(100, 150))

    def marc(self) -> str | None:
        fields = [
            self.choice(
                [ONLINE_RESOURCE_FIELD] * 3
                + [
                    ONLINE_RESOURCE_FIELD.upper(),
                    ONLINE_RESOURCE_FIELD.replace(" ind1", "  ind1"),
                    "",
                ]
            ),
            self.choice(["", "", '<controlfield tag="006">m\n    q</controlfield>']),
            *(datafield("020", self.isbn()) for _ in range(self.randint(0, 2))),
            self.choice(["", datafield("100", "Ames, A.")]),
            *(
                datafield("245", self.choice(TITLES))
                for _ in range(self.choice([0, 1, 1, 1, 2]))
            ),
        ]
        record_type = self.choice(["am", "am", "tc", "as", "im", "im", "gm", "jm", "a"])
        marc_xml = marc_record(record_type, self.choice("ooqs O"), "".join(fields))
        malformed = [
            marc_xml[:-4],
            marc_xml[:20],
            "<!DOCTYPE record>" + marc_xml,
            "",
            None,
        ]
        return self.choice([marc_xml] * 14 + malformed)

    def copy(self) -> dict:
        library_ids = (
            [unit_id for unit_id, _, _ in UNITS if unit_id != 55]
            + [10] * 12
            + [20] * 4
            + [998]
        )
        return {
            "call_number": self.maybe(self.key(-1, 205, hot=5)),
            "circ_lib": self.pick(library_ids),
            "location": self.maybe(self.key(0, len(SHELVES), hot=0)),
            "circ_modifier": self.pick(MODIFIERS),
            "barcode": self.pick(BARCODES),
            "creator": self.user(),
            "editor": self.user(),
            "edit_date": self.maybe(self.moment()),
            "deleted": self.deleted(),
        }


def generate_fuzz_tables(seed: int) -> Tables:
    rng, tables = _RandomDataGenerator(seed), Tables()
    for unit_id, parent_id, shortname in UNITS:
        name = shortname and f"<{shortname}> & co"
        tables.add(
            "org_unit", id=unit_id, parent_ou=parent_id, name=name, shortname=shortname
        )
    for location_id, name in enumerate(SHELVES):
        tables.add("copy_location", id=location_id, name=name)
    for user_id in range(1, 12):
        email = rng.choice([f"u{user_id}@library.example", "", ' "a"<@', None])
        tables.add("usr", id=user_id, email=email)
    for bib_id in range(-1, 120):
        tables.add(
            "record_entry",
            id=bib_id,
            marc=rng.marc(),
            deleted=bib_id != 5 and rng.deleted(0.3),
            creator=rng.user(),
            editor=rng.user(),
            merged_to=rng.maybe(bib_id + rng.randint(-1, 2), 0.2),
        )
        non_format_attr = rng.pick(["item_lang", "ICON_FORMAT"])
        tables.add("record_attr_flat", id=bib_id, attr=non_format_attr, value="dvd")
        for _ in range(1 if bib_id == 5 else rng.choice([0, 1, 1, 1, 1, 2, 4])):
            tables.add(
                "record_attr_flat",
                id=bib_id,
                attr="icon_format",
                value=rng.choice(FORMATS),
            )
    for call_number_id in range(-1, 200):
        record_id = rng.maybe(rng.key(-1, 123, hot=5))
        deleted = rng.deleted(0.3)
        if call_number_id == 5:
            record_id, deleted = 5, False
        tables.add(
            "call_number",
            id=call_number_id,
            record=record_id,
            label=rng.pick(LABELS),
            deleted=deleted,
        )
    for copy_id in range(-2, 1200):
        tables.add("item_copy", id=copy_id, **rng.copy())
    for _ in range(2000):
        tables.add(
            "ignore_list",
            report_name=rng.pick(REPORTS),
            system_id=rng.maybe(rng.choice([10, 20, 30]), 0.2),
            copy_id=rng.maybe(rng.key(0, 1220, hot=0)),
            stored_at=rng.maybe(rng.moment().replace(microsecond=0)),
        )
    for submission_id in range(150):
        selected_copy_ids = [
            (
                rng.pick(POSTED_COPIES)
                if rng.random() < 0.2
                else str(rng.key(1, 1220, hot=7))
            )
            for _ in range(rng.choice([0, 1, 2, 30]))
        ]
        tables.add(
            "submissions",
            submission_id=submission_id,
            received_at=rng.moment(),
            report_name=rng.pick(POSTED_REPORTS),
            system_id=rng.pick(POSTED_SYSTEMS),
            copy_ids=rng.maybe(selected_copy_ids),
        )
    for edit_id in range(-5, 1200):
        copy_id = rng.key(1, 1220, hot=7)
        tables.add(
            "copy_edits",
            edit_id=edit_id,
            copy_id=copy_id,
            logged_at=rng.moment(),
            **rng.copy(),
        )
    for table, rows in tables.rows.items():
        if table in ("submissions", "copy_edits"):
            rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
    _add_record_edits_and_checks(rng, tables)
    return tables


def _add_record_edits_and_checks(rng: _RandomDataGenerator, tables: Tables) -> None:
    for edit_id in range(90):
        metadata = dict(
            edit_id=edit_id, edit_date=rng.maybe(rng.moment()), logged_at=rng.moment()
        )
        tables.add(
            "bib_edits",
            bib_id=rng.key(-1, 125, hot=5),
            marc=rng.marc(),
            deleted=rng.deleted(),
            creator=rng.user(),
            editor=rng.user(),
            formats=rng.maybe(rng.choices(FORMATS, k=rng.choice([0, 1, 1, 2])), 0.4),
            **metadata,
        )
        tables.add(
            "call_number_edits",
            call_number_id=rng.key(-1, 205, hot=5),
            record=rng.maybe(rng.key(-1, 125, hot=5)),
            label=rng.pick(LABELS),
            deleted=rng.deleted(0.3),
            **metadata,
        )
    for edit_table in ("bib_edits", "call_number_edits"):
        tables.rows[edit_table] += rng.sample(tables.rows[edit_table], 15)
    for check_id in range(600):
        tables.add(
            "shelf_checks",
            check_id=check_id,
            copy_id=rng.maybe(rng.key(0, 1220, hot=7)),
            checked_at=rng.maybe(rng.moment(), 0.2),
            seen_format=rng.maybe(rng.choice(FORMATS), 0.6),
            fits_shelf=rng.maybe(rng.random() < 0.7, 0.3),
            fits_modifier=rng.maybe(rng.random() < 0.8, 0.3),
        )
