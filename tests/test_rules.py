"""Test audit rules on hand-built copies, each covering one match or intentional exclusion."""

from collections import defaultdict
from datetime import datetime

import pytest

from shelfproof import Audit, Catalog, Cue, Keywords, Rule
from shelfproof.plans import queries
from tests.support import (
    AUDIO,
    EAUDIO,
    EBOOK,
    NORTH,
    NORTH_OUTPOST,
    ONLINE_RESOURCE_FIELD,
    SOUTH,
    ConsortiumBuilder,
    assert_rows_equal,
    marc_record,
)

DVD = "dvd_mismatch"
VHS = "vhs_mismatch"
VIDEO = "video_mismatch"
MUSIC = "music_mismatch"
LARGE = "large_print_item_on_other_bib"
NOT_LARGE = "other_item_on_large_print_bib"
AUDIO_ITEM = "audio_item_on_other_bib"
NOT_AUDIO = "other_item_on_audio_bib"
ON_EAUDIO = "eaudio_bib_with_items"
ON_EBOOK = "ebook_bib_with_items"

SECOND_006 = (
    '<controlfield tag="006">m      </controlfield><controlfield tag="006">m\n    s'
)

# Case description -> (copy fields, bib fields, reports expected to flag the copy).
CASES = {
    "an ordinary book": ({}, {}, set()),
    "a DVD on a book bib": ({"label": "DVD 791"}, {}, {DVD, VIDEO}),
    "dvd after a dash is no cue": ({"label": "J-DVD 3"}, {}, set()),
    "dvd after a no-break space is no cue": ({"label": "J\xa0DVD"}, {}, set()),
    "two formats": ({"label": "DVD"}, {"formats": ["book", "kit"]}, {VIDEO}),
    "one format twice": ({"label": "DVD"}, {"formats": ["book", "book"]}, {VIDEO}),
    "no format": ({"label": "DVD"}, {"formats": []}, {VIDEO}),
    "a null format": ({"label": "DVD"}, {"formats": [None]}, {VIDEO}),
    "formats are case-sensitive": (
        {"label": "DVD"},
        {"formats": ["DVD"]},
        {DVD, VIDEO},
    ),
    "a book on a DVD bib": ({}, {"formats": ["dvd"]}, {DVD, VIDEO}),
    "a null modifier hides a missing cue": (
        {"modifier": None},
        {"formats": ["dvd"]},
        set(),
    ),
    "a null modifier hides no cue": (
        {"label": "J DVD", "modifier": None},
        {},
        {DVD, VIDEO},
    ),
    "movie excuses a copy": ({"label": "MOVIE 8"}, {"formats": ["dvd"]}, set()),
    "the wrong kind of video": ({"label": "VHS 44"}, {"formats": ["dvd"]}, {DVD, VHS}),
    "Blu-ray is video": ({"label": "DVD"}, {"formats": ["blu-ray"]}, {DVD}),
    "a deleted bib still counts": ({"label": "DVD"}, {"deleted": True}, {DVD, VIDEO}),
    "a deleted copy": ({"label": "DVD", "deleted": True}, {}, set()),
    "a copy not known to be live": ({"label": "DVD", "deleted": None}, {}, set()),
    "folk is music": ({"label": "FOLK 2"}, {}, {MUSIC}),
    "folktale is not": ({"label": "J FOLKTALE"}, {}, set()),
    "the veto covers only the label": (
        {"label": "FOLKTALE", "shelf": "Music"},
        {},
        {MUSIC},
    ),
    "a book on a music bib": ({}, {"formats": ["cdmusic"]}, {MUSIC}),
    "CD excuses a copy": ({"modifier": "CD"}, {"formats": ["cdmusic"]}, set()),
    "lg matches inside a name": ({"label": "BIO OLGA"}, {}, {LARGE}),
    "s.s. is no cue": ({"label": "S.S. FIC"}, {}, set()),
    "s.s. excuses a copy": ({"label": "S.S. FIC"}, {"formats": ["lpbook"]}, set()),
    "its dots are literal": ({"label": "SASH"}, {"formats": ["lpbook"]}, {NOT_LARGE}),
    "audio on a book bib": ({"label": "CD 780", "modifier": "CD"}, {}, {AUDIO_ITEM}),
    "loan types are case-sensitive": ({"label": "CD 780", "modifier": "cd"}, {}, set()),
    "a label needs cass": ({"label": "CASTLE", "modifier": "CD"}, {}, set()),
    "a location needs only cas": (
        {"shelf": "Display Case", "modifier": "CD"},
        {},
        {AUDIO_ITEM},
    ),
    "a placeholder bib": (
        {"label": "CD DVD", "modifier": "CD"},
        {"id": -1},
        {AUDIO_ITEM},
    ),
    "a book on an audio record": ({}, {"marc": AUDIO}, {NOT_AUDIO}),
    "a record that is cut off": ({}, {"marc": AUDIO[:30]}, {NOT_AUDIO}),
    "an unknown loan type may be audio": ({"modifier": None}, {"marc": AUDIO}, set()),
    "a deleted copy on e-audio": ({"deleted": True}, {"marc": EAUDIO}, {ON_EAUDIO}),
    "e-audio needs no location": ({"location": None}, {"marc": EAUDIO}, {ON_EAUDIO}),
    "e-audio needs the bib's creator": (
        {"modifier": "CD"},
        {"marc": EAUDIO, "creator": 9},
        set(),
    ),
    "a copy on an e-book": ({}, {"marc": EBOOK}, {ON_EBOOK}),
    "any 006 will do": (
        {},
        {"marc": marc_record(fields=ONLINE_RESOURCE_FIELD.upper() + SECOND_006)},
        {ON_EBOOK},
    ),
    "a deleted e-book": ({}, {"marc": EBOOK, "deleted": True}, set()),
    "a bulk-loaded e-book": ({}, {"marc": EBOOK, "editor": 1}, set()),
    "an unknown creator": ({"label": "DVD MUSIC LP", "creator": 9}, {}, {MUSIC}),
    "an unknown editor": (
        {"label": "DVD MUSIC LP", "editor": None},
        {},
        {MUSIC, LARGE},
    ),
    "a copy held by the root": ({"label": "MUSIC", "circ_lib": 1}, {}, set()),
    "a copy held by an outpost": (
        {"label": "MUSIC", "circ_lib": NORTH_OUTPOST},
        {},
        {MUSIC},
    ),
}


@pytest.fixture(scope="module")
def reports_by_case(spark, tmp_path_factory):
    builder = ConsortiumBuilder()
    case_by_copy_id = {
        builder.copy(bib=builder.bib(**bib_fields), **copy_fields): case
        for case, (copy_fields, bib_fields, _) in CASES.items()
    }
    reports = defaultdict(set)
    folder = builder.write(tmp_path_factory.mktemp("cases"))
    for row in queries.all_findings(spark, folder).collect():
        reports[case_by_copy_id[row.copy_id]].add(row.report_name)
    return reports


@pytest.mark.parametrize("case", CASES)
def test_copy_is_flagged_by_expected_reports(reports_by_case, case):
    assert reports_by_case[case] == CASES[case][2]


def test_copy_on_deleted_call_number_is_flagged_only_if_ebook_has_holdings(
    spark, tmp_path
):
    builder = ConsortiumBuilder()
    held_bib_id = builder.bib(marc=EBOOK)
    unheld_bib_id = builder.bib(marc=EBOOK)
    builder.copy(bib=held_bib_id, circ_lib=1, location=None)
    flagged_id = builder.copy(
        call_number=builder.call_number(bib=held_bib_id, deleted=True)
    )
    builder.copy(call_number=builder.call_number(bib=unheld_bib_id, deleted=True))
    report_df = queries.ebook_bib_with_items(spark, builder.write(tmp_path))
    assert_rows_equal(
        report_df.select("copy_id", "deletor_email"),
        [(flagged_id, "staff@library.example")],
    )


def test_only_matching_ignore_entries_suppress_findings(spark, tmp_path):
    builder = ConsortiumBuilder()
    ignored_twice, other_system, null_system, wrong_case = (
        builder.copy("MUSIC") for _ in range(4)
    )
    for report, system_id, copy_id in [
        (MUSIC, NORTH, ignored_twice),
        (MUSIC, NORTH, ignored_twice),
        (MUSIC, SOUTH, other_system),
        (MUSIC, None, null_system),
        (MUSIC.upper(), NORTH, wrong_case),
        (MUSIC, NORTH, None),
    ]:
        builder.add(
            "ignore_list", report_name=report, system_id=system_id, copy_id=copy_id
        )
    folder = builder.write(tmp_path)
    assert_rows_equal(
        queries.all_findings(spark, folder).select("copy_id", "suppressed"),
        [
            (ignored_twice, True),
            (other_system, True),
            (null_system, False),
            (wrong_case, False),
        ],
    )
    assert_rows_equal(
        queries.suppress_by_system(spark, folder).select(
            "copy_id", "dismissed_elsewhere"
        ),
        [(other_system, True), (null_system, False), (wrong_case, False)],
    )


def test_cap_applies_after_suppression_and_sorts_null_dates_first(spark, tmp_path):
    builder = ConsortiumBuilder()
    dates = [
        datetime(2020, 1, 1),
        datetime(2024, 1, 1),
        None,
        datetime(2024, 1, 1),
        None,
    ]
    _, newer_id, dismissed_id, tied_id, undated_id = (
        builder.copy("LP", edit_date=date) for date in dates
    )
    south_copy_id = builder.copy("LP", circ_lib=SOUTH)
    builder.add("ignore_list", report_name=LARGE, system_id=NORTH, copy_id=dismissed_id)
    folder = builder.write(tmp_path)
    assert_rows_equal(
        queries.cap_per_system(spark, folder, cap=3).select(
            "system_id", "row_no", "copy_id"
        ),
        [
            (NORTH, 1, undated_id),
            (NORTH, 2, newer_id),
            (NORTH, 3, tied_id),
            (SOUTH, 1, south_copy_id),
        ],
    )
    capped_df = queries.large_print_item_on_other_bib(spark, folder, cap=1)
    assert_rows_equal(capped_df.select("copy_id"), [(undated_id,), (south_copy_id,)])


def test_custom_rule_flags_matching_copies(spark, tmp_path):
    builder = ConsortiumBuilder()
    misplaced_id = builder.copy(shelf="Children's Maps")
    builder.copy(shelf="Children's Maps", bib=builder.bib(["map"]))
    builder.copy(shelf="Children's Mapstore")
    rule = Rule(
        "map_on_other_bib",
        "NOT deleted AND $cue AND NOT $format",
        cues={
            "cue": Cue.on_shelf(Keywords(words=("children's maps",))),
            "format": Cue.on_format("map"),
        },
    )
    report_df = Audit(
        Catalog.from_folder(spark, builder.write(tmp_path)), rules=[rule]
    ).report_rows()
    assert_rows_equal(
        report_df.select("copy_id", "library_name"), [(misplaced_id, "Branch")]
    )


def test_rejects_duplicate_rule_names(spark, tangled):
    with pytest.raises(ValueError, match="different name"):
        Audit.from_folder(spark, tangled, [Rule("twin", "true"), Rule("twin", "false")])
