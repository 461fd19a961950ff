"""Check the parsed MARC jobs against a brute-force reference that uses a different XML API.

The malformed and malicious records in these tests are synthetic.
"""

import re
import unicodedata
from collections import Counter
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from shelfproof import Catalog
from shelfproof.quality import queries
from shelfproof.quality.records import parse_and_store, explode_subfields
from tests.support import (
    ConsortiumBuilder,
    assert_rows_equal,
    datafield,
    reference_connected_components,
    stored,
)


@pytest.fixture(params=["sample", "tangled"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_root(marc):
    try:
        document = minidom.parseString(marc or "")
    except ExpatError:
        return None
    return None if document.doctype else document.documentElement


def children(element, name):
    return [child for child in element.childNodes if child.nodeName == name]


def text_of(node):
    return node.nodeValue or "".join(map(text_of, node.childNodes))


def get_attributes(element, *names):
    return [
        element.getAttribute(name) if element.hasAttribute(name) else None
        for name in names
    ]


def reference_subfields(marc):
    root = parse_root(marc)
    for field_no, field in enumerate(children(root, "datafield") if root else [], 1):
        for subfield_no, subfield in enumerate(children(field, "subfield"), 1):
            attributes = get_attributes(field, "tag", "ind1", "ind2") + get_attributes(
                subfield, "code"
            )
            yield field_no, subfield_no, *attributes, text_of(subfield)


def texts(marc, tag):
    return [
        row[-1] for row in reference_subfields(marc) if (row[2], row[5]) == (tag, "a")
    ]


def reference_problems(marc):
    if not (root := parse_root(marc)):
        return ["ill_formed" if marc else "missing"]
    control_fields = children(root, "controlfield")
    fixed_fields = [
        field for field in control_fields if field.getAttribute("tag") == "008"
    ]
    headers = [
        get_attributes(field, "tag", "ind1", "ind2")
        for field in children(root, "datafield")
    ]
    link_tag = '<datafield tag="856" ind1="4" ind2="0">'
    checks = {
        "bad_leader": [len(text_of(leader)) for leader in children(root, "leader")]
        != [24],
        "bad_008": [len(text_of(field)) for field in fixed_fields] != [40],
        "no_title": not texts(marc, "245"),
        "hidden_link": ["856", "4", "0"] in headers and link_tag not in marc.lower(),
    }
    return [problem for problem, applies in checks.items() if applies]


def test_subfields_match_reference(spark, folder):
    bibs = stored(folder, "record_entry")
    expected_rows = [
        (bib["id"], *row) for bib in bibs for row in reference_subfields(bib["marc"])
    ]
    assert_rows_equal(queries.marc_subfields(spark, folder), expected_rows)


def test_validation_matches_reference(spark, folder):
    live_bibs = [
        bib for bib in stored(folder, "record_entry") if bib["deleted"] is False
    ]
    expected_rows = [
        (bib["id"], problem)
        for bib in live_bibs
        for problem in reference_problems(bib["marc"])
    ]
    assert_rows_equal(queries.marc_validation(spark, folder), expected_rows)


def test_duplicate_groups_match_reference(spark, folder):
    def extract_isbns(marc):
        prefixes = (
            re.match("[0-9X-]*", text.lstrip(" ").upper())[0]
            for text in texts(marc, "020")
        )
        return {
            isbn
            for prefix in prefixes
            if len(isbn := prefix.replace("-", "")) in (10, 13)
        }

    bibs = stored(folder, "record_entry")
    isbns_by_bib = {
        bib["id"]: extract_isbns(bib["marc"]) for bib in bibs if bib["id"] > 0
    }
    edges = [
        (a, b)
        for a, b in combinations(isbns_by_bib, 2)
        if isbns_by_bib[a] & isbns_by_bib[b]
    ]
    groups = reference_connected_components(edges)
    sizes = Counter(groups.values())
    assert max(sizes.values()) > 2
    expected_rows = [
        (bib_id, group_id, sizes[group_id]) for bib_id, group_id in groups.items()
    ]
    assert_rows_equal(queries.duplicate_bib_groups(spark, folder), expected_rows)


def test_quarantines_invalid_records_and_parses_edge_cases(spark, tmp_path):
    title = datafield("245", "T")
    invalid_records = {
        None: "missing",
        "": "missing",
        " ": "ill_formed",
        f"<record>{title}</record><record/>": "ill_formed",
        f"<record>{datafield('245', '&nbsp;')}</record>": "ill_formed",
        f"<record>{title}\0</record>": "ill_formed",
        f'<!DOCTYPE r [<!ENTITY e SYSTEM "file:///none">]><r>{title}</r>': "ill_formed",
    }
    valid_records = {
        f"<record><!-- <!DOCTYPE x> -->{title}</record>": "T",
        f'<?xml version="1.0" encoding="latin-1"?><r xmlns="u">{datafield("245", "é")}</r>': "é",
        f"<r>{datafield('245', ' a<i>b</i><![CDATA[<&]]>&#x1F600;&lt; ')}</r>": " ab<&😀< ",
        f"<r><wrapped>{title}</wrapped>{title.upper()}{datafield('245', '')}</r>": "",
    }
    builder = ConsortiumBuilder()
    expected_errors = [
        (builder.bib(marc=marc), error) for marc, error in invalid_records.items()
    ]
    expected_subfields = [
        (builder.bib(marc=marc), 1, content) for marc, content in valid_records.items()
    ]
    catalog = Catalog.from_folder(spark, builder.write(tmp_path))
    parsed_df, quarantined_df = parse_and_store(catalog.bibs, tmp_path)
    assert_rows_equal(quarantined_df, expected_errors)
    assert_rows_equal(
        explode_subfields(parsed_df).select("bib_id", "field_no", "content"),
        expected_subfields,
    )
