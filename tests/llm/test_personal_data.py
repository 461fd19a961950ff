"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfproof.llm import queries
from shelfproof.llm.label_model import estimate_reliabilities
from shelfproof.llm.personal_data import (
    SpanClassifier,
    find_personal_data,
    build_candidate_table,
    redact,
)
from shelfproof.llm.pii_candidates import LOOSE_PATTERNS, STRICT_PATTERNS
from shelfproof.llm.pii_labelers import (
    AGAINST,
    GIVEN_NAMES,
    LABELERS,
    LabelingFunction,
    matches,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, stored

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_checksum(digits: str) -> int:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def reference_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, span: str) -> bool:
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return max(map(int, span.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and not luhn_checksum(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def generate_pii_text(seed: int) -> tuple[str, set]:
    """Return text containing three PII values and three hard negatives, plus the true PII spans."""
    rng = random.Random(seed)

    def random_chars(count: int, alphabet: str = "123456789") -> str:
        return "".join(rng.choices(alphabet, k=count))

    card = "4" + random_chars(14)
    account = random_chars(18)
    card += str(-luhn_checksum(card + "0") % 10)
    full_name = (
        f"{rng.choice(GIVEN_NAMES.split())} {random_chars(6, 'aelnorst')}".title()
    )
    positives = [
        ("email", "write to", f"{random_chars(5, 'abcd')} [at] mail [dot] org"),
        ("ip", "from host", f"2001:db8:{random_chars(4)}::{random_chars(2)}"),
        ("card", "my card is", ".".join(re.findall("....", card))),
        ("phone", "call", f"0{random_chars(3)} {random_chars(7)}"),
        ("phone", "or", f"({random_chars(3)}) 555-{random_chars(4)}"),
        (
            "national_id",
            "SSN:",
            f"1{random_chars(2)}-{random_chars(2)}-{random_chars(4)}",
        ),
        ("iban", "pay", f"DE{98 - int(account + '131400') % 97:02d}{account}"),
        ("secret", "api_key =", random_chars(32, "abcdef012345")),
        (
            "birth_date",
            "born on",
            f"19{random_chars(2)}-0{random_chars(1)}-1{random_chars(1)}",
        ),
        (
            "address",
            "near",
            f"{random_chars(2)} {random_chars(5, 'aelm').title()} Street",
        ),
        ("name", rng.choice(["with", "Dr.", "ask"]), full_name),
    ]
    hard_negatives = [
        (None, "order", random_chars(10)),
        (None, "tracking number", card[:-1] + str((int(card[-1]) + 1) % 10)),
        (None, "commit", random_chars(40, "abcdef012345")),
        (None, "at", f"1{random_chars(1)}:3{random_chars(1)}:0{random_chars(1)}"),
        (
            None,
            "published",
            f"20{random_chars(2)}-0{random_chars(1)}-1{random_chars(1)}",
        ),
        (None, "in", f"{random_chars(6, 'aelnorst').title()} University"),
        (
            None,
            "see",
            f"{random_chars(5, 'bikmuz')} {random_chars(7, 'bikmuz')}".title(),
        ),
        (
            None,
            "about",
            f"{random_chars(2)} {random_chars(3)} {random_chars(3)} people",
        ),
    ]
    text, spans = "", set()
    for kind, cue, value in rng.sample(positives, 3) + rng.sample(hard_negatives, 3):
        text += f"{generate_text(rng.random(), 12, 'south')} {cue} {value} "
        spans.add((kind, len(text) - len(value) - 1, len(text) - 1))
    return text, {span for span in spans if span[0]}


def generate_pii_documents(spark, seeds):
    return documents(
        spark, [(seed, generate_pii_text(seed)[0], None) for seed in seeds]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    labelers = [
        *LABELERS,
        LabelingFunction(
            "whim", "email ip card national_id", AGAINST, matches("[a1]$")
        ),
    ]
    candidates_df = build_candidate_table(
        generate_pii_documents(spark, range(600)), labelers
    )
    return SpanClassifier.fit(candidates_df, labelers)


pieces = [
    *"a_.@+- (é0",
    "25",
    "256",
    ".1",
    "b.c",
    "4242",
    "4242424242424242",
    "+1 555 010",
    "٣",
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(pieces), max_size=25).map("".join))
def test_strict_patterns_return_valid_leftmost_matches(text):
    actual = [
        (kind, *span)
        for kind, _, matcher in STRICT_PATTERNS
        for span in matcher.spans(text)
    ]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    "piece", ["a", "7", "a.", "1.", "1 ", "a@", "a:", "+1 ", "Aa ", "a dot "]
)
def test_patterns_avoid_catastrophic_backtracking(piece):
    start_time = time.process_time()
    for _, _, matcher in STRICT_PATTERNS + LOOSE_PATTERNS:
        list(matcher.spans(piece * 100_000))
    assert time.process_time() - start_time < 5


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < [0.3, 0.5, 0.9, 0.9, 0.4]
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


def test_conflicting_labeler_gets_low_reliability(classifier):
    assert (
        classifier.reliabilities["whim"]
        < 0.6
        < 0.9
        < classifier.reliabilities["card_cue"]
    )


def test_classifier_has_high_precision_and_recall_on_held_out_spans(spark, classifier):
    seeds = range(1000, 1300)
    rows = (
        generate_pii_documents(spark, seeds)
        .select("doc_id", classifier.spans("text"))
        .collect()
    )
    predicted = {
        (doc_id, *span[:3]) for doc_id, spans in rows for span in spans if not span.base
    }
    expected = {(seed, *span) for seed in seeds for span in generate_pii_text(seed)[1]}
    assert len(predicted & expected) >= 0.98 * max(len(predicted), len(expected))


def test_classifier_generalizes_to_names_unknown_to_labelers(spark):
    positives = [
        f"interview with {name.title()} Zorvath today" for name in GIVEN_NAMES.split()
    ]
    negatives = [
        f"made of {generate_text(n, 2).replace('.', '').title()} mostly"
        for n in range(200)
    ]
    texts = ["interview with Quillon Zorvath today", *negatives, *positives]
    spans_df = find_personal_data(
        documents(spark, [(*row, None) for row in enumerate(texts)])
    )
    flagged_df = spans_df.filter("size(spans) > 0").select("doc_id")
    assert_rows_equal(
        flagged_df,
        [(doc_id,) for doc_id, text in enumerate(texts) if "Zorvath" in text],
    )


def test_redaction_replaces_only_pii_spans(spark, classifier):
    cases = [
        (
            "😀 a@b.example, Dr. Anna Maria Weber, 1.2.3.4",
            "😀 [EMAIL], Dr. [NAME], [IP]",
        ),
        ("+1 (202) 555-0100 192.168.100.200", "[PHONE] [IP]"),
        ("version 2.0 of the Public License", "version 2.0 of the Public License"),
        (None, None),
        ("", ""),
    ]
    input_df, expected_df = (
        documents(spark, [(1, text, "x") for text in texts]) for texts in zip(*cases)
    )
    assert_rows_equal(redact(input_df, classifier), expected_df.collect())


def test_edge_case_rows_yield_exactly_their_base_spans(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"{EDGE_CASE_ROWS[7][1]} 😀 noreply@a.b_c@d.e 0001.2.3.4", None)] * 2,
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    actual = [(row.doc_id, *(span[:3] for span in row.spans)) for row in results]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *reference_spans(text)) for doc_id, text, _ in rows), key=str
    )


def test_handles_empty_input_and_no_candidates(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
    assert find_personal_data(documents(spark, [(1, "word", None)])).collect() == [
        (1, [])
    ]


def test_sample_corpus_retains_base_spans_and_plain_prose_is_not_flagged(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in stored(sample, "documents")}
    rows = queries.personal_data_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert not spans or re.search(r"@|\d{3}|\d\.\d+\.\d", texts[doc_id])
