"""Extract candidate PII spans from text, along with their surrounding context.

Strict patterns with a validator find the ``base`` spans, which are always accepted. Loose patterns
generate additional candidates for the labelers to vote on. Every pattern runs in linear time.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CONTEXT_CHARS = 40

_CANDIDATES_SCHEMA = """ARRAY<STRUCT<kind: STRING, start: INT, end: INT, base: BOOLEAN, text: STRING,
    before: STRING, after: STRING>>"""


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def _is_ipv4_address(span: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))


def _is_card_number(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


class StrictPattern(NamedTuple):
    """A pattern that yields the spans of leftmost matches that pass the ``valid`` check.

    It starts with a run of the character class ``lead`` and is not retried within a failed run.
    """

    lead: str
    rest: str
    valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        match_regex = re.compile(self.lead + self.rest)
        search_regex = re.compile(
            f"(?<!{self.lead}){match_regex.pattern}" if self.lead else match_regex
        )
        pos = 0
        while match := match_regex.match(text, pos) or search_regex.search(text, pos):
            pos = match.end()
            if self.valid(match[0]):
                yield match.span()


class LoosePattern(NamedTuple):
    """A pattern that is tried at the start of every word, so its matches may overlap."""

    pattern: str

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(
            rf"(?<![\w.:+-])(?=({self.pattern})(?![\w@]|[.:-]\d))", text
        )
        return (match.span(1) for match in matches)


_CAPITALISED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]++"
_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# Each entry is (span kind, cheap prefilter regex the text must match, span matcher).
STRICT_PATTERNS = [
    (
        "email",
        "@",
        StrictPattern("[A-Za-z0-9._%+-]", r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ),
    ("ip", r"\d", StrictPattern("[0-9]", r"++(?:\.[0-9]++){3}", _is_ipv4_address)),
    ("card", r"\d", StrictPattern("", "[0-9](?:[ -]?[0-9])++", _is_card_number)),
    ("phone", r"\d", StrictPattern("", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number)),
]
LOOSE_PATTERNS = [
    (
        "email",
        r"@|[\[(](at|dot)[\])]| dot ",
        LoosePattern(rf"[\w.+-]++{_AT}(?:[\w-]++{_DOT}){{1,6}}\w++"),
    ),
    (
        "ip",
        ":[0-9A-Fa-f]*:",
        LoosePattern("(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
    ),
    (
        "card",
        r"\d",
        LoosePattern(
            "[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5}"
        ),
    ),
    (
        "phone",
        r"\d",
        LoosePattern(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{3,4}[ .-]?\d{3,4}"
        ),
    ),
    ("national_id", r"\d", LoosePattern("[0-9]{3}-[0-9]{2}-[0-9]{4}")),
    (
        "iban",
        r"\d",
        LoosePattern("[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
    ),
    (
        "secret",
        r"\d",
        LoosePattern("(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"),
    ),
    ("birth_date", r"\d", LoosePattern(r"\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d")),
    (
        "address",
        r"\d",
        LoosePattern(rf"\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"),
    ),
    (
        "name",
        "[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        LoosePattern(f"{_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN}"),
    ),
]
BASE_KINDS = [kind for kind, _, _ in STRICT_PATTERNS]
KINDS = [kind for kind, _, _ in LOOSE_PATTERNS]


def candidates(text: Column | str) -> Column:
    """Return all candidate spans in ``text``, sorted by kind and then by ``start``.

    Offsets are in code points, and a null text has no spans. Loose matches that are fully covered
    by base spans are dropped.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))
    prefilters = sorted(
        {prefilter for _, prefilter, _ in STRICT_PATTERNS + LOOSE_PATTERNS}
    )

    @F.arrow_udf(_CANDIDATES_SCHEMA)
    def extract_candidates(texts: pa.Array) -> pa.Array:
        prefilter_flags = zip(
            *(
                pc.match_substring_regex(texts, prefilter).to_pylist()
                for prefilter in prefilters
            )
        )
        spans_per_text = (
            (
                _candidates(text.as_py(), dict(zip(prefilters, flags)))
                if any(flags)
                else []
            )
            for text, flags in zip(texts, prefilter_flags)
        )
        return pa.array(spans_per_text, arrow_type, size=len(texts))

    return extract_candidates(text)


def _candidates(text: str, prefilter_hits: dict[str, bool]) -> list[tuple]:
    def find_spans(patterns: list[tuple]) -> list[tuple]:
        matchers = (
            (kind, matcher)
            for kind, prefilter, matcher in patterns
            if prefilter_hits[prefilter]
        )
        return [
            (kind, *span) for kind, matcher in matchers for span in matcher.spans(text)
        ]

    spans, base_mask = [
        (*span, True) for span in find_spans(STRICT_PATTERNS)
    ], bytearray(len(text))
    for _, start, end, _ in spans:
        base_mask[start:end] = b"\1" * (end - start)
    spans += [
        (*span, False)
        for span in find_spans(LOOSE_PATTERNS)
        if 0 in base_mask[span[1] : span[2]]
    ]
    spans.sort(key=lambda span: (KINDS.index(span[0]), span))
    return [
        (kind, start, end, is_base, text[start:end])
        + (text[max(start - CONTEXT_CHARS, 0) : start], text[end : end + CONTEXT_CHARS])
        for kind, start, end, is_base in spans
    ]
