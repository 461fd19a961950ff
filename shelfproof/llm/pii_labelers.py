"""Heuristic labeling functions that vote on whether a span is PII by pattern, gazetteer or context.

Individual labelers may be noisy. Each is a SQL predicate on a candidate and abstains unless true.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfproof.llm.pii_candidates import BASE_KINDS

FOR, AGAINST = 1, -1

# Common given names and family names in English, Spanish, French and German.
GIVEN_NAMES = """alice ana andrea andreas anna anne antonio barbara carlos carmen charles claire
    daniel david elena elizabeth emily emma francisco george hans isabel james jane javier jean
    jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa luis manuel maria
    marie mary maría matthew michael michel monika nicolas patricia paul peter petra philippe pierre
    richard robert sabine sarah sophie stefan susan thomas william wolfgang"""
FAMILY_NAMES = """anderson becker bernard brown davis dubois durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones laurent lefebvre leroy lopez lópez martin martínez meyer
    miller moore moreau müller pérez rodríguez schmidt schneider schulz smith sánchez taylor
    thompson wagner weber williams wilson"""
# Street suffixes, and words that indicate an organisation, place, work or greeting, not a person.
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace"
)
NON_PERSON_WORDS = """airport bank church city college company county court dear foundation group
    hello hospital inc institute lake library license ltd museum national new north park press
    public river saint san school south states the this united university"""
# Issuer prefixes of the major card networks, and API key prefixes of well-known services.
ISSUER_PREFIXES = "2[2-7]|3[4-8]|4|5[1-5]|6011|62|65"
KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"


class LabelingFunction(NamedTuple):
    """A rule that emits ``vote`` for candidates of its space-separated ``kinds`` that satisfy ``holds``."""

    name: str
    kinds: str
    vote: int
    holds: Callable[[Column], Column]

    def votes_on(self, span: Column) -> Column:
        """Return whether this labeler votes on the candidate."""
        return span["kind"].isin(self.kinds.split()) & self.holds(span)


def matches(pattern: str) -> Callable[[Column], Column]:
    """Build a predicate for spans that contain a match of ``pattern``."""
    return lambda span: span["text"].rlike(pattern)


def listed(words: str, template: str = r"\b{}\b") -> Callable[[Column], Column]:
    """Build a case-insensitive predicate that matches any of ``words`` within the regex ``template``."""
    return matches("(?iU)" + template.format(_regex_alternation(words)))


def preceded_by(words: str, within: int = 3) -> Callable[[Column], Column]:
    """Build a case-insensitive predicate for any of ``words`` up to ``within`` words before the span."""
    word_char = r"[\p{L}\p{N}]"
    separator = r"[^\p{L}\p{N}]"
    pattern = rf"(?iu)(?<!{word_char}){_regex_alternation(words)}(?:{separator}++{word_char}++){{0,{within - 1}}}{separator}*+$"
    return lambda span: span["before"].rlike(pattern)


def followed_by(words: str) -> Callable[[Column], Column]:
    """Build a case-insensitive predicate for any of ``words`` directly after the span."""
    return lambda span: span["after"].rlike(rf"(?iU)^\s*{_regex_alternation(words)}\b")


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _passes_luhn(span: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(span["text"], "[^0-9]", ""))


def _has_issuer_prefix(span: Column) -> Column:
    return span["text"].rlike(f"^(?:{ISSUER_PREFIXES})")


def _passes_mod_97(span: Column) -> Column:
    """Validate the IBAN checksum (ISO 13616), mapping letters to the values 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(span["text"], "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("([A-Z0-9])")),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


_NUMERIC_KINDS = "card phone national_id"

PATTERN_LABELERS = [
    LabelingFunction(
        "strict_pattern", " ".join(BASE_KINDS), FOR, lambda span: span["base"]
    ),
    LabelingFunction("marked_at", "email", FOR, matches(r"@|[\[(]at[\])]")),
    LabelingFunction(
        "full_ipv6", "ip", FOR, matches(r"^(?:\w+:){7}\w+$|^\w{4}:(?:\w+:)*:")
    ),
    LabelingFunction("time_of_day", "ip", AGAINST, matches(r"^\d\d?(?::\d\d)+$")),
    LabelingFunction("luhn_passes", "card", FOR, _passes_luhn),
    LabelingFunction("luhn_fails", "card", AGAINST, lambda span: ~_passes_luhn(span)),
    LabelingFunction(
        "dialling_layout", "phone", FOR, matches(r"^[+(]|^\d{3}([.-])\d{3}\1\d{4}$")
    ),
    LabelingFunction(
        "thousands", "phone", AGAINST, matches(r"^\d{1,3}(?:[ .]\d{3})+$")
    ),
    LabelingFunction(
        "one_digit", _NUMERIC_KINDS, AGAINST, matches(r"^\D*(\d)(?:\D*+\1)++$")
    ),
    LabelingFunction(
        "issued_range",
        "national_id",
        FOR,
        matches(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)"),
    ),
    LabelingFunction("mod_97_passes", "iban", FOR, _passes_mod_97),
    LabelingFunction(
        "uuid", "secret", AGAINST, matches(r"^\w{8}(?:-\w{4}){3}-\w{12}$")
    ),
    LabelingFunction("same_word_twice", "name", AGAINST, matches(r"^(\S+) \1$")),
]
GAZETTEER_LABELERS = [
    LabelingFunction(
        "top_level_domain",
        "email",
        FOR,
        listed("com de edu es fr net org uk", r"\b{}$"),
    ),
    LabelingFunction(
        "role_mailbox",
        "email",
        AGAINST,
        listed("admin info noreply sales support", r"^{}\b"),
    ),
    LabelingFunction(
        "issued_card",
        "card",
        FOR,
        lambda span: _has_issuer_prefix(span) & _passes_luhn(span),
    ),
    LabelingFunction(
        "unknown_issuer", "card", AGAINST, lambda span: ~_has_issuer_prefix(span)
    ),
    LabelingFunction("service_key", "secret", FOR, matches(f"^(?:{KEY_PREFIXES})")),
    LabelingFunction("street_word", "address", FOR, listed(STREET_WORDS)),
    LabelingFunction("given_name", "name", FOR, listed(GIVEN_NAMES, "^{} ")),
    LabelingFunction("family_name", "name", FOR, listed(FAMILY_NAMES, " {}$")),
    LabelingFunction(
        "impersonal_word", "name", AGAINST, listed(f"{NON_PERSON_WORDS} {STREET_WORDS}")
    ),
]
CONTEXT_LABELERS = [
    LabelingFunction(
        "mail_cue", "email", FOR, preceded_by("contact email mail reach write")
    ),
    LabelingFunction(
        "host_cue", "ip", FOR, preceded_by("address client host ip login")
    ),
    LabelingFunction(
        "version_cue", "ip", AGAINST, preceded_by("build release section version", 1)
    ),
    LabelingFunction(
        "card_cue",
        "card",
        FOR,
        preceded_by("amex card carte karte mastercard tarjeta visa"),
    ),
    LabelingFunction(
        "phone_cue",
        "phone",
        FOR,
        preceded_by("call cell fax mobile phone tel telefon telephone"),
    ),
    LabelingFunction(
        "serial_cue",
        _NUMERIC_KINDS,
        AGAINST,
        preceded_by("invoice isbn order part serial tracking", 2),
    ),
    LabelingFunction(
        "unit_follows",
        _NUMERIC_KINDS,
        AGAINST,
        followed_by("bytes dollars euros km people views"),
    ),
    LabelingFunction(
        "id_cue", "national_id", FOR, preceded_by("security ssn taxpayer")
    ),
    LabelingFunction(
        "account_cue", "iban", FOR, preceded_by("account compte cuenta iban konto")
    ),
    LabelingFunction(
        "secret_cue",
        "secret",
        FOR,
        preceded_by("apikey bearer key password secret token", 2),
    ),
    LabelingFunction(
        "digest_cue",
        "secret",
        AGAINST,
        preceded_by("checksum commit digest hash md5 sha256", 2),
    ),
    LabelingFunction(
        "birth_cue",
        "birth_date",
        FOR,
        preceded_by("birth birthday born dob geboren nacido née"),
    ),
    LabelingFunction(
        "event_cue",
        "birth_date",
        AGAINST,
        preceded_by("due posted published released updated"),
    ),
    LabelingFunction(
        "home_cue", "address", FOR, preceded_by("address live lives resides ship")
    ),
    LabelingFunction(
        "title_cue",
        "name",
        FOR,
        preceded_by("dear dr frau herr mme mr mrs ms prof sr sra", 1),
    ),
    LabelingFunction(
        "name_cue", "name", FOR, preceded_by("name patient regards signed sincerely", 2)
    ),
    LabelingFunction(
        "speech_follows", "name", FOR, followed_by("lives replied said says told wrote")
    ),
    LabelingFunction(
        "place_follows",
        "name",
        AGAINST,
        followed_by(f"{STREET_WORDS} college inc university"),
    ),
]
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
