"""Check keyword predicates and their bitmasks against a Python reference on generated inputs."""

from string import ascii_lowercase

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfproof import Cue, Keywords
from shelfproof.functions.keywords import CueMasks
from shelfproof.functions.text import literal
from tests.support import assert_rows_equal, create_dataframe

# Use few letters so that matches are common, plus SQL and regex special characters.
ALPHABET = "aab .\n'\\${(é"
WORDS = st.lists(st.text(ALPHABET, min_size=1, max_size=2), min_size=1, max_size=2).map(
    tuple
)
TEXTS = st.lists(st.text(ALPHABET + "AB", max_size=6), min_size=40, max_size=60)


def matches(keywords: Keywords, text: str | None) -> bool | None:
    if text is None:
        return None
    padded = f" {text.lower()} "

    def find_boundary_chars(words):
        return [
            (padded[start - 1], padded[start + len(word)])
            for word in words
            for start in range(1, len(padded) - len(word))
            if padded.startswith(word, start)
        ]

    return not find_boundary_chars(keywords.unless) and (
        bool(find_boundary_chars(keywords.anywhere))
        or any(before == " " for before, _ in find_boundary_chars(keywords.leading))
        or any(
            set(chars).isdisjoint(ascii_lowercase)
            for chars in find_boundary_chars(keywords.words)
        )
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(WORDS, WORDS, TEXTS)
def test_keyword_predicates_and_masks_match_reference(spark, words, exclusions, texts):
    keyword_specs = [
        Keywords(anywhere=words),
        Keywords(leading=words),
        Keywords(words=words),
        Keywords(leading=words, words=exclusions[:1], unless=exclusions[1:]),
    ]
    cues, texts = [Cue(label=keywords) for keywords in keyword_specs], [None, *texts]
    masks = CueMasks(cues)
    labels_df = create_dataframe(
        spark, "call_number_label STRING", [(text,) for text in texts]
    )
    result_df = labels_df.selectExpr(
        "*", f"{masks.mask('label')} AS label_cues"
    ).selectExpr(
        "call_number_label", *(cue.found() for cue in cues), *map(masks.test, cues)
    )
    assert_rows_equal(
        result_df,
        [
            (text, *[matches(spec, text) for spec in keyword_specs] * 2)
            for text in texts
        ],
    )


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "\\'",
        "\\u0041\\n",
        "${spark.master}",
        "a\\%b_",
        "\0\r\n",
        "😀",
        "",
    ]
    assert_rows_equal(spark.range(1).selectExpr(*map(literal, texts)), [texts])
