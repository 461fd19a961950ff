import hashlib
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfproof.llm import queries
from shelfproof.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    index_texts,
    restore_texts,
)
from shelfproof.llm.rank_index import boundary_offset, fit_segments, predicted_offset
from shelfproof.operators.lineage import checkpoint_to_parquet
from tests.llm.support import EDGE_CASE_ROWS, generate_corpus, documents, generate_text
from tests.support import assert_rows_equal, stored

UNIT_PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "line": "[^\n]*\n|[^\n]+"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling_example(
    doc_id, text, config=InfillingConfig(), unit="token"
) -> tuple:
    units = re.findall(UNIT_PATTERNS[unit], text := text or "")
    hash_values = [
        int(chunk, 16)
        for chunk in re.findall(".{8}", sha256(f"{config.seed}:{doc_id}"))
    ]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = ["".join(part) for part in (units[:start], units[end:], units[start:end])]
    tagged_parts = dict(zip("psm", map(str.__add__, config.sentinels, parts)))
    mode = "spm" if hash_values[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        mode,
        len(parts[0]),
        len(parts[2]),
        "".join(map(tagged_parts.get, mode)),
        text,
    )


gaps = st.lists(st.integers(1, 9) | st.integers(1, 10**6), max_size=200)


@given(st.lists(gaps, min_size=1, max_size=5), st.sampled_from([0, 1, 8, 127]))
def test_segments_respect_error_bound_and_residuals_restore_exact_values(
    sequences, max_error
):
    values = np.concatenate(
        [list(accumulate(deltas, initial=0)) for deltas in sequences]
    )
    lengths = np.array([len(deltas) + 1 for deltas in sequences])
    starts, slopes, residuals = fit_segments(values, lengths, max_error)
    segment_ids = np.searchsorted(starts, np.arange(len(values)), "right") - 1
    predicted = values[starts[segment_ids]] + np.floor(
        slopes[segment_ids] * (np.arange(len(values)) - starts[segment_ids])
    )
    assert (
        np.abs(residuals).max() <= max_error and (predicted + residuals == values).all()
    )
    assert set(np.cumsum(lengths) - lengths) <= set(starts)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_boundary_offsets_are_exact_and_predictions_respect_error_bound(spark, unit):
    texts = [text for _, text, _ in EDGE_CASE_ROWS[:7]] + [
        "\n",
        "@[`{Zz",
        f"{generate_text(1)} {'x' * 900}\n!",
    ]
    indexed = index_texts(
        documents(spark, [(*row, None) for row in enumerate(texts)]), unit, 3
    )
    index, rank = F.col("index"), F.col("rank")
    actual = indexed.selectExpr(
        "*", "explode(sequence(-1, index.n + 1)) AS rank"
    ).withColumns(
        {"exact": boundary_offset(index, rank), "guess": predicted_offset(index, rank)}
    )
    expected = [
        (doc_id, *boundary)
        for doc_id, units in enumerate(
            re.findall(UNIT_PATTERNS[unit], text or "") for text in texts
        )
        for boundary in enumerate(accumulate(map(len, units), initial=0))
    ]
    assert_rows_equal(actual.select("doc_id", "rank", "exact").dropna(), expected)
    assert 0 < actual.selectExpr("max(abs(exact - guess))").first()[0] <= 3


def test_prose_needs_few_segments(spark):
    index = index_texts(documents(spark, EDGE_CASE_ROWS[7:8])).first()["index"]
    assert (
        1 < len(index.segments) < index.n / 500 and len(index.residuals) == index.n + 1
    )


def test_edge_case_rows_match_reference_and_round_trip(spark):
    sentinel_like_texts = [
        "a<P>b",
        "<S>",
        "x<M",
        "<<P<S<M>"[:-1] + "<",
        "P>S>M><",
        "😀é<",
        ">",
    ]
    rows = (
        EDGE_CASE_ROWS
        + generate_corpus(10)
        + [(doc_id, text, None) for text in sentinel_like_texts for doc_id in range(30)]
    )
    expected = [reference_infilling_example(doc_id, text) for doc_id, text, _ in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in expected
    }
    assert_rows_equal(
        restore_texts(fill_in_middle(index_texts(documents(spark, rows)))), expected
    )


def test_infilling_from_stored_index_needs_no_python_udf_or_shuffle(spark):
    rows = [
        (doc_id, text.replace(". ", ".\n"), lang)
        for doc_id, text, lang in generate_corpus(10)
    ]
    indexed = checkpoint_to_parquet(index_texts(documents(spark, rows), "line"))
    config = InfillingConfig(7, 100, 50, ("<|pre|>", "[suf]", "\\mid"))
    actual = restore_texts(fill_in_middle(indexed, config), config)
    assert_rows_equal(
        actual,
        [
            reference_infilling_example(doc_id, text, config, "line")
            for doc_id, text, _ in rows
        ],
    )
    assert not re.search(
        "Python|Exchange", actual._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "b", "a"), ("", "b", "c"), ("|p|", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError):
        InfillingConfig(sentinels=sentinels)


def test_handles_empty_corpus(spark):
    assert restore_texts(fill_in_middle(index_texts(documents(spark, [])))).isEmpty()


def test_sample_corpus_matches_reference(spark, sample):
    examples = (
        reference_infilling_example(row["doc_id"], row["text"])
        for row in stored(sample, "documents")
    )
    expected = [
        (*metadata, sha256(output), sha256(text))
        for *metadata, output, text in examples
    ]
    assert_rows_equal(queries.infilling_examples(spark, sample), expected)
