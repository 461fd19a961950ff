"""Tests for rule-based quality filtering. The low-quality texts defined here are synthetic."""

import math
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from shelfproof.llm import queries
from shelfproof.llm.quality_rules import (
    filter_by_quality,
    build_language_references,
    compute_quality_signals,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    in_order,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal

CLEAN_CORPUS = generate_corpus(20)


def plain_measures(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def char_class(char: str) -> str:
    if char in " \t\n\x0b\x0c\r":
        return "space"
    if char in ".,;:!?'\"()-":
        return "punctuation"
    return {"Ll": "small", "Lu": "capital", "Nd": "digit"}.get(
        unicodedata.category(char), "other"
    )


def plain_distance(a: Counter, b: Counter) -> float:
    prob_pairs = [(a[key] / a.total(), b[key] / b.total()) for key in a | b]
    terms = (x * math.log2(2 * x / (p + q)) for p, q in prob_pairs for x in (p, q) if x)
    return math.sqrt(sum(terms) / 2)


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        documents(spark, CLEAN_CORPUS + EDGE_CASE_ROWS[:2] + [EDGE_CASE_ROWS[6]])
    )


def test_quality_signals_match_reference_implementation(spark, references):
    unique_words = [f"w{n}" for n in range(40)]
    texts = ["a a a a a", "a a a a a a", "a b c d e x a b c d e f b c d e f"]
    texts.append("ab c d e f a bc d e f")
    texts += [" ".join([*"abcde", *unique_words[:n], *"abcde"]) for n in (39, 40)]
    rows = EDGE_CASE_ROWS + [(n, text, "north") for n, text in enumerate(texts)]
    signals_df = compute_quality_signals(documents(spark, rows), references)
    assert_rows_equal(
        signals_df.select(signals_df.columns[:7]),
        [(doc_id, *plain_measures(t)) for doc_id, t, _ in rows],
    )
    assert signals_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_jensen_shannon_distances_use_language_wide_distributions(spark, references):
    reference_texts = [text for _, text, lang in CLEAN_CORPUS if lang == "south"]
    word_counts = Counter(
        word for text in reference_texts for word in split_words(text)
    )
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:20]

    def build_histograms(texts):
        words = (
            word if word in top_words else None
            for text in texts
            for word in split_words(text)
        )
        return Counter(map(char_class, "".join(texts))), Counter(words)

    texts = [
        generate_text(1, 50, "south"),
        'ÉE 12, "ou" it\'s (fy) a-b #\n',
        generate_text(2, 50, "east"),
    ]
    signals_df = compute_quality_signals(
        documents(spark, [(*r, "south") for r in enumerate(texts)]), references
    )
    for row, text in zip(in_order(signals_df.collect()), texts, strict=True):
        expected = map(
            plain_distance, build_histograms([text]), build_histograms(reference_texts)
        )
        assert row[-2:] == pytest.approx(tuple(expected))


def test_filter_drops_low_quality_but_keeps_short_texts_and_unknown_languages(
    spark, references
):
    words = generate_text("junk", 200).split()
    low_quality_texts = [
        " | ".join(words),
        "### ".join(words),
        " ".join(words).upper(),
        generate_text(5, 200, "east"),
    ]
    accepted_rows = [
        *generate_corpus(30)[60:],
        *EDGE_CASE_ROWS[-6:],
        (700, generate_text(6, 12, "east"), "north"),
    ]
    accepted_rows += [
        (701, low_quality_texts[0], None),
        (702, low_quality_texts[0], "rare"),
    ]
    rejected_rows = EDGE_CASE_ROWS[:6] + [
        (n, text, "north") for n, text in enumerate(low_quality_texts)
    ]
    docs = documents(spark, accepted_rows + rejected_rows)
    filtered_df = filter_by_quality(docs, references)
    assert_rows_equal(filtered_df, documents(spark, accepted_rows).collect())
    plan = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("array_remove(split(") == 1
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "hashpartitioning")
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert compute_quality_signals(
        empty_df, build_language_references(empty_df)
    ).isEmpty()


def test_sample_corpus_signals_are_exact_and_filter_agrees_with_labels(spark, sample):
    signals = queries.divergence_quality(spark, sample).toPandas()
    rows = signals.merge(pd.read_parquet(f"{sample}/documents.parquet"))
    assert list(rows.iloc[:, 1:7].itertuples(index=False)) == list(
        rows.text.map(plain_measures)
    )
    rows = rows[~rows.base_failed].merge(pd.read_parquet(f"{sample}/labels.parquet"))
    assert rows.kept[rows.quality == 1].mean() >= 0.99
    assert rows.kept[rows.quality == 0].mean() <= 0.15
