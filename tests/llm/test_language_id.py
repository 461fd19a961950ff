import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from shelfproof.llm import queries
from shelfproof.llm.language_id import (
    NGRAM_ORDERS,
    DEFAULT_MIN_SCORE,
    fit_calibrated,
    fit_filters,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    in_order,
    generate_text,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def filters(spark):
    return fit_filters(
        documents(spark, generate_corpus(10) + EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[-6:])
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, filters):
    mixed_language_row = (
        500,
        f"{generate_text(1, 300, 'south')} {generate_text(2, 2000, 'east')}".upper(),
        "east",
    )
    rows = [*generate_corpus(30, 8)[30:], mixed_language_row]
    mislabelled_docs = documents(
        spark, [(doc_id, text, "north") for doc_id, text, _ in rows]
    )
    predictions = identify_languages(mislabelled_docs, filters)
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*EDGE_CASE_ROWS, (1, "12 ?! 😀 ́", None), (2, "ω", None)]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        row for row in predictions if row.lang_pred not in filters.languages
    ]
    assert in_order(undetermined) == [
        (doc_id, "und", 0) for doc_id in (1, 9001, 9002, 9003)
    ]
    assert (2, filters.languages[0], 0) in predictions


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark):
    rng = random.Random(0)
    noise = " ".join("".join(rng.choices("bcfghjqvwxz", k=6)) for _ in range(900))
    filters = fit_filters(
        documents(spark, [(1, noise, "crowded"), (2, generate_text(2, 12), "north")]),
        None,
        slot_bits=12,
    )
    assert filters.false_positive_rates()[0] > 0.7
    (row,) = identify_languages(
        documents(spark, [(3, generate_text(3, 500), None)]), filters
    ).collect()
    assert row.lang_pred == "north" and row.score < 0.7


def test_supports_more_than_eight_languages(spark):
    rows = [(n, f"{chr(0x4E00 + n) * 6} " * 3, f"l{n}") for n in range(700)]
    predictions = identify_languages(
        documents(spark, rows), fit_filters(documents(spark, rows), None)
    )
    assert_rows_equal(predictions, [(doc_id, lang, 1.0) for doc_id, _, lang in rows])


def test_filtering_keeps_rows_unchanged(spark, filters):
    valid_rows = [*generate_corpus(1), *EDGE_CASE_ROWS[-6:]]
    docs = documents(
        spark, [*valid_rows, *EDGE_CASE_ROWS[:3], (7, "ξένη γλώσσα εδώ", "north")]
    )
    min_scores = dict.fromkeys(filters.languages, 0.3)
    assert_rows_equal(
        filter_by_language(docs, filters, min_scores),
        documents(spark, valid_rows).collect(),
    )
    assert_rows_equal(
        filter_by_language(docs, filters, {"east": 0.3}).select("doc_id"), [(2,)]
    )


def test_calibrated_thresholds_keep_large_script_texts_and_drop_unknown_languages(
    spark,
):
    rng = random.Random(0)
    script_chars = [chr(0x4E00 + n) for n in range(3500)]
    large_script_rows = [
        (1000 + n, "".join(rng.choices(script_chars, k=150)), "large")
        for n in range(6000)
    ]
    valid_rows = [
        *large_script_rows,
        *generate_corpus(30),
        (900, "ξένη γλώσσα εδώ", "lone"),
    ]
    letter_substitutions = str.maketrans("katimorupensld", "torkusamilopen")
    unknown_language_rows = [
        (-n, text, lang)
        for n, lang in enumerate([None, None, None, None, None, "large"], 1)
        for text in (
            generate_text(n).translate(letter_substitutions),
            "".join(rng.choices("אבגדהוזח ", k=200)),
        )
    ]
    docs = documents(spark, valid_rows + unknown_language_rows[:-2])
    filters, min_scores = fit_calibrated(docs)
    assert min_scores["large"] < 0.3 < min_scores["north"]
    assert min_scores["lone"] == DEFAULT_MIN_SCORE
    filtered_docs = filter_by_language(
        documents(spark, valid_rows + unknown_language_rows), filters, min_scores
    )
    assert_rows_equal(
        filtered_docs.select("doc_id"), [(doc_id,) for doc_id, _, _ in valid_rows]
    )


def reference_ngrams(text: str) -> list[str]:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    ngrams = (
        normalized[start : start + n]
        for n in NGRAM_ORDERS
        for start in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


@pytest.mark.parametrize("slot_bits, tolerance", [(23, 1e-4), (12, 0.05)])
def test_scores_match_reference_ngram_hit_rates(spark, slot_bits, tolerance):
    training_rows = generate_corpus(3)
    counts = defaultdict(Counter)
    for _, text, lang in training_rows:
        counts[lang].update(reference_ngrams(text))
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def is_typical(ngram: str, lang: str) -> bool:
        frequencies = {
            language: counts[language][ngram] / total
            for language, total in totals.items()
        }
        return 4 * frequencies[lang] >= max(frequencies.values()) > 0

    rows = [
        (doc_id, f"{text} {text[:300][::-1]}", lang)
        for doc_id, text, lang in generate_corpus(8)[9:]
    ]
    filters = fit_filters(documents(spark, training_rows), None, slot_bits=slot_bits)
    predictions = sorted(identify_languages(documents(spark, rows), filters).collect())
    for row, (doc_id, text, lang) in zip(predictions, rows, strict=True):
        hits = [is_typical(ngram, lang) for ngram in reference_ngrams(text)]
        assert row == (
            doc_id,
            lang,
            pytest.approx(sum(hits) / len(hits), abs=tolerance),
        )


def test_rows_with_duplicate_ids_each_train_their_own_language(spark):
    rows = [(1, text, lang) for _, text, lang in generate_corpus(2)]
    predictions = identify_languages(
        documents(spark, rows), fit_filters(documents(spark, rows))
    )
    assert_rows_equal(predictions.select("lang_pred"), [(lang,) for _, _, lang in rows])


def test_handles_empty_and_unlabelled_corpora(spark, filters):
    assert identify_languages(documents(spark, []), filters).isEmpty()
    unlabelled_docs = documents(spark, [(1, "word", None), (2, "1", None)])
    empty_filters, min_scores = fit_calibrated(unlabelled_docs)
    assert_rows_equal(
        identify_languages(unlabelled_docs, empty_filters),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    assert_rows_equal(
        filter_by_language(unlabelled_docs, empty_filters, min_scores).select("doc_id"),
        [(1,)],
    )


def test_held_out_accuracy_is_at_least_98_percent(spark, sample):
    predictions = (
        queries.language_predictions(spark, sample).where("held_out").toPandas()
    )
    predictions = predictions.merge(pd.read_parquet(f"{sample}/documents.parquet"))
    assert (
        len(predictions) > 150
        and (predictions.lang == predictions.lang_pred).mean() >= 0.98
    )
