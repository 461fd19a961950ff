import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from shelfproof.llm import queries
from shelfproof.llm.corpus import sample_labelled_docs
from shelfproof.llm.kneser_ney import FALLBACK_DISCOUNTS
from shelfproof.llm.perplexity import perplexity_filter, fit_reference_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    in_order,
    split_words,
)


def trigrams(text):
    tokens = [
        "<s>",
        "<s>",
        *(word.replace("İ", "i").lower() for word in split_words(text)),
        "</s>",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_discounts(counts) -> list[float]:
    """Return the Kneser-Ney discounts for n-gram counts of 0, 1, 2 and 3 or more."""
    n, discounts = Counter(counts.values()), [0]
    if all(n[k] for k in (1, 2, 3, 4)):
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
    return [0, *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS)]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = reference_discounts(counts)
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.after.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(word, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram[:2], ngram[2])) for ngram in trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


TRUSTED_CORPUS = generate_corpus(20) + EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[-6:]


@pytest.fixture(scope="module")
def model(spark):
    return fit_reference_model(documents(spark, TRUSTED_CORPUS))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(text for _, text, _ in TRUSTED_CORPUS)
    for context in [("<s>", "<s>"), ("ka", "ti"), ("unseen", "ka")]:
        probs = (
            reference.probability(context, word)
            for word in [*reference.after[()], "unseen"]
        )
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("replicated", [0, 500])
def test_perplexities_and_thresholds_match_reference_for_any_broadcast_size(
    spark, model, replicated
):
    reference = ReferenceKneserNeyModel({text for _, text, _ in TRUSTED_CORPUS})
    rows = generate_corpus(30) + EDGE_CASE_ROWS
    scored_rows = perplexity_filter(
        documents(spark, rows), model, 0.75, replicated
    ).collect()
    expected_rows = [
        (doc_id, lang, len(trigrams(t)), reference.perplexity(t))
        for doc_id, t, lang in rows
    ]
    for actual, expected in zip(
        in_order(scored_rows), in_order(expected_rows), strict=True
    ):
        assert actual[:4] == pytest.approx(expected)
    for row in scored_rows:
        lang_perplexities = sorted(
            r.perplexity for r in scored_rows if r.lang == row.lang and r.n_tokens > 1
        )
        quantile = lang_perplexities[math.ceil(0.75 * len(lang_perplexities)) - 1]
        assert quantile <= row.threshold <= quantile * 1.0011
        assert row.kept == (row.n_tokens > 1 and row.perplexity <= row.threshold)


def test_thresholds_exclude_training_docs_unless_language_has_no_others(spark, model):
    rows = generate_corpus(20) + [
        row for row in generate_corpus(24)[60:] if row[2] != "east"
    ]
    docs = documents(spark, rows)
    trusted_docs = documents(spark, TRUSTED_CORPUS)
    scored_rows = perplexity_filter(docs, model, 0.75, trusted=trusted_docs).collect()
    for row in scored_rows:
        calibration_rows = [
            r
            for r in scored_rows
            if r.lang == row.lang and (r.doc_id >= 60 or r.lang == "east")
        ]
        quantile = sorted(r.perplexity for r in calibration_rows)[
            math.ceil(0.75 * len(calibration_rows)) - 1
        ]
        assert quantile <= row.threshold <= quantile * 1.0011


def test_handles_empty_input_and_empty_trusted_corpus(spark, model):
    assert perplexity_filter(documents(spark, []), model).isEmpty()
    rows = [(1, "a", "north"), (2, "a", "north"), (3, None, "south")]
    scored_df = perplexity_filter(
        documents(spark, rows), fit_reference_model(documents(spark, []))
    )
    actual = scored_df.select("doc_id", "perplexity", "kept").collect()
    assert in_order(actual) == [(1, 1, True), (2, 1, True), (3, 1, False)]


def test_filter_mostly_rejects_low_quality_documents(spark, sample):
    scores = queries.perplexity_quality(spark, sample, trusted_documents=200).toPandas()
    labelled = scores.merge(pd.read_parquet(f"{sample}/labels.parquet"))
    assert labelled.kept[labelled.quality == 1].mean() >= 0.95
    assert labelled.kept[labelled.quality == 0].mean() <= 0.5


def test_stratified_sample_caps_each_label_and_keeps_all_rare_label_rows(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr(
        "doc_id", "IF(doc_id < 20, 1, IF(doc_id > 99, 0, NULL)) AS label"
    )
    weights_by_label = (
        sample_labelled_docs(docs, labels.union(labels), 200)
        .toPandas()
        .groupby("label")
        .weight
    )
    assert weights_by_label.size()[1] == weights_by_label.sum()[1] == 20
    assert 180 <= weights_by_label.size()[0] <= 200 and weights_by_label.sum()[
        0
    ] == pytest.approx(4900, rel=0.2)
