"""Tests for the toxicity classifier. The insults are synthetic nonsense words."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pandas as pd
import pytest

from shelfproof.llm import queries
from shelfproof.llm.toxicity import ToxicityClassifier, train_class_models
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_perplexity import reference_discounts, trigrams
from tests.support import create_dataframe

INSULTS = ["grubwit", "grubnose", "grubface", "snorkhead"]


def inject_insults(text: str, insults=INSULTS) -> str:
    rng = random.Random(text)
    return " ".join(
        rng.choice(insults) if n % 30 == 7 else w for n, w in enumerate(text.split())
    )


def labels(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id BIGINT, mark BIGINT", rows)
    ).selectExpr("* EXCEPT (toxic)", "mark AS toxic")


ROWS = [
    (doc_id, inject_insults(text) if doc_id % 7 == 0 else text, lang)
    for doc_id, text, lang in generate_corpus(100)
]


@pytest.fixture(scope="module")
def classifier(spark):
    label_rows = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(200)]
    edge_case_labels = [
        (0, 1),
        (7, 0),
        (None, 1),
        (201, None),
        (-5, 1),
        (9001, 0),
        (9010, 0),
    ]
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    return ToxicityClassifier.fit(
        docs_df, labels(spark, label_rows + edge_case_labels), per_class=100
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark, classifier):
    uppercase_row = (
        1001,
        inject_insults(generate_text("shouted"), ["GRUBWIT!!", "(Snorkhead)"]),
        None,
    )
    unseen_form_row = (
        1008,
        inject_insults(generate_text("new form"), ["grubbiest"]),
        None,
    )
    rows = [*ROWS[200:], uppercase_row, unseen_form_row, *EDGE_CASE_ROWS]
    actual = classifier.score(documents(spark, rows)).collect()
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row[0]) for row in rows
    )
    for row in actual:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.predicted == (row.doc_id in range(0, 2000, 7))
    assert classifier.score(documents(spark, [])).isEmpty()


def test_text_probabilities_sum_to_one_per_class(spark):
    examples = [(" ".join("x" * n), True) for n in range(3)] + [
        ("y", False),
        ("y x", False),
    ]
    scorer = train_class_models(
        create_dataframe(spark, "text STRING, label BOOLEAN", examples)
    ).scorer()
    texts, longest_texts = [""], [""]
    for _ in range(9):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("x", "y", "unseen")
        ]
        texts += longest_texts
    # Four out-of-vocabulary words: one per stem (three, including the end token) and one for unknown stems.
    rows = [(text, 4 ** text.count("unseen")) for text in texts]
    scores = scorer(
        create_dataframe(spark, "text STRING, alike BIGINT", rows)
    ).toPandas()
    for class_name in ("toxic", "ordinary"):
        assert 0.97 < (scores.alike * scores[class_name].map(math.exp)).sum() <= 1


class ReferenceBigramModels:
    """Recursive reference implementation of both class models, keyed by (stem, word, previous word)."""

    def __init__(self, examples, stem_letters):
        self.stem_letters, events = stem_letters, {}
        for text, label in sorted(
            examples, key=lambda example: zlib.crc32(example[0].encode())
        ):
            for gram in trigrams(text):
                events.setdefault((gram, label), text)
        self.uses = defaultdict(Counter)
        self.longer = defaultdict(set)
        for (gram, label), text in events.items():
            bigram = self.expression(*gram[1:])
            for length in range(len(bigram) + 1):
                self.uses[bigram[:length]][label, text] += 1
            for length in range(len(bigram)):
                self.longer[bigram[:length]].add(bigram[: length + 1])
        bigram_counts = {
            x: counts.total() for x, counts in self.uses.items() if x not in self.longer
        }
        self.counts = {
            "pairs": bigram_counts,
            "words": {x[:-1]: len(self.longer[x[:-1]]) for x in bigram_counts},
        }
        self.discounts = {
            name: reference_discounts(counts) for name, counts in self.counts.items()
        }

    def expression(self, prev_word, word):
        stem = word if word == "</s>" else word[: self.stem_letters]
        return (stem, word, prev_word) if self.stem_letters else (word, prev_word)

    @cache
    def odds(self, expression):
        counts = self.uses[expression]
        class_counts = {
            c: sum(n for (label, _), n in counts.items() if label == c)
            for c in (True, False)
        }
        if not expression:
            return (class_counts[True] + 0.5) / (class_counts[False] + 0.5)
        prior_odds = {
            True: (backoff_odds := self.odds(expression[:-1])),
            False: 1 / backoff_odds,
        }
        burstiness = sum(n * n for n in counts.values()) / counts.total()
        clipped = {}
        for c, r in prior_odds.items():
            stddev = math.sqrt(burstiness * r * (1 + r) * (class_counts[not c] + 1))
            clipped[c] = min(class_counts[c], r * class_counts[not c] + 4 * stddev + 1)
        smoothed = {
            c: class_counts[c] - clipped[c] + sum(clipped.values()) * r / (1 + r)
            for c, r in prior_odds.items()
        }
        return smoothed[True] / smoothed[False]

    def share(self, toxic, expression):
        return (self.odds(expression) if toxic else 1) / (1 + self.odds(expression))

    @cache
    def table(self, toxic, name, prev_word=None):
        """Return the class-weighted (count, discount) of each unigram, or each bigram starting with ``prev_word``."""
        return {
            x: (
                n * self.share(toxic, x),
                self.discounts[name][min(n, 3)] * self.share(toxic, x),
            )
            for x, n in self.counts[name].items()
            if prev_word in (None, x[-1])
        }

    def probability(self, toxic, prev_word, word):
        bigram = self.expression(prev_word, word)
        prob = 1 / (len(self.counts["words"]) + 1)
        if self.stem_letters:
            stems = {stem: len(self.longer[stem]) + 1 for stem in self.longer[()]} | {
                (): 1
            }
            prob = self.share(toxic, bigram[:1] if bigram[:1] in stems else ())
            prob /= sum(
                self.share(toxic, stem) * word_count
                for stem, word_count in stems.items()
            )
        for x, table_args in [
            (bigram[:-1], ("words",)),
            (bigram, ("pairs", prev_word)),
        ]:
            if entries := self.table(toxic, *table_args):
                count, discount = entries.get(x, (0, 0))
                total_count, total_discount = map(sum, zip(*entries.values()))
                prob = (count - discount + total_discount * prob) / total_count
        return prob

    def log_likelihood(self, toxic, text):
        return sum(
            math.log(self.probability(toxic, *gram[1:])) for gram in trigrams(text)
        )


@pytest.mark.parametrize("stem_letters", [4, None])
def test_log_likelihoods_match_reference_implementation(spark, stem_letters):
    examples = [
        (text.replace(".", ""), doc_id % 7 == 0)
        for doc_id, text, _ in ROWS[:90] + ROWS[:3]
    ]
    texts = [
        "",
        "grubbiest",
        "xylophone",
        *(text.replace(".", "") for _, text, _ in ROWS[88:93]),
    ]
    models = train_class_models(
        create_dataframe(spark, "text STRING, label BOOLEAN", examples), 2, stem_letters
    )
    actual = models.scorer(500)(
        create_dataframe(spark, "text STRING, own STRING", zip(texts, texts))
    ).collect()
    reference = ReferenceBigramModels(examples, stem_letters)
    for row in actual:
        expected = [reference.log_likelihood(toxic, row.own) for toxic in (True, False)]
        assert [row.toxic, row.ordinary] == pytest.approx(expected)
    margins = {row.own: row.toxic - row.ordinary for row in actual}
    assert (margins["grubbiest"] > margins["xylophone"] + 1e-9) == bool(stem_letters)


def test_smoothing_mostly_preserves_moderate_odds_of_frequent_word():
    examples = [
        (f"a{n} often b{n} {'often' if n % 2 else 'c'}", n % 2) for n in range(12_000)
    ]
    assert 1.7 < ReferenceBigramModels(examples, None).odds(("often",)) < 2


@pytest.mark.parametrize("marks, predicted", [([], 0), ([(0, 1), (1, 1), (1, 0)], 1)])
def test_never_predicts_class_missing_from_training_data(spark, marks, predicted):
    docs_df = documents(spark, ROWS[:4])
    actual = (
        ToxicityClassifier.fit(docs_df, labels(spark, marks), None)
        .score(docs_df)
        .collect()
    )
    assert [row.predicted for row in actual] == [predicted] * 4


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark, sample):
    predictions = queries.toxicity_scores(spark, sample).where("held_out").toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{sample}/labels.parquet"))
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.03
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.6
