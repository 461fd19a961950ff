"""Score toxicity by comparing a text's likelihood under a toxic and an ordinary language model.

Each class has a Kneser-Ney model of its own counts, discounts and backoff weights. Alone, the two
would differ mostly in which rare words each happened to see. So a class first gives up as much of
each count as chance could explain, and these shared counts are dealt out again in the proportions
of the expression that they back off to: a word pair to its last word, a word to its stem, a stem to
all text. A rare expression is shared whole; a frequent one keeps most of any difference it has.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.corpus import TRAINING_SETTINGS, doc_id, labelled_sample
from shelfproof.llm.kneser_ney import KneserNey, Stems, ngrams
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import written
from shelfproof.session import with_defaults

STEM_LETTERS = 4
# Chance explains what the other class's count predicts, this many standard deviations, and one.
DEVIATIONS = 4

_MARGIN = "(toxic - ordinary) / n_tokens"


@dataclass(frozen=True)
class ToxicityClassifier:
    """The two models, and the line that turns their difference per token into log odds."""

    likelihoods: Callable[[DataFrame], DataFrame]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        per_class: int | None = 2500,
        order: int = 2,
        stem_letters: int | None = STEM_LETTERS,
    ) -> "ToxicityClassifier":
        """Learn from at most ``per_class`` ids of each value of ``labels.toxic``; None takes all.

        Null labels and labels of no document are no examples, and an id labelled both ways is
        toxic. With examples of one class only, every text leans to that class, and with none at all
        to the ordinary one.
        """
        marked = labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) > 0 AS label"))
        examples = labelled_sample(docs, marked, per_class)
        with with_defaults(docs.sparkSession, TRAINING_SETTINGS):
            likelihoods = class_models(examples, order, stem_letters).scorer()
        margins = likelihoods(examples).groupBy(F.expr(f"round({_MARGIN}, 3)"), "label")
        histogram = np.array(sorted(margins.agg(F.sum("weight")).collect()), np.float64)
        return cls(likelihoods, *_logistic_line(*histogram.reshape(-1, 3).T))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` from 0 to 1, ``predicted``, and both log likelihoods per token.

        A null or empty text is scored by its end token alone. A long one takes time and memory in
        proportion to its words.
        """
        scored = self.likelihoods(docs.select(doc_id(), "text"))
        log_odds = F.expr(_MARGIN) * self.slope + self.intercept
        return scored.withColumn("score", 1 / (1 + F.exp(-log_odds))).selectExpr(
            "doc_id",
            "score",
            "int(score >= 0.5) AS predicted",
            "toxic / n_tokens AS toxic_log_likelihood",
            "ordinary / n_tokens AS ordinary_log_likelihood",
        )


def class_models(
    examples: DataFrame, order: int = 2, stem_letters: int | None = STEM_LETTERS
) -> KneserNey:
    """The models ``toxic`` and ``ordinary`` of the ``text`` of examples with a boolean ``label``.

    An expression counts once per class and word before it, so copies and repeats add nothing. A
    stem is a word's first ``stem_letters``; it lets unseen forms of an insult count as one. With
    None, words back off to all text and none takes after another.
    """
    stemming = partial(_stems, stem_letters) if stem_letters else None
    texts = examples.selectExpr("text", "label", "crc32(nvl(text, '')) AS source")
    grams = ngrams(texts, order + 1, _letters, stemming)
    events = grams.groupBy(*grams.drop("source").columns).agg(
        F.min("source").alias("source")
    )
    keys = ["stem"] * bool(stemming) + [f"w{back}" for back in range(order)]
    uses = written(events.groupBy(*keys, "label", "source").count())
    totals = dict(uses.groupBy("label").sum("count").collect())
    overall = (totals.get(True, 0) + 0.5) / (totals.get(False, 0) + 0.5)
    levels = [
        written(
            _smoothed(_class_counts(uses, keys[:1]).withColumn("odds", F.lit(overall)))
        )
    ]
    for length in range(1, len(keys)):
        counts = _class_counts(uses, keys[: length + 1])
        backoff = levels[-1].drop("count")
        levels.append(written(_smoothed(lookup(counts, backoff, keys[:length]))))
    # Below the top, a count is that of the distinct expressions which back off to it.
    for length in range(len(keys) - 1, 0, -1):
        continued = levels[length].groupBy(*keys[:length]).count()
        smoothed = levels[length - 1].drop("count")
        levels[length - 1] = written(continued.join(smoothed, keys[:length]))
    ordinary = f"{1 + overall}D / (1 + odds)"
    scales = {"toxic": f"odds / {overall}D * {ordinary}", "ordinary": ordinary}
    stems = stemming and Stems(levels[0].withColumnRenamed("count", "words"), stemming)
    return KneserNey.estimate(levels[-order:], scales, _letters, stems)


def _class_counts(uses: DataFrame, keys: list[str]) -> DataFrame:
    """Each expression's count per class, and its ``burst``: how many uses come in one text."""
    by_text = uses.groupBy(*keys, "label", "source").agg(F.sum("count").alias("n"))
    return by_text.groupBy(*keys).agg(
        F.expr("sum(IF(label, n, 0)) AS toxic"),
        F.expr("sum(IF(label, 0, n)) AS ordinary"),
        F.expr("sum(n * n) / sum(n) AS burst"),
    )


def _smoothed(counts: DataFrame) -> DataFrame:
    """The total ``count``, with ``odds`` turned from those of the backoff into its own."""

    def discount(own: str, other: str, ratio: str) -> str:
        deviation = f"sqrt(burst * {ratio} * (1 + {ratio}) * ({other} + 1))"
        return f"least({own}, {ratio} * {other} + {DEVIATIONS} * {deviation} + 1) AS {own}_discount"

    shared = "(toxic_discount + ordinary_discount) / (1 + odds)"
    toxic = f"toxic - toxic_discount + odds * {shared}"
    ordinary = f"ordinary - ordinary_discount + {shared}"
    keys = counts.drop("toxic", "ordinary", "burst", "odds").columns
    return counts.selectExpr(
        "*",
        discount("toxic", "ordinary", "odds"),
        discount("ordinary", "toxic", "(1 / odds)"),
    ).selectExpr(
        *keys, "toxic + ordinary AS count", f"({toxic}) / ({ordinary}) AS odds"
    )


def _logistic_line(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple:
    """The slope and intercept of a weighted logistic regression, by Newton steps with halving.

    A weak prior keeps both finite when the classes are separable or one is missing.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([0.0, -1.0])
    precision = np.diag([1e-5, 1e-2])

    def loss(line: np.ndarray) -> float:
        log_odds = inputs @ line
        misfit = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return misfit + (line - prior) @ precision @ (line - prior) / 2

    line = prior
    for _ in range(50):
        chance = np.exp(-np.logaddexp(0, -inputs @ line))
        gradient = inputs.T @ (weights * (chance - labels)) + precision @ (line - prior)
        curvature = (inputs.T * weights * chance * (1 - chance)) @ inputs + precision
        step = np.linalg.solve(curvature, gradient)
        line = min((line - step / 2**halved for halved in range(12)), key=loss)
    return tuple(line.tolist())


def _letters(words: pa.Array) -> pa.Array:
    """Lower-case words without their punctuation and symbols."""
    plain = pc.ascii_rtrim(pc.utf8_lower(words), ".,")
    mixed = pc.invert(pc.utf8_is_alnum(plain))
    cleaned = pc.replace_substring_regex(plain.filter(mixed), r"[^\pL\pM\pN]+", "")
    return pc.replace_with_mask(plain, mixed, cleaned)


def _stems(length: int, words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(_letters(words), 0, length)
