"""Detect personal data (PII) using weak supervision, with no labeled examples.

Labeling functions vote on every candidate span in the corpus. Their reliabilities are estimated
from the frequency of each vote pattern, which gives each candidate a soft label. A logistic
regression is trained on those labels using the votes, the span's shape and words, and its context
words. It makes the final prediction and can generalize to similar spans that no labeler covers.
Votes and other features are passed as separate training examples, so it can predict from either
alone.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.corpus import doc_id, select_with_barrier, configure_session
from shelfproof.llm.label_model import estimate_reliabilities, log_odds
from shelfproof.llm.pii_candidates import candidates
from shelfproof.llm.pii_labelers import LABELERS, LabelingFunction
from shelfproof.operators.lineage import checkpoint_to_parquet

NUM_FEATURES = 1 << 16
# Candidates with no votes are negative examples with this sample weight; all others have weight 1.
ABSTAIN_WEIGHT = 0.1

_MAX_LABELERS = 63
_EXAMPLES_PER_TASK = 250_000
_WORD_SHAPE_REPLACEMENTS = {r"\p{Lu}+": "A", r"\p{Ll}+": "a", r"\d+": "9"}


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with ``labelers``, ``reliabilities`` by name and a weight per hashed feature."""

    labelers: Sequence[LabelingFunction]
    reliabilities: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, candidate_table: DataFrame, labelers: Sequence[LabelingFunction] = LABELERS
    ) -> "SpanClassifier":
        """Fit on the output of ``build_candidate_table``, built with the same ``labelers``.

        Candidates with identical features are deduplicated so copied passages do not bias the model.
        """
        candidate_rows = candidate_table.select(F.inline("candidates")).select(
            "votes", "features"
        )
        examples = checkpoint_to_parquet(candidate_rows.distinct())
        # Few labelers apply to each span kind, so there are few distinct vote patterns to collect.
        vote_patterns = sorted(examples.groupBy("votes").count().collect())
        masks, counts = np.array(vote_patterns, np.int64).reshape(-1, 2).T
        signs = np.array([labeler.vote for labeler in labelers])
        votes = (masks[:, None] >> np.arange(len(labelers)) & 1) * signs
        reliabilities = estimate_reliabilities(votes, counts)
        reliability_by_name = dict(
            zip((labeler.name for labeler in labelers), reliabilities.tolist())
        )
        weights = _fit_regression(
            examples, int(counts.sum()), signs * log_odds(reliabilities)
        )
        return cls(labelers, reliability_by_name, weights)

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in ``text``, in the same format as ``find_personal_data``."""
        return self.accepted(_featurize_candidates(text, self.labelers))

    def accepted(self, featurized_candidates: Column) -> Column:
        """Score the candidates and keep base spans and those with a PII probability above 0.5."""
        weights = F.from_json(F.lit(json.dumps(self.weights.tolist())), "ARRAY<DOUBLE>")

        def add_weight(acc: Column, feature: Column) -> Column:
            return acc + F.get(
                weights, F.pmod(F.hash(feature), F.lit(len(self.weights)))
            )

        def score_span(span: Column) -> Column:
            probability = 1 / (
                1 + F.exp(-F.aggregate(span["features"], F.lit(0.0), add_weight))
            )
            return span.dropFields("votes", "features").withField(
                "probability", probability
            )

        spans = F.transform(featurized_candidates, score_span)
        return F.filter(spans, lambda span: span["base"] | (span["probability"] > 0.5))


def build_candidate_table(
    docs: DataFrame, labelers: Sequence[LabelingFunction] = LABELERS
) -> DataFrame:
    """Checkpoint each ``doc_id`` with its ``candidates``: their offsets, votes and hashed features."""
    configure_session(docs.sparkSession)
    return checkpoint_to_parquet(
        docs.select(
            doc_id(), _featurize_candidates("text", labelers).alias("candidates")
        )
    )


def find_personal_data(
    docs: DataFrame, labelers: Sequence[LabelingFunction] = LABELERS
) -> DataFrame:
    """Fit a classifier on ``docs`` and return each ``doc_id`` with its PII ``spans``.

    Spans have ``kind``, ``start``, ``end``, ``base`` and ``probability``. They are sorted by kind
    and start, and may overlap. Offsets are in code points and end-exclusive. Null or empty texts
    have no spans, and a non-base candidate with a probability of exactly 0.5 is rejected. Duplicate
    rows get the same spans. Texts are read once, never shuffled and processed in linear time.
    """
    candidate_table = build_candidate_table(docs, labelers)
    classifier = SpanClassifier.fit(candidate_table, labelers)
    return candidate_table.select(
        "doc_id", classifier.accepted(F.col("candidates")).alias("spans")
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    configure_session(docs.sparkSession)
    docs_with_spans = select_with_barrier(
        docs, F.struct("*").alias("row"), classifier.spans("text").alias("spans")
    )
    redacted_row = F.col("row").withField("text", mask_texts("row.text", "spans"))
    return docs_with_spans.select(redacted_row.alias("row")).select("row.*")


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return text and "".join([*parts, text[offset:]])


def _featurize_candidates(
    text: Column | str, labelers: Sequence[LabelingFunction]
) -> Column:
    """Extract candidates with a ``votes`` bitmask (one bit per labeler) and hashed ``features``."""
    if not 0 < len(labelers) <= _MAX_LABELERS:
        raise ValueError(f"there must be 1 to {_MAX_LABELERS} labelers")

    def add_votes(span: Column) -> Column:
        bits = (
            F.when(labeler.votes_on(span), 1 << index).otherwise(0).cast("bigint")
            for index, labeler in enumerate(labelers)
        )
        return span.withField("votes", reduce(lambda a, b: a.bitwiseOR(b), bits))

    def add_features(span: Column) -> Column:
        labeler_indices = F.sequence(F.lit(0), F.lit(len(labelers) - 1))
        vote_features = F.filter(
            labeler_indices, lambda index: F.getbit(span["votes"], index) == 1
        )
        features = F.concat(vote_features, _hash_span_features(span))
        return span.dropFields("text", "before", "after").withField(
            "features", features
        )

    return F.transform(F.transform(candidates(text), add_votes), add_features)


def _hash_span_features(span: Column) -> Column:
    """Hash a span's word shape, length, first and last words, and context words."""
    shape = reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        _WORD_SHAPE_REPLACEMENTS.items(),
        span["text"],
    )

    def get_word(field: str, position: int) -> Column:
        words = F.regexp_extract_all(span[field], F.lit(r"(\p{L}+)"))
        return F.lower(F.try_element_at(words, F.lit(position)))

    positions = [
        ("text", 1),
        ("text", -1),
        ("before", -1),
        ("before", -2),
        ("after", 1),
    ]
    features = [
        F.lit(""),
        shape,
        F.length(span["text"]),
        *(get_word(*position) for position in positions),
    ]
    return F.array(
        *(F.hash(span["kind"], F.lit(i), feature) for i, feature in enumerate(features))
    )


def _fit_regression(
    examples: DataFrame, n_examples: int, vote_weights: np.ndarray
) -> np.ndarray:
    """Fit on soft labels by emitting each example once per class, weighted by class probability."""
    if not n_examples:
        return np.zeros(NUM_FEATURES)
    margin = " + ".join(
        f"getbit(votes, {i}) * {w}D" for i, w in enumerate(vote_weights.tolist())
    )
    vote_features = "slice(features, 1, voters)"
    span_features = "slice(features, voters + 1, size(features))"
    soft_labeled = examples.withColumn("voters", F.bit_count("votes")).selectExpr(
        f"explode(array({vote_features}, {span_features})) AS features",
        f"IF(votes = 0, 0, 1 / (1 + exp(-({margin})))) AS chance",
        f"IF(votes = 0, {ABSTAIN_WEIGHT}D, 1) AS say",
    )
    soft_labeled = soft_labeled.repartition(-(-n_examples // _EXAMPLES_PER_TASK))
    hashing_tf = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=NUM_FEATURES
    )
    weighted_labels = (
        "stack(2, 1D, say * chance, 0D, say * (1 - chance)) AS (label, weight)"
    )
    regression = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=1 / n_examples,
        fitIntercept=False,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = regression.fit(
        hashing_tf.transform(soft_labeled).selectExpr("vector", weighted_labels)
    )
    return model.coefficients.toArray().round(5)
