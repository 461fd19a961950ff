"""Classify quality by perplexity under a Kneser-Ney model of trusted text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfproof.llm.corpus import TRAINING_SETTINGS, doc_id, marked_as_seen
from shelfproof.llm.kneser_ney import REPLICATED_NGRAMS, KneserNey, count_tables, ngrams
from shelfproof.operators.lineage import broadcast_if_small, written
from shelfproof.session import with_defaults

# Perplexities are ranked in steps of a tenth of a percent.
_STEPS_PER_NAT = 1000


def trusted_model(trusted: DataFrame, order: int = 3) -> KneserNey:
    """The model of the lower-cased words of every ``text``. Copies of a text count once."""
    grams = ngrams(trusted.select("text").distinct(), order, _lower_cased)
    with with_defaults(trusted.sparkSession, TRAINING_SETTINGS):
        tables = count_tables(grams, order)
        return KneserNey.estimate(tables, {"log_probability": "1"}, _lower_cased)


def perplexity_filter(
    docs: DataFrame,
    model: KneserNey,
    quantile: float = 0.9,
    replicated: int = REPLICATED_NGRAMS,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, its language's ``threshold``, ``kept``.

    The threshold is the ``quantile`` over all documents of the language, rounded up by at most 0.1%
    so that it comes from a histogram; documents that tie with it are kept. Null is a language of
    its own. A text without words is scored by its end token, sets no threshold and is not kept.
    A model of no text gives every document the perplexity 1. A long text takes time and memory in
    proportion to its words.

    ``trusted`` is the stored table that the model learnt from. It knows those texts by heart, so
    they set a threshold only in a language that has no others.
    """
    texts = docs.select(doc_id(), "lang", "text", F.xxhash64("text").alias("text_hash"))
    learnt = texts.limit(0) if trusted is None else trusted
    scores = marked_as_seen(model.scorer(replicated)(texts), learnt)
    scores = written(
        scores.selectExpr(
            "doc_id",
            "lang",
            "n_tokens",
            "seen",
            "exp(-log_probability / n_tokens) AS perplexity",
            f"ceil(-log_probability / n_tokens * {_STEPS_PER_NAT}) AS step",
        )
    )
    language = Window.partitionBy("lang")
    share = F.sum("count").over(language.orderBy("step")) / F.sum("count").over(
        language
    )
    histogram = scores.filter("n_tokens > 1").groupBy("lang", "step", "seen").count()
    histogram = histogram.withColumn("only", F.bool_and("seen").over(language)).filter(
        "seen = only"
    )
    reached = histogram.withColumn("share", share).filter(F.col("share") >= quantile)
    limits = written(
        reached.groupBy("lang").agg(F.min("step")).toDF("language", "last_step")
    )
    limits = broadcast_if_small(limits, limits.count())
    return scores.join(limits, F.expr("lang <=> language"), "left").selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        f"exp(last_step / {_STEPS_PER_NAT}) AS threshold",
        "n_tokens > 1 AND step <= last_step AS kept",
    )


def _lower_cased(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words)
