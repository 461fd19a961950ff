"""Classifiers for rows whose features are an array of string ``tokens``.

There is no cap on the number of classes or the vocabulary size, and no minimum frequency.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfproof.functions.text import literal
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet

SMOOTHING = 0.05
# Logistic regression learns one weight per hash bucket, so colliding tokens share a weight.
NUM_HASH_BUCKETS = 1 << 17
# Limits both the naive Bayes weights broadcast to each task and the scores it computes at once.
SHARED_WEIGHTS = 1 << 21

_MAX_BROADCAST_TOKENS = 1 << 16


def tagged_token_sql(tag: str, *values: str) -> str:
    """Return SQL for a one-token array joining ``tag`` and ``values``, treating nulls as empty."""
    parts = ", ".join(f"coalesce(STRING({value}), '')" for value in values)
    return f"array(concat_ws(':', {literal(tag)}, {parts}))"


def tagged_words_sql(tag: str, text: str) -> str:
    """Return SQL for an array with one tagged token per distinct lowercased word of ``text``."""
    words_sql = f"array_distinct(regexp_extract_all(lower(coalesce({text}, '')), r'\\p{{L}}+', 0))"
    return f"transform({words_sql}, word -> concat({literal(tag + ':')}, word))"


def predict_class(rows: DataFrame, label: str, is_training: str) -> DataFrame:
    """Add the naive Bayes ``predicted`` class and its ``confidence``; null without training data.

    ``label`` is read only from rows that satisfy the SQL predicate ``is_training``. The model is a
    table of weights per token and class. Weights for a bounded number of common tokens are
    broadcast, and the rest are joined to the rows that contain those tokens. Classes are then
    scored locally, so nothing is shuffled or materialized per row and class.
    """
    input_columns = rows.columns
    rows = checkpoint_to_parquet(
        rows.withColumn("_row", F.monotonically_increasing_id())
    )
    token_set = F.sort_array(F.array_distinct("tokens"))
    training = rows.filter(is_training).select(
        F.expr(label).alias("class"), token_set.alias("seen")
    )
    class_tokens = training.selectExpr("class", "explode(seen) AS token")
    class_tokens = checkpoint_to_parquet(class_tokens.groupBy("token", "class").count())
    n_tokens = max(1, class_tokens.select("token").distinct().count())
    unseen_log_prob_sql = (
        f"ln({SMOOTHING}D / (sum(size(seen)) + {SMOOTHING * n_tokens}D)) AS unseen"
    )
    classes = training.groupBy("class").agg(
        F.expr("ln(count(*)) prior"), F.expr(unseen_log_prob_sql)
    )
    classes = checkpoint_to_parquet(
        classes.withColumn("_code", F.row_number().over(Window.orderBy("class")) - 1)
    )
    if not (n_classes := classes.count()):
        null_prediction = (
            F.lit(None).cast(classes.schema["class"].dataType).alias("predicted")
        )
        return rows.select(
            *input_columns, null_prediction, F.expr("DOUBLE(NULL) AS confidence")
        )

    class_codes = broadcast_if_small(classes.select("class", "_code"), n_classes)
    weights_agg = F.expr(
        f"collect_list(struct(_code, log1p(count / {SMOOTHING}D) AS gain)) AS gains"
    )
    model = lookup(class_tokens.dropna(), class_codes, "class").groupBy("token")
    model = checkpoint_to_parquet(
        model.agg(weights_agg, F.expr("sum(count) * count(*) AS reach"))
    )
    n_common = min(SHARED_WEIGHTS // n_classes, _MAX_BROADCAST_TOKENS)
    common_tokens = checkpoint_to_parquet(
        model.orderBy(F.desc("reach"), "token").limit(n_common)
    )
    rare_occurrences, rare_tokens = (
        df.join(F.broadcast(common_tokens.select("token")), "token", "left_anti")
        for df in (rows.select("_row", F.explode(token_set).alias("token")), model)
    )
    rare_weights_agg = F.expr("sort_array(flatten(collect_list(gains))) AS _gains")
    row_weights = (
        lookup(rare_occurrences, rare_tokens, "token")
        .groupBy("_row")
        .agg(rare_weights_agg, F.expr("count(*) _rare"))
    )
    prediction = _make_scorer(classes, common_tokens)(
        token_set, F.expr("nvl(_rare, 0)"), "_gains"
    )
    scored = rows.join(row_weights, "_row", "left").select(
        *input_columns, prediction.alias("_verdict")
    )
    confidence_sql = (
        "IF(tokens IS NULL, NULL, round(1 / _verdict.mass, 9)) AS confidence"
    )
    scored = scored.selectExpr(
        "*", "IF(tokens IS NULL, NULL, _verdict.code) AS _code", confidence_sql
    )
    decoded = lookup(scored, class_codes.toDF("predicted", "_code"), "_code", "left")
    return decoded.select(*input_columns, "predicted", "confidence")


def _make_scorer(classes: DataFrame, common_tokens: DataFrame) -> Callable:
    """Build an Arrow UDF that scores a row from its tokens, rare token count and rare weights.

    Rare tokens are those in the model but not in ``common_tokens``. The UDF returns the most likely
    class's ``code`` and the total probability ``mass`` of all classes relative to that class.
    """
    class_table = classes.select("_code", "prior", "unseen").toArrow().sort_by("_code")
    token_table = common_tokens.toArrow()
    broadcast_model = classes.sparkSession.sparkContext.broadcast(
        [class_table[name].to_numpy() for name in ("prior", "unseen")]
        + [token_table[name].combine_chunks() for name in ("token", "gains")]
    )
    batch_size = max(1, SHARED_WEIGHTS // len(class_table))

    def compute_log_scores(
        tokens: pa.Array, n_rare: pa.Array, rare_weights: pa.Array
    ) -> np.ndarray:
        log_prior, unseen_log_prob, vocabulary, common_weights = broadcast_model.value
        n_rows = len(tokens)
        vocab_indices = pc.index_in(tokens.flatten(), vocabulary)
        common_row_indices = (
            pc.list_parent_indices(tokens).filter(vocab_indices.is_valid()).to_numpy()
        )
        scores = log_prior + np.outer(
            np.bincount(common_row_indices, minlength=n_rows) + n_rare.to_numpy(),
            unseen_log_prob,
        )
        contributions = [
            (common_row_indices, common_weights.take(vocab_indices.drop_null())),
            (np.arange(n_rows), rare_weights),
        ]
        for row_indices, weight_lists in contributions:
            class_codes, weights = (
                field.to_numpy() for field in weight_lists.flatten().flatten()
            )
            flat_indices = (
                row_indices[pc.list_parent_indices(weight_lists).to_numpy()]
                * len(log_prior)
                + class_codes
            )
            scores += np.bincount(flat_indices, weights, scores.size).reshape(
                scores.shape
            )
        return scores

    def predict(tokens: pa.Array, n_rare: pa.Array, rare_weights: pa.Array) -> pa.Array:
        class_codes = np.empty(len(tokens), np.int32)
        relative_mass = np.empty(len(tokens))
        for start in range(0, len(tokens), batch_size):
            batch = slice(start, start + batch_size)
            scores = compute_log_scores(
                tokens[batch], n_rare[batch], rare_weights[batch]
            )
            class_codes[batch] = scores.round(9).argmax(axis=1)
            relative_mass[batch] = np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(class_codes), pa.array(relative_mass)], ["code", "mass"]
        )

    return F.arrow_udf(predict, "code INT, mass DOUBLE")


def predict_chance(rows: DataFrame, label: str, is_training: str) -> DataFrame:
    """Add ``score``, the logistic regression probability that the boolean ``label`` is true."""
    training = rows.filter(is_training).selectExpr(
        "tokens", f"DOUBLE({label}) AS label"
    )
    (positive_rate,) = training.selectExpr("coalesce(avg(label), 0.5)").first()
    if training.isEmpty() or positive_rate in (0, 1):
        return rows.withColumn("score", F.lit(positive_rate))
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    # With standardization off, regularization shrinks rare tokens' weights more than common ones.
    regression = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    scored = regression.fit(hashing_tf.transform(training)).transform(
        hashing_tf.transform(rows)
    )
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )
