"""Model tests. Accuracy is evaluated on held-out rows."""

import math
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfproof import Catalog
from shelfproof.learning import classifier, queries
from shelfproof.learning.classifier import SMOOTHING, predict_chance, predict_class
from shelfproof.learning.formats import record_tokens_sql
from shelfproof.learning.locations import cluster_locations
from shelfproof.session import get_checkpoint_folder
from tests.support import (
    NORTH,
    SOUTH,
    ConsortiumBuilder,
    assert_rows_equal,
    to_multiset,
    datafield,
    expected,
    create_dataframe,
    marc_record,
    stored,
)


def reference_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    num_positives = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~is_positive).sum()
    )


def test_copy_format_classifier_halves_majority_baseline_errors(spark, sample):
    predictions = queries.item_format_classifier(spark, sample).toPandas()
    training = predictions[~predictions.held_out]
    held_out = predictions[predictions.held_out]
    baseline_errors = (held_out.format != training.format.mode()[0]).sum()
    assert (held_out.format != held_out.predicted_format).sum() <= baseline_errors / 2
    assert (predictions.held_out == (predictions.bib_id % 5 == 0)).all()


def test_predicts_known_format_for_every_edge_case_copy(spark, tangled):
    predictions = queries.item_format_classifier(spark, tangled).toPandas()
    copies = expected(tangled, "single_format_copies").select("copy_id, bib_id, format")
    assert to_multiset(
        predictions[["copy_id", "bib_id", "format"]].values
    ) == to_multiset(copies.fetchall())
    assert set(predictions.predicted_format) <= set(
        predictions[~predictions.held_out].format
    )
    assert predictions.confidence.between(0, 1).all()


def test_bib_format_prediction_meets_accuracy_threshold(spark, sample):
    predictions = queries.missing_format_prediction(spark, sample).toPandas()
    held_out = predictions[predictions.usage == "test"]
    assert (
        len(held_out) >= 300
        and (held_out.format == held_out.predicted_format).mean() >= 0.85
    )


def test_predicts_every_missing_bib_format_regardless_of_record_content(spark, tangled):
    predictions = queries.missing_format_prediction(spark, tangled).toPandas()
    missing_format_ids = [
        row[0] for row in expected(tangled, "bibs_without_format").fetchall()
    ]
    assert sorted(predictions[predictions.usage == "missing"].bib_id) == sorted(
        missing_format_ids
    )
    assert set(predictions.predicted_format) <= set(
        predictions[predictions.usage == "train"].format
    )


@pytest.mark.parametrize(
    "predict, kind", [(predict_class, "STRING"), (predict_chance, "BOOLEAN")]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, predict, kind):
    def get_predictions(held_out_label: bool):
        label_expr = f"{kind}(IF(id < 40, id % 3 = 0, {held_out_label})) AS answer"
        df = spark.range(0, 60, 1, 1).selectExpr(
            "id", "array(STRING(id % 3)) AS tokens", label_expr
        )
        return predict(df, "answer", is_training="id < 40").drop("tokens", "answer")

    assert_rows_equal(get_predictions(True), get_predictions(False).collect())


def test_classifier_retains_all_classes_and_rare_tokens(spark):
    tokens_expr = "transform(sequence(1, 10), n -> concat(id % 2000, '/', n)) AS tokens"
    df = spark.range(4000).selectExpr(
        "id", tokens_expr, "STRING(id % 200) kind", "id % 2 = 0 yes"
    )
    assert (
        predict_class(df, "kind", "id < 2000").where("predicted = kind").count() == 4000
    )
    assert (
        predict_chance(df, "yes", "id < 2000").where("yes = (score > 0.5)").count()
        == 4000
    )


def test_avoids_materializing_row_class_pairs_and_is_independent_of_shared_weight_limit(
    spark, monkeypatch
):
    tokens_expr = "array('all', STRING(id), concat('group', id % 70)) AS tokens"
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", tokens_expr, "STRING(id % 50) AS kind"
    )
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    predictions = predict_class(df, "kind", "id < 800").drop("tokens").collect()
    files = [
        file
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        for file in path.glob("*.parquet")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in files) < 10 * 1000
    monkeypatch.setattr(classifier, "SHARED_WEIGHTS", 200)
    assert_rows_equal(predict_class(df, "kind", "id < 800").drop("tokens"), predictions)


def test_confidence_is_the_naive_bayes_posterior(spark):
    examples = [
        ("ab", "x"),
        ("a", "x"),
        ("", "x"),
        ("bc", "y"),
        ("d", "z"),
        ("de", "z"),
    ]
    test_texts = ["a", "bd", "cq", "q", "", "abcde"]
    rows = [(list(text), label) for text, label in examples] + [
        (list(text), None) for text in test_texts
    ]
    df = create_dataframe(spark, "tokens ARRAY<STRING>, kind STRING", rows)
    predictions_df = predict_class(df, "kind", is_training="kind IS NOT NULL")

    def compute_posterior(text):
        joint = {}
        for class_label in "xyz":
            texts = [example for example, label in examples if label == class_label]
            class_tokens = "".join(texts)
            likelihoods = (
                (class_tokens.count(t) + SMOOTHING)
                / (len(class_tokens) + 5 * SMOOTHING)
                for t in text
            )
            joint[class_label] = len(texts) * math.prod(likelihoods)
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values())
        )

    predictions = {
        "".join(row.tokens): row[2:]
        for row in predictions_df.where("kind IS NULL").collect()
    }
    assert predictions == {
        text: compute_posterior(text.replace("q", "")) for text in test_texts
    }


def test_tokenizes_all_description_subfields(spark):
    subfields = (
        '<subfield code="a">1 disc</subfield> <subfield code="b">sound</subfield>'
    )
    description_field = f'<datafield tag="300">{subfields}</datafield>'
    record = marc_record(fields=description_field + datafield("500", "note"))
    (tokens,) = (
        create_dataframe(spark, "marc STRING", [(record,)])
        .selectExpr(record_tokens_sql())
        .first()
    )
    assert [token for token in tokens if "description" in token] == [
        "description:disc",
        "description:sound",
    ]


def test_clustering_separates_locations_by_rare_formats(spark, tmp_path):
    builder = ConsortiumBuilder()
    for location in range(6):
        builder.add("copy_location", id=location, name="")
        for format_index in [*range(98), 98 + location % 2]:
            builder.copy(bib=builder.bib([f"format {format_index}"]), location=location)
    rows = cluster_locations(
        Catalog.from_folder(spark, builder.write(tmp_path)), 2
    ).collect()
    assert (
        len({row.cluster_id for row in rows}) == 2
        and max(row.distance for row in rows) < 1e-6
    )


def test_handles_empty_and_single_class_training_sets(spark):
    schema = "tokens ARRAY<STRING>, kind STRING, yes BOOLEAN"
    df = create_dataframe(
        spark, schema, [(["a"], "it's", True), (["b"], "other", False)]
    )
    output_columns = ["predicted", "confidence"]
    assert_rows_equal(
        predict_class(df, "kind", "false").select(*output_columns), [(None, None)] * 2
    )
    assert_rows_equal(
        predict_class(df, "kind", "yes").select(*output_columns), [("it's", 1.0)] * 2
    )
    assert_rows_equal(predict_chance(df, "yes", "false").select("score"), [(0.5,)] * 2)
    assert_rows_equal(predict_chance(df, "yes", "yes").select("score"), [(1.0,)] * 2)


@pytest.mark.parametrize("catalog", ["sample", "tangled"])
def test_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, request, catalog
):
    folder = request.getfixturevalue(catalog)
    copies = expected(folder, "single_format_copies").df()
    copies = copies[
        copies.location.isin([row["id"] for row in stored(folder, "copy_location")])
    ]
    profiles = pd.crosstab(
        copies.location.astype(int), copies.format, normalize="index"
    )
    clusters = (
        queries.location_clusters(spark, folder)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    assert clusters.copies.to_dict() == copies.location.value_counts().to_dict()
    assert clusters.cluster_id.between(0, 11).all()
    offsets = profiles - profiles.groupby(clusters.cluster_id).transform("mean")
    assert list(clusters.distance) == pytest.approx(
        list((offsets**2).sum(axis=1) ** 0.5), abs=1e-6
    )
    assert (clusters.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_single_location_forms_one_cluster(spark, tmp_path):
    builder = ConsortiumBuilder()
    builder.copy()
    clusters_df = queries.location_clusters(spark, builder.write(tmp_path))
    assert_rows_equal(clusters_df.drop("location_id"), [(1, 0, 0.0)])


def test_outliers_are_scored_relative_to_their_own_system(spark, tmp_path):
    builder = ConsortiumBuilder()
    for library, usual_modifier in [(NORTH, "Book"), (SOUTH, "Loan")] * 40:
        builder.copy(modifier=usual_modifier, circ_lib=library)
    outlier_id = builder.copy(modifier="Loan", circ_lib=NORTH)
    builder.add("item_copy", id=1)
    rows = queries.unusual_holdings(spark, builder.write(tmp_path)).collect()
    first, second, *_ = sorted(rows, key=lambda row: -row.score)
    assert len(rows) == 82
    assert (first.copy_id, first.oddest_field) == (outlier_id, "modifier")
    assert first.score > 2 * second.score
