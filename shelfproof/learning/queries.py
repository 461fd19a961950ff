"""Queries that train and apply the ML models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.learning.anomalies import compute_anomaly_scores
from shelfproof.learning.dismissals import predict_dismissals
from shelfproof.learning.formats import predict_bib_formats, predict_copy_formats
from shelfproof.learning.locations import cluster_locations
from shelfproof.plans.audit import Audit


def item_format_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each copy's format from its shelving to find mismatches that keywords miss."""
    return predict_copy_formats(Catalog.from_folder(spark, data_dir))


def missing_format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bib's format from its MARC record to suggest one where it is missing."""
    return predict_bib_formats(Catalog.from_folder(spark, data_dir))


def dismissal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each finding's false-positive probability so real mismatches can be ranked first."""
    return predict_dismissals(Audit.from_folder(spark, data_dir))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by the formats they hold to match shelves across systems."""
    return cluster_locations(Catalog.from_folder(spark, data_dir))


def unusual_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each copy's label, location and loan type, given its format and system."""
    return compute_anomaly_scores(Catalog.from_folder(spark, data_dir))
