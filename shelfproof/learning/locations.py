"""Clustering shelving locations by the formats they hold, whatever they are called."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfproof.catalog import Catalog
from shelfproof.operators.holdings import single_format_copies
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint


def cluster_locations(catalog: Catalog, clusters: int = 12, seed: int = 0) -> DataFrame:
    """Each location with its cluster, and the distance of its format shares from the cluster's."""
    counts = (
        lookup(single_format_copies(catalog), catalog.locations, "location")
        .groupBy(F.col("location").alias("location_id"), "format")
        .count()
    )
    shares = checkpoint(
        counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY location_id) AS copies"
        ).selectExpr("location_id", "copies", "format", "count / copies AS share")
    )
    members = checkpoint(_assign_clusters(shares, clusters, seed))
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("size"))
    shares = shares.join(lookup(members, sizes, "cluster_id"), "location_id")
    centres = (
        shares.groupBy("cluster_id", "format")
        .agg(F.expr("sum(share / size) AS mean"))
        .selectExpr("*", "sum(mean * mean) OVER (PARTITION BY cluster_id) AS norm")
    )
    # Start from a location that holds nothing, and correct for the formats that it does hold.
    squared = "max(norm) + sum(pow(share - mean, 2) - mean * mean)"
    return (
        lookup(shares, centres, ["cluster_id", "format"])
        .groupBy("location_id", "copies", "cluster_id")
        .agg(F.expr(f"sqrt(greatest({squared}, 0)) AS distance"))
    )


def _assign_clusters(shares: DataFrame, clusters: int, seed: int) -> DataFrame:
    if shares.isEmpty():
        return shares.selectExpr("location_id", "0L AS cluster_id")
    profiles = checkpoint(
        _build_feature_vectors(shares).sortWithinPartitions("location_id")
    )
    model = KMeans(k=clusters, seed=seed).fit(profiles)
    return model.transform(profiles).selectExpr(
        "location_id", "BIGINT(prediction) AS cluster_id"
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Each location's ``features``: a sparse vector of its shares of all formats."""
    indexer = StringIndexer(
        inputCol="format", outputCol="place", stringOrderType="alphabetAsc"
    )
    places = indexer.fit(shares)
    held = F.expr(
        "sort_array(collect_list(struct(INT(place) AS place, share))) AS held"
    )
    # SQL has no constructor for sparse vectors, but reads their stored form from JSON.
    size = len(places.labels)
    sparse = f"struct(0 AS type, {size} AS size, held.place AS indices, held.share AS values)"
    stored = F.expr(f"to_json(struct({sparse} AS features))")
    parsed = F.from_json(stored, StructType().add("features", VectorUDT()))
    by_location = places.transform(shares).groupBy("location_id").agg(held)
    return by_location.select("location_id", parsed["features"].alias("features"))
