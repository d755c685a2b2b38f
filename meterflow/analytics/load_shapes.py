"""Clustering of transformers by daily load shape, such as residential or commercial."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.expressions import typed_literal
from meterflow.functions.power import load_kw
from meterflow.operators.columns import with_columns_computed_once
from meterflow.session import cached, checkpoint_dataframe

HOURS_PER_DAY = 24
MIN_COVERED_HOURS = 12

Centroids = list[list[float]]


def compute_load_shapes(serving: DataFrame) -> DataFrame:
    """Compute ``shape`` for each gateway with enough coverage: mean load per hour of the day, normalized to mean 1."""
    hourly_loads = (
        serving.select(
            "gateway_serial", F.hour("local_ts").alias("hour"), load_kw().alias("load")
        )
        .filter("load > 0")
        .groupBy("gateway_serial", "hour")
        .agg(F.avg("load").alias("load"))
    )
    profiles = hourly_loads.groupBy("gateway_serial").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "load"))).alias("by_hour"),
        F.avg("load").alias("level"),
    )
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(
            F.try_element_at("by_hour", hour) / F.col("level"), F.lit(1.0)
        ),
    )
    return profiles.filter(F.size("by_hour") >= MIN_COVERED_HOURS).select(
        "gateway_serial", shape.alias("shape")
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means until no gateway changes cluster. Farthest-first initialization makes the result deterministic.

    Each iteration is one pass over the shapes and collects only per-cluster aggregates to the driver.
    """
    shapes = checkpoint_dataframe(shapes)
    with cached(shapes):
        centroids, previous_centroids, sizes = (
            _init_centroids(shapes, num_clusters),
            [],
            [],
        )
        while centroids:
            new_centroids, sizes, num_reassigned = _kmeans_step(
                shapes, centroids, previous_centroids
            )
            if not num_reassigned:
                break
            previous_centroids, centroids = centroids, new_centroids
    return with_columns_computed_once(
        shapes, nearest=_nearest_centroid(centroids)
    ).select(
        "gateway_serial",
        "nearest.cluster_no",
        F.get(typed_literal(sizes, "array<bigint>"), "nearest.cluster_no").alias(
            "cluster_size"
        ),
        "nearest.squared_distance",
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_to(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        total = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(total.alias("squared_distance"), index.alias("cluster_no"))

    return F.array_min(
        F.transform(typed_literal(centroids, "array<array<double>>"), distance_to)
    )


def _init_centroids(shapes: DataFrame, num_clusters: int) -> Centroids:
    centroids: Centroids = []
    while len(centroids) < num_clusters:
        distances = shapes.withColumn(
            "distance", _nearest_centroid(centroids)["squared_distance"]
        )
        farthest = distances.orderBy(F.desc("distance"), "gateway_serial").first()
        if farthest is None or farthest["distance"] == 0:
            break
        centroids.append(farthest["shape"])
    return centroids


def _kmeans_step(
    shapes: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> tuple[Centroids, list[int], int]:
    """Return the updated centroids, cluster sizes and number of gateways reassigned since ``previous_centroids``."""
    assignments = with_columns_computed_once(
        shapes,
        now=_nearest_centroid(centroids)["cluster_no"],
        before=_nearest_centroid(previous_centroids)["cluster_no"],
    )
    mean_shape = F.expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    summary = assignments.groupBy("now").agg(
        mean_shape, F.count("*"), F.expr("count_if(not now <=> before)")
    )
    new_centroids = list(centroids)
    sizes = [0] * len(centroids)
    num_reassigned = 0
    for cluster, centroid, size, num_new_members in summary.collect():
        new_centroids[cluster], sizes[cluster] = centroid, size
        num_reassigned += num_new_members
    return new_centroids, sizes, num_reassigned
