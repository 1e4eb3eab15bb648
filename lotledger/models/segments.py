"""Data-driven manager segmentation that complements the fixed tiers."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, sqrt, stddev_pop, when

from lotledger.functions.rules import violation_rate
from lotledger.models.training import fit_kmeans
from lotledger.operators.relational import join_group_summary
from lotledger.workspace import materialize


def segment_managers(managers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each manager's k-means `segment` and its `distance` from that segment's centroid.

    Features are portfolio size, building size, violation rate and mixed-use count, log-transformed and standardized.
    """
    features = {
        "buildings": col("building_count"),
        "size": col("avg_units"),
        "rate": violation_rate(),
        "mixed_use": col("mixed_use_count"),
    }
    log_features = materialize(
        managers.select(
            "manager", *(log1p(value).alias(name) for name, value in features.items())
        )
    )
    feature_stats = log_features.agg(
        *(avg(name).alias(f"{name}_mean") for name in features),
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{name}_spread")
            for name in features
        ),
    )
    standardized = {
        name: (col(name) - col(f"{name}_mean")) / col(f"{name}_spread")
        for name in features
    }
    scaled = (
        join_group_summary(log_features, feature_stats)
        .withColumns(standardized)
        .fillna(0.0)
    )

    clustered = scaled.withColumn("segment", lit(1))
    if not log_features.isEmpty():
        points = scaled.withColumn("features", array_to_vector(array(*features)))
        model = fit_kmeans(points, num_segments, weight=lit(1))
        clustered = model.transform(points).withColumn("segment", col("prediction") + 1)
    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"{name}_center") for name in features)
    )
    distance = sqrt(
        sum(F.pow(col(name) - col(f"{name}_center"), 2) for name in features)
    )
    return join_group_summary(clustered, centroids, ["segment"]).select(
        "manager", "segment", distance.alias("distance")
    )
