"""Listener segmentation by time-of-day listening patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from starmart.functions.times import hour_of_day
from starmart.sources.scratch import materialize

# Inclusive UTC hour range of each day part.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}


def compute_day_part_shares(plays: DataFrame) -> DataFrame:
    """Compute the share of each listener's plays in each day part."""
    hour = hour_of_day(col("ts"))
    shares = (
        (count_if(hour.between(*hours)) / count("*")).alias(part)
        for part, hours in DAY_PARTS.items()
    )
    return plays.groupBy("user_id").agg(*shares)


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Return day part shares with a k-means `segment`, numbered from earliest to latest listening time."""
    shares = materialize(compute_day_part_shares(plays), "shares")
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    features = shares.withColumn("features", array_to_vector(array(*DAY_PARTS)))
    # Unlike the default solver, the row solver handles fewer distinct listeners than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, solver="row").fit(features)
    centroids = sorted(
        model.clusterCenters(), key=lambda centroid: centroid @ range(len(DAY_PARTS))
    )
    distances = array(
        *(
            sum(
                (col(part) - float(share)) ** 2
                for part, share in zip(DAY_PARTS, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return shares.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
