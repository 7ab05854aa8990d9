"""User segmentation by k-means on counts of likes, intents, purchases and distinct products."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, count_distinct, lit, log1p, struct

from marketmesh.functions.events import action_counts, all_not_null
from marketmesh.storage.scratch import save

COUNT_COLUMNS = ("likes", "intents", "purchases", "products")


def user_segments(
    events: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's four counts and ``segment``, numbered from least to most active.

    The features are ``ln(1 + count)``. Most users share a feature vector with many others, so the
    distinct vectors are clustered, weighted by user count. This is equivalent, on far fewer rows.
    """
    users = save(
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*action_counts(), count_distinct("product_id").alias("products"))
    )
    if users.count == 0:
        return users.rows.withColumn("segment", lit(0))
    features = [log1p(name) for name in COUNT_COLUMNS]
    weighted_points = users.rows.groupBy(*COUNT_COLUMNS).count()
    examples = weighted_points.select(
        array_to_vector(array(*features)).alias("features"), "count"
    )
    model = KMeans(
        k=segment_count, weightCol="count", maxIter=50, tol=0.005, seed=seed
    ).fit(examples)

    def build_distance_struct(segment: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (feature - value) ** 2 for feature, value in zip(features, centroid)
        )
        return struct(squared_distance.alias("distance"), lit(segment).alias("segment"))

    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    nearest = array_min(
        array(*(build_distance_struct(*cluster) for cluster in enumerate(centroids)))
    )
    return users.rows.withColumn("segment", nearest["segment"])
