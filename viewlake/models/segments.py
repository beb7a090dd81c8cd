"""Viewer segmentation by behaviour and device."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from viewlake.events.enrich import has_type
from viewlake.events.model import DEVICE_TYPES, EVENT_TYPES
from viewlake.functions.text import normalize_label
from viewlake.storage import materialize


def behaviour_shares(app_events: DataFrame) -> DataFrame:
    """Compute each user's event count and share of events per event type and device type."""
    conditions = [
        *map(has_type, EVENT_TYPES),
        *[normalize_label(col("device_type")) == device for device in DEVICE_TYPES],
    ]
    shares = array(*[count_if(condition) / count("*") for condition in conditions])
    users = app_events.filter(col("user_id").isNotNull()).groupBy("user_id")
    return users.agg(count("*").alias("events"), shares.alias("shares"))


def segment_viewers(
    app_events: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users by their behaviour shares with k-means. Segment IDs start at 0."""
    users = materialize(behaviour_shares(app_events)).withColumn(
        "features", array_to_vector(col("shares"))
    )
    min_shares, max_shares = users.agg(F.min("shares"), F.max("shares")).first()
    # K-means needs at least two distinct points.
    if min_shares == max_shares:
        return users.select("user_id", "events", lit(0).alias("segment"))
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(users)
    return model.transform(users).select("user_id", "events", "segment")
