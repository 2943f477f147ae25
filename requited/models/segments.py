"""Clustering swipers by how they behave."""

import logging
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.sources.scratch import WorkingTable

log = logging.getLogger(__name__)


def swiper_segments(lake: DataFrame, segments: int = 5) -> DataFrame:
    """Each swiper's volume, like rate, active days and k-means ``segment``. Segments are numbered by rising volume."""
    behaviour = (
        lake.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("swipes"),
            (F.count_if("is_like") / F.count("*")).alias("like_rate"),
            F.count_distinct("ingest_date").alias("active_days"),
        )
    )
    axes = {
        "volume": F.log("swipes"),
        "liking": F.col("like_rate"),
        "regularity": F.log("active_days"),
    }
    moments = {
        f"{name}_{of.__name__}": of(axis)
        for name, axis in axes.items()
        for of in (F.avg, F.stddev_pop)
    }
    swipers = WorkingTable(behaviour, "swipers", **moments)

    def standardised(name: str) -> Column:
        mean = swipers.measured[f"{name}_avg"]
        deviation = swipers.measured[f"{name}_stddev_pop"]
        return (axes[name] - mean) / deviation if deviation else F.lit(0.0)

    point = [standardised(name) for name in axes]
    points = WorkingTable(
        swipers.rows.groupBy(F.array(*point).alias("point")).count(), "points"
    )
    centres = sorted(_fit_centroids(points, segments)) or [[0.0] * len(axes)]
    distances = F.array(
        *[
            sum((value - at) ** 2 for value, at in zip(point, centre))
            for centre in centres
        ]
    )
    return swipers.rows.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(points: WorkingTable, segments: int) -> list[list[float]]:
    """Cluster the distinct points, weighted by their users. A start that leaves a segment empty is tried anew."""
    if points.count <= segments:
        return [row.point for row in points.rows.collect()]
    vectors = points.rows.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    for seed in count():
        start = "random" if seed else "k-means||"
        model = KMeans(
            k=segments,
            weightCol="count",
            initMode=start,
            seed=seed,
            maxIter=100,
            tol=0.005,
        ).fit(vectors)
        if model.summary.numIter >= model.getMaxIter():
            log.warning(
                "k-means has not converged in %d iterations", model.getMaxIter()
            )
        if len(model.clusterCenters()) == segments and all(model.summary.clusterSizes):
            return [centre.tolist() for centre in model.clusterCenters()]
