"""Cluster sessions by behaviour: turn count, duration, fallbacks and slot filling."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    log1p,
)

from turnfold.functions.labels import has_slot, is_fallback
from turnfold.operators.figures import entry_count
from turnfold.operators.skew import materialize_if_large
from turnfold.schema import SESSION_KEYS
from turnfold.sessions.summaries import compute_session_metrics
from turnfold.workspace import materialize

FEATURE_COLUMNS = ("turns", "seconds", "fallbacks", "slots")

_CELL_WIDTH = 0.1
_PIECES_PER_CELL = 4


def segment_sessions(
    turns: DataFrame, num_segments: int = 6, num_restarts: int = 2
) -> DataFrame:
    """Return each session with its features and k-means ``segment``, numbered in ascending order of centroid sum.

    K-means runs on the weighted cells of a fine grid over log-scaled features; the cell count barely grows with the data.
    """
    metrics = compute_session_metrics(
        turns, fallbacks=entry_count(is_fallback()), slots=entry_count(has_slot())
    )
    sessions = materialize_if_large(metrics.select(*SESSION_KEYS, *FEATURE_COLUMNS))
    log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
    cells = materialize(
        sessions.groupBy(
            *[floor(coordinate / _CELL_WIDTH) for coordinate in log_features]
        )
        .agg(array(*map(avg, log_features)).alias("mean"), count("*").alias("weight"))
        .select(array_to_vector(col("mean")).alias("features"), "weight")
    )
    return sessions.withColumn(
        "segment",
        _nearest_centroid(
            sorted(_fit_centroids(cells, num_segments, num_restarts), key=sum)
        ),
    )


def _fit_centroids(
    cells: DataFrame, num_segments: int, num_restarts: int
) -> list[list[float]]:
    num_cells, mean_weight = cells.agg(count("*"), avg("weight")).first()
    if num_cells <= num_segments:
        return [cell.features.tolist() for cell in cells.collect()] or [
            [0.0] * len(FEATURE_COLUMNS)
        ]
    # K-means initialization ignores weights, so split heavily weighted cells into several lower-weight rows.
    num_replicas = ceil(col("weight") * _PIECES_PER_CELL / mean_weight).cast("int")
    points = cells.select(
        explode(array_repeat("features", num_replicas)), col("weight") / num_replicas
    ).toDF(*cells.columns)
    k_means = KMeans(
        k=num_segments, weightCol="weight", solver="row", maxIter=50, tol=0.01
    )
    models = [k_means.setSeed(seed).fit(points) for seed in range(num_restarts)]
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = [
        " + ".join(
            f"pow(log1p({feature}) - {value}D, 2)"
            for feature, value in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    ]
    candidates = ", ".join(
        f"({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).segment")
