"""Deterministic k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tenderlake.execution import cached, run_concurrently

_POINTS_PER_TASK = 20_000


def fit_kmeans(
    points: DataFrame, key: str, starts: int, **params
) -> KMeansModel | None:
    """Return the lowest-cost model of `starts` seeded k-means runs, or None if `points` is empty.

    A seed only reproduces an initialization given the same partitioning and row order, so points
    are repartitioned and sorted by their unique `key`. This makes the model independent of how
    the input was stored.
    """
    count = points.count()
    if not count:
        return None
    partitioned = points.select(key, "features").repartition(
        count // _POINTS_PER_TASK + 1, key
    )
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimators = [KMeans(seed=seed, solver="row", **params) for seed in range(starts)]
    with cached(partitioned.sortWithinPartitions(key)) as train:
        fit_jobs = [partial(estimator.fit, train) for estimator in estimators]
        models = run_concurrently(points.sparkSession, fit_jobs)
    return min(models, key=lambda model: round(model.summary.trainingCost / count, 9))
