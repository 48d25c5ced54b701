"""Customer groups learned by k-means from recency, frequency and spending."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, literal, aliased_columns
from starhouse.runtime import run_in_parallel, stage_with_metrics

# Logarithms keep a few very large accounts from claiming the clusters for themselves.
FEATURES = {
    "recency": "log1p(greatest(recency, 0))",
    "total_orders": "log1p(total_orders)",
    "total_sales": "log1p(total_sales)",
}

NUM_RESTARTS = 4
MIN_PARTITIONS = 4
CUSTOMERS_PER_PARTITION = 500_000

# The tolerance is in standard deviations; below it, hardly a customer changes cluster any more.
# The default solver fails when there are fewer distinct points than clusters.
_KMEANS_OPTIONS = {"weightCol": "weight", "maxIter": 100, "tol": 0.015, "solver": "row"}


def customer_clusters(report: DataFrame, k: int = 4) -> DataFrame:
    """Give each known customer with positive sales in the customer ``report`` a ``cluster_id``.

    Clusters are numbered from 1, the most recent buyers first.
    """
    buyers = report.filter("customer_key IS NOT NULL AND total_sales > 0")
    customers, moments = stage_with_metrics(
        buyers.select("customer_key", *FEATURES),
        **{
            f"{name}_mean": f"round(avg({value}), 12)"
            for name, value in FEATURES.items()
        },
        **{
            f"{name}_spread": f"round(stddev_pop({value}), 12)"
            for name, value in FEATURES.items()
        },
    )
    axes = [_standardise_expr(name, moments) for name in FEATURES]
    distances = ", ".join(
        _squared_distance_expr(axes, centre)
        for centre in _fit_centroids(customers, axes, k)
    )
    nearest = "int(array_position(_distances, array_min(_distances))) AS cluster_id"
    measured = with_columns(customers, _distances=f"array({distances})")
    return measured.selectExpr(*customers.columns, nearest)


def _standardise_expr(name: str, moments: Mapping[str, float | None]) -> str:
    mean = moments[f"{name}_mean"]
    spread = moments[f"{name}_spread"]
    return (
        f"({FEATURES[name]} - {literal(mean)}) / {literal(spread)}" if spread else "0D"
    )


def _squared_distance_expr(axes: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({axis} - {literal(at)}, 2)" for axis, at in zip(axes, centre)
    )


def _fit_centroids(
    customers: DataFrame, axes: Sequence[str], k: int
) -> list[tuple[float, ...]]:
    """The best centres of several seeded runs over the distinct points, weighted by their count.

    Seeding samples each partition in turn. The points are therefore laid out by their values
    alone, which makes the result the same on any cluster.
    """
    size = customers.count()
    if not size:
        return [(0.0,) * len(axes)]
    points = (
        customers.groupBy(*FEATURES)
        .agg(*aliased_columns(weight="count(*)"))
        .repartition(max(MIN_PARTITIONS, size // CUSTOMERS_PER_PARTITION), *FEATURES)
        .sortWithinPartitions(*FEATURES)
        .selectExpr(f"array({', '.join(axes)}) AS point", "weight")
        .select(array_to_vector("point").alias("features"), "weight")
        .persist()
    )
    try:
        runs = (
            KMeans(k=k, seed=seed, **_KMEANS_OPTIONS) for seed in range(NUM_RESTARTS)
        )
        models = run_in_parallel(
            customers.sparkSession, [partial(run.fit, points) for run in runs]
        )
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centre.tolist()) for centre in best.clusterCenters())
