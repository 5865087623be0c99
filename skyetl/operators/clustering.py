"""Deterministic k-means. Points stay on the executors; each iteration collects only the k centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    lit,
    log,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

from skyetl.operators import ConvergenceError

Centre = tuple[float, ...]

_MAX_ITERATIONS = 500
_HASH_RANGE = 2**32
# Round the means so that floating-point summation order across partitions does not affect the centres.
_CENTRE_DECIMALS = 12


def _squared_distances(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> Column:
    def squared_distance(centre: Column) -> Column:
        differences = zip_with(array(*feature_cols), centre, lambda x, y: x - y)
        return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(lit([list(centre) for centre in centres]), squared_distance)


def _nearest_centre_index(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> Column:
    distances = _squared_distances(feature_cols, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centres(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    centres: list[Centre],
    k: int,
) -> list[Centre]:
    """Add centres using k-means++ until there are ``k`` or every point coincides with a centre.

    Sampling uses a hash of ``id_col``, so it does not depend on partitioning.
    """
    uniform = (pmod(xxhash64(id_col), lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE
    while len(centres) < k:
        weight = (
            array_min(_squared_distances(feature_cols, centres))
            if centres
            else lit(1.0)
        )
        candidates = points.filter(weight > 10.0 ** (2 - 2 * _CENTRE_DECIMALS))
        sampled_point = (
            candidates.orderBy((weight / -log(uniform)).desc(), id_col)
            .select(*feature_cols)
            .first()
        )
        if sampled_point is None:
            break
        centres = [*centres, tuple(sampled_point)]
    return centres


def with_clusters(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 0 in order of each cluster's minimum ``id_col``.

    All ``k`` clusters are used unless there are fewer distinct points. Lloyd's algorithm converges
    when no centre moves more than ``tolerance`` on any axis. ``points`` is scanned once per
    iteration, so it should be materialized.
    """
    centres = _seed_centres(points, id_col, feature_cols, [], k)
    if not centres:
        return points.withColumn("cluster", lit(0))
    means = array(
        *[F.round(avg(feature), _CENTRE_DECIMALS) for feature in feature_cols]
    )
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centre_index(feature_cols, centres)
        summary = points.groupBy(nearest.alias("centre")).agg(
            F.min(id_col).alias("smallest"), means.alias("mean")
        )
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.smallest)
        converged = len(clusters) == len(centres) and all(
            abs(new - old) <= tolerance
            for cluster in clusters
            for new, old in zip(cluster.mean, centres[cluster.centre], strict=True)
        )
        if converged:
            order = lit([cluster.centre for cluster in clusters])
            return points.withColumn(
                "cluster", (array_position(order, nearest) - 1).cast("int")
            )
        updated_centres = [tuple(cluster.mean) for cluster in clusters]
        centres = _seed_centres(
            points, id_col, feature_cols, updated_centres, len(centres)
        )
    raise ConvergenceError(
        f"Cluster centres still moved after {_MAX_ITERATIONS} passes"
    )
