"""Compare the generic operators with brute-force results on data with skewed keys, ties and nulls."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from skyetl.operators.clustering import with_clusters
from skyetl.operators.graph import connected_components
from skyetl.operators.joins import asof_join, interval_join, lookup_join, salted_join
from skyetl.operators.spatial import with_nearest_site, join_within_distance
from skyetl.operators.statistics import exact_percentiles, fit_least_squares
from skyetl.operators.timeline import (
    assign_session_ids,
    with_preceding_max,
    with_previous,
)
from skyetl.operators.versions import latest_per_key
from skyetl.runtime import session_settings
from tests.support.comparison import assert_same_rows, collect_rows, collect_unique_rows
from tests.support.frames import create_df

KEYS = ["hot"] * 4 + ["a", "b", None]


@pytest.fixture
def rng():
    return random.Random(11)


def make_timestamped_rows(rng, count, keys=KEYS):
    """Generate up to `count` random (key, time, id) rows, unique on (key, time)."""
    key_times = dict.fromkeys(
        (rng.choice(keys), rng.randrange(-60, 60)) for _ in range(count)
    )
    return [(key, time, row_id) for row_id, (key, time) in enumerate(key_times)]


def test_latest_per_key_preserves_nulls_in_latest_version(spark):
    df = create_df(
        spark,
        "key string, seq_no bigint, value int",
        [("a", 1, 5), ("a", 2, None), ("a", 2, None)],
    )
    assert collect_rows(latest_per_key(df, ["key"])) == [("a", 2, None)]


def test_lookup_join_allows_aqe_skew_handling(spark):
    df = spark.range(0, 60_000, 1, 6).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    lookup_df = df.groupBy("key").agg(F.max("id").alias("highest"))
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with session_settings(spark, skew_settings):
        match_count_df = lookup_join(df, lookup_df, ["key"]).agg(
            count_if(col("highest") >= col("id"))
        )
        assert match_count_df.collect()[0][0] == 60_000
    assert "skew=true" in match_count_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark):
    left_df = create_df(
        spark,
        "key string, id int",
        [("hot" if row_id < 600 else "cold", row_id) for row_id in range(605)],
    )
    right_df = create_df(
        spark,
        "key string, partner int",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = collect_rows(
            salted_join(left_df, right_df, ["key"], 20).select(
                "id", "partner", spark_partition_id()
            )
        )
    expected = [
        (row_id, partner)
        for row_id in range(605)
        for partner in ((1, 2) if row_id < 600 else (3,))
    ]
    assert sorted(pair[:2] for pair in pairs) == expected
    assert max(
        Counter(partition_id for *_, partition_id in pairs).values()
    ) < 0.6 * len(pairs)


@pytest.mark.parametrize(("back", "ahead"), [(3, 0), (4, 2)])
def test_asof_join(spark, rng, back, ahead):
    left = [
        (rng.choice(KEYS), rng.choice([*range(-70, 70), None]), row_id)
        for row_id in range(400)
    ]
    right = make_timestamped_rows(rng, 60)

    def find_nearest_id(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (abs(time - ts), right_id)
            for right_key, ts, right_id in right
            if right_key == key and -ahead <= time - ts <= back
        ]
        return min(candidates)[1] if candidates else None

    left_df = create_df(spark, "key string, time bigint, id int", left)
    right_df = create_df(spark, "key string, at bigint, offer int", right).select(
        "key", "offer", "at"
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], col("time"), col("at"), back, ahead
    )
    assert collect_unique_rows(joined_df, "id", "offer") == {
        (row_id, find_nearest_id(key, time)) for key, time, row_id in left
    }


@pytest.mark.parametrize("points_per_task", [None, 2])
def test_interval_join(spark, rng, points_per_task):
    points = make_timestamped_rows(rng, 200)
    intervals = [
        (key, start, start + rng.choice([0, 3, 40]), row_id)
        for key, start, row_id in make_timestamped_rows(rng, 25)
    ]
    joined_df = interval_join(
        create_df(spark, "key string, time bigint, point int", points),
        create_df(spark, "key string, start bigint, end bigint, span int", intervals),
        ["key"],
        col("time"),
        col("start"),
        col("end"),
        slot_width=7,
        points_per_task=points_per_task,
    )
    assert collect_unique_rows(joined_df, "point", "span") == {
        (point_id, interval_id)
        for key, time, point_id in points
        for interval_key, start, end, interval_id in intervals
        if key is not None and key == interval_key and start <= time <= end
    }


def test_with_previous_crosses_time_bucket_boundaries(spark, rng):
    rows = make_timestamped_rows(rng, 120)

    def find_previous_id(key, time):
        candidates = [
            (ts, row_id)
            for row_key, ts, row_id in rows
            if row_key == key and time - 3 <= ts < time
        ]
        return max(candidates)[1] if candidates else None

    result_df = with_previous(
        create_df(spark, "key string, time bigint, id int", rows),
        ["key"],
        col("time"),
        ["id"],
        3,
    )
    assert collect_unique_rows(
        result_df.withColumn("before", col("previous.id")), "id", "before"
    ) == {(row_id, find_previous_id(key, time)) for key, time, row_id in rows}


def test_with_preceding_max_propagates_across_blocks(spark, rng):
    rows = [
        (key, pos, rng.choice([value, None]))
        for key, pos, value in make_timestamped_rows(rng, 90, KEYS[:-1])
    ]

    def find_preceding_max(key, pos):
        return max(
            (
                value
                for row_key, row_pos, value in rows
                if row_key == key and row_pos < pos and value is not None
            ),
            default=None,
        )

    df = create_df(spark, "key string, place bigint, value int", rows)
    result_df = with_preceding_max(df, ["key"], "place", "value", [4, 5], "seen")
    assert collect_unique_rows(result_df, "key", "place", "seen") == {
        (key, pos, find_preceding_max(key, pos)) for key, pos, _ in rows
    }


def test_new_session_starts_only_when_max_gap_is_exceeded(spark):
    intervals = [("a", 0, 4), ("a", 9, 9), ("a", 15, 16), ("b", 99, 99)]
    intervals_df = create_df(spark, "key string, start bigint, end bigint", intervals)
    sessions_df = assign_session_ids(
        intervals_df, ["key"], col("start"), col("end"), max_gap=5
    )
    assert collect_unique_rows(sessions_df, "start", "session") == {
        (0, 0),
        (9, 0),
        (15, 1),
        (99, 0),
    }


def great_circle_km(point_a, point_b):
    """Compute great-circle distance from chord length, as an independent reference implementation."""
    unit_vectors = []
    for lat, lon in (map(math.radians, point) for point in (point_a, point_b)):
        unit_vectors.append(
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
        )
    return 2 * 6371 * math.asin(min(1, math.dist(*unit_vectors) / 2))


def test_distance_joins_handle_antimeridian_and_poles(spark, rng):
    def sample_coords():
        lat, lon, lon_spread = rng.choice(
            [(0, 0, 1), (45, 180, 1), (89.5, 0, 180), (-89.5, 0, 180)]
        )
        return (
            lat + rng.uniform(-0.5, 0.5),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )

    sites = [(site_id, *sample_coords()) for site_id in range(40)]
    sites += [(site_id + 40, lat, lon) for site_id, lat, lon in sites[:10]]
    points = [(point_id, *sample_coords()) for point_id in range(300)]
    within_radius = [
        (point_id, distance, site_id)
        for point_id, *point_coords in points
        for site_id, *site_coords in sites
        if (distance := great_circle_km(point_coords, site_coords)) <= 25
    ]
    points += [(300, None, 0.0), (301, 999.0, 0.0), (302, 0.0, 360.0)]
    join_args = (
        create_df(spark, "point int, lat double, lon double", points),
        ("lat", "lon"),
        create_df(spark, "site int, y double, x double", sites),
        ("y", "x"),
        25,
    )
    nearest = [
        min(
            (row for row in within_radius if row[0] == point_id),
            default=(point_id, None, None),
        )
        for point_id, *_ in points
    ]
    assert_same_rows(
        collect_rows(
            join_within_distance(*join_args).select("point", "distance_km", "site")
        ),
        within_radius,
    )
    assert_same_rows(
        collect_rows(
            with_nearest_site(*join_args).select("point", "distance_km", "site")
        ),
        nearest,
    )


def test_exact_percentiles_interpolate_like_numpy(spark, rng):
    rows = [(rng.choice(KEYS), rng.randrange(-5, 40)) for _ in range(300)] + [
        ("alone", 7)
    ]
    histogram_df = (
        create_df(spark, "key string, value int", rows).groupBy("key", "value").count()
    )
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert_same_rows(
        collect_rows(
            exact_percentiles(histogram_df, ["key"], "value", {"p50": 0.5, "p95": 0.95})
        ),
        [
            (
                key,
                len(values),
                min(values),
                max(values),
                *np.percentile(values, [50, 95]),
            )
            for key, values in groups.items()
        ],
    )


def test_least_squares_returns_nulls_without_unique_solution(spark):
    rows = [
        row
        for x in range(10)
        for row in (
            ("plane", x, x * x, 1 + 2 * x - 3 * x * x),
            ("constant", x, 0.1, x),
            ("collinear", x, 2 * x, x),
        )
    ]
    fits_df = fit_least_squares(
        create_df(spark, "key string, a double, b double, y double", rows),
        ["key"],
        "y",
        ["a", "b"],
    )
    singular_fits = [(key, 10, None, None, None) for key in ("constant", "collinear")]
    assert_same_rows(
        collect_rows(fits_df), [("plane", 10, 1.0, 2.0, -3.0), *singular_fits]
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
        (199, 150),
    ]
    components_df = connected_components(
        create_df(spark, "source int, target int", edges)
    )
    assert collect_unique_rows(components_df, "node", "component") == {
        (node, node // 100 * 100) for node in range(200) if node % 100
    }


def test_duplicate_points_do_not_create_extra_clusters(spark):
    points_df = create_df(
        spark, "name string, x double", [("d", 0.1), ("b", 0.7), ("c", 0.1), ("a", 0.7)]
    )
    clustered_df = with_clusters(points_df, "name", ["x"], 4)
    assert collect_unique_rows(clustered_df, "name", "cluster") == {
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("d", 1),
    }
