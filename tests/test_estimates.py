"""Validate reports that have no SQL equivalent against exact computations over the same rows."""

from collections import Counter

import numpy as np
import pytest

from skyetl.cleaning.zone import RawZone
from skyetl.learning.airport_profiles import cluster_by_delay_cause
from skyetl.learning.queries import airport_cause_clusters, weather_effect_fit
from skyetl.plans.queries import (
    delay_percentiles_approx,
    delay_spread_rank,
    station_climate_approx,
)
from skyetl.runtime import session_settings
from skyetl.streaming.queries import distinct_aircraft_approx
from tests.support.comparison import assert_same_rows, collect_rows, run_sql
from tests.support.reports import parametrize_results


def assert_within_rank_error(estimates, exact, probabilities):
    """Assert that each approximate percentile has a rank error of at most 1%.

    Rows of ``estimates`` hold the group key, count and percentiles; rows of ``exact`` hold the group key and values.
    """
    values_by_key = {
        tuple(key): np.array(values) for *key, values in collect_rows(exact)
    }
    num_key_columns = exact.num_columns - 1
    estimates_by_key = {
        row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(estimates)
    }
    assert estimates_by_key.keys() == values_by_key.keys()
    for key, (count, *percentiles) in estimates_by_key.items():
        values = values_by_key[key]
        assert count == len(values) and percentiles == sorted(percentiles)
        for probability, estimate in zip(probabilities, percentiles, strict=True):
            assert values.min() <= estimate <= values.max()
            assert (
                (values < estimate).mean() - 0.01
                <= probability
                <= (values <= estimate).mean() + 0.01
            )


@parametrize_results([delay_percentiles_approx], "odd", "medium")
def test_delay_percentiles_are_within_one_percent_rank_error(result):
    exact_sql = """
        SELECT ciudad_origen, date_trunc('month', fecha_vuelo)::DATE AS month_start, list(retraso_llegada)
        FROM ${dated_flights} WHERE retraso_llegada IS NOT NULL GROUP BY ROLLUP (ciudad_origen, month_start)
    """
    assert_within_rank_error(
        result.table, run_sql(result.raw, exact_sql), (0.5, 0.9, 0.99)
    )


@parametrize_results([station_climate_approx], "odd", "medium")
def test_station_climate_percentiles_are_within_one_percent_rank_error(result):
    exact_sql = """
        SELECT estacion_m, month(fecha_medicion), measure, list(amount)
        FROM ${station_observations} UNPIVOT (amount FOR measure IN (temp_ambiente, velocidad_viento, visibilidad))
        GROUP BY ALL
    """
    assert_within_rank_error(
        result.table, run_sql(result.raw, exact_sql), (0.05, 0.5, 0.95)
    )


@parametrize_results([distinct_aircraft_approx], "odd", "medium")
def test_approx_distinct_aircraft_counts_are_within_ten_percent(result):
    exact_counts = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(result.raw, "FROM ${exact_traffic_density}"))
    }
    approx_counts = {row[:4]: row[4] for row in collect_rows(result.table)}
    assert approx_counts == pytest.approx(exact_counts, rel=0.1, abs=2)


@parametrize_results([delay_spread_rank], "odd", "medium")
def test_delay_spread_rank_matches_pagerank_fixed_point(result):
    delayed_flights_sql = """
        SELECT origin_airport, dest_airport FROM ${current_flights}
        WHERE arrival_delay_min >= 15 AND origin_airport <> dest_airport
    """
    flights = collect_rows(run_sql(result.raw, delayed_flights_sql))
    outbound, inbound = (Counter(endpoints) for endpoints in zip(*flights, strict=True))
    airports = sorted(outbound | inbound)
    routes = Counter(flights)
    n = len(airports)
    transitions = [
        [routes[src, dst] / inbound[dst] if inbound[dst] else 1 / n for dst in airports]
        for src in airports
    ]
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * np.array(transitions), np.full(n, 0.15 / n)
    )
    assert_same_rows(
        collect_rows(result.table),
        [
            (airport, outbound[airport], inbound[airport], score)
            for airport, score in zip(airports, scores, strict=True)
        ],
    )


@parametrize_results([weather_effect_fit], "odd", "medium")
def test_weather_effects_match_least_squares_fit(result):
    observations_sql = """
        SELECT origin_airport, list([1, precip_mm, wind_speed_kt, visibility_km, arrival_delay_min])
        FROM ${flights_with_plausible_weather}
        WHERE precip_mm + wind_speed_kt + visibility_km IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 30
    """
    matrices = {
        airport: np.array(rows)
        for airport, rows in collect_rows(run_sql(result.raw, observations_sql))
    }
    assert matrices
    assert_same_rows(
        collect_rows(result.table),
        [
            (airport, len(rows), *np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0])
            for airport, rows in matrices.items()
        ],
    )


@parametrize_results([airport_cause_clusters], "odd", "medium")
def test_cause_clusters_are_deterministic_and_locally_optimal(spark, result):
    rows = sorted(collect_rows(result.table))
    totals_sql = """
        SELECT airport, sum(greatest(carrier_delay, 0)), sum(greatest(weather_delay, 0)), sum(greatest(nas_delay, 0)),
            sum(greatest(security_delay, 0)), sum(greatest(late_aircraft_delay, 0))
        FROM ${monthly_facts} GROUP BY 1
    """
    totals = {
        airport: np.array(causes)
        for airport, *causes in collect_rows(run_sql(result.raw, totals_sql))
        if any(causes)
    }
    assert_same_rows(
        [row[:-1] for row in rows],
        [(airport, *delays / delays.sum()) for airport, delays in totals.items()],
    )

    shares = np.array([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array(
        [shares[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(rows)), labels] <= distances.min(axis=1) + 0.01
    ).all()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            collect_rows(
                cluster_by_delay_cause(RawZone(spark, result.raw).facts.repartition(7))
            ),
            rows,
        )
