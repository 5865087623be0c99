"""Airport profiling by weather sensitivity and distribution of delay causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from skyetl.functions import all_not_null
from skyetl.functions.delays import CAUSE_COLUMNS
from skyetl.operators.clustering import with_clusters
from skyetl.operators.statistics import fit_least_squares
from skyetl.plans.daily_weather import with_plausible_weather
from skyetl.runtime import materialize

MIN_FLIGHTS_TO_FIT = 30
NUM_CLUSTERS = 4


def estimate_weather_effects(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate arrival delay minutes per mm of rain, knot of wind and km of visibility for each origin airport."""
    predictors = ("precip_mm", "wind_speed_kt", "visibility_km")
    complete_cases = with_plausible_weather(flights, weather).filter(
        all_not_null(*predictors)
    )
    coefficients = fit_least_squares(
        complete_cases, ["origin_airport"], "arrival_delay_min", predictors
    )
    eligible_airports = coefficients.filter(col("count") >= MIN_FLIGHTS_TO_FIT)
    return eligible_airports.withColumnsRenamed(
        {"count": "flights", "per_wind_speed_kt": "per_wind_kt"}
    )


def cluster_by_delay_cause(
    facts: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Compute each airport's share of delay minutes for the five causes, and cluster airports on those shares."""
    cause_cols = CAUSE_COLUMNS.values()
    delay_minutes = facts.groupBy("airport").agg(
        *[F.sum(greatest(name, lit(0.0))).alias(name) for name in cause_cols]
    )
    total_minutes = sum(col(name) for name in cause_cols)
    shares = {
        f"{cause.lower()}_share": try_divide(name, total_minutes)
        for cause, name in CAUSE_COLUMNS.items()
    }
    profiles = materialize(
        delay_minutes.filter(total_minutes > 0).withColumns(shares).drop(*cause_cols)
    )
    return with_clusters(profiles, "airport", list(shares), num_clusters)
