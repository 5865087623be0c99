"""Weather delay model that is trained on hourly station history and scores the live weather stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from skyetl.cleaning.messages import LIVE_REPORTS, accepted, weather_events
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.delays import weather_delayed
from skyetl.functions.weather import POOR_VISIBILITY_KM, report_in_common_units
from skyetl.learning.features import (
    fit_classifier,
    clipped_scale_expr,
    with_probability,
)
from skyetl.plans.stations import with_departure_weather
from skyetl.plans.traffic import locate_reports
from skyetl.runtime import staged
from skyetl.streaming.ingest import WEATHER_INGEST, IngestJob

LIVE_SCORES = replace(
    LIVE_REPORTS,
    name="analytics_live_delay_scores",
    description="The chance of a weather delay under each live report from an airport",
    columns="lat float, lon float, dt timestamp, airport_code string, probability double",
)

# Visibility only contributes below 10 km, because the live feed caps it at that value.
HOURLY_FEATURES = {
    "wet": "int(precip_mm > 0)",
    "rain": clipped_scale_expr("precip_mm", 0, 10),
    "snow": "int(precip_mm > 0 AND temperature_c BETWEEN -60 AND 1)",
    "wind": clipped_scale_expr("wind_speed_ms", 5, 20),
    "haze": clipped_scale_expr("visibility_km", 10, 0),
    "fog": f"int(visibility_km < {POOR_VISIBILITY_KM})",
}


def train_hourly_model(
    flights: DataFrame,
    observations: DataFrame,
    station_links: DataFrame,
    model_path: str,
) -> None:
    """Train a weather delay classifier on the observation at each departure and save the model."""
    landed = flights.filter(all_not_null("arrival_delay_min"))
    train_df = (
        with_departure_weather(landed, observations, station_links)
        .filter(all_not_null("observed_at"))
        .select(
            *alias_columns(
                temperature_c="temp_ambiente",
                wind_speed_ms="velocidad_viento",
                visibility_km="visibilidad",
                precip_mm="precipitacion",
                weather_delayed=weather_delayed(),
            )
        )
    )
    with staged(train_df) as staged_df:
        fit_classifier(
            staged_df, HOURLY_FEATURES, "weather_delayed"
        ).write().overwrite().save(model_path)


def build_scoring_ingest(model_path: str, airports: DataFrame) -> IngestJob:
    """Build a streaming job that scores airport weather reports and upserts them by location and timestamp."""
    model = PipelineModel.load(model_path)

    def score_reports(messages: DataFrame) -> DataFrame:
        reports = locate_reports(accepted(weather_events(messages)), airports).filter(
            all_not_null("airport_code")
        )
        return with_probability(model, reports.withColumns(report_in_common_units()))

    return IngestJob(score_reports, LIVE_SCORES, WEATHER_INGEST.pace)
