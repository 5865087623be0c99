"""Entry points for the ML jobs. Each takes a Spark session and a raw zone or its path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyetl.cleaning.zone import Source, resolve_raw_zone
from skyetl.learning import airport_profiles, delay_models, live_scoring, track_records
from skyetl.learning.training_sets import (
    DEFAULT_CUT_OFF,
    label_and_split_flights,
    write_training_sets,
)
from skyetl.plans.stations import prepare_departure_observations
from skyetl.runtime import new_scratch_path
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.stores import Lake
from skyetl.sources.raw import WEATHER_MESSAGES
from skyetl.sources.topics import FileTopic
from skyetl.streaming.runner import AVAILABLE_NOW, await_all_termination


def delay_training_sets(
    spark: SparkSession, source: Source, *, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Write training and test sets split by date."""
    zone = resolve_raw_zone(spark, source)
    labelled = label_and_split_flights(zone.flights, zone.weather, cut_off)
    return write_training_sets(labelled, new_scratch_path(spark, "training-sets"))


def predeparture_features(spark: SparkSession, source: Source) -> DataFrame:
    """Write rolling delay statistics for each flight's origin, airline and route, as of two hours before departure."""
    zone = resolve_raw_zone(spark, source)
    return store_whole(
        track_records.compute_recent_delay_stats(zone.flights, zone.airports),
        new_scratch_path(spark, "features"),
    )


def weather_delay_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of a weather delay for each held-out flight."""
    return delay_models.classify_weather_delays(
        delay_training_sets(spark, source), new_scratch_path(spark, "classifier")
    )


def arrival_delay_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the arrival delay in minutes for each held-out flight."""
    return delay_models.predict_arrival_delays(
        delay_training_sets(spark, source), new_scratch_path(spark, "regression")
    )


def live_delay_scoring(spark: SparkSession, source: Source) -> DataFrame:
    """Train on station history, then score the live weather stream."""
    zone = resolve_raw_zone(spark, source)
    lake = Lake(spark, new_scratch_path(spark, "live-scoring"))
    model_path = f"{lake.folder}/model"
    observations, station_links = prepare_departure_observations(zone)
    live_scoring.train_hourly_model(
        zone.flights, observations, station_links, model_path
    )
    scoring_job = live_scoring.build_scoring_ingest(model_path, zone.airports)
    weather_topic = FileTopic.replaying(WEATHER_MESSAGES, zone.folder)
    await_all_termination(
        scoring_job.start(
            spark, weather_topic, lake, f"{lake.folder}/_state", AVAILABLE_NOW
        )
    )
    return lake.table(scoring_job.table).read()


def weather_effect_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate delay minutes per unit of rain, wind and visibility at each airport."""
    zone = resolve_raw_zone(spark, source)
    return airport_profiles.estimate_weather_effects(zone.flights, zone.weather)


def airport_cause_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group airports into four clusters by their distribution of delay causes."""
    return airport_profiles.cluster_by_delay_cause(
        resolve_raw_zone(spark, source).facts
    )
