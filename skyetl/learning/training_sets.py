"""Training and test sets for predicting delays caused by weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, month, when

from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.delays import is_delayed, weather_delayed
from skyetl.plans.daily_weather import with_plausible_weather

DEFAULT_CUT_OFF = date(2023, 10, 1)


def label_and_split_flights(
    flights: DataFrame, weather: DataFrame, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return flights with features, labels and a ``split`` column: train before ``cut_off``, otherwise test.

    Splitting by date ensures that models are evaluated on unseen weather. To avoid target leakage,
    features come only from the schedule and the weather, never from the flight's outcome.
    """
    return with_plausible_weather(
        flights.filter(all_not_null("flight_date")), weather
    ).select(
        "flight_id",
        when(col("flight_date") < cut_off, "train").otherwise("test").alias("split"),
        "flight_date",
        "airline",
        "origin_airport",
        "dest_airport",
        *alias_columns(
            month=month("flight_date"), departure_hour=hour("scheduled_departure")
        ),
        "temperature_c",
        "wind_speed_kt",
        "visibility_km",
        "precip_mm",
        "storm_flag",
        "arrival_delay_min",
        *alias_columns(
            is_delayed=is_delayed().cast("int"), weather_delayed=weather_delayed()
        ),
    )


def write_training_sets(labelled: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``split=train`` and ``split=test`` partitions under ``output_dir`` and read them back."""
    labelled.write.partitionBy("split").mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(output_dir)
    return (
        labelled.sparkSession.read.schema(labelled.schema)
        .parquet(output_dir)
        .select(*labelled.columns)
    )
