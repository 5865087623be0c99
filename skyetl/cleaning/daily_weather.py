"""Clean daily weather records, keyed by airport and local date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyetl.functions import all_not_null
from skyetl.functions.weather import normalize_conditions
from skyetl.operators.versions import latest_per_key

DAILY_KEY = ("airport_code", "date")


def get_latest_daily_weather(daily_df: DataFrame) -> DataFrame:
    """Return the latest record per airport and date, with ``conditions`` normalized."""
    latest_df = latest_per_key(daily_df.filter(all_not_null(*DAILY_KEY)), DAILY_KEY)
    return latest_df.withColumn("conditions", normalize_conditions("conditions"))
