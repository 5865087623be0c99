"""Data profiling for the inputs: values lost in cleaning, missing data and cross-dataset inconsistencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_max,
    array_min,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    dayofyear,
    explode,
    lag,
    lit,
    make_date,
    sequence,
    size,
    sort_array,
    trim,
    when,
    year,
    zip_with,
)

from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.clock import (
    HOUR,
    SECOND,
    local_date,
    time_bucket,
    wall_clock_to_micros,
)
from skyetl.functions.delays import CAUSE_COLUMNS
from skyetl.functions.parsing import TRACE_TEXT, duration_minutes, is_plain_decimal
from skyetl.functions.weather import MS_PER_KNOT, ZERO_CELSIUS_K
from skyetl.plans.traffic import locate_reports

MAX_REPORTING_GAP = 3 * HOUR
COVERED_YEARS = range(2019, 2024)
TEMPERATURE_TOLERANCE_C = 5

_PROFILED_FIELDS = [
    "hourly_dry_bulb_temperature",
    "hourly_precipitation",
    "hourly_relative_humidity",
    "hourly_visibility",
    "hourly_wind_direction",
    "hourly_wind_speed",
]


def station_value_profile(reports: DataFrame) -> DataFrame:
    """Count missing, numeric, trace, suspect and other values per station and raw measurement."""
    value = col("value")
    category_counts = {
        "missing_values": count_if(value.isNull()),
        "numeric_values": count_if("is_number"),
        "trace_values": count_if(value == TRACE_TEXT),
        "suspect_values": count_if(value.endswith("s")),
    }
    return (
        reports.unpivot(
            trim("station").alias("station"), _PROFILED_FIELDS, "field", "value"
        )
        .withColumn("is_number", is_plain_decimal(value))
        .groupBy("station", "field")
        .agg(
            *alias_columns(
                **category_counts,
                other_values=count("*") - sum(category_counts.values()),
            )
        )
    )


def cause_minutes_audit(records: DataFrame) -> DataFrame:
    """Count nonzero, zero, missing and unparseable delays and sum their minutes per airline and cause."""
    raw_durations = records.select(
        "seq_no",
        trim("airline_name").alias("airline_name"),
        *[
            col(f"{column}_hh_mm").alias(cause)
            for cause, column in CAUSE_COLUMNS.items()
        ],
    ).distinct()
    # The duration strings have low cardinality, so aggregate first and parse once per group.
    by_cause = raw_durations.unpivot(
        "airline_name", list(CAUSE_COLUMNS), "cause", "text"
    )
    value_counts = by_cause.groupBy("airline_name", "cause", "text").count()
    minutes = col("minutes")
    is_missing = ~is_true(col("text") != "-")
    categories = {
        "nonzero_values": minutes != 0,
        "true_zeros": minutes == 0,
        "missing_values": is_missing,
        "unreadable_values": minutes.isNull() & ~is_missing,
    }
    return (
        value_counts.withColumn("minutes", duration_minutes("text"))
        .groupBy("airline_name", "cause")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in categories.items()
            ],
            coalesce(F.sum(minutes * col("count")), lit(0.0)).alias("total_minutes"),
        )
    )


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find gaps of more than three hours between a station's consecutive reports with valid keys.

    Such a gap cannot fit inside a three-hour bucket, so the window only needs to sort the first
    and last timestamp of each bucket.
    """
    buckets = reports.groupBy(
        *alias_columns(
            station="estacion_m",
            slot=time_bucket(wall_clock_to_micros("fecha_medicion"), MAX_REPORTING_GAP),
        )
    ).agg(*alias_columns(gap_end=F.min("fecha_medicion"), last=F.max("fecha_medicion")))
    gap_micros = wall_clock_to_micros("gap_end") - wall_clock_to_micros("gap_start")
    return (
        buckets.withColumn(
            "gap_start", lag("last").over(Window.partitionBy("station").orderBy("slot"))
        )
        .filter(gap_micros > MAX_REPORTING_GAP)
        .select(
            "station",
            "gap_start",
            "gap_end",
            time_bucket(gap_micros, SECOND).alias("gap_seconds"),
        )
    )


def weather_coverage(
    delays: DataFrame, weather: DataFrame, years: Sequence[int] = COVERED_YEARS
) -> DataFrame:
    """Summarize the days missing from the daily weather per year for each airport in the delay history."""
    airports = delays.filter(all_not_null("airport")).select("airport").distinct()
    expected = airports.withColumn("year", explode(lit(list(years))))
    # collect_set is bounded: each group covers one year, so it holds at most 366 days.
    observed = (
        weather.filter(year("date").isin(*years))
        .groupBy(*alias_columns(airport="airport_code", year=year("date")))
        .agg(collect_set(dayofyear("date")).alias("days"))
    )
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    present_days = coalesce(sort_array("days"), array().cast("array<int>"))
    missing_days = array_except(sequence(lit(1), days_in_year), present_days)
    prev_days = array_prepend(present_days, 0)
    next_days = array_append(present_days, days_in_year + 1)
    gap_lengths = zip_with(
        prev_days, next_days, lambda prev_day, next_day: next_day - prev_day - 1
    )
    return expected.join(observed, ["airport", "year"], "left").select(
        "airport",
        "year",
        *alias_columns(
            days_present=size(present_days),
            days_missing=size(missing_days),
            first_missing=date_add(
                make_date("year", lit(1), lit(1)), array_min(missing_days) - 1
            ),
            longest_missing_run=array_max(gap_lengths),
        ),
    )


def orphan_codes(flights: DataFrame, monthly_delays: DataFrame) -> DataFrame:
    """Find airport and airline codes that flights reference but that are missing from the dimensions."""
    dimension_codes = monthly_delays.unpivot(
        [], ["airport", "carrier"], "dimension", "code"
    ).distinct()
    return (
        flights.unpivot(
            "flight_date",
            ["origin_airport", "dest_airport", "airline"],
            "field",
            "code",
        )
        .filter(all_not_null("code"))
        .groupBy("field", "code")
        .agg(
            *alias_columns(
                flights=count("*"),
                first_date=F.min("flight_date"),
                last_date=F.max("flight_date"),
            )
        )
        .withColumn(
            "dimension", when(col("field") == "airline", "carrier").otherwise("airport")
        )
        .join(dimension_codes, ["dimension", "code"], "left_anti")
        .select("field", "code", "flights", "first_date", "last_date")
    )


def validate_live_weather(
    reports: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compare the live feed's averages per airport and local date with the daily weather history."""
    live = (
        locate_reports(reports, airports, "utc_offset_min")
        .filter(all_not_null("airport_code"))
        .groupBy("airport_code", local_date("dt", "utc_offset_min").alias("date"))
        .agg(
            *alias_columns(
                reports=count("*"),
                live_temperature_c=avg("temp") - ZERO_CELSIUS_K,
                live_wind_kt=avg("wind_speed") / MS_PER_KNOT,
            )
        )
    )
    history = weather.select(
        "airport_code",
        "date",
        *alias_columns(
            history_temperature_c="temperature_c", history_wind_kt="wind_speed_kt"
        ),
    )
    diff_c = F.abs(col("live_temperature_c") - col("history_temperature_c"))
    verdict = (
        when(diff_c.isNull(), "unchecked")
        .when(diff_c > TEMPERATURE_TOLERANCE_C, "differs")
        .otherwise("agrees")
    )
    return live.join(history, ["airport_code", "date"], "left").withColumn(
        "verdict", verdict
    )
