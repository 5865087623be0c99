"""Data quality rules, each a named condition that is true for invalid rows.

A comparison with null never fails a row; nulls only fail rules that require a value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import month_start
from skyetl.functions.delays import CAUSE_COLUMNS, PLAUSIBLE_DELAY_RANGE_MIN
from skyetl.functions.parsing import strict_date, strict_wall_clock
from skyetl.functions.weather import PLAUSIBLE_RANGES, normalize_conditions

FailureConditions = Mapping[str, Column]

STORM_PRECIP_MM = 10


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sample_faults() -> FailureConditions:
    """Return the failure conditions for sample flights."""
    delay_columns = ("departure_delay_min", "arrival_delay_min")
    return {
        "required": ~all_not_null(
            "flight_id", "airline", "origin_airport", "dest_airport", "flight_date"
        ),
        "range": _any_of(
            ~col(name).between(*PLAUSIBLE_DELAY_RANGE_MIN) for name in delay_columns
        ),
        "consistency": col("actual_arrival") < col("scheduled_departure"),
    }


def daily_weather_faults() -> FailureConditions:
    """Return the failure conditions for daily weather. A storm flag requires storm conditions or heavy rain."""
    measurement_columns = ("temperature_c", "wind_speed_kt", "visibility_km")
    is_non_storm = (normalize_conditions("conditions") != "STORM") & (
        col("precip_mm") < STORM_PRECIP_MM
    )
    return {
        "required": ~all_not_null("airport_code", "date"),
        "range": _any_of(
            ~col(name).between(*PLAUSIBLE_RANGES[name]) for name in measurement_columns
        ),
        "consistency": (col("storm_flag") == 1) & is_non_storm,
    }


def monthly_faults() -> FailureConditions:
    """Return the failure conditions for monthly delay records."""
    return {
        "required": ~all_not_null("year", "month", "airport", "carrier"),
        "range": ~col("month").between(1, 12)
        | _any_of(col(name) < 0 for name in CAUSE_COLUMNS.values()),
        "consistency": col("arr_del15") > col("arr_flights"),
    }


QUALITY_RULES: Mapping[str, Callable[[], FailureConditions]] = {
    "flight_sample": sample_faults,
    "weather_daily": daily_weather_faults,
    "delay_monthly": monthly_faults,
}

# Per raw dataset, the conditions under which a record has no valid key for its history table.
KEY_RULES: Mapping[str, Callable[[], FailureConditions]] = {
    "flight_records": lambda: {
        "bad_date": strict_date("flight_date").isNull(),
        "no_origin": ~all_not_null("origin_city"),
        "no_airline": ~all_not_null("airline_name"),
    },
    "delay_monthly": lambda: {
        "bad_date": month_start("year", "month").isNull(),
        "no_airport": ~all_not_null("airport"),
        "no_carrier": ~all_not_null("carrier"),
    },
    "flight_sample": lambda: {"no_flight_id": ~all_not_null("flight_id")},
    "station_hourly": lambda: {
        "no_station": ~all_not_null("station"),
        "bad_date": strict_wall_clock("date").isNull(),
    },
}


def _rule_counts(dataset_name: str, df: DataFrame) -> DataFrame:
    conditions = dict(QUALITY_RULES[dataset_name]())
    conditions["all"] = _any_of(conditions.values())
    counts = df.agg(
        count("*").alias("total"),
        *[count_if(cond).alias(name) for name, cond in conditions.items()],
    )
    valid_count = col("total") - col("invalid_rows")
    return counts.unpivot(
        "total", list(conditions), "rule_name", "invalid_rows"
    ).select(
        *alias_columns(
            dataset=lit(dataset_name),
            rule_name="rule_name",
            valid_rows=valid_count,
            invalid_rows="invalid_rows",
            valid_pct=try_divide(100 * valid_count, "total"),
        )
    )


def build_rule_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count valid and invalid rows per dataset and rule, plus a combined ``all`` rule, in one scan per dataset."""
    return reduce(
        DataFrame.unionByName, [_rule_counts(name, df) for name, df in datasets.items()]
    )
