"""Weather unit conversions, plausible ranges, type codes and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, element_at, lit, trim, upper, when

from skyetl.functions import ColumnLike, as_column

MS_PER_KNOT = 0.514444
ZERO_CELSIUS_K = 273.15

STRONG_WIND_MS = 15
FRESH_WIND_MS = 8
POOR_VISIBILITY_KM = 1.6
REDUCED_VISIBILITY_KM = 5

# Present-weather abbreviations and their stored codes, in order of precedence:
# rain, snow, fog, mist, thunderstorm. Everything else is stored as 0.
WEATHER_TYPE_CODES = {"RA": 1, "SN": 2, "FG": 3, "BR": 4, "TS": 5}

PLAUSIBLE_RANGES = {
    "temperature_c": (-60, 60),
    "wind_speed_kt": (0, 150),
    "visibility_km": (0, 100),
    "precip_mm": (0, float("inf")),
}

LOW_RISK, MEDIUM_RISK, HIGH_RISK = 1, 2, 3


def weather_type_code(present_weather: ColumnLike) -> Column:
    """Return the code of the highest-precedence abbreviation in the text, so ``TSRA`` maps to rain."""
    text = as_column(present_weather)
    candidate_codes = [
        when(text.contains(abbreviation), code)
        for abbreviation, code in WEATHER_TYPE_CODES.items()
    ]
    return coalesce(*candidate_codes, lit(0))


def normalize_conditions(conditions: ColumnLike) -> Column:
    """Trim and uppercase a weather conditions string."""
    return upper(trim(conditions))


def null_if_out_of_range(column_name: str) -> Column:
    """Replace values outside a daily weather column's plausible range with null."""
    return when(
        col(column_name).between(*PLAUSIBLE_RANGES[column_name]), col(column_name)
    )


def visibility_band(visibility_km: ColumnLike) -> Column:
    """Classify visibility as poor (< 1.6 km), reduced (< 5 km), good, or unknown if null."""
    visibility = as_column(visibility_km)
    return (
        when(visibility.isNull(), "unknown")
        .when(visibility < POOR_VISIBILITY_KM, "poor")
        .when(visibility < REDUCED_VISIBILITY_KM, "reduced")
        .otherwise("good")
    )


def _classify_risk(
    severe: Column, wet: Column, wind_ms: Column, visibility_km: Column
) -> Column:
    is_high_risk = (
        severe | (wind_ms >= STRONG_WIND_MS) | (visibility_km < POOR_VISIBILITY_KM)
    )
    is_medium_risk = (
        wet | (wind_ms >= FRESH_WIND_MS) | (visibility_km < REDUCED_VISIBILITY_KM)
    )
    return (
        when(is_high_risk, HIGH_RISK)
        .when(is_medium_risk, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def risk_from_conditions(
    conditions: ColumnLike, wind_ms: ColumnLike, visibility_km: ColumnLike
) -> Column:
    """Compute an ordinal risk score from normalized conditions, wind and visibility. Nulls never increase it."""
    conditions = as_column(conditions)
    return _classify_risk(
        severe=conditions.isin("STORM", "SNOW"),
        wet=conditions == "RAIN",
        wind_ms=as_column(wind_ms),
        visibility_km=as_column(visibility_km),
    )


def daily_risk() -> Column:
    """Compute the risk score of a daily weather row."""
    return risk_from_conditions(
        normalize_conditions("conditions"),
        col("wind_speed_kt") * MS_PER_KNOT,
        "visibility_km",
    )


def report_risk() -> Column:
    """Compute the risk score of a live weather report, on the same scale as ``daily_risk``."""
    return _classify_risk(
        severe=col("weather_main").isin("Thunderstorm", "Snow"),
        wet=col("weather_main") == "Rain",
        wind_ms=col("wind_speed"),
        visibility_km=col("visibility") / 1000,
    )


def risk_level(risk_score: ColumnLike) -> Column:
    """Map a risk score to its label: low, medium or high."""
    return element_at(lit(["low", "medium", "high"]), as_column(risk_score))


def report_in_common_units() -> dict[str, Column]:
    """Convert a live report's measurements to Celsius, m/s, km and mm. Null rain or snow defaults to 0."""
    rain, snow = (
        coalesce(col(name).cast("double"), lit(0.0)) for name in ("rain_1h", "snow_1h")
    )
    return {
        "temperature_c": col("temp").cast("double") - ZERO_CELSIUS_K,
        "wind_speed_ms": col("wind_speed").cast("double"),
        "visibility_km": col("visibility") / 1000,
        "precip_mm": rain + snow,
    }
