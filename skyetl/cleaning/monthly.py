"""Clean arrival and delay-cause records, keyed by month, airport and carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import month_start
from skyetl.operators.versions import latest_per_key
from skyetl.sinks.spec import TableSpec, by_month
from skyetl.sources.csv_files import order_columns
from skyetl.sources.raw import DELAY_MONTHLY

MONTHLY_KEY = ("year", "month", "airport", "carrier")

# The history table narrows its metrics to 32 bits, so its files also store the original source columns.
_SOURCE_COLUMN_TYPES = {
    name: data_type
    for name, data_type in DELAY_MONTHLY.types.items()
    if name != "seq_no"
}

MONTHLY_HISTORY = TableSpec(
    name="hist_retraso_mes",
    description="Arrivals and delay minutes by cause per month, airport and carrier",
    columns="""
        fecha date, codigo_aeropuerto string, aeropuerto string, codigo_aerolinea string,
        aerolinea string, vuelos_llegados int, vuelos_retraso_15min int, vuelos_desviados int,
        vuelos_cancelados int, retrasos_clima float, retrasos_nas float, retrasos_aerolinea float,
        retrasos_aeronave_tardia float, retrasos_seguridad float, total_retrasos float,
        retraso_promedio_llegada float, pct_vuelos_retraso_15min float
    """,
    partitioning=by_month("fecha"),
    key=("fecha", "codigo_aeropuerto", "codigo_aerolinea"),
    version=("seq_no",),
    delivered_at="file_time",
    hidden=", ".join(
        f"{name} {data_type}" for name, data_type in _SOURCE_COLUMN_TYPES.items()
    ),
)


def with_integer_counts(monthly: DataFrame) -> DataFrame:
    """Truncate the four flight counts to integers. Minutes and ratios remain doubles."""
    count_cols = ("arr_flights", "arr_del15", "arr_cancelled", "arr_diverted")
    return monthly.withColumns(
        {name: col(name).try_cast("bigint") for name in count_cols}
    )


def typed_months(monthly: DataFrame) -> DataFrame:
    """Map every monthly record to the ``MONTHLY_HISTORY`` schema."""
    return monthly.select(
        *alias_columns(
            fecha=month_start("year", "month"),
            codigo_aeropuerto="airport",
            aeropuerto="airport_name",
            codigo_aerolinea="carrier",
            aerolinea="carrier_name",
            vuelos_llegados=col("arr_flights").try_cast("int"),
            vuelos_retraso_15min=col("arr_del15").try_cast("int"),
            vuelos_desviados=col("arr_diverted").try_cast("int"),
            vuelos_cancelados=col("arr_cancelled").try_cast("int"),
            retrasos_clima=col("weather_delay").cast("float"),
            retrasos_nas=col("nas_delay").cast("float"),
            retrasos_aerolinea=col("carrier_delay").cast("float"),
            retrasos_aeronave_tardia=col("late_aircraft_delay").cast("float"),
            retrasos_seguridad=col("security_delay").cast("float"),
            total_retrasos=col("arr_delay").cast("float"),
            retraso_promedio_llegada=col("avg_arr_delay_min").cast("float"),
            pct_vuelos_retraso_15min=(col("pct_arr_del15") * 100).cast("float"),
        ),
        *order_columns(monthly),
        *_SOURCE_COLUMN_TYPES,
    )


def filter_valid_monthly_keys(monthly: DataFrame) -> DataFrame:
    """Keep records with a non-null airport, carrier and year, and a month from 1 to 12."""
    return monthly.filter(all_not_null(*MONTHLY_KEY) & col("month").between(1, 12))


def get_latest_monthly_facts(monthly: DataFrame) -> DataFrame:
    """Return the latest record per year, month, airport and carrier."""
    return latest_per_key(filter_valid_monthly_keys(monthly), MONTHLY_KEY)


def with_ratios(release_df: DataFrame) -> DataFrame:
    """Add average arrival delay and delay rate to a raw release. Both are null for months with no flights."""
    return release_df.withColumns(
        {
            "avg_arr_delay_min": try_divide("arr_delay", "arr_flights"),
            "pct_arr_del15": try_divide("arr_del15", "arr_flights"),
        }
    )
