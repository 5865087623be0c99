"""KPI tables for the dashboard's airport, airline and weather pages.

They aggregate the raw monthly file: duplicate and corrected records are all counted, and names
are part of the grouping key. ``avg_delay_min`` is the unweighted mean of the per-record means.
See the reporting schema for flight-weighted metrics based on the latest version of each record.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from skyetl.cleaning.monthly import with_integer_counts
from skyetl.functions import alias_columns
from skyetl.runtime import run_concurrently, staged
from skyetl.sinks.csv_export import export_csv
from skyetl.sources.csv_files import read_csv
from skyetl.sources.raw import DELAY_MONTHLY


def _traffic_and_delay_aggs() -> list[Column]:
    return alias_columns(
        total_flights=F.sum("arr_flights"),
        delayed_flights=F.sum("arr_del15"),
        avg_delay_min=avg("avg_arr_delay_min"),
        total_delay_min=F.sum("arr_delay"),
    )


def airport_kpi(monthly: DataFrame) -> DataFrame:
    """Aggregate flights, delays and weather delay minutes by airport and month."""
    grouped = with_integer_counts(monthly).groupBy(
        "airport", "airport_name", "year", "month"
    )
    return grouped.agg(
        *_traffic_and_delay_aggs(),
        *alias_columns(weather_delay_min=F.sum("weather_delay")),
    )


def carrier_kpi(monthly: DataFrame) -> DataFrame:
    """Aggregate flights and delays by carrier."""
    return (
        with_integer_counts(monthly)
        .groupBy("carrier", "carrier_name")
        .agg(*_traffic_and_delay_aggs())
    )


def weather_kpi(monthly: DataFrame) -> DataFrame:
    """Sum weather delay minutes and total delay minutes by airport."""
    delay_aggs = alias_columns(
        weather_delay_min=F.sum("weather_delay"), total_delay_min=F.sum("arr_delay")
    )
    return monthly.groupBy("airport", "airport_name").agg(*delay_aggs)


EXPORTS = {
    "airport_kpi": airport_kpi,
    "carrier_kpi": carrier_kpi,
    "weather_kpi": weather_kpi,
}


def export_kpis(spark: SparkSession, monthly_path: str, output_dir: str) -> DataFrame:
    """Build the KPI tables from the monthly CSV and export each as a single CSV in its own directory.

    The input is parsed once for all three tables, and existing exports are overwritten. Returns
    each export's file count, row count and total delay minutes, read back from the output.
    """
    with staged(read_csv(spark, monthly_path, DELAY_MONTHLY)) as monthly:
        jobs = {
            name: partial(
                export_csv, build_kpi(monthly), f"{output_dir}/{name}", single_file=True
            )
            for name, build_kpi in EXPORTS.items()
        }
        exported = run_concurrently(spark, jobs)
    summaries = [
        df.agg(
            *alias_columns(
                export_name=lit(name),
                data_files=lit(len(df.inputFiles())),
                row_count=count("*"),
                total_delay_min=F.sum("total_delay_min"),
            )
        )
        for name, df in exported.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
