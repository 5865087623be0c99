"""The reporting star schema: two fact tables, two dimensions and five aggregates.

``facts`` holds the latest version of each monthly record, and ``flights`` the latest version of
each sample flight. A ratio is null if an operand is null or its divisor is 0.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from skyetl.cleaning.flights import get_latest_flights
from skyetl.cleaning.monthly import get_latest_monthly_facts
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import month_start
from skyetl.functions.delays import CAUSE_COLUMNS, caused_by, is_delayed, severity
from skyetl.operators.versions import latest_non_null, latest_per_key
from skyetl.runtime import materialize, run_concurrently, staged
from skyetl.schema import empty_frame
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.spec import TableSpec, unpartitioned
from skyetl.sinks.stores import Store
from skyetl.sources.raw import DELAY_MONTHLY, FLIGHT_SAMPLE

TABLE_KEYS = {
    "fact_flight_delays": ("airport", "carrier", "year", "month"),
    "dim_airports": ("airport_code",),
    "dim_airlines": ("carrier_code",),
    "agg_airport_performance": ("airport",),
    "agg_airline_performance": ("carrier",),
    "agg_monthly_trends": ("year", "month"),
    "agg_delay_causes": ("delay_cause",),
    "agg_route_analysis": ("origin_airport", "dest_airport", "airline"),
    "fact_flight_samples": ("flight_id", "flight_date"),
}


class StarSchemaIntegrityError(RuntimeError):
    """Raised when tables have duplicate or null keys, or facts reference missing dimension keys."""


def fact_flight_delays(facts: DataFrame) -> DataFrame:
    """Build monthly facts per airport and carrier, with rates and weather and carrier delay percentages."""
    return facts.select(
        *TABLE_KEYS["fact_flight_delays"],
        ceil(col("month") / 3).cast("int").alias("quarter"),
        "airport_name",
        "carrier_name",
        *alias_columns(
            total_flights="arr_flights",
            delayed_flights="arr_del15",
            cancelled_flights="arr_cancelled",
            diverted_flights="arr_diverted",
            total_delay_minutes="arr_delay",
        ),
        *CAUSE_COLUMNS.values(),
        *alias_columns(
            delay_rate=try_divide("arr_del15", "arr_flights"),
            cancellation_rate=try_divide("arr_cancelled", "arr_flights"),
            avg_delay_per_flight=try_divide("arr_delay", "arr_flights"),
            weather_delay_pct=try_divide(100 * col("weather_delay"), "arr_delay"),
            carrier_delay_pct=try_divide(100 * col("carrier_delay"), "arr_delay"),
        ),
    )


def _build_dimension(monthly: DataFrame, key_column: str) -> DataFrame:
    grouped = monthly.filter(all_not_null(key_column)).groupBy(
        col(key_column).alias(f"{key_column}_code")
    )
    return grouped.agg(
        latest_non_null(f"{key_column}_name").alias(f"{key_column}_name")
    )


def dim_airports(monthly: DataFrame) -> DataFrame:
    """Return each airport code in the raw monthly records with its latest non-null name."""
    return _build_dimension(monthly, "airport")


def dim_airlines(monthly: DataFrame) -> DataFrame:
    """Return each carrier code in the raw monthly records with its latest non-null name."""
    return _build_dimension(monthly, "carrier")


def _mean_delay_rate() -> Column:
    return avg(try_divide("arr_del15", "arr_flights"))


def _clamp_to_unit_interval(ratio: Column) -> Column:
    return when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)


def _aggregate_performance(facts: DataFrame, key_column: str) -> DataFrame:
    return facts.groupBy(key_column).agg(
        latest_non_null(f"{key_column}_name").alias(f"{key_column}_name"),
        *alias_columns(
            total_flights=F.sum("arr_flights"),
            total_delayed_flights=F.sum("arr_del15"),
            total_cancelled=F.sum("arr_cancelled"),
            total_delay_minutes=F.sum("arr_delay"),
            total_weather_delay=F.sum("weather_delay"),
            total_carrier_delay=F.sum("carrier_delay"),
            avg_delay_rate=_mean_delay_rate(),
            avg_delay_per_flight=try_divide(F.sum("arr_delay"), F.sum("arr_flights")),
        ),
    )


def agg_airport_performance(facts: DataFrame) -> DataFrame:
    """Compute totals per airport; ``weather_impact_score`` is the percentage of delay minutes due to weather."""
    weather_ratio = try_divide("total_weather_delay", "total_delay_minutes")
    return _aggregate_performance(facts, "airport").withColumn(
        "weather_impact_score", 100 * _clamp_to_unit_interval(weather_ratio)
    )


def agg_airline_performance(facts: DataFrame) -> DataFrame:
    """Compute totals per carrier; ``reliability_score`` is 100 x on-time rate x completion rate."""
    on_time_rate = 1 - try_divide("total_delayed_flights", "total_flights")
    completion_rate = 1 - try_divide("total_cancelled", "total_flights")
    return _aggregate_performance(facts, "carrier").select(
        "carrier",
        "carrier_name",
        "total_flights",
        "total_delayed_flights",
        "total_cancelled",
        "total_delay_minutes",
        "avg_delay_rate",
        "avg_delay_per_flight",
        "total_weather_delay",
        "total_carrier_delay",
        *alias_columns(
            on_time_rate=on_time_rate,
            reliability_score=100
            * _clamp_to_unit_interval(on_time_rate)
            * _clamp_to_unit_interval(completion_rate),
        ),
    )


def agg_monthly_trends(facts: DataFrame) -> DataFrame:
    """Aggregate network-wide flights and delay minutes by cause for each month."""
    return facts.groupBy("year", "month").agg(
        *alias_columns(
            total_flights=F.sum("arr_flights"),
            total_delayed_flights=F.sum("arr_del15"),
            total_delay_minutes=F.sum("arr_delay"),
            weather_delay_minutes=F.sum("weather_delay"),
            carrier_delay_minutes=F.sum("carrier_delay"),
            nas_delay_minutes=F.sum("nas_delay"),
            late_aircraft_delay_minutes=F.sum("late_aircraft_delay"),
            avg_delay_rate=_mean_delay_rate(),
            date=month_start("year", "month"),
        )
    )


def agg_delay_causes(facts: DataFrame) -> DataFrame:
    """Compute delay minutes and percentage of the combined total for each of the five causes."""
    totals = facts.agg(
        *[
            coalesce(F.sum(column), lit(0.0)).alias(cause)
            for cause, column in CAUSE_COLUMNS.items()
        ]
    )
    return (
        totals.withColumn("all_causes", sum(col(cause) for cause in CAUSE_COLUMNS))
        .unpivot("all_causes", list(CAUSE_COLUMNS), "delay_cause", "total_minutes")
        .withColumn("percentage", try_divide(100 * col("total_minutes"), "all_causes"))
        .drop("all_causes")
    )


def agg_route_analysis(flights: DataFrame) -> DataFrame:
    """Aggregate delay counts, rate and causes per directed route and airline."""
    key_columns = TABLE_KEYS["agg_route_analysis"]
    routes = flights.filter(all_not_null(*key_columns)).groupBy(*key_columns)
    return routes.agg(
        *alias_columns(
            total_flights=F.count("*").cast("int"),
            delayed_flights=count_if(is_delayed()).cast("int"),
            avg_delay_minutes=avg("arrival_delay_min"),
            weather_delays=count_if(caused_by("WEATHER")).cast("int"),
            carrier_delays=count_if(caused_by("CARRIER")).cast("int"),
            delay_rate=count_if(is_delayed()) / F.count("*"),
        )
    )


def fact_flight_samples(sample: DataFrame) -> DataFrame:
    """Deduplicate sample flights and add a delay flag and a severity class.

    The key includes the date, so a correction that changes the date adds a row.
    """
    key_columns = TABLE_KEYS["fact_flight_samples"]
    return latest_per_key(
        sample.filter(all_not_null(*key_columns)), key_columns
    ).select(
        *key_columns,
        "origin_airport",
        "dest_airport",
        "airline",
        *alias_columns(
            departure_delay_min=col("departure_delay_min").cast("double"),
            arrival_delay_min=col("arrival_delay_min").cast("double"),
            is_delayed=is_delayed().cast("int"),
            delay_severity=severity("arrival_delay_min"),
        ),
    )


def build_star_tables(
    monthly: DataFrame, facts: DataFrame, sample: DataFrame
) -> dict[str, DataFrame]:
    """Build the nine tables, keyed by name, from the raw monthly records, their facts and the raw sample."""
    return {
        "fact_flight_delays": fact_flight_delays(facts),
        "dim_airports": dim_airports(monthly),
        "dim_airlines": dim_airlines(monthly),
        "agg_airport_performance": agg_airport_performance(facts),
        "agg_airline_performance": agg_airline_performance(facts),
        "agg_monthly_trends": agg_monthly_trends(facts),
        "agg_delay_causes": agg_delay_causes(facts),
        "agg_route_analysis": agg_route_analysis(get_latest_flights(sample)),
        "fact_flight_samples": fact_flight_samples(sample),
    }


def star_specs(spark: SparkSession) -> list[TableSpec]:
    """Return a table spec with the schema and key of each of the nine tables."""
    monthly = empty_frame(spark, DELAY_MONTHLY.columns)
    sample = empty_frame(spark, FLIGHT_SAMPLE.columns)
    specs = []
    for name, table in build_star_tables(monthly, monthly, sample).items():
        schema_ddl = ", ".join(map(" ".join, table.dtypes))
        specs.append(
            TableSpec(
                name,
                "A table of the reporting schema",
                schema_ddl,
                unpartitioned(),
                TABLE_KEYS[name],
            )
        )
    return specs


def _audit_keys(name: str, table: DataFrame) -> DataFrame:
    key_columns = TABLE_KEYS[name]
    flight_count = (
        col("total_flights") if "total_flights" in table.columns else lit(None)
    )
    key_counts = table.groupBy(*key_columns).agg(
        *alias_columns(rows=F.count("*"), flights=F.sum(flight_count.cast("double")))
    )
    return key_counts.agg(
        *alias_columns(
            table_name=lit(name),
            row_count=coalesce(F.sum("rows"), lit(0)),
            duplicate_keys=count_if(col("rows") > 1),
            total_flights=F.sum("flights"),
            null_keys=count_if(~all_not_null(*key_columns)),
        )
    )


def _count_orphan_codes(
    tables: dict[str, DataFrame], key_column: str, dimension: str
) -> int:
    fact_codes = (
        tables["fact_flight_delays"]
        .select(col(key_column).alias(f"{key_column}_code"))
        .distinct()
    )
    return fact_codes.join(tables[dimension], f"{key_column}_code", "left_anti").count()


def verify_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Validate keys and referential integrity; return row, duplicate key and flight counts per table."""
    audits = reduce(
        DataFrame.unionByName,
        [_audit_keys(name, table) for name, table in tables.items()],
    )
    results = run_concurrently(
        audits.sparkSession,
        {
            "audits": partial(materialize, audits),
            "dim_airports": partial(
                _count_orphan_codes, tables, "airport", "dim_airports"
            ),
            "dim_airlines": partial(
                _count_orphan_codes, tables, "carrier", "dim_airlines"
            ),
        },
    )
    audits = results.pop("audits")
    failed_audits = audits.filter((col("duplicate_keys") > 0) | (col("null_keys") > 0))
    errors = [
        f"{row.table_name} has repeated or null keys" for row in failed_audits.collect()
    ]
    errors += [
        f"{dimension} lacks {count} codes of the facts"
        for dimension, count in results.items()
        if count
    ]
    if errors:
        raise StarSchemaIntegrityError("; ".join(errors))
    return audits.drop("null_keys")


def build_star_schema(
    monthly: DataFrame, sample: DataFrame, folder: str, store: Store | None = None
) -> DataFrame:
    """Overwrite and validate the nine tables under ``folder``; publish to ``store`` only if validation passes."""
    with staged(get_latest_monthly_facts(monthly)) as facts:
        write_jobs = {
            name: partial(store_whole, table, f"{folder}/{name}")
            for name, table in build_star_tables(monthly, facts, sample).items()
        }
        written_tables = run_concurrently(monthly.sparkSession, write_jobs)
    audit = verify_star_schema(written_tables)
    if store:
        spark = monthly.sparkSession
        publish_jobs = {
            spec.name: partial(store.table(spec).overwrite, written_tables[spec.name])
            for spec in star_specs(spark)
        }
        run_concurrently(spark, publish_jobs)
    return audit
