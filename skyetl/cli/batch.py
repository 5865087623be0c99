"""Subcommands for loads, reports, models and table maintenance."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyetl import jobs
from skyetl.cleaning.zone import RawZone
from skyetl.cli.arguments import (
    LAKE_ARG,
    OUTPUT_ARG,
    RAW_ARG,
    RESULT_ARGS,
    SERVING_ARGS,
    STORE_ARGS,
    CommandRegistry,
    argument,
    write_or_show,
    lake_must_exist,
    path,
    serving_store_from_args,
    store_from_args,
)
from skyetl.learning import delay_models, live_scoring
from skyetl.learning.training_sets import (
    DEFAULT_CUT_OFF,
    label_and_split_flights,
    write_training_sets,
)
from skyetl.plans import dashboard, loads, releases
from skyetl.plans.monthly_report import monthly_report
from skyetl.plans.stations import prepare_departure_observations
from skyetl.quality import curation
from skyetl.quality.catalog import STORED_TABLES, build_catalog
from skyetl.quality.rules import KEY_RULES
from skyetl.reports import REPORTS
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.stores import Lake, preview_rows
from skyetl.sources.csv_files import read_csv
from skyetl.sources.raw import (
    AIRPORTS,
    CAUSE_RELEASE,
    DELAY_MONTHLY,
    FILE_DATASETS,
    FLIGHT_SAMPLE,
    STATION_HOURLY,
    TIMETABLE,
)
from skyetl.streaming.event_logs import FLIGHTS_ALL, ENRICHED_FLIGHT_EVENTS, WEATHER_ALL

commands = CommandRegistry()

_LANDING_DATASETS = {
    dataset.name: dataset for dataset in (*FILE_DATASETS, TIMETABLE, AIRPORTS)
}
# Downstream streams track these tables' files by name, so they must not be compacted.
_FIXED_LAYOUT_TABLES = (FLIGHTS_ALL, WEATHER_ALL, ENRICHED_FLIGHT_EVENTS)
_COMPACTABLE_TABLES = {
    name: spec
    for name, spec in STORED_TABLES.items()
    if spec not in _FIXED_LAYOUT_TABLES
}

_CSV_INPUT_ARG = path("--input", "CSV file, folder or glob")
_STATION_INPUT_ARG = path("--input", "folder with the station files")
_DELIVERY_ARG = argument(
    "--delivery",
    "label under which the delivery's raw copy and rejects are kept",
    required=True,
)
_CUT_OFF_ARG = argument(
    "--cut-off",
    "first day of the test set",
    type=date.fromisoformat,
    default=DEFAULT_CUT_OFF,
)


def _show_rows(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)


@commands.add(
    argument("dataset", "dataset that the files hold", choices=_LANDING_DATASETS),
    _CSV_INPUT_ARG,
    RAW_ARG,
    argument(
        "--delivery",
        "label under which the records are added; without one they replace the dataset",
    ),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files into a raw zone dataset."""
    dataset = _LANDING_DATASETS[args.dataset]
    if dataset is STATION_HOURLY:
        raw_df = loads.read_station_files(spark, args.input)
    else:
        raw_df = read_csv(spark, args.input, dataset)
    print(
        f"{dataset.name}: {loads.land_records(raw_df, dataset, args.raw, args.delivery).count()} rows"
    )


@commands.add(
    RAW_ARG,
    *STORE_ARGS,
    argument("--delivery", "label under which the records were landed", required=True),
)
def load_delivery(spark: SparkSession, args: Namespace) -> None:
    """Clean one landed delivery and load it into the history tables."""
    with args.metrics.run(args.command) as run:
        reports = loads.load_delivery(
            spark,
            args.raw,
            args.delivery,
            store_from_args(spark, args),
            args.metrics.record_load,
        )
        run.rows_read = sum(report.rows_read for report in reports.values())


@commands.add(path("--input", "folder with the three historic files"), *STORE_ARGS)
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load the flight, monthly and sample files into their keyed tables."""
    _show_rows(
        jobs.historic_load(
            spark, args.input, store_from_args(spark, args), args.metrics
        )
    )


@commands.add(_CSV_INPUT_ARG, LAKE_ARG)
def load_flights(spark: SparkSession, args: Namespace) -> None:
    """Load the flight file into a table that retains every flight."""
    loads.load_all_flights(spark, args.input, args.lake)


@commands.add(
    _STATION_INPUT_ARG,
    *STORE_ARGS,
    argument("--same-header", "skip comparing the files' headers", action="store_true"),
)
def load_stations(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of station-year files into the station table."""
    _show_rows(
        jobs.station_history_load(
            spark,
            args.input,
            store_from_args(spark, args),
            args.metrics,
            args.same_header,
        )
    )


@commands.add(_STATION_INPUT_ARG, LAKE_ARG, OUTPUT_ARG)
def merge_stations(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of station files and write a change summary per station."""
    changes_df = loads.merge_station_delivery(
        loads.read_station_files(spark, args.input), Lake(spark, args.lake)
    )
    _show_rows(store_whole(changes_df, args.output))


@commands.add(
    _CSV_INPUT_ARG,
    LAKE_ARG,
    argument(
        "--release-no",
        "rises from release to release; 0 is the monthly history file",
        type=int,
        required=True,
    ),
)
def merge_release(spark: SparkSession, args: Namespace) -> None:
    """Merge a delay-cause release and refresh the airport totals for the affected months."""
    lake = Lake(spark, args.lake)
    if args.release_no == 0:
        months = releases.store_history(
            read_csv(spark, args.input, DELAY_MONTHLY), lake
        )
    else:
        months = releases.apply_release(
            read_csv(spark, args.input, CAUSE_RELEASE), args.release_no, lake
        )
    releases.refresh_airport_months(months, lake)
    print(f"{len(months)} months refreshed")


@commands.add(_CSV_INPUT_ARG, LAKE_ARG, _DELIVERY_ARG)
def curate_weather(spark: SparkSession, args: Namespace) -> None:
    """Load a daily weather file into the curated table, quarantining invalid rows."""
    curation.curate_daily_weather(args.input, Lake(spark, args.lake), args.delivery)


@commands.add(_CSV_INPUT_ARG, RAW_ARG, LAKE_ARG, _DELIVERY_ARG)
def curate_flights(spark: SparkSession, args: Namespace) -> None:
    """Load a flight sample file into the curated table, quarantining invalid rows."""
    sample_df = read_csv(spark, args.input, FLIGHT_SAMPLE)
    airports_df = RawZone(spark, args.raw).airports
    curation.curate_flight_sample(
        sample_df, airports_df, Lake(spark, args.lake), args.delivery
    )


@commands.add(RAW_ARG, LAKE_ARG, _DELIVERY_ARG)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the raw records that loads drop for missing keys, with a rejection reason."""
    datasets = RawZone(spark, args.raw).tables(KEY_RULES)
    rejects_df = curation.quarantine_keyless_records(
        datasets, Lake(spark, args.lake), args.delivery
    )
    _show_rows(rejects_df.groupBy("dataset", "reason").count())


@commands.add(_CSV_INPUT_ARG, OUTPUT_ARG)
def export_kpis(spark: SparkSession, args: Namespace) -> None:
    """Export dashboard KPIs from the monthly file to three CSV folders."""
    _show_rows(dashboard.export_kpis(spark, args.input, args.output))


@commands.add(RAW_ARG, OUTPUT_ARG, *SERVING_ARGS)
def build_schema(spark: SparkSession, args: Namespace) -> None:
    """Write and verify the nine star schema tables, and publish them to a serving store."""
    _show_rows(
        jobs.run_star_schema_build(
            RawZone(spark, args.raw),
            args.output,
            args.metrics,
            serving_store_from_args(spark, args),
        )
    )


@commands.add(RAW_ARG, OUTPUT_ARG)
def catalog(spark: SparkSession, args: Namespace) -> None:
    """Write the catalog of all raw, curated and analytics datasets."""
    store_whole(build_catalog(spark, args.raw), args.output)


@commands.add(RAW_ARG, OUTPUT_ARG, _CUT_OFF_ARG)
def training_sets(spark: SparkSession, args: Namespace) -> None:
    """Write the training and test sets for delay prediction."""
    raw_zone = RawZone(spark, args.raw)
    write_training_sets(
        label_and_split_flights(raw_zone.flights, raw_zone.weather, args.cut_off),
        args.output,
    )


@commands.add(RAW_ARG, OUTPUT_ARG, _CUT_OFF_ARG)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train, save and evaluate the weather-delay classifier and the arrival-delay regression model."""
    raw_zone = RawZone(spark, args.raw)
    labelled_df = write_training_sets(
        label_and_split_flights(raw_zone.flights, raw_zone.weather, args.cut_off),
        f"{args.output}/sets",
    )
    delay_models.classify_weather_delays(labelled_df, f"{args.output}/classifier")
    delay_models.predict_arrival_delays(labelled_df, f"{args.output}/regression")


@commands.add(RAW_ARG, OUTPUT_ARG)
def train_hourly(spark: SparkSession, args: Namespace) -> None:
    """Train the live weather scoring model on the station history and save it."""
    raw_zone = RawZone(spark, args.raw)
    observations_df, station_links_df = prepare_departure_observations(raw_zone)
    live_scoring.train_hourly_model(
        raw_zone.flights, observations_df, station_links_df, args.output
    )


@commands.add(
    argument(
        "name", f"one of: {', '.join(sorted(REPORTS))}", choices=REPORTS, metavar="NAME"
    ),
    RAW_ARG,
    argument(
        "--lake",
        "read cleaned rows from the tables that are loaded in this lake",
        metavar="PATH",
    ),
    lake_must_exist,
    *RESULT_ARGS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report over the raw zone, and write it or print its first rows."""
    write_or_show(REPORTS[args.name](spark, RawZone(spark, args.raw, args.lake)), args)


@commands.add(RAW_ARG, *STORE_ARGS, lake_must_exist, *RESULT_ARGS)
def report_months(spark: SparkSession, args: Namespace) -> None:
    """Report monthly delays and observed weather per airport from the loaded history tables."""
    write_or_show(
        monthly_report(store_from_args(spark, args), RawZone(spark, args.raw).airports),
        args,
    )


@commands.add(LAKE_ARG, lake_must_exist, *RESULT_ARGS)
def runs(spark: SparkSession, args: Namespace) -> None:
    """List the run history of all jobs, most recent first."""
    write_or_show(args.metrics.ledger().orderBy("run_no", ascending=False), args)


@commands.add(
    argument("table", "name of a stored table", choices=STORED_TABLES, metavar="TABLE"),
    *STORE_ARGS,
    lake_must_exist,
    argument(
        "--where",
        "SQL condition, for instance on a station or aircraft",
        default="true",
    ),
    argument("--rows", "how many rows to print", type=int, default=5),
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table's row count and latest rows."""
    spec = STORED_TABLES[args.table]
    df = store_from_args(spark, args).table(spec).read().filter(args.where)
    print(f"{spec.name}: {df.count()} rows")
    _show_rows(preview_rows(df, spec, args.rows), args.rows)


@commands.add(
    argument(
        "table",
        "name of a stored table other than an event log",
        choices=_COMPACTABLE_TABLES,
        metavar="TABLE",
    ),
    LAKE_ARG,
    lake_must_exist,
    argument(
        "--partitions", "numbers of the partitions; all by default", type=int, nargs="+"
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and appended row versions. Its writers must be stopped first."""
    Lake(spark, args.lake).table(_COMPACTABLE_TABLES[args.table]).compact(
        args.partitions
    )
