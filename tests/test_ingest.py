"""Tests for streaming ingestion: micro-batches, restarts, starting offsets and retries."""

import pytest
from pyspark.errors import StreamingQueryException

from skyetl.cleaning.messages import LIVE_POSITIONS, LIVE_REPORTS
from skyetl.cleaning.zone import RawZone
from skyetl.quality.run_metrics import RunMetrics
from skyetl.sources.raw import AIRCRAFT_MESSAGES, MESSAGE_COLUMNS, WEATHER_MESSAGES
from skyetl.streaming import ingest
from skyetl.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    start_stream,
    await_all_termination,
    with_retries,
)
from tests.support.comparison import assert_matches, collect_unique_rows
from tests.support.feeds import (
    Feed,
    aircraft_message,
    delete_last_commit,
    split_in_half,
    instant,
    make_state_vector,
    weather_message,
)
from tests.support.frames import arrow_table


@pytest.fixture
def pauses(monkeypatch):
    """Patch ``sleep`` to record retry delays without waiting."""
    retry_delays = []
    monkeypatch.setattr("skyetl.streaming.runner.sleep", retry_delays.append)
    return retry_delays


def test_restart_replays_last_batch_without_data_loss_or_duplicates(
    spark, zones, lake, tmp_path
):
    feeds = {
        dataset: Feed(tmp_path / dataset.name)
        for dataset in (AIRCRAFT_MESSAGES, WEATHER_MESSAGES)
    }
    topics = [feed.topic for feed in feeds.values()]
    checkpoint_dir = str(tmp_path / "state")
    batches = []
    for half_index in range(2):
        for dataset, feed in feeds.items():
            feed.deliver(split_in_half(dataset, zones["odd"])[half_index])
        await_all_termination(
            *ingest.start_live_ingest(
                spark, *topics, lake, checkpoint_dir, AVAILABLE_NOW, batches.append
            )
        )
        delete_last_commit(f"{checkpoint_dir}/{LIVE_POSITIONS.name}")
    assert [
        batch.batch_id for batch in batches if batch.job == LIVE_POSITIONS.name
    ] == [0, 0, 1]
    assert [batch.batch_id for batch in batches if batch.job == LIVE_REPORTS.name] == [
        0,
        1,
    ]
    assert_matches(
        lake.table(LIVE_POSITIONS).read(), zones["odd"], "aircraft_stream_ingest"
    )
    assert_matches(
        lake.table(LIVE_REPORTS).read(), zones["odd"], "weather_stream_ingest"
    )


def test_latest_starting_offset_skips_backlog_only_on_first_start(
    spark, lake, tmp_path
):
    feed = Feed(tmp_path / "aircraft", start="latest")
    for icao24, minutes in (("backlog", 0), ("late", -600)):
        feed.send(aircraft_message(make_state_vector(icao24, minutes)))
        await_all_termination(
            ingest.AIRCRAFT_INGEST.start(
                spark, feed.topic, lake, str(tmp_path / "state"), AVAILABLE_NOW
            )
        )
    assert collect_unique_rows(
        ingest.aircraft_coverage(lake), "icao24", "first_position"
    ) == {("late", instant(-600))}


def test_late_report_does_not_overwrite_current_weather_and_lag_is_recorded(
    spark, lake, tmp_path
):
    feed = Feed(tmp_path / "weather")
    metrics = RunMetrics(spark, lake.folder)
    feed.send(weather_message(30, sky="Rain"), weather_message(30, sky="Snow"))
    feed.send(
        weather_message(0, sky="Clear"),
        None,
        weather_message(0, at=(1.5, 2.5), sky="Fog"),
    )
    checkpoint_dir = str(tmp_path / "state")
    await_all_termination(
        ingest.CURRENT_WEATHER_INGEST.start(
            spark, feed.topic, lake, checkpoint_dir, AVAILABLE_NOW, metrics.record_batch
        )
    )
    assert collect_unique_rows(
        lake.table(ingest.CURRENT_WEATHER).read(), "lat", "weather_main"
    ) == {(40.0, "Snow"), (1.5, "Fog")}
    assert collect_unique_rows(
        metrics.table.read(), "batch_id", "messages", "lag_messages"
    ) == {(0, 2, 3), (1, 3, 0)}


def test_default_trigger_intervals():
    assert ingest.AIRCRAFT_INGEST.pace.trigger() == {
        "processingTime": "15000 milliseconds"
    }
    assert ingest.WEATHER_INGEST.pace.trigger() == {
        "processingTime": "30000 milliseconds"
    }


def make_failing_handler(times):
    """Return a batch handler that fails on its first ``times`` calls, and the list of batch IDs it receives."""
    calls = []

    def handler(_batch_df, batch_id):
        calls.append(batch_id)
        if len(calls) <= times:
            raise OSError("the store is down")

    return handler, calls


def test_write_is_retried_until_it_succeeds(spark, pauses):
    handler, calls = make_failing_handler(times=2)
    with_retries(handler, ingest.AIRCRAFT_INGEST.pace)(spark.range(1), 7)
    assert (calls, pauses) == ([7] * 3, [5] * 2)


def test_write_fails_after_five_attempts_with_five_second_backoff(spark, pauses):
    handler, calls = make_failing_handler(times=9)
    with pytest.raises(OSError, match="down"):
        with_retries(handler, ingest.AIRCRAFT_INGEST.pace)(spark.range(1), 7)
    assert (calls, pauses) == ([7] * 5, [5] * 4)


def test_empty_batch_is_skipped(spark):
    handler, calls = make_failing_handler(times=9)
    with_retries(handler, AVAILABLE_NOW)(spark.range(0), 7)
    assert calls == []


def test_stream_failure_stops_other_streams(spark, tmp_path):
    feed = Feed(tmp_path / "topic")
    trigger_policy = TriggerPolicy(every_seconds=0.2, attempts=1)
    feed.send("{}")
    topics = {"in": feed.topic}
    streams = [
        start_stream(
            spark,
            topics,
            make_failing_handler(times)[0],
            str(tmp_path / str(times)),
            trigger_policy,
        )
        for times in (0, 1)
    ]
    with pytest.raises(StreamingQueryException, match="the store is down"):
        await_all_termination(*streams)
    assert not any(stream.isActive for stream in streams)


def test_archive_preserves_topic_partitions_and_message_order(spark, lake, tmp_path):
    feed = Feed(tmp_path / "weather")
    schema = f"{MESSAGE_COLUMNS}, topic_partition int"
    feed.deliver(
        arrow_table(schema, [(900, instant(0), weather_message(0, sky="Snow"), 0)])
    )
    feed.deliver(
        arrow_table(schema, [(5, instant(1), weather_message(0, sky="Clear"), 1)])
    )
    await_all_termination(
        ingest.WEATHER_INGEST.start(
            spark, feed.topic, lake, str(tmp_path / "state"), AVAILABLE_NOW
        )
    )
    await_all_termination(
        ingest.start_archive(
            spark, feed.topic, WEATHER_MESSAGES, str(tmp_path / "raw"), AVAILABLE_NOW
        )
    )
    for reports_df in (
        lake.table(LIVE_REPORTS).read(),
        RawZone(spark, str(tmp_path / "raw")).live_reports,
    ):
        assert collect_unique_rows(reports_df, "weather_main") == {("Clear",)}


def test_metrics_count_each_batch_once_across_retries_and_replays(
    spark, lake, tmp_path, pauses
):
    feed = Feed(tmp_path / "topic")
    checkpoint_dir = str(tmp_path / "state")
    feed.send("{}", "{}", "{}")

    def run_job(failures: int) -> RunMetrics:
        metrics = RunMetrics(spark, lake.folder)
        with metrics.run("job"):
            await_all_termination(
                start_stream(
                    spark,
                    {"in": feed.topic},
                    make_failing_handler(failures)[0],
                    checkpoint_dir,
                    metrics.watching(TriggerPolicy(attempts=2)),
                )
            )
        return metrics

    with pytest.raises(StreamingQueryException):
        run_job(failures=2)
    run_job(failures=1)
    delete_last_commit(checkpoint_dir)
    feed.send("{}")
    metrics = run_job(failures=0)
    runs = metrics.ledger().orderBy("run_no").collect()
    assert [(run.status, run.rows_read) for run in runs] == [
        ("failed", 0),
        ("succeeded", 3),
        ("succeeded", 1),
    ]
    assert "the store is down" in runs[0].error
    batch_metrics_df = metrics.table.read().filter("kind = 'stream'")
    assert collect_unique_rows(batch_metrics_df, "batch_id", "messages", "status") == {
        (0, 3, "succeeded"),
        (1, 1, "succeeded"),
    }
