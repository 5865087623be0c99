"""Tests for the topic monitors across multiple micro-batches and a restart."""

import pytest

from skyetl.sinks import deltas
from skyetl.sources.raw import AIRCRAFT_MESSAGES, WEATHER_MESSAGES
from skyetl.sources.topics import FileTopic, replay_in_offset_order
from skyetl.streaming import monitoring
from skyetl.streaming.runner import await_all_termination
from tests.support.comparison import (
    assert_matches,
    assert_matches_sql,
    collect_unique_rows,
)
from tests.support.feeds import Feed, delete_last_commit, split_in_half, weather_message

# The distinct-count sketch is exact for so few aircraft, so density can be compared like the other metrics.
CROSS_CHECKS = {
    "stream_rejects": monitoring.RejectMonitor,
    "events_per_minute": monitoring.ThroughputMonitor,
    "stream_latency_sla": monitoring.LatencyMonitor,
    "exact_traffic_density": monitoring.DensityMonitor,
}


@pytest.fixture(scope="module")
def monitors(spark, zones, tmp_path_factory):
    """Return all monitors, keyed by class, after processing two batches and replaying the second on restart."""
    base_dir = tmp_path_factory.mktemp("monitoring")
    topics = {}
    for name, dataset in (
        ("aircraft", AIRCRAFT_MESSAGES),
        ("weather", WEATHER_MESSAGES),
    ):
        feed = Feed(base_dir / name)
        for half in split_in_half(dataset, zones["odd"]):
            feed.deliver(half)
        topics[name] = feed.topic
    monitors = [
        monitor_cls(spark, str(base_dir / "lake"))
        for monitor_cls in monitoring.MONITORS
    ]
    checkpoint_dir = str(base_dir / "state")
    await_all_termination(
        monitoring.start_monitors(spark, topics, monitors, checkpoint_dir)
    )
    delete_last_commit(checkpoint_dir)
    await_all_termination(
        monitoring.start_monitors(spark, topics, monitors, checkpoint_dir)
    )
    return {type(monitor): monitor for monitor in monitors}


@pytest.mark.parametrize("name", CROSS_CHECKS)
def test_monitor_matches_reference_query(monitors, zones, name):
    assert_matches(monitors[CROSS_CHECKS[name]].read(), zones["odd"], name)


def test_quarantine_stores_each_rejected_event_once(monitors, zones):
    quarantined_df = monitors[monitoring.RejectMonitor].quarantine.read()
    expected_sql = "SELECT topic, outcome AS reason, events AS count FROM ${stream_rejects} WHERE outcome <> 'accepted'"
    assert_matches_sql(
        quarantined_df.groupBy("topic", "reason").count(), zones["odd"], expected_sql
    )
    assert (
        quarantined_df.select("topic", "msg_offset", "event_index").distinct().count()
        == quarantined_df.count()
    )


def test_run_with_new_checkpoint_adds_to_existing_totals_and_quarantine(
    spark, lake, tmp_path
):
    monitor = monitoring.RejectMonitor(spark, lake.folder)
    for run_name, report_count in (("first", 3), ("second", 5)):
        feed = Feed(tmp_path / run_name)
        feed.send(
            *map(weather_message, range(report_count)), f"{run_name} broken message"
        )
        await_all_termination(
            monitoring.start_monitors(
                spark,
                {"weather": feed.topic},
                [monitor],
                str(tmp_path / f"{run_name}-state"),
            )
        )
    assert collect_unique_rows(monitor.read(), "outcome", "events") == {
        ("accepted", 8),
        ("unreadable", 2),
    }
    assert collect_unique_rows(monitor.quarantine.read(), "payload") == {
        ("first broken message",),
        ("second broken message",),
    }


def test_quarantine_compacts_batches_into_one_file_per_day(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(deltas, "SETTLE_AFTER_BATCHES", 3)
    monitor = monitoring.RejectMonitor(spark, lake.folder)
    feed = Feed(tmp_path / "weather")
    for minutes in (0, 1, 2, 24 * 60):
        feed.send("broken message", minutes=minutes)
    await_all_termination(
        monitoring.start_monitors(
            spark, {"weather": feed.topic}, [monitor], str(tmp_path / "state")
        )
    )
    quarantined_df = monitor.quarantine.read()
    assert sorted(row.msg_offset for row in quarantined_df.collect()) == [0, 1, 2, 3]
    assert (
        len(monitor.quarantine.stored_partitions())
        == len(quarantined_df.inputFiles())
        == 2
    )


def test_out_of_order_metrics_are_unchanged_when_unsorted_files_span_batches(
    spark, zones, lake, tmp_path
):
    monitor = monitoring.LatencyMonitor(spark, lake.folder)
    topics = {}
    batch_count = 0
    for name, dataset in (
        ("aircraft", AIRCRAFT_MESSAGES),
        ("weather", WEATHER_MESSAGES),
    ):
        dataset.read(spark, zones["odd"]).repartition(4).write.parquet(
            str(tmp_path / name)
        )
        topics[name] = FileTopic(str(tmp_path / name))
    total_bytes = sum(file.stat().st_size for file in (tmp_path / "aircraft").iterdir())
    for replay_topics in replay_in_offset_order(spark, topics, total_bytes * 2 // 5):
        await_all_termination(
            monitoring.start_monitors(
                spark, replay_topics, [monitor], str(tmp_path / "state")
            )
        )
        batch_count += 1
    assert batch_count >= 3
    assert_matches(monitor.read(), zones["odd"], "stream_latency_sla")
