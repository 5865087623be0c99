"""Synthetic aircraft and weather feed messages, and a file-backed topic to publish them to."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyetl.sources.raw import MESSAGE_COLUMNS, RawDataset
from skyetl.sources.topics import FileTopic, StartingOffsets
from tests.support.frames import arrow_table

MIDNIGHT_EPOCH_SECONDS = 1_704_067_200


def instant(minutes: float) -> datetime:
    """Return the timestamp that is ``minutes`` after 2024-01-01 00:00 UTC."""
    return datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS + 60 * minutes, timezone.utc)


def make_state_vector(
    icao24,
    minutes,
    at=(40.0, -100.0),
    on_ground=False,
    callsign="ZZZ1    ",
    altitude=None,
) -> list:
    """Build an aircraft state vector with event time ``instant(minutes)``."""
    epoch_seconds, (lat, lon) = MIDNIGHT_EPOCH_SECONDS + 60 * minutes, at
    return [
        icao24,
        callsign,
        "Nowhere",
        epoch_seconds,
        epoch_seconds,
        lon,
        lat,
        altitude,
        on_ground,
        120.5,
        90,
        0,
        None,
        1000.25,
    ]


def aircraft_message(*state_vectors: object, minutes: int = 0) -> str:
    """Build the JSON message for one poll of the aircraft feed."""
    return json.dumps(
        {"time": MIDNIGHT_EPOCH_SECONDS + 60 * minutes, "states": list(state_vectors)}
    )


def weather_message(minutes, at=(40.0, -100.0), sky="Clear", **fields: object) -> str:
    """Build a JSON weather report with event time ``instant(minutes)``; ``fields`` override top-level keys."""
    report = {
        "coord": {"lat": at[0], "lon": at[1]},
        "dt": MIDNIGHT_EPOCH_SECONDS + 60 * minutes,
        "main": {"temp": 280.5, "humidity": 70},
        "visibility": 10000,
        "wind": {"speed": 2.5, "deg": 180},
        "weather": [{"main": sky, "description": "as it looks"}],
    }
    return json.dumps(report | fields)


class Feed:
    """A file-backed topic that is written one segment at a time and read as one micro-batch per segment."""

    def __init__(
        self,
        topic_dir: Path,
        start: StartingOffsets = "earliest",
        columns: str = MESSAGE_COLUMNS,
    ) -> None:
        topic_dir.mkdir(parents=True)
        self.topic = FileTopic(
            str(topic_dir), start, columns, {"maxFilesPerTrigger": "1"}
        )
        self._folder = topic_dir
        self._segments = 0
        self._offset = 0

    def deliver(self, segment: pa.Table) -> None:
        """Append a segment. Modification times determine micro-batch order, so they are set one second apart."""
        self._segments += 1
        staging_path = self._folder / "_arriving"
        pq.write_table(segment, staging_path)
        os.utime(staging_path, (MIDNIGHT_EPOCH_SECONDS + self._segments,) * 2)
        staging_path.rename(self._folder / f"segment-{self._segments}.parquet")

    def send(self, *values: str | None, minutes: int = 0) -> None:
        """Append a segment of messages with ingestion time ``instant(minutes)``."""
        rows = [
            (offset, instant(minutes), value)
            for offset, value in enumerate(values, start=self._offset)
        ]
        self._offset += len(values)
        self.deliver(arrow_table(MESSAGE_COLUMNS, rows))


def split_in_half(dataset: RawDataset, raw_dir: str) -> tuple[pa.Table, pa.Table]:
    """Read a raw dataset in arrival order and split it into two halves."""
    table = pq.read_table(dataset.path(raw_dir))
    table = table.sort_by(table.column_names[0])
    return table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2)


def delete_last_commit(state_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commits_dir = Path(state_dir, "progress", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
