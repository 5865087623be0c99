"""Make gzipped WARC files splittable and read them through an offset index.

A file compressed as a single gzip stream can only be read sequentially by one task. Normalisation
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in a
sidecar index. Any number of tasks can then read the file in parallel, with one seek per record.

Tasks access files through Arrow's file systems, so any URI supported by both Spark and Arrow works.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from skyetl import files
from skyetl.runtime import materialize
from skyetl.schema import empty_frame
from skyetl.task_files import locate

_SIDECAR_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
}
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_INDEXED_FIELDS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 4 << 20
_SPLIT_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path`` on success."""
    fs, target_path = locate(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lower-case name, or None at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {line[:20]!r}")
    lines = [line]
    while lines[-1].rstrip(b"\r\n"):
        lines.append(stream.readline())
    header = b"".join(lines)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip()
        for name, value in re.findall(r"\n([^:\n]+):(.*)", unfolded)
    }
    if not lines[-1] or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise CorruptArchiveError("A header is cut off or has no length")
    return header, fields


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[bytes, dict[str, str]]]:
    """Yield each record as a gzip member with its header fields. Only the compressed record is fully buffered."""
    while parsed_header := _read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("A record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        ), fields


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    fs, path = locate(source)
    offset, num_records, error_message = 0, 0, None
    # The sidecar is committed last, so an index never references a missing archive.
    with (
        _atomic_write(f"{folder}/{name}{_SIDECAR_SUFFIX}") as sidecar,
        _atomic_write(f"{folder}/{name}") as archive,
        fs.open_input_stream(path, compression=None) as compressed,
    ):
        try:
            for member, fields in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), compression_level
            ):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                } | _extract_index_fields(fields)
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                offset, num_records = offset + len(member), num_records + 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": num_records,
        "damage": error_message,
    }


def _extract_index_fields(fields: dict[str, str]) -> dict[str, str | None]:
    return {column: fields.get(field) for column, field in _INDEXED_FIELDS.items()}


def _normalise_batches(
    folder: str, compression_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        manifest_rows = [
            _normalise_archive(source, folder, compression_level)
            for source in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)


def normalise_archives(
    spark: SparkSession, sources: str, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite gzipped WARC files from a folder or glob into a new ``folder``, each with a sidecar index.

    Input files may have any number of gzip members; records are preserved byte for byte. Returns the
    materialized manifest with each ``source``, its output ``archive``, its ``records`` count and ``damage``.
    ``damage`` is the error message for a truncated or corrupt file and null otherwise; complete records
    before the error are kept. An empty file produces an empty archive. Task retries are idempotent.
    """
    folder = files.create_folder(spark, folder)
    paths = spark.read.format("binaryFile").load(sources).select("path")
    manifest = paths.mapInArrow(
        partial(_normalise_batches, folder, compression_level),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    return materialize(manifest, f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's archive, offset, length, type, id and target URI from a normalised folder's sidecars."""
    if not files.matches_any(spark, f"{folder}/*{_SIDECAR_SUFFIX}"):
        return empty_frame(spark, _INDEX_SCHEMA)
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_SIDECAR_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{files.qualify_path(spark, folder)}/"), "archive")
    )


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return _extract_index_fields(fields) | {
        "headers": fields,
        "payload": block.partition(_RECORD_END)[2] if is_http else block,
    }


def _fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, batch_bytes = [], 0
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        fs, path = locate(archive)
        with io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                records.append(entry | _parse_member(file.read(entry["length"])))
                batch_bytes += entry["length"] + len(records[-1]["payload"])
                if batch_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows, including their ``headers`` and ``payload``.

    The payload is the raw body for HTTP messages and the entire content block for other records.
    """
    splits = index.select("archive", "offset", "length").repartition(
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "archive",
        floor(col("offset") / _SPLIT_BYTES),
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
