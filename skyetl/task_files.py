"""File access from executor tasks, where the session's Hadoop file systems are unavailable."""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path. Unlike a URI, the input is not escaped."""
    scheme, authority, absolute_path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, root.rstrip("/") + absolute_path


def first_line(path: str) -> str | None:
    """Return the first non-blank line of a text file without reading the whole file."""
    fs, fs_path = locate(path)
    with io.TextIOWrapper(
        fs.open_input_stream(fs_path), "utf-8-sig", "replace"
    ) as lines:
        return next((line.rstrip("\n") for line in lines if line.strip()), None)


def with_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``first_line`` column read from the file at each ``path``. For use with ``mapInArrow``."""
    for batch in batches:
        yield batch.append_column(
            "first_line",
            pa.array(map(first_line, batch["path"].to_pylist()), pa.string()),
        )
