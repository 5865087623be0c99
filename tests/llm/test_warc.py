"""Test that WARC normalisation preserves each record as a separate gzip member at its indexed offset."""

import gzip
import random
import zlib

import pytest
from pyspark.sql.functions import col

from skyetl.llm import warc_files
from skyetl.llm.warc_files import fetch_records, normalise_archives, read_index
from skyetl.llm.warc_records import (
    extract_archived_pages,
    build_page_records,
    write_whole_file_archives,
)
from tests.llm.corpus import create_df, with_conflicting_columns


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    rng = random.Random(9)
    blocks = [
        b"",
        make_warc_record(99, b"a record within a record"),
        rng.randbytes(5 << 20),
        b"\r\n" * 9,
        rng.randbytes(90_000),
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    warc_bytes = b"".join(records)
    # The last three files are intentionally corrupt.
    sources = {
        "whole file 100%": (gzip.compress(warc_bytes, 1), 5),
        "odd-members": (
            gzip.compress(warc_bytes[:150]) + gzip.compress(warc_bytes[150:], 1),
            5,
        ),
        "empty": (gzip.compress(b""), 0),
        "cut-off": (gzip.compress(warc_bytes, 1)[:-5000], 4),
        "no-warc": (gzip.compress(records[0] + b"junk"), 1),
        "no-gzip": (b"junk", 0),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in sources.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    manifest = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out put")
    ).collect()
    index_df = read_index(spark, str(tmp_path / "out put"))
    entries = index_df.orderBy("offset").collect()
    assert len(manifest) == len(sources)
    for row in manifest:
        name = row.source.rpartition("/")[2].removesuffix(".warc.gz")
        assert (row.records, row.damage is None) == (
            sources[name][1],
            name in list(sources)[:3],
        )
        content = (tmp_path / "out put" / row.archive.rpartition("/")[2]).read_bytes()
        members = [
            content[e.offset : e.offset + e.length]
            for e in entries
            if e.archive == row.archive
        ]
        assert b"".join(members) == content
        assert [zlib.decompress(member, 31) for member in members] == records[
            : row.records
        ]

    fetched_records = fetch_records(
        index_df.filter(col("record_id").isin("<urn:test:1>", "<urn:test:4>"))
    ).collect()
    assert sorted(bytes(row.payload) for row in fetched_records) == sorted(
        [blocks[1]] * 3 + [blocks[4]] * 2
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out put"))


def test_task_retry_is_idempotent(tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(make_warc_record(1, b"one") + make_warc_record(2, b"two"))
    )
    (tmp_path / "out").mkdir()
    attempt_outputs = []
    for _ in range(2):
        warc_files._normalise_archive(
            f"file:{tmp_path}/crawl.warc.gz", f"file:{tmp_path}/out", 6
        )
        attempt_outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()}
        )
    assert attempt_outputs[0] == attempt_outputs[1] and len(attempt_outputs[0]) == 2


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    common_html = "é" * 50
    long_html = "<p>\r\n\r\nWARC/1.1\r\n\x00" * 100_000
    rows = [
        (page_id, "http://example.org/a b\r\nX: 1", common_html)
        for page_id in range(5, 305)
    ]
    rows += [
        (1, None, long_html),
        (2, "", common_html[1:] + "e"),
        (3, "", common_html[1:] + "e"),
        (4, "x", None),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    write_whole_file_archives(build_page_records(pages_df), str(tmp_path / "whole"))
    for path in (tmp_path / "whole").glob("*.gz"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(path.read_bytes()).count(b"WARC-Type") > 1
            and not decompressor.unused_data
        )

    normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path / "members"))
    records_df = fetch_records(read_index(spark, str(tmp_path / "members")))
    records_by_page_id = {
        int(row.headers["warc-page-id"]): row for row in records_df.collect()
    }
    payloads = {
        page_id: row.payload.decode() for page_id, row in records_by_page_id.items()
    }
    assert payloads == {
        page_id: (html or "") if page_id <= 5 else "" for page_id, _, html in rows
    }
    assert (records_by_page_id[1].target_uri, records_by_page_id[5].target_uri) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AX:%201",
    )
    revisits = (
        extract_archived_pages(records_df).filter("record_type = 'revisit'").collect()
    )
    resolved_revisits = sorted(
        (row.page_id, row.refers_to, row.payload_bytes) for row in revisits
    )
    assert resolved_revisits == [(page_id, 5, 100) for page_id in range(6, 305)]
