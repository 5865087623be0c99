"""Convert pages to and from WARC 1.1 records, deduplicating payloads with revisit records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    trim,
    when,
)

from skyetl.functions import alias_columns
from skyetl.llm.columns import TempColumnScope, utf8_bytes
from skyetl.runtime import materialize

RESPONSE, REVISIT = "response", "revisit"

_LINE_END = "\r\n"
_PAGE_ID_HEADER = "WARC-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header with one line per non-null field and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    hex_digest = md5(to_json(struct("page_id", "uri", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _prepare_captures(pages: DataFrame) -> DataFrame:
    uri = coalesce(nullif(trim("url"), lit("")), lit("about:blank"))
    for unsafe_char in " \t\r\n":
        uri = replace(uri, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    payload = utf8_bytes("html")
    capture_cols = alias_columns(
        uri=uri,
        payload=payload.cast("string"),
        size=length(payload),
        digest=sha2(payload, 256),
    )
    return pages.select("page_id", *capture_cols).withColumn("record_id", _record_id())


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, captured_at: datetime | None = None
) -> DataFrame:
    """Build one WARC ``record`` per row of ``pages`` (page_id, url, html), without the trailing blank lines.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the smallest
    id becomes the response and the rest become revisit records. Null ids sort last, and all rows tied for
    the smallest id are responses. Null html becomes an empty payload, a null or blank URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Long pages are never truncated. Other
    columns are ignored.
    """
    captures = _prepare_captures(pages)
    first_capture = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "record_id", "uri")
    )
    digest_groups = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(first=first_capture, n=count("*")))
    )
    scope = TempColumnScope(captures)
    original = scope.look_up(
        materialize(digest_groups.filter("n > 1").select("digest", "first.*")),
        digest=col("digest"),
    )

    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(col("page_id"))
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    block = scope.keep(
        concat(
            _format_header("HTTP/1.1 200 OK", http_fields),
            when(is_revisit, "").otherwise(col("payload")),
        )
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, original["record_id"]),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        _PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return scope.rows.select(
        concat(_format_header("WARC/1.1", warc_fields), block).alias("record")
    )


def write_whole_file_archives(records: DataFrame, folder: str) -> None:
    """Write ``build_page_records`` output to a new folder, one gzip stream per task, via Spark's commit protocol."""
    writer = records.select("record").write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=_LINE_END * 2)


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from fetched records, resolving each revisit to its response's payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the bytes that were read),
    ``record_type`` and, for revisits, the original page id in ``refers_to``. If a revisit's response is
    missing from ``records``, its payload columns and ``refers_to`` are null.
    """
    page_id = col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long")
    metadata_cols = alias_columns(
        page_id=page_id,
        size=length("payload").cast("long"),
        digest=sha2("payload", 256),
    )
    captures = materialize(
        records.filter(col("record_type").isin(RESPONSE, REVISIT)).select(
            "record_id",
            "record_type",
            col("headers")["warc-refers-to"].alias("referred"),
            *metadata_cols,
        )
    )
    is_revisit = col("record_type") == REVISIT
    response_lookup = (
        captures.filter(~is_revisit)
        .select("record_id", "page_id", "size", "digest")
        .distinct()
    )
    response_lookup = materialize(
        response_lookup.toDF("referred", "refers_to", "payload_bytes", "payload_digest")
    )
    resolved_revisits = captures.filter(is_revisit).join(
        response_lookup, "referred", "left"
    )
    responses = captures.filter(~is_revisit).withColumnsRenamed(
        {"size": "payload_bytes", "digest": "payload_digest"}
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
