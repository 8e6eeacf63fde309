"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O uses Spark's built-in data sources, so any Hadoop file system works and task retries leave no
partial output. A record's segments may span multiple files, so they are repartitioned by origin
id. Unsegmented records are not shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargemart.llm.frames import join_groups, join_salted, stored
from chargemart.llm.warc_format import (
    MalformedRecordError,
    gzip_member,
    extract_http_payload,
    build_http_response,
    parse_int_field,
    read_records,
    segment_record,
)
from chargemart.sources.files import hadoop_path, list_names
from chargemart.sources.scratch import scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_MAX_CONCURRENT_RENAMES = 16
_METADATA_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "content_type": pa.string(),
    "payload_digest": pa.string(),
    "refers_to_record": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    {**_METADATA_FIELDS, "payload": pa.binary(), "problem": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4096,
    records_per_file: int = 2048,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id, url, html`` to ``.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the rest as revisit
    records. Blocks longer than ``segment_bytes`` are split into continuation records, which bounds
    file size regardless of page length.

    Null html is written as an empty payload. Null ids sort lowest; null ids and urls are omitted
    from the headers. Whitespace and control characters in urls are percent-encoded. Rows that tie
    for the largest id are all responses, and duplicate rows produce duplicate records. Empty input
    produces no records. Other columns are ignored.
    """
    if min(segment_bytes, chunk_bytes, records_per_file) < 1:
        raise ValueError("sizes must be positive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(capture: dict) -> Iterator[dict]:
        block = build_http_response(capture["payload"], chunk_bytes)
        for record in segment_record(
            _build_warc_headers(capture, date), block, segment_bytes
        ):
            # Drop the trailing zero byte; the text writer restores it as the line separator.
            yield {"value": gzip_member(record)[:-1]}

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = chain.from_iterable(map(to_gzip_members, _iter_rows(batches)))
        return _iter_batches(members, pa.schema({"value": pa.binary()}), "value")

    spark = pages.sparkSession
    with scratch_scope(spark):
        members = _build_captures(pages, min_revisit_bytes).mapInArrow(
            serialize, "value binary"
        )
        writer = members.select(col("value").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            folder, "none", lineSep="\0"
        )
    _rename_to_warc(spark, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped archives into one row per reassembled record.

    Columns: ``record_id, record_type, page_id, url, date, content_type, payload_digest`` (as
    declared, in hex), ``refers_to_record, payload`` and ``problem``. Revisits and corrupt records
    have a null payload. For corrupt records, ``problem`` describes the error: a missing or
    conflicting segment, a total length mismatch, invalid framing or a digest mismatch. A truncated
    file yields its intact records plus one error row. Duplicate records are preserved. Each task
    holds one compressed file in memory.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def read_unsegmented(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _opened(record)
            for record in _parse_archives(batches)
            if not record.get("origin")
        )
        return _iter_batches(records, _RECORD_SCHEMA, "payload")

    def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for record in _parse_archives(batches) if record.get("origin")
        )
        return _iter_batches(records, _SEGMENT_SCHEMA, "block")

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_rows(batches), itemgetter("origin"))
        records = (
            record for _, group in groups for record in _reassemble_segments(group)
        )
        return _iter_batches(records, _RECORD_SCHEMA, "payload")

    segments = files.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return files.mapInArrow(read_unsegmented, schema).union(
        sorted_segments.mapInArrow(reassemble, schema)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index each record's payload size and digest, resolving revisits to their original response.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` (the page id of
    the response) and ``problem``, which also flags revisits whose response cannot be read.
    """
    with scratch_scope(records.sparkSession):
        content = struct(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
        content = when(isnotnull("payload"), content).alias("content")
        is_revisit = col("record_type") == "revisit"
        join_key = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
        join_key = coalesce(join_key, lit("")).alias("holder")
        entries = stored(
            records.select("page_id", "record_type", "problem", content, join_key)
        )
        originals = entries.groupBy("holder").agg(
            F.max("content").alias("original"), count_if(is_revisit).alias("group_size")
        )
        joined = join_salted(
            entries, originals.filter("group_size > 0"), "holder", "page_id", "left"
        )
        resolved_content = when(is_revisit, col("original")).otherwise(col("content"))
        unresolved_error = when(
            isnull(resolved_content), "the revisited record cannot be read"
        )
        index = joined.select(
            "page_id",
            resolved_content["payload_bytes"].alias("payload_bytes"),
            resolved_content["payload_digest"].alias("payload_digest"),
            "record_type",
            when(is_revisit, resolved_content["page_id"]).alias("refers_to"),
            coalesce("problem", unresolved_error).alias("problem"),
        )
        return stored(index, outlive_scope=True)


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per record to write. Revisits have ``refers_to`` instead of ``payload``."""
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    df = df.withColumn(
        "record_id", _uuid_urn(to_json(struct("page_id", "url", "digest")))
    )
    dedup_candidates = df.filter(octet_length("payload") >= min_revisit_bytes)
    groups = dedup_candidates.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.max(struct("page_id", "record_id")).alias("last"),
    )
    joined = join_groups(
        df, stored(groups.filter("group_size > 1")), "digest", "page_id", "left"
    )
    is_revisit = isnotnull("last") & ~col("page_id").eqNullSafe(col("last.page_id"))
    return joined.select(
        "page_id",
        "url",
        "digest",
        "record_id",
        when(is_revisit, col("last.record_id")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _rename_to_warc(spark: SparkSession, folder: str) -> None:
    """Rename ``.txt`` output files to ``.warc.gz``, concurrently because renames are I/O-bound."""

    def rename(name: str) -> None:
        fs, source_path = hadoop_path(spark, f"{folder}/{name}")
        _, target_path = hadoop_path(
            spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )
        if not fs.rename(source_path, target_path):
            raise OSError(f"{folder}/{name} could not be renamed")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, list_names(spark, folder)))


def _uuid_urn(name: Column) -> Column:
    """Build a deterministic, name-based UUID URN so that task retries write the same ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_warc_headers(capture: dict, date: str) -> dict[str, object]:
    url = capture["url"]
    refers_to = capture["refers_to"]
    digest = base64.b32encode(bytes.fromhex(capture["digest"])).decode()
    return {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }


def _parse_archives(files: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data[:2] == b"\x1f\x8b"
                else io.BytesIO(data)
            )
            try:
                for headers, block in read_records(io.BufferedReader(stream, 1 << 16)):
                    yield _parse_record(headers, block)
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield {"problem": f"{path} breaks off: {error}"}


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    record_id = headers.get("warc-record-id")
    segment_number = parse_int_field(headers, "warc-segment-number")
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    return {
        "record_id": record_id,
        "record_type": headers.get("warc-type"),
        "page_id": parse_int_field(headers, "warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "payload_digest": digest_match and base64.b32decode(digest_match[1]).hex(),
        "refers_to_record": headers.get("warc-refers-to"),
        "origin": (
            headers.get("warc-segment-origin-id", record_id) if segment_number else None
        ),
        "number": segment_number,
        "total_length": parse_int_field(headers, "warc-segment-total-length"),
        "block": block,
    }


def _reassemble_segments(sorted_segments: Iterable[dict]) -> list[dict]:
    """Reassemble one record from its segments and return it once per copy of its first segment."""
    segments, n_copies, problem = [], 0, None
    for segment in sorted_segments:
        if not segments or segment["number"] != segments[-1]["number"]:
            segments.append(segment)
        elif segment["block"] != segments[-1]["block"]:
            problem = f"segment {segment['number']} has conflicting copies"
        n_copies += len(segments) == 1
    block = b"".join(seg["block"] for seg in segments)
    has_gap = any(seg["number"] != expected for expected, seg in enumerate(segments, 1))
    if has_gap or segments[-1]["total_length"] is None:
        problem = "a segment is missing"
    elif segments[-1]["total_length"] != len(block):
        problem = "the segments do not add up to the total length"
    record = {
        **segments[0],
        "record_id": segments[0]["origin"],
        "block": block,
        "problem": problem,
    }
    return [_opened(record)] * n_copies


def _opened(record: dict) -> dict:
    """Extract and verify a complete record's ``payload``, setting ``problem`` on failure."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record
    is_http = (record["content_type"] or "").startswith("application/http")
    try:
        payload = extract_http_payload(record["block"]) if is_http else record["block"]
    except MalformedRecordError as error:
        return {**record, "problem": str(error)}
    if record["payload_digest"] not in (None, hashlib.sha1(payload).hexdigest()):
        return {**record, "problem": "the payload does not match its digest"}
    return {**record, "payload": payload}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _iter_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by the total size of ``binary_col``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col) or b"") + 512
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
