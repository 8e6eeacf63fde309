"""Test WARC round trips and reading hand-built archives with out-of-order or corrupt segments."""

from __future__ import annotations

import gzip
import hashlib
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from chargemart.llm import frames, jobs, sql, warc
from chargemart.llm.warc_format import gzip_member
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    query_row_counts,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def make_warc_record(block: bytes, **fields: object) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def in_three(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        make_warc_record(
            CHUNKED_RESPONSE[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        make_warc_record(CHUNKED_RESPONSE[20:60], **continuation, Segment_Number=2),
        make_warc_record(
            CHUNKED_RESPONSE[60:],
            **continuation,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_job_matches_reference_sql(
    spark, medium, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    pages = spark.read.parquet(f"{medium}/pages.parquet")
    duplicates = pages.filter("page_id % 3 = 0").withColumn(
        "page_id", -col("page_id") - 1
    )
    boundary_rows = [
        (n, "u", "é" * 499 + ("é" if n % 2 else "e")) for n in range(1000, 1300)
    ]
    pages = pages.union(duplicates).union(table(spark, boundary_rows, PAGES_SCHEMA))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = query_row_counts(str(tmp_path), "pages", sql.ARCHIVED_PAGES)
    assert sum(row[3] == "revisit" for row in expected) > 200
    assert to_multiset(jobs.warc_archive(spark, str(tmp_path))) == expected


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"]
    rows = [(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)]
    rows += [
        (100, "u", "twice" * 900),
        (100, "u", "twice" * 900),
        (None, None, "no id"),
    ]
    pages = table(spark, [*rows, (-(2**63), "a b\r\nWARC-Type: x", "")], PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        with_conflicting_columns(pages),
        archive_dir,
        segment_bytes=3000,
        chunk_bytes=7,
        records_per_file=50,
    )
    records = warc.read_archives(spark, archive_dir).select(
        "page_id", "url", "payload", "problem"
    )
    expected = [(n, url, (html or "").encode(), None) for n, url, html in rows]
    assert to_multiset(records) == to_multiset(
        [*expected, (-(2**63), "a%20b%0D%0AWARC-Type:%20x", b"", None)]
    )

    files = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    ]
    assert any(
        file.startswith(b"WARC/1.1\r\nWARC-Type: continuation") for file in files
    )
    assert (
        max(
            int(n)
            for file in files
            for n in re.findall(rb"Content-Length: (\d+)", file)
        )
        == 3000
    )


def test_null_ids_become_revisits_and_tied_ids_become_responses(spark, tmp_path):
    rows = [(None, "a"), (1, "b"), (2, "c"), (2, "d")]
    warc.write_archives(
        table(spark, [(*row, "x" * 1000) for row in rows], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    index = warc.index_pages(warc.read_archives(spark, f"{tmp_path}/out"))
    assert to_multiset(
        index.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == {
        (None, 1000, "revisit", 2): 1,
        (1, 1000, "revisit", 2): 1,
        (2, 1000, "response", None): 2,
    }


def test_reassembles_out_of_order_segments_and_reports_corrupt_records(spark, tmp_path):
    # These archives are made up for the test, and most records are deliberately corrupted.
    valid, no_middle, no_last, no_first, conflicting = map(
        in_three, ["good", "gap", "cut", "headless", "forked"]
    )
    corrupt = [
        no_middle[0],
        no_middle[2],
        *no_last[:2],
        *no_first[1:],
        *in_three("length", total=5),
        *conflicting,
    ]
    corrupt += [
        conflicting[1].replace(b"Hel", b"Yel"),
        make_warc_record(
            CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n"),
            Type="response",
            Record_ID="framing",
        ),
        make_warc_record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(b"", Type="revisit", Record_ID="orphan", Refers_To="gap"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join([valid[2], *corrupt, valid[0]]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid[1] + valid[0][:-10]))
    records = warc.read_archives(spark, str(tmp_path))
    actual = {row.record_id: row.payload or row.problem for row in records.collect()}
    assert "b.warc.gz breaks off" in actual.pop(None)
    assert actual == {
        "good": b"Hello, archive!",
        **dict.fromkeys(["gap", "cut", "headless"], "a segment is missing"),
        "length": "the segments do not add up to the total length",
        "forked": "segment 2 has conflicting copies",
        "framing": "the chunked framing is broken",
        "digest": "the payload does not match its digest",
        "orphan": None,
    }
    valid_digests = (
        warc.index_pages(records).filter("problem IS NULL").select("payload_digest")
    )
    assert to_multiset(valid_digests) == {
        (hashlib.sha1(b"Hello, archive!").hexdigest(),): 1
    }


def test_write_raises_when_rename_fails(spark, tmp_path, monkeypatch):
    fake_fs = SimpleNamespace(rename=lambda src, dst: False)
    monkeypatch.setattr(warc, "hadoop_path", lambda spark, path: (fake_fs, path))
    with pytest.raises(OSError, match="could not be renamed"):
        warc.write_archives(
            table(spark, [(1, "u", "page")], PAGES_SCHEMA), f"{tmp_path}/out"
        )


def test_large_gzip_member_ends_with_zero_byte():
    member = gzip_member(bytes(2**24))
    assert member[-1] == 0 and gzip.decompress(member) == bytes(2**24)


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.index_pages(warc.read_archives(spark, f"{tmp_path}/out")).count() == 0
