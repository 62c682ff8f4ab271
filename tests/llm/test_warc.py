"""Tests for WARC round trips and index-based reads with a standard Zstandard decoder."""

import hashlib
import random
import struct
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tallyspark.llm import warc
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.tables import assert_matches_sql

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 3, 4, 10, tzinfo=timezone.utc)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyspark.operators.skew.ROWS_PER_SALT", 10)
    large = "\xe9" * 500
    small = "x" * 999
    tied = "y" * 1000
    # This synthetic page and the URL below mimic WARC headers to test header injection.
    injected = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    long = random.Random(1).randbytes(2_000_000).hex()
    responses = [
        *enumerate([*EDGE_CASE_TEXTS, injected, long, small, small]),
        (500, large),
        (600, tied),
    ]
    revisits = [(n, large, 500) for n in [None, *range(100, 160)]] + [(600, tied, 600)]
    urls = {0: None, 1: "", 2: "http://a.example/\xe9 b\r\nWARC-Type: revisit"}
    rows = [
        (n, urls.get(n, "http://a.example/"), html)
        for n, html, *_ in responses + revisits
    ]

    index_df = warc.write_warc(
        spark.createDataFrame(rows, SCHEMA).coalesce(3), str(tmp_path)
    )
    records = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path))).collect()
    assert Counter(
        (r.page_id, r.payload.decode(), r.refers_to) for r in records
    ) == Counter([(n, html or "", None) for n, html in responses] + revisits)
    assert (
        index_df.count() == len({record.record_id for record in records}) == len(rows)
    )
    assert {r.url for r in records if r.page_id in urls} == {
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit",
    }


@pytest.mark.parametrize("max_broadcast", [-1, 2**20])
def test_deduplication_across_files_matches_reference(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr("tallyspark.operators.skew.ROWS_PER_SALT", 10)
    rng = random.Random(4)
    payloads = [None, "", "a" * 999, "a" * 1000, "b" * 1000, "\xe9" * 500]
    rows = [
        (rng.randrange(6), rng.choice("xy"), rng.choice(payloads)) for _ in range(40)
    ] * 4
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected, responses = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: row[:2], reverse=True):
        payload = (html or "").encode()
        refers_to = responses.get(payload) if len(payload) >= 1000 else None
        responses.setdefault(payload, page_id)
        warc_type = "response" if refers_to is None else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                warc_type,
                refers_to,
            )
        )
    result = warc.archive_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, result)) == Counter(expected)


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    index = warc.write_warc(pages_df, str(tmp_path), CAPTURED_AT).collect()
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id() != 0

    html_by_id = dict(pages_df.select("page_id", "html").collect())
    size_without_dictionary = 0
    for entry in index:
        frame = archive[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-03-04T10:00:00Z" in record
        )
        assert record.endswith(html_by_id[entry.page_id].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(archive) < 0.85 * size_without_dictionary

    with pytest.raises(ValueError, match="middle of a record"):
        list(warc.decompress_frames(memoryview(archive[:-20])))
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_warc(pages_df, str(tmp_path))


def test_write_archive_is_idempotent_on_retry(tmp_path):
    record = warc.format_record({"WARC-Type": "resource"}, b"content")
    first, retry = (
        warc.write_archive(str(tmp_path), "a.warc.zst", [record]) for _ in range(2)
    )
    assert first == retry
    assert [path.stat().st_size for path in tmp_path.iterdir()] == first[-1:]


@pytest.mark.parametrize("n_pages", [0, 1, 30])
def test_round_trip_matches_sql_with_extra_columns(spark, tmp_path, n_pages):
    rows = [(n, None, [None, "a" * 999, "b" * 1000][n % 3]) for n in range(n_pages)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    wide_df = df.withColumns(
        dict.fromkeys(["payload", "digest", "original", "salt"], df.url)
    )
    wide_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = warc.archive_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, warc.archive_round_trip, tmp_path)
