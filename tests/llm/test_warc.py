"""Test lossless round trips through the content-addressed archive. All test data is synthetic."""

import gzip
import io
from base64 import b32encode
from datetime import datetime, timedelta, timezone
from email import message_from_bytes
from hashlib import sha1
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.errors import NoDataError
from pricetrail.llm import warc_archive
from pricetrail.llm.warc_archive import Archive, parse_page_records
from pricetrail.llm.warc_records import read_warc_files, split_records
from pricetrail.operators.partitioning import ROWS_PER_KEY_SETTING
from tests.llm.corpus import LONG_TEXT, create_df, with_clashing_columns
from tests.support import row_multiset, session_settings

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 12, 19, tzinfo=timezone(timedelta(hours=7)))
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "it's an archive"))


def record(kind: str, block: bytes, content_type: str = "application/http") -> bytes:
    fields = f"WARC-Type: {kind}\r\ncontent-type:  {content_type}\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows_per_key", ["2", "1000"], ids=["crowded", "ordinary"])
def test_deduplicates_payloads_and_uses_smallest_id_as_response(
    spark, archive, rows_per_key
):
    pages = [
        (5, "http://a.example/", FAKE_WARC_HEADER, "revisit", 3),
        (3, "http://b.example/ x\r\nPage-ID: 99", FAKE_WARC_HEADER, "response", None),
        (None, None, FAKE_WARC_HEADER, "revisit", 3),
        (7, "http://c.example/", None, "response", None),
        (8, "http://c.example/", "", "revisit", 7),
        (9, "http://d.example/", LONG_TEXT, "response", None),
        (9, "http://d.example/", LONG_TEXT, "revisit", 9),
        (None, "", "alone", "response", None),
    ]
    with session_settings(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        archive.store_pages(
            with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)), NOON
        )
        actual = row_multiset(parse_page_records(archive.records()).drop("url"))
    payloads = [(html or "").encode() for _, _, html, *_ in pages]
    assert actual == row_multiset(
        (
            page[0],
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *page[3:],
            True,
        )
        for page, payload in zip(pages, payloads)
    )
    assert pq.read_table(f"{archive.folder}/payloads").num_rows == 4


def test_export_writes_valid_response_and_revisit_records(spark, archive, tmp_path):
    pages = [
        (n, f"http://{n}.example/", html)
        for n, html in enumerate(["ab", "ab", "a", "a"])
    ]
    archive.store_pages(
        create_df(spark, pages, PAGES_SCHEMA), NOON, least_revisit_bytes=2
    )
    archive.export(str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    by_page_id = {}
    for header, payload in split_records(io.BytesIO(content)):
        fields = message_from_bytes(header.removeprefix(b"WARC/1.1\r\n"))
        by_page_id[int(fields["Page-ID"])] = fields, payload
        assert fields["WARC-Date"] == "2026-01-12T12:00:00Z"
    assert [(by_page_id[n][0]["WARC-Type"], by_page_id[n][1]) for n in range(4)] == [
        ("response", b"ab"),
        ("revisit", b""),
        ("response", b"a"),
        ("response", b"a"),
    ]
    assert (
        len({UUID(fields["WARC-Record-ID"][1:-1]) for fields, _ in by_page_id.values()})
        == 4
    )
    assert by_page_id[1][0]["WARC-Refers-To"] == by_page_id[0][0]["WARC-Record-ID"]


def test_external_warc_records_round_trip_byte_for_byte(spark, archive, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record("warcinfo", b"software: made up\r\n\r\n", "application/warc-fields"),
        record("response", b"HTTP/1.1 200 OK\r\nX-Odd:\xff\r\n\r\n" + binary),
        record("response", b"HTTP/1.0 404 Gone\r\n\r\n" + binary),
        record("response", b"HTTP/1.1 cut off"),
        record("resource", binary, "image/png"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records * 20))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive.store_records(read_warc_files(spark, f"{tmp_path}/*.warc*"))
    rebuilt = archive.records().orderBy("origin", "position").collect()
    assert [row.record for row in rebuilt] == records * 21
    assert pq.read_table(f"{archive.folder}/payloads").num_rows == 3

    archive.export(str(tmp_path / "out"))
    exported = read_warc_files(spark, str(tmp_path / "out")).collect()
    assert sorted(row.head + row.payload + b"\r\n\r\n" for row in exported) == sorted(
        records * 21
    )


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.0\r\n\r\n", record("x", b"12345")[:-5]]
)
def test_rejects_malformed_file(content):
    with pytest.raises(ValueError, match="a record"):
        list(split_records(io.BytesIO(content)))


def test_detects_corrupted_payload(spark, archive):
    archive.store_pages(
        create_df(spark, [(1, "http://a.example/", "tea")], PAGES_SCHEMA), NOON
    )
    for file in Path(archive.folder, "payloads").glob("*.parquet"):
        payloads = pq.read_table(file)
        pq.write_table(
            payloads.set_column(1, "payload", pa.repeat(b"pea", len(payloads))), file
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


def test_content_address_collision_fails_write(spark, archive, monkeypatch):
    monkeypatch.setattr(warc_archive, "_address", lambda payload: payload.substr(1, 1))
    with pytest.raises(Exception, match="payloads differ"):
        archive.store_pages(
            create_df(spark, [(1, "", "tea"), (2, "", "tin")], PAGES_SCHEMA), NOON
        )
    with pytest.raises(NoDataError):
        archive.records()


def test_reading_records_does_not_shuffle_payloads(spark, archive, capsys):
    archive.store_pages(create_df(spark, [], PAGES_SCHEMA), NOON)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive.records().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert archive.records().isEmpty()
