"""Test ARC to WARC conversion. All crawl data, including corrupt records, is synthetic."""

import gzip
import hashlib
import random
import re
import zlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import web_archives
from fleetgauge.llm.archive_records import read_arc, read_warc, warc_bytes
from fleetgauge.llm.web_archives import (
    read_archive_files,
    capture_index,
    convert_to_warc,
    add_warc_extension,
    parse_warc_records,
)
from tests.comparison import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record boundary in both the ARC and WARC formats.
PAYLOAD_WITH_FAKE_HEADERS = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://x.test/ 0 19990101000000 text/html 3\nabc\n\xff\x00"
)


def make_archive_record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_archive_records(version, *entries):
    file_header = make_archive_record(
        version, "filedesc://crawl.arc", b"%d 0 Test\n" % version, kind="text/plain"
    )
    return [file_header, *(make_archive_record(version, *fields) for fields in entries)]


def make_files_df(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, content binary")


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_arc_headers_map_to_warc_fields(version, pack):
    entries = make_archive_records(
        version,
        (
            "http://a.test/two words",
            HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS,
            "19961104142103",
            "text/html; charset=x",
        ),
        ("dns:a.test", b"", "199611041421", "no-type"),
    )
    file_header, page, dns_record = read_arc("crawl.arc", b"".join(map(pack, entries)))
    assert [r.record_type for r in (file_header, page, dns_record)] == [
        "metadata",
        "response",
        "resource",
    ]
    assert (page.target_uri, page.date) == (
        "http://a.test/two%20words",
        "1996-11-04T14:21:03Z",
    )
    assert (page.offset, page.head, page.payload) == (
        len(entries[0]),
        HTTP_HEADER,
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    assert (
        page.payload_digest
        == "sha1:"
        + b32encode(hashlib.sha1(PAYLOAD_WITH_FAKE_HEADERS).digest()).decode()
    )
    assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", page.record_id)
    assert dns_record.date == "1996-11-04T14:21:00Z"
    assert dns_record.content_type == "application/octet-stream"
    assert list(read_warc("crawl.arc", warc_bytes(page))) == [page._replace(offset=0)]


@pytest.mark.parametrize("version", [1, 2])
def test_long_url_round_trips_without_truncation(version):
    urls = ["http://a.test/", "http://b.test/" + "x" * 5_000_000, "http://c.test/"]
    _, *pages = read_arc(
        None,
        b"".join(make_archive_records(version, *((url, HTTP_HEADER) for url in urls))),
    )
    warc_records = read_warc(None, b"".join(map(warc_bytes, pages)))
    assert [record.target_uri for record in warc_records] == urls


def test_reports_corrupt_records_and_continues_parsing():
    file_header, bad_date_arc, valid_arc, arc_to_truncate = make_archive_records(
        1,
        (
            "http://a.test/",
            HTTP_HEADER,
            "19961399000000",
        ),
        ("http://b.test/", HTTP_HEADER),
        ("http://c.test/", HTTP_HEADER),
    )
    content = (
        file_header
        + b"junk\nmore junk\n"
        + bad_date_arc
        + valid_arc
        + arc_to_truncate[:-9]
    )
    expected_errors = [
        None,
        "not a version 1 header line",
        "impossible date",
        None,
        "shorter than declared",
    ]
    assert [record.problem for record in read_arc(None, content)] == expected_errors
    assert (
        list(read_arc(None, gzip.compress(content)[:-12]))[-1].problem
        == "damaged compression"
    )

    valid_warc = warc_bytes(next(read_arc(None, valid_arc)))
    content = (
        valid_warc.replace(b"200 OK", b"404 NO")
        + b"junk\n"
        + valid_warc
        + valid_warc[:-9]
    )
    expected_errors = [
        "wrong block digest",
        "not the start of a record",
        None,
        "shorter than declared",
    ]
    assert [record.problem for record in read_warc(None, content)] == expected_errors


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    duplicates = [
        (
            f"http://copy.test/{i}",
            HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS,
            f"20{i:02}0101000000",
        )
        for i in range(60)
    ]
    unique_entries = [
        ("http://long.test/", HTTP_HEADER + b"x" * 2**24),
        ("http://empty.test/", HTTP_HEADER),
    ]
    (tmp_path / "arc/1.arc").write_bytes(
        b"".join(make_archive_records(1, *duplicates[30:], *unique_entries))
    )
    (tmp_path / "arc/2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, make_archive_records(2, *duplicates[:30])))
    )
    warc_dir = tmp_path / "warc"
    arc_files_df = read_archive_files(spark, f"{tmp_path}/arc")
    assert convert_to_warc(arc_files_df, str(warc_dir), archive_bytes=9000).isEmpty()

    earliest_url = "http://copy.test/0"
    payload_size = len(PAYLOAD_WITH_FAKE_HEADERS)
    expected = [
        (url, "revisit", payload_size, earliest_url) for url, *_ in duplicates[1:]
    ]
    expected += [
        (url, "response", len(block) - len(HTTP_HEADER), None)
        for url, block, *_ in [duplicates[0], *unique_entries]
    ]
    index_df = capture_index(
        parse_warc_records(read_archive_files(spark, str(warc_dir)))
    )
    assert_rows(
        index_df,
        expected,
        "target_uri",
        "record_type",
        "payload_bytes",
        "original.target_uri",
    )

    add_warc_extension(spark, str(warc_dir))
    archives = [file.read_bytes() for file in warc_dir.glob("*.warc.gz")]
    assert (
        len(archives) > 2
        and sum(gzip.decompress(a).count(PAYLOAD_WITH_FAKE_HEADERS) for a in archives)
        == 1
    )
    for remaining in archives:
        assert b"WARC-Type: warcinfo" in gzip.decompress(remaining)[:40]
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof and re.fullmatch(
                rb"(?s)(WARC/1\.1\r\n.*\r\n\r\n)?", record
            )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_revisits_match_brute_force(
    spark, tmp_path, configure, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(web_archives, "MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    pages = [
        (
            f"http://a.test/{year}",
            rng.choice([b"hot", b"", b"%d" % rng.randrange(60)]),
            year,
        )
        for year in rng.sample(range(1000, 3000), 200)
    ]
    entries = [
        (url, HTTP_HEADER + payload, f"{year}0101") for url, payload, year in pages
    ]
    entries.append(("ftp://a.test/resource", b"hot"))
    arc_files_df = make_files_df(
        spark,
        *(
            (f"{n}.arc", b"".join(make_archive_records(1, *entries[n::5])))
            for n in range(5)
        ),
    )
    assert convert_to_warc(arc_files_df, str(tmp_path / "warc")).isEmpty()

    def expected_row(url, payload, year):
        _, earliest_url = min(
            (page_year, page_url)
            for page_url, page_payload, page_year in pages
            if page_payload == payload
        )
        record_type, original_url = (
            ("response", None) if earliest_url == url else ("revisit", earliest_url)
        )
        return url, record_type, len(payload), original_url

    records_df = parse_warc_records(read_archive_files(spark, str(tmp_path / "warc")))
    columns = ("target_uri", "record_type", "payload_bytes", "original.target_uri")
    assert_rows(
        capture_index(records_df), [expected_row(*page) for page in pages], *columns
    )
    assert_rows(records_df.filter("record_type = 'resource'"), [(3,)], "payload_bytes")


def test_handles_nulls_duplicate_rows_and_small_payloads(spark, tmp_path):
    content = b"".join(
        make_archive_records(
            1,
            *[
                ("http://a.test/", HTTP_HEADER + b"tiny"),
                ("http://b.test/", HTTP_HEADER + b"larger"),
            ]
            * 2,
        )
    )
    rows = [
        (None, content),
        (None, content),
        ("null", None),
        ("empty", b""),
        ("bad", b"junk"),
    ]
    arc_files_df = make_files_df(spark, *rows).withColumn("payload", F.lit(1))
    errors_df = convert_to_warc(
        arc_files_df, str(tmp_path / "warc"), min_revisit_bytes=5
    )
    assert_rows(errors_df, [("bad", 0, "not a version 1 header line")])
    index_df = capture_index(
        parse_warc_records(read_archive_files(spark, str(tmp_path / "warc")))
    )
    expected = [("response", 4), ("response", 4), ("response", 6), ("revisit", 6)] * 2
    assert_rows(index_df, expected, "record_type", "payload_bytes")


def test_empty_input(spark, tmp_path):
    assert convert_to_warc(make_files_df(spark), str(tmp_path / "warc")).isEmpty()
    assert parse_warc_records(
        read_archive_files(spark, str(tmp_path / "warc"))
    ).isEmpty()
