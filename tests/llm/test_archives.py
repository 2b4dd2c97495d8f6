"""Tests for WARC I/O and revisit resolution. All crawl data is synthetic."""

import gzip
import random
import zlib
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, crc32, spark_partition_id

from linkloom.llm.__main__ import main
from linkloom.llm.revisits import (
    NOT_MODIFIED_PROFILE,
    canonicalize_url,
    resolve_revisits,
)
from linkloom.llm.warc import RECORD_SCHEMA, UNREADABLE, read_warc, write_warc
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings
from tests.comparing import collect_by_id, rows, rows_shuffled
from tests.llm.samples import add_conflicting_columns

URL = "http://example.com/"


def make_record(
    record_id, minute, payload=None, url=URL, status=200, truncated=False, **headers
):
    """Build a response record if a payload is given, otherwise a revisit record."""
    date = minute and datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    header_list = [
        {"name": key.replace("_", "-"), "value": value}
        for key, value in headers.items()
    ]
    if payload is None:
        return (
            record_id,
            "revisit",
            url,
            date,
            NOT_MODIFIED_PROFILE,
            False,
            304,
            header_list,
            b"",
        )
    return (
        record_id,
        "response",
        url,
        date,
        None,
        truncated,
        status,
        header_list,
        payload,
    )


def collect_resolved_revisits(spark, records, *columns):
    records_df = add_conflicting_columns(
        create_small_df(spark, records, RECORD_SCHEMA), "key url full outcome"
    )
    return collect_by_id(resolve_revisits(records_df).select("record_id", *columns))


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://User@Example.COM:80#top": "http://example.com/",
        "https://example.com:443/A/b?z=1&utm_source=x&a=2": "https://example.com/A/b?a=2&z=1",
        "https://example.com:80?utm_medium=y": "https://example.com:80/",
        "dns:example.com": "dns:example.com",
        None: None,
    }
    urls_df = create_small_df(spark, [(url,) for url in cases], "url string")
    assert collect_by_id(urls_df.select("url", canonicalize_url(col("url")))) == cases


def test_records_round_trip_through_files(spark, tmp_path):
    nested_warc = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    records = [
        make_record("<a>", 1.001, nested_warc, etag='"é: 1"'),
        make_record("<b>", 2),
        make_record("<c>", None),
    ]
    records += [make_record("<d>", 3, b"x" * 9_000_000, None, truncated=True)]
    records_df = create_small_df(spark, records, RECORD_SCHEMA)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        write_warc(records_df, f"{tmp_path}/archive")
    assert rows(read_warc(spark, f"{tmp_path}/archive")) == rows(records_df)


def test_reads_third_party_and_corrupt_files(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\nX-Long: a\r\n\tb\r\n\r\nbody"
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <http://a/>\r\nContent-Length: %d"
    record = header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(b"noise\n" + record + record[:-6])
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(record) * 2 + gzip.compress(record)[:12]
    )
    result_df = read_warc(spark, str(tmp_path)).select(
        "payload", "truncated", "target_uri", "headers"
    )
    metadata = ("http://a/", [{"name": "x-long", "value": "a b"}])
    unreadable_row = (b"", True, None, None)
    assert rows(result_df) == [
        unreadable_row,
        (b"bo", True, *metadata),
        *[(b"body", False, *metadata)] * 3,
    ]


# Case name -> (function that corrupts the third gzip member, whether its record is lost).
CORRUPTION_CASES = {
    "stray bytes": (lambda member: b"oops" + member, False),
    "false starts": (lambda member: b"\x1f\x8b\x08" * 30_000 + member, False),
    "cut short": (lambda member: member[: len(member) // 2], True),
    "wrong content": (lambda member: member[:200] + bytes(8) + member[208:], True),
}


@pytest.mark.parametrize("size", [500, 100_000])
@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_reader_recovers_after_corrupt_gzip_member(spark, tmp_path, damage, size):
    corrupt, loses_record = CORRUPTION_CASES[damage]
    payloads = [random.Random(seed).randbytes(size) for seed in range(100)]
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size
    members = [gzip.compress(header + payload + b"\r\n\r\n", 1) for payload in payloads]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:2], corrupt(members[2]), *members[3:]])
    )
    records = read_warc(spark, str(tmp_path)).toArrow().to_pylist()
    intact_payloads = [
        record["payload"] for record in records if not record["truncated"]
    ]
    assert intact_payloads == payloads[:2] + payloads[2 + loses_record :]
    [unreadable_id] = [
        record["record_id"] for record in records if record["record_type"] == UNREADABLE
    ]
    assert unreadable_id.endswith(f":{len(members[0] + members[1])}>")


@pytest.mark.parametrize("partition_bytes", ["10k", "1g"])
def test_reads_files_intact_across_batches_and_partitions(
    spark, tmp_path, partition_bytes
):
    rng = random.Random(0)
    payloads = [
        rng.randbytes(9_000) + bytes(rng.choices(b"\r\n", k=50)) for _ in range(400)
    ]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(p), p)
        for p in payloads
    ]
    gzipped = b"".join(map(gzip.compress, records))
    files = {
        "a.warc": b"".join(records),
        "b.warc.gz": gzipped,
        "c.gz": gzipped,
        "d": gzipped,
    }
    for name, content in (files | {"empty.warc": b"", "empty.gz": b""}).items():
        (tmp_path / name).write_bytes(content)
    settings = {"maxPartitionBytes": partition_bytes, "minPartitionNum": "1"}
    with temporary_settings(
        spark, {f"spark.sql.files.{key}": value for key, value in settings.items()}
    ):
        checksums_df = (
            read_warc(spark, str(tmp_path))
            .where("NOT truncated")
            .select(crc32("payload"))
        )
        assert rows(checksums_df) == sorted(
            (zlib.crc32(payload),) for payload in payloads * len(files)
        )


def test_revisit_resolution_outcomes(spark):
    records = [
        make_record("first", 1, b"one", etag='"1"', last_modified="Mon"),
        make_record("same instant", 1),
        make_record(
            "weak", 2, url="HTTP://EXAMPLE.com#x", etag='W/"1"', last_modified="Tue"
        ),
        make_record("by date", 2, last_modified="Mon"),
        make_record("error", 3, b"oops", status=500),
        make_record("cut", 3, b"on", truncated=True),
        make_record("bare", 4),
        make_record("second a", 5, b"lost", etag='W/"2"'),
        *[make_record("second b", 5, b"two", etag='W/"2"')] * 2,
        make_record("strong", 6, etag='"2"'),
        make_record("no such validator", 6, last_modified="Mon"),
        *[make_record("twice", 7, etag='W/"2"')] * 2,
        make_record("undated response", None, b"never"),
        make_record("undated", None),
        make_record("nowhere", 8, url=None),
        (None, "revisit", URL, make_record("", 9)[3], None, None, 304, None, None),
        (None,) * 9,
    ]
    assert collect_resolved_revisits(
        spark, records, "outcome", "response_id", "payload"
    ) == {
        "same instant": ("no_earlier_response", None, None),
        "weak": ("resolved", "first", b"one"),
        "by date": ("resolved", "first", b"one"),
        "bare": ("resolved", "first", b"one"),
        "strong": ("validator_mismatch", "second b", None),
        "no such validator": ("unverifiable", "second b", None),
        "twice": ("resolved", "second b", b"two"),
        "undated": ("malformed", None, None),
        "nowhere": ("malformed", None, None),
        None: ("resolved", "second b", b"two"),
    }


def test_merges_only_allowed_headers(spark):
    response = make_record("old", 1, b"abc", content_length="3", server="a", vary="b")
    revisit = make_record(
        "new", 2, content_length="0", Server="c", age="1", connection="X-Hop", x_hop="d"
    )
    merged = collect_resolved_revisits(spark, [response, revisit], "headers")["new"]
    expected = [("content-length", "3"), ("vary", "b"), ("Server", "c"), ("age", "1")]
    assert [tuple(header.values()) for header in merged] == expected


def test_hot_url_across_range_partitions_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    records = []
    latest_payloads = {}
    expected = {}
    for minute in range(1, 600):
        url = URL + rng.choice("aaaaaabcd")
        record_id = str(minute)
        if rng.random() < 0.02:
            latest_payloads[url] = record_id.encode()
            records.append(make_record(record_id, minute, latest_payloads[url], url))
        else:
            expected[record_id] = latest_payloads.get(url)
            records.append(make_record(record_id, minute, url=url))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_resolved_revisits(spark, records, "payload") == expected


def test_hot_response_avoids_skew_and_unreferenced_payloads_are_not_shuffled(spark):
    records = [
        make_record("hot", 1, b"wanted"),
        *(make_record(str(n), n) for n in range(2, 402)),
    ]
    records += [
        make_record(f"cold {n}", 1, b"unwanted", f"{URL}{n}") for n in range(2000)
    ]
    resolved_df = resolve_revisits(create_small_df(spark, records, RECORD_SCHEMA))
    partition_counts = Counter(
        rows(resolved_df.select(spark_partition_id(), "payload"))
    )
    assert {payload for _, payload in partition_counts} == {b"wanted"}
    assert partition_counts.total() == 400 and max(partition_counts.values()) < 100
    assert rows_shuffled(resolved_df) < 500


def test_referenced_payload_is_shuffled_once(spark):
    records = [make_record(f"full {n}", 1, b"abc", f"{URL}{n}") for n in range(50)]
    records += [make_record(f"again {n}", 2, url=f"{URL}{n}") for n in range(50)]
    resolved_df = resolve_revisits(create_small_df(spark, records, RECORD_SCHEMA))
    assert 100 <= rows_shuffled(resolved_df) < 125


def test_cli_resolves_revisits_from_warc_to_parquet(spark, tmp_path):
    crawl_df = create_small_df(
        spark, [make_record("old", 1, b"abc"), make_record("new", 2)], RECORD_SCHEMA
    )
    write_warc(crawl_df, f"{tmp_path}/archive")
    main(["resolve-revisits", f"{tmp_path}/archive", f"{tmp_path}/resolved"])
    resolved_df = spark.read.parquet(f"{tmp_path}/resolved")
    assert rows(resolved_df.select("record_id", "payload")) == [("new", b"abc")]


def test_empty_input(spark, tmp_path):
    write_warc(create_small_df(spark, [], RECORD_SCHEMA), f"{tmp_path}/archive")
    assert rows(resolve_revisits(read_warc(spark, f"{tmp_path}/archive"))) == []
