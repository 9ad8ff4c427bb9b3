"""The pages in these tests are synthetic, and some archives are intentionally corrupted."""

import gzip
import tracemalloc
from random import Random

import pyarrow as pa
import pytest

from martlet.llm.warc import read_warc, resolve_revisits, write_warc
from martlet.llm.warc_format import (
    GZIP_MAGIC,
    Archive,
    DamagedArchiveError,
    encode_record,
)
from martlet.operators.frames import literal_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return literal_rows(spark, rows, "page_id long, url string, html string").coalesce(
        2
    )


def build_archive(blocks):
    return b"".join(encode_record({"WARC-Type": "resource"}, block) for block in blocks)


def read_blocks_by_range(data, split_bytes):
    def read_split(start):
        return Archive(pa.BufferReader(data), "test.warc.gz").records(
            start, start + split_bytes
        )

    return [
        record.block
        for start in range(0, len(data), split_bytes)
        for record in read_split(start)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 50, 10_000])
def test_each_record_is_read_exactly_once_for_any_split_size(split_bytes):
    blocks = [
        b"",
        b"WARC/1.1\r\n\r\n",
        GZIP_MAGIC * 9,
        Random(0).randbytes(300),
        b"last",
    ]
    assert read_blocks_by_range(build_archive(blocks), split_bytes) == blocks


def test_nested_archive_is_not_parsed_as_records():
    rng = Random(0)
    inner_blocks = [rng.randbytes(3000) for _ in range(60)]
    blocks = [
        b"first",
        build_archive(inner_blocks),
        b"between",
        build_archive(inner_blocks[:3]),
    ]
    outer_archive = b"".join(
        gzip.compress(gzip.decompress(build_archive([block])), 0) for block in blocks
    )
    assert build_archive(inner_blocks[1:2]) in outer_archive
    assert read_blocks_by_range(outer_archive, 2500) == blocks


@pytest.mark.parametrize("place", [0.0, 0.3, 0.52, 0.999])
def test_corruption_at_any_offset_raises(place):
    data = bytearray(build_archive(Random(seed).randbytes(5000) for seed in range(60)))
    data[int(place * len(data))] ^= 0xFF
    with pytest.raises(DamagedArchiveError, match="test.warc.gz is damaged"):
        read_blocks_by_range(bytes(data), 20_000)


def test_rejects_whole_file_gzip_without_full_decompression():
    blocks = (Random(seed).randbytes(100_000) for seed in range(200))
    data = gzip.compress(gzip.decompress(build_archive(blocks)), 0)
    tracemalloc.start()
    try:
        with pytest.raises(DamagedArchiveError, match="byte 0"):
            read_blocks_by_range(data, len(data))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(data) / 5


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"3\r\none\r\nA;note=1\r\n\r\n0\r\n, two\r\n0\r\n\r\n", b"one\r\n0\r\n, two"),
        (b"0\r\n\r\n", b""),
        (b"already joined\r\n", b"already joined\r\n"),
        (b"ffffffffffffffffff\r\ncut short", b"ffffffffffffffffff\r\ncut short"),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    data = encode_record(
        {"Content-Type": "application/http; msgtype=response"}, response
    )
    (record,) = Archive(pa.BufferReader(data), "test.warc.gz").records(0, len(data))
    assert record.payload == payload


def test_pages_round_trip_with_small_splits(cluster, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\n",
        prose(0, 300_000),
        *(prose(seed) for seed in range(1, 80)),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    manifest_df = write_warc(make_pages_df(cluster, rows), f"{tmp_path}/my crawl")
    assert sum(row.records for row in manifest_df.collect()) == len(rows)

    records = collect_sorted_by_id(
        read_warc(cluster, f"{tmp_path}/my crawl", split_bytes=60_000), "page_id"
    )
    actual = [
        (record["page_id"], record["url"], record["payload"].decode())
        for record in records
    ]
    assert actual == [(page_id, url, html or "") for page_id, url, html in rows]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(rows)


def test_large_duplicate_payloads_become_revisits_of_max_page_id(cluster, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "a", large_html),
        (2, None, small_html),
        (3, "c\r\nd é", small_html),
        *[(4, "e", large_html)] * 2,
    ]
    rows.append((None, "f", large_html))
    write_warc(
        with_conflicting_columns(make_pages_df(cluster, rows)), f"{tmp_path}/crawl"
    )
    resolved_df = resolve_revisits(
        read_warc(cluster, f"{tmp_path}/crawl"), "page_id", "payload"
    )
    records = collect_sorted_by_id(resolved_df, "page_id")
    record_types = [record["record_type"] for record in records]
    assert record_types == ["revisit", *["response"] * 4, "revisit"]
    assert [record["url"] for record in records[1:3]] == [
        "about:blank",
        "c%0D%0Ad%20%C3%A9",
    ]
    for revisit in (records[0], records[-1]):
        assert revisit["payload"] == b""
        assert revisit["original"] == {"page_id": 4, "payload": large_html.encode()}


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), f"{tmp_path}/crawl").isEmpty()
    assert read_warc(spark, f"{tmp_path}/crawl").isEmpty()


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, [(1, "a", "b")]), str(tmp_path))
