"""Write web pages as WARC archives, and read archives of any size in parallel.

Each read task scans its input split for the gzip magic bytes, starts at the first candidate that
decodes as a record, and reads every record that begins within the split. No index is needed.

Executors open the files through Arrow, so a folder must be on a file system that both Arrow and
Spark can access: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import base64
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martlet.llm.warc_format import Archive, encode_record
from martlet.operators.skew import as_lookup
from martlet.sources import files
from martlet.sources.scratch import materialize

REVISIT_MIN_BYTES = 1000
SPLIT_BYTES = 8 << 20
BATCH_BYTES = 4 << 20
ROWS_PER_BATCH = 256

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-ID"

# Headers that the reader exposes as top-level columns.
NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "page_id": PAGE_ID_HEADER.lower(),
}
RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a folder that must not exist.

    Payloads of at least `revisit_min_bytes` are deduplicated: the page with the largest id becomes
    the response, and the rest become revisits. Returns each file's `path` and `records` count.
    Files are renamed into place once complete, and a retried task overwrites its own file.

    Null html is an empty payload, a null url becomes `about:blank`, and a null id ranks lowest.
    Duplicate rows produce duplicate records. Other columns are ignored; empty input writes no files.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    records = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha1("payload")).withColumn(
        "record_id", _record_id()
    )

    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    large_records = records.where(F.length("payload") >= revisit_min_bytes)
    original = F.max(F.struct("page_id", "url", "record_id")).alias("original")
    groups = large_records.groupBy("content").agg(
        original, F.count("*").alias("copies")
    )
    duplicates = materialize(groups.where("copies > 1").select("content", "original"))
    with_originals = records.join(duplicates, "content", "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, files.qualify_path(spark, folder), date)
    return materialize(
        with_originals.drop("content").mapInArrow(
            write_partition, "path string, records long"
        )
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the `.warc.gz` files at or under `path`, one task per `split_bytes`.

    Returns `path`, `offset`, `length`, `headers` keyed by lowercase name, and `payload`, plus
    `record_type`, `record_id`, `refers_to`, `url` and `page_id` from the headers when present. The
    result is empty if there are no files. A corrupt file fails the job with its path and offset.
    """
    archives = files.listing(spark, [path]).where(
        "path LIKE '%.warc.gz' AND length > 0"
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.select("path", F.explode(starts).alias("start"))
    splits = splits.repartition(max(splits.count(), 1))
    records = splits.mapInArrow(
        partial(_read_splits, split_bytes), from_arrow_schema(RECORD_SCHEMA)
    )
    header_columns = {
        column: F.col("headers")[header] for column, header in NAMED_HEADERS.items()
    }
    return records.withColumns(
        header_columns | {"page_id": header_columns["page_id"].try_cast("long")}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the response that each revisit refers to.

    It is null for other records, and when the response is missing from `records`.
    """
    responses = records.where(F.col("record_type") == "response")
    original = F.any_value(F.struct(*columns)).alias("original")
    lookup = responses.groupBy(F.col("record_id").alias("refers_to")).agg(original)
    # Exclude records with a null join key from the join to avoid skew.
    revisits = records.where(F.col("refers_to").isNotNull())
    resolved = revisits.join(as_lookup(lookup), "refers_to", "left")
    non_revisits = records.where(F.col("refers_to").isNull())
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
        for page in batch.slice(start, ROWS_PER_BATCH).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, output_dir = _resolve_filesystem(folder)
    file_system.create_dir(output_dir)
    file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_name = f".{uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(
        f"{output_dir}/{temp_name}", None, BATCH_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, date))
            record_count += 1
    file_system.move(f"{output_dir}/{temp_name}", f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _encode_page_record(page: dict, date: str) -> bytes:
    def quote_url(url: str) -> str:
        return quote(url, safe="%:/?#[]@!$&'()*+,;=")

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = HTTP_HEAD.format(len(page["payload"])).encode()
    original = page["original"]
    if original is None or original["record_id"] == page["record_id"]:
        return encode_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": quote_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_head)


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as file:
            for record in Archive(file, path).records(start, start + split_bytes):
                length = record.end - record.offset
                values = (path, record.offset, length, record.headers, record.payload)
                rows.append(dict(zip(RECORD_SCHEMA.names, values, strict=True)))
                buffered_bytes += len(record.block) + length
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
