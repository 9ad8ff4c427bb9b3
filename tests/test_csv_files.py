"""Tests for reading CSV files. The files are synthetic, and many are intentionally malformed."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from martlet.ingest import load
from martlet.schemas import SELLERS
from martlet.sources import csv_records
from martlet.sources.csv_records import CsvFormatError, split_records
from tests.support.compare import get_physical_plan, rows_of

HEADER = ",".join(SELLERS.names)
JOB_FAILURES = (Py4JJavaError, PySparkException)
EXPECTED_CITIES_BY_CSV = {
    f"{HEADER}\rs1,1,X,AA\rs2,2,Y,BB\r": ["X", "Y"],
    f"\n\r\n{HEADER}\ns1,1,X,AA\n\n{HEADER}\n": ["X"],
    f'\r\n{HEADER}\r\ns1,1,"X\r\nY",AA\r\ns2,2,"Y\rZ\n",BB\r\n': ["X\r\nY", "Y\rZ\n"],
    f'\ufeff{HEADER}\ns1,1,"",AA\ns2,2,,BB': [None, ""],
    HEADER: [],
    "": [],
}
STRAY_QUOTES_CSV = "\n".join(
    [HEADER, 's0,1,"Alder,AA', *["s1,1,Birch,AA"] * 5000, 's2,1,Pier 5",BB']
)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text, name="sellers.csv"):
        (tmp_path / "csv").mkdir(exist_ok=True)
        (tmp_path / "csv" / name).write_bytes(text.encode())
        return str(tmp_path / "csv")

    return write_csv


def test_prefilter_false_positives_are_preserved_as_records(
    cluster, csv_file, monkeypatch
):
    monkeypatch.setattr(
        csv_records, "sift", lambda lines, keys: (lines, lines.limit(0))
    )
    records = ["head", "a,b", "a,b", '"c\n\nd",e', '"c\n\nd",e', "", ",", 'stray",f']
    result_df = split_records(cluster, {"sellers": csv_file("\r\n".join(records))})
    record_nos = [0, 1, 2, 3, 6, 9, 10, 11]
    assert rows_of(result_df, "record_no", "record_text") == list(
        zip(record_nos, records, strict=True)
    )


def test_header_is_first_non_empty_line(spark, csv_file):
    records = split_records(spark, {"sellers": csv_file(f"\r\n\n{HEADER}\ns1,1,X,AA")})
    assert rows_of(records, "record_no", "record_text") == [
        (0, HEADER),
        (1, "s1,1,X,AA"),
    ]


def test_quarantines_distant_stray_quotes_and_keeps_lines_between(csv_file, warehouse):
    records = split_records(warehouse.spark, {"sellers": csv_file(STRAY_QUOTES_CSV)})
    assert load.stage_records(records, "sellers", warehouse).count() == 5000
    rejected = rows_of(warehouse.read("quarantine_sellers"), "record_no", "reason")
    assert rejected == [(1, "broken quoting"), (5002, "broken quoting")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_partition_boundaries(
    cluster, csv_file, line_end
):
    ambiguous_quotes = ['a,"\n",b', '",\n,"', 'c,"x,\n\n""y"",\n"']
    malformed = ['"never closed,1', 'mid"dle,2']
    records = [
        "head",
        *ambiguous_quotes,
        "",
        *malformed,
        'd,"1\n2","3\r\n4"',
        malformed[0],
        '"e\nf"',
        "last",
    ]
    csv_file(line_end.join(records), "a.csv")
    cluster.conf.set("spark.sql.files.maxPartitionBytes", 7)

    result_df = split_records(cluster, {"sellers": csv_file("head\nonly\n", "b.csv")})
    sorted_rows = rows_of(result_df, "record_id", "record_no", "record_text")
    assert [text for *_, text in sorted_rows] == [*records, "head", "only"]
    assert [record_no for _, record_no, _ in sorted_rows[:3] + sorted_rows[-2:]] == [
        0,
        1,
        3,
        0,
        1,
    ]


def test_each_file_is_loaded_using_its_own_header(csv_file, warehouse):
    csv_file(f"{HEADER}\ns1,007,Alder,AA\n", "plain.csv")
    csv_dir = csv_file(
        'note,seller_state,"town",zip,seller_id\nx,"",Birch,008,s2\n', "other.csv"
    )
    renames = {"town": "seller_city", "zip": "seller_zip_code_prefix"}
    rows = rows_of(load.load_source("sellers", csv_dir, warehouse, renames))
    assert [(*values, file.rpartition("/")[2]) for *values, file in rows] == [
        ("s1", "007", "Alder", "AA", "plain.csv"),
        ("s2", "008", "Birch", None, "other.csv"),
    ]


@pytest.mark.parametrize(
    "header", [f"{HEADER},seller_city", HEADER.replace("city", "City")]
)
def test_missing_or_duplicate_header_column_leaves_table_unchanged(
    csv_file, warehouse, header
):
    load.load_source("sellers", csv_file(f"{HEADER}\ns1,,,\n"), warehouse)
    with pytest.raises(CsvFormatError, match="next.csv lacks or repeats seller_city:"):
        load.load_source("sellers", csv_file(header, "next.csv"), warehouse)
    assert warehouse.read("raw_sellers").count() == 1


def test_single_line_records_bypass_multiline_joins(cluster, csv_file):
    path = csv_file("\n".join([HEADER, 's0,1,"X\nY",AA', *["s1,1,Birch,AA"] * 50]))
    records = split_records(cluster, {"sellers": path})
    first_branch = get_physical_plan(records).partition("FileScan")[0]
    assert "Exchange hashpartitioning(record_id" not in first_branch
    assert rows_of(records, "record_no") == [(n,) for n in range(53) if n != 2]
