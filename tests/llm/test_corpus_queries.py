"""Tests for the built-in queries and the pipeline, on the generated corpus and synthetic tables."""

import zlib
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martlet.llm import queries
from martlet.llm.unigram import load_tokenizer
from martlet.reference_sql import build_reference_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    column,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

STATEMENTS = ["warc_round_trip", "repeated_passages", "benchmark_overlap"]
TABLES = ["documents", "pages", "labels", "benchmark"]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_tables(output_dir, schema_source_dir, **rows_by_table):
    for name in TABLES:
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), table(schema_source_dir, name).schema
        )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.register(table_name, table(sample.folder, table_name))
        expected = connection.sql(build_reference_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample.folder), expected)


def test_near_duplicates_match_brute_force(spark, sample):
    texts = table(sample.folder, "documents").sort_by("doc_id")["text"].to_pylist()
    components = queries.near_duplicates(spark, sample.folder)
    assert column(components, "component_id") == brute_force.connected_components(
        texts, 3, 90
    )


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.personal_data_spans, brute_force.PII_RULES),
        (queries.secret_spans, brute_force.SECRET_RULES),
    ],
)
def test_span_reports_count_and_list_rule_matches(spark, sample, query, rules):
    texts = table(sample.folder, "documents").sort_by("doc_id")["text"].to_pylist()
    for row, text in zip(
        collect_sorted_by_id(query(spark, sample.folder)), texts, strict=True
    ):
        spans = brute_force.find_rule_spans(text, rules)
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in rules
        )
        assert {":".join(map(str, span)) for span in spans} <= set(
            row["spans"].split(",")
        )


def test_predicts_held_out_quality_without_label_leakage(spark, sample, tmp_path):
    labels = table(sample.folder, "labels").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    true_labels = {row["doc_id"]: row["quality"] for row in held_out}
    scored = collect_sorted_by_id(queries.quality_scores(spark, sample.folder))
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in scored
        if row["doc_id"] in true_labels
    ]
    assert sum(is_correct) > 0.95 * len(true_labels)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    documents = table(sample.folder, "documents").to_pylist()
    flipped_labels_dir = write_tables(
        tmp_path, sample.folder, documents=documents, labels=labels
    )
    assert (
        collect_sorted_by_id(queries.quality_scores(spark, flipped_labels_dir))
        == scored
    )


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample
):
    verdicts = queries.quality_verdicts(spark, sample.folder).filter("NOT base_failed")
    rows = collect_sorted_by_id(
        verdicts.join(queries.read_table(spark, sample.folder, "labels"), "doc_id")
    )
    assert all(row["kept"] for row in rows if row["quality"])
    low_quality_kept = [row["kept"] for row in rows if not row["quality"]]
    assert sum(low_quality_kept) < 0.15 * len(low_quality_kept)


def test_every_document_is_tokenized_and_sharded(spark, sample):
    num_docs = table(sample.folder, "documents").num_rows
    assert (
        column(queries.token_ids(spark, sample.folder), "round_trip")
        == [True] * num_docs
    )
    shards = column(queries.balanced_shards(spark, sample.folder), "shard")
    assert (len(shards), set(shards)) == (num_docs, set(range(24)))


def test_each_pipeline_stage_produces_expected_output(spark, sample, tmp_path):
    # The password is a fake test value.
    item_text = prose("item", 40)
    sensitive_text = f"{prose(6)} password = made-up-for-the-test"
    near_duplicate = apply_random_edits(prose(0), Random(0), 1)
    texts = [
        prose(0),
        junk(1),
        None,
        "",
        near_duplicate,
        f"{prose(5)} {item_text}",
        sensitive_text,
    ]
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    documents += [documents[0], {"doc_id": None, "text": prose(7, 50_000)}]
    benchmark = [{"item_id": 0, "text": item_text}]
    data_dir = write_tables(
        tmp_path, sample.folder, documents=documents, benchmark=benchmark
    )

    df = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = df
        df = spark.read.parquet(f"{data_dir}/{name}")
        assert df.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
        doc_ids_by_stage.append(column(df, "doc_id"))
    assert doc_ids_by_stage == [
        [0, 0, 4, 5, 6, None],
        [0, 5, 6, None],
        *[[0, 6, None]] * 3,
    ]
    decoded = load_tokenizer().decode(pa.array(column(df, "token_ids"))).to_pylist()
    assert decoded[:2] == [prose(0), f"{prose(6)} [ASSIGN]"]


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, sample.folder)).isEmpty()
