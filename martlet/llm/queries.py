"""Queries that run each corpus operator on a folder of tables, returning one row per input row.

The folder holds `documents`, `pages`, `labels` and `benchmark`, each as `<name>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import personal_data, secret_scan
from martlet.llm.columns import WHITESPACE_PATTERN, text_or_empty
from martlet.llm.decontamination import find_contamination
from martlet.llm.jaccard_join import find_near_duplicate_groups
from martlet.llm.quality_ranker import classify_quality
from martlet.llm.quality_rules import fit_references, evaluate_quality
from martlet.llm.sharding import assign_shards
from martlet.llm.shingles import Similarity
from martlet.llm.spans import Rule
from martlet.llm.substring_dedup import remove_repeated_passages
from martlet.llm.unigram import encode_and_verify, load_tokenizer
from martlet.llm.warc import read_warc, resolve_revisits, write_warc
from martlet.sources.scratch import materialize, scratch_path

SHARDS = 24
FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's personal data spans, with rule match counts by kind."""
    spans_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _span_report(spans_df, personal_data.RULES)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each page's record."""
    warc_path = scratch_path(spark)
    write_warc(read_table(spark, folder, "pages"), warc_path)
    payload_size = F.length("payload").cast("long")
    payload_cols = {"payload_bytes": payload_size, "payload_digest": F.sha1("payload")}
    records_df = read_warc(spark, warc_path).withColumns(payload_cols)
    records_df = records_df.select(
        "page_id", *payload_cols, "record_type", "record_id", "refers_to"
    )
    return resolve_revisits(materialize(records_df), "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(F.regexp_replace("kept_text", WHITESPACE_PATTERN, " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(read_table(spark, folder, "documents"), load_tokenizer())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    train_labels_df = read_table(spark, folder, "labels").filter(~is_held_out)
    scored_df = classify_quality(
        read_table(spark, folder, "documents"), train_labels_df
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, Similarity(words=3, percent=90))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size."""
    documents = read_table(spark, folder, "documents")
    return assign_shards(
        documents.withColumn("text_crc32", F.crc32(text_or_empty())), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, distance from its language reference, and keep flag."""
    documents = read_table(spark, folder, "documents")
    return evaluate_quality(documents, fit_references(documents))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with rule match counts by kind."""
    spans_df = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _span_report(spans_df, secret_scan.RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and whether it is contaminated."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def _span_report(spans_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return spans_df.select(
        "doc_id",
        *(count_matches(rule.kind).alias(f"n_{rule.kind}") for rule in rules),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
