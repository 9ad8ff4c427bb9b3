"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

    python corpus_pipeline.py DATA OUTPUT

DATA contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output of
the previous stage, and all but the last preserve their input columns, regardless of name. Every
stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from martlet.llm.decontamination import decontaminate
from martlet.llm.jaccard_join import drop_near_duplicates
from martlet.llm.quality_rules import drop_low_quality, fit_references
from martlet.llm.queries import read_table
from martlet.llm.secret_scan import redact_secrets
from martlet.llm.unigram import encode_and_verify, load_tokenizer
from martlet.session import session_builder
from martlet.sources.scratch import IterationCheckpointer, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or unlike prose in any corpus language."""
    return drop_low_quality(docs, fit_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (80% 5-word shingle overlap).

    Rows with no words or no id are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with their type in brackets, preserving all rows and null texts."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that it round-trips. Null text yields null token ids."""
    return encode_and_verify(docs, load_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_quotes),
    ("secret_scan", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is checkpointed to Parquet for the next stage to read. The stage's scratch
    files and the previous checkpoint are then cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the documents and the benchmark")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
