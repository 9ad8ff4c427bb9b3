"""One step of preparing a corpus, from a Parquet table to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martlet.llm import decontamination, sharding, substring_dedup, warc
from martlet.llm.jaccard_join import NEAR_DUPLICATE, drop_near_duplicates
from martlet.llm.personal_data import redact_personal_data
from martlet.llm.quality_ranker import classify_quality
from martlet.llm.quality_rules import drop_low_quality, fit_references
from martlet.llm.secret_scan import redact_secrets
from martlet.llm.shingles import Similarity
from martlet.llm.unigram import encode_documents, load_tokenizer
from martlet.session import session_builder

# A step returns the DataFrame to write, or None if it writes its own output.
type Step = Callable[[SparkSession, Namespace], DataFrame | None]

STEPS: dict[str, tuple[Step, dict[str, dict]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m martlet.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="step", required=True, metavar="step")
    for name, (step_fn, options) in STEPS.items():
        subparser = subparsers.add_parser(
            name, help=step_fn.__doc__, description=step_fn.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    args = parser.parse_args(argv)
    result = STEPS[args.step][0](
        session_builder(f"corpus {args.step}").getOrCreate(), args
    )
    if result is not None:
        result.write.parquet(args.output)


def _register_step(name: str, **options: dict) -> Callable[[Step], Step]:
    def register(step_fn: Step) -> Step:
        STEPS[name] = step_fn, options
        return step_fn

    return register


def _int_option(default: int, help_text: str) -> dict:
    return {
        "type": int,
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


@_register_step(
    "filter",
    trusted={"help": "documents to learn the languages from, if not the input"},
)
def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike prose."""
    references = fit_references(spark.read.parquet(args.trusted or args.input))
    return drop_low_quality(spark.read.parquet(args.input), references)


@_register_step(
    "score",
    labels={"required": True, "help": "a table of doc_id and quality, 0 or 1"},
    reject_share={
        "type": float,
        "help": "the share that fails, if not as the labels suggest",
    },
)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each document's quality."""
    documents, labels = map(spark.read.parquet, (args.input, args.labels))
    return classify_quality(documents, labels, args.reject_share)


@_register_step(
    "deduplicate",
    words=_int_option(NEAR_DUPLICATE.words, "the words in a shingle"),
    percent=_int_option(
        NEAR_DUPLICATE.percent, "the least Jaccard similarity of a link"
    ),
)
def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    similarity = Similarity(args.words, args.percent)
    return drop_near_duplicates(spark.read.parquet(args.input), similarity)


@_register_step(
    "cut-repeats",
    window=_int_option(substring_dedup.WINDOW_WORDS, "the fewest words of a repeat"),
)
def _remove_repeated_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut every passage that occurs more than once."""
    return substring_dedup.remove_repeated_passages(
        spark.read.parquet(args.input), args.window
    )


@_register_step(
    "decontaminate",
    benchmark={"required": True, "help": "a table of item_id and text"},
    window=_int_option(decontamination.WINDOW_WORDS, "the fewest words of a quotation"),
)
def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that quote a benchmark."""
    documents, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    return decontamination.decontaminate(documents, benchmark, window=args.window)


@_register_step("redact-personal-data")
def _redact_personal_data(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return redact_personal_data(spark.read.parquet(args.input))


@_register_step("redact-secrets")
def _redact_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace credentials by their kind in brackets."""
    return redact_secrets(spark.read.parquet(args.input))


@_register_step(
    "tokenize",
    model={"help": "a SentencePiece model file, if not the one in TOKENIZER_DIR"},
)
def _tokenize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_documents(
        spark.read.parquet(args.input), load_tokenizer(args.model)
    ).drop("text")


@_register_step("shard", shards={"type": int, "required": True})
def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shards of nearly equal bytes."""
    sharding.write_shards(spark.read.parquet(args.input), args.output, args.shards)


@_register_step("archive")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write a table of page_id, url and html as WARC files."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


@_register_step("extract")
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the WARC files in a folder into a table of records."""
    return warc.read_warc(spark, args.input)


if __name__ == "__main__":
    main()
