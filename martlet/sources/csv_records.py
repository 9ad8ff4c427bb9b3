"""CSV record grammar and parallel splitting of arbitrarily large files into records.

Quoted fields may contain line breaks, so a task that starts mid-file cannot find record boundaries,
and Spark reads multiline CSV files in a single task. However, only a line with an odd number of
quotes can open or close a multiline field. This module reads files as plain lines, pairs the
opening and closing lines, and concatenates each such range of lines into one record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.frames import union_all
from martlet.operators.running import Lead, RunningSum, running
from martlet.operators.sieve import sift
from martlet.schemas import CSV_RECORDS
from martlet.sources.scratch import materialize, materialize_small

# RFC 4180. Possessive quantifiers prevent backtracking, so matching takes linear time and no stack.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
FIRST_LINE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
LAST_LINE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'
NEXT_FIELD_PATTERN = rf'\G("?+((?<="){QUOTED_TEXT_PATTERN}|[^,]*+)"?+),'

# Two quotes spanning more lines than this are treated as unmatched, not as enclosing a field.
MAX_RECORD_LINES = 1000

FILE_KEY_COLUMNS = ("source_name", "file_name")


class CsvFormatError(ValueError):
    """Raised when a CSV file has an invalid header or unsupported line endings."""


def split_fields(record: Column, keep_quotes: bool = False) -> Column:
    """Split a record into fields, or return null if misquoted. Escaped quotes stay escaped."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    terminated = F.concat(record, F.lit(","))
    fields = F.regexp_extract_all(
        terminated, F.lit(NEXT_FIELD_PATTERN), 1 if keep_quotes else 2
    )
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(RECORD_PATTERN), fields
    )


def read_lines(
    spark: SparkSession, source: str, path: str, line_end: str | None
) -> DataFrame:
    """Read each line as `record_text`. If `line_end` is None, split on CR, LF or CRLF.

    `block` and `serial` give the line order within a file. `serial` is contiguous within a block.
    """
    text = F.col("value")
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        F.lit(source).alias("source_name"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        text.alias("record_text"),
        (text.contains('"') & (F.regexp_count(text, F.lit('"')) % 2 == 1)).alias(
            "has_odd_quotes"
        ),
    )


def split_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Build the `csv_records` table from the file or folder of each source in `paths`."""
    source_lines = (
        read_lines(spark, source, path, "\n") for source, path in paths.items()
    )
    return assemble_records(union_all(source_lines))


def assemble_records(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Assemble records from lines that `read_lines` split on LF, preserving embedded line breaks.

    `record_no` is the record's starting line, counted from 0 at the header (the first non-blank
    line). A line with an unmatched quote becomes its own malformed record, so it does not corrupt
    later records. The same applies to a line whose quoted field would exceed `max_lines`.
    """
    lines = _add_line_numbers(materialize(lines))
    multiline_parts = materialize(_find_multiline_record_parts(lines, max_lines))
    candidates, non_candidates = sift(lines, multiline_parts.select("record_id"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("record_id", "record_text")))
    # Each false positive from the prefilter forms its own group, which avoids another scan.
    assembled = (
        candidates.join(multiline_parts, "record_id", "left")
        .groupBy(*FILE_KEY_COLUMNS, F.coalesce("first_id", "record_id"))
        .agg(F.min("record_no"), F.array_join(sorted_lines["record_text"], "\n"))
        .toDF(*FILE_KEY_COLUMNS, "record_id", "record_no", "record_text")
    )
    single_line_records = non_candidates.select(*CSV_RECORDS.names)
    stripped_text = F.regexp_replace("record_text", r"\r\z", "")
    return single_line_records.unionByName(assembled).withColumn(
        "record_text", stripped_text
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number lines consecutively within each file (`record_no`) and globally (`record_id`)."""
    text = F.col("record_text")
    line_count = F.count("*")
    end_serial = F.max("serial") + 1
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS)
    blocks = lines.groupBy(*FILE_KEY_COLUMNS, "block").agg(
        (
            F.sum(line_count).over(Window.orderBy(*FILE_KEY_COLUMNS, "block"))
            - end_serial
        ).alias("record_id"),
        (F.sum(line_count).over(file_window.orderBy("block")) - end_serial).alias(
            "line_no"
        ),
        F.min(F.when(~text.isin("", "\r"), F.col("serial"))).alias("first_filled"),
        F.min(F.when(F.rtrim(text, F.lit("\r")).contains("\r"), F.col("serial"))).alias(
            "first_cr"
        ),
    )
    first_nonblank, first_bare_cr = (
        F.col("line_no") + F.col(name) for name in ("first_filled", "first_cr")
    )
    offsets = materialize_small(
        blocks.select(
            *FILE_KEY_COLUMNS,
            "block",
            "record_id",
            (F.col("line_no") - F.min(first_nonblank).over(file_window)).alias(
                "record_no"
            ),
            (first_bare_cr == F.min(first_nonblank).over(file_window)).alias(
                "ends_in_cr"
            ),
        )
    )
    if invalid_block := offsets.filter("ends_in_cr").first():
        raise CsvFormatError(
            f"{invalid_block.file_name} ends its lines in CR alone: use LF or CRLF"
        )
    line_numbers = {
        name: F.col("serial") + F.col(name) for name in ("record_id", "record_no")
    }
    return (
        lines.join(offsets, [*FILE_KEY_COLUMNS, "block"])
        .withColumns(line_numbers)
        .filter("record_no >= 0")
    )


def _find_multiline_record_parts(lines: DataFrame, max_lines: int) -> DataFrame:
    """Map the `record_id` of each line in a multiline record to that record's `first_id`.

    Most lines with an odd quote count can only open or only close a record. An ambiguous line takes
    the opposite role to the previous one, so roles alternate from the last unambiguous line.
    """
    can_open, can_close = (
        F.col("record_text").rlike(pattern)
        for pattern in (FIRST_LINE_PATTERN, LAST_LINE_PATTERN)
    )
    odd_quote_lines = lines.filter("has_odd_quotes").select(
        *FILE_KEY_COLUMNS,
        "record_id",
        can_open.alias("opens"),
        can_close.alias("closes"),
    )
    segment_measures = {
        "clear_lines": RunningSum((~(F.col("opens") & F.col("closes"))).cast("int")),
        "last_id": Lead(F.when(F.col("closes"), F.col("record_id"))),
    }
    segments = materialize(
        running(
            materialize(odd_quote_lines),
            FILE_KEY_COLUMNS,
            ["record_id"],
            segment_measures,
        )
    )
    parity_measures = {"turns": RunningSum(F.col("opens").cast("int"))}
    return (
        running(
            segments, [*FILE_KEY_COLUMNS, "clear_lines"], ["record_id"], parity_measures
        )
        .filter(
            (F.col("turns") % 2 == 1)
            & (F.col("last_id") - F.col("record_id") < max_lines)
        )
        .select("record_id", F.explode(F.sequence("record_id", "last_id")))
        .toDF("first_id", "record_id")
    )
