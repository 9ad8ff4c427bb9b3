"""Detect and redact sensitive text spans using regex rules and a model."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import map_texts, make_struct_array
from martlet.llm.columns import get_unused_column_name

FINDINGS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>, text string"
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


class Span(NamedTuple):
    """A half-open range `[start, end)` of code points."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches and drops those failing validation."""

    kind: str
    pattern: str
    passes: Callable[[str], bool] = bool
    tested_group: int = 0

    def spans(self, text: str) -> list[Span]:
        return [
            Span(self.kind, *match.span(), by_rule=True)
            for match in regex.finditer(self.pattern, text)
            if self.passes(match[self.tested_group])
        ]


@dataclass(frozen=True)
class Scanner:
    """Combines rule matches with any model spans that the rules do not fully cover.

    `clue` is a prefilter regex that must match every text containing a span. Texts that do not
    match skip the slower full scan.
    """

    rules: Sequence[Rule]
    model: Callable[[str], Iterable[Span]]
    clue: str

    def spans(self, text: str) -> list[Span]:
        """Return all spans, sorted by start offset and then by kind in rule order."""
        matches = [span for rule in self.rules for span in rule.spans(text)]
        covered = bytearray(len(text))
        for span in matches:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        matches += [
            span for span in self.model(text) if 0 in covered[span.start : span.end]
        ]
        kind_order = {rule.kind: idx for idx, rule in enumerate(self.rules)}
        return sorted(
            matches,
            key=lambda span: (span.start, kind_order.get(span.kind, len(kind_order))),
        )

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add `spans` and `redacted_text`, overwriting any existing columns with those names."""
        temp_col = get_unused_column_name(documents, "found")
        findings = F.col(temp_col)
        output_cols = {
            "spans": findings["spans"],
            "redacted_text": F.coalesce(findings["text"], "text"),
        }
        scanned_df = documents.withColumn(
            temp_col, map_texts(documents, self._scan, FINDINGS_SCHEMA)
        )
        return scanned_df.withColumns(output_cols).drop(temp_col)

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span in `text` with its kind in brackets, keeping the same rows and columns.

        If an `n_chars` column exists, it is recomputed for rows whose text changes.
        """
        temp_col = get_unused_column_name(documents, "changed")
        updates: dict[str, Column] = {"text": F.coalesce(temp_col, "text")}
        if "n_chars" in documents.columns:
            length = F.length(temp_col).cast(documents.schema["n_chars"].dataType)
            updates["n_chars"] = F.coalesce(length, "n_chars")
        scanned_df = documents.withColumn(
            temp_col, map_texts(documents, self._scan, FINDINGS_SCHEMA)["text"]
        )
        return scanned_df.withColumns(updates).drop(temp_col)

    def _scan(self, texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.clue)
        ).to_pylist():
            text = texts[row].as_py()
            if matches := self.spans(text):
                spans[row], redacted[row] = matches, redact_text(text, matches)
        spans = pa.array(spans, pa.list_(SPAN_TYPE))
        return make_struct_array(spans=spans, text=pa.array(redacted, texts.type))


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with `[KIND]` placeholders, merging overlaps. Spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
