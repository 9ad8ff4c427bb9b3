"""Detect personal data (PII) in text with four regex rules, plus a semi-Markov CRF for the rest.

The model scores whole candidate spans by their shape, checksums and context. It detects obfuscated
email addresses, national phone numbers, mistyped card numbers, IPv6 addresses, IBANs, social
security numbers, dates of birth, street addresses and names after a title or a label.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.personal_examples import generate_synthetic_sentences
from martlet.llm.semi_crf import Candidates, Example, Segment, SemiMarkovCrf, fit
from martlet.llm.spans import Rule, Scanner, Span

MAX_ENTITY_TOKENS = 8
MAX_ENTITY_CHARS = 120
MAX_EXAMPLES = 20_000
BUILT_IN_EXAMPLES = 3000

TOKEN = re.compile(r"(?:[+(](?=[0-9]))?[^\W_]+")

# A span that contains or directly follows one of these triggers is a candidate for every model.
TRIGGER_PATTERN = r"[0-9]+|@|(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? |(?i:[\[(]at[\])]| dot |name is )"
TRIGGER_REGEX = re.compile(TRIGGER_PATTERN)

# Minimum number of labelled spans a word must precede to become an additional trigger.
MIN_SPANS_PER_TRIGGER_WORD = 3

NOT_DIGITS = re.compile(r"[^0-9]+")
CHARACTER_RUN = re.compile(r"(?P<d>[0-9]+)|(?P<A>[A-ZÀ-Þ]+)|(?P<a>[^\W0-9A-ZÀ-Þ_]+)")
IPV4 = re.compile(r"[0-9]+(?:\.[0-9]+){3}")


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def _is_ip(text: str) -> bool:
    # Four significant digits are enough to exceed 255, however long the number is.
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = NOT_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(NOT_DIGITS.sub("", text)) <= 15


# (*SKIP) resumes a failed search after the consumed run, keeping matching linear on long runs.
RULES = (
    Rule("email", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Rule("ip", rf"(?<![0-9]){IPV4.pattern}", _is_ip),
    Rule("card", r"[0-9]+(?:[ -][0-9]+)*", _is_card),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


@dataclass(frozen=True)
class Triggers:
    """Triggers used in addition to `TRIGGER_PATTERN`.

    `leads` lists case-insensitive words that precede an entity. `everywhere` triggers on all tokens.
    """

    leads: Sequence[str] = ()
    everywhere: bool = False

    @property
    def pattern(self) -> str:
        """Prefilter regex that matches every text containing a candidate or a rule match."""
        word_patterns = (f"(?i:{word})" for word in self.leads)
        return "." if self.everywhere else "|".join([TRIGGER_PATTERN, *word_patterns])


@dataclass(frozen=True)
class PersonalDataModel:
    kinds: Sequence[str]
    crf: SemiMarkovCrf
    clues: Triggers = Triggers()

    def spans(self, text: str) -> Iterator[Span]:
        tokens = _TokenizedText(text, self.clues)
        for passage in tokens.passages():
            for start, stop, label in self.crf.segment(tokens.candidates(passage)):
                first, last = passage[start], passage[stop - 1]
                yield Span(
                    self.kinds[label - 1], tokens.starts[first], tokens.ends[last]
                )


def find_personal_data(
    documents: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Scan each full `text` for personal data and add `spans` and `redacted_text` columns.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `by_rule` flag. Model
    spans supplement rule matches and never override them.

    Null or empty text has no spans and is unchanged. Rows are scanned independently, regardless of
    id. Other columns are preserved unless they share a name with one of the two new columns. Empty
    input returns an empty DataFrame.
    """
    return _build_scanner(model or built_in_model()).annotate(documents)


def redact_personal_data(
    documents: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Redact the spans `find_personal_data` detects in `text`, preserving all rows and columns."""
    return _build_scanner(model or built_in_model()).redact(documents)


def fit_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PersonalDataModel:
    """Train on a sample of at most `max_examples` sentences, given as `text` and labelled `spans`.

    Words that precede spans become triggers. If any span lacks a recurring trigger, the model
    scores all segments of every text, which is far slower. A segment is a run of whole tokens on
    one line, within `MAX_ENTITY_TOKENS` and `MAX_ENTITY_CHARS`; other spans are not learned.
    """
    non_null_df = labelled_df.filter(F.col("text").isNotNull()).select("text", "spans")
    sample = (
        non_null_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    return _fit_from_sentences(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in sample
        ]
    )


@cache
def built_in_model() -> PersonalDataModel:
    return _fit_from_sentences(
        list(generate_synthetic_sentences(BUILT_IN_EXAMPLES, seed=0))
    )


def _fit_from_sentences(
    sentences: Sequence[tuple[str, list[Span]]],
) -> PersonalDataModel:
    kinds = sorted({span.kind for _, spans in sentences for span in spans})
    triggers = _learn_triggers(sentences)
    examples = [
        example
        for text, spans in sentences
        for example in _TokenizedText(text, triggers).examples(spans, kinds)
    ]
    return PersonalDataModel(kinds, fit(examples, label_count=len(kinds) + 1), triggers)


def _learn_triggers(sentences: Sequence[tuple[str, list[Span]]]) -> Triggers:
    """Return triggers that cover every labelled span."""
    trigger_words = [
        word
        for text, spans in sentences
        for word in _TokenizedText(text, Triggers()).leads(spans)
    ]
    word_counts = Counter(word.lower() for word in trigger_words)
    if any(
        not word or count < MIN_SPANS_PER_TRIGGER_WORD
        for word, count in word_counts.items()
    ):
        return Triggers(everywhere=True)
    return Triggers(sorted(set(trigger_words)))


def _build_scanner(model: PersonalDataModel) -> Scanner:
    return Scanner(RULES, model.spans, model.clues.pattern)


def _token_shape(token: str) -> str:
    """Return the token's word shape, such as `Aa` for a name or `+d2` for a country code."""
    if len(CHARACTER_RUN.findall(token)) > 2:
        return "mix" if len(token) <= 4 else "long mix"
    return CHARACTER_RUN.sub(
        lambda run: f"d{len(run[0])}" if run["d"] else run.lastgroup, token
    )


class _TokenizedText:
    """Tokenized text that generates candidate segments for the CRF."""

    def __init__(self, text: str, triggers: Triggers):
        self.text = text
        spans = [token.span() for token in TOKEN.finditer(text)]
        self.starts, self.ends = zip(*spans, strict=True) if spans else ((), ())
        triggered_indices = {
            bisect_right(self.ends, match.end() - 1)
            for match in TRIGGER_REGEX.finditer(text)
        }
        if triggers.everywhere:
            triggered_indices.update(range(len(spans)))
        elif trigger_words := {word.lower() for word in triggers.leads}:
            words = (text[start:end].lower() for start, end in spans)
            triggered_indices.update(
                next_index
                for next_index, word in enumerate(words, start=1)
                if word in trigger_words
            )
        self._clued = triggered_indices - {len(spans)}

    def leads(self, spans: Iterable[Span]) -> Iterator[str]:
        """Yield the word before each span with no trigger, or '' at the start of the text."""
        for span in spans:
            token_indices = range(
                bisect_right(self.ends, span.start), bisect_left(self.starts, span.end)
            )
            if token_indices and self._clued.isdisjoint(token_indices):
                yield self._word(token_indices.start - 1)

    def passages(self) -> list[range]:
        """Return merged token ranges around triggers. No candidate extends outside these ranges."""
        ranges: list[range] = []
        for index in sorted(self._clued):
            start = max(index - MAX_ENTITY_TOKENS + 1, 0)
            if ranges and start <= ranges[-1].stop:
                start = ranges.pop().start
            ranges.append(
                range(start, min(index + MAX_ENTITY_TOKENS + 1, len(self.starts)))
            )
        return ranges

    def candidates(self, passage: range) -> Iterator[Candidates]:
        """Yield, per token, the single-line segments ending there that contain a triggered token."""
        shapes: list[str] = (
            []
        )  # Shapes of segments ending at the current token, shortest first
        tokens_since_trigger = MAX_ENTITY_TOKENS
        for last in passage:
            gap, shape = self._gap(last), _token_shape(
                self._word(last)[:MAX_ENTITY_CHARS]
            )
            prefixes = (
                [] if "\n" in gap or len(gap) > 3 else shapes[: MAX_ENTITY_TOKENS - 1]
            )
            shapes = [shape, *(prefix + gap + shape for prefix in prefixes)]
            tokens_since_trigger = (
                0 if last in self._clued else tokens_since_trigger + 1
            )
            yield {
                offset + 1: self._features(last - offset, last, shapes[offset])
                for offset in range(tokens_since_trigger, len(shapes))
                if self.ends[last] - self.starts[last - offset] <= MAX_ENTITY_CHARS
            }

    def examples(
        self, spans: Iterable[Span], kinds: Sequence[str]
    ) -> Iterator[Example]:
        labels_by_span = {
            (span.start, span.end): kinds.index(span.kind) + 1 for span in spans
        }
        for passage in self.passages():
            candidates = list(self.candidates(passage))
            starts, ends = (
                offsets[passage.start : passage.stop]
                for offsets in (self.starts, self.ends)
            )
            entities = [
                Segment(stop - length, stop, label)
                for stop, lengths in enumerate(candidates, start=1)
                for length in lengths
                if (
                    label := labels_by_span.get((starts[stop - length], ends[stop - 1]))
                )
            ]
            yield Example(candidates, entities)

    def _features(self, first: int, last: int, shape: str) -> tuple[str, ...]:
        span = self.text[self.starts[first] : self.ends[last]]
        coarse_shape = "".join(NOT_DIGITS.findall(shape))
        punctuation = "".join(
            character for character in span if not character.isalnum()
        )
        prev_word = self._word(first - 1)
        next_word = self._word(last + 1)
        return (
            f"shape {shape}",
            f"outline {coarse_shape}",
            f"punctuation {punctuation}",
            f"digits {len(NOT_DIGITS.sub('', span))}",
            f"valid {_is_card(span)} {IPV4.fullmatch(span) and _is_ip(span)}",
            f"last word {self._word(last).lower()}",
            f"last but one {self._word(last - 1).lower() if last > first else ''}",
            f"word before {prev_word.lower()}",
            f"two before {self._word(first - 2).lower()}",
            f"left edge {_token_shape(prev_word[-1:])}{self._gap(first)[-3:]}",
            f"right edge {self._gap(last + 1)[:3]}{_token_shape(next_word[:1])}",
        )

    def _word(self, index: int) -> str:
        in_bounds = 0 <= index < len(self.starts)
        return self.text[self.starts[index] : self.ends[index]] if in_bounds else ""

    def _gap(self, index: int) -> str:
        """Return the text between the token at `index` and the previous token."""
        start = self.ends[index - 1] if index else 0
        return self.text[
            start : self.starts[index] if index < len(self.starts) else None
        ]
