"""Credential detection using three regex rules, plus learned formats for what the rules miss.

A probabilistic automaton is trained for each kind of labelled string. Every sufficiently long token
is scored against the automata, and flagged as a secret if it is far more likely under a credential
format than under any harmless format.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.automata import Automaton, infer_automaton
from martlet.llm.credential_examples import generate_synthetic_strings
from martlet.llm.spans import Rule, Scanner, Span

MAX_EXAMPLES = 20_000
BUILT_IN_EXAMPLES_PER_KIND = 240

# Minimum log2 likelihood ratio (credential vs. harmless) to flag a token as a secret.
MARGIN_BITS = 10

# Penalty for a character that a harmless format has not seen at that position.
UNSEEN_BITS = 12

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    Rule(
        "assign", f"(?ai){ASSIGNMENT}", lambda value: len(value) >= 12, tested_group=2
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULE_PREFILTER = "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{16}"

# Check the whole token first, then its subtokens, since a key may be embedded in a path or URL.
TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_.-]"
SUBTOKEN_CHAR_CLASS = "[A-Za-z0-9_-]"
PADDING = 2


@dataclass(frozen=True)
class Formats:
    """Automata for each kind of credential and for harmless strings."""

    credentials: Mapping[str, Automaton]
    harmless: Sequence[Automaton]

    @property
    def shortest(self) -> int:
        """Minimum credential length in characters, excluding padding."""
        min_lengths = [
            automaton.lengths.start for automaton in self.credentials.values()
        ]
        return max(min(min_lengths) - PADDING, 1)

    def score(self, candidate: str) -> tuple[str | None, float]:
        """Return the most likely credential kind and its margin in bits over the harmless formats."""
        credential_costs = [
            (automaton.surprise(candidate) + automaton.overrun(len(candidate)), kind)
            for kind, automaton in self.credentials.items()
            if len(candidate) >= automaton.lengths.start
        ]
        best_cost, kind = min(credential_costs, default=(inf, None))
        if best_cost == inf:
            return None, -inf
        harmless_costs = [
            automaton.surprise(candidate, UNSEEN_BITS) for automaton in self.harmless
        ]
        return (
            kind,
            min(harmless_costs, default=UNSEEN_BITS * len(candidate)) - best_cost,
        )

    def spans(self, text: str) -> Iterator[Span]:
        length_suffix = f"{{{self.shortest},}}={{0,{PADDING}}}"
        token_re = re.compile(TOKEN_CHAR_CLASS + length_suffix)
        subtoken_re = re.compile(SUBTOKEN_CHAR_CLASS + length_suffix)
        for token in token_re.finditer(text):
            if span := self._secret(token):
                yield span
            else:
                yield from filter(
                    None, map(self._secret, subtoken_re.finditer(text, *token.span()))
                )

    def _secret(self, token: re.Match) -> Span | None:
        candidate = token[0].rstrip(".")
        kind, margin = self.score(candidate)
        end = token.start() + len(candidate)
        return Span(kind, token.start(), end) if margin >= MARGIN_BITS else None


def find_secrets(documents: DataFrame, formats: Formats | None = None) -> DataFrame:
    """Scan the full `text` of each row for credentials, adding `spans` and `redacted_text`.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `by_rule` flag. Spans
    from learned formats supplement rule matches and never replace them.

    Null or empty text has no spans and is left unchanged. Rows are scanned independently,
    regardless of id. Other columns are preserved, but existing columns with either output name are
    overwritten. Empty input produces empty output.
    """
    return _build_scanner(formats or built_in_formats()).annotate(documents)


def redact_secrets(documents: DataFrame, formats: Formats | None = None) -> DataFrame:
    """Redact the spans that `find_secrets` detects in `text`, keeping the same rows and columns."""
    return _build_scanner(formats or built_in_formats()).redact(documents)


def fit_formats(examples_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Formats:
    """Fit formats on at most `max_examples` distinct rows of `kind`, `is_secret` and `value`.

    Rows containing nulls are ignored. A few hundred values of each kind are enough.
    """
    distinct_df = examples_df.select("kind", "is_secret", "value").dropna().distinct()
    return _infer_formats(
        distinct_df.orderBy(F.xxhash64("kind", "value")).limit(max_examples).collect()
    )


@cache
def built_in_formats() -> Formats:
    return _infer_formats(
        generate_synthetic_strings(BUILT_IN_EXAMPLES_PER_KIND, seed=0)
    )


def _infer_formats(rows: Iterable[tuple[str, bool, str]]) -> Formats:
    secrets_by_kind = defaultdict(list)
    harmless_by_kind = defaultdict(list)
    for kind, is_secret, value in rows:
        (secrets_by_kind if is_secret else harmless_by_kind)[kind].append(value)
    if not secrets_by_kind:
        raise ValueError("There is no example of a credential to learn from.")
    credentials = {
        kind: infer_automaton(values) for kind, values in secrets_by_kind.items()
    }
    return Formats(
        credentials, [infer_automaton(values) for values in harmless_by_kind.values()]
    )


def _build_scanner(formats: Formats) -> Scanner:
    return Scanner(
        RULES,
        formats.spans,
        f"{RULE_PREFILTER}|{TOKEN_CHAR_CLASS}{{{formats.shortest}}}",
    )
