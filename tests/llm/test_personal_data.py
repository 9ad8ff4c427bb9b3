"""All names, numbers and addresses in these tests are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from martlet.llm.personal_data import (
    built_in_model,
    find_personal_data,
    fit_model,
    redact_personal_data,
)
from martlet.llm.personal_examples import generate_synthetic_sentences
from martlet.llm.semi_crf import OUTSIDE, Segment, SemiMarkovCrf
from martlet.llm.templates import fill_template
from martlet.operators.frames import literal_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

PII_MISSED_BY_RULES = {
    "write to kim.lee [at] example [dot] org today": (
        "email",
        "kim.lee [at] example [dot] org",
    ),
    "please call (212) 555-0142, thanks": ("phone", "(212) 555-0142"),
    "paid by card 4111 1111 1111 1112.": ("card", "4111 1111 1111 1112"),
    "host fe80::1ff:fe23:4567:890a is down": ("ip", "fe80::1ff:fe23:4567:890a"),
    "their SSN 000-12-3456 leaked": ("ssn", "000-12-3456"),
    "pay to DE00 1234 5678 9012 3456 78 now": ("iban", "DE00 1234 5678 9012 3456 78"),
    "was born on 1984-02-17 in town": ("birth_date", "1984-02-17"),
    "lives at 12 Alder Street with a cat": ("address", "12 Alder Street"),
    "ask Dr. Robin Example about it": ("person", "Robin Example"),
    "ask Miss Jane Doe about it": ("person", "Jane Doe"),
    "Name: Jane Doe": ("person", "Jane Doe"),
    "jane [AT] example [DOT] com": ("email", "jane [AT] example [DOT] com"),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "It was published 2021-03-04 and sold 1,250,000 copies in 2022.",
    "Your order 12345678901234567 costs $1,299.00 (see pages 12-140).",
    "You cannot miss the name of the Old Town Hall.",
]


def segmentations(start, num_tokens, max_length, labels):
    if start == num_tokens:
        yield []
    for stop, label in product(
        range(start + 1, min(start + max_length, num_tokens) + 1), range(labels)
    ):
        if label != OUTSIDE or stop == start + 1:
            for rest in segmentations(stop, num_tokens, max_length, labels):
                yield [Segment(start, stop, label), *rest]


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_highest_scoring_segmentation(seed):
    rng = np.random.default_rng(seed)
    num_tokens = 6
    max_length = 3
    stops = range(1, num_tokens + 1)
    lengths = range(1, max_length + 1)
    token_features = [
        {n: [f"{stop - n}-{stop}"] for n in lengths if n <= stop} for stop in stops
    ]
    feature_names = [
        name for features in token_features for [name] in features.values()
    ]
    feature_index = {name: i for i, name in enumerate(feature_names)}
    crf = SemiMarkovCrf(
        feature_index, rng.normal(size=(len(feature_index), 2)), rng.normal(size=(3, 3))
    )

    def score_path(path):
        labels = [segment.label for segment in path]
        span_score = sum(
            crf.weights[feature_index[f"{a}-{b}"], label - 1]
            for a, b, label in path
            if label
        )
        return span_score + crf.transitions[[OUTSIDE, *labels[:-1]], labels].sum()

    best_path = max(segmentations(0, num_tokens, max_length, labels=3), key=score_path)
    assert crf.segment(token_features) == [
        segment for segment in best_path if segment.label != OUTSIDE
    ]


def test_detects_held_out_spans_with_exact_boundaries():
    model = built_in_model()
    predicted = set()
    expected = set()
    for i, (text, spans) in enumerate(generate_synthetic_sentences(1000, seed=1)):
        predicted |= {(i, span) for span in model.spans(text)}
        expected |= {(i, span) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize("text", [*PII_MISSED_BY_RULES, *NON_PII_TEXTS])
def test_model_detects_pii_missed_by_rules_without_false_positives(text):
    actual = [
        (span.kind, text[span.start : span.end])
        for span in built_in_model().spans(text)
    ]
    assert actual == (
        [PII_MISSED_BY_RULES[text]] if text in PII_MISSED_BY_RULES else []
    )


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"ab._-@@ +(é🙂",
        "1",
        "25",
        "256",
        ".0.",
        "1.2.3",
        "x.org",
        "4111111111111111",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=40)) for seed in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "+1 (555) 010-9999-",
        "1.2.3.4.5.6.7.8",
        "0" * 40 + "1.2.3.4",
    ]
    expected = [
        brute_force.find_rule_spans(text, brute_force.PII_RULES) for text in texts
    ]
    assert {kind for spans in expected for kind, *_ in spans} == set(
        brute_force.PII_RULES
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["by_rule"]
        ]
        for spans in column(
            find_personal_data(make_documents_df(spark, texts)), "spans"
        )
    ]
    assert actual == expected


def test_clean_and_edge_case_texts_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0), "twin", "twin", "nameless"]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    rows = collect_sorted_by_id(find_personal_data(df))
    assert [(row["spans"], row["redacted_text"]) for row in rows] == [
        ([], text) for text in texts
    ]
    assert {row["found"] for row in rows} == {"mine"}
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_long_texts_are_scanned_without_truncation(spark):
    prefixes = ["x" * 1_000_000, "7" * 1_000_000, prose(0, 200_000)]
    texts = [f"{prefix}, or kim@example.org" for prefix in prefixes]
    redacted_df = redact_personal_data(make_documents_df(spark, texts))
    assert column(redacted_df, "text") == [
        f"{prefix}, or [EMAIL]" for prefix in prefixes
    ]


def test_learns_new_entity_type_from_labelled_sentences(spark):
    sentences = [(None, None), ("no clue", [{"kind": "badge", "start": 0, "end": 2}])]
    for number in range(100, 200):
        prefix = prose(number, 3)
        span = {"kind": "badge", "start": len(prefix) + 1, "end": len(prefix) + 7}
        sentences.append((f"{prefix} QX/{number} and {number} more", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_model(literal_rows(spark, sentences, schema))
    redacted_df = redact_personal_data(
        make_documents_df(spark, ["Show QX/777 and 777 more"]), model
    )
    assert column(redacted_df, "text") == ["Show [BADGE] and 777 more"]


@pytest.mark.parametrize(("lead", "everywhere"), [("signed by ", False), ("", True)])
def test_learns_to_detect_spans_without_built_in_triggers(spark, lead, everywhere):
    rng, sentences = Random(0), []
    for i in range(200):
        name = fill_template("{upper:1}{lower:3-8} {upper:1}{lower:3-8}", rng, {})
        span = {"kind": "signer", "start": len(lead), "end": len(lead + name)}
        sentences.append((f"{lead}{name} and sent by {prose(i, 4).lower()}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_model(literal_rows(spark, sentences, schema))
    texts = [f"{lead}Jane Doe and sent by post", "sent by post"]
    redacted_df = redact_personal_data(make_documents_df(spark, texts), model)
    assert column(redacted_df, "text") == [f"{lead}[SIGNER] and sent by post", texts[1]]
    assert model.clues.everywhere == everywhere
