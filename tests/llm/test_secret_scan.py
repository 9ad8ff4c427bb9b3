"""All credentials in these tests are synthetic and grant no access."""

from itertools import product
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F

from martlet.llm.automata import infer_automaton
from martlet.llm.credential_examples import generate_synthetic_strings
from martlet.llm.secret_scan import (
    built_in_formats,
    find_secrets,
    fit_formats,
    redact_secrets,
)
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

NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaftskapitaen",
    "AbstractSingletonProxyFactoryBeanConfiguration",
    "https://example.com/docs/2024/GettingStarted/installing-on-linux",
    "src/main/java/org/example/HttpClient2Factory",
    "123e4567-e89b-12d3-a456-426614174000",
    "-" * 40,
    "Donaudampfschifffahrtsgesellschaftskapitaen" * 20,
    "AbstractSingletonProxyFactoryBeanConfiguration" * 3,
    "src/main/java/org/example/HttpClient2Factory/" * 18,
    "ASIAPACIFICREGIONALHEADQUARTERS",
    "GATTACA" * 120,
    "3141592653" * 80,
]


def values(template, count, seed=0):
    rng = Random(seed)
    return [fill_template(template, rng, {}) for _ in range(count)]


def test_automaton_keeps_prefix_states_and_merges_random_suffix_states():
    automaton = infer_automaton(values("key_{base62:30}", 300))
    assert len(automaton.moves) <= 6
    assert all(
        automaton.surprise(value) < 200
        for value in values("key_{base62:30}", 50, seed=1)
    )
    assert (
        automaton.surprise("kez_" + "a" * 30)
        == automaton.surprise("key_" + "!" * 30)
        == inf
    )


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["+", "+-", "+--", "-+", "+-+"] * 40)
    strings = (
        "".join(chars) for length in range(13) for chars in product("+-", repeat=length)
    )
    assert sum(2 ** -automaton.surprise(text) for text in strings) == pytest.approx(
        1, abs=0.01
    )


def test_distinguishes_held_out_credentials_from_non_secrets():
    formats = built_in_formats()
    examples = list(generate_synthetic_strings(100, seed=1))
    misclassified = [
        value
        for kind, is_secret, value in examples
        if [span.kind for span in formats.spans(f"see {value}.")] != [kind] * is_secret
    ]
    assert len(misclassified) < 0.02 * len(examples)


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_long_non_secret_tokens_are_not_flagged(text):
    assert list(built_in_formats().spans(text)) == []


@pytest.mark.parametrize(
    ("kind", "template"),
    [
        ("random_key", "{base62:96}"),
        ("random_key", "{base62:128}"),
        ("random_key", "{base62:20000}"),
        ("hex_key", "{HEX:96}"),
        ("hex_key", "{HEX:128}"),
        ("web_token", "eyJ{base64url:33}.eyJ{base64url:417}.{base64url:342}"),
    ],
)
def test_detects_full_span_of_credentials_longer_than_training_examples(kind, template):
    for value in values(template, 5):
        spans = built_in_formats().spans(f"Bearer {value} {' '.join(NON_SECRET_TEXTS)}")
        assert [span[:3] for span in spans] == [(kind, 7, 7 + len(value))]


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"=: '\"é🙂Z",
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "AKIA",
        "0123abcd",
        "ABCD2345",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=30)) for seed in range(2000)]
    expected = [
        brute_force.find_rule_spans(text, brute_force.SECRET_RULES) for text in texts
    ]
    assert {kind for spans in expected for kind, *_ in spans} == set(
        brute_force.SECRET_RULES
    )
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["by_rule"]
        ]
        for spans in column(find_secrets(make_documents_df(spark, texts)), "spans")
    ]
    assert actual == expected


def test_redacts_secrets_at_any_position(spark):
    [token], [hex_key] = values("ghp_{base62:36}", 1), values("{hex:40}", 1)
    prefix = prose(0, 300_000)
    texts = [
        f'é token = "{hex_key}"!',
        f"https://example.com/{token}/repo",
        f"{prefix} {token}.",
    ]
    df = make_documents_df(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected = [
        'é [ASSIGN]"!',
        *(text.replace(token, "[GITHUB_TOKEN]") for text in texts[1:]),
    ]
    redacted_df = redact_secrets(df)
    assert redacted_df.dtypes == df.dtypes
    assert column(redacted_df, "text") == expected
    assert column(redacted_df, "n_chars") == [len(text) for text in expected]


def test_clean_and_edge_case_texts_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0), "twin", "twin", "nameless"]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    assert collect_sorted_by_id(redact_secrets(df)) == collect_sorted_by_id(df)
    assert column(find_secrets(df), "spans") == [[]] * len(texts)
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_learns_new_format_from_labelled_credentials(spark):
    examples = [
        ("door", True, value) for value in values("door-{digit:4}-{upper:6}", 200)
    ]
    examples += [("word", False, value) for value in values("{lower:10-20}", 200)] + [
        (None, True, "")
    ]
    formats = fit_formats(
        literal_rows(spark, examples, "kind string, is_secret boolean, value string")
    )
    texts = ["use door-0042-QWERTZ", "use door-to-door-sale"]
    redacted_df = redact_secrets(make_documents_df(spark, texts), formats)
    assert column(redacted_df, "text") == ["use [DOOR]", texts[1]]
