from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from martlet.llm.quality_rules import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from martlet.operators.frames import literal_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    make_documents_df,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan


def make_labelled_df(spark, entries):
    rows = [(doc_id, *entry) for doc_id, entry in enumerate(entries)]
    return literal_rows(spark, rows, "doc_id long, lang string, text string").coalesce(
        2
    )


@pytest.fixture(scope="module")
def references(spark):
    entries = [
        (lang, prose(seed, lang=lang)) for lang in COMMON_WORDS for seed in range(20)
    ]
    return fit_references(
        make_labelled_df(spark, entries + [("en", junk(seed)) for seed in range(30)])
    )


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([0.3, 0.7], [0.3, 0.7], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], 0.557923),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, first, second, distance):
    actual = (
        spark.range(1)
        .select(jensen_shannon_distance(F.lit(first), F.lit(second)))
        .first()[0]
    )
    assert actual == pytest.approx(distance, abs=1e-6)


def test_references_fit_prose_despite_low_quality_majority(references):
    assert {reference.lang for reference in references} == set(COMMON_WORDS)
    for reference in references:
        assert set(COMMON_WORDS[reference.lang]) <= set(reference.words)
        assert sum(reference.word_shares) == pytest.approx(1)
        assert reference.founded and reference.class_shares[0] > 0.95


def test_references_are_robust_to_near_duplicates_and_spam(spark):
    rng = Random(0)
    clean_texts = [prose(seed, 400) for seed in range(80)]
    spam_text = " ".join(
        rng.choices(["buy", "now", "cheap", "deal", "sale", "win", "top"], k=400)
    )
    texts = [*clean_texts, *(apply_random_edits(spam_text, rng, 1) for _ in range(100))]
    texts += [prose(seed) + " click here" * 500 for seed in range(100, 130)]
    df = make_documents_df(spark, texts)
    assert column(evaluate_quality(df, fit_references(df)), "kept")[:80] == [True] * 80


def make_synthetic_language_text(stem, seed, num_words):
    """Generate text that alternates between one of ten common words and a random word."""
    rng = Random(seed)
    common_words = [stem + letter for letter in "abcdefghij"]
    rare_words = (
        "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(num_words // 2)
    )
    return " ".join(f"{rng.choice(common_words)} {word}" for word in rare_words)


def test_common_words_may_have_any_length(spark):
    texts = [make_synthetic_language_text("lengthy", seed, 400) for seed in range(10)]
    [reference] = fit_references(make_documents_df(spark, texts))
    assert set(reference.words[:10]) == {f"lengthy{letter}" for letter in "abcdefghij"}
    assert reference.founded


def test_rarest_of_many_languages_uses_its_own_reference(cluster):
    entries = [("en", prose(seed)) for seed in range(20)]
    entries += [(f"label {seed}", prose(seed, 300)) for seed in range(505)]
    rare_entries = [
        ("rare", make_synthetic_language_text("zq", 0, 200)),
        (None, make_synthetic_language_text("xk", 1, 200)),
    ]
    references = fit_references(make_labelled_df(cluster, entries + rare_entries))

    good_entries = [
        *rare_entries,
        ("rare", prose("new")),
        ("en", prose("new")),
        ("unknown", prose("new")),
    ]
    df = make_labelled_df(cluster, [*good_entries, ("rare", junk(0))]).withColumn(
        "reference", F.lit("mine")
    )
    rows = collect_sorted_by_id(evaluate_quality(df, references))
    assert [row["kept"] for row in rows] == [True] * len(good_entries) + [False]
    assert [row["nearest_lang"] for row in rows[:-1]] == ["rare", "", "en", "en", "en"]
    assert (
        collect_sorted_by_id(drop_low_quality(df, references))
        == collect_sorted_by_id(df)[:-1]
    )
    assert len({reference.lang for reference in references}) == 508


def test_base_metrics_match_brute_force(spark, references):
    rng = Random(0)
    fragments = ["a", "b", "a b a b", "#<", "é", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    texts += [
        "a b c d e " * 2,
        "a a a a a",
        f"{prose(1, 20)} {prose(0, 100_000)} {prose(1, 20)}",
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(make_documents_df(spark, texts), references)
    )
    for row, text in zip(rows, texts, strict=True):
        assert brute_force.quality_measures(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_keeps_prose_under_any_language_label_and_rejects_junk(spark, references):
    good_entries = [
        (lang, prose("new", size, "de"))
        for lang in ("de", "en", None)
        for size in (10, 3000)
    ]
    good_entries.append(("en", prose("new", 300) + prose("new", 300, "de")))
    bad_entries = [("en", junk(seed)) for seed in range(100, 106)]
    result_df = evaluate_quality(
        make_labelled_df(spark, good_entries + bad_entries), references
    )
    assert column(result_df, "kept") == [True] * len(good_entries) + [False] * len(
        bad_entries
    )
    assert not any(column(result_df, "base_failed"))
    assert column(result_df, "nearest_lang")[1:6:2] == ["de"] * 3
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_short_texts_skip_histogram_checks(spark, references):
    numeric_texts = [
        " ".join(map(str, range(1000, 1000 + count))) for count in (19, 20)
    ]
    assert column(
        evaluate_quality(make_documents_df(spark, numeric_texts), references), "kept"
    ) == [True, False]


def test_falls_back_to_base_rules_without_references(spark):
    assert [
        fit_references(make_documents_df(spark, texts)) for texts in ([], [None, " "])
    ] == [[], []]
    rows = collect_sorted_by_id(
        evaluate_quality(make_documents_df(spark, [junk(0), "too short"]), [])
    )
    assert [(row["kept"], row["word_distance"]) for row in rows] == [
        (True, None),
        (False, None),
    ]
    assert evaluate_quality(make_documents_df(spark, []), []).isEmpty()


def test_preserves_passing_rows_with_edge_case_ids_and_conflicting_columns(spark):
    texts = [prose(0), prose(0), junk(0), None, prose(1)]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 1, 2, None])
    )
    filtered_df = drop_low_quality(df, fit_references(df))
    assert filtered_df.columns == df.columns
    assert column(filtered_df, "text") == [prose(0), prose(0), prose(1)]
