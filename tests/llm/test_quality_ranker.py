import pytest

from martlet.llm.quality_ranker import (
    SCORE_THRESHOLD,
    classify_quality,
    extract_features,
    fit_ranker,
    preferences_from_labels,
)
from martlet.operators.frames import literal_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)

QUALITY_LABELS = [int(i % 4 > 0) for i in range(160)]
TEXTS = [
    (prose if label else junk)(seed, 30 + 3 * seed)
    for seed, label in enumerate(QUALITY_LABELS)
]


def labels(spark, rows):
    return literal_rows(spark, rows, "doc_id long, quality int")


def test_classifies_unlabelled_texts(spark):
    labels_df = labels(spark, enumerate(QUALITY_LABELS[:60]))
    rows = collect_sorted_by_id(
        classify_quality(make_documents_df(spark, TEXTS), labels_df)
    )
    assert [row["predicted"] for row in rows] == QUALITY_LABELS
    assert all(
        (SCORE_THRESHOLD <= row["score"] <= 1) == row["predicted"] for row in rows
    )


def test_supports_custom_quantile_threshold(spark):
    labels_df = labels(spark, enumerate(QUALITY_LABELS[:60]))
    predictions = column(
        classify_quality(make_documents_df(spark, TEXTS), labels_df, 0.5), "predicted"
    )
    assert sum(predictions) == pytest.approx(80, abs=2)
    assert all(
        label
        for label, prediction in zip(QUALITY_LABELS, predictions, strict=True)
        if prediction
    )


def test_adjacent_pair_preferences_produce_full_ranking(spark):
    noisy_texts = [prose(0, 300) + " $$$" * (10 * level) for level in range(20)]
    features_df = extract_features(make_documents_df(spark, noisy_texts))
    pairs = [(level, level + 2) for level in range(0, 18, 2)] + [(None, 1), (1, 99)]
    ranker = fit_ranker(
        features_df, literal_rows(spark, pairs, "winner long, loser long")
    )
    scores = column(ranker.score(features_df), "score")
    assert scores == sorted(set(scores), reverse=True)


def test_pairs_are_capped_and_rank_positive_over_negative(spark):
    pairs = preferences_from_labels(
        labels(spark, enumerate(QUALITY_LABELS)), max_pairs=50
    ).collect()
    assert len(set(pairs)) == 50
    assert {
        (QUALITY_LABELS[winner], QUALITY_LABELS[loser]) for winner, loser in pairs
    } == {(1, 0)}


def test_duplicate_labels_do_not_affect_pair_sampling(spark):
    unique_df, duplicated_df = (
        labels(spark, [*enumerate(QUALITY_LABELS)] * copies) for copies in (1, 30)
    )
    expected = preferences_from_labels(unique_df, max_pairs=50).collect()
    assert preferences_from_labels(duplicated_df, max_pairs=50).collect() == expected


def test_edge_case_rows_are_scored_and_identical_texts_tie(spark):
    texts = [
        *TEXTS[:12],
        *EDGE_CASE_TEXTS,
        prose(0, 400_000),
        TEXTS[1],
        TEXTS[1],
        TEXTS[1],
    ]
    ids = [*range(len(texts) - 3), 500, 500, None]
    labels_df = labels(
        spark,
        [*enumerate(QUALITY_LABELS[:12]), (1, 1), (13, None), (None, 0), (999, 0)],
    )
    scored_df = classify_quality(
        with_conflicting_columns(make_documents_df(spark, texts, ids)), labels_df
    )
    scores = column(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[-3:] == [scores[1]] * 3 and scores[12] == scores[13]


@pytest.mark.parametrize(
    ("known", "predicted"), [([], 1), ([(1, 1)], 1), ([(0, 0)], 0)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, known, predicted):
    scored_df = classify_quality(
        make_documents_df(spark, TEXTS[:3]), labels(spark, known)
    )
    assert column(scored_df, "predicted") == [predicted] * 3


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(
        make_documents_df(spark, []), labels(spark, [(0, 0), (1, 1)])
    ).isEmpty()
