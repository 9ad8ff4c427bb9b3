import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm.recompression import ANCHOR_CONTEXT_WORDS, window_anchors
from martlet.llm.substring_dedup import remove_repeated_passages
from martlet.llm.words import scramble
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

PHRASES = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=25), min_size=1, max_size=4
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    PHRASES,
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 40),
    st.integers(0, 99),
)
def test_identical_windows_share_anchor_and_offset(
    phrases, phrase_indices, width, seed
):
    words = [word for i in phrase_indices for word in phrases[i % len(phrases)]]
    anchor_hashes, anchor_starts = window_anchors(
        scramble(np.array(words, np.uint64), seed), width
    )
    anchors_by_window = defaultdict(set)
    for start, window in enumerate(brute_force.ngrams(words, width)):
        assert start <= anchor_starts[start] < start + width
        anchors_by_window[window].add(
            (anchor_hashes[start], anchor_starts[start] - start)
        )
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_anchors_are_shared_across_windows():
    words = scramble(np.arange(20_000, dtype=np.uint64))
    anchor_hashes, _ = window_anchors(words, 35)
    assert len(set(anchor_hashes)) < len(words) / ANCHOR_CONTEXT_WORDS


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    texts = ["intro\n\none two three\tend", "one two three", "one two THREE"]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window=3)
    )
    assert [row["kept_text"] for row in rows] == ["intro\n\nend", "", "one two THREE"]
    assert [(row["n_words"], row["n_removed"]) for row in rows] == [
        (5, 3),
        (3, 3),
        (3, 0),
    ]
    assert rows[0]["removed"] == [{"start": 1, "length": 3}]


@pytest.mark.parametrize("window", [1, 7, 35])
def test_deduplication_matches_brute_force(cluster, window):
    rng = Random(window)
    passage = prose("shared", 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "b c " * 60,
        prose("twice", 50) + " pause " + prose("twice", 50),
    ]
    for i in range(60):
        start = rng.randrange(80)
        excerpt = " ".join(passage[start : start + rng.choice([33, 34, 35, 36, 60])])
        texts.append(f"{prose(i, 30)} {excerpt} {prose(-i - 1, 30)}")
    texts += [" ".join(rng.choices("ab", weights=[9, 1], k=150)) for _ in range(20)]
    texts.append(f"{prose('long', 400_000)} {' '.join(passage)}")

    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(cluster, texts), window)
    )
    expected = brute_force.remove_repeated_ngrams(texts, window)
    assert [brute_force.words(row["kept_text"]) for row in rows] == expected
    assert [row["n_words"] - row["n_removed"] for row in rows] == [
        len(words) for words in expected
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_documents_df(spark, ["a b", "c d", "a b c d"]), window=3
        )
    )
    assert [row["n_removed"] for row in rows] == [0, 0, 0]


def test_distinguishes_rows_with_edge_case_ids_and_conflicting_columns(spark):
    texts = ["a b c", "a b c", "d e f", "g h i", "j k l", "g h i"]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 2, 2, None, None])
    )
    actual = [
        (row["doc_id"], row["kept_text"])
        for row in collect_sorted_by_id(remove_repeated_passages(df, 3))
    ]
    assert len(actual) == 6
    assert {entry for entry in actual if entry[1]} == {(2, "d e f"), (None, "j k l")}


def test_distinguishes_texts_with_same_id_and_crc_collision(spark):
    texts = ["jgzq xdsm duxc", "ueid qcfa yvfz", "ueid qcfa yvfz"]
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts, ids=[1, 1, 2]), window=3
        )
    )
    assert sorted(row["kept_text"] for row in rows) == ["", "", texts[0]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
