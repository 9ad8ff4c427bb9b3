from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm.decontamination import decontaminate, find_contamination
from martlet.llm.suffix_array import SuffixArray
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


def benchmark(spark, items):
    return literal_rows(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 90))
def test_suffixes_are_sorted_to_requested_depth(symbols, depth):
    symbols = [*symbols, -1]
    order = SuffixArray(np.array(symbols), depth).order
    assert sorted(order) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


def test_reports_longest_match_offsets_in_document_and_item(spark):
    items = benchmark(
        spark, [(7, "Which of one, two, three, four, five?"), (8, "two three four")]
    )
    texts = ["Say: ONE two-three four... six"]
    [row] = collect_sorted_by_id(
        find_contamination(make_documents_df(spark, texts), items, window=3)
    )
    assert row["matches"] == [
        {"start": 1, "length": 4, "item_id": "7", "item_start": 2}
    ]
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (6, 4, ["7", "8"])


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(4, 10**6), (13, 10**6), (13, 400)]
)
def test_find_contamination_matches_brute_force(cluster, window, block_bytes):
    rng = Random(window)

    def generate_text(count):
        return " ".join(rng.choices(["a", "B,", "b", "é"], [9, 2, 2, 1], k=count))

    items = [(item_id, generate_text(rng.randint(3, 30))) for item_id in range(12)]
    items += [
        (3, "WORD"),
        (None, "two words"),
        (20, None),
        (21, "?!"),
        (22, prose("item", 40)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(1, 120)) for _ in range(80))]
    texts.append(f"{prose('long', 500_000)} {prose('item', 40)}")

    inputs = make_documents_df(cluster, texts), benchmark(cluster, items + items[:2])
    rows = collect_sorted_by_id(
        find_contamination(*inputs, window, block_bytes=block_bytes)
    )
    actual = [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows]
    assert actual == list(brute_force.contamination(texts, items, window))


def test_drops_documents_at_five_percent_overlap_regardless_of_ids_and_extra_columns(
    spark,
):
    texts = [
        "quiz " + "other " * 19,
        "quiz " + "other " * 20,
        "quiz",
        "quiz",
        None,
        "clean",
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, None, None, 2, None])
    )
    clean_df = decontaminate(input_df, benchmark(spark, [(0, "Quiz")]))
    assert clean_df.columns == input_df.columns
    assert column(clean_df, "text") == [texts[1], None, "clean"]


def test_empty_inputs_produce_no_contamination(spark):
    clean_df = decontaminate(
        make_documents_df(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    )
    assert column(clean_df, "text") == EDGE_CASE_TEXTS
    assert find_contamination(
        make_documents_df(spark, []), benchmark(spark, [(0, "quiz")])
    ).isEmpty()
