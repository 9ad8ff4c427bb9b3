from random import Random

import numpy as np
import pyarrow as pa
import pytest

from martlet.llm import jaccard_join
from martlet.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from martlet.llm.shingles import RarestFirstOrder, Similarity, TileJoin
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

EMPTY_FREQUENCY_ORDER = RarestFirstOrder(np.zeros(0, np.uint64), np.zeros(0))


def make_near_duplicate_corpus(seed):
    """Mix edge cases, duplicates, chained and independent edits, and texts sharing one passage."""
    rng = Random(seed)
    base = prose("base", 150)
    passage = prose("passage", 60)
    edit_chain = [prose("chain", 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    texts = [*EDGE_CASE_TEXTS * 2, "WORD", "two words", base, base.upper(), *edit_chain]
    texts += [apply_random_edits(base, rng, rng.randint(1, 4)) for _ in range(70)]
    texts += [f"{passage} {prose(i, rng.randint(1, 30))}" for i in range(40)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "percent"), [(1, 30), (2, 50), (3, 90), (5, 80), (4, 100)]
)
def test_prefix_filtering_finds_all_similar_pairs(words, percent):
    rng = Random(words)
    alphabet = "abcde"[: 7 - words]
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(200)]
    join = TileJoin(pa.array(texts), Similarity(words, percent), EMPTY_FREQUENCY_ORDER)
    actual = {(min(a, b), max(a, b)): jaccard for a, b, jaccard in join.pairs()}
    assert actual == pytest.approx(brute_force.similar_pairs(texts, words, percent))


def test_similarity_threshold_is_inclusive():
    texts = pa.array(["a b c d e f g h i j", "a b c d e f g h i", "c d e f g h i j"])
    assert list(TileJoin(texts, Similarity(1, 90), EMPTY_FREQUENCY_ORDER).pairs()) == [
        (1, 0, 0.9)
    ]


@pytest.mark.parametrize(
    ("words", "percent", "block"), [(3, 90, 6), (5, 80, 6), (5, 80, 250)]
)
def test_groups_match_brute_force(cluster, words, percent, block):
    texts = make_near_duplicate_corpus(block)
    groups_df = find_near_duplicate_groups(
        make_documents_df(cluster, texts), Similarity(words, percent), block
    )
    rows = collect_sorted_by_id(groups_df)
    assert [row["component_id"] for row in rows] == brute_force.connected_components(
        texts, words, percent
    )
    shingle_counts = [len(brute_force.shingles(text, words)) for text in texts]
    assert [row["n_shingles"] for row in rows] == shingle_counts


def test_pairs_and_members_cover_all_similar_pairs(spark):
    texts = make_near_duplicate_corpus("pairs")
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts), block=10)
    representatives = column(members_df, "representative")
    expected = {
        tuple(sorted((representatives[a], representatives[b]))): jaccard
        for (a, b), jaccard in brute_force.similar_pairs(texts, 5, 80).items()
    }
    assert all((a == b) == (jaccard == 1) for (a, b), jaccard in expected.items())
    actual = sorted(tuple(row) for row in pairs_df.collect())
    assert actual == sorted(
        (a, b, jaccard) for (a, b), jaccard in expected.items() if a != b
    )


def test_large_near_duplicate_group_skips_cross_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join._SimilarityJoin, "crossed_tiles")
    rng, base = Random(0), prose("close", 400)
    texts = [apply_random_edits(base, rng, 1) for _ in range(300)]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts), block=20)
    assert column(groups_df, "component_id") == [0] * 300


@pytest.fixture
def largest_tiles(monkeypatch):
    """Record the row count of the largest tile in each comparison round."""
    sizes = []
    original_in_tiles = jaccard_join._SimilarityJoin.in_tiles

    def spy_in_tiles(join, tiles_df, *args):
        sizes.append(
            max(row["count"] for row in tiles_df.groupBy("tile").count().collect())
        )
        return original_in_tiles(join, tiles_df, *args)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "in_tiles", spy_in_tiles)
    return sizes


def test_duplicate_rows_are_compared_once(cluster, largest_tiles):
    texts = [apply_random_edits(prose(0), Random(0), 1), prose(1), *[prose(0)] * 500]
    groups_df = find_near_duplicate_groups(
        make_documents_df(cluster, texts, ids=[1, 2, *[3] * 500])
    )
    assert column(groups_df, "component_id") == [1, 2, *[1] * 500]
    assert largest_tiles == [2]


def test_texts_sharing_an_id_are_spread_across_tiles(cluster, largest_tiles):
    rng, base = Random(0), prose("close", 400)
    texts = [
        base,
        *(apply_random_edits(base, rng, 1) for _ in range(200)),
        *map(prose, range(200)),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(cluster, texts, ids=[1, *[2] * 400]), block=20
    )
    assert column(groups_df, "component_id") == [1] * 401
    assert max(largest_tiles) < 60


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose("opening", 150_000)
    texts = [
        prefix,
        apply_random_edits(prefix, Random(0), 500),
        f"{prefix} {prose('rest', 150_000)}",
    ]
    assert column(
        find_near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
    ) == [0, 0, 2]


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    first, second = prose(1), prose(2)
    texts = [
        first,
        first,
        apply_random_edits(first, Random(0), 1),
        second,
        second,
        first,
        None,
        "",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[3, 3, 4, 4, 5, None, 6, 7])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.schema.simpleString() == df.schema.simpleString()
    assert column(deduplicated_df, "doc_id") == [3, 6, 7, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_similarity_rejects_invalid_percent():
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)
