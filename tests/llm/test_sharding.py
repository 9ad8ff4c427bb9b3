from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from martlet.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.fixture(scope="module")
def texts():
    """Return variable-length texts, three copies each, plus a hot text in a third of the rows."""
    rng = Random(0)
    varied_texts = [str(i) + "é" * int(rng.expovariate(0.01)) for i in range(2000)]
    return varied_texts * 3 + ["hot" * 70] * 3000


def test_shards_are_balanced_and_only_hot_group_is_split(cluster, texts):
    rows = collect_sorted_by_id(assign_shards(make_documents_df(cluster, texts), 8))
    sizes = shard_sizes(rows)
    assert [row["text"] for row in rows] == texts
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sizes.total() / 8), rel=TOLERANCE
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[-1]]


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_shards(cluster, texts, hot_id):
    ids = [hot_id if text == texts[-1] else i for i, text in enumerate(texts)]
    rows = collect_sorted_by_id(
        assign_shards(
            with_conflicting_columns(make_documents_df(cluster, texts, ids)), 8
        )
    )
    sizes = shard_sizes(rows)
    row_counts = Counter((row["doc_id"], row["text"]) for row in rows)
    assert row_counts == Counter(zip(ids, texts, strict=True))
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sizes.total() / 8), rel=TOLERANCE
    )


def test_assignment_is_independent_of_partitioning_and_avoids_python_udfs(spark, texts):
    df = make_documents_df(spark, texts[::9])
    sharded_df = assign_shards(df, 3)
    assert collect_sorted_by_id(sharded_df) == collect_sorted_by_id(
        assign_shards(df.repartition(5), 3)
    )
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_assigns_shards_with_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "twin", "twin", "twin"]
    ids = [*range(len(texts) - 3), 99, 99, None]
    rows = collect_sorted_by_id(
        assign_shards(
            with_conflicting_columns(make_documents_df(spark, texts, ids)), 24
        )
    )
    assert [row["size"] for row in rows] == [
        len((text or "").encode()) + 8 for text in texts
    ]
    assert set(shard_sizes(rows)) <= set(range(24))
    assert {(row["key"], row["range"], row["a.b"]) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 24).isEmpty()


def test_shard_files_are_written_in_slot_order(cluster, texts, tmp_path):
    write_shards(make_documents_df(cluster, texts[:300]), f"{tmp_path}/shards", 3)
    written_texts = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows))) and len(
            files
        ) == 2
        written_texts += [row["text"] for row in rows]
    assert sorted(written_texts) == sorted(texts[:300])
