"""Exact Jaccard similarity join on word n-grams, and near-duplicate grouping based on it.

1. Documents with equal shingle sets form an equivalence class; only its representative is joined.
2. Each representative is indexed by its prefix in rarest-first order, and pruned if too few of
   those tokens occur elsewhere. Sets of similar size that share a token are assigned to one of
   them, the hub, so every similar pair lies in some hub's neighbourhood.
3. Neighbourhoods are packed or split into tiles of bounded size. Within a tile, pairs must pass
   prefix filters under three orderings before they are verified.

Candidate pairs are never materialised as rows, only candidate texts are shuffled, and no task holds
more than one tile. Texts are keyed by `entry`: the id, or a hash of id and text for duplicate ids.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import (
    map_texts,
    lengths_to_offsets,
    make_struct_array,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from martlet.llm.columns import (
    bloom_might_contain,
    may_have_duplicate_id,
    get_unused_column_name,
    text_digest,
    text_or_empty,
)
from martlet.llm.shingles import (
    RarestFirstOrder,
    Similarity,
    TileJoin,
    prefixes,
    set_sizes,
)
from martlet.operators.components import connected_components
from martlet.operators.skew import as_lookup
from martlet.sources.scratch import materialize_and_clean_shuffle

NEAR_DUPLICATE = Similarity(words=5, percent=80)

# Caps the shingle frequency table sent to the executors. The ordering does not affect the result.
MAX_COMMON_SHINGLES = 1_000_000

# Target documents per block. Documents longer than `SHINGLES_PER_DOCUMENT` count as several.
BLOCK_DOCUMENTS = 250
SHINGLES_PER_DOCUMENT = 800

PROFILE_SCHEMA = (
    "n_shingles long, digest binary, tokens array<long>, n_rare long,"
    " prefix long, short_prefix long, quorum long"
)
MEMBER_SCHEMA = "hub long, blocks long, block long, weight long, entry long, doc_id long, text string"


class SimilarPairs(NamedTuple):
    pairs: DataFrame  # representatives `a` < `b`, and their `jaccard` similarity
    members: DataFrame  # each row's `doc_id`, `n_shingles` and `representative`


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    block: int = BLOCK_DOCUMENTS,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the documents that have each set.

    A set is represented by its smallest `doc_id`. See `find_near_duplicate_groups` for edge cases.
    """
    join = _SimilarityJoin(documents, similarity, block)
    members = materialize_and_clean_shuffle(join.members)
    tiles = join.own_tiles(members).unionByName(
        join.crossed_tiles(members, F.lit(True))
    )
    pairs = join.in_tiles(tiles, _find_tile_pairs, "a long, b long, jaccard double")
    return SimilarPairs(pairs.distinct(), join.with_classes(join.classes))


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Words are split on ASCII whitespace, and A to Z are lowercased. Members connected to their hub
    within their own block skip cross-block comparison, so the cost of a very large group of near
    duplicates is linear in its size.

    Texts that are null or have no words never match. Rows with a null id never match and get a null
    component. Rows that share an id are treated as one document, linked through any of its texts.
    Duplicate rows are compared once. Other columns are ignored, and empty input gives empty output.
    """
    join = _SimilarityJoin(documents, similarity, block)
    result_schema = f"{MEMBER_SCHEMA}, leader long, stray boolean"
    first_pass = materialize_and_clean_shuffle(
        join.in_tiles(join.own_tiles(join.members), _assign_tile_leaders, result_schema)
    )
    links = first_pass.select("doc_id", "leader")
    if not first_pass.filter("stray").isEmpty():
        cross_block_tiles = join.crossed_tiles(first_pass, F.col("stray"))
        links = links.union(
            join.in_tiles(
                cross_block_tiles, _find_tile_links, "doc_id long, leader long"
            )
        )
    edges = links.filter(F.col("doc_id") != F.col("leader")).distinct().toDF("a", "b")

    components = connected_components(materialize_and_clean_shuffle(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = components.join(as_lookup(min_ids), "component")
    labels = labels.select(F.col("node").alias("representative"), "smallest")
    rows = join.with_classes(join.classes.join(labels, "representative", "left"))
    component_id = F.coalesce("smallest", "representative").alias("component_id")
    return rows.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicate_groups(documents, similarity)
    temp_col = get_unused_column_name(documents, "spare")
    is_near_duplicate = F.bool_or(F.col("doc_id") != F.col("component_id")).alias(
        "beaten"
    )
    id_stats = groups.groupBy("doc_id").agg(
        is_near_duplicate, F.count("*").alias("rows")
    )
    duplicate_ids = materialize_and_clean_shuffle(id_stats.filter("beaten OR rows > 1"))

    is_candidate = bloom_might_contain(
        F.col("doc_id").cast("long"), duplicate_ids.select("doc_id")
    )
    ids_to_drop = duplicate_ids.filter("beaten").select(F.col("doc_id").alias(temp_col))
    deduplicated = documents.filter(is_candidate).join(
        ids_to_drop, F.col("doc_id") == F.col(temp_col), "left_anti"
    )
    deduplicated = (
        deduplicated.withColumn(temp_col, text_digest())
        .dropDuplicates(["doc_id", temp_col])
        .drop(temp_col)
    )
    return documents.filter(~is_candidate).union(deduplicated)


class _SimilarityJoin:
    """Stages shared by pair and group search: ordering, equivalence classes and neighbourhoods."""

    def __init__(self, documents: DataFrame, similarity: Similarity, block: int):
        limit_arrow_batch_size(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        self._similarity, self._block = similarity, block
        self._order = _build_shingle_ordering(texts, similarity)
        may_be_duplicate = may_have_duplicate_id(texts)
        entry = F.when(may_be_duplicate, F.xxhash64("doc_id", "text")).otherwise(
            F.col("doc_id")
        )
        texts = texts.withColumn("entry", entry)
        profile = map_texts(
            texts, partial(_profiles, similarity, self._order), PROFILE_SCHEMA
        )
        profiles = texts.withColumn("profile", profile).select(
            "doc_id", "entry", "profile.*"
        )
        self._profiles = materialize_and_clean_shuffle(profiles)
        valid_profiles = self._profiles.filter(_can_link())
        min_doc_id = F.min("doc_id").alias("representative")
        self.classes = materialize_and_clean_shuffle(
            valid_profiles.groupBy("digest").agg(min_doc_id)
        )

        representatives = valid_profiles.join(
            self.classes.toDF("digest", "doc_id"), ["digest", "doc_id"], "semi"
        )
        postings = _shared_prefix_tokens(
            _deduplicate_rows(representatives, may_be_duplicate).drop(
                "doc_id", "digest"
            )
        )
        neighbourhoods = materialize_and_clean_shuffle(
            _build_neighbourhoods(postings, similarity)
        )
        self._shared_tiles = ceil(
            (neighbourhoods.agg(F.sum("weight")).first()[0] or 1) / block
        )
        with_block_counts = neighbourhoods.join(
            self._block_counts(neighbourhoods, "blocks"), "hub"
        )
        assigned_block = F.array(F.pmod(F.xxhash64("entry"), "blocks"))
        # Replicate the hub to every block of its neighbourhood.
        blocks = F.when(
            F.col("entry") == F.col("hub"), _index_range("blocks")
        ).otherwise(assigned_block)
        is_candidate = bloom_might_contain(
            F.col("entry"), neighbourhoods.select("entry")
        )
        candidates = texts.filter(
            is_candidate & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\S")
        )
        members = with_block_counts.join(
            _deduplicate_rows(candidates, may_be_duplicate), "entry"
        )
        self.members = members.withColumn("block", F.explode(blocks))

    def with_classes(self, classes: DataFrame) -> DataFrame:
        """Left-join input rows to their classes. An unmatched row is its own representative."""
        lookup = classes.withColumnRenamed("digest", "class")
        rows = self._profiles.select("doc_id", "n_shingles", "digest")
        rows = rows.join(
            lookup, _can_link() & (F.col("digest") == F.col("class")), "left"
        )
        representative = F.coalesce("representative", "doc_id")
        return rows.withColumn("representative", representative).drop("digest", "class")

    def own_tiles(self, members: DataFrame) -> DataFrame:
        """Assign one tile per block, packing single-block neighbourhoods into shared tiles."""
        shared_tile = F.pmod(F.xxhash64("hub"), self._shared_tiles)
        tile = F.when(F.col("blocks") == 1, shared_tile).otherwise(
            F.xxhash64("hub", "block")
        )
        return members.withColumn("tile", tile)

    def crossed_tiles(self, members: DataFrame, is_probe: Column) -> DataFrame:
        """Build tiles pairing `is_probe` members with each block of a multi-block neighbourhood."""
        multi_block = members.filter(F.col("blocks") > 1)
        multi_block = multi_block.join(
            self._block_counts(multi_block.filter(is_probe), "parties"), "hub"
        )
        probe_bucket = F.pmod(F.xxhash64("entry"), "parties")
        block_tiles = F.transform(
            _index_range("parties"), lambda bucket: F.xxhash64("hub", "block", bucket)
        )
        probe_tiles = F.transform(
            _index_range("blocks"), lambda block: F.xxhash64("hub", block, probe_bucket)
        )
        should_probe = is_probe & (F.col("entry") != F.col("hub"))
        tiles = F.when(should_probe, F.array_union(block_tiles, probe_tiles)).otherwise(
            block_tiles
        )
        return multi_block.select(*members.columns, F.explode(tiles).alias("tile"))

    def in_tiles(self, tiles: DataFrame, result_fn: Callable, schema: str) -> DataFrame:
        """Self-join the texts in each tile and build the output rows with `result_fn`."""
        similarity, order = self._similarity, self._order

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("entry")
            return result_fn(
                tile, TileJoin(tile["text"].combine_chunks(), similarity, order)
            )

        return tiles.groupBy("tile").applyInArrow(join_tile, schema)

    def _block_counts(self, members: DataFrame, alias: str) -> DataFrame:
        num_blocks = F.ceil(F.sum("weight") / self._block).alias(alias)
        return as_lookup(members.groupBy("hub").agg(num_blocks))


def _can_link() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _deduplicate_rows(df: DataFrame, may_be_duplicate: Column) -> DataFrame:
    """Drop duplicate rows, shuffling only those that match `may_be_duplicate`."""
    return df.filter(~may_be_duplicate).union(df.filter(may_be_duplicate).distinct())


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_shingle_ordering(
    texts: DataFrame, similarity: Similarity
) -> RarestFirstOrder:
    """Build the rarest-first ordering, estimating corpus frequencies from repeats within chunks."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = similarity.sets(chunk["text"].unique())
            shingles, counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "count": counts[counts > 1]}
            )

    chunk_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, count long"
    )
    counts = chunk_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    counts = materialize_and_clean_shuffle(counts.filter(F.col("count") > 2))
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.filter(F.col("count") > total / MAX_COMMON_SHINGLES).toArrow()
    return RarestFirstOrder(
        common["shingle"].to_numpy().view(np.uint64), common["count"].to_numpy()
    )


def _profiles(
    similarity: Similarity, order: RarestFirstOrder, texts: pa.Array
) -> pa.Array:
    shingle_sets = similarity.sets(texts)
    sizes = set_sizes(shingle_sets)
    lengths = similarity.prefix_length(sizes) + similarity.extension(sizes)
    ranks = prefixes(shingle_sets, order, lengths)
    offsets = lengths_to_offsets(lengths)
    return make_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        ),
        tokens=pa.ListArray.from_arrays(offsets.astype(np.int32), ranks.view(np.int64)),
        n_rare=np.diff(lengths_to_offsets(order.is_rare(ranks))[offsets]),
        prefix=similarity.prefix_length(sizes),
        short_prefix=similarity.short_prefix_length(sizes),
        quorum=similarity.quorum(sizes),
    )


def _shared_prefix_tokens(profiles: DataFrame) -> DataFrame:
    """Return postings for shared prefix tokens, pruning sets with too little overlap to match."""
    postings = profiles.select("entry", F.posexplode("tokens").alias("place", "token"))
    shared_tokens = materialize_and_clean_shuffle(
        postings.groupBy("token").count().filter("count > 1").select("token")
    )
    postings = postings.filter(bloom_might_contain(F.col("token"), shared_tokens))
    postings = materialize_and_clean_shuffle(
        postings.join(shared_tokens, "token", "semi")
    )
    overlap_counts = profiles.drop("tokens").join(
        postings.groupBy("entry").count(), "entry"
    )
    return materialize_and_clean_shuffle(
        postings.join(overlap_counts.filter("count >= quorum"), "entry").filter(
            "place < prefix"
        )
    )


def _build_neighbourhoods(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pick a `hub` per (token, size band) bucket and return its members' `entry` and `weight`.

    A similar pair shares the bucket for a token in the smaller set's short prefix and its size band.
    """
    size = F.col("n_shingles")

    def get_size_band(n_shingles: Column) -> Column:
        return F.floor(F.log(100 / min(similarity.percent, 99), n_shingles))

    bands = F.sequence(
        get_size_band(F.ceil(size * similarity.percent / 100)), get_size_band(size)
    )
    banded_postings = postings.withColumn("band", F.explode(bands))
    # Among near duplicates, the set with the fewest rare shingles is closest to all the others.
    hub_rank = F.shiftleft("n_rare", 32) + F.pmod("entry", 2**32 - 5)
    in_short_prefix = F.col("place") < F.col("short_prefix")
    has_short_prefix_in_band = F.bool_or(
        in_short_prefix & (F.col("band") == get_size_band(size))
    )
    buckets = banded_postings.groupBy("token", "band").agg(
        F.min_by("entry", hub_rank).alias("hub"),
        (has_short_prefix_in_band & (F.count("*") > 1)).alias("held"),
    )
    weight = F.ceil(size / SHINGLES_PER_DOCUMENT).alias("weight")
    bucket_members = banded_postings.join(
        as_lookup(buckets.filter("held")), ["token", "band"]
    )
    return bucket_members.select("hub", "entry", weight).distinct()


def _find_tile_links(tile: pa.Table, join: TileJoin) -> pa.Table:
    return pa.table(
        {"doc_id": tile["doc_id"], "leader": tile["doc_id"].take(join.leaders())}
    )


def _assign_tile_leaders(tile: pa.Table, join: TileJoin) -> pa.Table:
    """Assign each member a `leader`, and flag it as `stray` if it needs cross-block comparison."""
    leaders = tile["doc_id"].to_numpy()[join.leaders()]
    is_multi_block = tile["blocks"].to_numpy() > 1
    hub_indices = np.searchsorted(tile["entry"].to_numpy(), tile["hub"].to_numpy())
    needs_cross_block = is_multi_block & (leaders != leaders[hub_indices])
    columns = {
        name: tile[name]
        for name in ("hub", "blocks", "block", "weight", "entry", "doc_id")
    }
    text = pc.if_else(is_multi_block, tile["text"], None)
    return pa.table(
        columns | {"text": text, "leader": leaders, "stray": needs_cross_block}
    )


def _find_tile_pairs(tile: pa.Table, join: TileJoin) -> pa.Table:
    pairs = np.fromiter(
        join.pairs(), [("a", np.int64), ("b", np.int64), ("jaccard", np.float64)]
    )
    a, b = np.sort(tile["doc_id"].to_numpy()[[pairs["a"], pairs["b"]]], axis=0)
    return pa.table({"a": a, "b": b, "jaccard": pairs["jaccard"]}).filter(a != b)
