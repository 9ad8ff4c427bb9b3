"""Connected components of an undirected graph, using randomized contraction.

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked node
reachable within a single task's edges. The candidates include all its neighbours, so the graph
shrinks by a constant factor regardless of topology (Bögeholz, Brand and Todor, 2020) and even a
long chain converges in few iterations. A high-degree node's edges stay distributed across tasks.
"""

from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.scratch import IterationCheckpointer, materialize

EDGES_PER_TASK = 100_000

# Bounds task memory regardless of the number of edges in a partition.
ARROW_BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` and its `component`, given edges between `a` and `b`.

    A component is identified by one of its nodes.
    """
    edges = edges.select("a", "b")
    mappings = []
    checkpoint = IterationCheckpointer()
    while edge_count := edges.count():
        coalesced_edges = edges.coalesce(ceil(edge_count / edges_per_task))
        mappings.append(
            materialize(_select_leaders(coalesced_edges, seed=len(mappings)))
        )
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    # Compose the later mappings first because they are smaller.
    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        components = _compose_leader_mappings(mapping, components)
    return components.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col).alias(f"rank_{node_col}")

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, ARROW_BATCHES_PER_CHUNK):
            a, b, rank_a, rank_b = pa.concat_batches(chunk).columns
            endpoints = pa.concat_arrays([a, b])
            nodes = endpoints.take(
                np.argsort(np.concatenate([rank_a, rank_b]))
            ).unique()
            edge_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            parents = np.arange(len(nodes))
            while np.not_equal(*(roots := parents[edge_indices])).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while ((grandparents := parents[parents]) != parents).any():
                    parents = grandparents
            yield pa.record_batch({"node": nodes, "leader": nodes.take(parents)})

    ranked_edges = edges.select("a", "b", rank("a"), rank("b"))
    candidates = ranked_edges.mapInArrow(
        find_local_leaders, edges.toDF("node", "leader").schema
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    leader_cols = ("leader_a", "leader_b")
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()


def _compose_leader_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Replace each leader in `first` with its leader in `second`, if there is one."""
    leader = F.coalesce("onward", "leader").alias("leader")
    return first.join(second.toDF("leader", "onward"), "leader", "left").select(
        "node", leader
    )
