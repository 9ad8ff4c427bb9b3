"""PageRank on an undirected graph with weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.iteration import iterate
from martlet.operators.skew import HOT_KEY_ROWS
from martlet.sources.scratch import materialize


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_shard: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return each `node` with its degree (`links`) and `score`, given edges between `a` and `b`.

    Scores propagate in proportion to edge `weight`. A high-degree node's edges are sharded and its
    score is replicated to each shard, so no single task processes all of its edges.
    """
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other"), "weight"
    )
    # Numeric IDs are cheaper to shuffle than long names. Materialize them to keep them stable.
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(
            F.count("*").alias("links"),
            F.sum("weight").alias("total_weight"),
            F.ceil(F.count("*") / edges_per_shard).alias("shards"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )
    transitions = materialize(_transitions(directed_edges, nodes))

    uniform_score = 1 / max(nodes.count(), 1)
    exploded_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias(
        "shard"
    )
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            scores.select("number", exploded_shards, "score")
            .join(transitions, ["number", "shard"])
            .groupBy(F.col("target").alias("number"), "shards")
            .agg(new_score.alias("score"))
        )

    scores = iterate(
        nodes.withColumn("score", F.lit(uniform_score)), propagate_scores, iterations
    )
    return nodes.join(scores.select("number", "score"), "number").select(
        "node", "links", "score"
    )


def _transitions(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (`share`) of each directed edge.

    The target's `shards` count is included to avoid a later join.
    """
    shard = F.pmod(F.xxhash64("other"), "shards").alias("shard")
    share = (F.col("weight") / F.col("total_weight")).alias("share")
    targets = nodes.select("node", "number", "shards").toDF("other", "target", "shards")
    out_edges = directed_edges.join(nodes, "node").select(
        "number", shard, share, "other"
    )
    return out_edges.join(targets, "other").drop("other")
