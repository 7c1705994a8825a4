"""Iterative graph algorithms. Each iteration is materialized to truncate lineage and keep failure recovery cheap."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from starmart.functions.numbers import total
from starmart.operators.joins import SkewAwareJoiner, lookup_join
from starmart.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("high").alias("node"), col("low").alias("neighbour")),
        struct(col("low").alias("node"), col("high").alias("neighbour")),
    )
    return edges.select(inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `component`, identified by its smallest node.

    The smallest node itself is omitted from the output. Uses the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and
    a path of n nodes converges in O(log n) iterations.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "edges")
    step, next_step = _small_star, _large_star
    while not _is_star_forest(edges):
        edges = materialize(step(edges).distinct(), "edges")
        step, next_step = next_step, step
    return edges.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each distinct `node` from (`source`, `target`, `weight`) edges.

    Dangling nodes distribute their score evenly across all nodes. Each score is therefore a scalar base score
    plus the contributions from incoming edges, and only the contributions are materialized per iteration.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, ["source"], "inner").select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("outgoing")).alias("share"),
    )
    edge_joiner = SkewAwareJoiner(materialize(transitions, "shares"), ["node"])

    def compute_score(base_score: float) -> Column:
        return base_score + damping * coalesce("received", lit(0.0))

    base_score, contributions = 1 / node_count, nodes.limit(0).withColumn(
        "received", lit(0.0)
    )
    for _ in range(iterations):
        by_target = edge_joiner.join(contributions).groupBy(col("target").alias("node"))
        observation = Observation()
        new_contributions = by_target.agg(
            F.sum(compute_score(base_score) * col("share")).alias("received")
        )
        contributions = materialize(
            new_contributions.observe(observation, total("received").alias("mass")),
            "ranks",
        )
        base_score = (1 - damping * observation.get["mass"]) / node_count
    return nodes.join(contributions, "node", "left").select(
        "node", compute_score(base_score).alias("score")
    )
