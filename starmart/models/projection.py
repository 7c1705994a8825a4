"""Node embeddings for a weighted graph, computed by iterative random projection.

Each node is initialized with a random vector, then repeatedly updated to the weighted sum of its neighbours' vectors
(Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). This needs only salted
joins and partial aggregation, so it tolerates any degree skew and no single process holds all vectors.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.operators.joins import SkewAwareJoiner
from starmart.sources.scratch import materialize

# Each task emits one partial sum per target, so a few large tasks shuffle far less than many small ones.
EDGES_PER_TASK = 2_000_000


def _l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length, or return null if its norm is zero."""
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    scaled = zip_with(
        vector,
        array_repeat(norm, F.size(vector)),
        lambda x, divisor: (x / divisor).cast("float"),
    )
    return when(norm > 0, scaled)


def random_vector(node: str, size: int, seed: int) -> Column:
    """Return a pseudorandom unit vector that is deterministic for a given node and seed."""
    dims = sequence(lit(1), lit(size))
    return _l2_normalize(
        transform(dims, lambda dim: xxhash64(node, dim, lit(seed)).cast("double"))
    )


class GraphProjection:
    """Propagates vectors along materialized edges with `source`, `target` and `weight` columns.

    Vector DataFrames have the columns `node`, `mass` (total edge weight) and `vector` (unit length).
    """

    def __init__(self, edges: DataFrame, size: int, seed: int):
        self._senders = SkewAwareJoiner(
            edges.select(col("source").alias("node"), "target", "weight"), ["node"]
        )
        self._size = size
        self._start = random_vector("node", size, seed)

    def start(self) -> DataFrame:
        """Initialize each source node with a random vector."""
        node_weights = self._senders.rows.groupBy("node").agg(
            F.sum("weight").alias("mass")
        )
        return materialize(node_weights.withColumn("vector", self._start), "vectors")

    def run(self, iterations: int) -> DataFrame:
        """Propagate the initial vectors for `iterations` steps. Edges are shuffled once, vectors on every step."""
        edges, vectors = self._senders.rows, self.start()
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(edges.count() / EDGES_PER_TASK),
        )
        with self._senders.in_place(num_partitions) as join_edges:
            for _ in range(iterations):
                vectors = self._step(vectors, join_edges)
        return vectors

    def step(self, vectors: DataFrame) -> DataFrame:
        """Run a single propagation step without persisting the edges."""
        return self._step(vectors, lambda centred: self._senders.join(centred, "inner"))

    def _step(
        self, vectors: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute the target nodes' vectors from the source nodes' vectors."""
        total_weight, vector_sum = vectors.agg(
            F.sum("mass"), self._weighted_sum("mass")
        ).first()
        # Subtract the mean vector, otherwise all nodes would converge toward the highest-weight node.
        mean_vector = lit(
            [
                component / total_weight if total_weight else 0.0
                for component in vector_sum
            ]
        )
        centred = vectors.select(
            "node",
            zip_with("vector", mean_vector, lambda x, mean: x - mean).alias("vector"),
        )
        by_target = join_edges(centred).groupBy(col("target").alias("node"))
        sums = by_target.agg(
            F.sum("weight").alias("mass"), self._weighted_sum("weight")
        )
        return materialize(
            sums.withColumn(
                "vector", coalesce(_l2_normalize(col("vector")), self._start)
            ),
            "vectors",
        )

    def _weighted_sum(self, weight_col: str) -> Column:
        sum_exprs = (f"sum({weight_col} * vector[{dim}])" for dim in range(self._size))
        return expr(f"array({', '.join(sum_exprs)})").alias("vector")
