"""Artist recommendations using cluster-based collaborative filtering.

Listener embeddings are built from all listener-artist pairs (see `projection`) and grouped into taste clusters with
k-means. An artist's score is the fraction of the listener's cluster who play that artist; artists with no plays in
the cluster rank next, by global popularity. Artists are ranked once per cluster, so finding each listener's exact top
unplayed artists scales linearly with the number of plays. No listener is scored against all artists.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from starmart.models.projection import GraphProjection
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.operators.serial import with_serial
from starmart.sources.scratch import materialize

# Every listener belongs to this cluster in addition to their own.
_GLOBAL_CLUSTER_ID = -1

_RANKS_PER_CHUNK = 4096


def fit_taste_clusters(
    play_counts: DataFrame,
    num_clusters: int,
    size: int = 32,
    iterations: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Assign each `user_id` a `taste` cluster, given materialized `plays` counts per user and `artist`."""
    weight = log1p("plays").alias("weight")
    to_listeners, to_artists = (
        GraphProjection(
            play_counts.select(
                col(source).alias("source"), col(target).alias("target"), weight
            ),
            size,
            seed,
        )
        for source, target in (("artist", "user_id"), ("user_id", "artist"))
    )
    listener_vectors = to_listeners.step(to_listeners.start())
    for _ in range(iterations - 1):
        listener_vectors = to_listeners.step(to_artists.step(listener_vectors))
    features = listener_vectors.select(
        col("node").alias("user_id"), array_to_vector(col("vector")).alias("features")
    )
    if features.isEmpty():
        return features.select("user_id", lit(0).alias("taste"))
    # Unlike the default solver, the row solver handles fewer distinct listeners than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=15, solver="row", predictionCol="taste"
    ).fit(features)
    return materialize(model.transform(features).drop("features"), "tastes")


def _rank_artists_by_cluster(
    memberships: DataFrame, play_counts: DataFrame
) -> DataFrame:
    """Compute each artist's 1-based `rank` and `score` per cluster. Global cluster scores are offset by -1."""
    listener_counts = (
        lookup_join(play_counts, memberships, ["user_id"], "inner")
        .groupBy("taste", "artist")
        .count()
    )
    ordered = with_serial(
        listener_counts.withColumn("obscurity", -col("count")),
        "serial",
        1,
        ["taste", "obscurity", "artist"],
    )
    cluster_offsets = ordered.groupBy("taste").agg(F.min("serial").alias("first"))
    cluster_sizes = memberships.groupBy("taste").agg(count("*").alias("listeners"))
    score = col("count") / col("listeners") - (col("taste") == _GLOBAL_CLUSTER_ID).cast(
        "int"
    )
    # Safe to broadcast: there is only one row per cluster.
    with_stats = ordered.join(
        broadcast(cluster_offsets.join(cluster_sizes, "taste")), "taste"
    )
    return with_stats.select(
        "taste",
        (col("serial") - col("first") + 1).alias("rank"),
        "artist",
        score.alias("score"),
    )


def _compute_candidate_ranks(
    memberships: DataFrame, play_counts: DataFrame, top_n: int
) -> DataFrame:
    """Generate enough top ranks per listener and cluster to leave `top_n` after excluding played artists."""
    last_rank = col("last_rank")
    first_rank = col("first_rank")
    rank_limits = (
        play_counts.groupBy("user_id")
        .agg((count("*") + top_n).alias("last_rank"))
        .join(memberships, "user_id")
    )
    chunks = rank_limits.withColumn(
        "first_rank", explode(sequence(lit(1), last_rank, lit(_RANKS_PER_CHUNK)))
    )
    ranks = sequence(first_rank, least(first_rank + _RANKS_PER_CHUNK - 1, last_rank))
    return chunks.select("user_id", "taste", explode(ranks).alias("rank"))


def recommend_artists(
    plays: DataFrame, top_n: int = 10, num_clusters: int = 32
) -> DataFrame:
    """Return the `top_n` highest-scoring unplayed artists for each `user_id` in `plays`.

    A higher `num_clusters` gives more personalized results, but needs more listeners to train on.
    """
    play_counts = materialize(
        plays.groupBy("user_id", "artist").agg(count("*").alias("plays")), "heard"
    )
    memberships = fit_taste_clusters(play_counts, num_clusters).withColumn(
        "taste", explode(array("taste", lit(_GLOBAL_CLUSTER_ID)))
    )
    rankings = materialize(_rank_artists_by_cluster(memberships, play_counts), "charts")
    scores = (
        lookup_join(
            _compute_candidate_ranks(memberships, play_counts, top_n),
            rankings,
            ["taste", "rank"],
            "inner",
        )
        .groupBy("user_id", "artist")
        .agg(F.max("score").alias("score"))
        .join(play_counts, ["user_id", "artist"], "left_anti")
    )
    top_artists = top_per_group(scores, ["user_id"], [desc("score"), "artist"], top_n)
    return top_artists.select("user_id", "position", "artist", "score")
