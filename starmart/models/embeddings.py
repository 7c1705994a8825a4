"""Song embeddings in which songs played close together have similar vectors.

A co-occurrence graph links each play to nearby plays in its session, weighted by inverse distance. Vectors are then
projected over that graph; see `projection`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from starmart.models.projection import GraphProjection, random_vector
from starmart.operators.frames import all_not_null
from starmart.operators.sequences import running_total
from starmart.reports.flow import with_session_measures
from starmart.sources.scratch import materialize

# Self-loop weight per play. Prevents two songs that only co-occur with each other from swapping vectors indefinitely.
SELF_WEIGHT = 0.5

# Approximate number of plays from one session that a task processes at a time when building edges.
PLAYS_PER_CHUNK = 256


def build_cooccurrence_edges(songplays: DataFrame, window_size: int) -> DataFrame:
    """Build symmetric co-occurrence edges with columns `source`, `target` and `weight`.

    Each pair of plays up to `window_size` positions apart adds 1 / distance to the edge weight.
    """
    session_keys = ["user_id", "session_id"]
    numbered_plays = with_session_measures(
        songplays, place=running_total(lit(1))
    ).select(*session_keys, "place", "song_id")
    # Plays near the end of a chunk are replicated to the next chunk, where they serve only as lookback context.
    chunk_size = PLAYS_PER_CHUNK + window_size
    position = col("place")
    primary_chunk = floor(position / chunk_size)
    overlap_chunk = floor((position + window_size) / chunk_size)
    chunk_window = Window.partitionBy(*session_keys, "stretch").orderBy("place")
    context_pairs = (
        numbered_plays.withColumn(
            "stretch", explode(sequence(primary_chunk, overlap_chunk))
        )
        .withColumn(
            "recent",
            array(
                *(
                    lag("song_id", distance).over(chunk_window)
                    for distance in range(window_size + 1)
                )
            ),
        )
        .filter(col("stretch") == primary_chunk)
        .select("song_id", posexplode("recent").alias("distance", "earlier"))
        .filter(all_not_null("earlier"))
    )
    weight = coalesce(try_divide(lit(1.0), "distance"), lit(SELF_WEIGHT / 2))
    directions = (("earlier", "song_id"), ("song_id", "earlier"))
    edge_pair = array(
        *(
            struct(col(src).alias("source"), col(dst).alias("target"))
            for src, dst in directions
        )
    )
    edges = context_pairs.select(inline(edge_pair), weight.alias("weight"))
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def train_song_embeddings(
    songplays: DataFrame,
    size: int = 32,
    iterations: int = 6,
    window_size: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Return each played song's `plays` and a unit-length `embedding`, so dot products equal cosine similarity.

    `window_size` is the number of context plays on either side of a play. Embeddings of songs with very few plays
    are unreliable.
    """
    vectors = GraphProjection(
        materialize(build_cooccurrence_edges(songplays, window_size), "ties"),
        size,
        seed,
    ).run(iterations)
    play_counts = (
        songplays.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(count("*").alias("plays"))
    )
    embedding = coalesce("vector", random_vector("song_id", size, seed)).alias(
        "embedding"
    )
    return play_counts.join(vectors, col("song_id") == col("node"), "left").select(
        "song_id", "plays", embedding
    )
