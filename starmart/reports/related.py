"""Top-N related artists, ranked by the exact Jaccard similarity of their session sets.

A session self-join is quadratic in the number of artists, so only short sessions generate all pairs. Long sessions are
tiered by log2 of their size, and only pair probe artists (`seeks`) with class representatives (`leads`):

- Artists with identical sessions at or above a tier form an equivalence class. An artist that co-occurs with its
  members in no shorter session has the same overlap with each, so only the few members with the fewest sessions can
  reach its top N. These are the representatives.
- An artist is pruned from the probe side starting at the tier where too few of its sessions remain to reach its
  similarity threshold (`bar`), which is its Nth best similarity from short sessions.

Neither pruning rule changes the result. A pair is generated and counted at most once per session; only the sessions in
which it was pruned are looked up afterwards. A single very large session has a cost linear in its rows. Many long
sessions with random overlap still have a cost proportional to their pairs, which is unavoidable for an exact result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    named_struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import SkewAwareJoiner, lookup_join
from starmart.operators.ranking import top_per_group
from starmart.sources.scratch import materialize

SESSION_KEYS = ["user_id", "session_id"]
PAIR_KEYS = ["artist_id", "related_id"]

# Sessions with more artists than this are treated as long. The value affects only performance, never the result.
SHORT_SESSION_THRESHOLD = 128


def _rename_as_related(df: DataFrame) -> DataFrame:
    renames = {
        name: f"related_{name}" for name in df.columns if name not in SESSION_KEYS
    }
    return df.withColumnsRenamed(renames | {"artist_id": "related_id"})


def _pair_struct(artist_id: Column | str, related_id: Column | str) -> Column:
    return named_struct(lit("artist_id"), artist_id, lit("related_id"), related_id)


def _explode_symmetric_pairs() -> Column:
    return inline(array(_pair_struct(*PAIR_KEYS), _pair_struct(*PAIR_KEYS[::-1])))


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(
        least(*PAIR_KEYS).alias("artist_id"), greatest(*PAIR_KEYS).alias("related_id")
    ).count()


def _count_sessions_per_artist(session_artists: DataFrame) -> DataFrame:
    return materialize(
        session_artists.groupBy("artist_id").agg(count("*").alias("sessions")),
        "artist-sessions",
    )


def _with_session_counts(pairs: DataFrame, session_counts: DataFrame) -> DataFrame:
    """Inner join materialized pairs to the session counts of both artists."""
    joined = lookup_join(pairs, session_counts, ["artist_id"], "inner")
    return lookup_join(
        joined,
        _rename_as_related(session_counts),
        ["related_id"],
        "inner",
        profile=pairs,
    )


def _select_top_related(
    pairs: DataFrame, session_counts: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    overlap = col("count")
    scored = _with_session_counts(
        materialize(pairs.filter(overlap >= min_shared), "pairs"), session_counts
    ).select(
        _explode_symmetric_pairs(),
        overlap.alias("shared_sessions"),
        (overlap / (col("sessions") + col("related_sessions") - overlap)).alias(
            "similarity"
        ),
    )
    return top_per_group(
        scored, ["artist_id"], [desc("similarity"), "related_id"], top_n
    )


def _with_pairing_roles(
    long_session_artists: DataFrame,
    session_counts: DataFrame,
    thresholds: DataFrame,
    top_n: int,
    min_shared: int,
) -> DataFrame:
    """Add the `seeks` and `leads` flags to long-session artists. Two independent 64-bit digests identify a class."""
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), *SESSION_KEYS))
        for seed in range(2)
    }
    cumulative_window = Window.partitionBy("artist_id").orderBy(desc("tier"))
    classes = (
        long_session_artists.groupBy("artist_id", "tier")
        .agg(
            count("*").alias("visits"),
            *(digest.alias(name) for name, digest in digests.items()),
        )
        .withColumn(
            "class", array(*(bit_xor(name).over(cumulative_window) for name in digests))
        )
        .withColumn("visits", F.sum("visits").over(cumulative_window))
        .filter(col("visits") >= min_shared)
        .join(session_counts.join(thresholds, "artist_id", "left"), "artist_id")
        .withColumn("seeks", col("visits") / col("sessions") >= zeroifnull("bar"))
    )
    classes = materialize(classes, "classes")
    join_keys = ["artist_id", "tier"]
    # An artist may be a representative of its own class, so keep top_n + 1 representatives.
    representatives = top_per_group(
        classes, ["class"], ["sessions", "artist_id"], top_n + 1
    )
    roles = classes.select(*join_keys, "seeks").join(
        representatives.select(*join_keys, lit(True).alias("leads")), join_keys, "left"
    )
    return materialize(
        lookup_join(long_session_artists, roles, join_keys).drop("tier").fillna(False),
        "long-session-roles",
    )


def _is_candidate_pair() -> Column:
    return expr("(seeks AND related_leads) OR (related_seeks AND leads)")


def generate_long_session_pairs(roles: DataFrame) -> DataFrame:
    """Return one row per long session and pair of a probe artist (`seeks`) and a representative (`leads`)."""
    pairs = lookup_join(
        roles.filter("seeks"),
        _rename_as_related(roles.filter("leads")),
        SESSION_KEYS,
        "inner",
    )
    return pairs.filter("artist_id < related_id OR NOT (related_seeks AND leads)")


def _find_remaining_cooccurrences(pairs: DataFrame, roles: DataFrame) -> DataFrame:
    """Find the pairs' pruned long-session co-occurrences, where neither artist has both roles or one has no role."""
    has_both_roles = col("seeks") & col("leads")
    at_most_one_role = roles.filter(~has_both_roles)
    no_role = roles.filter("NOT seeks AND NOT leads")
    both_roles = roles.filter(has_both_roles)

    def find_pruned(
        directed_pairs: DataFrame, artist_roles: DataFrame, related_roles: DataFrame
    ) -> DataFrame:
        pair_sessions = lookup_join(
            directed_pairs, artist_roles, ["artist_id"], "inner"
        )
        return (
            pair_sessions.join(
                _rename_as_related(related_roles), ["related_id", *SESSION_KEYS]
            )
            .filter(~_is_candidate_pair())
            .select(*PAIR_KEYS)
        )

    less_frequent_first = when(
        col("sessions") <= col("related_sessions"), _pair_struct(*PAIR_KEYS)
    ).otherwise(_pair_struct(*PAIR_KEYS[::-1]))
    ordered_pairs = _with_session_counts(
        pairs, _count_sessions_per_artist(at_most_one_role)
    ).select(inline(array(less_frequent_first)))
    return find_pruned(ordered_pairs, at_most_one_role, at_most_one_role).union(
        find_pruned(pairs.select(_explode_symmetric_pairs()), no_role, both_roles)
    )


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return union_by_name(counts).groupBy(*PAIR_KEYS).agg(F.sum("count").alias("count"))


def find_related_artists(
    songplays: DataFrame,
    top_n: int = 5,
    min_shared: int = 2,
    short_session_threshold: int = SHORT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return each artist's `top_n` most similar artists among those with at least `min_shared` sessions in common."""
    session_artists = (
        songplays.filter(all_not_null(*SESSION_KEYS, "artist_id"))
        .select(*SESSION_KEYS, "artist_id")
        .distinct()
    )
    session_artists = materialize(session_artists, "session-artists")
    session_counts = _count_sessions_per_artist(session_artists)
    session_joiner = SkewAwareJoiner(session_artists, SESSION_KEYS)
    sizes = (
        session_artists.groupBy(*SESSION_KEYS)
        .count()
        .filter(col("count") > short_session_threshold)
    )
    long_sessions = materialize(
        sizes.select(*SESSION_KEYS, floor(log2("count")).alias("tier")), "long-sessions"
    )
    short_session_artists = session_joiner.join(long_sessions, "left_anti").repartition(
        *SESSION_KEYS
    )
    pairs = (
        short_session_artists.join(
            _rename_as_related(short_session_artists), SESSION_KEYS
        )
        .filter("artist_id < related_id")
        .groupBy(*PAIR_KEYS)
        .count()
    )
    if not long_sessions.isEmpty():
        pairs = materialize(pairs, "short-pairs")
        nth_best = _select_top_related(pairs, session_counts, top_n, min_shared).filter(
            col("position") == top_n
        )
        thresholds = nth_best.select("artist_id", col("similarity").alias("bar"))
        roles = _with_pairing_roles(
            session_joiner.join(long_sessions, "inner"),
            session_counts,
            thresholds,
            top_n,
            min_shared,
        )
        pairs = materialize(
            _sum_pair_counts(
                pairs, _count_cooccurrences(generate_long_session_pairs(roles))
            ),
            "candidates",
        )
        pairs = _sum_pair_counts(
            pairs, _count_cooccurrences(_find_remaining_cooccurrences(pairs, roles))
        )
    top_related = _select_top_related(pairs, session_counts, top_n, min_shared)
    return top_related.select(
        "artist_id", "position", "related_id", "shared_sessions", "similarity"
    )
