"""Catalogue coverage of plays under each matching rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.numbers import drop_fraction, total
from starmart.operators.facts import MATCH_KEY, to_song_lookup
from starmart.operators.frames import create_literal_df, all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.plays import plays


def _build_match_rules() -> dict[str, tuple[Column, Column]]:
    """Return each rule's artist and length join keys, used alongside the title. A literal disables that comparison."""
    artist, length = col("artist"), col("length")
    return {
        "title": (lit(""), lit(0.0)),
        "exact": (artist, length),
        "whole_seconds": (artist, drop_fraction(length)),
    }


def _explode_rule_keys(df: DataFrame, passthrough_col: str) -> DataFrame:
    keys = (
        struct(lit(rule).alias("rule"), artist.alias("artist"), length.alias("length"))
        for rule, (artist, length) in _build_match_rules().items()
    )
    return df.select("song", passthrough_col, inline(array(*keys)))


def compare_match_rules(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count the matched plays, ambiguous plays and play-record pairs that each rule would produce.

    Both sides are pre-aggregated to one row per rule and join key, so pairs are counted without being generated.
    """
    join_keys = ["rule", *MATCH_KEY]
    play_counts = plays(events).groupBy(*MATCH_KEY).count()
    plays_per_key = (
        _explode_rule_keys(play_counts, "count")
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("plays"))
    )
    records_per_key = (
        _explode_rule_keys(to_song_lookup(records), "song_id")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("records"),
            (F.min("song_id") != F.max("song_id")).alias("is_ambiguous"),
        )
    )
    all_rules = create_literal_df(
        events.sparkSession,
        [(rule,) for rule in _build_match_rules()],
        {"rule": "string"},
    )
    return (
        union_by_name(
            [plays_per_key.join(records_per_key, join_keys, "left"), all_rules]
        )
        .groupBy("rule")
        .agg(
            total("plays").alias("plays"),
            total(when(all_not_null("records"), col("plays"))).alias("matched_plays"),
            total(when(col("is_ambiguous"), col("plays"))).alias("ambiguous_plays"),
            total(col("plays") * col("records")).alias("pairs"),
        )
    )


def summarize_unmatched_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate plays with no exact match by artist and title, with play count, listener count and mismatch cause."""
    catalog = to_song_lookup(records)

    def build_flag_lookup(key_cols: list[str], flag_col: str) -> DataFrame:
        return catalog.select(*key_cols).distinct().withColumn(flag_col, lit(True))

    plays_df = plays(events, "artist", "song").select(*MATCH_KEY, "user_id")
    unmatched_counts = (
        lookup_join(
            plays_df, catalog.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
        )
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    cause = (
        when(col("has_artist"), "length_differs")
        .when(col("has_title"), "artist_differs")
        .otherwise("title_unknown")
    )
    return (
        unmatched_counts.join(
            build_flag_lookup(["artist", "song"], "has_artist"),
            ["artist", "song"],
            "left",
        )
        .transform(
            lookup_join,
            build_flag_lookup(["song"], "has_title"),
            ["song"],
            profile=plays_df,
        )
        .select("artist", "song", "plays", "listeners", cause.alias("cause"))
    )


def matched(songplays: DataFrame) -> DataFrame:
    """Return the fact rows that were matched to a song at load time."""
    return songplays.filter(all_not_null("song_id"))


def match_rate(songplays: DataFrame) -> DataFrame:
    """Compute the daily share of matched plays in the fact table. A drop indicates a stale catalogue."""
    by_day = songplays.groupBy(col("start_time").cast("date").alias("play_date"))
    counts = by_day.agg(count("*").alias("plays"), count("song_id").alias("matched"))
    return counts.withColumn("match_rate", col("matched") / col("plays"))
