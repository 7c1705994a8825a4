"""Song and artist rankings, and play totals by attribute. Ties are broken by name or ID for deterministic results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    grouping_id,
    struct,
    when,
)

from starmart.functions.numbers import total
from starmart.functions.times import WeekdayNumbering, hour_of_day, week_start
from starmart.operators.frames import all_not_null
from starmart.operators.joins import join_dimensions, lookup_join
from starmart.operators.plays import plays
from starmart.operators.ranking import top_per_group
from starmart.operators.skew import has_high_fanout_key
from starmart.sources.scratch import materialize


def _select_candidate_songs(
    song_counts: DataFrame, artist_names: DataFrame, top_n: int
) -> DataFrame:
    """Prune songs whose title cannot rank in the `top_n`, using per-title lower and upper bounds on play counts."""
    song_counts = materialize(song_counts, "played")
    weighted_plays = col("plays") * col("copies")
    bounds = materialize(
        song_counts.join(
            artist_names.groupBy("artist_id").agg(F.max("copies").alias("copies")),
            "artist_id",
        )
        .groupBy(col("title").alias("contender"))
        .agg(
            F.max(weighted_plays).alias("at_least"),
            F.sum(weighted_plays).alias("at_most"),
        ),
        "bounds",
    )
    threshold = (
        bounds.orderBy(desc("at_least")).limit(top_n).agg(F.min("at_least")).first()[0]
    )
    return song_counts.join(
        bounds.filter(col("at_most") >= threshold),
        expr("title <=> contender"),
        "left_semi",
    )


def rank_most_played(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the artist name and title pairs with the most rows in the join of the fact table, songs and artists.

    Plays and artist rows are pre-aggregated and their counts multiplied, so a popular song is one row in both joins.
    If an artist has very many names, titles that cannot rank are pruned before that join to limit fan-out.
    """
    play_counts = songplays.groupBy("song_id", "artist_id").agg(
        count("*").alias("plays")
    )
    song_counts = play_counts.join(songs.select("song_id", "title"), "song_id")
    artist_names = artists.groupBy("artist_id", "artist_name").agg(
        count("*").alias("copies")
    )
    if has_high_fanout_key(artists, "artist_id"):
        song_counts = _select_candidate_songs(song_counts, artist_names, top_n)
    return (
        song_counts.join(artist_names, "artist_id")
        .groupBy("artist_name", "title")
        .agg(F.sum(col("plays") * col("copies")).alias("times_listened"))
        .orderBy(
            desc("times_listened"),
            asc_nulls_last("artist_name"),
            asc_nulls_last("title"),
        )
        .limit(top_n)
    )


def rank_weekly_artists(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's most played artists, with their rank among all artists in the previous week.

    The previous rank is one plus the count of higher-ranked artists, which avoids ranking an entire week.
    """
    week = week_start(col("play_date")).alias("week_start")
    play_counts = (
        plays(events, "ts", "artist")
        .groupBy(week, "artist")
        .agg(count("*").alias("plays"))
    )
    play_counts = materialize(play_counts, "weekly-plays")
    top_artists = top_per_group(
        play_counts, ["week_start"], [desc("plays"), "artist"], top_n
    )
    prev_week = play_counts.withColumn("week_start", date_add("week_start", 7))
    top_artists = materialize(
        top_artists.join(
            prev_week.withColumnRenamed("plays", "plays_before"),
            ["week_start", "artist"],
            "left",
        ),
        "chart",
    )
    prev_sort_keys = prev_week.select(
        "week_start", struct(-col("plays"), "artist").alias("rival")
    )
    artist_sort_key = struct(-col("plays_before"), "artist")
    prev_ranks = (
        lookup_join(
            prev_sort_keys,
            top_artists.filter(all_not_null("plays_before")),
            ["week_start"],
            "inner",
        )
        .filter(col("rival") <= artist_sort_key)
        .groupBy("week_start", "position")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    return top_artists.drop("plays_before").join(
        prev_ranks, ["week_start", "position"], "left"
    )


def rank_songs_by_location(
    songplays: DataFrame, songs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each location's most played songs and their share of its plays, counting only songs found in `songs`."""
    valid_plays = songplays.filter(all_not_null("location", "song_id"))
    play_counts = valid_plays.groupBy("location", "song_id").agg(
        count("*").alias("plays")
    )
    song_counts = play_counts.join(songs.select("song_id", "title"), "song_id")
    totals = song_counts.groupBy("location").agg(F.sum("plays").alias("all_plays"))
    top_songs = top_per_group(
        song_counts, ["location"], [desc("plays"), "song_id"], top_n
    )
    share = (col("plays") / col("all_plays")).alias("share")
    return top_songs.join(totals, "location").select(
        "location", "position", "song_id", "title", "plays", share
    )


def summarise_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Aggregate plays, distinct listeners and seconds played by weekday (Monday = 0), hour and subscription level."""
    weekday = WeekdayNumbering.MONDAY_0.of(col("play_date"))
    hour = hour_of_day(col("ts"))
    return (
        plays(events, "ts")
        .groupBy(weekday.alias("weekday"), hour.alias("hour"), "level")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            total("length").alias("seconds"),
        )
    )


def build_attribute_cube(
    songplays: DataFrame, users: DataFrame, songs: DataFrame
) -> DataFrame:
    """Count plays and distinct listeners for every grouping set of level, gender and song decade.

    `totalled` is the grouping ID: bits 4, 2 and 1 mark rolled-up attributes, distinguishing subtotal nulls from nulls
    in the data. Plays are pre-aggregated per listener before the cube expands them.
    """
    year = col("year")
    decades = songs.select("song_id", when(year > 0, year - year % 10).alias("decade"))
    plays_per_listener = (
        join_dimensions(
            songplays.select("user_id", "level", "song_id"), {"song_id": decades}
        )
        .groupBy("user_id", "level", "decade")
        .count()
        .join(users.select("user_id", "gender"), "user_id", "left")
    )
    cube = plays_per_listener.cube("level", "gender", "decade").agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("count").alias("plays"),
        count_distinct("user_id").alias("listeners"),
    )
    return cube.select("totalled", "level", "gender", "decade", "plays", "listeners")
