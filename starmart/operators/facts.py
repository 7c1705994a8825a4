"""Three strategies for matching plays to songs to build fact rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.operators.frames import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.serial import with_serial
from starmart.operators.skew import has_high_fanout_key
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

# The join key from plays to songs, and the catalogue columns that map to it.
MATCH_KEY = ["song", "artist", "length"]
CATALOG_COLUMN_MAPPING = {
    "title": "song",
    "artist_name": "artist",
    "duration": "length",
}

# The fact columns that come from the play itself.
PLAY_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
]


def to_song_lookup(catalog: DataFrame) -> DataFrame:
    """Rename the catalogue's title, artist name and duration columns to match the play columns."""
    return catalog.withColumnsRenamed(CATALOG_COLUMN_MAPPING)


def join_distinct_on_title(plays: DataFrame, title_lookup: DataFrame) -> DataFrame:
    """Inner-join plays to a lookup of distinct rows on `song`, drop that column and deduplicate the result.

    Plays are deduplicated before the join only if a title's fan-out is high enough to justify the cost.
    """
    titled_plays = plays.filter(all_not_null("song"))
    join_input = (
        titled_plays.distinct()
        if has_high_fanout_key(title_lookup, "song")
        else titled_plays
    )
    return (
        lookup_join(join_input, title_lookup, ["song"], "inner", profile=titled_plays)
        .drop("song")
        .distinct()
    )


def build_facts_by_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build distinct fact rows by joining each play to every song with its title. Unmatched plays are dropped."""
    title_lookup = (
        to_song_lookup(songs)
        .select("song", "song_id", "artist_id")
        .filter(all_not_null("song"))
        .distinct()
    )
    return join_distinct_on_title(plays.select("song", *PLAY_COLUMNS), title_lookup)


def with_all_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join plays to all catalogue records with the same title, artist and length. Unmatched plays get null ids."""
    return lookup_join(
        plays,
        to_song_lookup(catalog).select(*MATCH_KEY, "song_id", "artist_id"),
        MATCH_KEY,
    )


def deduplicate_by_match_key(candidates: DataFrame) -> DataFrame:
    """Keep one candidate per title, artist and length: lowest song id, then lowest artist id, nulls last."""
    sort_key = struct(
        "song_id", col("artist_id").isNull().alias("unknown"), "artist_id"
    )
    best = (
        candidates.filter(all_not_null("song_id", *MATCH_KEY))
        .groupBy(*MATCH_KEY)
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select(*MATCH_KEY, "best.song_id", "best.artist_id")


def with_best_match(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add the ids of at most one song to each play, matching on any stored name of the song's artist.

    Each distinct match key is looked up in the dimensions once. A semi join avoids fan-out across artist names,
    and the final lookup contains only keys that occur in the plays. Pass `profile` to read the match keys from a
    cheaper source.
    """
    profile = plays if profile is None else profile
    match_keys = profile.select(*MATCH_KEY).filter(all_not_null(*MATCH_KEY)).distinct()
    candidates = match_keys.join(
        to_song_lookup(songs.select("song_id", "artist_id", "title", "duration")),
        ["song", "length"],
    )
    artist_names = to_song_lookup(artists.select("artist_id", "artist_name")).distinct()
    matches = candidates.join(artist_names, ["artist_id", "artist"], "left_semi")
    return lookup_join(
        plays,
        materialize(deduplicate_by_match_key(matches), "song-lookup"),
        MATCH_KEY,
        profile=profile,
    )


def assign_songplay_ids(
    plays: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign matched plays a sequential `songplay_id` by `order_by`, continuing from the highest existing id.

    Only the fact columns, `order_by` and `extra_cols` are kept. Row numbering runs concurrently with the max id query.
    """
    columns = dict.fromkeys(
        [*order_by, *PLAY_COLUMNS, "song_id", "artist_id", *extra_cols]
    )
    numbered, (max_id,) = run_concurrently(
        plays.sparkSession,
        partial(with_serial, plays.select(*columns), "songplay_id", 1, order_by),
        existing.agg(F.max("songplay_id")).first,
    )
    return numbered.withColumn("songplay_id", col("songplay_id") + (max_id or 0))
