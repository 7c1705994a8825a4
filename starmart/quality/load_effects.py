"""Load impact audits: key collisions, numeric precision loss, dropped rows and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from starmart.functions.identifiers import hash_key
from starmart.functions.numbers import nearest_whole, total, truncate_whole
from starmart.functions.times import whole_second
from starmart.operators.facts import to_song_lookup, join_distinct_on_title
from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.plays import is_play
from starmart.schemas import EVENT_COLUMNS
from starmart.sources.scratch import materialize

# The song catalogue's fractional columns, keyed by the alias used in reports.
FRACTIONAL_COLUMNS = {
    "duration": "duration",
    "latitude": "artist_latitude",
    "longitude": "artist_longitude",
}

# The log fields included in a title-matched fact row.
FACT_FIELDS = ("ts", "userid", "level", "sessionid", "location", "useragent")


def find_key_collisions(events: DataFrame) -> DataFrame:
    """Return hashed fact keys shared by multiple plays; `distinct_events` is 1 if the plays are exact duplicates."""
    event_counts = (
        events.filter(is_play() & all_not_null("ts", "sessionid"))
        .groupBy(*EVENT_COLUMNS)
        .count()
    )
    key_counts = event_counts.groupBy(
        col("sessionid").alias("session_id"),
        whole_second(col("ts")).alias("start_time"),
    ).agg(F.sum("count").alias("play_rows"), count("*").alias("distinct_events"))
    key = hash_key(col("session_id"), col("start_time"))
    return key_counts.filter(col("play_rows") > 1).select(key.alias("songplay_id"), "*")


def audit_numeric_narrowing(song_records: DataFrame) -> DataFrame:
    """Return each track's truncated and rounded duration and coordinates, plus its single-precision duration."""
    return (
        song_records.select("track_id", *FRACTIONAL_COLUMNS.values())
        .distinct()
        .select(
            "track_id",
            *(
                truncate_whole(col(column)).alias(f"{name}_whole")
                for name, column in FRACTIONAL_COLUMNS.items()
            ),
            *(
                nearest_whole(col(column)).alias(f"{name}_rounded")
                for name, column in FRACTIONAL_COLUMNS.items()
            ),
            col("duration").cast("float").alias("duration_real"),
        )
    )


def _count_title_entries(song_records: DataFrame) -> DataFrame:
    """Count `records` per title and song/artist ID pair; `is_shared` flags pairs that appear under multiple titles."""
    ids = struct("song_id", "artist_id").alias("ids")
    entries = (
        to_song_lookup(song_records)
        .filter(all_not_null("song"))
        .groupBy("song", ids)
        .agg(count("*").alias("records"))
    )
    shared_flags = entries.groupBy("ids").agg((count("*") > 1).alias("is_shared"))
    return materialize(
        lookup_join(entries, shared_flags, ["ids"], "inner"), "title-entries"
    )


def reconcile_title_match(
    events: DataFrame, song_records: DataFrame, file_column: str
) -> DataFrame:
    """Reconcile each log file with its title-matched fact rows: filtered, unmatched, joined and deduplicated counts.

    Join cardinality is computed by multiplying counts. Only IDs that appear under multiple titles are actually joined
    to plays, since only they can produce the same fact row twice.
    """
    entries = _count_title_entries(song_records)
    unshared_count = count_if(~col("is_shared")).alias("own")
    title_counts = entries.groupBy("song").agg(
        F.sum("records").alias("records"), unshared_count
    )
    play_events = events.filter(is_play()).select(file_column, "song", *FACT_FIELDS)
    play_counts = (
        play_events.groupBy(*play_events.columns)
        .count()
        .groupBy(file_column, "song")
        .agg(F.sum("count").alias("plays"), count("*").alias("distinct_plays"))
    )
    match_counts = play_counts.join(title_counts, "song", "left").select(
        file_column,
        "plays",
        when(~all_not_null("records"), col("plays")).alias("unmatched_plays"),
        (col("plays") * col("records")).alias("pairs"),
        (col("distinct_plays") * col("own")).alias("fact_rows"),
    )
    shared_matches = join_distinct_on_title(
        play_events, entries.filter("is_shared").select("song", "ids")
    )
    shared_fact_rows = shared_matches.select(file_column, lit(1).alias("fact_rows"))
    input_rows = events.select(file_column, lit(1).alias("rows_read"))
    return (
        union_by_name([input_rows, match_counts, shared_fact_rows])
        .groupBy(file_column)
        .agg(
            total("rows_read").alias("rows_read"),
            (total("rows_read") - total("plays")).alias("other_rows"),
            *(
                total(name).alias(name)
                for name in ("plays", "unmatched_plays", "pairs", "fact_rows")
            ),
        )
    )
