"""Loads that run against a data directory. Each uses a scratch copy of its target and returns the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index, zeroifnull

from starmart.functions.identifiers import digits_as_id
from starmart.functions.times import WeekdayNumbering
from starmart.operators.dimensions import (
    build_daily_time_dimension,
    build_distinct_dimension,
    build_time_dimension,
)
from starmart.operators.frames import create_literal_df, all_not_null
from starmart.operators.joins import join_dimensions, lookup_join
from starmart.operators.plays import plays
from starmart.plans import lake, loads, relational, upkeep
from starmart.plans.history import build_level_history
from starmart.plans.sql_loads import load_select
from starmart.quality.gate import ValidationResult, append_valid_rows
from starmart.schemas import ARTISTS, LOAD_ID, SONGPLAYS, SONGS, TIME, USERS, Table
from starmart.sources.database import Database
from starmart.sources.datasets import (
    LOG_ORDER,
    STORED_STAR,
    TRACK_ORDER,
    read_dataset,
    read_datasets,
)
from starmart.sources.folders import read_folder, write_folder
from starmart.sources.scratch import materialize, scratch_path

SELECT_SONGS = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL"

SELECT_PLAYS = r"""
    SELECT DISTINCT timestampadd(MILLISECOND, if(ts BETWEEN -9e15 AND 9e15, ts, NULL), TIMESTAMP_NTZ '1970-01-01'),
           try_cast(userid AS bigint), song_id, artist_id, level, sessionid, location, useragent
    FROM log_events JOIN songs ON song = title
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid RLIKE r'\A[0-9]{1,18}\z'
"""

SELECT_TIME = """
    SELECT t, hour(t), day(t), weekofyear(t), month(t), year(t), dayofweek(t) - 1
    FROM (SELECT DISTINCT start_time AS t FROM songplays WHERE start_time IS NOT NULL)
"""

_ATTEMPT_COUNTS = ("offered", "null_rows", "key_rows", "orphan_rows")


def lake_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake's log load against the existing songs and return songplays joined to the time dimension."""
    events, songs = read_datasets(spark, data_dir, "log_events", "stored_songs")
    lake_dir = scratch_path(spark, "lake")
    write_folder(songs, lake_dir, lake.SONGS, lake.SONG_ORDER)
    lake.load_log(events, lake_dir)
    facts = read_folder(spark, lake_dir, lake.SONGPLAYS).drop("year", "month")
    return lookup_join(facts, read_folder(spark, lake_dir, lake.TIME), ["start_time"])


def relational_song_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge song records into the existing songs and artists, and return songs with an `inserted` flag."""
    records, songs, artists = read_datasets(
        spark, data_dir, "song_records", "stored_songs", "stored_artists"
    )
    database = Database.scratch(
        spark, {relational.SONGS: songs, relational.ARTISTS: artists}
    )
    relational.load_songs(database, records, TRACK_ORDER)
    is_inserted = col(LOAD_ID) != Database.INITIAL_LOAD
    return database.read_stored(relational.SONGS).select(
        *songs.columns, is_inserted.alias("inserted")
    )


def users_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the users table from the log events and return it."""
    events, users = read_datasets(spark, data_dir, "log_events", "stored_users")
    database = Database.scratch(spark, {USERS: users})
    loads.replace_users(database, events)
    return database.read(USERS)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users in log file order, keeping first-seen names and the latest level, and return the table."""
    events, users = read_datasets(spark, data_dir, "log_events", "stored_users")
    database = Database.scratch(spark, {USERS: users})
    loads.upsert_users(database, events, LOG_ORDER)
    return database.read(USERS)


def artists_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the distinct artists from the song records and return the artists table."""
    records, artists = read_datasets(spark, data_dir, "song_records", "stored_artists")
    database = Database.scratch(spark, {ARTISTS: artists})
    loads.append_artists(database, records)
    return database.read(ARTISTS)


def artists_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only artists with new keys and return the artists table with an `inserted` flag."""
    records, artists = read_datasets(spark, data_dir, "song_records", "stored_artists")
    table = ARTISTS.growing()
    database = Database.scratch(spark, {table: artists})
    loads.insert_missing_keys(database, table, records, TRACK_ORDER)
    is_inserted = col(LOAD_ID) != Database.INITIAL_LOAD
    return database.read_stored(table).select(
        *artists.columns, is_inserted.alias("inserted")
    )


def time_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for all plays at millisecond grain, with all three weekday numberings."""
    time_dim = build_time_dimension(
        plays(read_dataset(spark, data_dir, "log_events"), "ts"),
        WeekdayNumbering.MONDAY_0,
    )
    weekday_columns = {
        f"weekday_{numbering.value}": numbering.of(col("start_time"))
        for numbering in WeekdayNumbering
    }
    return time_dim.drop("weekday").withColumns(weekday_columns)


def time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension at daily grain, taking the hour from each day's first play in load order."""
    return build_daily_time_dimension(
        plays(read_dataset(spark, data_dir, "log_events"), "ts"), LOG_ORDER
    )


def time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the time dimension from the existing fact table and return it."""
    database = Database.scratch(spark)
    loads.rebuild_time(database, read_dataset(spark, data_dir, "stored_plays"))
    return database.read(TIME)


def fact_append_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays with sequential IDs starting after the current maximum and return the fact table."""
    events, songplays, songs, artists = read_datasets(
        spark, data_dir, "log_events", "stored_plays", "stored_songs", "stored_artists"
    )
    database = Database.scratch(spark, {SONGPLAYS: songplays})
    loads.append_plays(database, events, LOG_ORDER, songs, artists)
    return database.read(SONGPLAYS)


def late_plays_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time plays, merge late-arriving plays, and return daily counts before and after the merge."""
    play_events = loads.select_dated_plays(read_dataset(spark, data_dir, "log_events"))
    is_late = col("file_date") > col("play_date")
    database = Database.scratch(spark)

    def count_by_day(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("play_date").agg(count("*").alias(count_column))

    loads.merge_plays(database, play_events.filter(~is_late))
    counts_before = materialize(
        count_by_day(database.read(loads.PLAY_EVENTS), "events_before"), "events-before"
    )
    loads.merge_plays(database, play_events.filter(is_late))
    counts_after = count_by_day(database.read(loads.PLAY_EVENTS), "events_after")
    late_counts = count_by_day(play_events.filter(is_late), "late_rows")
    return (
        counts_before.join(counts_after, "play_date", "right")
        .join(late_counts, "play_date", "left")
        .fillna(0)
    )


def plays_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to one row per play, write it partitioned by month, and return the export."""
    export_dir = scratch_path(spark, "export")
    star_tables = read_datasets(
        spark,
        data_dir,
        "stored_plays",
        "stored_users",
        "stored_songs",
        "stored_artists",
    )
    loads.export_wide_plays(*star_tables, export_dir)
    return read_folder(spark, export_dir, loads.WIDE_PLAYS)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's subscription level, with version numbers and validity intervals."""
    return build_level_history(read_dataset(spark, data_dir, "log_events"), LOG_ORDER)


def sql_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite songs, append songplays and overwrite time via SQL; return the fact table with hour and weekday."""
    sources = {
        name: read_dataset(spark, data_dir, name)
        for name in ("log_events", "song_records")
    }
    songs, songplays = read_datasets(spark, data_dir, "stored_songs", "stored_plays")
    database = Database.scratch(spark, {SONGS: songs, SONGPLAYS: songplays})
    load_select(database, SONGS, SELECT_SONGS, sources=sources)
    load_select(database, SONGPLAYS, SELECT_PLAYS, append=True, sources=sources)
    load_select(database, TIME, SELECT_TIME)
    # The time dimension is nearly as large as the fact table. Hour and weekday are constant within a clock hour,
    # so join to a small hourly lookup instead.
    clock_hour = substring_index(col("start_time").cast("string"), ":", 1).alias(
        "clock_hour"
    )
    hour_lookup = materialize(
        database.read(TIME).select(clock_hour, "hour", "weekday").distinct(), "hours"
    )
    enriched_facts = lookup_join(
        database.read(SONGPLAYS).select("*", clock_hour), hour_lookup, ["clock_hour"]
    )
    return enriched_facts.select(*SONGPLAYS.columns, "hour", "weekday")


def constraint_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming songs and stored plays with constraints enforced, and return one audit row per attempt."""
    records, songplays, users, songs, artists = read_datasets(
        spark, data_dir, "song_records", *STORED_STAR
    )
    database = Database.scratch(spark, {USERS: users, SONGS: songs, ARTISTS: artists})
    attempts = []

    def record_attempt(table: Table, attempt: int, result: ValidationResult) -> None:
        counts = (getattr(result, name) for name in _ATTEMPT_COUNTS)
        attempts.append(
            (
                table.name,
                attempt,
                *counts,
                not result.broken,
                database.read(table).count(),
            )
        )

    append_valid_rows(
        database,
        SONGS,
        build_distinct_dimension(records, SONGS),
        partial(record_attempt, SONGS),
    )
    append_valid_rows(
        database, SONGPLAYS, songplays, partial(record_attempt, SONGPLAYS)
    )
    columns = {
        "table_name": "string",
        "attempt": "int",
        **dict.fromkeys(_ATTEMPT_COUNTS, "bigint"),
    }
    return create_literal_df(
        spark, attempts, columns | {"accepted": "boolean", "rows_after": "bigint"}
    )


def listener_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who do not appear in the log and return per-user row counts before and after."""
    events, users, songplays = read_datasets(
        spark, data_dir, "log_events", "stored_users", "stored_plays"
    )
    database = Database.scratch(spark, {USERS: users, SONGPLAYS: songplays})
    counts_before = materialize(
        upkeep.count_rows_per_listener(users_before=users, plays_before=songplays),
        "listeners",
    )
    active_users = (
        events.select("userid")
        .distinct()
        .select(digits_as_id(col("userid")).alias("user_id"))
    )
    upkeep.erase_listeners(
        database, counts_before.join(active_users, "user_id", "left_anti")
    )
    counts_after = upkeep.count_rows_per_listener(
        users_after=database.read(USERS), plays_after=database.read(SONGPLAYS)
    )
    count_columns = (
        zeroifnull(name).alias(name)
        for name in ("users_before", "users_after", "plays_before", "plays_after")
    )
    joined = counts_before.join(
        counts_after, counts_before.user_id.eqNullSafe(counts_after.user_id), "left"
    )
    return joined.select(
        counts_before.user_id,
        (~all_not_null("users_after")).alias("erased"),
        *count_columns,
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the star schema and return each play with its artist and its count of foreign keys to placeholder rows."""
    star_tables = {
        table: read_dataset(spark, data_dir, name)
        for name, table in STORED_STAR.items()
    }
    database = Database.scratch(spark, star_tables)
    added_keys = {
        key: df.withColumn(f"added_{key}", lit(1))
        for key, df in upkeep.repair_star(database).items()
    }
    artists = database.read(ARTISTS).join(added_keys["artist_id"], "artist_id", "left")
    facts = database.read(SONGPLAYS).select("songplay_id", *added_keys)
    placeholder_count = sum(zeroifnull(f"added_{key}") for key in added_keys).alias(
        "placeholders"
    )
    enriched_facts = join_dimensions(facts, added_keys | {"artist_id": artists})
    return enriched_facts.select(
        *facts.columns, "artist_name", "artist_location", placeholder_count
    )
