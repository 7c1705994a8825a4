"""Incrementally ingest new files from the landing directories into the star schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.times import WeekdayNumbering
from starmart.operators.dimensions import with_calendar
from starmart.operators.facts import MATCH_KEY, PLAY_COLUMNS, with_best_match
from starmart.operators.frames import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.merge import first_per_key, select_new_rows, upsert
from starmart.operators.plays import listener_plays
from starmart.plans.relational import SONG_REQUIRED
from starmart.schemas import DEFAULT_SHARDS, LOAD_ID, LOG_FIELDS, SONG_FIELDS, Table
from starmart.session import run_concurrently
from starmart.sources import landing, storage
from starmart.sources.database import Database
from starmart.sources.file_tree import glob_base_path
from starmart.sources.folders import in_partitions, collect_partitions
from starmart.sources.json_lines import accepted, parse_lines
from starmart.sources.landing import READING_ORDER
from starmart.sources.scratch import materialize, transient_scratch, unique_token
from starmart.streaming.arrivals import iter_file_batches, watch_files
from starmart.streaming.runner import run_available_now

SONGS = schemas.SONGS.with_columns(path="string").growing()
ARTISTS = schemas.ARTISTS.with_columns(path="string").growing()
SONGPLAYS = (
    schemas.SONGPLAYS.without_key()
    .with_columns(path="string", line_no="bigint")
    .growing()
)
USERS = schemas.USERS.sharded(["user_id"])
TIME = (
    schemas.TIME.partitioned(year="int", month="int", day="int")
    .growing()
    .sorted("start_time")
)

# Tracks ingested files. Each is recorded in the same commit as its rows, since a micro-batch may span several commits.
INGESTED_FILES = Table("ingested_files", {"location": "string"}).growing()

ChangeBuilder = Callable[[DataFrame, str], dict[Table, DataFrame]]


def _run_ingest_stream(
    database: Database,
    job_name: str,
    source_dir: str,
    fields: Mapping[str, str],
    tables: Sequence[Table],
    build_changes: ChangeBuilder,
    files_per_batch: int | None,
) -> None:
    """Parse each batch of new files and commit the output of `build_changes`. The first table must store `path`."""
    spark = database.spark
    delivery = landing.Delivery(database.spark, source_dir)

    def parse_and_build_changes(
        lines_df: DataFrame, load_id: str
    ) -> dict[Table, DataFrame]:
        return build_changes(
            landing.materialize_scan(parse_lines(lines_df, fields)), load_id
        )

    def load_lines(batch_df: DataFrame, load_id: str) -> None:
        database.commit(
            parse_and_build_changes(landing.with_position(batch_df), load_id), load_id
        )

    def load_files(batch_df: DataFrame, batch_id: str) -> None:
        ingested_df = database.read_stored(INGESTED_FILES).filter(
            col(LOAD_ID).startswith(f"{batch_id}_")
        )
        pending_df = materialize(
            batch_df.join(ingested_df, "location", "left_anti"), "unread"
        )
        for files_df in (
            ()
            if pending_df.isEmpty()
            else iter_file_batches(pending_df, files_per_batch)
        ):
            with transient_scratch():
                load_id = f"{batch_id}_{unique_token()}"
                database.commit(
                    parse_and_build_changes(delivery.lines_of(files_df), load_id)
                    | {INGESTED_FILES: files_df},
                    load_id,
                )

    journal_job_name = f"{job_name}_files"
    journal_dir = database.checkpoint_folder(f"{job_name}_journal")
    if not storage.exists(spark, journal_dir) and not delivery.tasks_can_reach():
        with landing.tune_for_small_files(spark):
            run_available_now(
                landing.read_line_stream(spark, source_dir, files_per_batch),
                database,
                job_name,
                tables,
                load_lines,
            )
        return
    if not storage.exists(spark, glob_base_path(source_dir)):
        raise FileNotFoundError(f"{source_dir} does not exist")
    with transient_scratch():
        listing_df = delivery.files()
        if storage.exists(spark, database.checkpoint_folder(job_name)):
            # Skip files already loaded by a stream without a journal. Rereading files that produced no rows is a no-op.
            database.open_tables(*tables)
            listing_df = listing_df.join(
                database.read(tables[0]).select("path").distinct(), "path", "left_anti"
            )
        stream_df = watch_files(listing_df, journal_dir)
    run_available_now(
        stream_df, database, journal_job_name, [*tables, INGESTED_FILES], load_files
    )


def _build_catalog_upsert(
    database: Database, table: Table, records: DataFrame, load_id: str
) -> DataFrame:
    """Return inserted rows in this load's partition, plus a full rewrite of each partition that has an updated row."""
    existing_df = database.read_stored(table)
    existing_keys_df = existing_df.select(
        table.key, LOAD_ID, col("path").alias("stored_path")
    )
    upserts_df = materialize(
        first_per_key(
            records.select(*existing_df.drop("path", LOAD_ID).columns, *READING_ORDER),
            [table.key],
            READING_ORDER,
        )
        .join(existing_keys_df, table.key, "left")
        .filter(~all_not_null("stored_path") | (col("path") < col("stored_path")))
        .select(*existing_df.columns),
        "winners",
    )
    affected_partitions_df = existing_df.filter(
        in_partitions(collect_partitions(upserts_df, LOAD_ID))
    )
    return affected_partitions_df.join(upserts_df, table.key, "left_anti").unionByName(
        upserts_df.fillna({LOAD_ID: load_id})
    )


def ingest_catalog(
    database: Database, song_dir: str, files_per_batch: int | None = None
) -> None:
    """Upsert songs and artists, keeping the first complete record per key, ordered by path and then line.

    Rows store their source path, so a late-arriving record with an earlier path replaces the existing row.
    All other rows are unchanged.
    """
    tables = (SONGS, ARTISTS)

    def build_changes(lines_df: DataFrame, load_id: str) -> dict[Table, DataFrame]:
        valid_df = accepted(lines_df).filter(all_not_null(*SONG_REQUIRED))
        upsert_builders = (
            partial(_build_catalog_upsert, database, table, valid_df, load_id)
            for table in tables
        )
        return dict(
            zip(tables, run_concurrently(database.spark, *upsert_builders), strict=True)
        )

    _run_ingest_stream(
        database,
        "ingest_catalog",
        song_dir,
        SONG_FIELDS,
        tables,
        build_changes,
        files_per_batch,
    )


def read_songs_with_artist_names(database: Database) -> DataFrame:
    """Return the ingested songs joined with `artist_name` from the artists table."""
    artist_names_df = database.read(ARTISTS).select("artist_id", "artist_name")
    return lookup_join(database.read(SONGS), artist_names_df, ["artist_id"]).select(
        *schemas.SONGS.columns, "artist_name"
    )


def ingest_plays(
    database: Database,
    log_dir: str,
    songs_df: DataFrame,
    artists_df: DataFrame,
    files_per_batch: int | None = None,
    num_shards: int = DEFAULT_SHARDS,
) -> None:
    """Append plays from new log files to the fact table, upsert users, and add new start times to the time dimension.

    Each batch rewrites only the shards that contain its users and reads only the time partitions for its own dates.
    """
    users_table = replace(USERS, shards=num_shards)

    def build_changes(lines_df: DataFrame, load_id: str) -> dict[Table, DataFrame]:
        plays_df = listener_plays(accepted(lines_df))
        start_times_df = plays_df.filter(all_not_null("start_time")).select(
            "start_time"
        )

        def match_songs() -> DataFrame:
            return with_best_match(
                plays_df.select(*READING_ORDER, *PLAY_COLUMNS, *MATCH_KEY),
                songs_df,
                artists_df,
            )

        def upsert_users() -> DataFrame:
            return upsert(
                database.read_matching(users_table, plays_df),
                plays_df,
                "user_id",
                READING_ORDER,
                ["level"],
            )

        def build_new_time_rows() -> DataFrame:
            existing_times_df = database.read_matching(
                TIME, with_calendar(start_times_df, WeekdayNumbering.MONDAY_0)
            )
            return with_calendar(
                select_new_rows(start_times_df, existing_times_df),
                WeekdayNumbering.MONDAY_0,
            )

        split_stats, facts_df, users_df, time_df = run_concurrently(
            database.spark,
            partial(landing.SplitStats, lines_df),
            match_songs,
            upsert_users,
            build_new_time_rows,
        )
        return {
            SONGPLAYS: split_stats.numbered(facts_df),
            users_table: users_df,
            TIME: time_df,
        }

    _run_ingest_stream(
        database,
        "ingest_plays",
        log_dir,
        LOG_FIELDS,
        (SONGPLAYS, users_table, TIME),
        build_changes,
        files_per_batch,
    )
