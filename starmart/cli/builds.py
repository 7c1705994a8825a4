"""CLI commands that write data: batch builds, streaming jobs and table maintenance."""

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from starmart.cli.options import (
    add_command,
    database,
    database_arguments,
    landing_argument,
    load_database,
    source_arguments,
    sources,
    star_arguments,
    load_tables_by_name,
)
from starmart.layout.partitions import ROWS_PER_FILE, compact
from starmart.plans import lake, progress, relational, snapshot, upkeep, warehouse
from starmart.plans.scheduled import ScheduledLoad
from starmart.plans.sql_loads import load_select
from starmart.schemas import DEFAULT_SHARDS, STAR_TABLES
from starmart.sources.staging import SourceConfig
from starmart.streaming import dedup, ingest, matches, spells, totals, users
from starmart.streaming.runner import read_dataset_stream

EVENT_STREAMS = {
    "unique-events": dedup.stage_unique_events,
    "users": users.track_users,
    "hourly-activity": totals.track_hourly_activity,
    "daily-chart": totals.track_daily_chart,
    "spells": spells.track_spells,
}

STAGING_TASKS = {
    "stage-events": ScheduledLoad.stage_events,
    "stage-songs": ScheduledLoad.stage_songs,
}
TABLE_TASKS = {
    "create": ScheduledLoad.create_tables,
    "fact": ScheduledLoad.load_fact,
    "dimensions": ScheduledLoad.load_dimensions,
    "quality": ScheduledLoad.check_quality,
}


def _build_lake(spark: SparkSession, options: Namespace) -> None:
    """Build the data lake as five write-once Parquet tables."""
    source_config = SourceConfig.below(options.landing_dir)
    if options.only == "songs":
        lake.load_song_folder(
            spark, source_config.song_dir, options.lake_dir, options.folder_per_artist
        )
    elif options.only == "log":
        lake.load_log_folder(spark, source_config.log_dir, options.lake_dir)
    else:
        lake.build_lake(
            spark, options.landing_dir, options.lake_dir, options.folder_per_artist
        )


def _extend_lake(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new rows into the data lake from log files matching a glob."""
    lake.extend_lake(spark, options.log_pattern, options.lake_dir)


def _stage_sources(spark: SparkSession, options: Namespace) -> None:
    """Stage the log and song sources in batches, reporting progress after each commit."""
    progress.stage_in_batches(
        database(spark, options), sources(spark, options), options.files_per_commit
    )


def _load_table(spark: SparkSession, options: Namespace) -> None:
    """Overwrite or append to a table with the result of a SELECT over the database's tables."""
    db = load_database(spark, options)
    tables = {table.name: table for table in (*STAR_TABLES, *db.stored_tables())}
    if options.table not in tables:
        raise ValueError(
            f"there is no table {options.table!r}; choose from {', '.join(sorted(tables))}"
        )
    load_select(
        db,
        tables[options.table],
        options.statement,
        options.append,
        enforce_constraints=options.enforce,
    )


def _erase_users(spark: SparkSession, options: Namespace) -> None:
    """Delete users from all tables and print the paths of older versions that must be removed manually."""
    for path in upkeep.erase_listeners(
        load_database(spark, options), spark.read.parquet(options.listeners)
    ):
        print(path)


def _repair_star(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the star schema's plays and keys and restore referential integrity."""
    for key, placeholders_df in upkeep.repair_star(
        load_database(spark, options)
    ).items():
        print(f"{key}: {placeholders_df.count()} placeholders added")


def _build_relational_star(spark: SparkSession, options: Namespace) -> None:
    """Build or incrementally update the star schema with key constraints."""
    load_fn = (
        relational.update_relational if options.resume else relational.build_relational
    )
    load_fn(database(spark, options), options.landing_dir, options.files_per_commit)


def _rebuild_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse through its staging tables."""
    warehouse.build_warehouse(
        database(spark, options), sources(spark, options), options.slices
    )


def _run_scheduled_load(spark: SparkSession, options: Namespace) -> None:
    """Run the hourly load once, or one of its tasks."""
    job = ScheduledLoad(database(spark, options), options.retries, options.retry_delay)
    if options.task in STAGING_TASKS:
        STAGING_TASKS[options.task](job, sources(spark, options))
    elif options.task in TABLE_TASKS:
        TABLE_TASKS[options.task](job)
    else:
        job.run(sources(spark, options))


def _reset_database(spark: SparkSession, options: Namespace) -> None:
    """Drop a database's tables and create empty staging and star schema tables."""
    warehouse.reset_schema(database(spark, options))


def _ingest_new_files(spark: SparkSession, options: Namespace) -> None:
    """Load the song and log files that arrived since the last run, each exactly once."""
    db = database(spark, options)
    source_config = SourceConfig.below(options.landing_dir)
    ingest.ingest_catalog(db, source_config.song_dir, options.files_per_batch)
    songs_df = db.read(ingest.SONGS)
    artists_df = db.read(ingest.ARTISTS)
    ingest.ingest_plays(
        db,
        source_config.log_dir,
        songs_df,
        artists_df,
        options.files_per_batch,
        options.shards,
    )


def _run_event_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table from the Parquet event files that arrived since the last run."""
    events_df = read_dataset_stream(
        spark, options.events_dir, "log_events", options.files_per_batch
    )
    layout_kwargs = {"shards": options.shards} if options.table == "spells" else {}
    EVENT_STREAMS[options.table](database(spark, options), events_df, **layout_kwargs)


def _run_match_stream(spark: SparkSession, options: Namespace) -> None:
    """Join the Parquet streams of events and song records, regardless of arrival order."""
    events_df = read_dataset_stream(
        spark, options.events_dir, "log_events", options.files_per_batch
    )
    song_records_df = read_dataset_stream(
        spark, options.records_dir, "song_records", options.files_per_batch
    )
    matches.match_streams(
        database(spark, options), events_df, song_records_df, options.shards
    )


def _compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in a database's partitioned tables."""
    db = load_database(spark, options)
    for table in db.stored_tables():
        if table.partition_by:
            print(
                f"{table.name}: {compact(db, table, options.rows_per_file)} partitions rewritten"
            )


def _write_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Snapshot a landing directory and an existing star schema into a data directory for the built-in queries."""
    tables = load_tables_by_name(spark, options)
    snapshot.snapshot_sources(
        spark, SourceConfig.below(options.landing_dir), options.data_dir
    )
    snapshot.snapshot_star(tables, options.data_dir)


def _add_build_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "lake", _build_lake, landing_argument)
    parser.add_argument("lake_dir", help="the folder to write the five tables to")
    parser.add_argument(
        "--only", choices=["songs", "log"], help="run one of the two stages"
    )
    parser.add_argument(
        "--folder-per-artist",
        action="store_true",
        help="partition songs by artist within each year",
    )

    parser = add_command(subparsers, "extend-lake", _extend_lake)
    parser.add_argument(
        "log_pattern", help="a glob for the whole paths of the log files"
    )
    parser.add_argument("lake_dir", help="the lake's folder")

    parser = add_command(
        subparsers, "stage", _stage_sources, source_arguments, database_arguments
    )
    parser.add_argument(
        "--files-per-commit", type=int, default=progress.FILES_PER_COMMIT, metavar="N"
    )

    parser = add_command(subparsers, "load", _load_table, database_arguments)
    parser.add_argument(
        "table", help="a table of the database, or a star table that it lacks"
    )
    parser.add_argument(
        "statement", help="a SELECT whose columns fill the table by position"
    )
    parser.add_argument("--append", action="store_true", help="keep the stored rows")
    parser.add_argument(
        "--enforce",
        action="store_true",
        help="load nothing if a row breaks one of the constraints",
    )

    parser = add_command(
        subparsers,
        "relational",
        _build_relational_star,
        landing_argument,
        database_arguments,
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables and skip finished log files",
    )
    parser.add_argument(
        "--files-per-commit",
        type=int,
        metavar="N",
        help="commit after every N log files",
    )

    parser = add_command(
        subparsers,
        "warehouse",
        _rebuild_warehouse,
        source_arguments,
        database_arguments,
    )
    parser.add_argument(
        "--slices", type=int, metavar="N", help="buckets per distributed table"
    )

    parser = add_command(
        subparsers,
        "scheduled",
        _run_scheduled_load,
        source_arguments,
        database_arguments,
    )
    parser.add_argument(
        "--task",
        choices=[*STAGING_TASKS, *TABLE_TASKS],
        help="run one task, without retries",
    )
    parser.add_argument(
        "--retries", type=int, default=ScheduledLoad.retries, metavar="N"
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=ScheduledLoad.retry_delay_seconds,
        metavar="SECONDS",
    )


def _add_stream_commands(subparsers: Action) -> None:
    ingest_parser = add_command(
        subparsers, "ingest", _ingest_new_files, landing_argument, database_arguments
    )
    track_parser = add_command(
        subparsers, "track", _run_event_stream, database_arguments
    )
    track_parser.add_argument("table", choices=EVENT_STREAMS)
    match_parser = add_command(
        subparsers, "match", _run_match_stream, database_arguments
    )
    for parser in (track_parser, match_parser):
        parser.add_argument(
            "events_dir", help="a folder of files with the columns of log_events"
        )
    match_parser.add_argument(
        "records_dir", help="a folder of files with the columns of song_records"
    )
    for parser in (ingest_parser, track_parser, match_parser):
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="commit after every N files",
        )
        parser.add_argument(
            "--shards",
            type=int,
            default=DEFAULT_SHARDS,
            metavar="N",
            help="folders of keyed tables",
        )


def _add_maintenance_commands(subparsers: Action) -> None:
    add_command(subparsers, "reset", _reset_database, database_arguments)
    add_command(subparsers, "repair", _repair_star, database_arguments)

    parser = add_command(subparsers, "erase", _erase_users, database_arguments)
    parser.add_argument(
        "listeners", help="Parquet with the user_id of each listener to erase"
    )

    parser = add_command(subparsers, "compact", _compact_tables, database_arguments)
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="N")

    parser = add_command(
        subparsers, "snapshot", _write_snapshot, landing_argument, star_arguments
    )
    parser.add_argument("data_dir", help="the data folder to write")


def add_commands(subparsers: Action) -> None:
    """Register the build, streaming and maintenance commands."""
    _add_build_commands(subparsers)
    _add_stream_commands(subparsers)
    _add_maintenance_commands(subparsers)
