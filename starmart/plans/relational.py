"""Relational star schema load with unique dimension keys, sequential fact IDs and referential integrity.

Songs and artists keep the first record per key. Users keep their first-seen names and take the last loaded level.
The time dimension is keyed by date. Each play matches at most one song on title, artist name and duration, and
unmatched plays are kept. Each load is a single commit that also records the processed files, so a restart skips them.
Files are identified by full path, regardless of which parent directory is passed to the load.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart import schemas
from starmart.functions.numbers import total
from starmart.operators.dimensions import build_daily_time_dimension
from starmart.operators.facts import (
    MATCH_KEY,
    PLAY_COLUMNS,
    assign_songplay_ids,
    with_best_match,
)
from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.merge import select_rows_to_insert, upsert
from starmart.operators.plays import STAR_COLUMN_NAMES, is_play, with_star_columns
from starmart.schemas import EVENT_COLUMNS, LOG_FIELDS, SONG_FIELDS, USERS, Table
from starmart.session import run_concurrently
from starmart.sources import landing
from starmart.sources.database import Database
from starmart.sources.json_lines import accepted, parse_lines, rejected
from starmart.sources.landing import READING_ORDER
from starmart.sources.scratch import transient_scratch

log = logging.getLogger(__name__)

SONGS = schemas.SONGS.growing()
ARTISTS = schemas.ARTISTS.growing()
TIME = schemas.TIME.with_columns(start_time="date").growing()
SONGPLAYS = schemas.SONGPLAYS.with_columns(start_time="date").growing()

# Song records and plays with a null in any of these columns are quarantined.
SONG_REQUIRED = ("song_id", "title", "artist_id", "artist_name", "duration")
PLAY_REQUIRED = ("start_time", "user_id", "first_name", "last_name")

REJECTED_LINES = schemas.REJECTED_LINES.growing()
REJECTED_SONGS = Table("rejected_songs", SONG_FIELDS).growing()
REJECTED_PLAYS = Table(
    "rejected_plays",
    {
        "path": "string",
        **{
            STAR_COLUMN_NAMES.get(name, name): dtype
            for name, dtype in EVENT_COLUMNS.items()
        },
    },
).growing()

FILE_COUNTS = (
    "rows_read",
    "plays_loaded",
    "plays_rejected",
    "plays_matched",
    "new_users",
    "new_days",
)
LOADED_FILES = Table(
    "loaded_files", {"path": "string", **dict.fromkeys(FILE_COUNTS, "bigint")}
).growing()

CATALOG_TABLES = (SONGS, ARTISTS, REJECTED_SONGS, REJECTED_LINES)
TABLES = (*CATALOG_TABLES, USERS, TIME, SONGPLAYS, REJECTED_PLAYS, LOADED_FILES)

TableChanges = dict[Table, DataFrame]


@dataclass(frozen=True)
class FolderReport:
    """Counts of the data files found in a directory and the non-empty files processed by this run."""

    folder: str
    found: int
    processed: int


def _build_rejected_line_changes(
    database: Database, lines: DataFrame | None
) -> TableChanges:
    """Build the change that quarantines invalid rows of the parsed, numbered `lines`, skipping earlier rejects."""
    if lines is None:
        return {}
    invalid_lines = rejected(lines).select(*schemas.REJECTED_LINES.columns)
    return {REJECTED_LINES: invalid_lines.subtract(database.read(REJECTED_LINES))}


def load_songs(
    database: Database,
    records: DataFrame,
    order: Sequence[str],
    lines: DataFrame | None = None,
) -> None:
    """Insert songs and artists with new keys, using the first valid record per key by `order`.

    Records missing required values are quarantined, as are invalid rows of the numbered source `lines`, if given.
    The load is idempotent: reloading the same input adds no rows to any table.
    """
    database.open_tables(*CATALOG_TABLES)
    is_valid = all_not_null(*SONG_REQUIRED)
    changes = {
        table: select_rows_to_insert(
            database.read(table), records.filter(is_valid), table.key, order
        )
        for table in (SONGS, ARTISTS)
    }
    changes[REJECTED_SONGS] = (
        records.filter(~is_valid)
        .select(*SONG_FIELDS)
        .subtract(database.read(REJECTED_SONGS))
    )
    database.commit(changes | _build_rejected_line_changes(database, lines))


def _audit_input_files(
    database: Database, events: DataFrame, lines: DataFrame | None
) -> tuple[DataFrame, TableChanges]:
    """Return partial counts per file, even if its `lines` yielded no events, and the rejected-line changes."""
    is_valid = all_not_null(*PLAY_REQUIRED)
    count_conditions = {
        "rows_read": lit(True) if lines is None else col("reason").isNull(),
        "plays_loaded": is_play() & is_valid,
        "plays_rejected": is_play() & ~is_valid,
    }
    count_columns = {
        name: condition.cast("long") for name, condition in count_conditions.items()
    }
    if lines is None:
        return events.withColumns(count_columns).select("path", *count_columns), {}
    split_stats = landing.SplitStats(with_star_columns(lines), **count_columns)
    return split_stats.summary.select(
        "path", *count_columns
    ), _build_rejected_line_changes(database, split_stats.numbered(lines))


def _build_fact_rows(
    database: Database, plays: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Match valid plays to songs and assign IDs, keeping the columns needed for the users and time dimensions."""
    passthrough_columns = ["play_date", *USERS.columns]
    projected_plays = plays.select(
        *dict.fromkeys([*order, *PLAY_COLUMNS, *MATCH_KEY, *passthrough_columns])
    )
    enriched_plays = with_best_match(
        projected_plays, database.read(SONGS), database.read(ARTISTS)
    )
    return assign_songplay_ids(
        enriched_plays, database.read(SONGPLAYS), order, passthrough_columns
    )


def _compute_file_counts(
    database: Database, input_counts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute the audit counts for each file from `input_counts` and a single pass over the fact rows."""
    keys = ("path", "user_id", "play_date")
    grouped = facts.withColumn("file", col("path")).groupingSets(
        [[key] for key in keys], *keys
    )
    key_stats = grouped.agg(
        F.min("file").alias("file"), count("song_id").alias("matched")
    )
    existing_dates = database.read(TIME).select(col("start_time").alias("play_date"))
    new_key_stats = key_stats.join(existing_dates, "play_date", "left_anti").join(
        database.read(USERS), "user_id", "left_anti"
    )
    load_counts = new_key_stats.select(
        when(all_not_null("path"), col("matched")).alias("plays_matched"),
        all_not_null("user_id").cast("long").alias("new_users"),
        all_not_null("play_date").cast("long").alias("new_days"),
        col("file").alias("path"),
    )
    return (
        union_by_name([input_counts, load_counts])
        .groupBy("path")
        .agg(*(total(name).alias(name) for name in FILE_COUNTS))
    )


@transient_scratch()
def _load_files(
    database: Database,
    events: DataFrame,
    order: Sequence[str],
    lines: DataFrame | None = None,
) -> int:
    """Commit the events from a batch of whole files and return the number of files loaded."""
    events = with_star_columns(events)
    play_events = events.filter(is_play())
    is_valid = all_not_null(*PLAY_REQUIRED)
    facts, (input_counts, rejected_line_changes) = run_concurrently(
        database.spark,
        partial(_build_fact_rows, database, play_events.filter(is_valid), order),
        partial(_audit_input_files, database, events, lines),
    )
    time_dim = build_daily_time_dimension(facts, ["songplay_id"])
    observation = Observation()
    changes = {
        SONGPLAYS: facts,
        USERS: upsert(
            database.read(USERS), facts, "user_id", ["songplay_id"], ["level"]
        ),
        TIME: time_dim.join(database.read(TIME), "start_time", "left_anti"),
        REJECTED_PLAYS: play_events.filter(~is_valid),
        LOADED_FILES: _compute_file_counts(database, input_counts, facts).observe(
            observation, count("*").alias("files")
        ),
    }
    database.commit(changes | rejected_line_changes)
    return observation.get["files"]


def _exclude_loaded_files(database: Database, df: DataFrame) -> DataFrame:
    if not database.partitions(LOADED_FILES.name):
        return df
    return lookup_join(
        df, database.read(LOADED_FILES).select("path"), ["path"], "left_anti"
    )


def _iter_pending_batches(
    database: Database, df: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield the rows of up to `batch_size` pending files at a time. The caller must commit each batch to advance."""
    paths = df.select("path").distinct()
    while (
        last_path := _exclude_loaded_files(database, paths)
        .orderBy("path")
        .limit(batch_size)
        .agg(F.max("path"))
        .first()[0]
    ):
        yield _exclude_loaded_files(database, df.filter(col("path") <= last_path))


def load_log(
    database: Database, events: DataFrame, files_per_commit: int | None = None
) -> None:
    """Load events from files that have not been loaded yet, ordered by `path` and `line_no`.

    By default, all pending files are loaded in one commit. `files_per_commit` limits the work lost if a long backfill
    is interrupted; the final table contents are the same either way.
    """
    database.open_tables(*TABLES)
    batches = (
        _iter_pending_batches(database, events, files_per_commit)
        if files_per_commit
        else [_exclude_loaded_files(database, events)]
    )
    for batch in batches:
        _load_files(database, batch, ["path", "line_no"])


def _build_folder_report(
    folder: str, files_found: int, files_processed: int
) -> FolderReport:
    log.info("%s: %d files found, %d processed", folder, files_found, files_processed)
    return FolderReport(folder, files_found, files_processed)


@transient_scratch()
def load_song_folder(database: Database, folder: str) -> FolderReport:
    """Load the song files under a directory."""
    delivery = landing.Delivery(database.spark, folder, full_paths=True)
    lines = landing.materialize_scan(parse_lines(delivery.lines(), SONG_FIELDS))
    split_stats = landing.SplitStats(lines)
    load_songs(database, accepted(lines), READING_ORDER, split_stats.numbered(lines))
    return _build_folder_report(folder, delivery.count_files(), split_stats.n_files)


def _find_resume_path(database: Database, delivery: landing.Delivery) -> str | None:
    """Return the path to resume from. Log files that sort before it are already loaded, so a restart can skip them."""
    if not database.partitions(LOADED_FILES.name):
        return None
    files = delivery.filled_paths()
    return (
        _exclude_loaded_files(database, files).agg(F.min("path")).first()[0]
        or files.agg(F.max("path")).first()[0]
    )


def _read_log_folder(database: Database, folder: str) -> tuple[DataFrame, FolderReport]:
    """Parse the pending log files under a directory and return their lines with the initial report."""
    delivery = landing.Delivery(database.spark, folder, full_paths=True)
    report = _build_folder_report(folder, delivery.count_files(), 0)
    raw_lines = delivery.lines(_find_resume_path(database, delivery))
    return (
        landing.materialize_scan(
            parse_lines(_exclude_loaded_files(database, raw_lines), LOG_FIELDS)
        ),
        report,
    )


def _load_lines(
    database: Database,
    lines: DataFrame,
    report: FolderReport,
    files_per_commit: int | None,
) -> FolderReport:
    for batch in (
        _iter_pending_batches(database, lines, files_per_commit)
        if files_per_commit
        else [lines]
    ):
        file_count = _load_files(database, accepted(batch), READING_ORDER, batch)
        report = _build_folder_report(
            report.folder, report.found, report.processed + file_count
        )
    return report


@transient_scratch()
def load_log_folder(
    database: Database, folder: str, files_per_commit: int | None = None
) -> FolderReport:
    """Load the pending log files under a directory, logging progress after each commit."""
    database.open_tables(*TABLES)
    return _load_lines(database, *_read_log_folder(database, folder), files_per_commit)


@transient_scratch()
def update_relational(
    database: Database, input_dir: str, files_per_commit: int | None = None
) -> list[FolderReport]:
    """Incrementally load a landing directory into the star schema.

    Log files are parsed concurrently with the song load, but loaded after it so that plays can match the new songs.
    """
    database.open_tables(*TABLES)
    with landing.tune_for_small_files(database.spark):
        song_report, (lines, log_report) = run_concurrently(
            database.spark,
            partial(load_song_folder, database, f"{input_dir}/{landing.SONG_FOLDER}"),
            partial(_read_log_folder, database, f"{input_dir}/{landing.LOG_FOLDER}"),
        )
    return [song_report, _load_lines(database, lines, log_report, files_per_commit)]


def build_relational(
    database: Database, input_dir: str, files_per_commit: int | None = None
) -> list[FolderReport]:
    """Recreate the database and load a landing directory into it."""
    database.reset(*TABLES)
    return update_relational(database, input_dir, files_per_commit)
