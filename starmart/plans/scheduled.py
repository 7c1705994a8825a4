"""Hourly pipeline: create tables, stage sources, load the fact table and dimensions, and run quality checks.

Staging stores numbers as integral values, so plays join to songs on title, artist name and duration in whole seconds.
Each match produces a fact row, keyed by a hash of the session ID and the timestamp truncated to seconds. The fact
table is append-only and the dimensions are overwritten. Every task is idempotent, so a run can be retried here or
task by task from any scheduler.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from starmart import schemas
from starmart.functions.identifiers import hash_key
from starmart.functions.numbers import INTEGRAL_DECIMAL_TYPE
from starmart.functions.times import WeekdayNumbering, whole_second
from starmart.operators.dimensions import build_distinct_dimension, with_calendar
from starmart.operators.facts import MATCH_KEY, PLAY_COLUMNS, with_all_matches
from starmart.operators.frames import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.plays import is_play
from starmart.quality.constraints import enforce, check_row_counts
from starmart.schemas import LOG_FIELDS, SONG_FIELDS, USERS, Table
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.landing import tune_for_small_files
from starmart.sources.scratch import materialize, transient_scratch
from starmart.sources.staging import (
    EVENT_MAPPING,
    SourceConfig,
    read_staging,
    stage,
    to_staging,
)

log = logging.getLogger(__name__)


def _with_whole_number_types(table: Table) -> Table:
    return table.with_columns(
        **{
            name: INTEGRAL_DECIMAL_TYPE
            for name, dtype in table.columns.items()
            if dtype == "double"
        }
    )


STAGING_EVENTS = _with_whole_number_types(schemas.STAGING_EVENTS).with_columns(
    ts="bigint", path="string"
)
STAGING_SONGS = _with_whole_number_types(schemas.STAGING_SONGS)
SONGPLAYS = schemas.SONGPLAYS.with_columns(songplay_id="string").growing()
SONGS = _with_whole_number_types(schemas.SONGS)
ARTISTS = _with_whole_number_types(schemas.ARTISTS)
TIME = schemas.TIME.with_columns(month="string", weekday="string")
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Tracks the log files loaded into the fact table. The hash key cannot be used for this, as distinct plays may share it.
APPENDED_FILES = Table("appended_files", {"path": "string"}).growing()


def with_play_key(plays: DataFrame) -> DataFrame:
    """Set `start_time` to `ts` truncated to seconds and `songplay_id` to a hash of `session_id` and `start_time`."""
    start_time = whole_second(col("ts"))
    return plays.withColumns(
        {
            "start_time": start_time,
            "songplay_id": hash_key(col("session_id"), start_time),
        }
    )


@dataclass
class ScheduledLoad:
    """Tasks for one pipeline run. Log files are identified by full path and must not change or move after landing."""

    database: Database
    retries: int = 3
    retry_delay_seconds: float = 300

    def create_tables(self) -> None:
        """Create any missing tables, preserving existing data."""
        self.database.open_tables(
            STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES, APPENDED_FILES
        )

    @transient_scratch()
    def stage_events(self, sources: SourceConfig) -> None:
        """Overwrite the events staging table from all log files."""
        events = read_staging(
            self.database.spark,
            STAGING_EVENTS,
            sources.log_dir,
            LOG_FIELDS,
            sources.event_mapping,
        )
        stage(self.database, STAGING_EVENTS, events)

    @transient_scratch()
    def stage_songs(self, sources: SourceConfig) -> None:
        """Overwrite the songs staging table from all song files."""
        song_records = read_staging(
            self.database.spark, STAGING_SONGS, sources.song_dir, SONG_FIELDS
        )
        stage(self.database, STAGING_SONGS, song_records)

    @transient_scratch()
    def load_fact(self) -> None:
        """Append plays from staged files that have not yet been loaded into the fact table."""
        self.database.open_tables(
            STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, APPENDED_FILES
        )
        staged_events = self.database.read(STAGING_EVENTS)
        loaded_files = self.database.read(APPENDED_FILES)
        new_files = materialize(
            staged_events.select("path")
            .distinct()
            .join(loaded_files, "path", "left_anti"),
            "new-files",
        )
        if new_files.isEmpty():
            return
        valid_plays = staged_events.filter(
            is_play() & all_not_null("ts", "session_id", "user_id")
        )
        new_plays = with_play_key(
            lookup_join(valid_plays, new_files, ["path"], "left_semi")
        )
        projected_plays = new_plays.select("songplay_id", *PLAY_COLUMNS, *MATCH_KEY)
        facts = with_all_matches(projected_plays, self.database.read(STAGING_SONGS))
        self.database.commit({SONGPLAYS: facts, APPENDED_FILES: new_files})

    def load_dimensions(self) -> None:
        """Overwrite users, songs and artists with distinct staged rows, and time with one row per fact row."""
        self.database.open_tables(STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)
        play_events = self.database.read(STAGING_EVENTS).filter(is_play())
        song_records = self.database.read(STAGING_SONGS)
        inputs = {USERS: play_events, SONGS: song_records, ARTISTS: song_records}
        changes = {
            table: build_distinct_dimension(df, table, [table.key])
            for table, df in inputs.items()
        }
        changes[TIME] = with_calendar(
            self.database.read(SONGPLAYS), WeekdayNumbering.SUNDAY_0
        )
        self.database.commit(changes)

    def check_quality(self) -> None:
        """Fail if any star schema table is empty."""
        self.database.open_tables(*STAR_TABLES)
        enforce(
            check_row_counts(
                {table.name: self.database.read(table) for table in STAR_TABLES}
            )
        )

    def run(self, sources: SourceConfig) -> None:
        """Run all tasks on the files currently in the source directories."""
        self._run(
            partial(self.stage_events, sources), partial(self.stage_songs, sources)
        )

    def run_on(self, events: DataFrame, song_records: DataFrame) -> None:
        """Run all tasks on parsed events and song records. Each event must include its source file `path`."""
        self._run(
            partial(
                stage,
                self.database,
                STAGING_EVENTS,
                to_staging(events, STAGING_EVENTS, EVENT_MAPPING),
            ),
            partial(
                stage,
                self.database,
                STAGING_SONGS,
                to_staging(song_records, STAGING_SONGS),
            ),
        )

    def _run(
        self, stage_events: Callable[[], None], stage_songs: Callable[[], None]
    ) -> None:
        self._attempt("create_tables", self.create_tables)
        with tune_for_small_files(self.database.spark):
            run_concurrently(
                self.database.spark,
                partial(self._attempt, "stage_events", stage_events),
                partial(self._attempt, "stage_songs", stage_songs),
            )
        self._attempt("load_fact", self.load_fact)
        self._attempt("load_dimensions", self.load_dimensions)
        self._attempt("check_quality", self.check_quality)

    def _attempt(self, task_name: str, task: Callable[[], None]) -> None:
        for retries_left in range(self.retries, 0, -1):
            try:
                return task()
            except Exception as error:
                log.warning(
                    "%s failed, retries left: %d: %s", task_name, retries_left, error
                )
                time.sleep(self.retry_delay_seconds)
        return task()


def compute_daily_totals(database: Database) -> DataFrame:
    """Count fact rows, matched rows, distinct keys and time rows per day. `time_rows` must equal `fact_rows`."""
    play_date = col("start_time").cast("date").alias("play_date")
    facts_by_day = database.read(SONGPLAYS).groupBy(play_date)
    time_counts = (
        database.read(TIME).groupBy(play_date).agg(count("*").alias("time_rows"))
    )
    return facts_by_day.agg(
        count("*").alias("fact_rows"),
        count("song_id").alias("matched_rows"),
        count_distinct("session_id", "start_time").alias("play_keys"),
    ).join(time_counts, "play_date", "full")
