"""Schemas for the two JSON sources, the staging tables and the star schema tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# Schema of an event log line, keyed by JSON field name.
LOG_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}

# Schema of a song record, keyed by JSON field name.
SONG_FIELDS = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
}

# Parsed events use the lowercased log field names as column names.
EVENT_COLUMNS = {name.lower(): sql_type for name, sql_type in LOG_FIELDS.items()}

# Partition column for append-only tables, which get one partition per load.
LOAD_ID = "load_id"

# Partition column for tables hash-partitioned by key, and the default shard count.
SHARD = "shard"
DEFAULT_SHARDS = 8


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def cast_expressions(columns: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that select each column by name and cast it to its declared type."""
    return [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in columns.items()
    ]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its schema, the constraints that audits check, and its physical layout.

    `parents` maps each foreign key column to the table it references, where the column has the same name.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0
    shard_by: tuple[str, ...] = ()
    shards: int = 0
    sort_by: tuple[str, ...] = ()

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with the given columns added, or their types replaced if they already exist."""
        return replace(self, columns={**self.columns, **columns})

    def without_key(self) -> Table:
        """Return a copy without the primary key column."""
        columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != self.key
        }
        required = tuple(name for name in self.required if name != self.key)
        return replace(self, columns=columns, key=None, required=required)

    def partitioned(self, **columns: str) -> Table:
        """Return a copy with the given columns added as partition columns."""
        return replace(
            self.with_columns(**columns), partition_by=(*self.partition_by, *columns)
        )

    def growing(self) -> Table:
        """Return a copy partitioned by load id, so that commits are append-only."""
        return self.partitioned(**{LOAD_ID: "string"})

    def sharded(
        self, columns: Sequence[str], num_shards: int = DEFAULT_SHARDS
    ) -> Table:
        """Return a copy hash-partitioned and sorted by the columns, to limit I/O when accessing only a few keys."""
        return replace(
            self.partitioned(**{SHARD: "int"}),
            shard_by=tuple(columns),
            shards=num_shards,
        ).sorted(*columns)

    def sorted(self, *columns: str) -> Table:
        """Return a copy of a partitioned table where each load writes few files per partition, sorted by `columns`."""
        return replace(self, sort_by=columns)

    def bucketed(self, column: str, num_buckets: int) -> Table:
        """Return a copy bucketed and sorted by `column`, with `num_buckets` buckets."""
        return replace(self, bucket_by=column, buckets=num_buckets)


STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "timestamp_ntz",
        "user_agent": "string",
        "user_id": "bigint",
    },
)

STAGING_SONGS = Table("staging_songs", SONG_FIELDS)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    required=("user_id", "first_name", "last_name"),
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key="song_id",
    required=("song_id", "title", "artist_id", "duration"),
    parents={"artist_id": "artists"},
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "artist_name": "string",
        "artist_location": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
    },
    key="artist_id",
    required=("artist_id", "artist_name"),
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "song_id": "string",
        "artist_id": "string",
        "level": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    required=("songplay_id", "start_time", "user_id"),
    parents={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Input lines rejected during a load, with their source location and rejection reason.
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "path": "string",
        "line_no": "bigint",
        "reason": "string",
        "field": "string",
        "line": "string",
    },
)
