"""Bulk loads of JSON Lines directories into typed staging tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from starmart.functions.identifiers import digits_as_id
from starmart.functions.numbers import INTEGRAL_DECIMAL_TYPE, truncate_whole
from starmart.functions.times import instant
from starmart.schemas import (
    LOAD_ID,
    LOG_FIELDS,
    SONG_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from starmart.sources.database import Database
from starmart.sources.json_paths import map_lines, read_json_paths
from starmart.sources.landing import (
    LOG_FOLDER,
    SONG_FOLDER,
    tune_for_small_files,
    read_numbered_lines,
    read_records,
)
from starmart.sources.scratch import transient_scratch

# Maps staging event columns to their source JSON fields, where the names differ.
EVENT_MAPPING = {
    "first_name": "firstName",
    "item_in_session": "itemInSession",
    "last_name": "lastName",
    "session_id": "sessionId",
    "user_agent": "userAgent",
    "user_id": "userId",
}

# Type converters keyed by (field type, column type). All other pairs use `try_cast`.
CONVERSIONS = {
    ("bigint", "timestamp_ntz"): instant,
    ("string", "bigint"): digits_as_id,
    ("double", INTEGRAL_DECIMAL_TYPE): truncate_whole,
}

# Optional columns that record each row's source file and line in tables staged with a JSONPaths file.
LINEAGE_COLUMNS = {"path": "string", "line_no": "bigint"}

_JSON_PATH = re.compile(r"\$(?:\.(\w+)|\['(\w+)'\])(.*)")


class SourceConfig(NamedTuple):
    """Log and song source directories, and the mapping between log fields and staging columns."""

    log_dir: str
    song_dir: str
    event_mapping: Mapping[str, str] = EVENT_MAPPING

    @classmethod
    def below(cls, landing_dir: str) -> SourceConfig:
        """Build the config for the sources under a landing directory."""
        return cls(f"{landing_dir}/{LOG_FOLDER}", f"{landing_dir}/{SONG_FOLDER}")


def _split_source(source: str) -> tuple[str, str]:
    """Split a field name or JSONPath into its top-level field and the remaining path."""
    match = _JSON_PATH.fullmatch(source)
    return (match[1] or match[2], match[3]) if match else (source, "")


def to_staging(
    records_df: DataFrame, table: Table, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Project and cast parsed records to a staging table's schema.

    `mapping` gives a column's source as a field name or a JSONPath such as `$.device.kind`. Unmapped columns use
    the field of the same name. Values that cannot be converted to the column type become null.
    """
    field_types = dict(records_df.dtypes)

    def build_column(column: str, column_type: str) -> Column:
        field, nested_path = _split_source((mapping or {}).get(column, column))
        value = (
            get_json_object(field.lower(), f"${nested_path}")
            if nested_path
            else col(field.lower())
        )
        convert = CONVERSIONS.get((field_types[field.lower()], column_type))
        return (convert(value) if convert else value.try_cast(column_type)).alias(
            column
        )

    return records_df.select(
        *(
            build_column(name, sql_type)
            for name, sql_type in table.columns.items()
            if name != LOAD_ID
        )
    )


def mapped_fields(
    fields: Mapping[str, str], mapping: Mapping[str, str] | None
) -> dict[str, str]:
    """Return `fields` plus any undeclared fields referenced by `mapping`, typed as strings."""
    return dict.fromkeys(
        (_split_source(source)[0] for source in (mapping or {}).values()), "string"
    ) | dict(fields)


def read_staging(
    spark: SparkSession,
    table: Table,
    location: str,
    fields: Mapping[str, str],
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the files at a location as staging table rows, skipping lines that do not match the `fields` schema."""
    return to_staging(
        read_records(spark, location, mapped_fields(fields, mapping)), table, mapping
    )


def stage(database: Database, table: Table, rows: DataFrame) -> None:
    """Create or overwrite a staging table, so reruns never accumulate duplicates."""
    database.open_tables(table)
    with tune_for_small_files(database.spark):
        database.replace(table, rows)


@transient_scratch()
def stage_events(
    database: Database, folder: str, mapping: Mapping[str, str] = EVENT_MAPPING
) -> None:
    """Overwrite `staging_events` from the log files under a directory, using the given column mapping."""
    stage(
        database,
        STAGING_EVENTS,
        read_staging(database.spark, STAGING_EVENTS, folder, LOG_FIELDS, mapping),
    )


@transient_scratch()
def stage_songs(database: Database, folder: str) -> None:
    """Overwrite `staging_songs` from the song files under a directory, matching fields to columns by name."""
    stage(
        database,
        STAGING_SONGS,
        read_staging(database.spark, STAGING_SONGS, folder, SONG_FIELDS),
    )


@transient_scratch()
def stage_through_paths(
    database: Database, table: Table, location: str, paths_file: str
) -> None:
    """Overwrite a staging table of any schema from the JSON Lines files at a location; see `json_paths.map_lines`.

    The JSONPaths file must have one expression per column, excluding `LINEAGE_COLUMNS`, or nothing is loaded.
    """
    json_paths = read_json_paths(
        database.spark,
        paths_file,
        [column for column in table.columns if column not in LINEAGE_COLUMNS],
    )
    stage(
        database,
        table,
        map_lines(
            read_numbered_lines(database.spark, location), table.columns, json_paths
        ),
    )
