"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators.frames import create_literal_df, labelled, union_by_name
from starmart.operators.plays import is_play
from starmart.quality import constraints, deliveries, load_effects
from starmart.schemas import ARTISTS, EVENT_COLUMNS, SONG_FIELDS, SONGS, TIME
from starmart.sources.datasets import (
    STORED_STAR,
    read_dataset,
    read_datasets,
    read_stored_star,
)
from starmart.sources.scratch import scratch_path


def _read_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source: read_dataset(spark, data_dir, f"{source}_lines")
        for source in deliveries.SOURCE_FIELDS
    }


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source file is ingested, with its accepted and rejected record counts."""
    return union_by_name(
        labelled(
            deliveries.build_file_manifest(lines, deliveries.SOURCE_FIELDS[source]),
            source=source,
        )
        for source, lines in _read_deliveries(spark, data_dir).items()
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source lines that fail schema validation and return them with their origin and rejection reason."""
    return deliveries.quarantine(
        _read_deliveries(spark, data_dir), scratch_path(spark, "quarantine")
    )


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of the source JSON to detect drift from the declared schemas."""
    return union_by_name(
        labelled(
            deliveries.infer_observed_schema(lines, deliveries.SOURCE_FIELDS[source]),
            source=source,
        )
        for source, lines in _read_deliveries(spark, data_dir).items()
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the five star schema tables are non-empty. The time table fails, since data directories omit it."""
    tables = {
        STORED_STAR[name].name: df
        for name, df in read_stored_star(spark, data_dir).items()
    }
    return constraints.check_row_counts(
        {**tables, TIME.name: create_literal_df(spark, [], TIME.columns)}
    )


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared constraint in the stored star schema."""
    tables = {
        STORED_STAR[name]: df for name, df in read_stored_star(spark, data_dir).items()
    }
    return constraints.build_constraint_report(tables)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys that loading distinct rows would duplicate in users, songs and artists."""
    events, song_records = read_datasets(spark, data_dir, "log_events", "song_records")
    dimensions = {
        "users": events.filter(is_play()).select(
            "userid", "firstname", "lastname", "gender", "level"
        ),
        "songs": song_records.select(*SONGS.columns),
        "artists": song_records.select(*ARTISTS.columns),
    }
    key_counts = union_by_name(
        labelled(constraints.count_key_versions(df, df.columns[0]), table_name=name)
        for name, df in dimensions.items()
    )
    return key_counts.filter(col("versions") > 1)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the stored star schema; `versions` is 1 if the rows are exact duplicates."""
    key_counts = union_by_name(
        labelled(
            constraints.count_key_versions(df, STORED_STAR[name].key), table_name=name
        )
        for name, df in read_stored_star(spark, data_dir).items()
    )
    return key_counts.filter(col("source_rows") > 1)


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the stored star schema."""
    return union_by_name(
        labelled(
            constraints.check_not_null(df, STORED_STAR[name].required), table_name=name
        )
        for name, df in read_stored_star(spark, data_dir).items()
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the stored star schema that have no matching dimension row."""
    tables = read_stored_star(spark, data_dir)
    parents = {STORED_STAR[name].name: df for name, df in tables.items()}
    return union_by_name(
        labelled(
            constraints.find_orphan_keys(df, column, parents[parent]),
            table_name=name,
            column_name=column,
        )
        for name, df in tables.items()
        for column, parent in STORED_STAR[name].parents.items()
        if parent in parents
    )


def text_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text fields of both sources against the warehouse's maximum column length of 256."""

    def audit_dataset(name: str, fields: dict[str, str]) -> DataFrame:
        text_columns = [
            column for column, sql_type in fields.items() if sql_type == "string"
        ]
        return labelled(
            constraints.profile_text_lengths(
                read_dataset(spark, data_dir, name), text_columns
            ),
            table_name=name,
        )

    return union_by_name(
        [
            audit_dataset("log_events", EVENT_COLUMNS),
            audit_dataset("song_records", SONG_FIELDS),
        ]
    )


def play_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashed fact keys shared by multiple plays in the log."""
    return load_effects.find_key_collisions(read_dataset(spark, data_dir, "log_events"))


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how narrower numeric types affect each track's duration and coordinates."""
    return load_effects.audit_numeric_narrowing(
        read_dataset(spark, data_dir, "song_records")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily log file's row count with the fact rows produced by joining on title."""
    events, song_records = read_datasets(spark, data_dir, "log_events", "song_records")
    return load_effects.reconcile_title_match(events, song_records, "file_date")


def doubled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored plays that duplicate an earlier fact row under another ID, e.g. after rerunning an append load."""
    return constraints.find_duplicate_rows(
        read_dataset(spark, data_dir, "stored_plays"), "songplay_id"
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each stored star schema table as a post-load spot check."""
    return constraints.preview(read_stored_star(spark, data_dir))
