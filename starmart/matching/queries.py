"""Matching reports and jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.matching import catalog, coverage, fuzzy, rematch
from starmart.sources.database import Database
from starmart.sources.datasets import TRACK_ORDER, read_dataset, read_datasets


def matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that were matched to a song."""
    return coverage.matched(read_dataset(spark, data_dir, "stored_plays"))


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's stored plays that were matched to a song."""
    return coverage.match_rate(read_dataset(spark, data_dir, "stored_plays"))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage, ambiguity and join fan-out for the title, exact and whole-seconds matching rules."""
    return coverage.compare_match_rules(
        *read_datasets(spark, data_dir, "log_events", "song_records")
    )


def unmatched_song_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs with no catalogue match, with play count, listener count and mismatch cause."""
    return coverage.summarize_unmatched_plays(
        *read_datasets(spark, data_dir, "log_events", "song_records")
    )


def late_catalog_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's song after matching against stored songs, then retrying unmatched plays on the delivery."""
    events, songs, artists, records = read_datasets(
        spark, data_dir, "log_events", "stored_songs", "stored_artists", "song_records"
    )
    database = Database.scratch(spark)
    rematch.load_plays(database, events, songs, artists)
    rematch.rematch(database, records)
    return database.read(rematch.PLAY_SONGS).select(
        "file_date", "line_no", "song_id", "artist_id", "matched_by"
    )


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each played track to the closest song within two title edits and two seconds of duration."""
    return fuzzy.fuzzy_match(
        *read_datasets(spark, data_dir, "log_events", "song_records")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that are added, missing or changed in the delivery.

    Shows what a full overwrite would change and what an insert-ignore would miss.
    """
    stored, records = read_datasets(spark, data_dir, "stored_songs", "song_records")
    return catalog.diff_catalog(stored, records, "song_id", TRACK_ORDER)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked by shared names to identify merge candidates."""
    return catalog.group_artists_by_shared_name(
        read_dataset(spark, data_dir, "song_records")
    )
