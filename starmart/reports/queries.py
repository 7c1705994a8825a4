"""Report entry points that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import charts, flow, listeners, related, sessions, sketches
from starmart.sources.datasets import LOG_ORDER, read_dataset, read_datasets
from starmart.sources.folders import read_folder, write_folder
from starmart.sources.scratch import scratch_path


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs in the stored star schema, with their artists."""
    return charts.rank_most_played(
        *read_datasets(
            spark, data_dir, "stored_plays", "stored_songs", "stored_artists"
        )
    )


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users by subscription level."""
    return listeners.count_users_by_level(read_dataset(spark, data_dir, "stored_users"))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most played artists of each week, with their rank in the previous week."""
    return charts.rank_weekly_artists(read_dataset(spark, data_dir, "log_events"))


def location_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs in each listener location."""
    return charts.rank_songs_by_location(
        *read_datasets(spark, data_dir, "stored_plays", "stored_songs")
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise free and paid plays by weekday and hour."""
    return charts.summarise_by_weekday_hour(read_dataset(spark, data_dir, "log_events"))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of play and listener counts over level, listener gender and song decade."""
    return charts.build_attribute_cube(
        *read_datasets(spark, data_dir, "stored_plays", "stored_users", "stored_songs")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each app session's time range, activity, listener count, and entry and exit pages."""
    return sessions.summarise_sessions(
        read_dataset(spark, data_dir, "log_events"), LOG_ORDER
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate, inferred from how soon the session's next play starts."""
    return sessions.compute_skip_rates(read_dataset(spark, data_dir, "log_events"))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour, for capacity planning."""
    return sessions.compute_hourly_peak_concurrency(
        read_dataset(spark, data_dir, "log_events")
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listener's play activity and top artist."""
    return listeners.build_listening_profiles(
        read_dataset(spark, data_dir, "log_events")
    )


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-day, 7-day and 28-day active listeners for each date with a play."""
    return listeners.count_active_listeners(read_dataset(spark, data_dir, "log_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by week for each weekly cohort."""
    return listeners.compute_weekly_retention(
        read_dataset(spark, data_dir, "log_events")
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free listeners who go on to view the upgrade page, submit it, and play as paid users."""
    return listeners.build_upgrade_funnel(read_dataset(spark, data_dir, "log_events"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five most similar artists, based on session co-occurrence."""
    return related.find_related_artists(read_dataset(spark, data_dir, "stored_plays"))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank over song-to-song transitions within sessions."""
    return flow.compute_song_page_rank(read_dataset(spark, data_dir, "stored_plays"))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count and approximate distinct listener count."""
    return sketches.estimate_artist_listeners(
        read_dataset(spark, data_dir, "log_events")
    )


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily summaries and roll them up into daily, weekly, monthly and overall listener estimates."""
    summaries_path = scratch_path(spark, "summaries")
    write_folder(
        sketches.build_daily_summaries(read_dataset(spark, data_dir, "log_events")),
        summaries_path,
        sketches.DAILY_AUDIENCE,
    )
    return sketches.roll_up_summaries(
        read_folder(spark, summaries_path, sketches.DAILY_AUDIENCE)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of played song length, per month and subscription level."""
    return sketches.estimate_length_quantiles(
        read_dataset(spark, data_dir, "log_events")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, songs, artists and sessions that each account for at least 1% of log rows and would skew a load."""
    events = read_dataset(spark, data_dir, "log_events")
    return sketches.find_heavy_hitters(
        events, ["userid", "song", "artist", "sessionid"]
    )
