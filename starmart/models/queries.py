"""Entry points that train and apply models on the datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.models import anomalies, embeddings, lapse, recommendations, segments
from starmart.operators.plays import listener_plays
from starmart.sources.datasets import read_dataset


def artist_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 2, 17)
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, based on plays before the cutoff."""
    plays = listener_plays(read_dataset(spark, data_dir, "log_events"), "artist")
    return recommendations.recommend_artists(plays.filter(col("play_date") < cutoff))


def lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 2, 10)
) -> DataFrame:
    """Predict churn risk (no plays in the three weeks after the cutoff) for listeners active in the four before."""
    return lapse.predict_churn_risk(
        listener_plays(read_dataset(spark, data_dir, "log_events")), cutoff
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.segment_listeners(
        listener_plays(read_dataset(spark, data_dir, "log_events"))
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings from play order within sessions, for similar-song search and radio."""
    return embeddings.train_song_embeddings(
        read_dataset(spark, data_dir, "stored_plays")
    )


def abnormal_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of sharing, automation or play count inflation."""
    return anomalies.score_accounts(
        listener_plays(read_dataset(spark, data_dir, "log_events"))
    )
