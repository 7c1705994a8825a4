"""Deduplicate events during staging to handle redelivered lines and client retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starmart.functions.times import utc_date
from starmart.operators.merge import prefilter_by_batch, except_distinct
from starmart.schemas import EVENT_COLUMNS, Table
from starmart.sources.database import Database
from starmart.sources.scratch import materialize
from starmart.streaming.runner import run_available_now

_EVENTS = Table("unique_events", {**EVENT_COLUMNS, "fingerprint": "bigint"})
UNIQUE_EVENTS = _EVENTS.partitioned(event_day="date").growing().sorted("fingerprint")


def _find_duplicate_candidates(database: Database, batch_df: DataFrame) -> DataFrame:
    """Return staged events that share a fingerprint with the batch. For other events, only that column is read."""
    if not database.partitions(UNIQUE_EVENTS.name):
        return batch_df.limit(0)
    existing_df = database.read_matching(UNIQUE_EVENTS, batch_df).select(
        "event_day", "fingerprint"
    )
    matched_df = materialize(
        existing_df.join(batch_df.select("fingerprint").distinct(), "fingerprint"),
        "fingerprints",
    )
    candidates_df = prefilter_by_batch(
        database.read_matching(UNIQUE_EVENTS, matched_df), matched_df, "fingerprint"
    )
    return candidates_df.join(matched_df, "fingerprint", "left_semi")


def stage_unique_events(database: Database, events: DataFrame) -> None:
    """Append the events that are not already staged.

    Duplicates can arrive arbitrarily late, which rules out a watermark, so the staging table serves as deduplication
    state. Duplicates share a timestamp, so each batch is compared only with the date partitions of its own events.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        database.commit(
            {
                UNIQUE_EVENTS: except_distinct(
                    batch_df, _find_duplicate_candidates(database, batch_df)
                )
            },
            load_id,
        )

    fingerprint = xxhash64(*EVENT_COLUMNS).alias("fingerprint")
    event_day = utc_date(col("ts")).alias("event_day")
    stream_df = events.select(*EVENT_COLUMNS, fingerprint, event_day)
    run_available_now(
        stream_df, database, "stage_unique_events", [UNIQUE_EVENTS], process_batch
    )
