"""Rematching of unmatched plays against late-arriving catalogue records.

Unmatched plays are stored in a dedicated pending partition. A rematch reads and overwrites only that partition and
moves newly matched plays to a new one, so previously matched rows are never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmart.operators.facts import (
    MATCH_KEY,
    to_song_lookup,
    deduplicate_by_match_key,
    with_best_match,
)
from starmart.operators.frames import all_not_null
from starmart.operators.joins import lookup_join
from starmart.operators.plays import plays
from starmart.schemas import Table
from starmart.sources.database import Database
from starmart.sources.folders import in_partitions, collect_partitions
from starmart.sources.scratch import transient_scratch, unique_token

PENDING = "waiting"

PLAY_SONGS = Table(
    "play_songs",
    {
        "file_date": "date",
        "line_no": "bigint",
        "song": "string",
        "artist": "string",
        "length": "double",
        "song_id": "string",
        "artist_id": "string",
        "matched_by": "string",
    },
).partitioned(match_run="string")

_PLAY_COLUMNS = ["file_date", "line_no", *MATCH_KEY]


def _read_pending_plays(database: Database) -> DataFrame:
    database.open_tables(PLAY_SONGS)
    return (
        database.read(PLAY_SONGS)
        .filter(col("match_run") == PENDING)
        .select(*_PLAY_COLUMNS)
    )


def _commit_match_results(
    database: Database, results: DataFrame, matched_by: str
) -> None:
    is_matched = all_not_null("song_id")
    status_cols = {
        "matched_by": when(is_matched, matched_by),
        "match_run": when(is_matched, f"run_{unique_token()}").otherwise(PENDING),
    }
    database.commit(
        {PLAY_SONGS: results.withColumns(status_cols)},
        emptied={PLAY_SONGS: [f"match_run={PENDING}"]},
    )


@transient_scratch()
def load_plays(
    database: Database, events: DataFrame, songs: DataFrame, artists: DataFrame
) -> None:
    """Insert plays that are not already stored, matching them against the stored songs where possible."""
    pending = _read_pending_plays(database)
    incoming = plays(events).select(*_PLAY_COLUMNS)
    existing = database.read(PLAY_SONGS).filter(
        in_partitions(collect_partitions(incoming, "file_date"))
    )
    new_plays = incoming.distinct().join(
        existing, ["file_date", "line_no"], "left_anti"
    )
    results = with_best_match(new_plays, songs, artists, profile=incoming)
    _commit_match_results(
        database, results.unionByName(pending, allowMissingColumns=True), "stored"
    )


def rematch(database: Database, records: DataFrame) -> None:
    """Backfill song and artist ids for pending plays that match a catalogue delivery."""
    _commit_match_results(
        database,
        lookup_join(
            _read_pending_plays(database),
            deduplicate_by_match_key(to_song_lookup(records)),
            MATCH_KEY,
        ),
        "delivery",
    )
