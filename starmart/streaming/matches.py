"""Join a stream of plays with a stream of catalogue records, regardless of arrival order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.facts import MATCH_KEY, to_song_lookup
from starmart.operators.frames import all_not_null, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.merge import prefilter_by_batch, select_new_rows
from starmart.operators.plays import plays
from starmart.schemas import DEFAULT_SHARDS, Table
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.folders import in_partitions, collect_partitions
from starmart.sources.scratch import materialize
from starmart.streaming.runner import run_available_now

_PLAY_KEY_COLUMNS = {"file_date": "date", "line_no": "bigint"}
_TRACK_COLUMNS = {"track_id": "string", "song_id": "string", "artist_id": "string"}
_MATCH_KEY_COLUMNS = {"song": "string", "artist": "string", "length": "double"}

SEEN_PLAYS = (
    Table("seen_plays", _PLAY_KEY_COLUMNS | _MATCH_KEY_COLUMNS)
    .sharded(MATCH_KEY)
    .growing()
)
SEEN_TRACKS = (
    Table("seen_tracks", _TRACK_COLUMNS | _MATCH_KEY_COLUMNS)
    .sharded(MATCH_KEY)
    .growing()
)
PLAY_MATCHES = Table("play_matches", _PLAY_KEY_COLUMNS | _TRACK_COLUMNS).growing()


def match_streams(
    database: Database,
    events_df: DataFrame,
    catalog_df: DataFrame,
    num_shards: int = DEFAULT_SHARDS,
) -> None:
    """Join plays to tracks on title, artist and length, writing each match once both sides have arrived.

    The delay between the two sides is unbounded, so a stream-stream join could never evict state. It would also skew
    all plays of a popular song into one task. Instead, both sides are stored in tables sharded by join key. Each batch
    joins its new plays to all tracks, and its new tracks to earlier plays, reading only the matching shards.
    """
    seen_plays, seen_tracks = (
        replace(table, shards=num_shards) for table in (SEEN_PLAYS, SEEN_TRACKS)
    )

    def get_new_plays(batch_df: DataFrame) -> DataFrame:
        plays_df = batch_df.filter(all_not_null("line_no")).select(
            *_PLAY_KEY_COLUMNS, *_MATCH_KEY_COLUMNS
        )
        existing_df = database.read_matching(seen_plays, plays_df).filter(
            in_partitions(collect_partitions(plays_df, "file_date"))
        )
        return materialize(select_new_rows(plays_df, existing_df), "new-plays")

    def get_new_tracks(batch_df: DataFrame) -> DataFrame:
        tracks_df = batch_df.filter(all_not_null("track_id")).select(
            *_TRACK_COLUMNS, *_MATCH_KEY_COLUMNS
        )
        return materialize(
            select_new_rows(tracks_df, database.read_matching(seen_tracks, tracks_df)),
            "new-tracks",
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_plays_df, new_tracks_df = run_concurrently(
            database.spark,
            partial(get_new_plays, batch_df),
            partial(get_new_tracks, batch_df),
        )
        all_tracks_df = database.read_matching(seen_tracks, new_plays_df).unionByName(
            new_tracks_df
        )
        existing_plays_df = prefilter_by_batch(
            database.read_matching(seen_plays, new_tracks_df), new_tracks_df, "song"
        )
        join_inputs = (
            (new_plays_df, all_tracks_df),
            (existing_plays_df, new_tracks_df),
        )
        matches_df = union_by_name(
            lookup_join(plays_df, tracks_df, MATCH_KEY, "inner")
            for plays_df, tracks_df in join_inputs
        )
        database.commit(
            {
                seen_plays: new_plays_df,
                seen_tracks: new_tracks_df,
                PLAY_MATCHES: matches_df,
            },
            load_id,
        )

    combined_df = union_by_name(
        [
            plays(events_df).select(*_PLAY_KEY_COLUMNS, *_MATCH_KEY_COLUMNS),
            to_song_lookup(catalog_df).select(*_TRACK_COLUMNS, *_MATCH_KEY_COLUMNS),
        ]
    )
    tables = (seen_plays, seen_tracks, PLAY_MATCHES)
    run_available_now(
        combined_df.filter(all_not_null(*MATCH_KEY)),
        database,
        "match_streams",
        tables,
        process_batch,
    )
