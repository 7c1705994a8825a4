"""Tests for the file layout produced by monthly partitioning, compaction and co-location."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from starmart.layout import queries
from starmart.layout.colocation import compute_song_totals, write_colocated
from starmart.layout.partitions import (
    MONTHLY_PLAYS,
    compact,
    get_partition_sizes,
    read_latest_month,
    with_year_and_month,
)
from starmart.layout.slices import compute_disk_usage
from starmart.schemas import SONGPLAYS, SONGS
from starmart.sources.datasets import read_datasets
from starmart.sources.folders import read_folder, write_folder
from starmart.sources.versions import VersionStore
from tests.compare import assert_rows_equal, get_physical_plan
from tests.samples import at, make_df, make_song_record


@pytest.fixture
def monthly(spark):
    """Return 60 plays in January, 30 in October and 10 with a null start time."""
    start_times = [at()] * 60 + [at(days=280)] * 30 + [None] * 10
    rows = [
        {"songplay_id": play_id, "start_time": start_time}
        for play_id, start_time in enumerate(start_times)
    ]
    return with_year_and_month(make_df(spark, "stored_plays", rows))


@pytest.fixture
def fragmented(database, monthly):
    database.open_tables(MONTHLY_PLAYS)
    for batch in range(4):
        database.append(MONTHLY_PLAYS, monthly.filter(monthly.songplay_id % 4 == batch))
    return database


def count_files_per_month(database):
    return {
        row.month: row.files
        for row in get_partition_sizes(database, MONTHLY_PLAYS).collect()
    }


def test_read_latest_month_scans_only_latest_partition(spark, monthly, tmp_path):
    september_df = with_year_and_month(
        make_df(spark, "stored_plays", [{"start_time": at(days=250)}])
    )
    write_folder(monthly.union(september_df), str(tmp_path), MONTHLY_PLAYS)
    latest_df = read_latest_month(spark, str(tmp_path), MONTHLY_PLAYS)
    assert_rows_equal(latest_df.groupBy("year", "month").count(), [(2020, 10, 30)])
    assert all("month=10" in path for path in latest_df.inputFiles())
    assert read_folder(
        spark, str(tmp_path), MONTHLY_PLAYS, "year=1999/*/*.parquet"
    ).isEmpty()


def test_compaction_preserves_rows_and_respects_rows_per_file(fragmented, monthly):
    assert count_files_per_month(fragmented) == {1: 4, 10: 4, None: 4}
    assert compact(fragmented, MONTHLY_PLAYS, rows_per_file=15) == 2
    assert count_files_per_month(fragmented) == {1: 4, 10: 2, None: 1}
    assert_rows_equal(fragmented.read(MONTHLY_PLAYS), monthly.collect())
    assert compact(fragmented, MONTHLY_PLAYS, rows_per_file=15) == 0


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, monthly, monkeypatch
):
    def fail_commit(*_):
        raise OSError("made-up stop")

    monkeypatch.setattr(VersionStore, "complete", fail_commit)
    with pytest.raises(OSError, match="made-up stop"):
        compact(fragmented, MONTHLY_PLAYS)
    fragmented.open_tables(MONTHLY_PLAYS)
    assert_rows_equal(fragmented.read(MONTHLY_PLAYS), monthly.collect())


@pytest.mark.usefixtures("nothing_is_small")
def test_colocated_tables_are_sorted_and_aggregated_without_shuffle(spark, database):
    songs_df = make_df(
        spark, "stored_songs", [make_song_record(song_id=f"S{n}") for n in range(20)]
    )
    plays_df = make_df(
        spark,
        "stored_plays",
        [{"song_id": f"S{n % 20}", "user_id": 1} for n in range(60)],
    )
    write_colocated(database, plays_df, songs_df, slices=4)

    totals_df = compute_song_totals(database, slices=4)
    assert "Exchange" not in get_physical_plan(totals_df)
    assert_rows_equal(totals_df, [(f"S{n}", "Tide", 3, 1, 601.5) for n in range(20)])

    expected = []
    for path in Path(urlsplit(database.location(SONGPLAYS)).path).glob("part-*"):
        song_ids = pq.read_table(path)["song_id"].to_pylist()
        assert song_ids == sorted(song_ids)
        bucket = int(path.name.split("_")[1][:5])
        expected.append(
            (
                "songplays",
                bucket,
                1,
                path.stat().st_size,
                len(song_ids),
                len(song_ids) / 60,
            )
        )
    assert_rows_equal(compute_disk_usage(database, [SONGPLAYS]), expected)


def test_song_totals_push_down_filter_for_hot_key(spark, database):
    plays_df = make_df(
        spark,
        "stored_plays",
        [{"song_id": f"S{max(n, 30)}", "user_id": 1} for n in range(40)],
    )
    write_colocated(
        database,
        plays_df,
        make_df(spark, "stored_songs", [make_song_record(song_id="S30")]),
        slices=4,
    )
    totals_df = compute_song_totals(database, slices=4)
    assert re.search(
        r"PushedFilters: .* EqualTo\(song_id,S30\).*\nReadSchema: struct<user_id",
        get_physical_plan(totals_df),
    )
    assert_rows_equal(totals_df.select("song_id", "plays"), [("S30", 31)])


def test_disk_usage_accounts_for_every_row(spark, odd_dir):
    row_counts = Counter()
    for row in queries.slice_disk_usage(spark, odd_dir).collect():
        row_counts[row.table_name] += row.row_count
    plays_df, songs_df = read_datasets(spark, odd_dir, "stored_plays", "stored_songs")
    assert row_counts == {
        SONGPLAYS.name: plays_df.count(),
        SONGS.name: songs_df.count(),
    }
