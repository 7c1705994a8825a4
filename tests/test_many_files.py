"""Tests that inputs with many files are listed and read on executors, with the same results as Spark's readers."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from starmart.plans import lake, scheduled, warehouse
from starmart.schemas import SONGPLAYS, STAGING_SONGS
from starmart.sources import file_tree, landing, staging
from starmart.sources.folders import read_folder
from starmart.sources.scratch import scratch_path
from tests.compare import assert_rows_equal
from tests.samples import event, write_landing_files, make_song_record

N_SONG_FILES = 600


@pytest.fixture(scope="module")
def many_songs(tmp_path_factory):
    song_files = {
        f"song_data/{n % 70}/{n}.json": [make_song_record(song_id=f"S{n}")]
        for n in range(N_SONG_FILES)
    }
    return write_landing_files(
        tmp_path_factory.mktemp("landing"), song_files | {"log_data/1.json": [event()]}
    )


@pytest.fixture
def wide_landing(many_songs, monkeypatch):
    """Return the landing folder and forbid DataFrameReader.load on its songs, as it collects every path on the driver."""
    original_load = DataFrameReader.load

    def guarded_load(reader, path=None, *args, **options):
        assert "song_data" not in str(path)
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", guarded_load)
    return many_songs


def find_listing_paths(spark):
    return set(
        Path(scratch_path(spark, "any").removeprefix("file:")).parent.glob("listing-*")
    )


def test_task_based_reader_matches_builtin_reader(spark, tmp_path, monkeypatch):
    names = [
        "a.json",
        "x/_b.json",
        "x/y/one + two%20.json",
        "x/\u00e9 (it's #1; a&b=$2!).json",
    ]
    folder = write_landing_files(
        tmp_path / "in box",
        {name: [event(song=name), "", event()] for name in names} | {"empty.json": []},
    )
    Path(folder, "endings.json").write_bytes("\ufeffa\r\nb\rc\n\nd".encode())

    def read_dataframes():
        delivery = landing.Delivery(spark, folder)
        assert delivery.count_files() == len(names) + 2
        path_range_df = delivery.lines("in box/e", "in box/x/z").select("path", "line")
        numbered_df = landing.read_numbered_lines(spark, folder)
        return (
            delivery.records({"song": "string"}),
            delivery.filled_paths(),
            path_range_df,
            numbered_df,
        )

    builtin_results = [df.collect() for df in read_dataframes()]
    monkeypatch.setattr(file_tree, "FEW_FILES", 0)
    for actual_df, expected in zip(read_dataframes(), builtin_results, strict=True):
        assert_rows_equal(actual_df, expected)


def test_builds_lake_from_glob_matching_many_files(spark, wide_landing, tmp_path):
    lake.build_lake_from(
        spark,
        f"{wide_landing}/song_data/*/*.json",
        f"{wide_landing}/log_data/*.json",
        str(tmp_path),
    )
    assert read_folder(spark, str(tmp_path), lake.SONGPLAYS).count() == N_SONG_FILES


def test_stages_many_song_files_and_cleans_up_listing(spark, database, wide_landing):
    listings_before = find_listing_paths(spark)
    staging.stage_songs(database, f"{wide_landing}/song_data")
    assert_rows_equal(
        database.read(STAGING_SONGS).select("song_id"),
        [(f"S{n}",) for n in range(N_SONG_FILES)],
    )
    assert find_listing_paths(spark) == listings_before


def test_builds_warehouse_from_many_files(database, wide_landing):
    warehouse.build_warehouse(database, staging.SourceConfig.below(wide_landing))
    assert_rows_equal(
        database.read(SONGPLAYS).select("songplay_id"),
        [(n,) for n in range(N_SONG_FILES)],
    )


def test_loads_song_folder_from_many_files(spark, wide_landing, tmp_path):
    lake.load_song_folder(spark, f"{wide_landing}/song_data", str(tmp_path))
    songs_df = read_folder(spark, str(tmp_path), lake.SONGS)
    assert_rows_equal(
        songs_df.select("song_id"), [(f"S{n}",) for n in range(N_SONG_FILES)]
    )


def test_hourly_load_of_many_files_cleans_up_listing(spark, database, wide_landing):
    listings_before = find_listing_paths(spark)
    scheduled.ScheduledLoad(database, retries=0).run(
        staging.SourceConfig.below(wide_landing)
    )
    assert database.read(scheduled.SONGPLAYS).count() == N_SONG_FILES
    assert find_listing_paths(spark) == listings_before


def test_builds_lake_from_many_files(spark, wide_landing, tmp_path):
    lake.build_lake(spark, wide_landing, str(tmp_path))
    assert read_folder(spark, str(tmp_path), lake.SONGPLAYS).count() == N_SONG_FILES


def test_decompresses_gzip_when_glob_matches_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "FEW_FILES", 0)
    monkeypatch.setattr(landing, "TINY_FILE_BYTES", 0)
    (tmp_path / "1.json.gz").write_bytes(gzip.compress(b'{"song": "Tide"}\n'))
    records_df = landing.Delivery(spark, f"{tmp_path}/*.gz", by_pattern=True).records(
        {"song": "string"}
    )
    assert_rows_equal(records_df.select("song"), [("Tide",)])
