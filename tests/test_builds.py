"""Tests that the lake, relational, warehouse and scheduled builds each apply their own rules to the same landing data."""

from datetime import date
from hashlib import md5
from pathlib import Path

import pytest

from starmart.plans import lake, progress, relational, scheduled, warehouse
from starmart.quality.constraints import QualityError, build_constraint_report, enforce
from starmart.schemas import STAGING_TABLES, STAR_TABLES, USERS
from starmart.sources import file_tree
from starmart.sources.database import Database
from starmart.sources.folders import read_folder
from starmart.sources.staging import SourceConfig
from tests.compare import assert_rows_equal, get_physical_plan
from tests.fixtures import session_settings
from tests.samples import at, event, write_landing_files, epoch_ms, make_song_record

FIRST = at(milliseconds=250)
EARLY = at(hours=-3)
SUNDAY = at(days=6)
SAME_TITLE_SONGS = [("S1", "A1"), ("S2", "A1"), ("S3", "A2")]


def folders(root):
    return sorted(
        {str(path.parent.relative_to(root)) for path in Path(root).rglob("*.parquet")}
    )


class TestLake:
    def test_writes_five_deduplicated_tables_and_refuses_to_overwrite(
        self, spark, landing_dir, tmp_path
    ):
        lake_dir = f"{tmp_path}/lake"
        lake.build_lake(spark, landing_dir, lake_dir)
        tables = lake.read_lake(spark, lake_dir)

        facts_df = tables[lake.SONGPLAYS].select(
            "start_time", "user_id", "song_id", "artist_id"
        )
        assert_rows_equal(
            facts_df,
            [(time, "1", *ids) for time in (FIRST, EARLY) for ids in SAME_TITLE_SONGS],
        )
        assert_rows_equal(
            tables[lake.USERS].select("user_id", "level"),
            [("1", "free"), ("1", "paid"), ("x", "free")],
        )
        assert_rows_equal(
            tables[lake.TIME].select("hour", "weekday"),
            [(10, 2), (7, 2), (10, 1), (11, 1)],
        )
        songs_df = tables[lake.SONGS].select("song_id", "year")
        assert_rows_equal(
            songs_df, [("S1", 0), ("S2", 1999), ("S3", 0), ("S1", None), (None, 0)]
        )
        assert tables[lake.ARTISTS].count() == 3
        assert (
            folders(f"{lake_dir}/songplays")
            == folders(f"{lake_dir}/time")
            == ["year=2020/month=1"]
        )

        files = sorted(Path(lake_dir).rglob("*"))
        with pytest.raises(FileExistsError):
            lake.build_lake(spark, landing_dir, lake_dir)
        assert sorted(Path(lake_dir).rglob("*")) == files

    def test_incremental_load_appends_only_new_rows_and_preserves_other_partitions(
        self, spark, tmp_path
    ):
        old = event(ts=epoch_ms(days=-30))
        late = event(ts=epoch_ms(hours=1))
        new = event(ts=epoch_ms(days=30), level="paid")
        write_landing_files(
            tmp_path,
            {
                "s.json": [make_song_record()],
                "a/1.json": [old, event()],
                "a/2.json": [old, late, new],
            },
        )
        write_landing_files(tmp_path, {"a/deeper.json/3.json": [event(userId="9")]})
        lake_dir = tmp_path / "lake"
        lake.build_lake_from(
            spark, f"{tmp_path}/*.json", f"{tmp_path}/a/1.json", str(lake_dir)
        )
        files_before = set(lake_dir.rglob("*.parquet"))
        lake.extend_lake(spark, f"{tmp_path}/a/*.json", str(lake_dir))
        files_after = set(lake_dir.rglob("*.parquet"))
        lake.extend_lake(spark, f"{tmp_path}/a/*.json", str(lake_dir))

        assert files_before < files_after == set(lake_dir.rglob("*.parquet"))
        assert {path.parent.name for path in files_after - files_before} == {
            "users",
            "month=1",
            "month=2",
        }
        months = [(2019, 12, 1), (2020, 1, 2), (2020, 2, 1)]
        expected = [
            ("users", None, None, 2),
            *((name, *month) for name in ("time", "songplays") for month in months),
        ]
        assert_rows_equal(lake.monthly_rows(spark, str(lake_dir), "rows"), expected)

    def test_songs_can_be_partitioned_by_artist(self, spark, tmp_path):
        song_dir = write_landing_files(
            tmp_path / "in",
            {
                "1.json": [
                    make_song_record(artist_id="007"),
                    make_song_record(artist_id="8", year=1999),
                ]
            },
        )
        lake.load_song_folder(spark, song_dir, str(tmp_path), folder_per_artist=True)
        assert folders(tmp_path / "songs") == [
            "year=0/artist_id=007",
            "year=1999/artist_id=8",
        ]
        assert_rows_equal(
            read_folder(spark, str(tmp_path), lake.SONGS).select("artist_id"),
            [("007",), ("8",)],
        )

    def test_log_load_requires_songs_table(self, spark, landing_dir, tmp_path):
        with pytest.raises(FileNotFoundError, match="songs"):
            lake.load_log_folder(spark, f"{landing_dir}/log_data", f"{tmp_path}/lake")
        assert not (tmp_path / "lake").exists()


class TestRelational:
    MONDAY, NEXT_SUNDAY = date(2020, 1, 6), date(2020, 1, 12)

    def assert_log_is_loaded(self, database):
        facts_df = database.read(relational.SONGPLAYS).select(
            "songplay_id", "start_time", "song_id"
        )
        days = (self.MONDAY, self.MONDAY, self.MONDAY, self.NEXT_SUNDAY)
        assert_rows_equal(
            facts_df, zip((1, 2, 3, 4), days, ("S1", "S1", None, None), strict=True)
        )
        assert_rows_equal(database.read(USERS), [(1, "Ava", "Tarn", "F", "paid")])
        time_df = database.read(relational.TIME).select("start_time", "hour", "weekday")
        assert_rows_equal(time_df, [(self.MONDAY, 10, 0), (self.NEXT_SUNDAY, 10, 6)])
        counts_df = database.read(relational.LOADED_FILES).select(
            *relational.FILE_COUNTS
        )
        assert_rows_equal(counts_df, [(4, 3, 0, 2, 1, 1), (2, 1, 1, 0, 0, 1)])

    def test_satisfies_key_constraints_and_quarantines_invalid_input(
        self, database, landing_dir
    ):
        reports = relational.build_relational(database, landing_dir)

        assert [(report.found, report.processed) for report in reports] == [
            (5, 5),
            (2, 2),
        ]
        self.assert_log_is_loaded(database)
        songs_df = database.read(relational.SONGS).select(
            "song_id", "artist_id", "title"
        )
        assert_rows_equal(songs_df, [(*ids, "Tide") for ids in SAME_TITLE_SONGS])
        assert_rows_equal(
            database.read(relational.ARTISTS).select("artist_name"),
            [("Lumen",), ("Orla",)],
        )
        enforce(
            build_constraint_report(
                {table: database.read(table) for table in STAR_TABLES}
            )
        )
        assert_rows_equal(
            database.read(relational.REJECTED_SONGS).select("title"), [("Nameless",)]
        )
        assert_rows_equal(
            database.read(relational.REJECTED_PLAYS).select("userid"), [("x",)]
        )
        assert_rows_equal(
            database.read(relational.REJECTED_LINES).select("path", "line_no", "field"),
            [
                (f"file:{landing_dir}/song_data/B/B/T5.json", 2, None),
                (
                    f"file:{landing_dir}/log_data/2020/01/2020-01-06-events.json",
                    5,
                    "sessionId",
                ),
            ],
        )

    def test_interrupted_load_resumes_then_processes_only_new_files(
        self, database, landing_dir, monkeypatch
    ):
        original_write = Database._write
        fact_writes = []
        log_dir = f"{landing_dir}/log_data"

        def fail_after_second_fact_write(self, table, df, version):
            original_write(self, table, df, version)
            if table is relational.SONGPLAYS:
                fact_writes.append(version)
                if len(fact_writes) == 2:
                    raise OSError("made-up stop")

        monkeypatch.setattr(Database, "_write", fail_after_second_fact_write)
        with pytest.raises(OSError, match="made-up stop"):
            relational.build_relational(database, landing_dir, files_per_commit=1)
        assert database.read(relational.SONGPLAYS).count() == 3
        assert_rows_equal(database.read(USERS).select("level"), [("free",)])

        assert relational.load_log_folder(database, log_dir).processed == 1
        self.assert_log_is_loaded(database)

        write_landing_files(
            Path(log_dir),
            {"2019/12/2019-12-31-events.json": [event(ts=epoch_ms(days=-6))]},
        )
        assert relational.load_log_folder(database, log_dir).processed == 1
        assert_rows_equal(
            database.read(relational.SONGPLAYS).select("songplay_id"),
            [(i,) for i in range(1, 6)],
        )
        assert database.read(relational.REJECTED_LINES).count() == 2

    def test_skips_loaded_files_regardless_of_input_directory(
        self, database, landing_dir
    ):
        assert (
            relational.load_log_folder(database, f"{landing_dir}/log_data").processed
            == 2
        )
        assert (
            relational.load_log_folder(
                database, f"file://{landing_dir}/log_data/2020/01/"
            ).processed
            == 0
        )
        assert database.read(relational.SONGPLAYS).count() == 4

    def test_song_load_is_idempotent(self, database, landing_dir):
        for _ in range(2):
            relational.load_song_folder(database, f"{landing_dir}/song_data")
        assert [
            database.read(table).count() for table in relational.CATALOG_TABLES
        ] == [3, 2, 1, 1]


class TestWarehouse:
    def test_rebuild_is_idempotent_and_song_join_avoids_shuffle(
        self, spark, database, landing_dir
    ):
        for _ in range(2):
            warehouse.build_warehouse(
                database, SourceConfig.below(landing_dir), slices=3
            )

        facts_df = database.read("songplays")
        songs_df = database.read("songs")
        plays_df = facts_df.select("start_time", "user_id", "song_id", "artist_id")
        assert_rows_equal(
            plays_df,
            [(time, 1, *ids) for time in (FIRST, EARLY) for ids in SAME_TITLE_SONGS],
        )
        assert_rows_equal(facts_df.select("songplay_id"), [(i,) for i in range(6)])
        assert_rows_equal(
            database.read("time").select("start_time", "weekday"),
            [(FIRST, 1), (EARLY, 1)],
        )
        assert_rows_equal(
            database.read("users").select("user_id", "level"),
            [(1, "free"), (1, "paid")],
        )
        assert_rows_equal(
            songs_df.select("song_id"), [("S1",), ("S1",), ("S2",), ("S3",)]
        )
        assert [database.read(table).count() for table in STAGING_TABLES] == [6, 5]
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            assert "Exchange" not in get_physical_plan(
                facts_df.join(songs_df, "song_id")
            )

    def test_reset_schema_leaves_only_declared_tables(self, database):
        database.spark.sql(
            f"CREATE TABLE {database.name}.leftover (id int) USING parquet"
        )
        warehouse.reset_schema(database)
        expected_schemas = {
            table.name: table.columns for table in (*STAGING_TABLES, *STAR_TABLES)
        }
        assert {
            name: dict(database.read(name).dtypes) for name in database.table_names()
        } == expected_schemas


class TestScheduled:
    def test_appends_each_play_exactly_once_despite_task_failure(
        self, database, landing_dir, monkeypatch
    ):
        load = scheduled.ScheduledLoad(database, retry_delay_seconds=0)
        sources = SourceConfig.below(landing_dir)

        def make_fact_row(time, song_id):
            return md5(f"5{time}".encode()).hexdigest(), time, song_id

        def read_facts():
            return database.read(scheduled.SONGPLAYS).select(
                "songplay_id", "start_time", "song_id"
            )

        load.run(sources)
        expected = [
            make_fact_row(SUNDAY, None),
            *(
                make_fact_row(time, song_id)
                for time in (at(), at(), EARLY)
                for song_id in ("S1", "S2")
            ),
        ]
        assert_rows_equal(read_facts(), expected)
        assert_rows_equal(
            database.read(scheduled.TIME).select("month", "weekday"),
            [("1", "0"), *[("1", "1")] * 6],
        )
        coordinates_df = database.read(scheduled.ARTISTS).select(
            "artist_latitude", "artist_longitude"
        )
        assert_rows_equal(coordinates_df, [(10, -20)] * 3)

        original_load_fact = load.load_fact
        failures = [OSError("made-up failure")]

        def fail_once_after_loading():
            original_load_fact()
            if failures:
                raise failures.pop()

        monkeypatch.setattr(load, "load_fact", fail_once_after_loading)
        write_landing_files(
            Path(sources.log_dir),
            {"2020/01/2020-01-13-events.json": [event(song="Same second")]},
        )
        load.run(sources)
        assert_rows_equal(read_facts(), [*expected, make_fact_row(at(), None)])
        assert [
            database.read(table).count() for table in (*STAGING_TABLES, scheduled.TIME)
        ] == [7, 5, 8]

        load.stage_events(sources._replace(log_dir=f"{sources.log_dir}/2020/01"))
        load.load_fact()
        assert read_facts().count() == 8

    def test_empty_table_fails_quality_check_after_three_retries(
        self, database, tmp_path, caplog
    ):
        write_landing_files(
            tmp_path,
            {
                "song_data/1.json": [make_song_record()],
                "log_data/1.json": [event(page="Home")],
            },
        )
        with pytest.raises(QualityError, match=r"songplays.*time.*users"):
            scheduled.ScheduledLoad(database, retry_delay_seconds=0).run(
                SourceConfig.below(str(tmp_path))
            )
        assert caplog.text.count("check_quality failed") == 3


def test_progress_is_reported_after_each_commit_and_matches_row_counts(
    database, tmp_path
):
    write_landing_files(
        tmp_path, {"song_data/1.json": [make_song_record(), make_song_record()]}
    )
    write_landing_files(
        tmp_path / "log_data",
        {"_a.json": [event()], "b.json": [], "c.json": [event(), "broken", event()]},
    )
    tables = {"song": progress.STAGING_SONGS, "log": progress.STAGING_EVENTS}
    updates = []

    def on_progress(update):
        assert database.read(tables[update.source]).count() == update.records_done
        updates.append(update)

    progress.stage_in_batches(
        database, SourceConfig.below(str(tmp_path)), report=on_progress
    )
    assert updates[:2] == [("song", 1, 0, 0, 0), ("song", 1, 1, 2, 1)]
    assert updates[2:] == [
        ("log", 3, 0, 0, 0),
        ("log", 3, 2, 1, 1),
        ("log", 3, 3, 3, 2),
    ]


def test_each_staging_batch_reads_only_its_own_files(database, tmp_path, monkeypatch):
    write_landing_files(
        tmp_path, {f"song_data/{n}.json": [make_song_record()] for n in range(3)}
    )
    paths_per_batch = []
    original_read_lines = file_tree.read_lines

    def spy_read_lines(files, location):
        paths_per_batch.append(sorted(row.path for row in files.collect()))
        return original_read_lines(files, location)

    monkeypatch.setattr(file_tree, "read_lines", spy_read_lines)
    progress.stage_in_batches(database, SourceConfig.below(str(tmp_path)))
    assert paths_per_batch == [
        ["song_data/0.json", "song_data/1.json"],
        ["song_data/2.json"],
    ]
    assert database.read(progress.STAGING_SONGS).count() == 3
