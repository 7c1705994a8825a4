"""Tests for reading and staging landing folders. The invalid lines are synthetic."""

import json

import pytest
from pyspark.sql.functions import expr

from starmart.quality.constraints import QualityError
from starmart.quality.deliveries import build_file_manifest, quarantine
from starmart.schemas import LOG_FIELDS, STAGING_EVENTS, STAGING_SONGS, Table
from starmart.sources import file_tree, landing, staging
from starmart.sources.json_paths import read_json_paths
from tests.compare import assert_rows_equal
from tests.fixtures import session_settings
from tests.samples import at, event, write_landing_files, epoch_ms, make_song_record


@pytest.fixture(params=[landing.TINY_FILE_BYTES, 0], ids=["read whole", "read by line"])
def either_reader(request, monkeypatch):
    monkeypatch.setattr(landing, "TINY_FILE_BYTES", request.param)


@pytest.fixture
def tree(tmp_path, either_reader):
    return write_landing_files(
        tmp_path / "in box" / "data",
        {
            "top.json": ["1"],
            "A/B/one + two%20.json": ["2", "", "3"],
            "A/C/deep.json": ["4"],
            "A/C/empty.json": [],
            "A/C/.ipynb_checkpoints/deep.json": ["copy"],
            "A/C/deep.json.tmp": ["copy"],
            "A/notes.txt": ["note"],
        },
    )


def test_finds_data_files_recursively(spark, tree):
    special_path = "data/A/B/one + two%20.json"
    expected = [("data/top.json", 1, "1"), ("data/A/C/deep.json", 1, "4")]
    expected += [(special_path, 1, "2"), (special_path, 2, ""), (special_path, 3, "3")]
    assert_rows_equal(landing.read_numbered_lines(spark, f"{tree}/"), expected)
    assert_rows_equal(
        landing.Delivery(spark, tree).filled_paths(),
        {(path,) for path, _, _ in expected},
    )
    assert landing.Delivery(spark, tree).count_files() == 4


def test_glob_or_file_path_limits_scan(spark, tree):
    for location, expected in (
        ("*/C/*.json", ("data/A/C/deep.json", "4")),
        ("top.json", ("top.json", "1")),
    ):
        assert_rows_equal(
            landing.Delivery(spark, f"{tree}/{location}")
            .lines()
            .select("path", "line"),
            [expected],
        )


@pytest.mark.usefixtures("either_reader")
def test_splits_lines_only_on_line_feed(spark, tmp_path):
    (tmp_path / "1.json").write_bytes("\ufeffa\r\nb\rc\n\nd".encode())
    lines_df = landing.read_numbered_lines(spark, str(tmp_path)).select(
        "line_no", "line"
    )
    assert_rows_equal(lines_df, [(1, "a\r"), (2, "b\rc"), (3, ""), (4, "d")])


@pytest.mark.usefixtures("either_reader")
def test_does_not_open_files_before_start_path(spark, tmp_path):
    folder = write_landing_files(
        tmp_path / "data", {"1.json": ["old"], "2.json": ["new"]}
    )
    lines_df = landing.Delivery(spark, folder).lines(from_path="data/2.json")
    (tmp_path / "data" / "1.json").unlink()
    assert_rows_equal(lines_df.select("line"), [("new",)])


@pytest.mark.usefixtures("nothing_is_small")
def test_numbers_lines_across_file_splits(spark, tmp_path):
    folder = write_landing_files(
        tmp_path / "data",
        {"large.json": [f"line {line_no}" for line_no in range(1, 20_001)]},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 15_000}):
        assert (
            landing.Delivery(spark, folder).lines().select("split").distinct().count()
            > 10
        )
        lines_df = landing.read_numbered_lines(spark, folder).select("line_no", "line")
    assert_rows_equal(
        lines_df, [(line_no, f"line {line_no}") for line_no in range(1, 20_001)]
    )


def test_staging_casts_fields_and_overwrites_table(database, tmp_path):
    lines = [
        event(ts=epoch_ms() + 7),
        event(ts=epoch_ms() + 7),
        event(page="Home", userId="", song=None),
        event(status="ok"),
    ]
    folder = write_landing_files(tmp_path, {"log.json": lines})
    for _ in range(2):
        staging.stage_events(database, folder)
    staged_df = database.read(STAGING_EVENTS)
    assert dict(staged_df.dtypes) == STAGING_EVENTS.columns
    play = ("Tide", "Ava", at(milliseconds=7), 1)
    assert_rows_equal(
        staged_df.select("song", "first_name", "ts", "user_id"),
        [play, play, (None, "Ava", at(), None)],
    )


def test_stages_every_record_in_song_file(database, tmp_path):
    records = [make_song_record(), make_song_record(song_id=None, artist_latitude=None)]
    staging.stage_songs(
        database, write_landing_files(tmp_path, {"A/B/C/track.json": records})
    )
    assert_rows_equal(database.read(STAGING_SONGS), [row.values() for row in records])


def test_json_paths_file_maps_fields_by_position(spark, database, tmp_path):
    paths = {
        column: f"$['{staging.EVENT_MAPPING.get(column, column)}']"
        for column in STAGING_EVENTS.columns
    }
    paths |= {
        "song": "$.title",
        "user_agent": "$.device.names[1]",
        "location": "$['absent']",
    }
    write_landing_files(
        tmp_path,
        {
            "paths.txt": [{"jsonpaths": list(paths.values())}],
            "short.txt": [{"jsonpaths": ["$.artist"]}],
        },
    )
    folder = write_landing_files(
        tmp_path, {"log.json": [event(title="Renamed", device={"names": ["a", "b"]})]}
    )

    staging.stage_events(
        database,
        folder,
        read_json_paths(spark, f"{tmp_path}/paths.txt", STAGING_EVENTS.columns),
    )

    staged_df = database.read(STAGING_EVENTS).select(
        "song", "user_agent", "location", "session_id"
    )
    assert_rows_equal(staged_df, [("Renamed", "b", None, 5)])
    with pytest.raises(ValueError, match="18 columns"):
        read_json_paths(spark, f"{tmp_path}/short.txt", STAGING_EVENTS.columns)


def test_strict_quarantine_raises_only_on_invalid_lines(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "good/1.json": [event(), ""],
            "bad/1.json": [event(), json.dumps(event())[:40]],
        },
    )
    valid_df, invalid_df = (
        landing.read_numbered_lines(spark, f"{tmp_path}/{name}")
        for name in ("good", "bad")
    )
    assert quarantine({"log": valid_df}, f"{tmp_path}/first", strict=True).isEmpty()
    with pytest.raises(QualityError, match="1 lines"):
        quarantine({"log": invalid_df}, f"{tmp_path}/second", strict=True)
    rejected_df = spark.read.parquet(f"{tmp_path}/second/rejected_lines")
    assert_rows_equal(
        rejected_df.select("source", "path", "line_no", "reason"),
        [("log", "bad/1.json", 2, "not_object")],
    )


class TestHiddenFiles:
    NAMES = (
        "a.json",
        "_b.json",
        ".d.json",
        "_late/c.json",
        "x/_k=1/e f+.json",
        "x/.y/_g%41.json",
        "_metadata/h.json",
    )

    @pytest.fixture
    def folder(self, tmp_path):
        files = {
            name: [event(song=name)]
            for name in (*self.NAMES, "_late/.ipynb_checkpoints/c.json", "_b.json.tmp")
        }
        return write_landing_files(tmp_path / "_in box", files | {"_empty.json": []})

    @pytest.mark.parametrize(
        "wide_level", [file_tree.WIDE_LEVEL, 1], ids=["narrow tree", "wide tree"]
    )
    def test_each_file_is_staged_once_and_listed_in_manifest(
        self, spark, database, folder, monkeypatch, wide_level
    ):
        monkeypatch.setattr(file_tree, "WIDE_LEVEL", wide_level)
        staging.stage_events(database, folder)
        assert_rows_equal(
            database.read(STAGING_EVENTS).select("song"),
            [(name,) for name in self.NAMES],
        )
        manifest_df = build_file_manifest(
            landing.read_numbered_lines(spark, folder), LOG_FIELDS
        )
        assert_rows_equal(
            manifest_df.select("path", "records"),
            [(f"_in box/{name}", 1) for name in self.NAMES],
        )
        assert landing.Delivery(spark, folder).count_files() == len(self.NAMES) + 1

    @pytest.mark.parametrize(
        ("pattern", "by_pattern", "expected"),
        [
            ("*", False, NAMES),
            ("{_l,x}*/[a-c].json", False, NAMES[3:4]),
            ("*n", True, NAMES[:3]),
            ("none/*", True, ()),
        ],
    )
    def test_glob_patterns_match_hidden_files(
        self, spark, folder, pattern, by_pattern, expected
    ):
        records_df = landing.Delivery(
            spark, f"{folder}/{pattern}", by_pattern=by_pattern
        ).records({"song": "string"})
        assert_rows_equal(records_df.select("song"), [(name,) for name in expected])

    def test_reads_large_hidden_file_in_splits(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(file_tree, "SPLIT_BYTES", 7)
        lines = ["a" * (line_no % 17) for line_no in range(1, 60)]
        (tmp_path / "_1.json").write_text("\ufeff" + "\n".join(lines))
        assert_rows_equal(
            landing.read_numbered_lines(spark, str(tmp_path)).select("line_no", "line"),
            enumerate(lines, 1),
        )


def test_json_paths_extract_nested_values_with_strict_types(database, tmp_path):
    table = Table(
        "mapped",
        {
            "line_no": "bigint",
            "at": "timestamp_ntz",
            "kind": "string",
            "n": "int",
            "tag": "string",
        },
    )
    valid_lines = {
        '{"ts": -1, "device": {"kind": "a\\"b", "n": 7}, "tags": [0, 1.50], "status": "x"}': (
            -1,
            'a"b',
            7,
            "1.50",
        ),
        '{"device": "{\\"kind\\": \\"text\\"}", "tags": {"1": "object"}, "TS": "x"}': (
            None,
            None,
            None,
            None,
        ),
        '{"device": [{"kind": "list"}], "tags": "[1, 2]"}': (None, None, None, None),
        '{"device": {"n": "bad"}, "device": 5, "tags": [null, {"a": [1e2]}]}': (
            None,
            None,
            None,
            '{"a":[1e2]}',
        ),
        '{"device": {"kind": 1, "kind": true, "n": "bad", "n": -0}, "ts": "x", "ts": null}': (
            None,
            "true",
            0,
            None,
        ),
    }
    type_mismatch_lines = [
        '{"device": {"n": "7"}}',
        '{"device": {"n": 7.0}}',
        '{"device": {"n": 2147483648}}',
        '{"ts": [1]}',
    ]
    folder = write_landing_files(
        tmp_path / "in",
        {
            "1.json": [
                *valid_lines,
                *type_mismatch_lines,
                "{} {}",
                "{1: 2}",
                '{"ts": 01}',
                "",
            ]
        },
    )
    paths = ["$['ts']", "$.device.kind", "$['device']['n']", "$.tags[1]"]
    write_landing_files(
        tmp_path, {"paths": [{"jsonpaths": paths}], "short": [{"jsonpaths": paths[1:]}]}
    )

    staging.stage_through_paths(database, table, folder, f"{tmp_path}/paths")
    with pytest.raises(ValueError, match="3 paths for 4 columns"):
        staging.stage_through_paths(database, table, folder, f"{tmp_path}/short")

    staged_df = database.read(table).withColumn(
        "at", expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', at)")
    )
    assert_rows_equal(
        staged_df,
        [(line_no, *values) for line_no, values in enumerate(valid_lines.values(), 1)],
    )
