"""End-to-end CLI tests, from ingesting landing files to running reports."""

import pytest

from starmart.cli import main
from starmart.sources.datasets import read_dataset
from starmart.sources.scratch import unique_token
from tests.compare import assert_rows_equal
from tests.samples import event, as_log_lines, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        exit_code = main([str(arg) for arg in args], spark)
        captured = capsys.readouterr()
        assert exit_code == status, captured.err
        return (captured.out + captured.err).replace(" ", "")

    return run_command


@pytest.fixture
def target(tmp_path):
    """Write an argument file that targets a new database and return its `@path` reference."""
    path = tmp_path / "target.args"
    path.write_text(f"--database=music_{unique_token()}\n--parent={tmp_path}\n")
    return f"@{path}"


def test_lake_build_report_and_snapshot(spark, run, landing_dir, tmp_path):
    lake_dir = tmp_path / "lake"
    data_dir = tmp_path / "data"
    run("lake", landing_dir, lake_dir)
    assert "alreadyholds" in run("lake", landing_dir, lake_dir, status=1)
    assert "|Orla|Tide|2|" in run("report", "top-songs", "--lake", lake_dir)
    assert "|6|" in run("sql", "SELECT count(*) FROM songplays", "--lake", lake_dir)

    run("snapshot", landing_dir, data_dir, "--lake", lake_dir)
    events_df = read_dataset(spark, str(data_dir), "log_events").selectExpr(
        "day(file_date)", "line_no"
    )
    assert_rows_equal(events_df, [(6, 1), (6, 2), (6, 3), (6, 4), (12, 6), (12, 7)])
    run("query", "users_by_level", data_dir, "--output", tmp_path / "levels")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/levels"), [("free", 1)])


def test_scheduled_load_runs_individual_tasks_and_quality_checks(
    run, landing_dir, target
):
    assert "nothinghasbeenloaded" in run("check", target, status=1)
    assert "table_name=songplays" in run(
        "scheduled", landing_dir, target, "--task", "quality", status=1
    )
    for task in (
        "create",
        "stage-events",
        "stage-songs",
        "fact",
        "dimensions",
        "dimensions",
        "quality",
    ):
        run("scheduled", landing_dir, target, "--task", task)
    assert "table_name=songplays,check=unique" in run(
        "check", target, "--strict", status=1
    )
    assert "|staging_events|NULL|" in run("usage", target)
    assert len(run("retired", target).split()) == 4


def test_stream_tracking_and_compaction(run, target, tmp_path):
    write_parquet(
        tmp_path / "events" / "1.parquet",
        "log_events",
        as_log_lines([event(), event()]),
    )
    run("track", "unique-events", tmp_path / "events", target)
    assert "unique_events:" in run("compact", target)
    assert "|1|" in run("sql", "SELECT count(*) FROM unique_events", target)


def test_warehouse_sql_load_repair_and_user_erasure(run, landing_dir, target, tmp_path):
    run("warehouse", landing_dir, target, "--slices", 2)
    assert "unique(song_id)" in run(
        "load",
        "songs",
        "SELECT * FROM songs",
        "--append",
        "--enforce",
        target,
        status=1,
    )
    run("load", "songs", "SELECT * FROM songs WHERE song_id != 'S3'", target)
    assert "song_id:1placeholders" in run("repair", target)
    write_parquet(tmp_path / "listeners.parquet", "stored_users", [{"user_id": 1}])
    run("erase", tmp_path / "listeners.parquet", target)
    assert "|0|" in run("sql", "SELECT count(*) FROM songplays", target)


def test_validate_summarizes_invalid_lines(run, landing_dir, tmp_path):
    assert "|log|wrong_type|sessionId|1|" in run(
        "validate", landing_dir, tmp_path / "quarantine"
    )


def test_lists_query_descriptions_and_rejects_unknown_query(run, tmp_path):
    assert "top_songsThetenmostplayedsongs" in run("list")
    assert "thereisnoquery" in run("query", "absent", tmp_path, status=1)
