"""Test builders for events, song records, landing files and datasets. All users, songs and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.datasets import DATASETS

EPOCH = datetime(1970, 1, 1)
MONDAY = datetime(2020, 1, 6, 10)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**later: float) -> datetime:
    """Return `MONDAY` (2020-01-06 10:00) offset by the given `timedelta` arguments."""
    return MONDAY + timedelta(**later)


def epoch_ms(**later: float) -> int:
    """Return `at(**later)` as epoch milliseconds."""
    return (at(**later) - EPOCH) // timedelta(milliseconds=1)


def event(**overrides: object) -> dict:
    """Build a play event for the default `make_song_record` song, keyed by the raw JSON field names."""
    return {
        "artist": "Lumen",
        "auth": "Logged In",
        "firstName": "Ava",
        "gender": "F",
        "itemInSession": 0,
        "lastName": "Tarn",
        "length": 200.5,
        "level": "free",
        "location": "Northby",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "sessionId": 5,
        "song": "Tide",
        "status": 200,
        "ts": epoch_ms(),
        "userAgent": "Player/1",
        "userId": "1",
        **overrides,
    }


def make_song_record(**overrides: object) -> dict:
    """Build a song record with optional field overrides."""
    return {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": 10.7,
        "artist_longitude": -20.7,
        "artist_location": "",
        "artist_name": "Lumen",
        "song_id": "S1",
        "title": "Tide",
        "duration": 200.5,
        "year": 0,
        **overrides,
    }


def to_arrow_table(dataset: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the dataset's schema, lowercasing field names and filling missing columns with null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in DATASETS[dataset].items()
        ]
    )
    return pa.Table.from_pylist(
        [{key.lower(): value for key, value in row.items()} for row in rows], schema
    )


def make_df(spark: SparkSession, dataset: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the dataset's schema."""
    schema = ", ".join(
        f"{column} {sql_type}" for column, sql_type in DATASETS[dataset].items()
    )
    return spark.createDataFrame(to_arrow_table(dataset, rows), schema)


def as_log_lines(events: Iterable[Mapping], day: int = 6) -> list[dict]:
    """Add a line number and a log file date (the given day in January 2020) to each event."""
    return [
        {"file_date": date(2020, 1, day), "line_no": line_no, **row}
        for line_no, row in enumerate(events, 1)
    ]


def write_parquet(path: Path, dataset: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the dataset's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(dataset, rows), path)


def write_landing_files(
    landing_dir: Path, files: Mapping[str, Iterable[Mapping | str]]
) -> str:
    """Write JSON Lines files under `landing_dir`. String entries are written verbatim."""
    for relative_path, lines in files.items():
        path = landing_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            "".join(
                f"{line if isinstance(line, str) else json.dumps(line)}\n"
                for line in lines
            ).encode()
        )
    return str(landing_dir)


def write_landing_sample(landing_dir: Path) -> str:
    """Write sample landing files that exercise every rule difference between the four builds."""
    first_play = event(ts=epoch_ms(milliseconds=250))
    return write_landing_files(
        landing_dir,
        {
            "song_data/A/A/T1.json": [make_song_record()],
            "song_data/A/B/T2.json": [make_song_record(song_id="S2", year=1999)],
            "song_data/B/A/T3.json": [
                make_song_record(
                    song_id="S3", artist_id="A2", artist_name="Orla", duration=90.0
                )
            ],
            "song_data/B/B/T4.json": [
                make_song_record(
                    title="Tide (live)", artist_name="Lumen & Co", year=None
                )
            ],
            "song_data/B/B/T5.json": [
                make_song_record(song_id=None, title="Nameless"),
                '{"song_id": "S9", "tit',
            ],
            "log_data/2020/01/2020-01-06-events.json": [
                first_play,
                first_play,
                event(page="Home", userId="", song=None),
                event(ts=epoch_ms(hours=-3), length=200.8),
                event(sessionId="five"),
            ],
            "log_data/2020/01/2020-01-12-events.json": [
                event(
                    ts=epoch_ms(days=6), song="Unheard", level="paid", firstName="Eva"
                ),
                event(ts=epoch_ms(days=6, hours=1), song="Unheard", userId="x"),
            ],
            "log_data/2020/01/.ipynb_checkpoints/2020-01-12-events.json": [
                event(userId="77")
            ],
        },
    )


class _EdgeCaseRowGenerator:
    """Generate random low-cardinality rows with frequent ties, duplicates and near matches, and nulls in any column."""

    TITLES = (
        "Tide",
        "tide",
        "Tides",
        " Tide",
        "Tdie",
        "Café",
        "Café",
        "",
        "Ωμέγα",
        "\U0001f3b5 up",
        "é" * 200,
    )
    NAMES = (
        "Lumen",
        "LUMEN ",
        "Orla",
        "Orla  Vey",
        "orla vey",
        "",
        "Ａ",
        "\U0001f3b8",
        "Zed",
        "x" * 300,
    )
    LENGTHS = (200.5, 200.9, 202.5, 0.4, -1.5, 30.0, 7300.0)
    USERS = (
        "1",
        "1",
        "1",
        "1",
        "2",
        "02",
        "3",
        "4",
        "5",
        "9" * 18,
        "9" * 19,
        "",
        " 3",
        "3\n",
        "x",
        "٣",
    )
    PAGES = (*["NextSong"] * 10, "Home", "nextsong", "Upgrade", "Submit Upgrade")

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.catalog = [self._clean_record() for _ in range(30)]

    def holes(self, row: Mapping, *required: str) -> dict:
        return {
            key: None if key not in required and self.random.random() < 0.06 else value
            for key, value in row.items()
        }

    def repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def _clean_record(self) -> dict:
        return make_song_record(
            artist_id=f"A{self.random.randrange(12)}",
            artist_name=self.pick(self.NAMES),
            artist_latitude=self.pick([0.5, -0.4, -1.5, 89.49, 1e19]),
            artist_location=self.pick(["", "Westmere"]),
            song_id=self.pick(["", *(f"S{i}" for i in range(20))]),
            title=self.pick(self.TITLES),
            duration=self.pick(self.LENGTHS),
            year=self.pick([0, -3, 1999, 2000, 2011]),
        )

    def song(self) -> dict:
        return (
            self.catalog[0] if self.random.random() < 0.33 else self.pick(self.catalog)
        )

    def instant(self) -> int:
        if self.random.random() < 0.05:
            return self.pick([-1500, -1, 0, 999])
        days = self.pick([-8, -7, -6, 0, 0, 1, 20])
        minutes = self.pick([0, 0, 1, 30, 61, 839])
        return epoch_ms(
            days=days, minutes=minutes, milliseconds=self.pick([0, 0, 1, 100_250])
        )

    def event(self) -> dict:
        song = self.song()
        return self.holes(
            event(
                artist=song["artist_name"],
                song=self.pick(
                    [*[song["title"]] * 4, self.pick(self.TITLES), "Unheard"]
                ),
                length=self.pick([*[song["duration"]] * 4, self.pick(self.LENGTHS)]),
                firstName=self.pick(["Ava", "Bo"]),
                itemInSession=self.random.randrange(3),
                level=self.pick(["free", "free", "paid"]),
                page=self.pick(self.PAGES),
                sessionId=self.pick([5, 5, 6, 7, -8, 2**40]),
                status=self.pick([200, 200, 404]),
                ts=self.instant(),
                userId=self.pick(self.USERS),
            )
        )

    def play(self) -> dict:
        song = self.song()
        return self.holes(
            {
                "start_time": EPOCH + timedelta(milliseconds=self.instant()),
                "user_id": self.pick([1, 1, 2, 3, 99]),
                "song_id": self.pick([*[song["song_id"]] * 5, "gone"]),
                "artist_id": song["artist_id"],
                "level": self.pick(["free", "paid"]),
                "session_id": self.pick([5, 5, 5, 6, 7, 8]),
                "location": self.pick(["Northby", "", "Southby"]),
                "user_agent": "Player/1",
            }
        )

    def lines(
        self, paths: list[str], rows: list[dict], numeric_field: str
    ) -> list[dict]:
        raw_lines = [
            json.dumps(row, ensure_ascii=self.pick([True, False]))
            for row in self.repeats(rows)
        ]
        raw_lines += [
            json.dumps({**rows[0], numeric_field: invalid})
            for invalid in ("12", "", 1.5, [1], {"a": 1}, True, 2**31)
        ]
        raw_lines += [
            json.dumps({**rows[1], "extra": {"a": [1]}, numeric_field.upper(): "x"}),
            "{}",
            raw_lines[0][:-9],
        ]
        raw_lines += [
            raw_lines[1] + " {}",
            f"[{raw_lines[2]}]",
            "plain text",
            "12",
            "null",
            "",
            " \t",
        ]
        assignments = [
            (self.pick(paths), line)
            for line in self.random.sample(raw_lines, len(raw_lines))
        ]
        return [
            {"path": path, "line_no": line_no, "line": line}
            for path in paths
            for line_no, line in enumerate(
                [line for line_path, line in assignments if line_path == path]
                or [None],
                1,
            )
        ]


def write_edge_case_datasets(data_dir: Path, seed: int = 1) -> str:
    """Write small edge-case datasets that satisfy key and not-null constraints but are otherwise largely unconstrained."""
    generator = _EdgeCaseRowGenerator(seed)
    events = generator.repeats([generator.event() for _ in range(500)])
    records = [generator.holes(row) for row in generator.catalog * 2]
    songs = {
        row["song_id"]: generator.holes(row, "song_id")
        for row in reversed(generator.catalog[:20])
    }
    users = [
        {"user_id": user_id, "first_name": "Cy", "last_name": "Roe", "level": "paid"}
        for user_id in (1, 3, 50)
    ]
    non_data_files = [
        "a/.ipynb_checkpoints/copy.json",
        "a/copy.json.tmp",
        "a/notes.txt",
        "a/loud.JSON",
    ]
    file_names = [
        "a/1.json",
        "a/10.json",
        "a/2 b+c%20.json",
        "b/c/d.json",
        "b/e.json",
        "top.json",
        "z/1.json",
        *non_data_files,
    ]
    datasets = {
        "log_events": generator.repeats(
            as_log_lines(events[:200], 1)
            + as_log_lines(events[200:400], 7)
            + as_log_lines(events[400:], 26)
        ),
        "song_records": generator.repeats(
            [{"track_id": f"T{i}", **row} for i, row in enumerate(records)]
        ),
        "log_lines": generator.lines(
            [f"log_data/{name}" for name in file_names], events[:250], "status"
        ),
        "song_lines": generator.lines(
            [f"song_data/{name}" for name in file_names], records, "year"
        ),
        "stored_plays": [
            {"songplay_id": 3 * i - 7, **row}
            for i, row in enumerate(
                generator.repeats([generator.play() for _ in range(250)])
            )
        ],
        "stored_users": [*users, {"user_id": 2, "gender": "M"}],
        "stored_songs": [*songs.values(), make_song_record(song_id="old")],
        "stored_artists": generator.repeats(
            [generator.holes(row, "artist_id") for row in generator.catalog[:16]]
        ),
    }
    for name, rows in datasets.items():
        write_parquet(
            data_dir / f"{name}.parquet", name, generator.random.sample(rows, len(rows))
        )
    return str(data_dir)
