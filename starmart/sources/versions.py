"""Versioned database layout: one directory per table and load, plus a commit marker for each completed load.

    <database>/<table>/<number>-<load id>-<attempt>/...
    <database>/_commits/<number>-<load id>-<attempt>

Directories without a commit marker are never read. The version that created a table also stores its definition.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from starmart.schemas import Table
from starmart.sources import storage
from starmart.sources.folders import list_partitions
from starmart.sources.scratch import unique_token

# Load IDs of the commits that (re)create tables or reset the whole database.
CREATED, RESET = "created", "reset"

_DEFINITION_FILE = "_table.json"
_VERSION_NAME = re.compile(r"\d+-\w+-\w+", re.ASCII)

# Versions started by this process. Only their files may be deleted.
_started_in_this_run: set[str] = set()


def load_id_of(version: str) -> str:
    """Return the ID of the load that wrote a version."""
    return version.split("-")[1]


def _versions_since_load(load_id: str, versions: list[str]) -> list[str]:
    start = max(
        (
            index
            for index, version in enumerate(versions)
            if load_id_of(version) == load_id
        ),
        default=0,
    )
    return versions[start:]


@dataclass(frozen=True)
class VersionStore:
    """Manages the versions under a database's root directory. Version names sort in commit order."""

    spark: SparkSession
    root: str

    def folder(self, table_name: str, version: str) -> str:
        """Return the directory that holds a table's files for a version."""
        return f"{self.root}/{table_name}/{version}"

    def committed(self) -> list[str]:
        """Return the committed versions since the last reset, including the reset itself."""
        return _versions_since_load(RESET, self._below("_commits"))

    def begin(self, load_id: str, committed: Sequence[str] | None = None) -> str:
        """Start the next version and return its name. `committed` is read from storage if not provided."""
        committed = self.committed() if committed is None else committed
        next_number = (
            max((int(version.split("-")[0]) for version in committed), default=0) + 1
        )
        version = f"{next_number:08d}-{load_id}-{unique_token()}"
        _started_in_this_run.add(version)
        return version

    def complete(self, version: str) -> None:
        """Write the commit marker that makes a version visible to readers."""
        storage.make_folder(self.spark, f"{self.root}/_commits/{version}")

    def create(self, tables: Iterable[Table]) -> str:
        """Create or recreate the tables as empty and return the new version."""
        version = self.begin(CREATED)
        for table in tables:
            path = f"{self.folder(table.name, version)}/{_DEFINITION_FILE}"
            storage.write_text(self.spark, path, json.dumps(asdict(table)))
        self.complete(version)
        return version

    def histories(
        self, table_names: Iterable[str] | None = None
    ) -> dict[Table, list[str]]:
        """Map each existing table's stored definition to its versions since creation, optionally filtered by name."""
        committed = set(self.committed())
        names = self._table_names() if table_names is None else table_names
        histories = {
            name: _versions_since_load(
                CREATED, sorted(committed.intersection(self._below(name)))
            )
            for name in names
        }
        return {
            self._definition(name, history[0]): history
            for name, history in histories.items()
            if history
        }

    def newest_per_partition(
        self, table: Table, history: Sequence[str]
    ) -> dict[str, str]:
        """Map each partition of a table to the latest version in `history` that wrote it."""
        return {
            partition: version
            for version in history
            for partition in list_partitions(
                self.spark, self.folder(table.name, version), table.partition_by
            )
        }

    def retired_paths(self) -> list[str]:
        """Return obsolete paths from superseded, dropped or incomplete loads. Safe to delete when no job is running."""
        return [path for _, path in self._retired(self._table_names())]

    def free_retired(self, table_names: Sequence[str] | None = None) -> list[str]:
        """Delete this run's obsolete paths for the given tables (default: all) and return those from earlier runs."""
        retained_paths = []
        for version, path in list(
            self._retired(self._table_names() if table_names is None else table_names)
        ):
            if version in _started_in_this_run:
                filesystem, hadoop_path = storage.resolve(self.spark, path)
                filesystem.delete(hadoop_path, True)
            else:
                retained_paths.append(path)
        return retained_paths

    def _retired(self, table_names: Sequence[str]) -> Iterator[tuple[str, str]]:
        histories = {
            table.name: (table, history)
            for table, history in self.histories(table_names).items()
        }
        for name in table_names:
            table, history = histories.get(name, (None, [None]))
            active_versions = (
                set(self.newest_per_partition(table, history).values())
                if table
                else set()
            )
            for version in (
                version
                for version in self._below(name)
                if version not in active_versions
            ):
                version_dir = self.folder(name, version)
                if version != history[0]:
                    yield version, version_dir
                else:
                    data_entries = set(storage.list_names(self.spark, version_dir)) - {
                        _DEFINITION_FILE
                    }
                    yield from (
                        (version, f"{version_dir}/{entry}")
                        for entry in sorted(data_entries)
                    )

    def _below(self, name: str) -> list[str]:
        return list(
            filter(
                _VERSION_NAME.fullmatch,
                storage.list_names(self.spark, f"{self.root}/{name}"),
            )
        )

    def _table_names(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self.root)
            if not name.startswith("_")
        ]

    def _definition(self, table_name: str, version: str) -> Table:
        definition = json.loads(
            storage.read_text(
                self.spark, f"{self.folder(table_name, version)}/{_DEFINITION_FILE}"
            )
        )
        return Table(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in definition.items()
            }
        )
