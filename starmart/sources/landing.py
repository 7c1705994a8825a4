"""Readers for landing directories of JSON Lines files delivered by the app and the catalogue.

A location is a directory (read recursively), a single file, or a glob such as `song_data/A/*/*/*.json`.
Hidden files (names starting with `.` or `_`), which Spark normally skips, are included; see `file_tree`.
"""

import logging
import re
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
    zeroifnull,
)

from starmart.functions.numbers import total
from starmart.operators.frames import create_literal_df
from starmart.session import default_settings
from starmart.sources import file_tree, storage, task_files
from starmart.sources.json_lines import accepted, parse_lines
from starmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Source subdirectories of a landing directory.
LOG_FOLDER = "log_data"
SONG_FOLDER = "song_data"

# Only files with this suffix are loaded, excluding notebook checkpoint copies.
DATA_SUFFIX = ".json"
NOTEBOOK_CHECKPOINT_FOLDER = ".ipynb_checkpoints"

# Sort key that defines the read order of lines. `split` is the start offset of the input split within its file.
READING_ORDER = ("path", "split", "position")

# File listing schema: `location` is the fully qualified path, and `modified` is in epoch nanoseconds.
FILE_COLUMNS = {
    "path": "string",
    "location": "string",
    "size": "bigint",
    "modified": "bigint",
}

# Files up to this size are cheaper to read whole than line by line.
TINY_FILE_BYTES = 64 * 1024

_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{DATA_SUFFIX}"}
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"
_SCHEME_AND_HOST = r"^[^/]*(?://[^/]*)?"


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """Tune scans within the context: list wide directory trees on executors and pack ~1,000 files per task, not 32."""
    return default_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 16,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
            * spark.sparkContext.defaultParallelism,
        },
    )


def is_data_file(path: Column) -> Column:
    """Return a predicate that is true for the paths of data files to load."""
    return path.endswith(DATA_SUFFIX) & ~path.contains(NOTEBOOK_CHECKPOINT_FOLDER)


def _is_data_name(path: str) -> bool:
    return path.endswith(DATA_SUFFIX) and NOTEBOOK_CHECKPOINT_FOLDER not in path


def _decode_uri(uri: Column | str) -> Column:
    """Decode a file URI into the format returned by `storage.qualify_path`."""
    return url_decode(
        replace(regexp_replace(uri, "^([^/]*)///", "$1/"), lit("+"), lit("%2B"))
    )


def _relative_to(location: str, full_path: Column) -> Column:
    """Return `full_path` relative to the parent of an absolute location's non-glob base path."""
    parent_depth = max(
        re.sub(_SCHEME_AND_HOST, "", file_tree.glob_base_path(location)).count("/") - 1,
        0,
    )
    return regexp_extract(
        full_path, rf"(?s){_SCHEME_AND_HOST}(?:/[^/]+){{{parent_depth}}}/(.*)", 1
    )


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a `position` column that records scan order. Must be applied before any shuffle."""
    return lines_df.withColumn("position", monotonically_increasing_id())


class Delivery:
    """Reader for the data files at a location. The file listing is cached across reads.

    A file's `path` starts at the last component of the location's non-glob base path, or is fully qualified if
    `full_paths` is set. With `by_pattern`, the location is a glob that is matched against full paths, is the only
    file filter, and may match nothing.

    Small file sets use Spark's built-in sources. Larger ones are listed and opened in tasks, so the driver never
    holds the listing, unless PyArrow cannot access the file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        full_paths: bool = False,
        by_pattern: bool = False,
    ):
        self._spark = spark
        self._location = storage.qualify_path(spark, location)
        self._full_paths = full_paths
        self._by_pattern = by_pattern

    def tasks_can_reach(self) -> bool:
        """Return whether tasks can list and open the files directly. Warn if Spark's sources must be used instead."""
        if not (reachable := task_files.can_reach(self._location)):
            log.warning(
                "PyArrow cannot open %s, so names that start with '.' or '_' are not read",
                self._location,
            )
        return reachable

    def count_files(self) -> int:
        """Return the number of files, including empty ones."""
        if self._has_many_files:
            return self._listing.count()
        return len(self._whole_files._jdf.inputFiles()) + len(self._hidden)

    def files(self) -> DataFrame:
        """Return `FILE_COLUMNS` for every file, including empty ones. Requires PyArrow access to the location."""
        return self._listing.select(
            self._path(col("path")), col("path").alias("location"), "size", "modified"
        )

    def filled_paths(self) -> DataFrame:
        """Return the `path` of each non-empty file without opening it."""
        if self._has_many_files:
            return self.files().filter(col("size") > 0).select("path")
        visible_df = self._whole_files.select(
            self._path(_decode_uri("_metadata.file_path"))
        )
        return visible_df.union(self._hidden_listing().select("path"))

    def lines(
        self, from_path: str | None = None, to_path: str | None = None
    ) -> DataFrame:
        """Return each `line` with its `READING_ORDER` columns. Files outside the path range are not opened."""
        path = self._path(_decode_uri("file_path"))
        path_filter = lit(True)
        if from_path:
            path_filter &= col("path") >= from_path
        if to_path:
            path_filter &= col("path") <= to_path
        if self._has_many_files:
            return self.lines_of(self.files().filter(path_filter))
        lines_df = self._visible_lines.select(path, "split", "line").filter(path_filter)
        if self._hidden:
            lines_df = lines_df.union(
                self._read_in_tasks(self._hidden_listing().filter(path_filter))
            )
        return with_position(lines_df)

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return `lines` for a subset of a current or earlier `files` listing, without relisting the location."""
        return with_position(self._read_in_tasks(files_df))

    def records(self, fields: Mapping[str, str]) -> DataFrame:
        """Return the records that match the `fields` schema, with the full source file URI as `path`."""
        if self._has_many_files:
            lines_df = file_tree.read_lines(self.files(), self._location)
        elif self._hidden:
            lines_df = self._visible_lines.union(
                file_tree.read_lines(self._hidden_listing(), self._location)
            )
        else:
            lines_df = self._visible_lines
        return accepted(
            parse_lines(lines_df.select(col("file_path").alias("path"), "line"), fields)
        )

    def _path(self, full_path: Column) -> Column:
        return (
            full_path if self._full_paths else _relative_to(self._location, full_path)
        ).alias("path")

    def _scan(self, file_format: str) -> DataFrame:
        uri = col("_metadata.file_path")
        reader = self._spark.read.format(file_format).option("lineSep", "\n")
        with tune_for_small_files(self._spark):
            if not self._by_pattern:
                return (
                    reader.options(**_FILE_OPTIONS)
                    .load(self._location)
                    .filter(is_data_file(uri))
                )
            files_df = reader.load(
                [self._location]
                if storage.glob_exists(self._spark, self._location)
                else []
            )
        return files_df.filter(
            _decode_uri(uri).rlike(rf"\A{file_tree.glob_regex(self._location)}\z")
        )

    @cached_property
    def _whole_files(self) -> DataFrame:
        return self._scan("binaryFile")

    @cached_property
    def _visible_lines(self) -> DataFrame:
        """Lines of non-hidden files, read whole if all files are small and as splittable text otherwise."""
        files_df = self._whole_files
        if files_df.filter(col("_metadata.file_size") > TINY_FILE_BYTES).isEmpty():
            line = explode(
                split(
                    regexp_replace(col("content").cast("string"), r"\A\uFEFF|\n\z", ""),
                    "\n",
                )
            )
        else:
            files_df = self._scan("text")
            line = col("value")
        lines_df = files_df.select(
            "_metadata.file_path", "_metadata.file_block_start", line
        )
        return lines_df.toDF("file_path", "split", "line")

    @cached_property
    def _listing(self) -> DataFrame:
        pattern = self._by_pattern and re.compile(
            file_tree.glob_regex(self._location), re.DOTALL
        )
        path_filter = pattern.fullmatch if pattern else _is_data_name
        return file_tree.list_tree(
            self._spark, self._location, lambda file: path_filter(file.path)
        )

    @cached_property
    def _has_many_files(self) -> bool:
        """Whether to read files directly in tasks. Compressed files, which a glob may match, need Spark's codecs."""
        if (
            not task_files.can_reach(self._location)
            or self._listing.offset(file_tree.FEW_FILES).isEmpty()
        ):
            return False
        return (
            not self._by_pattern
            or self._listing.filter(
                col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
            ).isEmpty()
        )

    @cached_property
    def _hidden(self) -> list[file_tree.File]:
        if not self.tasks_can_reach():
            return []
        return sorted(
            map(file_tree.File._make, self._listing.filter("is_hidden").collect())
        )

    def _hidden_listing(self) -> DataFrame:
        files = [(file.path, file.size) for file in self._hidden if file.size]
        listing_df = create_literal_df(
            self._spark, files, {"location": "string", "size": "bigint"}
        )
        return listing_df.select(self._path(col("location")), "location", "size")

    def _read_in_tasks(self, files_df: DataFrame) -> DataFrame:
        return file_tree.read_lines(files_df, self._location).select(
            self._path(_decode_uri("file_path")), "split", "line"
        )


def file_stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file stream options that pick up every new file, even one copied in with an old modification time."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"recursiveFileLookup": "true", "maxFileAge": "36500d", **rate_limit}


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of data files arriving under a directory, excluding files that Spark treats as hidden."""
    uri = col("_metadata.file_path")
    files_df = spark.readStream.options(
        **_FILE_OPTIONS | file_stream_options(files_per_batch)
    ).text(folder, lineSep="\n")
    path = _relative_to(storage.qualify_path(spark, folder), _decode_uri(uri))
    lines_df = files_df.filter(is_data_file(uri)).select(
        path, "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("path", "split", "line")


def materialize_scan(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from a file scan so the files are read and parsed only once."""
    with tune_for_small_files(df.sparkSession):
        return materialize(df, "scanned")


class SplitStats:
    """Single-pass statistics over the raw or parsed lines from one scan of complete files.

    Each input split is counted separately and offset by the preceding splits, so no task has to process a whole file.
    `summary` has one row per `path` and `split` with the sums of the `totals` columns; `n_files` counts distinct paths.
    """

    def __init__(self, lines_df: DataFrame, **totals: Column):
        sums = (total(value).alias(name) for name, value in totals.items())
        counts_df = lines_df.groupBy("path", "split").agg(
            count("*").alias("lines"), F.min("position").alias("first"), *sums
        )
        preceding_splits = (
            Window.partitionBy("path")
            .orderBy("split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = counts_df.withColumn(
            "before", zeroifnull(F.sum("lines").over(preceding_splits))
        )
        observation = Observation()
        self.summary = materialize(
            offsets_df.observe(observation, count_if(col("before") == 0).alias("n")),
            "splits",
        )
        self.n_files: int = observation.get["n"]

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add `line_no`, the 1-based line number in the source file. `rows` must have the `READING_ORDER` columns."""
        offsets_df = self.summary.select(
            "path", "split", (col("before") + 1 - col("first")).alias("shift")
        )
        joined_df = rows.join(offsets_df, ["path", "split"])
        return joined_df.withColumn("line_no", col("position") + col("shift")).drop(
            "shift"
        )


def read_records(
    spark: SparkSession, location: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read the records at a location that match the `fields` schema, with the full source file URI as `path`."""
    return Delivery(spark, location).records(fields)


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the data files at a location as rows of `path`, `line_no` and `line`."""
    lines_df = materialize_scan(Delivery(spark, location).lines())
    return SplitStats(lines_df).numbered(lines_df).select("path", "line_no", "line")
