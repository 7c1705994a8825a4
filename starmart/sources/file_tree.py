"""Distributed file listing and reading, for inputs that Spark's sources would skip or that would overload the driver.

Spark skips every file or folder whose name starts with `.` or `_`, with no option to disable this. It also keeps the
status of every scanned file on the driver. Here the listing is a DataFrame, and executor tasks open the listed files.
"""

import io
import math
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, zeroifnull

from starmart.operators.frames import create_literal_df
from starmart.schemas import to_ddl
from starmart.sources import task_files
from starmart.sources.scratch import materialize
from starmart.sources.shipping import ship_library

# Listing moves to the executors once a level of the tree has at least this many folders.
WIDE_LEVEL = 64

# Maximum number of file entries kept on the driver per listing.
FEW_FILES = 500

# Approximate number of bytes read, or files opened, per task.
SPLIT_BYTES = 16 << 20
FILES_PER_TASK = 5_000

_LISTING = {
    "path": "string",
    "size": "bigint",
    "is_hidden": "boolean",
    "modified": "bigint",
}
_ESCAPED_IN_URI = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_GLOB_PART = re.compile(r"\[.+?\]|\{[^{}]*\}|\\.|.", re.DOTALL)


class File(NamedTuple):
    """File metadata: full path, size, whether Spark would skip it, and modification time in epoch nanoseconds."""

    path: str
    size: int
    is_hidden: bool
    modified: int | None


def glob_base_path(location: str) -> str:
    """Return the path prefix before the first segment that contains a glob pattern."""
    return re.sub(r"/[^/]*[*?\[{].*", "", location)


def glob_regex(pattern: str) -> str:
    """Convert a glob pattern to a regular expression that behaves the same in Python and Java."""

    def translate(match: re.Match) -> str:
        token = match[0]
        if len(token) > 2 and token[0] == "[":
            return token.replace("[!", "[^", 1)
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(glob_regex, token[1:-1].split(',')))})"
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token[-1]))

    return _GLOB_PART.sub(translate, pattern)


def _is_hidden_by_spark(folders: list[str], name: str) -> bool:
    """Apply Spark's hidden-path filter, including its exceptions for partition folders and Parquet summaries."""

    def has_hidden_prefix(segment: str) -> bool:
        return segment.startswith(".") or (
            segment.startswith("_") and "=" not in segment
        )

    def is_hidden_folder(folder: str) -> bool:
        return (
            has_hidden_prefix(folder) or folder.endswith("._COPYING_")
        ) and not re.match("_(common_)?metadata", folder)

    return has_hidden_prefix(name) or any(map(is_hidden_folder, folders))


def list_tree(
    spark: SparkSession, location: str, wanted: Callable[[File], bool]
) -> DataFrame:
    """Recursively list the files at an absolute path or glob that satisfy `wanted`, including empty files.

    The driver lists the top levels while they are small. Executors list the rest and materialize it in scratch space.
    """
    root = glob_base_path(location)
    filesystem, fs_root = task_files.resolve(root)
    path_regex = re.compile(f"{glob_regex(location)}(/.*)?", re.DOTALL)

    def filter_files(entries: Iterable[fs.FileInfo]) -> Iterator[File]:
        for entry in entries:
            path = root + entry.path[len(fs_root) :]
            if entry.is_file and (match := path_regex.fullmatch(path)):
                is_hidden = _is_hidden_by_spark(
                    (match[1] or "").split("/")[1:-1], entry.base_name
                )
                if wanted(file := File(path, entry.size, is_hidden, entry.mtime_ns)):
                    yield file

    root_info = filesystem.get_file_info(fs_root)
    driver_files, folders, jobs = (
        list(filter_files([root_info])),
        _directory_paths([root_info]),
        [],
    )
    while 0 < len(folders) < WIDE_LEVEL:
        current_level, folders = folders, []
        for folder in current_level:
            entries = filesystem.get_file_info(fs.FileSelector(folder))
            folders += _directory_paths(entries)
            if len(driver_files) + len(entries) <= FEW_FILES:
                driver_files += filter_files(entries)
            else:
                jobs.append((folder, False))
    jobs += [(folder, True) for folder in folders]
    driver_files_df = create_literal_df(spark, driver_files, _LISTING)
    if not jobs:
        return driver_files_df

    def list_folder(job: tuple[str, bool]) -> Iterator[pa.RecordBatch]:
        folder, recursive = job
        files = filter_files(
            filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive))
        )
        while chunk := list(islice(files, FILES_PER_TASK)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), list(_LISTING))

    executor_files_df = _distribute_jobs(
        spark,
        jobs,
        spark.sparkContext.defaultParallelism,
        list_folder,
        to_ddl(_LISTING),
    )
    return materialize(driver_files_df.union(executor_files_df), "listing")


def _directory_paths(entries: Iterable[fs.FileInfo]) -> list[str]:
    return [entry.path for entry in entries if entry.type == fs.FileType.Directory]


def _distribute_jobs(
    spark: SparkSession, jobs: list, tasks: int, run: Callable, schema: str
) -> DataFrame:
    """Distribute jobs round-robin across tasks and return the record batches from `run` as a DataFrame."""
    ship_library(spark)
    tasks = max(1, min(tasks, len(jobs)))

    def run_assigned_jobs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for job in jobs[task_id::tasks]:
                yield from run(job)

    return spark.range(tasks, numPartitions=tasks).mapInArrow(run_assigned_jobs, schema)


def _read_split(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> bytes | None:
    """Read the lines that start within a byte range, without the trailing newline; return None if there are none."""
    with io.BufferedReader(filesystem.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        content = stream.read(max(end - stream.tell(), 0))
        if not content:
            return None
        if not content.endswith(b"\n"):
            content += stream.readline()
    return content.removeprefix(b"" if start else BOM_UTF8).removesuffix(b"\n")


def _splits_to_record_batch(splits: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    """Build a batch with one row per line. URI encoding matches Spark's, since loads track processed files by URI."""
    locations, offsets, contents = zip(*splits, strict=True)
    uris = pa.array(
        [
            _ESCAPED_IN_URI.sub(lambda match: quote(match[0]), location)
            for location in locations
        ]
    )
    lines = pc.split_pattern(pa.array(contents, pa.binary()), b"\n")
    split_indices = pc.list_parent_indices(lines)
    return pa.record_batch(
        {
            "file_path": uris.take(split_indices),
            "split": pa.array(offsets).take(split_indices),
            "line": lines.flatten(),
        }
    )


def read_lines(files: DataFrame, location: str) -> DataFrame:
    """Read each `line` of the files in order, with the file URI as `file_path` and the split's byte offset as `split`.

    `files` must contain the full `location` and the `size` of files listed under the given location.
    """
    spark = files.sparkSession
    root = glob_base_path(location)
    split_bytes = SPLIT_BYTES
    ship_library(spark)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_root = task_files.resolve(root)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for path, size, start in zip(*batch.to_pydict().values(), strict=True):
                content = _read_split(
                    filesystem,
                    fs_root + path[len(root) :],
                    start,
                    min(start + split_bytes, size),
                )
                if content is not None:
                    buffer.append((path, start, content))
                    buffered_bytes += len(content)
                if 2 * buffered_bytes >= split_bytes:
                    yield _splits_to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield _splits_to_record_batch(buffer)

    files = files.filter(col("size") > 0)
    n_files, n_bytes = files.agg(count("*"), zeroifnull(F.sum("size"))).first()
    estimated_tasks = math.ceil(n_bytes / split_bytes + n_files / FILES_PER_TASK)
    n_tasks = max(
        estimated_tasks, min(n_files, spark.sparkContext.defaultParallelism), 1
    )
    offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = files.select("location", "size", offsets).repartition(n_tasks)
    lines_df = splits_df.mapInArrow(
        read_splits, "file_path string, split long, line binary"
    )
    return lines_df.withColumn("line", col("line").cast("string"))
