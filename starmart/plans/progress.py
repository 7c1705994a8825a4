"""Stage a large set of input files in batches, reporting progress after each commit."""

import logging
import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from starmart import schemas
from starmart.operators.frames import labelled
from starmart.operators.serial import with_serial
from starmart.schemas import LOAD_ID, LOG_FIELDS, SONG_FIELDS, Table
from starmart.sources.database import Database
from starmart.sources.json_lines import accepted, parse_lines
from starmart.sources.landing import Delivery, materialize_scan
from starmart.sources.scratch import materialize, transient_scratch, unique_token
from starmart.sources.staging import SourceConfig, mapped_fields, to_staging

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 50_000

STAGING_EVENTS = schemas.STAGING_EVENTS.growing()
STAGING_SONGS = schemas.STAGING_SONGS.growing()

# One row per file, stored in the same commit as the file's records.
_PROGRESS_COLUMNS = dict.fromkeys(
    ("files_found", "files_done", "records_done", "commit_no"), "bigint"
)
STAGED_FILES = Table(
    "staged_files", {"source": "string", "path": "string", **_PROGRESS_COLUMNS}
).growing()


class LoadProgress(NamedTuple):
    """Cumulative load progress for one source."""

    source: str
    files_found: int
    files_done: int = 0
    records_done: int = 0
    commit_no: int = 0


def log_progress(progress: LoadProgress) -> None:
    """Log the number of files and records staged so far."""
    log.info(
        "%(source)s: %(files_done)d of %(files_found)d files done, %(records_done)d records",
        progress._asdict(),
    )


def _build_staged_file_rows(
    files: DataFrame, records: DataFrame, previous: LoadProgress
) -> DataFrame:
    """Build the `STAGED_FILES` rows for the next commit. The window size is bounded by the batch's file count."""
    file_counts = files.join(records.groupBy("path").count(), "path", "left")
    audit_rows = labelled(
        file_counts,
        source=previous.source,
        files_found=previous.files_found,
        commit_no=previous.commit_no + 1,
    )
    running_total = F.sum(zeroifnull("count")).over(
        Window.partitionBy("commit_no").orderBy("files_done")
    )
    return audit_rows.withColumn("records_done", running_total + previous.records_done)


@transient_scratch()
def _stage_source(
    database: Database,
    source: str,
    delivery: Delivery,
    table: Table,
    fields: Mapping[str, str],
    mapping: Mapping[str, str],
    files_per_commit: int,
    report: Callable[[LoadProgress], None],
) -> None:
    # Materialize the file listing in sequence order so that each batch can be selected without a full scan.
    files = materialize(
        with_serial(delivery.files(), "files_done", order=["path"]), "files"
    )
    progress = LoadProgress(source, files.count())
    report(progress)
    batch_size = min(files_per_commit, math.ceil(progress.files_found / 2))
    while progress.files_done < progress.files_found:
        batch_end = min(progress.files_done + batch_size, progress.files_found)
        batch_files = files.filter(
            col("files_done").between(progress.files_done + 1, batch_end)
        )
        load_id = f"{source}_{unique_token()}"
        with transient_scratch():
            records = materialize_scan(
                accepted(
                    parse_lines(
                        delivery.lines_of(batch_files), mapped_fields(fields, mapping)
                    )
                )
            )
            staged = to_staging(records, table, mapping)
            database.commit(
                {
                    table: staged,
                    STAGED_FILES: _build_staged_file_rows(
                        batch_files, records, progress
                    ),
                },
                load_id,
            )
        committed_files = database.read_stored(STAGED_FILES).filter(
            col(LOAD_ID) == load_id
        )
        last_file = committed_files.filter(col("files_done") == batch_end)
        progress = LoadProgress(*last_file.select(*LoadProgress._fields).first())
        report(progress)


def stage_in_batches(
    database: Database,
    sources: SourceConfig,
    files_per_commit: int = FILES_PER_COMMIT,
    report: Callable[[LoadProgress], None] = log_progress,
) -> None:
    """Recreate the staging tables and stage song files, then log files, in path order and atomically per file.

    Each commit covers at most `files_per_commit` files and at most half of a source's files, rounded up. The `report`
    callback receives the file count before each source is loaded and the committed totals after each commit.
    """
    if files_per_commit < 1:
        raise ValueError("files_per_commit must be positive")
    database.recreate_tables(STAGING_SONGS, STAGING_EVENTS, STAGED_FILES)
    for source, location, *staging_args in (
        ("song", sources.song_dir, STAGING_SONGS, SONG_FIELDS, {}),
        ("log", sources.log_dir, STAGING_EVENTS, LOG_FIELDS, sources.event_mapping),
    ):
        _stage_source(
            database,
            source,
            Delivery(database.spark, location),
            *staging_args,
            files_per_commit,
            report,
        )
