"""Helpers for applying NumPy code to a text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.columns import text_or_empty, with_struct_fields
from starmart.llm.ragged import lengths_to_offsets, iter_row_slices
from starmart.llm.worker_memory import working_memory
from starmart.session import default_settings
from starmart.sources.shipping import ship_library

# Intermediate arrays use tens of bytes per byte of text, so this determines Python worker memory usage.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, pa.Array | np.ndarray | list]


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or lists into slices of at most `max_size` bytes or items. A larger value gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return iter_row_slices(lengths_to_offsets(sizes.fill_null(0).to_numpy()), max_size)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few slices within this context, since each batch is copied when sent to Python."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 3 * SLICE_BYTES}
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def with_computed(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    max_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to each slice of `source` and append the resulting columns. Only `source` leaves the JVM."""
    ship_library(df.sparkSession)
    to_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with working_memory():
            for values in batches:
                for row_slice in slices(values, max_size):
                    yield to_batch(compute(values[row_slice])).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    return with_struct_fields(df, compute_udf(source))


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `compute` to each partition's batches and return the named columns it yields as a DataFrame."""
    ship_library(df.sparkSession)
    to_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with working_memory():
            yield from map(to_batch, compute(batches))

    return df.mapInArrow(process_batches, schema)


def map_parts(
    df: DataFrame,
    n_partitions: int,
    schema: str,
    compute: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Apply `compute` to each `part` group in a separate task. The caller must bound the group size."""
    ship_library(df.sparkSession)
    to_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        with working_memory():
            return pa.Table.from_batches([to_batch(compute(group))])

    grouped = (
        df.withColumn("part", col("part").cast("int"))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )
    return grouped.applyInArrow(process_group, schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's `text` column stays within `max_bytes`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], max_bytes)
    )
