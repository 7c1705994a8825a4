"""Audits of raw source files, represented as one row of `path`, `line_no` and `line` per input line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_and,
    btrim,
    col,
    count_if,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    size,
    substr,
    when,
)

from starmart.operators.frames import labelled, union_by_name
from starmart.quality.constraints import QualityError
from starmart.schemas import LOG_FIELDS, REJECTED_LINES, SONG_FIELDS
from starmart.sources.folders import read_folder, write_folder
from starmart.sources.json_lines import BLANK, parse_json_object, parse_lines, rejected
from starmart.sources.landing import is_data_file

SOURCE_FIELDS = {"log": LOG_FIELDS, "song": SONG_FIELDS}
QUARANTINE = REJECTED_LINES.partitioned(source="string")

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_data_file(col("path")))


def build_file_manifest(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Report whether each file is ingested, with its counts of non-blank, accepted and rejected lines."""
    is_read = is_data_file(col("path"))
    reason = col("reason")
    return (
        parse_lines(lines.select("path", "line"), fields)
        .groupBy("path", is_read.alias("is_read"))
        .agg(
            count_if(~reason.eqNullSafe(BLANK)).alias("lines"),
            count_if(is_read & reason.isNull()).alias("records"),
            count_if(is_read & (reason != BLANK)).alias("rejected"),
        )
    )


def quarantine(
    lines_by_source: Mapping[str, DataFrame], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the rejected lines of the `log` and `song` sources to a new quarantine directory and return them.

    If `strict`, raise `QualityError` after writing when any line was rejected, aborting a load that calls this first.
    """
    rejected_df = union_by_name(
        rejected(parse_lines(_filter_data_lines(lines), SOURCE_FIELDS[source]))
        .select(*REJECTED_LINES.columns)
        .transform(labelled, source=source)
        for source, lines in lines_by_source.items()
    )
    write_folder(rejected_df, output_dir, QUARANTINE)
    quarantined_df = read_folder(
        rejected_df.sparkSession, output_dir, QUARANTINE
    ).select(*rejected_df.columns)
    if strict and (count := quarantined_df.count()):
        raise QualityError(
            f"{count} lines do not fit their schema; see {output_dir}/{QUARANTINE.name}"
        )
    return quarantined_df


def infer_observed_schema(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return each top-level field in the source JSON with its inferred type and whether the schema declares it."""
    # "12" and 12 are identical when parsed as text, so prefix every JSON string with an apostrophe to tell them apart.
    prefixed = regexp_replace("line", _JSON_STRING, '"\'$1"')
    objects = _filter_data_lines(lines).select(
        explode(array(parse_json_object(prefixed))).alias("_object")
    )
    names, values = col("names"), col("values")
    entries = objects.select(
        map_keys("_object").alias("names"),
        map_values("_object").alias("values"),
        (size(array_distinct(map_keys("_object"))) < size("_object")).alias(
            "has_repeats"
        ),
    ).select("*", posexplode(names).alias("index", "name"))
    later_names = F.slice(names, col("index") + 2, size(names))
    is_overridden = col("has_repeats") & array_contains(later_names, col("name"))
    value = get(values, "index")
    value_type = (
        when(value.isNull(), None)
        .when(value.startswith("'"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(btrim(value, lit("-0123456789")) == "", "bigint")
        .otherwise("double")
    )
    type_counts = (
        entries.filter(~is_overridden).groupBy("name", value_type.alias("kind")).count()
    )
    inferred_type = (
        when(F.count("kind") == 1, F.min("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        type_counts.groupBy(substr("name", lit(2)).alias("field"))
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("count").alias("present"),
            F.sum(when(col("kind").isNull(), col("count")).otherwise(0)).alias("nulls"),
        )
        .withColumn("declared", col("field").isin(*fields))
    )
