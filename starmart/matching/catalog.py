"""Catalogue maintenance: change detection for deliveries and entity resolution for artist ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, when

from starmart.functions.text import lower_trim
from starmart.operators.frames import all_not_null
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.merge import first_per_key


def diff_catalog(
    stored: DataFrame, records: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the keys that are added, missing or changed in a delivery, along with the changed columns.

    The delivery is deduplicated to the first record per key before comparison.
    """
    value_cols = [column for column in stored.columns if column != key]
    incoming = first_per_key(
        records.filter(all_not_null(key)).select(*stored.columns, *order_by),
        [key],
        order_by,
    )
    joined = stored.select(key, struct(*value_cols).alias("old")).join(
        incoming.select(key, struct(*value_cols).alias("new")), key, "full"
    )
    old, new = col("old"), col("new")
    changed_cols = concat_ws(
        ",",
        *(when(~old[column].eqNullSafe(new[column]), column) for column in value_cols)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        key,
        when(old.isNull(), "added")
        .when(new.isNull(), "missing")
        .otherwise("changed")
        .alias("change"),
        when(all_not_null("old", "new"), changed_cols).alias("changed_columns"),
    )


def group_artists_by_shared_name(records: DataFrame) -> DataFrame:
    """Group artist ids transitively by shared name, returning each id with its group's smallest id and size.

    Each id is linked only to the smallest id with the same name, which connects them without generating all pairs.
    """
    valid_records = records.filter(all_not_null("artist_id"))
    names = (
        valid_records.select("artist_id", lower_trim(col("artist_name")).alias("name"))
        .filter("name != ''")
        .distinct()
    )
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    edges = lookup_join(names, min_ids, ["name"], "inner").select(
        "artist_id", "first_id"
    )
    components = connected_components(edges).toDF("artist_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    artist_groups = (
        valid_records.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
    )
    artist_groups = artist_groups.withColumn(
        "group_id", coalesce("group_id", "artist_id")
    )
    return lookup_join(
        artist_groups, group_sizes, ["group_id"], profile=components
    ).select(
        "artist_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
