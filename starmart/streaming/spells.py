"""Sessionize plays into spells of continuous listening, independent of the app's session ids."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_add

from starmart.functions.numbers import total
from starmart.functions.times import MINUTE_MS, periods_since_epoch, week_start
from starmart.operators.plays import listener_plays
from starmart.schemas import DEFAULT_SHARDS, SHARD, Table
from starmart.sources.database import Database, with_shard
from starmart.sources.folders import in_partitions, collect_partitions
from starmart.sources.scratch import materialize
from starmart.streaming.runner import run_available_now

_SPELLS_BASE = Table(
    "listening_spells",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "last_play_at": "timestamp_ntz",
        "plays": "bigint",
        "seconds": "double",
    },
)
SPELLS = _SPELLS_BASE.partitioned(end_week="date").sharded(["user_id"])

# A time range covering all spells in each partition, used for partition pruning.
SPELL_SPANS = Table(
    "listening_spell_spans",
    {
        "end_week": "date",
        "spell_shard": "int",
        "started_at": "timestamp_ntz",
        "last_play_at": "timestamp_ntz",
    },
)


def _with_end_week(spells: DataFrame) -> DataFrame:
    return spells.withColumn("end_week", week_start(col("last_play_at").cast("date")))


def _build_partial_spells(plays_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate plays into one partial spell per user and tumbling window of `gap_minutes`."""
    return (
        plays_df.groupBy(
            "user_id",
            periods_since_epoch(col("ts"), gap_minutes * MINUTE_MS).alias("slot"),
        )
        .agg(
            F.min("start_time").alias("started_at"),
            F.max("start_time").alias("last_play_at"),
            count("*").alias("plays"),
            total("length").alias("seconds"),
        )
        .transform(_with_end_week)
        .drop("slot")
    )


def _merge_spells(partial_spells: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's partial spells that overlap or are at most `gap_minutes` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "last_play_at")
    max_previous_end = F.max("last_play_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = col("started_at") > timestamp_add(
        "MINUTE", lit(gap_minutes), max_previous_end
    )
    return (
        partial_spells.withColumn("opens_spell", is_new_spell)
        .withColumn("spell", count_if("opens_spell").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_play_at").alias("last_play_at"),
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
        )
        .transform(_with_end_week)
        .drop("spell")
    )


def _compute_partition_spans(intervals: DataFrame) -> DataFrame:
    """Aggregate spells or existing spans into one time range per partition."""
    min_start = F.min("started_at").alias("started_at")
    max_end = F.max("last_play_at").alias("last_play_at")
    return intervals.groupBy("end_week", SHARD).agg(min_start, max_end)


def _find_affected_partitions(
    stored_spans: DataFrame, batch_spans: DataFrame, gap_minutes: int
) -> list[Row]:
    """Return the batch's partitions, plus stored partitions within `gap_minutes` of a batch span in the same shard."""

    def starts_within_gap(earlier: str, later: str) -> Column:
        cutoff = timestamp_add(
            "MINUTE", lit(gap_minutes), col(f"{earlier}.last_play_at")
        )
        return col(f"{later}.started_at") <= cutoff

    same_shard = col(f"known.{SHARD}") == col(f"arrived.{SHARD}")
    join_condition = (
        same_shard
        & starts_within_gap("known", "arrived")
        & starts_within_gap("arrived", "known")
    )
    matched_spans = stored_spans.alias("known").join(
        batch_spans.alias("arrived"), join_condition, "left_semi"
    )
    return collect_partitions(matched_spans.unionByName(batch_spans), "end_week", SHARD)


def track_spells(
    database: Database,
    events: DataFrame,
    gap_minutes: int = 30,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Incrementally maintain each user's spells: consecutive plays that start at most `gap_minutes` apart.

    A late-arriving play can extend a stored spell or merge two spells. The table is partitioned by end week and split
    into `shards` by user. Each batch uses the spans table to find and rewrite only the partitions its plays may affect.
    """
    table = replace(SPELLS, shards=shards)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        partial_spells = materialize(
            _build_partial_spells(batch_df, gap_minutes), "fragments"
        )
        stored_spans = database.read(SPELL_SPANS).withColumnRenamed(
            "spell_shard", SHARD
        )
        affected_partitions = _find_affected_partitions(
            stored_spans,
            _compute_partition_spans(with_shard(partial_spells, table)),
            gap_minutes,
        )
        stored_spells = (
            database.read_stored(table)
            .filter(in_partitions(affected_partitions))
            .drop(SHARD)
        )
        batch_users = partial_spells.select("user_id").distinct()
        spells_to_merge, unchanged_spells = (
            stored_spells.join(batch_users, "user_id", how)
            for how in ("left_semi", "left_anti")
        )
        merged_spells = materialize(
            _merge_spells(spells_to_merge.unionByName(partial_spells), gap_minutes),
            "spells",
        )
        spans = _compute_partition_spans(
            stored_spans.unionByName(
                _compute_partition_spans(with_shard(merged_spells, table))
            )
        ).withColumnRenamed(SHARD, "spell_shard")
        overwritten_partitions = {
            table: [
                f"end_week={week}/{SHARD}={shard}"
                for week, shard in affected_partitions
            ]
        }
        database.commit(
            {table: unchanged_spells.unionByName(merged_spells), SPELL_SPANS: spans},
            load_id,
            overwritten_partitions,
        )

    stream = listener_plays(events, "start_time").select(
        "user_id", "ts", "start_time", "length"
    )
    run_available_now(
        stream, database, "track_spells", [table, SPELL_SPANS], load_batch
    )
