"""Test the shared operators against plain Python, using skewed data where one key has a third of the rows."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from starmart.operators import sequences
from starmart.operators.facts import PLAY_COLUMNS, build_facts_by_title
from starmart.operators.frames import create_literal_df
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.merge import (
    first_per_key,
    select_rows_to_insert,
    select_new_rows,
    upsert,
)
from starmart.operators.ranking import top_per_group
from starmart.operators.serial import with_serial
from starmart.operators.skew import find_hot_keys
from starmart.sources.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.fixtures import session_settings

USERS = {"id": "int", "name": "string", "level": "string"}


@pytest.fixture
def many_tasks(spark, nothing_is_small):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def make_skewed_df(spark, hot_value):
    key = when(col("id") % 3 == 0, lit(hot_value).cast("bigint")).otherwise(
        col("id") % 1000
    )
    return spark.range(0, 6000, numPartitions=8).select(key.alias("key"), "id")


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("many_tasks")
class TestLookupJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, how):
        df = make_skewed_df(spark, 7).union(make_skewed_df(spark, None))
        lookup_df = create_literal_df(
            spark,
            [(7, "a"), (7, "b"), (8, "c"), (None, "d")],
            {"key": "int", "value": "string"},
        )
        assert_rows_equal(
            lookup_join(df, lookup_df, ["key"], how),
            df.join(lookup_df, "key", how).collect(),
        )

    @pytest.mark.parametrize("hot_value", [7, None])
    def test_spreads_hot_key_across_partitions(self, spark, hot_value):
        df = make_skewed_df(spark, hot_value)
        lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.33
        assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.22

    def test_only_hot_keys_are_listed(self, spark):
        assert list(find_hot_keys(make_skewed_df(spark, 7), ["key"], 32).values()) == [
            11
        ]
        assert (
            find_hot_keys(spark.range(100), ["id"], 32)
            == find_hot_keys(spark.range(0), ["id"], 32)
            == {}
        )


@pytest.mark.usefixtures("many_tasks")
class TestSerial:
    def test_assigns_consecutive_numbers_in_sort_order(self, spark):
        numbered_rows = sorted(
            with_serial(make_skewed_df(spark, 7), "number", 5, ["key"]).collect()
        )
        assert [row.number for row in numbered_rows] == list(range(5, 6005))
        assert [row.key for row in numbered_rows] == sorted(
            row.key for row in numbered_rows
        )

    def test_handles_unordered_and_empty_input(self, spark):
        sparse_df = spark.range(0, 100, numPartitions=10).filter("id < 10 OR id >= 85")
        assert sorted(
            row.number for row in with_serial(sparse_df, "number", 0).collect()
        ) == list(range(25))
        assert with_serial(spark.range(0), "number", order=["id"]).isEmpty()


@pytest.mark.usefixtures("many_tasks")
class TestSequences:
    def test_window_measures_span_partitions_of_hot_key(self, spark):
        df = make_skewed_df(spark, 7)
        result_df = sequences.with_window_measures(
            df,
            ["key"],
            ["id"],
            before=sequences.lag_measure("id"),
            after=sequences.lead_measure("id"),
            so_far=sequences.running_total(col("id")),
            overall=sequences.grand_total(col("id")),
        )
        expected = []
        for key, group in groupby(sorted(df.collect()), lambda row: row.key):
            ids = [row.id for row in group]
            window_values = zip(
                ids, [None, *ids[:-1]], [*ids[1:], None], accumulate(ids), strict=True
            )
            expected += [(key, *values, sum(ids)) for values in window_values]
        assert_rows_equal(result_df, expected)
        assert largest_task_share(result_df) < 0.22

    def test_next_larger_skips_ties(self, spark):
        df = make_skewed_df(spark, 7).select(
            "key", (col("id") - col("id") % 100).alias("ts")
        )
        ts_by_key = {
            key: {row.ts for row in group}
            for key, group in groupby(sorted(df.collect()), lambda row: row.key)
        }
        expected = [
            (key, ts, min((t for t in ts_by_key[key] if t > ts), default=None))
            for key, ts in df.collect()
        ]
        assert_rows_equal(
            sequences.with_window_measures(
                df, ["key"], ["ts"], later=sequences.next_larger("ts")
            ),
            expected,
        )


class TestMerge:
    @pytest.fixture
    def target(self, spark):
        return create_literal_df(spark, [(1, None, "paid"), (2, "Bo", "free")], USERS)

    @pytest.fixture
    def batch(self, spark):
        rows = [
            (3, "late", "paid", 4),
            (1, "Ava", None, 3),
            (3, None, "free", 2),
            (1, "Ava", "free", 1),
        ]
        return create_literal_df(spark, rows * 2, {**USERS, "line": "int"})

    def test_first_per_key_keeps_entire_first_row(self, batch):
        assert_rows_equal(
            first_per_key(batch, ["id"], ["line"]),
            [(1, "Ava", "free", 1), (3, None, "free", 2)],
        )

    def test_insert_ignore_adds_only_new_keys(self, target, batch):
        assert_rows_equal(
            select_rows_to_insert(target, batch, "id", ["line"]), [(3, None, "free")]
        )

    def test_upsert_treats_nulls_as_values_and_is_idempotent(self, target, batch):
        merged_df = upsert(target, batch, "id", ["line"], ["level"])
        expected = [(1, None, None), (2, "Bo", "free"), (3, None, "paid")]
        assert_rows_equal(merged_df, expected)
        assert_rows_equal(upsert(merged_df, batch, "id", ["line"], ["level"]), expected)

    def test_upsert_of_small_batch_does_not_shuffle_large_target(self, spark, batch):
        target_df = spark.range(2, 2_000_000).selectExpr(
            "int(id) AS id", "'Cy' AS name", "'free' AS level"
        )
        merged_df = upsert(target_df, batch, "id", ["line"], ["level"])
        assert "BroadcastHashJoin LeftAnti" in get_physical_plan(merged_df)
        expected = [("Ava", None, 1), ("Cy", "paid", 1), ("Cy", "free", 1_999_997)]
        assert_rows_equal(merged_df.groupBy("name", "level").count(), expected)

    @pytest.mark.usefixtures("nothing_is_small")
    def test_select_new_rows_compares_values_on_fingerprint_collision(
        self, spark, target
    ):
        colliding_row = (1, "paid", None)
        batch_df = create_literal_df(
            spark, [(1, None, "paid"), colliding_row, colliding_row], USERS
        )
        assert_rows_equal(select_new_rows(batch_df, target), [colliding_row])


def test_duplicate_plays_do_not_multiply_title_join_fan_out(spark):
    duplicate_plays_df = spark.range(200_000).select(
        lit("Tide").alias("song"), *(lit(1).alias(name) for name in PLAY_COLUMNS)
    )
    songs_df = spark.range(50_000).selectExpr(
        "'Tide' AS title", "string(id) AS song_id", "'A1' AS artist_id"
    )
    assert (
        build_facts_by_title(
            materialize(duplicate_plays_df, "copies"), materialize(songs_df, "songs")
        ).count()
        == 50_000
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(make_skewed_df(spark, 7), ["key"], [desc("id")], 2)
    assert_rows_equal(top_df.filter("key = 7"), [(7, 5997, 1), (7, 5994, 2)])
    assert "Partial" in get_physical_plan(top_df)


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((199, leaf) for leaf in range(100, 140)),
    ]
    edges += [(300, 301), (301, 302), (302, 300), (400, 400)]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 140), 199)
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, {"one": "int", "other": "int"})
    )
    assert_rows_equal(components_df, [*expected, (301, 300), (302, 300)])
