"""Check that the skew-resistant group operators match plain window functions and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, get_physical_plan
from tracksieve.operators import groups
from tracksieve.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half one hot key, a quarter null keys, the rest tiny groups."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 150 + [f"g{n // 2}" for n in range(150)]
    positions = rng.sample(range(10_000), len(keys))
    data = [
        (key, pos, rng.randrange(5), rng.choice([None, 1, 2]))
        for key, pos in zip(keys, positions)
    ]
    return create_small_dataframe(
        spark, data, "key string, place int, amount bigint, tag int"
    ).repartition(4)


def ordered_window():
    return Window.partitionBy("key").orderBy("place")


def test_running_totals(rows):
    expected_df = rows.select(
        "*",
        F.sum("amount").over(Window.partitionBy("key")).alias("amount_total"),
        F.sum("amount").over(ordered_window()).alias("amount_so_far"),
    )
    actual_df = groups.with_running_totals(rows, ["key"], ["place"], ["amount"])
    assert_same_table(actual_df.select(expected_df.columns), expected_df)


def test_lag_crosses_slice_boundaries_and_preserves_nulls(rows):
    expected_df = rows.withColumn("previous_tag", F.lag("tag").over(ordered_window()))
    assert_same_table(groups.with_lag(rows, ["key"], ["place"], "tag"), expected_df)


def test_row_numbers(rows):
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window()).cast("long").alias("rank_no"),
        F.count("*").over(Window.partitionBy("key")).alias("group_rows"),
    )
    assert_same_table(
        groups.with_row_numbers(rows, ["key"], ["place"]).select(expected_df.columns),
        expected_df,
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    top_df = groups.top_n_per_group(rows, ["key"], ["place"], 3)
    expected_df = rows.withColumn(
        "rank_no", F.row_number().over(ordered_window())
    ).filter("rank_no <= 3")
    assert_same_table(top_df, expected_df)
    assert "Partial" in get_physical_plan(top_df)


def test_hot_key_is_distributed_across_range_slices(rows):
    sliced_df = groups.assign_range_slices(rows, ["key"], ["place"])
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy(groups.SLICE).count().collect()
    ]
    assert max(slice_sizes) < sum(slice_sizes) / 5


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(groups.BROADCAST_BYTES, True), (100, False)]
)
def test_lookup_is_broadcast_only_if_small(spark, rows, monkeypatch, limit, broadcast):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", limit)
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("g3", 2), ("unused", 3)], "key string, found int"
    )
    joined_df = groups.join_lookup(rows, lookup_df, "key", salt=F.col("place"))
    assert_same_table(joined_df, rows.join(lookup_df, "key", "left"))
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    lookup_df = create_small_dataframe(spark, [("hot", 1)], "key string, found int")
    joined_df = groups.join_lookup(rows, lookup_df, "key", salt=F.col("place"))
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("found")).collect()
    )
    assert max(count for _, count in partition_counts) < 100


def test_weighted_join_salts_only_hot_keys_and_scans_input_once(rows, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 5)
    lookup_df = rows.groupBy("key").count()
    joined_df = groups.join_lookup(
        rows, lookup_df, "key", F.col("place"), weight="count"
    )
    assert get_physical_plan(joined_df).count("RoundRobinPartitioning") == 1
    assert_same_table(joined_df, rows.join(lookup_df, "key", "left"))
    hot_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == "hot")
    )
    assert max(count for _, count in hot_counts_df.collect()) < 100
