"""Test joins and running counts under data skew."""

import random

import pytest
from pyspark.sql import functions as F

from quayside.operators.joins import (
    BROADCAST_BYTES_SETTING,
    get_latest_per_key,
    lookup_join,
    salted_join,
)
from quayside.operators.ordering import with_running_counts
from quayside.sources.tables import create_small_df
from tests.support import assert_rows_equal, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 9_000, 1, 16).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(0, 9_000, 2).select(
        F.col("id").cast("int").alias("key"), F.hex("id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(skewed, names, how):
    assert_rows_equal(
        salted_join(skewed, names, ["key"], how),
        skewed.join(names, "key", how).collect(),
    )


def test_salted_join_on_struct_key_ignores_field_nullability(spark):
    df = spark.range(3).select(F.struct("id").alias("key"))
    lookup_df = create_small_df(
        spark, [((1,), "one")], "key struct<id: long>, name string"
    )
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], "inner").select("name"), [("one",)]
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed, names):
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, fixed_partitions_conf):
        partition_sizes_df = (
            salted_join(skewed, names, ["key"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_sizes_df.collect()) < 1_000


def test_lookup_join_counts_string_size_toward_broadcast_threshold(spark, skewed):
    def make_lookup_df(length):
        return spark.range(10).select(
            F.col("id").alias("key"), F.repeat(F.hex("id"), length)
        )

    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, make_lookup_df(1), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, make_lookup_df(1000), ["key"])
        )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("old", 1, 1, 9), (None, 1, 2, 1), ("only", None, 1, 1)]
    df = create_small_df(spark, rows, "value string, key long, day long, line long")
    assert_rows_equal(get_latest_per_key(df, ["key"], ["day", "line"]), rows[1:])


def test_running_counts_accumulate_across_blocks(spark):
    rng = random.Random(1)
    lines = [
        (file_id, line_no)
        for file_id in (1, 2)
        for line_no in rng.sample(range(-20, 200), 80)
    ]
    df = create_small_df(spark, lines, "file_id long, line_no long")
    counts_df = with_running_counts(
        df, "line_no", block_bits=3, even=F.col("line_no") % 2 == 0
    )
    assert_rows_equal(
        counts_df,
        [
            (
                file_id,
                line_no,
                sum(f == file_id and n <= line_no and n % 2 == 0 for f, n in lines),
            )
            for file_id, line_no in lines
        ],
    )
