"""Test that the skew-safe primitives match their standard equivalents and balance rows across partitions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    nullif,
    spark_partition_id,
)

from hitloom.skew import blocks, heavy, joins, quantiles, windows
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).select(
        "id", expr("IF(id % 3 = 0, 0, id DIV 4)").alias("key")
    )


def test_only_dominant_key_is_flagged_as_skewed(lopsided):
    is_skewed = heavy.find_skewed_keys(lopsided, ["key"])
    assert lopsided.filter(is_skewed).select("key").distinct().collect() == [(0,)]
    assert heavy.find_skewed_keys(lopsided.filter("key > 0"), ["key"]) is None
    assert heavy.find_skewed_keys(lopsided.limit(0), ["key"]) is None


def test_all_rows_are_flagged_when_too_many_keys_are_skewed(lopsided, configure):
    configure(heavy.SKEW_THRESHOLD_SETTING, 3)
    assert lopsided.filter(heavy.find_skewed_keys(lopsided, ["key"])).count() == 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    facts = lopsided.filter("id < 600").withColumn("key", nullif("key", lit(7)))
    lookup = spark.range(0, 100, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    assert_same_rows(
        joins.salted_join(facts, lookup, "key", how, "id"),
        facts.join(lookup, "key", how),
    )


def test_lookup_join_salts_hot_key_when_table_exceeds_broadcast_limit(
    lopsided, configure
):
    configure(joins.BROADCAST_SETTING, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    joined = joins.lookup_join(
        lopsided, lopsided.select("key").distinct(), "key", "inner", "id"
    )
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    # Non-skewed keys use 16 partitions, and the hot key is salted across 16 more.
    assert len(partition_sizes) == 32 and max(partition_sizes) < 0.06 * sum(
        partition_sizes
    )


def test_neighbour_pairs_span_empty_and_single_hit_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_HITS", 4)
    hit_numbers = [-5, 1, 2, 3, 4, 17, 40, 41, None]
    hits = spark.createDataFrame(
        pa.table({"key": ["a"] * 9 + ["b"], "hit_number": hit_numbers + [3]})
    )
    pairs = (
        blocks.neighbour_pairs(hits, ["key"], ["hit_number"])
        .select("earlier.*", "later.*")
        .collect()
    )
    assert sorted(pairs) == list(zip(hit_numbers, hit_numbers[1:]))


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(size=2001) * 10.0 ** rng.integers(-300, 300, 2001),
        "crowded": 1e9 + rng.random(500),
        "tied": rng.integers(0, 3, 400).astype(float),
        "single": np.array([-0.0]),
        None: np.array([5e-324, 2.0]),
    }
    rows = [
        {"key": key, "value": value, "rows": 1}
        for key, values in groups.items()
        for value in values
    ]
    levels = {
        f"q{index}": level
        for index, level in enumerate([0, 0.01, 0.25, 0.5, 0.9, 0.999, 1])
    }
    actual = quantiles.quantiles_of_counts(
        spark.createDataFrame(pa.Table.from_pylist(rows)), "key", levels
    ).collect()
    assert {row.key: row.rows for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *values in actual:
        np.testing.assert_allclose(
            values, np.quantile(groups[key], list(levels.values())), rtol=1e-12
        )


def test_running_totals_match_standard_window(lopsided):
    df = lopsided.filter("id < 3000").withColumn("amount", col("id") % 7)
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy("id")),
            "total_amount": F.sum("amount").over(window),
        }
    )
    actual = windows.with_running_totals(
        df, "key", ["id"], floor(col("id") / 50), ["amount"]
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)
    scores = random.Random(5).choices([0.0, 0.0, 0.5, 1.0], k=2000)
    df = spark.createDataFrame(pa.table({"id": range(2000), "score": scores}))
    ranked = (
        windows.with_rank(df, [desc("score"), "id"], "rank")
        .select("rank", "id")
        .collect()
    )
    assert sorted(ranked) == list(
        enumerate(sorted(range(2000), key=lambda i: (-scores[i], i)), start=1)
    )
