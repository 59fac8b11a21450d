"""Tests for the single-pass quantile sketch and the hot-key split points derived from it."""

import pytest
from pyspark.sql import functions as F

from shoppulse.operators.quantiles import quantile_sketch
from shoppulse.operators.timeline import Timeline
from tests.support import rows_moved


def compute_quantiles(df, size, sample_rate, value_expr="id"):
    return quantile_sketch(df, F.expr(value_expr), size, sample_rate).first().quantiles


@pytest.mark.parametrize("tasks", [1, 40])
def test_quantiles_are_evenly_spaced_on_sorted_input_with_skewed_partitions(
    spark, tasks
):
    df = spark.range(0, 900_000, numPartitions=tasks).union(
        spark.range(900_000, 1_000_000)
    )
    quantiles = compute_quantiles(df, 1024, 1 / 64)
    assert len(quantiles) == 1024
    assert quantiles == pytest.approx(
        [n * 1_000_000 / 1024 for n in range(1024)], abs=15_000
    )
    assert (
        max(high - low for low, high in zip(quantiles, quantiles[16:]))
        < 2 * 1_000_000 / 64
    )


def test_quantiles_stay_accurate_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    quantiles = compute_quantiles(session.range(400_000), 100, 1)
    assert quantiles == pytest.approx([n * 4000 for n in range(100)], abs=12_000)


def test_small_input_of_sortable_type_retains_all_values(spark):
    values = [("b", 1), ("a", 2), ("a", 1), ("é", 0), ("a", 1)]
    df = spark.createDataFrame(values, "name string, n long")
    assert list(
        map(tuple, compute_quantiles(df, 1024, 1, "struct(name, n)"))
    ) == sorted(values)


def test_nulls_are_ignored_and_empty_input_returns_no_quantiles(spark):
    assert compute_quantiles(spark.range(6), 1024, 1, "IF(id % 2 = 0, id, NULL)") == [
        0,
        2,
        4,
    ]
    assert compute_quantiles(spark.range(0), 1024, 1) == []


@pytest.mark.parametrize("size, rate", [(0, 0.5), (8, 0), (8, 1.5)])
def test_rejects_invalid_size_or_sample_rate(spark, size, rate):
    with pytest.raises(ValueError, match="size must be positive"):
        compute_quantiles(spark.range(1), size, rate)


def test_split_point_selection_scans_once_and_shuffles_only_a_sample(spark):
    with rows_moved(spark) as metrics:
        assert Timeline.of(spark.range(1_000_000), [], ["id"]).is_hot is not None
    assert metrics["read"] == 1_000_000
    assert metrics["shuffled"] < 1_000_000 / 60


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(500_000).withColumn("key", F.col("id") % 1000)
    assert Timeline.of(df, ["key"], ["id"]).is_hot is None
