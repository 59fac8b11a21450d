"""Test the Bloom filter with spare capacity and when saturated."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import bloom


@pytest.mark.parametrize(
    ("max_bits", "strangers"), [(bloom.MAX_BITS, range(5)), (128, [4000])]
)
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bits, strangers
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    df = spark.range(5000).withColumn("fingerprint", F.xxhash64("id"))
    bloom_filter = bloom.BloomFilter(df.filter("id < 1000"), 1000)
    positives = bloom_filter.passing(df.toArrow()["fingerprint"].to_numpy())
    assert (
        np.array_equal(positives[:1000], np.arange(1000))
        and len(positives) - 1000 in strangers
    )
    assert 8 * bloom_filter.cells.nbytes <= max_bits
