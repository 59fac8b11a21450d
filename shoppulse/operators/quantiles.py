"""Single-pass approximate quantiles for any sortable type, without knowing the row count.

Spark's built-in sketches support only numeric types. This one samples the values, assigns them to
random buckets, and compacts each sorted bucket to a few evenly spaced values. Buckets are roughly
equal in size, so their summaries merge by union. Sampling before compaction follows Manku et al.,
"Random Sampling Techniques for Space Efficient Online Computation of Order Statistics" (1999).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import shuffle_partitions


def quantile_sketch(df: DataFrame, value: Column, size: int, rate: float) -> DataFrame:
    """Return one row with `quantiles`, an ascending array of values about evenly spaced in rank.

    `rate` is the sampling fraction. The array holds the whole sample if that is well below `size`,
    and never exceeds `size` elements. Only the sample is shuffled, and each task sorts about as many
    rows as a shuffle partition of `df` would hold. Nulls are ignored, and empty input gives an
    empty array.
    """
    if size < 1 or not 0 < rate <= 1:
        raise ValueError(
            f"size must be positive and rate in (0, 1], got {size} and {rate}"
        )
    num_partitions = shuffle_partitions(df.sparkSession)
    values_per_bucket = math.ceil(size / num_partitions)
    num_buckets = size // values_per_bucket
    sample = df.select(value.alias("value")).sample(float(rate), seed=0).dropna()
    # Use a different seed: reusing the sampling seed would repeat the draws that selected the rows.
    bucketed = sample.withColumn("lane", F.floor(F.rand(seed=1 << 32) * num_buckets))

    ordered_window = Window.partitionBy("lane").orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bucketed.withColumns(
        {
            "rank": F.row_number().over(ordered_window).cast("long"),
            "n": F.count("*").over(unbounded_window),
        }
    )
    # Offset each bucket differently so they do not all retain the same few quantiles.
    offset = F.floor(F.col("n") * F.col("lane") / num_buckets)
    compacted = ranked.filter(
        (F.col("rank") * values_per_bucket + offset) % F.col("n") < values_per_bucket
    )
    quantiles = F.sort_array(F.collect_list("value")).alias("quantiles")
    return compacted.coalesce(math.ceil(num_partitions * rate)).agg(quantiles)
