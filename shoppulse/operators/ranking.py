"""Top-n per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import shuffle_partitions


def top_n(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, adding a 1-based `rank` column.

    Spark applies the limit to each input partition before the shuffle, so a skewed group sends at
    most `n` rows from each. This optimization only applies up to a threshold. For larger `n`, each
    group is first salted with a row hash and limited per salt value.
    """
    if n < 1:
        raise ValueError(f"a ranking has at least one place, got {n}")
    spark = df.sparkSession

    def rank_and_limit(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", row_number).filter(F.col("rank") <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        df = rank_and_limit(df, *group_keys, salt)
    return rank_and_limit(df, *group_keys).withColumn(
        "rank", F.col("rank").cast("long")
    )
