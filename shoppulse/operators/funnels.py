"""Conversion funnels over ordered steps."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.joins import lookup_join


def funnel(
    steps: Mapping[str, DataFrame], keys: Sequence[str], time_col: str, by: str
) -> DataFrame:
    """Count the keys that reach each step, grouped by `by`, with one column per step.

    The first step has one row per key, with its entry time and `by` value. Later steps hold raw
    events, and a key reaches each with its earliest event at or after the previous step.
    """
    (entry_name, converted), *later_steps = steps.items()
    step_dfs = [converted.select(by, F.lit(entry_name).alias("step"))]
    for name, events in later_steps:
        converted = (
            lookup_join(
                events.select(*keys, time_col),
                converted.withColumnRenamed(time_col, "since"),
                keys,
            )
            .filter(F.col(time_col) >= F.col("since"))
            .groupBy(*dict.fromkeys([*keys, by]))
            .agg(F.min(time_col).alias(time_col))
        )
        step_dfs.append(converted.select(by, F.lit(name).alias("step")))
    counts = (F.count_if(F.col("step") == name).alias(name) for name in steps)
    return reduce(DataFrame.unionByName, step_dfs).groupBy(by).agg(*counts)
