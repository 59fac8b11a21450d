"""Survival analysis for right-censored durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(
    df: DataFrame, by: Sequence[str], age: Column, event_observed: Column
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group, with one row per distinct integer `age`.

    Rows where `event_observed` is false are *censored*: only known to have survived to their age.
    Returns the group columns and `(age, at_risk, lost_cnt, censored_cnt, survival)`. Rows are
    aggregated before sorting, so a group's sort cost depends on its distinct ages, not its size.
    """
    counts = df.groupBy(*by, age.alias("age")).agg(
        F.count_if(event_observed).alias("lost_cnt"),
        F.count_if(~event_observed).alias("censored_cnt"),
    )
    window = Window.partitionBy(*by)
    lost_cnt = F.col("lost_cnt")
    at_risk = F.sum(lost_cnt + F.col("censored_cnt")).over(
        window.orderBy(F.desc("age"))
    )
    survival = F.product(1 - lost_cnt / F.col("at_risk")).over(window.orderBy("age"))
    risk_table = counts.select(
        *by, "age", at_risk.alias("at_risk"), "lost_cnt", "censored_cnt"
    )
    return risk_table.withColumn("survival", survival)
