"""Track the running maximum event time of a feed in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.timeline import Timeline, max_before

# Sentinel bounds on event time, with headroom to avoid 64-bit overflow.
MIN_TIME = -(2**62)
MAX_TIME = 2**62


def with_running_max_time(
    df: DataFrame, time_col: str, keys: Sequence[str] = (), since: int = MIN_TIME
) -> DataFrame:
    """Add `time_reached`: the maximum `time_col` over rows with a smaller `seq`, at least `since`.

    Unlike Spark's watermark, which advances between micro-batches, this advances per row, so
    late-event detection gives the same result in a replay as in a live run.
    """
    timeline = Timeline.of(df, keys, ["seq"]).scan(
        time_reached=max_before(F.col(time_col))
    )
    return timeline.rows.withColumn(
        "time_reached", F.greatest("time_reached", F.lit(since))
    )
