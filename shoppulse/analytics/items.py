"""Item popularity: sliding-window view counts, rankings and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import filter_page_views
from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, MINUTE
from shoppulse.operators.windows import SEGMENT_COLUMN, Sliding

ITEM_WINDOWS = Sliding(size_s=HOUR, slide_s=5 * MINUTE)

# SQL version of the `operators.windows` algorithm. Even a hot key sorts only two rows per slide.
HOT_ITEMS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION hot_items(
    n INT DEFAULT 5,
    size_s BIGINT DEFAULT {ITEM_WINDOWS.size_s},
    slide_s BIGINT DEFAULT {ITEM_WINDOWS.slide_s}
)
RETURNS TABLE (window_end BIGINT, rank BIGINT, item_id BIGINT, cnt BIGINT)
RETURN
WITH slides AS (
    SELECT item_id, first_end, count(*) AS views
    FROM (
        SELECT item_id, CASE
            WHEN slide_s > 0 AND size_s > 0 AND size_s % slide_s = 0
            THEN epoch_s - pmod(epoch_s, slide_s) + slide_s
            ELSE raise_error('size_s must be a positive multiple of slide_s')
        END AS first_end
        FROM user_behavior
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    )
    GROUP BY item_id, first_end
),
changes AS (
    SELECT item_id, changes_at, change
    FROM slides
    LATERAL VIEW stack(2, first_end, views, first_end + size_s, -views) AS changes_at, change
),
runs AS (
    SELECT item_id, changes_at AS first_end, lead(changes_at - slide_s) OVER in_order AS last_end,
           sum(change) OVER in_order AS cnt
    FROM changes
    WINDOW in_order AS (PARTITION BY item_id ORDER BY changes_at)
),
contenders AS (
    SELECT *, row_number() OVER (PARTITION BY first_end, last_end ORDER BY cnt DESC, item_id) AS nth
    FROM runs
    WHERE cnt > 0 AND first_end <= last_end
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
    FROM contenders
    LATERAL VIEW explode(sequence(first_end, last_end, slide_s)) AS window_end
    WHERE nth <= n
)
SELECT window_end, place, item_id, cnt
FROM ranked
WHERE place <= n
"""


def filter_item_views(behavior: DataFrame) -> DataFrame:
    """Keep page views with a non-null item and timestamp."""
    return filter_page_views(behavior).filter(all_not_null("item_id", "epoch_s"))


def _count_views_by_span(behavior: DataFrame, windows: Sliding) -> DataFrame:
    return windows.spans(
        filter_item_views(behavior), ["item_id"], "epoch_s", cnt=F.count("*")
    )


def item_view_counts(behavior: DataFrame, windows: Sliding = ITEM_WINDOWS) -> DataFrame:
    """Count views per item and window, omitting zero counts: `(item_id, window_end, cnt)`."""
    return windows.totals(_count_views_by_span(behavior, windows), ["item_id"])


def rank_items(view_spans: DataFrame, n: int, windows: Sliding) -> DataFrame:
    """Rank items per window from their view count spans, breaking ties by smallest item id."""
    ranked = windows.rank(windows.runs(view_spans, ["item_id"]), "item_id", n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def hot_items(
    behavior: DataFrame, n: int = 5, windows: Sliding = ITEM_WINDOWS
) -> DataFrame:
    """Return the `n` most viewed items per window: `(window_end, rank, item_id, cnt)`."""
    return rank_items(_count_views_by_span(behavior, windows), n, windows)


def register_hot_items_sql(behavior: DataFrame) -> None:
    """Register the `user_behavior` temp view and the `hot_items` table function in the session.

    Query it with `SELECT * FROM hot_items(10)` or `hot_items(n => 3, slide_s => 60)`. The query
    fails if the window size is not a multiple of the slide.
    """
    behavior.createOrReplaceTempView("user_behavior")
    behavior.sparkSession.sql(HOT_ITEMS_FUNCTION)


def hot_items_sql(behavior: DataFrame, n: int = 5) -> DataFrame:
    """Compute the `hot_items` ranking using the SQL table function."""
    register_hot_items_sql(behavior)
    return behavior.sparkSession.sql("SELECT * FROM hot_items(:n)", args={"n": n})


def hot_items_by_category(
    behavior: DataFrame, n: int = 5, windows: Sliding = ITEM_WINDOWS
) -> DataFrame:
    """Return the top `n` items by distinct viewers for each category and window."""
    views = filter_item_views(behavior).filter(all_not_null("user_id", "category_id"))
    keys = ["category_id", "item_id"]
    runs = windows.runs(windows.distinct_spans(views, keys, "epoch_s", "user_id"), keys)
    ranked = windows.rank(runs, "item_id", n, within=["category_id"])
    return ranked.select(
        "window_end", "category_id", "rank", "item_id", F.col("cnt").alias("viewers")
    )


def hot_item_streaks(ranking: DataFrame, windows: Sliding = ITEM_WINDOWS) -> DataFrame:
    """Find streaks of consecutive windows in which an item appears in a `hot_items` ranking."""
    row_num = F.row_number().over(Window.partitionBy("item_id").orderBy("window_end"))
    # Gaps and islands: within a streak, `window_end` advances by exactly one slide per row.
    streak_id = F.col("window_end") - row_num.cast("long") * windows.slide_s
    return (
        ranking.withColumn("streak", streak_id)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_cnt"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rising_items(
    behavior: DataFrame, n: int = 5, windows: Sliding = ITEM_WINDOWS
) -> DataFrame:
    """Return each window's top `n` items by view increase over the window `size_s` earlier."""
    if windows.size_s % windows.slide_s:
        raise ValueError(f"no window of {windows} ends one length before another")

    def shift_span(offset_s: int, **measures: Column) -> Column:
        bounds = (
            (F.col(bound) + offset_s).alias(bound)
            for bound in ("first_end", "last_end")
        )
        return F.struct(
            *bounds, *(value.alias(name) for name, value in measures.items())
        )

    view_cnt = F.col("cnt")
    zero = F.lit(0).cast("long")
    current_and_shifted = F.array(
        shift_span(0, cnt=view_cnt, previous_cnt=zero),
        shift_span(windows.size_s, cnt=zero, previous_cnt=view_cnt),
    )
    # Shuffle before copying counts to the windows `size_s` later, so each is shuffled only once.
    partitioned = windows.gather(
        _count_views_by_span(behavior, windows), ["item_id"], reach_s=windows.size_s
    )
    spans = partitioned.select("item_id", SEGMENT_COLUMN, F.inline(current_and_shifted))
    gains = (
        windows.runs(spans, ["item_id"], ["cnt", "previous_cnt"])
        .withColumn("gain", F.col("cnt") - F.col("previous_cnt"))
        .filter(F.col("gain") > 0)
    )
    ranked = windows.rank(gains, "item_id", n, by="gain")
    return ranked.select("window_end", "rank", "item_id", "cnt", "previous_cnt", "gain")
