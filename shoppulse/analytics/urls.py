"""Top-N URL rankings with late data handling.

A request's `watermark` is the maximum event time of the requests that arrived before it, minus a
small delay. A window is *closed* once the watermark reaches its end, but accepts late requests for
another `lateness_s` seconds. After that it is final.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import HOUR, MINUTE, window_end
from shoppulse.operators.arrival import MIN_TIME, with_running_max_time
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.ranking import top_n
from shoppulse.operators.windows import Sliding, sliding_counts
from shoppulse.session import Materializer, materialize

URL_WINDOWS = Sliding(size_s=10 * MINUTE, slide_s=5)
DELAY_S = 1
LATENESS_S = 60

STATIC_ASSET_PATTERN = r"(?i)\.(css|js|ico|png|jpg|gif)\z"


def filter_get_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose method is exactly 'GET'."""
    return requests.filter(F.col("method") == "GET")


def url_view_counts(requests: DataFrame, windows: Sliding = URL_WINDOWS) -> DataFrame:
    """Count GET requests per URL and window, regardless of lateness: `(url, window_end, cnt)`."""
    get_requests = filter_get_requests(requests)
    return sliding_counts(get_requests, ["url"], "ts", windows.size_s, windows.slide_s)


def hot_pages(requests: DataFrame, n: int = 5, size_s: int = HOUR) -> DataFrame:
    """Return the top `n` pages per window, excluding static assets and stripping query strings."""
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    counts = (
        filter_get_requests(requests)
        .filter((page != "") & ~page.rlike(STATIC_ASSET_PATTERN))
        .groupBy(window_end("ts", size_s), page.alias("page"))
        .agg(F.count("*").alias("cnt"), F.count_distinct("ip").alias("ip_cnt"))
    )
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), "page"], n)
    return ranked.select("window_end", "rank", "page", "cnt", "ip_cnt")


def with_watermark(
    requests: DataFrame, delay_s: int = DELAY_S, previous_max_time: int = MIN_TIME
) -> DataFrame:
    """Add each request's `watermark`, continuing from the `previous_max_time` of earlier requests.

    Every request advances the watermark, regardless of HTTP method.
    """
    with_max_time = with_running_max_time(requests, "ts", since=previous_max_time)
    return with_max_time.withColumn("watermark", F.col("time_reached") - delay_s).drop(
        "time_reached"
    )


def late_requests(
    requests: DataFrame, windows: Sliding = URL_WINDOWS, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Return the watermarked GET requests that arrived after all their windows were final."""
    is_too_late = windows.last_end("ts") + lateness_s <= F.col("watermark")
    late = filter_get_requests(requests).filter(is_too_late)
    return late.select("seq", "ip", "user_id", "ts", "url", "watermark")


def _late_windows(windows: Sliding, lateness_s: int) -> list[Column]:
    """Return the span of a request's windows that were closed but not final when it arrived."""
    first_non_final = windows.first_end(F.col("watermark") - lateness_s)
    last_closed = windows.last_closed("watermark")
    return [
        F.greatest(windows.first_end("ts"), first_non_final).alias("first_end"),
        F.least(windows.last_end("ts"), last_closed).alias("last_end"),
    ]


def accepted_spans(
    requests: DataFrame, windows: Sliding = URL_WINDOWS, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Return the window spans that accept watermarked GET requests, with `cnt` and `late_cnt`.

    For a span of closed windows, `late_at` is the watermark at which its requests arrived.
    """
    on_time_span = F.struct(
        F.greatest(windows.first_end("ts"), windows.first_end("watermark")).alias(
            "first_end"
        ),
        windows.last_end("ts"),
        F.lit(None).cast("long").alias("late_at"),
    )
    late_span = F.struct(
        *_late_windows(windows, lateness_s), F.col("watermark").alias("late_at")
    )
    return (
        filter_get_requests(requests)
        .select("url", F.inline(F.array(on_time_span, late_span)))
        .filter(F.col("first_end") <= F.col("last_end"))
        .groupBy("url", "first_end", "last_end", "late_at")
        .agg(F.count("*").alias("cnt"), F.count("late_at").alias("late_cnt"))
    )


def counts_with_lateness(spans: DataFrame, windows: Sliding = URL_WINDOWS) -> DataFrame:
    """Compute final counts from `accepted_spans`: `(url, window_end, cnt, late_cnt)`."""
    return windows.totals(spans, ["url"], ["cnt", "late_cnt"])


def hot_urls(spans: DataFrame, n: int = 5, windows: Sliding = URL_WINDOWS) -> DataFrame:
    """Return the top `n` URLs per window in `accepted_spans`, breaking ties by code point order."""
    return rank_urls(windows.runs(spans, ["url"]), n, windows)


def rank_urls(runs: DataFrame, n: int, windows: Sliding) -> DataFrame:
    """Compute the `hot_urls` ranking from spans already aggregated into runs."""
    ranked = windows.rank(
        runs.select("url", "block", "first_end", "last_end", "cnt"), "url", n
    )
    return ranked.select("window_end", "rank", "url", "cnt")


def hot_url_corrections(
    spans: DataFrame, n: int = 5, windows: Sliding = URL_WINDOWS
) -> DataFrame:
    """Return the ranks whose URL or count changed between window close and the final ranking."""
    stages = F.array(
        F.struct(
            F.lit("first").alias("stage"),
            (F.col("cnt") - F.col("late_cnt")).alias("cnt"),
        ),
        F.struct(F.lit("final").alias("stage"), F.col("cnt")),
    )
    runs = windows.runs(spans, ["url"], ["cnt", "late_cnt"]).select(
        "url", "block", "first_end", "last_end", F.inline(stages)
    )
    ranked = windows.rank(runs.filter("cnt > 0"), "url", n, within=["stage"])
    pivot_columns = (
        F.max(F.when(F.col("stage") == stage, F.col(name))).alias(f"{stage}_{name}")
        for stage in ("first", "final")
        for name in ("url", "cnt")
    )
    has_changed = F.expr("NOT (first_url <=> final_url AND first_cnt <=> final_cnt)")
    return ranked.groupBy("window_end", "rank").agg(*pivot_columns).filter(has_changed)


def ranking_revisions(
    spans: DataFrame,
    n: int = 5,
    windows: Sliding = URL_WINDOWS,
    reuse: Materializer = materialize,
) -> DataFrame:
    """Return every version of each window's ranking, numbered by `revision` from 0.

    The first revision's `published_at` is the window end. Late requests that arrive at the same
    watermark are published together one second later, if they change the ranking. All timestamps
    are based on the watermark, so the output does not depend on processing speed.
    """
    runs = reuse(windows.runs(spans, ["url"], ["cnt", "late_cnt"]))
    increments = reuse(_top_n_candidate_increments(spans, runs, n, windows))
    # A window has at most one publication per second of allowed lateness, which bounds this list.
    publish_times = increments.groupBy("window_end").agg(
        F.collect_set("added_at").alias("moments")
    )
    cumulative_counts = (
        lookup_join(increments, publish_times, ["window_end"])
        .withColumn("published_at", F.explode("moments"))
        .filter(F.col("added_at") <= F.col("published_at"))
        .groupBy("window_end", "published_at", "url")
        .agg(F.sum("cnt").alias("cnt"))
    )
    revision_window = Window.partitionBy("window_end").orderBy("published_at")
    return (
        top_n(
            cumulative_counts, ["window_end", "published_at"], [F.desc("cnt"), "url"], n
        )
        .groupBy("window_end", "published_at")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "url", "cnt"))).alias(
                "ranking"
            )
        )
        .withColumn(
            "is_repeat",
            F.lag("ranking").over(revision_window).eqNullSafe(F.col("ranking")),
        )
        .filter(~F.col("is_repeat"))
        .withColumn("revision", (F.row_number().over(revision_window) - 1).cast("long"))
        .select("window_end", "revision", "published_at", F.inline("ranking"))
    )


def _top_n_candidate_increments(
    spans: DataFrame, runs: DataFrame, n: int, windows: Sliding
) -> DataFrame:
    """Return timestamped count increments per window for the URLs that could reach the top `n`.

    The candidates are all URLs with late requests, plus the top `n` of the remaining URLs.
    """
    top_on_time = windows.rank(runs.filter("late_cnt = 0"), "url", n).drop("rank")
    revised_counts = windows.expand(
        runs.filter("late_cnt > 0 AND cnt > late_cnt")
    ).drop("block")
    initial_counts = top_on_time.unionByName(revised_counts).selectExpr(
        "window_end", "url", "window_end AS added_at", "cnt - late_cnt AS cnt"
    )
    late_increments = windows.expand(spans.filter("late_cnt > 0")).selectExpr(
        "window_end", "url", "late_at + 1 AS added_at", "cnt"
    )
    return initial_counts.unionByName(late_increments)
