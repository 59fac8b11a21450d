"""Format rankings and alerts as human-readable text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.payments import (
    MATCHED,
    PAY_ONLY,
    RECEIPT_ONLY,
    DEFAULT_TOLERANCE,
    MatchTolerance,
)
from shoppulse.analytics.quality import SILENT
from shoppulse.functions.time import utc_text
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.operators.joins import as_of_join
from shoppulse.sources.feeds import ORDERS, RECEIPTS, Feed


def ranking_report(ranking: DataFrame, key: str = "item_id") -> DataFrame:
    """Format a ranking of `key`, such as `item_id` or `url`, as one text report per window.

    Returns `(window_end, entry_cnt, <key>s, report)`, where `<key>s` lists the keys in rank order.
    """

    def format_entry(entry: Column) -> Column:
        return F.format_string(
            f"TOP%d {key}=%s views=%d", entry["rank"], entry["key"], entry["cnt"]
        )

    entry = F.struct("rank", F.col(key).cast("string").alias("key"), "cnt")
    heading = F.format_string("Window ending %s UTC", utc_text("window_end"))
    return (
        ranking.groupBy("window_end")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "window_end",
            F.size("entries").cast("long").alias("entry_cnt"),
            F.array_join("entries.key", ",").alias(f"{key}s"),
            F.concat_ws("\n", heading, F.transform("entries", format_entry)).alias(
                "report"
            ),
        )
    )


def alert_feed(
    bursts: DataFrame, blacklist: DataFrame, reconciled: DataFrame
) -> DataFrame:
    """Union the alerts for failed login bursts, click floods and unmatched payments or receipts.

    Returns `(kind, seq, subject, ts, message)`.
    """
    alerts = [
        _burst_alerts(bursts),
        _flood_alerts(blacklist),
        _reconciliation_alerts(reconciled),
    ]
    return reduce(DataFrame.unionByName, alerts)


def _burst_alerts(bursts: DataFrame) -> DataFrame:
    message = F.format_string(
        "User %d failed to sign in %d times between %s and %s UTC.",
        "user_id",
        "cnt",
        utc_text("first_ts"),
        utc_text("last_ts"),
    )
    return bursts.select(
        F.lit("login_burst").alias("kind"),
        F.col("first_seq").alias("seq"),
        F.col("user_id").cast("string").alias("subject"),
        F.col("first_ts").alias("ts"),
        message.alias("message"),
    )


def _flood_alerts(blacklist: DataFrame) -> DataFrame:
    subject = F.concat_ws(":", "user_id", "ad_id")
    message = F.format_string(
        "User and ad %s reached the click limit on %s, and %d of their clicks were dropped.",
        subject,
        F.col("day").cast("string"),
        "dropped_cnt",
    )
    return blacklist.select(
        F.lit("ad_blacklist").alias("kind"),
        "seq",
        subject.alias("subject"),
        "ts",
        message.alias("message"),
    )


def _reconciliation_alerts(reconciled: DataFrame) -> DataFrame:
    message = (
        F.when(
            F.col("status") == PAY_ONLY,
            F.format_string("The payment of transaction '%s' has no receipt.", "tx_id"),
        )
        .when(
            F.col("tx_id").isNull(), "A receipt without a transaction has no payment."
        )
        .otherwise(
            F.format_string("The receipt of transaction '%s' has no payment.", "tx_id")
        )
    )
    return reconciled.filter(F.col("status") != MATCHED).select(
        F.col("status").alias("kind"),
        F.coalesce("pay_seq", "receipt_seq").alias("seq"),
        F.col("tx_id").alias("subject"),
        F.coalesce("pay_ts", "receipt_ts").alias("ts"),
        message.alias("message"),
    )


def union_timeout_and_idle_alerts(
    idle_alerts: DataFrame,
    timeouts: DataFrame,
    unmatched: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Union idle feed alerts and timeouts as `(kind, feed, seq, ts, silent_since_ts)`.

    For a timeout, `feed` is the feed expected to deliver the matching event for row `seq`. If that
    feed was reported idle at the deadline, `silent_since_ts` is its last event time before then,
    and the timeout may be caused by the feed rather than the customer.
    """

    def to_timeout_alerts(
        df: DataFrame, expected_feed: Feed, seq_col: str, deadline: Column
    ) -> DataFrame:
        columns = (
            F.lit(expected_feed.table).alias("feed"),
            F.col(seq_col).alias("seq"),
            deadline.alias("ts"),
        )
        return df.select(F.col("status").alias("kind"), *columns)

    payments, receipts = (
        unmatched.filter(F.col("status") == status)
        for status in (PAY_ONLY, RECEIPT_ONLY)
    )
    timeout_alerts = (
        to_timeout_alerts(timeouts, ORDERS, "create_seq", F.col("deadline"))
        .union(
            to_timeout_alerts(
                payments, RECEIPTS, "pay_seq", F.col("pay_ts") + tolerance.pay_wait_s
            )
        )
        .union(
            to_timeout_alerts(
                receipts,
                ORDERS,
                "receipt_seq",
                F.col("receipt_ts") + tolerance.receipt_wait_s,
            )
        )
    )
    feed_states = idle_alerts.withColumn("seq", F.col("ts"))
    enriched = as_of_join(timeout_alerts, feed_states, "feed", "ts", MAX_TIME, "state")
    idle_since = F.when(F.col("state.kind") == SILENT, F.col("state.last_heard_ts"))
    return enriched.select(
        *timeout_alerts.columns, idle_since.alias("silent_since_ts")
    ).union(idle_alerts.select("kind", "feed", F.lit(None), "ts", "last_heard_ts"))
