"""Batch jobs that compute and publish results. Each returns the data read back from its target."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import payments, reports, sketches
from shoppulse.analytics.ads import ad_blacklist
from shoppulse.analytics.items import ITEM_WINDOWS, hot_items
from shoppulse.analytics.logins import login_fail_bursts
from shoppulse.analytics.orders import PAYMENT_STATUSES, order_payment_status
from shoppulse.batch.ingest import quarantine_lines
from shoppulse.functions.time import SHOP_ZONE, local_day
from shoppulse.operators.windows import Sliding
from shoppulse.session import cached, materialize
from shoppulse.sinks.datasets import upsert_by_day, route_outputs, write_labelled
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.csv_lines import scan_feed

# The event-time column for each labelled order output.
LABEL_TIMES = {
    **dict.fromkeys(PAYMENT_STATUSES, "ts"),
    payments.MATCHED: "pay_ts",
    payments.PAY_ONLY: "pay_ts",
    payments.RECEIPT_ONLY: "receipt_ts",
}


def route_order_outputs(
    orders: DataFrame, receipts: DataFrame, target: str
) -> DataFrame:
    """Write payment statuses and reconciliation results as one dataset per status.

    Returns a summary of each non-empty dataset: `(label, cnt, first_ts, last_ts)`.
    """
    with cached(order_payment_status(orders)) as statuses:
        tables = write_labelled(route_outputs(statuses, PAYMENT_STATUSES), target)
    with cached(payments.reconcile_payments(orders, receipts)) as reconciled:
        tables |= write_labelled(
            route_outputs(reconciled, payments.RECONCILIATION_STATUSES), target
        )
    outputs = (
        tables[label].select("status", time_column).toDF("label", "ts")
        for label, time_column in LABEL_TIMES.items()
    )
    return (
        reduce(DataFrame.union, outputs)
        .groupBy("label")
        .agg(
            F.count("*").alias("cnt"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def backfill_hot_items(
    delivery: DataFrame,
    target: str,
    *,
    n: int = 5,
    windows: Sliding = ITEM_WINDOWS,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Rebuild hot-item rankings from delivered lines, replacing only the windows they cover.

    Rankings go to `<target>/rankings`, partitioned by day, and invalid lines to
    `<target>/quarantine`.
    """
    quarantine_lines(
        delivery.filter(F.col("feed") == "behavior"), f"{target}/quarantine"
    )
    rankings = hot_items(scan_feed(delivery, "behavior"), n, windows).select(
        "window_end", "rank", local_day("window_end", zone), "item_id", "cnt"
    )
    return upsert_by_day(rankings, f"{target}/rankings", keys=["day", "window_end"])


def publish_ranking_report(
    ranking: DataFrame, target: str, *, key: str = "item_id"
) -> DataFrame:
    """Write a ranking of items or URLs as UTF-8 text, one block per window, in time order.

    Each run writes a new batch under `target`.
    """
    report = materialize(reports.ranking_report(ranking, key))
    with Folder(ranking.sparkSession, target).new_batch() as batch:
        blocks = report.orderBy("window_end").select("report")
        blocks.write.mode("append").text(batch.path, lineSep="\n\n")
    return report


def publish_alerts(
    logins: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    target: str,
) -> DataFrame:
    """Append login, click flood and reconciliation alerts to one table, skipping existing ones."""
    reconciled = payments.reconcile_payments(orders, receipts)
    alerts = reports.alert_feed(
        login_fail_bursts(logins), ad_blacklist(clicks), reconciled
    )
    table = AppendTable(Folder(logins.sparkSession, target))
    if not table.folder.batch_ids():
        table.commit(alerts)
        return table.read()
    with cached(alerts):
        # Read only the existing alerts within each kind's incoming `seq` range.
        seq_ranges = alerts.groupBy("kind").agg(F.min("seq"), F.max("seq")).collect()
        predicates = (
            (F.col("kind") == kind) & F.col("seq").between(*bounds)
            for kind, *bounds in seq_ranges
        )
        existing = table.read().filter(reduce(operator.or_, predicates, F.lit(False)))
        table.commit(
            alerts.join(existing, ["kind", "seq"], "left_anti").select(*alerts.columns)
        )
    return table.read()


def close_books(
    orders: DataFrame, receipts: DataFrame, target: str, *, zone: str = SHOP_ZONE
) -> DataFrame:
    """Write each day's matched and unmatched counts per channel, replacing the days covered."""
    reconciled = payments.reconcile_payments(orders, receipts)
    summary = payments.reconciliation_daily_summary(reconciled, zone)
    return upsert_by_day(summary, target, keys=["day"])


def store_audiences(
    behavior: DataFrame, target: str, *, zone: str = SHOP_ZONE
) -> DataFrame:
    """Upsert an audience sketch for each category and hour in the input.

    The input must contain all events for those hours: existing sketches are replaced, not merged.
    """
    audience_sketches = sketches.build_audience_sketches(behavior, zone)
    return upsert_by_day(
        audience_sketches, target, keys=["day", "window_end", "category_id"]
    )
