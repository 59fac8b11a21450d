"""Queries for orders, payments and receipts."""

from pyspark.sql import DataFrame, SparkSession

from shoppulse.analytics import orders, payments, reports
from shoppulse.batch import archive, publish
from shoppulse.plans.replay import replay
from shoppulse.session import scratch_path
from shoppulse.sources.feeds import AD_CLICKS, LOGINS, ORDERS, RECEIPTS
from shoppulse.streaming import orders as jobs


def _read_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)


def orders_paid_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order creation events followed by a payment in under 15 minutes."""
    return orders.orders_paid_in_time(ORDERS.read(spark, data_dir))


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order creation events not followed by a payment in under 15 minutes."""
    return orders.orders_timed_out(ORDERS.read(spark, data_dir))


def order_timeout_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid and timed-out order creation events written by the streaming job."""
    return replay(spark, data_dir, jobs.order_timeouts, ORDERS).result(*orders.OUTCOMES)


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time payments, expired orders, and payments with no matching open order."""
    return orders.order_payment_status(ORDERS.read(spark, data_dir))


def order_payment_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's output for all three payment statuses."""
    job = replay(spark, data_dir, jobs.order_payment_status, ORDERS)
    return job.result(*orders.PAYMENT_STATUSES)


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming upsert and return the final state table, with one row per order."""
    return replay(spark, data_dir, jobs.order_state, ORDERS).result("orders")


def order_pay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid order counts and payment latency by order creation hour."""
    return orders.order_pay_latency(ORDERS.read(spark, data_dir))


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment per minute."""
    return orders.open_orders_backlog(ORDERS.read(spark, data_dir))


def filter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order events that have a transaction ID."""
    return payments.filter_payments(ORDERS.read(spark, data_dir))


def pay_receipt_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments on transaction ID to receipts from three seconds before to five after."""
    return payments.pay_receipt_interval_join(
        *_read_orders_and_receipts(spark, data_dir)
    )


def pay_receipt_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment-receipt pairs written by the stream-stream join."""
    return replay(spark, data_dir, jobs.pay_receipt_join, ORDERS, RECEIPTS).result(
        "pairs"
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts one-to-one, retaining unmatched records from both sides."""
    return payments.reconcile_payments(*_read_orders_and_receipts(spark, data_dir))


def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched and unmatched records written by the streaming job."""
    job = replay(spark, data_dir, jobs.reconcile_payments, ORDERS, RECEIPTS)
    return job.result(*payments.RECONCILIATION_STATUSES)


def payments_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched payments, each with the time offset to its nearest receipt."""
    return payments.payments_without_receipt(
        *_read_orders_and_receipts(spark, data_dir)
    )


def receipts_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched receipts, each with the order it most likely belongs to."""
    return payments.receipts_without_payment(
        *_read_orders_and_receipts(spark, data_dir)
    )


def reconciliation_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily matched and unmatched counts per payment channel."""
    return publish.close_books(
        *_read_orders_and_receipts(spark, data_dir), scratch_path(spark, "books")
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's settlement stage from its creation, payment and receipt events."""
    return payments.order_settlement(*_read_orders_and_receipts(spark, data_dir))


def reused_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with multiple payments or multiple receipts."""
    return payments.reused_transactions(*_read_orders_and_receipts(spark, data_dir))


def receipt_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment-to-receipt lag quantiles per channel."""
    return payments.receipt_lag_quantiles(*_read_orders_and_receipts(spark, data_dir))


def route_order_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order jobs' outputs as one dataset per label and return a summary."""
    output_path = scratch_path(spark, "order_outputs")
    return publish.route_order_outputs(
        *_read_orders_and_receipts(spark, data_dir), output_path
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one table of human-readable login, click flood and reconciliation alerts."""
    feeds = (
        feed.read(spark, data_dir) for feed in (LOGINS, AD_CLICKS, ORDERS, RECEIPTS)
    )
    return publish.publish_alerts(*feeds, scratch_path(spark, "alerts"))


def payment_channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which most of a payment channel's receipts were late."""
    return payments.payment_channel_outages(*_read_orders_and_receipts(spark, data_dir))


def open_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new archive and return each day's transactions missing a payment or a receipt."""
    paths = (scratch_path(spark, name) for name in ("archive", "open_transactions"))
    return archive.track_open_transactions(
        *_read_orders_and_receipts(spark, data_dir), *paths
    )


def silent_feed_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle and resume alerts for the order and receipt feeds, along with all timeouts."""
    job = replay(spark, data_dir, jobs.watch_order_feeds, ORDERS, RECEIPTS)
    timeouts = job.result(orders.TIMEOUT), job.result(
        payments.PAY_ONLY, payments.RECEIPT_ONLY
    )
    return reports.union_timeout_and_idle_alerts(job.result("feed_alerts"), *timeouts)
