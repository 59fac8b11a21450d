"""Streaming jobs for orders, payments and receipts.

Timeouts are based on event time, so an idle feed delays them. With `idle_s` set, a job stops
waiting for a feed that has delivered no events for that many seconds. If the feed later resumes
with events that are already behind the watermark, they are written to the `too_late` output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import orders as order_rules
from shoppulse.analytics import payments
from shoppulse.analytics.orders import CREATE, PAY, PAY_WITHIN_S
from shoppulse.analytics.payments import DEFAULT_TOLERANCE, MatchTolerance
from shoppulse.analytics.quality import IDLE_TIMEOUT_S, detect_idle_feeds
from shoppulse.functions.fields import is_non_empty, null_safe_equals
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.sources.feeds import ORDERS, RECEIPTS
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.ordered import process_in_event_time_order
from shoppulse.streaming.sequences import make_pattern_step


def _read_order_events(job: StreamJob, orders: Source) -> DataFrame:
    return job.read(ORDERS, orders, needed=["order_id", "epoch_s"])


def _read_creates_and_pays(job: StreamJob, orders: Source) -> DataFrame:
    return order_rules.filter_create_and_pay_events(
        _read_order_events(job, orders)
    ).drop("tx_id")


def _make_timeout_step(within_s: int) -> Step:
    pattern = order_rules.payment_pattern(within_s)

    def write_outcomes(batch: Batch, attempts: DataFrame) -> None:
        batch.route(order_rules.to_order_outcomes(attempts), order_rules.OUTCOMES)

    pattern_step = make_pattern_step(pattern, write_outcomes)
    return lambda batch: pattern_step(replace(batch, rows=pattern.mark(batch.rows)))


def order_timeouts(
    job: StreamJob,
    orders: Source,
    *,
    within_s: int = PAY_WITHIN_S,
    idle_s: int | None = None,
) -> None:
    """Check whether each order creation is followed by a payment in less than `within_s`.

    Writes each create event to `payed` or, once its deadline has passed, to `timeout`.
    """
    process_in_event_time_order(
        job,
        [_read_creates_and_pays(job, orders)],
        _make_timeout_step(within_s),
        idle_s=idle_s,
    )


def order_payment_status(
    job: StreamJob,
    orders: Source,
    *,
    within_s: int = PAY_WITHIN_S,
    idle_s: int | None = None,
) -> None:
    """Report orders paid on time, expired orders, and payments with no matching open order.

    Writes them to `payed`, `pay timeout` and `payed timeout`, respectively.
    """

    def resolve_statuses(batch: Batch) -> None:
        events = batch.resume("open", batch.rows)
        statuses = batch.cache(order_rules.order_payment_status(events, within_s))
        # Only an expiry can have a future timestamp, and a later event may still cancel it.
        is_open = F.col("ts") > batch.until
        batch.route(statuses.filter(~is_open), order_rules.PAYMENT_STATUSES)
        open_orders = statuses.filter(is_open).select(
            "seq",
            "order_id",
            F.lit(CREATE).alias("event_type"),
            (F.col("ts") - within_s).alias("epoch_s"),
        )
        batch.carry("open", open_orders)

    process_in_event_time_order(
        job, [_read_creates_and_pays(job, orders)], resolve_statuses, idle_s=idle_s
    )


def order_state(job: StreamJob, orders: Source) -> None:
    """Upsert the current state of each order into `orders`, regardless of event arrival order."""
    sort_key = F.struct("epoch_s", "seq")
    states = (
        _read_order_events(job, orders)
        .groupBy("order_id")
        .agg(
            F.min(
                F.when(null_safe_equals("event_type", CREATE), F.col("epoch_s"))
            ).alias("created_ts"),
            F.min(F.when(null_safe_equals("event_type", PAY), F.col("epoch_s"))).alias(
                "paid_ts"
            ),
            F.max_by("event_type", sort_key).alias("last_event_type"),
            F.max("epoch_s").alias("last_ts"),
            F.max_by("tx_id", F.when(is_non_empty("tx_id"), sort_key)).alias("tx_id"),
            F.count("*").alias("event_cnt"),
        )
    )
    job.upsert("orders", states, ["order_id"])


def _read_ledger_entries(
    job: StreamJob, orders: Source, receipts: Source
) -> list[DataFrame]:
    return [
        payments.payment_entries(job.read(ORDERS, orders, needed=["epoch_s"])),
        payments.receipt_entries(job.read(RECEIPTS, receipts, needed=["epoch_s"])),
    ]


def pay_receipt_join(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    *,
    waits: MatchTolerance = DEFAULT_TOLERANCE,
) -> None:
    """Interval-join payments to all receipts of the same transaction within the `waits` tolerance.

    Writes each pair to `pairs` once, when the watermark reaches the later of its two timestamps.
    """

    # A stream-stream join cannot split a hot key (a transaction repeated many times in one second).
    def join_batch(batch: Batch) -> None:
        entries = batch.resume("waiting", batch.rows)
        payments_df = entries.filter("NOT is_receipt").select(
            "seq", "order_id", "tx_id", "epoch_s"
        )
        receipts_df = entries.filter("is_receipt").select(*RECEIPTS.columns)
        pairs = payments.pay_receipt_interval_join(payments_df, receipts_df, waits)
        batch.append(
            "pairs", pairs.filter(F.greatest("pay_ts", "receipt_ts") > batch.since)
        )
        batch.carry("waiting", entries.filter(waits.expiry > batch.until))

    process_in_event_time_order(
        job, _read_ledger_entries(job, orders, receipts), join_batch
    )


def _make_reconciliation_step(waits: MatchTolerance) -> Step:
    def reconcile_batch(batch: Batch) -> None:
        entries = batch.cache(
            payments.match_entries(batch.resume("waiting", batch.rows), waits)
        )
        is_pending = (
            F.col("partner").isNull() & F.col("is_last") & (waits.expiry > batch.until)
        )
        finalized = payments.to_reconciliation(entries.filter(~is_pending))
        batch.route(finalized, payments.RECONCILIATION_STATUSES)
        batch.carry(
            "waiting", entries.filter(is_pending).select(*payments.LEDGER_COLUMNS)
        )

    return reconcile_batch


def reconcile_payments(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    *,
    waits: MatchTolerance = DEFAULT_TOLERANCE,
    idle_s: int | None = None,
) -> None:
    """Match payments and receipts one-to-one, and report unmatched records on either side.

    Writes them to `payAndReceipt`, `payButNoReceipt` and `receiptButNoPay`.
    """
    streams = _read_ledger_entries(job, orders, receipts)
    process_in_event_time_order(
        job, streams, _make_reconciliation_step(waits), cache=True, idle_s=idle_s
    )


def watch_order_feeds(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    *,
    silence_s: int = IDLE_TIMEOUT_S,
    within_s: int = PAY_WITHIN_S,
    waits: MatchTolerance = DEFAULT_TOLERANCE,
    idle_s: int | None = None,
) -> None:
    """Alert on idle or resumed order and receipt feeds, and apply timeouts on the same watermark.

    Writes `(feed, kind, ts, last_heard_ts)` to `feed_alerts` when a feed has had no events for more
    than `silence_s` and when it resumes. The other outputs match those of `order_timeouts` and
    `reconcile_payments`. Without `idle_s`, an idle period is only reported after it ends.
    """
    timeout_step = _make_timeout_step(within_s)
    reconciliation_step = _make_reconciliation_step(waits)

    def process_batch(batch: Batch) -> None:
        event_times = batch.resume("heard", batch.rows.select("feed", "epoch_s"))
        last_seen = batch.cache(
            event_times.groupBy("feed").agg(F.max("epoch_s").alias("epoch_s"))
        )
        batch.carry("heard", last_seen)
        # Do not treat the end of the input as an idle period.
        input_end_ts = (
            last_seen.agg(F.max("epoch_s")).first()[0]
            if batch.until == MAX_TIME
            else None
        )
        alerts = detect_idle_feeds(
            event_times,
            batch.until if input_end_ts is None else input_end_ts,
            silence_s,
        )
        batch.append("feed_alerts", alerts.filter(F.col("ts") > batch.since))

        orders_df, receipts_df = (
            batch.rows.filter(null_safe_equals("feed", feed.table)) for feed in sources
        )
        timeout_step(replace(batch, rows=orders_df))
        reconciliation_step(
            replace(batch, rows=payments.build_ledger(orders_df, receipts_df))
        )

    sources = {ORDERS: orders, RECEIPTS: receipts}
    streams = [
        job.read(feed, source, needed=["epoch_s"]).select(
            F.lit(feed.table).alias("feed"),
            *(
                (
                    name
                    if name in feed.columns
                    else F.lit(None).cast(data_type).alias(name)
                )
                for name, data_type in (ORDERS.columns | RECEIPTS.columns).items()
            ),
        )
        for feed, source in sources.items()
    ]
    process_in_event_time_order(job, streams, process_batch, cache=True, idle_s=idle_s)
