"""Order payment timeout detection.

The two rule sets intentionally differ. In `order_outcomes`, each create event is matched to the next
pay event and the deadline is exclusive. In `order_payment_status`, a repeated create event resets
the timeout and the deadline is inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR, MINUTE, window_end
from shoppulse.operators.sequences import MATCHED, Pattern, PatternStep
from shoppulse.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
)

CREATE = "create"
PAY = "pay"
PAY_WITHIN_S = 15 * MINUTE

# Status labels. Downstream consumers depend on this exact spelling.
PAYED = "payed"
TIMEOUT = "timeout"
PAY_TIMEOUT = "pay timeout"
PAYED_TIMEOUT = "payed timeout"
OUTCOMES = (PAYED, TIMEOUT)
PAYMENT_STATUSES = (PAYED, PAY_TIMEOUT, PAYED_TIMEOUT)


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    """Keep create and pay events with a non-null order id and timestamp."""
    return orders.filter(
        all_not_null("order_id", "epoch_s") & F.col("event_type").isin(CREATE, PAY)
    )


def _order_timeline(orders: DataFrame) -> Timeline:
    return Timeline.of(
        filter_create_and_pay_events(orders), ["order_id"], ["epoch_s", "seq"]
    )


def payment_pattern(within_s: int = PAY_WITHIN_S) -> Pattern:
    """Build a create -> pay pattern per order, spanning under `within_s`."""
    steps = [
        PatternStep(event_type, F.col("event_type") == event_type)
        for event_type in (CREATE, PAY)
    ]
    return Pattern(["order_id"], steps, within_s)


def to_order_outcomes(match_results: DataFrame) -> DataFrame:
    """Convert `payment_pattern` match results to outcomes with status 'payed' or 'timeout'."""
    status = (
        F.when(F.col("status") == MATCHED, PAYED).otherwise(TIMEOUT).alias("status")
    )
    return match_results.select(
        "create_seq", "order_id", "create_ts", "deadline", status, "pay_ts"
    )


def order_outcomes(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Label each create event 'payed' if the next payment precedes its deadline, else 'timeout'."""
    return to_order_outcomes(payment_pattern(within_s).match(orders))


def orders_paid_in_time(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Return create events followed by a payment in less than `within_s`."""
    paid = order_outcomes(orders, within_s).filter(F.col("status") == PAYED)
    return paid.select("create_seq", "order_id", "create_ts", "pay_ts")


def orders_timed_out(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Return create events not followed by a payment in less than `within_s`."""
    unpaid = order_outcomes(orders, within_s).filter(F.col("status") == TIMEOUT)
    return unpaid.select("create_seq", "order_id", "create_ts", "deadline")


def order_payment_status(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Return `(seq, order_id, status, ts)` for each pay event and each expired create event.

    A pay event is 'payed' if the order is open and 'payed timeout' otherwise. A create event with no
    later event by its deadline is 'pay timeout' at that deadline, so a late payment yields two rows.
    """
    is_create = F.col("event_type") == CREATE
    deadline = F.col("epoch_s") + within_s
    timeline = _order_timeline(orders).scan(
        previous=last_before(F.struct(F.when(is_create, deadline).alias("deadline"))),
        next_time=first_after(F.col("epoch_s")),
    )
    has_event_by_deadline = all_not_null("next_time") & (F.col("next_time") <= deadline)
    status = (
        F.when(is_create, PAY_TIMEOUT)
        .when(F.col("epoch_s") <= F.col("previous.deadline"), PAYED)
        .otherwise(PAYED_TIMEOUT)
    )
    status_ts = F.when(is_create, deadline).otherwise(F.col("epoch_s"))
    return timeline.rows.filter(~(is_create & has_event_by_deadline)).select(
        "seq", "order_id", status.alias("status"), status_ts.alias("ts")
    )


def first_payments(orders: DataFrame) -> DataFrame:
    """Return one row per created order: `(order_id, create_ts, pay_ts, tx_id)`.

    Uses the earliest create event and the earliest pay event in the same second or later.
    """
    events = filter_create_and_pay_events(orders).withColumn(
        "is_pay", F.col("event_type") == PAY
    )
    is_pay = F.col("is_pay")
    timeline = Timeline.of(events, ["order_id"], ["epoch_s", "is_pay", "seq"]).scan(
        earlier_creates=count_before(~is_pay),
        payment=first_after(
            F.when(is_pay, F.struct(F.col("epoch_s").alias("pay_ts"), "tx_id"))
        ),
    )
    first_creates = timeline.rows.filter(~is_pay & (F.col("earlier_creates") == 0))
    return first_creates.select(
        "order_id", F.col("epoch_s").alias("create_ts"), "payment.*"
    )


def order_pay_latency(
    orders: DataFrame,
    within_s: int = PAY_WITHIN_S,
    size_s: int = HOUR,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Count on-time, late and unpaid orders per creation window, with exact latency percentiles.

    Latencies are whole seconds, so percentiles are computed from a histogram without sorting orders.
    """
    latency_s = F.col("pay_ts") - F.col("create_ts")
    histogram = (
        first_payments(orders)
        .groupBy(window_end("create_ts", size_s), latency_s.alias("wait"))
        .agg(F.count("*").alias("orders"), F.count("pay_ts").alias("paid"))
    )
    window = Window.partitionBy("window_end")
    cumulative = histogram.withColumns(
        {
            "paid_so_far": F.sum("paid").over(window.orderBy("wait")),
            "paid_in_all": F.sum("paid").over(window),
        }
    )
    in_time_cnt = F.sum(F.when(F.col("wait") <= within_s, F.col("paid")).otherwise(0))
    quantiles = (
        F.min(
            F.when(
                F.col("paid_so_far") * 100 >= F.col("paid_in_all") * percent,
                F.col("wait"),
            )
        ).alias(f"p{percent}_s")
        for percent in percentiles
    )
    return cumulative.groupBy("window_end").agg(
        F.sum("orders").alias("order_cnt"),
        in_time_cnt.alias("in_time_cnt"),
        (F.sum("paid") - in_time_cnt).alias("late_cnt"),
        (F.sum("orders") - F.sum("paid")).alias("unpaid_cnt"),
        *quantiles,
    )


def open_orders_backlog(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Count opened, paid, expired and still-open orders for each minute in which any open or close.

    An order is open for a bounded time, so it is exploded into the few minutes it spans. This
    avoids a running total over the full history.
    """
    deadline = F.col("create_ts") + within_s
    cohorts = first_payments(orders).groupBy(
        window_end("create_ts", MINUTE).alias("opens"),
        window_end(F.least("pay_ts", deadline), MINUTE).alias("closes"),
        (all_not_null("pay_ts") & (F.col("pay_ts") <= deadline)).alias("is_paid"),
    )
    minute = F.col("minute_end")
    is_closing_minute = minute == F.col("closes")
    measures = {
        "opened": minute == F.col("opens"),
        "paid": is_closing_minute & F.col("is_paid"),
        "expired": is_closing_minute & ~F.col("is_paid"),
        "open_cnt": ~is_closing_minute,
    }
    totals = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in measures.items()
    )
    return (
        cohorts.count()
        .withColumn(
            "minute_end", F.explode(F.sequence("opens", "closes", F.lit(MINUTE)))
        )
        .groupBy("minute_end")
        .agg(*totals)
        .filter("opened + paid + expired > 0")
    )
