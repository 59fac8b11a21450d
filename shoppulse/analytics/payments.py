"""Reconcile order payments against payment provider receipts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.orders import PAY, PAY_WITHIN_S, first_payments
from shoppulse.functions.fields import is_non_empty, all_not_null
from shoppulse.functions.time import MINUTE, SHOP_ZONE, local_day, window_end
from shoppulse.operators.joins import interval_join, lookup_join
from shoppulse.operators.timeline import (
    Scan,
    Timeline,
    count_before,
    first_after,
    last_before,
    max_before,
)
from shoppulse.session import materialize

# Downstream consumers depend on the exact spelling of these status labels.
MATCHED = "payAndReceipt"
PAY_ONLY = "payButNoReceipt"
RECEIPT_ONLY = "receiptButNoPay"
RECONCILIATION_STATUSES = (MATCHED, PAY_ONLY, RECEIPT_ONLY)

PAIR_COLUMNS = ("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")
LEDGER_COLUMNS = ("seq", "tx_id", "epoch_s", "is_receipt", "order_id", "pay_channel")


@dataclass(frozen=True)
class MatchTolerance:
    """Inclusive limits on how long a payment waits for its receipt, and vice versa."""

    pay_wait_s: int = 5
    receipt_wait_s: int = 3

    @property
    def expiry(self) -> Column:
        """The last second in which a ledger entry can be matched by a later one."""
        wait_s = F.when(F.col("is_receipt"), self.receipt_wait_s).otherwise(
            self.pay_wait_s
        )
        return (F.col("epoch_s") + wait_s).alias("expiry")


DEFAULT_TOLERANCE = MatchTolerance()


def filter_payments(orders: DataFrame) -> DataFrame:
    """Return order events with a non-empty `tx_id`, regardless of event type."""
    return orders.filter(is_non_empty("tx_id"))


def pay_receipt_interval_join(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Join payments to receipts on `tx_id`, returning every pair within the time tolerance."""
    pairs = interval_join(
        filter_payments(orders).withColumnsRenamed(
            {"seq": "pay_seq", "epoch_s": "pay_ts"}
        ),
        receipts.withColumnsRenamed({"seq": "receipt_seq", "epoch_s": "receipt_ts"}),
        key="tx_id",
        times=("pay_ts", "receipt_ts"),
        before_s=tolerance.receipt_wait_s,
        after_s=tolerance.pay_wait_s,
    )
    return pairs.select("pay_seq", "receipt_seq", *PAIR_COLUMNS)


def payment_entries(orders: DataFrame) -> DataFrame:
    """Convert the payments in batch or streaming order events to the ledger schema."""
    missing_columns = {
        "is_receipt": F.lit(False),
        "pay_channel": F.lit(None).cast("string"),
    }
    return filter_payments(orders).withColumns(missing_columns).select(*LEDGER_COLUMNS)


def receipt_entries(receipts: DataFrame) -> DataFrame:
    """Convert batch or streaming receipts to the ledger schema."""
    missing_columns = {"is_receipt": F.lit(True), "order_id": F.lit(None).cast("long")}
    return receipts.withColumns(missing_columns).select(*LEDGER_COLUMNS)


def build_ledger(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one ledger, dropping rows with a null event time."""
    return (
        payment_entries(orders)
        .union(receipt_entries(receipts))
        .filter(all_not_null("epoch_s"))
    )


def match_entries(
    entries: DataFrame, tolerance: MatchTolerance = DEFAULT_TOLERANCE, **scans: Scan
) -> DataFrame:
    """Match ledger entries one-to-one. Extra `scans` run per transaction in the same pass.

    Entries are ordered by event time, with payments first on ties. An entry matches the previous
    one if that is from the opposite side, unexpired and still unmatched. Each match is returned as
    its later entry, with the earlier one in `partner`; unmatched entries have a null `partner`.
    `is_last` flags the last entry of a transaction.

    Payments and receipts alternate along a chain of consecutive match candidates, so an entry
    completes a match exactly when its side differs from that of the chain's first entry.
    """
    entry = F.struct("epoch_s", "is_receipt", tolerance.expiry)
    details = F.struct("seq", "epoch_s", "order_id", "pay_channel")
    continues_chain = _is_match_candidate(F.col("previous"), entry)
    timeline = (
        Timeline.of(
            entries.filter(is_non_empty("tx_id")),
            ["tx_id"],
            ["epoch_s", "is_receipt", "seq"],
        )
        .scan(previous=last_before(entry), following=first_after(entry), **scans)
        .scan(
            chain_side=last_before(F.when(~continues_chain, F.col("is_receipt"))),
            previous_details=last_before(details),
        )
    )
    matches_previous = continues_chain & (F.col("is_receipt") != F.col("chain_side"))
    matches_next = ~matches_previous & _is_match_candidate(entry, F.col("following"))
    match_results = timeline.rows.filter(~matches_next).select(
        *LEDGER_COLUMNS,
        *scans,
        F.when(matches_previous, F.col("previous_details")).alias("partner"),
        F.col("following").isNull().alias("is_last"),
    )
    entries_without_tx_id = entries.filter(~is_non_empty("tx_id")).withColumn(
        "is_last", F.lit(False)
    )
    return match_results.unionByName(entries_without_tx_id, allowMissingColumns=True)


def _is_match_candidate(earlier: Column, later: Column) -> Column:
    within_tolerance = later["epoch_s"] <= earlier["expiry"]
    return F.coalesce(
        (earlier["is_receipt"] != later["is_receipt"]) & within_tolerance, F.lit(False)
    )


def to_reconciliation(match_results: DataFrame) -> DataFrame:
    """Reshape the output of `match_entries` into status, payment and receipt columns."""

    def get_side_column(name: str, receipt: bool) -> Column:
        is_same_side = F.col("is_receipt") == receipt
        return F.when(is_same_side, F.col(name)).otherwise(F.col("partner")[name])

    status = F.when(all_not_null("partner"), MATCHED).when(
        F.col("is_receipt"), RECEIPT_ONLY
    )
    return match_results.select(
        get_side_column("seq", receipt=False).alias("pay_seq"),
        get_side_column("seq", receipt=True).alias("receipt_seq"),
        status.otherwise(PAY_ONLY).alias("status"),
        "tx_id",
        get_side_column("order_id", receipt=False).alias("order_id"),
        get_side_column("epoch_s", receipt=False).alias("pay_ts"),
        get_side_column("pay_channel", receipt=True).alias("pay_channel"),
        get_side_column("epoch_s", receipt=True).alias("receipt_ts"),
    )


def reconcile_payments(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return every payment and receipt exactly once, in a matched pair or as an unmatched row."""
    return to_reconciliation(match_entries(build_ledger(orders, receipts), tolerance))


def _pick_nearest_in_time(before_col: str, after_col: str) -> Column:
    """Return the closer in time of two nullable neighbours, preferring the earlier on ties."""
    event_time = F.col("epoch_s")
    earlier = F.col(before_col)
    later = F.col(after_col)
    later_is_closer = earlier.isNull() | (
        later["epoch_s"] - event_time < event_time - earlier["epoch_s"]
    )
    return F.when(later_is_closer, later).otherwise(earlier)


def payments_without_receipt(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return unmatched payments with the signed time offset to the transaction's nearest receipt."""
    receipt = F.when(F.col("is_receipt"), F.struct("epoch_s"))
    match_results = match_entries(
        build_ledger(orders, receipts),
        tolerance,
        before=last_before(receipt),
        after=first_after(receipt),
    )
    return match_results.filter("partner IS NULL AND NOT is_receipt").select(
        F.col("seq").alias("pay_seq"),
        "tx_id",
        "order_id",
        F.col("epoch_s").alias("pay_ts"),
        (_pick_nearest_in_time("before", "after")["epoch_s"] - F.col("epoch_s")).alias(
            "nearest_offset_s"
        ),
    )


def receipts_without_payment(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return unmatched receipts with the time and order ID of the transaction's nearest payment."""
    # Invert `seq` so that the max picks the first arrival among payments in the same second.
    inverted_seq = F.bitwise_not("seq").alias("earliness")
    payment = F.when(
        ~F.col("is_receipt"), F.struct("epoch_s", inverted_seq, "order_id")
    )
    match_results = match_entries(
        build_ledger(orders, receipts),
        tolerance,
        before=max_before(payment),
        after=first_after(payment),
    )
    nearest = _pick_nearest_in_time("before", "after")
    return match_results.filter("partner IS NULL AND is_receipt").select(
        F.col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        F.col("epoch_s").alias("receipt_ts"),
        nearest["epoch_s"].alias("nearest_pay_ts"),
        nearest["order_id"].alias("nearest_order_id"),
    )


def reconciliation_daily_summary(
    reconciled: DataFrame, zone: str = SHOP_ZONE
) -> DataFrame:
    """Aggregate `reconcile_payments` by day and channel. Unmatched payments have a null channel."""
    status = F.col("status")
    return reconciled.groupBy(
        local_day(F.coalesce("pay_ts", "receipt_ts"), zone), "pay_channel"
    ).agg(
        F.count_if(status == MATCHED).alias("matched_cnt"),
        F.count_if(status == PAY_ONLY).alias("pay_only_cnt"),
        F.count_if(status == RECEIPT_ONLY).alias("receipt_only_cnt"),
        F.avg(F.col("receipt_ts") - F.col("pay_ts")).alias("mean_offset_s"),
    )


def _filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter(all_not_null("epoch_s") & is_non_empty("tx_id"))


def order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    within_s: int = PAY_WITHIN_S,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each order's creation, payment and receipt details with its settlement `stage`."""
    # Deduplicate receipts per transaction and second to bound the join fan-out. Only the first
    # receipt in a second can be an order's earliest.
    deduplicated_receipts = (
        _filter_valid_receipts(receipts)
        .groupBy("tx_id", F.col("epoch_s").alias("receipt_ts"))
        .agg(F.min_by("pay_channel", "seq").alias("pay_channel"))
    )
    # Fall back to the creation time so that unpaid orders also spread across the time buckets.
    payments = first_payments(orders).withColumn(
        "placed_at", F.coalesce("pay_ts", "create_ts")
    )
    candidates = interval_join(
        payments,
        deduplicated_receipts,
        key="tx_id",
        times=("placed_at", "receipt_ts"),
        before_s=tolerance.receipt_wait_s,
        after_s=tolerance.pay_wait_s,
        how="left",
    )
    stage = (
        F.when(~all_not_null("pay_ts"), "unpaid")
        .when(F.col("pay_ts") - F.col("create_ts") > within_s, "paid_late")
        .when(~all_not_null("receipt_ts"), "unconfirmed")
        .otherwise("settled")
    )
    return (
        candidates.groupBy("order_id", "create_ts", "pay_ts", "tx_id")
        .agg(
            F.min("receipt_ts").alias("receipt_ts"),
            F.min_by("pay_channel", "receipt_ts").alias("pay_channel"),
        )
        .withColumn("stage", stage)
    )


def reused_transactions(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return transactions with multiple payments or receipts, after deduplicating redeliveries."""
    entries = build_ledger(
        orders.filter(F.col("event_type") == PAY), _filter_valid_receipts(receipts)
    )
    return (
        entries.drop("seq")
        .distinct()
        .groupBy("tx_id")
        .agg(
            F.count_if(~F.col("is_receipt")).alias("pay_cnt"),
            F.count_distinct("order_id").alias("order_cnt"),
            F.count_if("is_receipt").alias("receipt_cnt"),
            F.min("epoch_s").alias("first_ts"),
            F.max("epoch_s").alias("last_ts"),
        )
        .filter("pay_cnt > 1 OR receipt_cnt > 1")
    )


def receipt_lag_quantiles(
    orders: DataFrame, receipts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute per-channel quantiles of the lag from a transaction's first payment to its receipts.

    The quantiles come from mergeable sketches, with a relative rank error of at most 1/`accuracy`.
    """
    first_payment_times = (
        filter_payments(orders)
        .filter(all_not_null("epoch_s"))
        .groupBy("tx_id")
        .agg(F.min("epoch_s").alias("pay_ts"))
    )
    probabilities = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    lag = F.col("epoch_s") - F.col("pay_ts")
    quantiles = F.percentile_approx(lag, list(probabilities.values()), accuracy)
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        lookup_join(_filter_valid_receipts(receipts), first_payment_times, ["tx_id"])
        .groupBy("pay_channel")
        .agg(F.count("*").alias("cnt"), *quantile_columns)
    )


def payment_channel_outages(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
    period_s: int = 5 * MINUTE,
    min_slow: int = 3,
) -> DataFrame:
    """Detect intervals in which most of a channel's receipts were too late to be matched.

    Each transaction counts once, using its first payment and first receipt. A period is degraded
    if more than half of the transactions paid in it are slow. Degraded periods with no healthy
    period between them form one outage, reported if it has at least `min_slow` slow transactions.
    Returns `(pay_channel, start_ts, end_ts, tx_cnt, slow_cnt)`.
    """
    event_time = F.col("epoch_s")
    receipt = F.when(F.col("is_receipt"), F.struct("epoch_s", "seq", "pay_channel"))
    is_slow = F.col("receipt.epoch_s") - F.col("pay_ts") > tolerance.pay_wait_s
    periods = materialize(
        build_ledger(orders, receipts)
        .filter(is_non_empty("tx_id"))
        .groupBy("tx_id")
        .agg(
            F.min(F.when(receipt.isNull(), event_time)).alias("pay_ts"),
            F.min(receipt).alias("receipt"),
        )
        .filter(all_not_null("pay_ts", "receipt"))
        .groupBy("receipt.pay_channel", window_end("pay_ts", period_s))
        .agg(F.count("*").alias("tx_cnt"), F.count_if(is_slow).alias("slow_cnt"))
    )
    is_degraded = 2 * F.col("slow_cnt") > F.col("tx_cnt")
    return (
        Timeline.of(periods, ["pay_channel"], ["window_end"])
        .scan(outage=count_before(~is_degraded))
        .rows.filter(is_degraded)
        .groupBy("pay_channel", "outage")
        .agg(
            (F.min("window_end") - period_s).alias("start_ts"),
            F.max("window_end").alias("end_ts"),
            F.sum("tx_cnt").alias("tx_cnt"),
            F.sum("slow_cnt").alias("slow_cnt"),
        )
        .filter(F.col("slow_cnt") >= min_slow)
        .drop("outage")
    )


def open_transactions(
    payments: DataFrame, receipts: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the transactions still missing a payment or receipt at the end of each `day` in `days`.

    Both sides must have a non-null `day`. Returns `(day, tx_id, missing, since_ts, order_id,
    pay_channel, age_days)`, based on the transaction's first row. The join needs no shuffle if
    both sides are identically bucketed by `tx_id`.
    """

    def get_first_records(df: DataFrame, alias: str, detail_col: str) -> DataFrame:
        record = F.struct(
            "epoch_s", "seq", F.unix_date("day").alias("day_no"), detail_col
        )
        return df.groupBy("tx_id").agg(F.min(record).alias(alias))

    sides = get_first_records(payments, "pay", "order_id"), get_first_records(
        receipts, "receipt", "pay_channel"
    )
    pay, receipt = F.col("pay"), F.col("receipt")
    is_paid_first = receipt.isNull() | (pay.day_no < receipt.day_no).eqNullSafe(True)
    opened_day = F.least(pay.day_no, receipt.day_no)
    cleared_day = F.when(is_paid_first, receipt.day_no).otherwise(pay.day_no)
    calendar = F.lit(days.agg(F.collect_set(F.unix_date("day"))).first()[0]).cast(
        "array<int>"
    )
    open_days = F.filter(
        calendar, lambda day: day.between(opened_day, F.coalesce(cleared_day - 1, day))
    )
    return (
        DataFrame.join(*sides, "tx_id", "full")
        .filter(~pay.day_no.eqNullSafe(receipt.day_no))
        .withColumn("day_no", F.explode(open_days))
        .select(
            F.date_from_unix_date("day_no").alias("day"),
            "tx_id",
            F.when(is_paid_first, "receipt").otherwise("payment").alias("missing"),
            F.least(pay.epoch_s, receipt.epoch_s).alias("since_ts"),
            F.when(is_paid_first, pay.order_id).alias("order_id"),
            F.when(~is_paid_first, receipt.pay_channel).alias("pay_channel"),
            (F.col("day_no") - opened_day).cast("long").alias("age_days"),
        )
    )
