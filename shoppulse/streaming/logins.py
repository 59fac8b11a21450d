"""Streaming jobs that alert on failed logins. Each alert is written once, to `alerts`."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import logins as rules
from shoppulse.analytics.logins import ARRIVAL_ORDER, EVENT_ORDER, FAIL
from shoppulse.functions.fields import is_non_empty, null_safe_equals
from shoppulse.functions.time import HOUR, window_end
from shoppulse.operators.arrival import with_running_max_time
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.ranking import top_n
from shoppulse.session import storing
from shoppulse.sources.feeds import LOGINS
from shoppulse.streaming import clock
from shoppulse.streaming.carry import Batch
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.memory import KeyedMaxState
from shoppulse.streaming.ordered import (
    process_in_arrival_order,
    process_in_event_time_order,
)
from shoppulse.streaming.windowed import append_tumbling


def _read_login_attempts(job: StreamJob, logins: Source) -> DataFrame:
    return job.read(LOGINS, logins, needed=["user_id", "epoch_s"]).drop("ip")


def login_fail_bursts(
    job: StreamJob, logins: Source, *, period_s: int = 2, min_fails: int = 2
) -> None:
    """Alert when a user's period expires with at least `min_fails` failures and no other events."""

    def detect_bursts(batch: Batch) -> None:
        attempts = batch.resume("attempts", batch.rows)
        with storing() as store:
            periods = rules.login_fail_bursts(attempts, period_s, 1, batch.cache, store)
            finalize_periods(batch, attempts, batch.cache(periods))

    def finalize_periods(batch: Batch, attempts: DataFrame, periods: DataFrame) -> None:
        is_open = F.col("first_ts") + period_s > batch.until
        batch.append("alerts", periods.filter(~is_open & (F.col("cnt") >= min_fails)))

        recent_attempts = attempts.filter(F.col("epoch_s") + period_s > batch.until)
        pending_attempts = lookup_join(
            recent_attempts, periods.filter(is_open), ["user_id"]
        ).filter(F.array(*EVENT_ORDER) >= F.array("first_ts", "first_seq"))
        batch.carry("attempts", pending_attempts.select(*attempts.columns))

    process_in_event_time_order(job, [_read_login_attempts(job, logins)], detect_bursts)


def login_fail_pairs(
    job: StreamJob, logins: Source, *, max_gap_s: int = 2, keep_s: int | None = None
) -> None:
    """Alert immediately when a failure arrives right after another, at most `max_gap_s` later.

    An older failure arriving next also triggers an alert, so by default state is retained for every
    account. With `keep_s`, an attempt is evicted once the feed is two to three times `keep_s` past
    it. Attempts more than `keep_s` apart may then not be treated as consecutive.
    """
    state = KeyedMaxState(job, ["user_id"], "seq long, event_type string, epoch_s long")
    if keep_s is not None:
        if keep_s < max_gap_s:
            raise ValueError(
                f"attempts must be kept for at least the gap, got {keep_s}"
            )
        expiry = window_end("epoch_s", keep_s) + 2 * keep_s
        state = replace(state, expiry=expiry, also_ask_s=(-keep_s, keep_s))

    def get_last_attempts(attempts: DataFrame) -> DataFrame:
        return top_n(attempts, ["user_id"], [F.desc("seq")], 1).drop("rank")

    def detect_pairs(batch: Batch) -> None:
        state_df = (
            batch.recalled
            if keep_s is None
            else batch.cache(get_last_attempts(batch.recalled))
        )
        attempts = batch.rows.unionByName(state_df)
        batch.append(
            "alerts", rules.login_fail_pairs(attempts, max_gap_s, ARRIVAL_ORDER)
        )
        state.write(batch, get_last_attempts(batch.rows))

    process_in_arrival_order(
        job, _read_login_attempts(job, logins), detect_pairs, memory=state
    )


def _match_pattern(
    batch: Batch, df: DataFrame, times: int, within_s: int, lag_s: int
) -> None:
    """Write the matches that end within the batch's time range, shifted back by `lag_s`."""
    since = batch.since - lag_s
    until = batch.until - lag_s
    attempts = batch.resume("attempts", df)
    matches = rules.login_fail_pattern(attempts, times, within_s)
    batch.append("alerts", matches.filter(F.col("last_ts").between(since + 1, until)))
    batch.carry("attempts", attempts.filter(F.col("epoch_s") + within_s > until))


def login_fail_pattern(
    job: StreamJob, logins: Source, *, times: int = 2, within_s: int = 5
) -> None:
    """Alert on `times` consecutive failures, in event-time order, spanning less than `within_s`."""

    def detect_pattern(batch: Batch) -> None:
        _match_pattern(batch, batch.rows, times, within_s, lag_s=0)

    process_in_event_time_order(
        job, [_read_login_attempts(job, logins)], detect_pattern
    )


def login_pattern_on_time(
    job: StreamJob,
    logins: Source,
    *,
    disorder_s: int = 3,
    times: int = 2,
    within_s: int = 5,
) -> None:
    """Alert like `login_fail_pattern`, but discard events `disorder_s` or more behind."""

    def detect_pattern(batch: Batch) -> None:
        arrivals = with_running_max_time(batch.rows, "epoch_s", since=batch.since)
        on_time_df = arrivals.filter(
            F.col("epoch_s") + disorder_s > F.col("time_reached")
        )
        attempts = batch.cache(on_time_df.drop("time_reached"))
        _match_pattern(batch, attempts, times, within_s, lag_s=disorder_s)

    process_in_arrival_order(job, _read_login_attempts(job, logins), detect_pattern)


def login_spraying_addresses(
    job: StreamJob, logins: Source, *, min_accounts: int = 5, size_s: int = HOUR
) -> None:
    """Alert on IP addresses with failed logins to many distinct accounts in a tumbling window."""
    attempts = job.read(LOGINS, logins, needed=["user_id", "ip", "epoch_s"]).filter(
        is_non_empty("ip")
    )
    fail_time = F.when(null_safe_equals("event_type", FAIL), F.col("epoch_s"))

    def detect_spraying(df: DataFrame) -> DataFrame:
        account_stats = df.groupBy("ip", *clock.tumbling(size_s), "user_id").agg(
            F.count(fail_time).alias("fail_cnt"),
            F.count("*").alias("attempt_cnt"),
            F.min(fail_time).alias("first_ts"),
            F.max(fail_time).alias("last_ts"),
        )
        ip_stats = account_stats.groupBy("ip", "window", "window_end").agg(
            F.count("first_ts").alias("account_cnt"),
            F.sum("fail_cnt").alias("fail_cnt"),
            F.sum("attempt_cnt").alias("attempt_cnt"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        return ip_stats.filter(F.col("account_cnt") >= min_accounts)

    append_tumbling(job, "alerts", attempts, size_s, detect_spraying)
