"""Attack detection on login events.

A failure is an event whose type is exactly 'fail'. Any other type, including null, ends a run of
consecutive failures. The three alert rules (bursts, pairs and patterns) intentionally differ in
their time bounds, whether alerts overlap, and how a later success is handled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import is_non_empty, null_safe_equals, all_not_null
from shoppulse.functions.time import floor_to
from shoppulse.operators.arrival import MIN_TIME
from shoppulse.operators.graphs import connected_components
from shoppulse.operators.joins import lookup_join
from shoppulse.operators.sequences import EVENT_ORDER, match_repeats
from shoppulse.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
)
from shoppulse.session import Materializer, materialize

FAIL = "fail"
SUCCESS = "success"

ARRIVAL_ORDER = ("seq",)

# Failure runs are assigned to periods in blocks of this many seconds, to bound array sizes.
_BLOCK_S = 600
_RUN_KEY = ("user_id", "broken_at")


def filter_login_attempts(logins: DataFrame) -> DataFrame:
    """Keep login attempts with a non-null user and timestamp, and add a non-null `failed` flag."""
    valid_logins = logins.filter(all_not_null("user_id", "epoch_s"))
    return valid_logins.withColumn("failed", null_safe_equals("event_type", FAIL))


def login_fail_pairs(
    logins: DataFrame, max_gap_s: int = 2, order: tuple[str, ...] = EVENT_ORDER
) -> DataFrame:
    """Find pairs of consecutive failures per user where the second is at most `max_gap_s` later.

    Pairs may overlap. With `ARRIVAL_ORDER` the gap can be negative, so an older failure that
    arrives out of order also triggers an alert.
    """
    return match_repeats(
        logins,
        ["user_id"],
        null_safe_equals("event_type", FAIL),
        2,
        max_gap_s + 1,
        order,
    )


def login_fail_pattern(
    logins: DataFrame, times: int = 2, within_s: int = 5
) -> DataFrame:
    """Find all sequences of `times` consecutive failures per user spanning under `within_s`."""
    return match_repeats(
        logins, ["user_id"], null_safe_equals("event_type", FAIL), times, within_s
    )


def _with_failure_runs(logins: DataFrame) -> DataFrame:
    """Add a per-user `failure_no`, and a `run` id for each failure run and the row that ends it."""
    timeline = Timeline.of(filter_login_attempts(logins), ["user_id"], EVENT_ORDER)
    failed = F.col("failed")
    return timeline.scan(
        run=count_before(~failed), failure_no=count_before(failed)
    ).rows


def login_fail_bursts(
    logins: DataFrame,
    period_s: int = 2,
    min_fails: int = 2,
    reuse: Materializer = materialize,
    store: Materializer = materialize,
) -> DataFrame:
    """Find uncancelled periods with at least `min_fails` failures. Periods never overlap.

    A failure outside any period starts a new one, ending `period_s` seconds later (inclusive).
    Later failures count towards it without extending it. Any other event within the period cancels
    it, even after several failures. Returns `(user_id, first_seq, first_ts, last_ts, cnt)`.
    `store` is only needed for very long runs and must truncate the lineage.
    """
    failures_by_second = _with_period_start(
        _aggregate_failures_by_second(logins), period_s, reuse, store
    )
    is_cancelled = all_not_null("broken_at") & (
        F.col("broken_at") <= F.col("first_ts") + period_s
    )
    return (
        failures_by_second.filter(~is_cancelled)
        .groupBy("user_id", "first_ts")
        .agg(
            F.min_by("seq", "epoch_s").alias("first_seq"),
            F.max("epoch_s").alias("last_ts"),
            F.sum("cnt").alias("cnt"),
        )
        .filter(F.col("cnt") >= min_fails)
        .select("user_id", "first_seq", "first_ts", "last_ts", "cnt")
    )


def _aggregate_failures_by_second(logins: DataFrame) -> DataFrame:
    """Count failures per user and second, with `broken_at`, the time of the next non-failure.

    Failures interrupted within the same second are excluded, as their period is cancelled anyway.
    """
    non_failure_ts = F.when(~F.col("failed"), F.col("epoch_s"))
    timeline = Timeline.of(filter_login_attempts(logins), ["user_id"], EVENT_ORDER)
    return (
        timeline.scan(broken_at=first_after(non_failure_ts))
        .rows.filter(F.col("failed") & ~F.col("broken_at").eqNullSafe(F.col("epoch_s")))
        .groupBy("user_id", "broken_at", "epoch_s")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("cnt"))
    )


def _with_period_start(
    failures_by_second: DataFrame,
    period_s: int,
    reuse: Materializer,
    store: Materializer,
) -> DataFrame:
    """Add `first_ts`, the start of the period that each row belongs to.

    Each period's start depends on the previous period, so a run must be scanned sequentially. Runs
    are split into blocks, and each block's scan is seeded with the period open at its start.
    """

    def get_period_start(current_start: Column, ts: Column) -> Column:
        return F.when(ts <= current_start + period_s, current_start).otherwise(ts)

    def append_period_start(starts: Column, ts: Column) -> Column:
        return F.array_append(starts, get_period_start(F.element_at(starts, -1), ts))

    block = F.col("block")
    block_s = max(_BLOCK_S, period_s)
    blocks = reuse(
        failures_by_second.groupBy(
            *_RUN_KEY, floor_to("epoch_s", block_s).alias("block")
        ).agg(
            F.sort_array(F.collect_list(F.struct("epoch_s", "seq", "cnt"))).alias(
                "seconds"
            )
        )
    )
    times = F.col("seconds.epoch_s")
    offsets = F.sequence(F.lit(1), F.lit(period_s + 1))
    end_states = F.transform(
        offsets, lambda offset: F.aggregate(times, block - offset, get_period_start)
    )
    transitions = (
        blocks.filter(F.element_at(times, -1) + period_s >= block + block_s)
        .withColumn("open", end_states)
        .select(
            *_RUN_KEY, block.alias("since"), (block + block_s).alias("block"), "open"
        )
    )
    initial_states = _resolve_block_transitions(transitions, store).drop("since")
    initial_period_start = F.coalesce(F.col("open")[0], F.lit(MIN_TIME))
    return (
        lookup_join(blocks, initial_states, [*_RUN_KEY, "block"], "left")
        .withColumn(
            "starts",
            F.aggregate(times, F.array(initial_period_start), append_period_start),
        )
        .withColumn("first_ts", F.slice("starts", 2, F.size("seconds")))
        .select(*_RUN_KEY, F.inline(F.arrays_zip("seconds", "first_ts")))
        .select(*_RUN_KEY, "seconds.*", "first_ts")
    )


def _resolve_block_transitions(
    transitions: DataFrame, store: Materializer
) -> DataFrame:
    """Compose each block transition with earlier ones until it is independent of its input state.

    The `open` array maps each possible offset (seconds by which a period started before `since`)
    to the start of the period open at `block`; the last entry covers having no open period. A gap
    longer than one period makes all entries equal. Otherwise each iteration doubles the range that
    a transition covers (pointer jumping).
    """

    def apply_transition(start: Column) -> Column:
        return F.element_at(
            "open", F.least(F.col("since") - start, F.size("open")).cast("int")
        )

    while not transitions.filter(F.size(F.array_distinct("open")) > 1).isEmpty():
        predecessors = transitions.toDF(
            *_RUN_KEY, "earlier_since", "since", "earlier_open"
        )
        starts = F.coalesce(
            "earlier_open", F.array_repeat(F.lit(MIN_TIME), F.size("open"))
        )
        transitions = store(
            lookup_join(transitions, predecessors, [*_RUN_KEY, "since"], "left")
            .withColumn("open", F.transform(starts, apply_transition))
            .withColumn("since", F.coalesce("earlier_since", "since"))
            .select(*transitions.columns)
        )
    return transitions


def login_fail_incidents(logins: DataFrame, within_s: int = 5) -> DataFrame:
    """Find maximal runs of two or more failures, each less than `within_s` after the previous."""
    is_within_gap = F.col("epoch_s") - F.col("previous.epoch_s") < within_s
    is_same_incident = (
        all_not_null("previous") & F.col("previous.failed") & is_within_gap
    )
    start_seq = F.when(~is_same_incident, F.col("seq"))
    timeline = (
        Timeline.of(filter_login_attempts(logins), ["user_id"], EVENT_ORDER)
        .scan(previous=last_before(F.struct("epoch_s", "failed")))
        .scan(last_opener=last_before(start_seq))
    )
    return (
        timeline.rows.filter("failed")
        .groupBy("user_id", F.coalesce(start_seq, "last_opener").alias("first_seq"))
        .agg(
            F.min("epoch_s").alias("first_ts"),
            F.max("epoch_s").alias("last_ts"),
            F.count("*").alias("fail_cnt"),
            F.count_distinct(F.when(is_non_empty("ip"), F.col("ip"))).alias("ip_cnt"),
        )
        .filter(F.col("fail_cnt") >= 2)
    )


def login_takeover_suspects(
    logins: DataFrame, min_fails: int = 2, within_s: int = 5
) -> DataFrame:
    """Find logins that are a user's first success from an IP and closely follow a failure run."""
    is_success = null_safe_equals("event_type", SUCCESS) & is_non_empty("ip")
    first_success_per_ip = (
        filter_login_attempts(logins)
        .filter(is_success)
        .groupBy("user_id", "ip")
        .agg(F.min(F.struct(*EVENT_ORDER))["seq"].alias("seq"))
    )
    fail_ts = F.when(F.col("failed"), F.col("epoch_s"))
    failure_runs = (
        _with_failure_runs(logins)
        .groupBy("user_id", "run")
        .agg(
            F.count(fail_ts).alias("fail_cnt"),
            F.min(fail_ts).alias("first_fail_ts"),
            F.max(fail_ts).alias("last_fail_ts"),
            F.max(F.when(~F.col("failed"), F.col("seq"))).alias("seq"),
            F.max("epoch_s").alias("ts"),
        )
        .filter(
            (F.col("fail_cnt") >= min_fails)
            & (F.col("ts") - F.col("last_fail_ts") < within_s)
        )
    )
    return failure_runs.join(first_success_per_ip, ["seq", "user_id"]).select(
        "seq", "user_id", "ip", "ts", "fail_cnt", "first_fail_ts"
    )


def login_attack_rings(logins: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Group accounts into connected components linked by failed logins from shared malicious IPs.

    An IP is malicious if most of its attempts fail. `ring_id` is the component's smallest user id.
    """
    attempt_counts = (
        logins.filter(all_not_null("user_id") & is_non_empty("ip"))
        .groupBy("ip", "user_id")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(null_safe_equals("event_type", FAIL)).alias("fails"),
        )
    )
    has_failures = F.col("fails") > 0
    # Represent each IP by the smallest user id it targeted, so it adds only one edge per account.
    malicious_ips = materialize(
        attempt_counts.groupBy("ip")
        .agg(
            (2 * F.sum("fails") > F.sum("tries")).alias("is_hostile"),
            F.min(F.when(has_failures, F.col("user_id"))).alias("anchor"),
        )
        .filter("is_hostile")
    )
    edges = materialize(
        lookup_join(attempt_counts.filter(has_failures), malicious_ips, ["ip"]).select(
            "user_id", "anchor"
        )
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    members = (
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("anchor")).alias("anchored"))
        .join(components, "user_id", "left")
        .withColumn("ring_id", F.coalesce("root", "user_id"))
    )
    rings = (
        members.groupBy("ring_id")
        .agg(F.count("*").alias("account_cnt"), F.sum("anchored").alias("address_cnt"))
        .filter(F.col("account_cnt") >= min_accounts)
    )
    return lookup_join(members.select("user_id", "ring_id"), rings, ["ring_id"])
