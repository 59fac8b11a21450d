"""Compare ClockGuard with a row-by-row reference implementation."""

import random
from statistics import median_high

import pyarrow.parquet as pq
import pytest

from shoppulse import cli
from shoppulse.operators import clock_guard
from shoppulse.operators.clock_guard import REASONS, ClockGuard
from shoppulse.sinks.tables import read_output
from shoppulse.sources.feeds import LOGINS
from shoppulse.streaming.guard import run_with_clock_guard
from shoppulse.streaming.job import Mode
from tests.support import add_file, make_failed_login, frame, rows_of

GUARD = ClockGuard("epoch_s", following=4, lead=3, delay=2)
VERDICT_COLUMNS = ["seq", "median", "watermark", "reason"]


def make_login_attempts() -> list[tuple]:
    rng = random.Random(2)
    times = [
        seq + rng.choice([0] * 6 + [-3, -2, 5, 6, 7, 10**12]) for seq in range(150)
    ]
    times[::17] = [None] * 9
    times[40:42] = 2**63 - 1, -(2**63)
    return [make_failed_login(3 * seq - 20, time) for seq, time in enumerate(times)]


def reference_verdicts(rows: list[tuple], guard: ClockGuard) -> list[tuple]:
    verdicts, trusted_times = [], []
    for index, (seq, *_, time) in enumerate(rows):
        if time is None:
            verdicts.append((seq, None, None, "no_time"))
            continue
        lookahead = [row[-1] for row in rows[index + 1 :] if row[-1] is not None][
            : guard.following
        ]
        median = median_high(lookahead) if lookahead else None
        watermark = max(trusted_times) - guard.delay if trusted_times else None
        is_early = median is not None and time > median + guard.lead
        is_late = watermark is not None and time <= watermark
        trusted_times += [] if is_early else [time]
        reason = "too_early" if is_early else "too_late" if is_late else None
        verdicts.append((seq, median, watermark, reason))
    return verdicts


def test_batch_check_matches_reference_across_block_boundaries(
    spark, tiny_pieces, monkeypatch
):
    monkeypatch.setattr(clock_guard, "BLOCK_ROWS", 7)
    expected = reference_verdicts(make_login_attempts(), GUARD)
    assert {row[-1] for row in expected} == {*REASONS, None}
    assert (
        rows_of(
            GUARD.check(frame(spark, LOGINS, make_login_attempts())).select(
                VERDICT_COLUMNS
            )
        )
        == expected
    )


def test_stream_forwards_accepted_rows_with_bounded_state(run, tmp_path):
    def guarded_job(job, logins):
        events = job.read(LOGINS, logins)
        run_with_clock_guard(
            job, events, GUARD, lambda batch: batch.append("passed", batch.rows)
        )

    rows = make_login_attempts()
    expected = reference_verdicts(make_login_attempts(), GUARD)
    for chunk in (rows[:2], rows[2:41], rows[41:42], rows[42:]):
        add_file(tmp_path, LOGINS, chunk)
        run(guarded_job, LOGINS, mode=Mode.CATCH_UP)
    state_dirs = (tmp_path / "out/checkpoint").glob("carried/*/*/")
    assert (
        max(len(pq.read_table(state_dir)) for state_dir in state_dirs)
        == GUARD.following
    )

    job = run(guarded_job, LOGINS)
    assert rows_of(job.result(*REASONS).select(VERDICT_COLUMNS)) == [
        row for row in expected if row[-1]
    ]
    assert rows_of(job.result("passed")) == [
        row for row, verdict in zip(rows, expected) if not verdict[-1]
    ]
    assert sum(count for _, count in rows_of(job.result("tally"))) == len(rows)


def test_cli_accepts_all_rows_of_time_ordered_feed(spark, tmp_path):
    add_file(tmp_path, LOGINS, [make_failed_login(seq, seq**5) for seq in range(20)])
    cli.main(
        f"stream guard_clock --events {LOGINS.path(str(tmp_path))} --feed login_events"
        f" --time epoch_s --lead 0 --delay 1 --output {tmp_path}/out".split()
    )
    assert rows_of(read_output(spark, f"{tmp_path}/out/tally")) == [("admitted", 20)]


def test_rejects_invalid_guard_config():
    with pytest.raises(ValueError, match="no guard"):
        ClockGuard(following=0)
