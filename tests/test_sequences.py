"""Compare matching of user-defined event patterns with a brute-force reference implementation."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoppulse.operators.arrival import MAX_TIME, MIN_TIME
from shoppulse.operators.sequences import Pattern, PatternStep, match_repeats
from shoppulse.sources.feeds import AD_CLICKS
from shoppulse.streaming.job import Mode, Source, StreamJob
from shoppulse.streaming.sequences import match_sequences
from tests.support import (
    add_file,
    split_into_chunks,
    frame,
    sort_rows,
    prepend_seq,
    rows_moved,
    rows_of,
)

# Each step lists the cities it matches. A '!' prefix means it must match the very next event.
PATTERN_SPECS = ["a", "a b", "a !b c", "ab !ab !ab", "a bc !a c !ab ac"]
WITHIN_S = 9


def make_clicks() -> list[tuple]:
    """Generate synthetic clicks in event-time order, skewed toward one user and ad."""
    rng, ts, rows = random.Random(4), 0, []
    for _ in range(400):
        ts += rng.choice([0, 0, 0, 1, 1, 4])
        user = rng.choice([1, 1, 1, 1, 2, None])
        ad = rng.choice([7] * 9 + [8])
        rows.append((user, ad, "north", rng.choice([*"aaabbc", None]), ts))
    return prepend_seq([*rows, (1, 7, "north", "a", None)])


def parse_pattern(spec: str) -> Pattern:
    steps = [
        PatternStep(f"step{i}", F.col("city").isin(*cities), must_be_next="!" in cities)
        for i, cities in enumerate(spec.split())
    ]
    return Pattern(["user_id", "ad_id"], steps, WITHIN_S)


def reference_attempts(rows: list[tuple], spec: str) -> list[tuple]:
    steps, attempts = spec.split(), []
    valid_rows = [row for row in rows if None not in (*row[1:3], row[5])]
    for i, (seq, *key, _, city, start_ts) in enumerate(valid_rows):
        matched = [(seq, start_ts)]
        is_active = city in list(steps[0])
        for other_seq, *other_key, _, other_city, ts in valid_rows[i + 1 :]:
            if (
                is_active
                and other_key == key
                and ts < start_ts + WITHIN_S
                and steps[len(matched) :]
            ):
                if other_city in list(steps[len(matched)]):
                    matched.append((other_seq, ts))
                else:
                    is_active = "!" not in steps[len(matched)]
        if is_active:
            null_padding = [None, None] * (len(steps) - len(matched))
            status = "timeout" if null_padding else "matched"
            attempts.append(
                (*key, start_ts + WITHIN_S, *sum(matched, ()), *null_padding, status)
            )
    return sort_rows(attempts)


@pytest.mark.parametrize("route", PATTERN_SPECS)
def test_batch_matches_reference(route, tiny_pieces, side_by_side):
    def check(spark, route):
        expected = reference_attempts(make_clicks(), route)
        assert any(row[-1] == "matched" for row in expected)
        assert (
            rows_of(parse_pattern(route).match(frame(spark, AD_CLICKS, make_clicks())))
            == expected
        )

    side_by_side(check)


@pytest.mark.parametrize("route", PATTERN_SPECS[2:])
def test_stream_matches_reference_and_checkpoints_only_open_attempts(
    route, tmp_path, side_by_side
):
    def check(spark, route):
        work_dir = tmp_path / str(PATTERN_SPECS.index(route))
        spark.conf.set("spark.sql.shuffle.partitions", "2")

        def run_job(mode):
            job = StreamJob(spark, str(work_dir / "out"), mode, max_delay_s=0)
            source = Source(AD_CLICKS.path(str(work_dir)))
            return job.run(
                match_sequences, source, feed=AD_CLICKS, pattern=parse_pattern(route)
            )

        for chunk in split_into_chunks(make_clicks(), 3):
            add_file(work_dir, AD_CLICKS, chunk)
            assert run_job(Mode.CATCH_UP).result("matched", "timeout").count() > 0
        state_path = max(work_dir.glob("out/checkpoint/carried/*/attempts"))
        max_ts = make_clicks()[-2][-1]
        assert all(
            ts > max_ts - WITHIN_S
            for ts in pq.read_table(state_path)["epoch_s"].to_pylist()
        )
        result = run_job(Mode.FINISH).result("matched", "timeout")
        assert rows_of(result) == reference_attempts(make_clicks(), route)

    side_by_side(check)


def test_bounded_input_is_scanned_once_each_for_quarantine_hot_keys_and_matching(
    spark, run, tmp_path
):
    add_file(tmp_path, AD_CLICKS, make_clicks())
    with rows_moved(spark) as metrics:
        run(match_sequences, AD_CLICKS, feed=AD_CLICKS, pattern=parse_pattern("a !b c"))
    assert metrics["read"] // len(make_clicks()) == 3


def test_handles_nulls_duplicates_and_out_of_range_times_in_bounded_input(
    run, tmp_path
):
    rows = sorted([*make_clicks(), *make_clicks()[:60]], key=lambda row: row[0])
    out_of_range_rows = [(1, 7, "north", "a", ts) for ts in (MIN_TIME, MAX_TIME + 1)]
    add_file(tmp_path, AD_CLICKS, [*rows, *prepend_seq(out_of_range_rows, start=1000)])
    job = run(
        match_sequences, AD_CLICKS, feed=AD_CLICKS, pattern=parse_pattern("a !b c")
    )
    assert rows_of(job.result("matched", "timeout")) == reference_attempts(
        rows, "a !b c"
    )
    invalid_rows = [row for row in rows if None in (row[1], row[5])]
    assert rows_of(job.result("quarantine/ad_click_log").drop("reason")) == invalid_rows


def test_empty_input_produces_empty_outputs(run, tmp_path):
    add_file(tmp_path, AD_CLICKS, [])
    job = run(
        match_sequences, AD_CLICKS, feed=AD_CLICKS, pattern=parse_pattern("a !b c")
    )
    assert job.result("matched", "timeout").isEmpty()


def test_retried_first_batch_is_not_treated_as_entire_input(run, tmp_path, monkeypatch):
    def raise_disk_full(*_, **__):
        raise OSError("the disk is full")

    first_chunk, second_chunk = split_into_chunks(make_clicks(), 2)
    job_kwargs = {"feed": AD_CLICKS, "pattern": parse_pattern("a !b c")}
    add_file(tmp_path, AD_CLICKS, first_chunk)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("shoppulse.streaming.carry.Handover.hold", raise_disk_full)
        run(match_sequences, AD_CLICKS, mode=Mode.CATCH_UP, **job_kwargs)
    add_file(tmp_path, AD_CLICKS, second_chunk)
    result = run(match_sequences, AD_CLICKS, **job_kwargs).result("matched", "timeout")
    assert rows_of(result) == reference_attempts(make_clicks(), "a !b c")


@pytest.mark.parametrize("times", [2, 5])
def test_match_repeats_is_equivalent_to_identical_contiguous_steps(
    spark, tiny_pieces, times
):
    attempts = reference_attempts(make_clicks(), " !".join(["ab"] * times))
    matches = [row for row in attempts if row[-1] == "matched"]
    expected = [(*row[:2], row[3], row[-3], row[4], row[-2]) for row in matches]
    events = frame(spark, AD_CLICKS, make_clicks())
    condition = F.col("city") < "c"
    result = match_repeats(events, ["user_id", "ad_id"], condition, times, WITHIN_S)
    assert rows_of(result) == sort_rows(expected) != []


def test_pattern_supports_timestamp_column_and_no_partition_key(spark):
    rows = [
        (n, datetime.fromtimestamp(ts, UTC), n * 10)
        for n, ts in [(1, 5), (2, 6), (3, 8)]
    ]
    steps = [
        PatternStep("any", F.lit(True)),
        PatternStep("large", F.col("amount") > 15),
    ]
    events = spark.createDataFrame(rows, "seq long, at timestamp, amount long")
    result = Pattern([], steps, within_s=2, time="at").match(events)
    assert rows_of(result.select("any_seq", "large_ts")) == [
        (1, 6),
        (2, None),
        (3, None),
    ]


def test_rejects_invalid_pattern(spark):
    step = PatternStep("same", F.lit(True))
    for steps, within_s in [([], 1), ([step, step], 1), ([step], 0)]:
        with pytest.raises(ValueError, match="a pattern needs"):
            Pattern(["user_id"], steps, within_s)
