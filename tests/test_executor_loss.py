"""Verify that job results are unchanged when all executor data is lost before each write."""

import pytest

from shoppulse.plans import items_sql, logins, logins_sql, orders_sql, traffic_sql
from shoppulse.sources.feeds import BEHAVIOR, LOGINS, ORDERS
from shoppulse.streaming import items, orders, traffic
from shoppulse.streaming.job import Mode, Source, StreamJob
from tests.awkward import MAX_DISORDER_S, make_tables
from tests.support import add_file, assert_same, split_into_chunks, run_sql


@pytest.mark.parametrize(
    ("define", "feed", "labels", "statement"),
    [
        (items.hot_items, BEHAVIOR, ["rankings"], items_sql.HOT_ITEMS),
        (
            traffic.unique_visitors_bitmap,
            BEHAVIOR,
            ["counts"],
            traffic_sql.UNIQUE_POSITIONS,
        ),
        (
            orders.order_timeouts,
            ORDERS,
            ["payed", "timeout"],
            orders_sql.ORDER_OUTCOMES,
        ),
    ],
    ids=["closed windows", "updated state", "carried rows"],
)
def test_streaming_jobs_recover_from_executor_loss(
    forgetful_spark, tmp_path, define, feed, labels, statement
):
    chunks = split_into_chunks(make_tables(reset_clocks=False)[feed], 2)
    for chunk, mode in zip(chunks, [Mode.CATCH_UP, Mode.FINISH]):
        add_file(tmp_path, feed, chunk)
        job = StreamJob(forgetful_spark, str(tmp_path / "out"), mode, MAX_DISORDER_S)
        job.run(define, Source(feed.path(str(tmp_path))))
    assert_same(job.result(*labels), run_sql(tmp_path, statement))


def test_iterative_job_resumes_from_checkpoint(forgetful_spark, tmp_path):
    add_file(tmp_path, LOGINS, make_tables()[LOGINS])
    rings = logins.login_attack_rings(forgetful_spark, str(tmp_path))
    assert_same(rings, run_sql(tmp_path, logins_sql.ATTACK_RINGS))
