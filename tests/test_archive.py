"""Tests for the payment and receipt archive: storage layout and late-arriving data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoppulse.analytics.payments import open_transactions
from shoppulse.batch.archive import TransactionArchive, track_open_transactions
from shoppulse.plans.orders_sql import OPEN_TRANSACTIONS
from shoppulse.sources.feeds import ORDERS, RECEIPTS
from tests.awkward import make_tables, write_tables
from tests.support import (
    assert_same,
    make_events_df,
    executed_plan,
    frame,
    rows_moved,
    rows_of,
    run_sql,
)

DAY = 86400


@pytest.fixture
def deliver(spark, tmp_path):
    def ingest_batch(orders, receipts):
        input_dfs = frame(spark, ORDERS, orders), frame(spark, RECEIPTS, receipts)
        output_dirs = f"{tmp_path}/it's kept", f"{tmp_path}/open"
        return track_open_transactions(*input_dfs, *output_dirs, buckets=2)

    return ingest_batch


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """Write and reopen both archives: three days of data, with half the rows on one hot key."""
    session = spark.newSession()
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(f"t{n}" if n % 2 else "hot", n % 3 * DAY + n) for n in range(600)]
    payments = [(1, "pay", tx_id, epoch_s) for tx_id, epoch_s in rows]
    receipts = [(tx_id, "card", epoch_s) for tx_id, epoch_s in rows[:300]]
    for feed, events in {ORDERS: payments, RECEIPTS: receipts}.items():
        TransactionArchive(session, archive_dir, feed, buckets=4).add(
            make_events_df(session, feed, events)
        )
    for table in session.catalog.listTables(pattern="shoppulse_*"):
        session.sql(f"DROP TABLE {table.name}")
    return [
        TransactionArchive(session, archive_dir, feed) for feed in (ORDERS, RECEIPTS)
    ]


def test_day_filter_prunes_partitions(spark, archives):
    with rows_moved(spark) as row_counts:
        assert (
            len(archives[0].read().filter(F.col("day") == date(1970, 1, 2)).collect())
            == 200
        )
    assert row_counts["read"] == 200


def test_bucketed_join_avoids_shuffle(archives):
    payments, receipts = (archive.read() for archive in archives)
    days = payments.select("day").distinct()
    open_df = open_transactions(*(archive.leading_rows() for archive in archives), days)
    for plan in map(executed_plan, (payments.join(receipts, "tx_id"), open_df)):
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_leading_rows_returns_one_row_per_day_for_hot_key(archives):
    leading_df = archives[0].leading_rows().filter("tx_id = 'hot'")
    assert rows_of(leading_df.select("epoch_s")) == [(0,), (DAY + 4,), (2 * DAY + 2,)]


def test_late_receipt_recomputes_its_day_and_later_days(deliver, tmp_path):
    def summarize(df):
        return [
            (day.day, tx_id, missing, age)
            for day, tx_id, missing, *_, age in rows_of(df)
        ]

    payments = [
        (1, 1, "pay", "a", 0),
        (2, 2, "pay", "b", DAY),
        (3, 3, "pay", "c", 3 * DAY),
    ]
    initial_df = deliver(payments, [(1, "b", "card", DAY), (2, "c", "card", 0)])
    assert summarize(initial_df) == [
        (1, "a", "receipt", 0),
        (1, "c", "payment", 0),
        (2, "a", "receipt", 1),
        (2, "c", "payment", 1),
        (4, "a", "receipt", 3),
    ]
    corrected_df = deliver([(4, 3, "pay", "c", DAY)], [(3, "a", "card", DAY)])
    assert summarize(corrected_df) == [(1, "a", "receipt", 0), (1, "c", "payment", 0)]
    assert not list(tmp_path.glob("open/batch=1/day=1970-01-01"))


def test_overlapping_out_of_order_batches_match_full_load(spark, deliver, tmp_path):
    tables = {feed: make_tables()[feed] for feed in (ORDERS, RECEIPTS)}
    for batch_slice in (slice(200, None), slice(None, 300), slice(None, 300)):
        result_df = deliver(*(rows[batch_slice] for rows in tables.values()))
    data_dir = write_tables(tmp_path / "whole", tables)
    assert_same(result_df, run_sql(data_dir, OPEN_TRANSACTIONS))
    archived_df = (
        TransactionArchive(spark, f"{tmp_path}/it's kept", ORDERS).read().drop("day")
    )
    payments_sql = "FROM order_events WHERE tx_id <> '' AND epoch_s IS NOT NULL"
    assert_same(archived_df, run_sql(data_dir, payments_sql))
    with pytest.raises(ValueError, match="has the days of"):
        TransactionArchive(spark, f"{tmp_path}/it's kept", ORDERS, zone="+00:00")
