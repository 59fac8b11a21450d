"""Tests for feed parsing and type validation. All input lines, valid or malformed, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from shoppulse.analytics.marketing import validate_market_events
from shoppulse.sources.access_log import parse_access_log
from shoppulse.sources.csv_lines import CSV_FEEDS, parse_csv, read_delivery, scan_feed
from shoppulse.sources.feeds import ACCESS_LOG, BEHAVIOR, MARKET_EVENTS
from shoppulse.sources.text_files import read_lines
from tests.awkward import make_tables
from tests.support import make_events_df, prepend_seq, rows_of


def test_parse_csv_validates_numbers_and_preserves_text(spark):
    expected_errors = {
        '+007,-0,-2147483648," pv",9223372036854775807,extra': (None, None),
        "1,2,3,,4": (None, None),
        "": ("too_few_fields", None),
        "1;2;3;pv;4": ("too_few_fields", None),
        " 1,x,3,pv,4": ("bad_number", 0),
        "1,2.0,3,pv,4": ("bad_number", 1),
        "1,2,2147483648,pv,4": ("bad_number", 2),
        "1,2,3,pv,9223372036854775808": ("bad_number", 4),
        '1,2,3,"p,v",4': ("bad_number", 4),
    }
    parsed_df = parse_csv(
        make_events_df(spark, ACCESS_LOG, zip(expected_errors)), BEHAVIOR
    )
    assert rows_of(parsed_df.select("seq", "reason", "bad_field")) == prepend_seq(
        expected_errors.values()
    )
    assert rows_of(parsed_df.filter("reason IS NULL").select(*BEHAVIOR.columns)) == [
        (1, 7, 0, -(2**31), '" pv"', 2**63 - 1),
        (2, 1, 2, 3, "", 4),
    ]


def test_parse_access_log_requires_valid_timestamp_and_url(spark):
    expected_reasons = {
        "a - - 29/02/2024:23:59:59 +0800 get /x HTTP/1.1 200": None,
        "a - - 29/02/2023:23:59:59 +0000 GET /": "bad_time",
        "a - - 01/03/2024:24:00:00 +0000 GET /": "bad_time",
        "a - - 01/03/2024:23:59:60 +0000 GET /": "bad_time",
        "a  - - 01/03/2024:10:00:00 +0000 GET /": "bad_time",
        "a - - 01/03/2024:10:00:00 +0000 GET  /": "empty_url",
        "a - - 01/03/2024:10:00:00 +0000 GET": "too_few_fields",
    }
    parsed_df = parse_access_log(
        make_events_df(spark, ACCESS_LOG, zip(expected_reasons))
    )
    assert dict(rows_of(parsed_df.select("line", "reason"))) == expected_reasons
    assert rows_of(parsed_df.filter("seq = 1").select("ts", "method")) == [
        (1709251199, "get")
    ]


def test_invalid_market_events_have_rejection_reason(spark):
    expected_reasons = {
        (-1, "CLICK", "store", 0, 0): None,
        (0, "UNINSTALL", " ", 253402300799999, 0): None,
        (None, "CLICK", "store", 0, 0): "missing_user_id",
        (1, "CLICK", "", 0, 0): "missing_channel",
        (1, None, "store", 0, 0): "unknown_behavior",
        (1, "CLICK", "store", -1, 0): "bad_time",
        (1, "CLICK", "store", 253402300800000, 0): "bad_time",
    }
    validated_df = validate_market_events(
        make_events_df(spark, MARKET_EVENTS, expected_reasons)
    )
    assert rows_of(validated_df.select("seq", "reason")) == prepend_seq(
        zip(expected_reasons.values())
    )


@pytest.mark.parametrize("feed_name", CSV_FEEDS)
def test_csv_round_trip_preserves_events(feed_name, tmp_path, side_by_side):
    def check(spark, feed_name):
        input_rows = [
            row[1:] for row in make_tables()[CSV_FEEDS[feed_name]] if None not in row
        ]
        csv_path = tmp_path / f"{feed_name}.csv"
        csv_path.write_text("\n".join(",".join(map(str, row)) for row in input_rows))
        scanned_df = scan_feed(
            read_delivery(spark, str(csv_path), feed_name), feed_name
        )
        assert rows_of(scanned_df) == prepend_seq(input_rows, start=0)

    side_by_side(check)


def test_line_numbers_are_contiguous_across_splits_and_files(
    spark, tmp_path, tiny_pieces
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "a.txt").write_text("".join(f"{n}\n" for n in range(1000)))
    (tmp_path / "b.txt").write_text("")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"1000\n1001"))
    lines_df = read_lines(session, str(tmp_path)).select("seq", "line")
    assert rows_of(lines_df) == [(n, str(n)) for n in range(1002)]


def test_conform_enforces_feed_schema(spark):
    behavior_df = make_events_df(spark, BEHAVIOR, [])
    assert (
        BEHAVIOR.conform(behavior_df.withColumn("extra", F.lit(1))).columns
        == behavior_df.columns
    )
    with pytest.raises(ValueError, match="item_id should be bigint but is missing"):
        BEHAVIOR.conform(behavior_df.drop("item_id"))
    with pytest.raises(ValueError, match="epoch_s should be bigint but is string"):
        BEHAVIOR.conform(behavior_df.withColumn("epoch_s", F.lit("1")))
