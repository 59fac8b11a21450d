"""Tests that each line is loaded exactly once across redeliveries, using synthetic data."""

from itertools import count

import pytest

from shoppulse.batch import ingest
from shoppulse.sinks.lines import LineConflictError
from shoppulse.sinks.tables import KeyedTable, read_output
from shoppulse.sources.csv_lines import repair_invalid_lines, read_delivery
from shoppulse.sources.feeds import ACCESS_LOG, DELIVERED_LINES
from tests.support import frame, rows_of


@pytest.fixture
def files(spark, tmp_path):
    """Return a function that overwrites x.csv and reads it as a receipts delivery."""
    (tmp_path / "in").mkdir()

    def make_delivery(*lines):
        (tmp_path / "in/x.csv").write_text("".join(f"{line}\n" for line in lines))
        return read_delivery(spark, f"{tmp_path}/in", "receipts")

    return make_delivery


@pytest.fixture
def load_file(spark, files, tmp_path):
    """Provide a loader that rewrites x.csv and returns (stored transactions, quarantined lines)."""

    def load_lines(*lines):
        table = ingest.load_csv_feed(
            files(*lines), f"{tmp_path}/out", feed_name="receipts"
        )
        quarantine = read_output(spark, f"{tmp_path}/out/quarantine/receipt_events")
        return rows_of(table.select("seq", "tx_id")), rows_of(
            quarantine.select("seq", "line")
        )

    return load_lines


@pytest.fixture
def load(spark, tmp_path):
    """Provide a `(seq, feed, line)` loader that returns all stored `(seq, status, line)` rows."""

    def load_rows(*rows):
        lines = frame(
            spark, DELIVERED_LINES, [(*key, "x.csv", line) for *key, line in rows]
        )
        return rows_of(
            ingest.load_delivery(lines, str(tmp_path)).select("seq", "status", "line")
        )

    return load_rows


def test_reused_filename_appends_new_content_and_redelivery_is_idempotent(load_file):
    monday_lines = ["a,card,1", "b,card,2"]
    tuesday_lines = ["a,card,1", "c,card,3", "d,card,4"]
    load_file(*monday_lines)
    expected = list(enumerate("abacd")), []
    assert load_file(*tuesday_lines) == expected
    assert load_file(*monday_lines) == expected
    assert load_file("junk") == (expected[0], [(5, "junk")])


def test_corrected_line_keeps_its_seq_and_is_removed_from_quarantine(load_file):
    assert load_file("a;card;1", "b;card;2") == ([], [(0, "a;card;1"), (1, "b;card;2")])
    assert load_file("a;card,1", "b,card,2") == ([(1, "b")], [(0, "a;card;1")])
    expected = list(enumerate("abc")), []
    assert load_file("a,card,1", "b,card,2", "c,card,3") == expected
    assert load_file("a;card;1", "b;card;2") == expected


def test_rejects_file_when_loaded_lines_change_position(load_file):
    lines = ["tx_id,channel,time", "a,card,1", "b,card,2"]
    stored = load_file(*lines)
    with pytest.raises(LineConflictError, match="x.csv changes or moves"):
        load_file(*lines[1:])
    assert load_file(*lines) == stored


def test_quality_gate_publishes_two_valid_files_with_same_name(spark, files, tmp_path):
    for lines in (["a,card,1"], ["b,card,2", "c,card,3"], ["a,card,1"]):
        assert ingest.gate_files(files(*lines), f"{tmp_path}/gate").first().accepted
    published = read_output(spark, f"{tmp_path}/gate/accepted")
    table = ingest.load_csv_feed(published, f"{tmp_path}/out", feed_name="receipts")
    assert rows_of(table.select("seq", "tx_id")) == list(enumerate("abc"))


def test_out_of_order_lines_keep_their_seq(spark, tmp_path):
    for seqs in ([3, 4, 8], [0, 1, 2], [4, 5, 6, 7]):
        lines = [(seq, f"a - - 01/01/1970:00:00:0{seq} Z GET /") for seq in seqs]
        requests = ingest.load_access_log(
            frame(spark, ACCESS_LOG, lines), str(tmp_path)
        )
    assert rows_of(requests.select("seq", "ts")) == list(zip(range(9), count()))


def test_quarantined_lines_are_repaired_and_loaded_into_feed_tables(
    spark, load, tmp_path
):
    lines = [(1, "receipts", "a,card,1"), (2, "receipts", '"b"; card ;2')]
    lines += [
        (3, "logins", "1;ip;fail"),
        (4, "logins", " 7 ,ip,fail,4"),
        (5, "parcels", "x;y"),
    ]
    load(*lines)
    ingest.repair_quarantined(spark, str(tmp_path))
    assert load(*lines) == [
        (1, "loaded", "a,card,1"),
        (2, "repaired", "b,card,2"),
        (3, "quarantined", "1;ip;fail"),
        (4, "repaired", "7,ip,fail,4"),
        (5, "quarantined", "x;y"),
    ]
    tables = "receipt_events.parquet", "login_events.parquet", "quarantine/feed_lines"
    stored = [
        rows_of(read_output(spark, f"{tmp_path}/{name}").select("seq"))
        for name in tables
    ]
    assert stored == [[(1,), (2,)], [(4,)], [(3,), (5,)]]


def test_repair_leaves_valid_lines_unchanged(spark):
    lines = [
        (1, "receipts", "x", ' "a;b" ,card,1'),
        (2, "receipts", "x", ' "a" ;\tcard; 1 '),
    ]
    repaired = repair_invalid_lines(frame(spark, DELIVERED_LINES, lines))
    assert rows_of(repaired) == [lines[0], (2, "receipts", "x", "a,\tcard,1")]


def test_conflicting_valid_lines_with_same_seq_fail_entire_load(load):
    stored = load((1, "receipts", "a,card,1"))
    for conflicting_row in ((1, "receipts", "b,card,1"), (2, "logins", "1,ip,fail,2")):
        with pytest.raises(
            LineConflictError, match=f"have the seq {conflicting_row[0]}"
        ):
            load((2, "receipts", "c,card,2"), conflicting_row)
    assert load((1, "receipts", "a;card;1")) == stored


def test_next_load_recovers_interrupted_load(spark, load, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(KeyedTable, "upsert", raise_disk_full)
        load((1, "receipts", "a,card,1"), (2, "receipts", "junk"))
    statuses = [status for _, status, _ in load((3, "receipts", "b,card,3"))]
    assert statuses == ["loaded", "quarantined", "loaded"]
    assert read_output(spark, f"{tmp_path}/receipt_events.parquet").count() == 2


def test_different_load_types_cannot_share_a_table(spark, load, tmp_path):
    load((1, "receipts", "a,card,1"))
    with pytest.raises(FileExistsError, match="another kind of load"):
        ingest.load_csv_feed(
            frame(spark, DELIVERED_LINES, []), str(tmp_path), feed_name="receipts"
        )
