"""Tests for late-arriving data in URL rankings, using synthetic log lines."""

import random
from collections import Counter
from datetime import UTC, datetime

from shoppulse.analytics import urls
from shoppulse.operators.windows import Sliding
from shoppulse.sources.access_log import scan_access_log
from shoppulse.sources.feeds import ACCESS_LOG
from shoppulse.streaming.job import Mode, Source, StreamJob
from shoppulse.streaming.urls import hot_url_revisions
from tests.support import (
    add_file,
    split_into_chunks,
    make_events_df,
    prepend_seq,
    rows_of,
)

WINDOWS = Sliding(20, 5)
LATENESS_S = 12


def make_log_line(time: int, url: str, method: str = "GET") -> tuple[str]:
    return (
        f"10.0.0.1 - - {datetime.fromtimestamp(time, UTC):%d/%m/%Y:%H:%M:%S} Z {method} {url}",
    )


def make_watermarked_requests(spark, lines):
    return urls.with_watermark(
        scan_access_log(make_events_df(spark, ACCESS_LOG, lines))
    )


def make_out_of_order_requests() -> list[tuple[int, str]]:
    choose = random.Random(4).choice
    return [
        (index // 2 - choose([0] * 6 + [3, 9, 15, 40]), choose("aabbcdefg"))
        for index in range(240)
    ]


def reference_revisions(requests, n):
    """Replay requests sequentially for each window and record every ranking revision."""
    changelog = []
    for end in range(-40, 200, 5):
        counts = Counter()
        max_event_time = float("-inf")
        rankings_by_time = {}
        for time, url in requests:
            watermark = max_event_time - 1
            max_event_time = max(max_event_time, time)
            if end - 20 <= time < end and watermark < end + LATENESS_S:
                counts[url] += 1
                ranking = sorted(
                    counts.items(), key=lambda entry: (-entry[1], entry[0])
                )[:n]
                rankings_by_time[max(end, watermark + 1)] = ranking
        published = []
        for emit_time, ranking in rankings_by_time.items():
            if not published or ranking != published[-1]:
                entries = enumerate(ranking, 1)
                changelog += [
                    (end, len(published), emit_time, rank, *entry)
                    for rank, entry in entries
                ]
                published.append(ranking)
    return changelog


def test_line_is_too_late_only_after_its_last_window_is_finalized(spark):
    lines = [
        make_log_line(1000, "/first"),
        make_log_line(1661, "/", "POST"),
        make_log_line(1004, "/lost"),
        make_log_line(1005, "/kept"),
    ]
    requests = make_watermarked_requests(spark, lines)
    assert rows_of(urls.late_requests(requests).select("url", "watermark")) == [
        ("/lost", 1660)
    ]
    counts = urls.counts_with_lateness(urls.accepted_spans(requests)).filter(
        "url <> '/first'"
    )
    assert rows_of(counts) == [("/kept", 1605, 1, 1)]


def test_late_line_corrects_ranking(spark):
    lines = [
        make_log_line(1, "/b"),
        make_log_line(7, "/", "HEAD"),
        make_log_line(2, "/a"),
    ]
    windows = Sliding(5, 5)
    spans = urls.accepted_spans(make_watermarked_requests(spark, lines), windows)
    expected = [(5, 1, "/b", 1, "/a", 1), (5, 2, None, None, "/b", 1)]
    assert rows_of(urls.hot_url_corrections(spans, 5, windows)) == expected


def test_revisions_match_sequential_replay(spark):
    requests = make_out_of_order_requests()
    lines = [make_log_line(*request) for request in requests] + [("# log rotated",)]
    spans = urls.accepted_spans(
        make_watermarked_requests(spark, lines), WINDOWS, LATENESS_S
    )
    expected = reference_revisions(requests, n=3)
    assert max(revision for _, revision, *_ in expected) >= 2
    assert rows_of(urls.ranking_revisions(spans, 3, WINDOWS)) == expected


def test_changelog_is_published_incrementally_across_restarts(spark, tmp_path):
    def run(mode):
        job = StreamJob(spark, str(tmp_path / "out"), mode)
        source = Source(ACCESS_LOG.path(str(tmp_path)))
        job.run(hot_url_revisions, source, n=3, windows=WINDOWS, lateness_s=LATENESS_S)
        return rows_of(job.result("revisions"))

    requests = make_out_of_order_requests()
    expected = reference_revisions(requests, n=3)
    for chunk in split_into_chunks(
        prepend_seq(make_log_line(*request) for request in requests), 3
    ):
        add_file(tmp_path, ACCESS_LOG, chunk)
        watermark = max(time for time, _ in requests[: chunk[-1][0]]) - 1
        assert run(Mode.CATCH_UP) == [row for row in expected if row[2] <= watermark]
    assert run(Mode.FINISH) == expected
