"""Streaming jobs for the web server access log. Lateness is evaluated per line, in arrival order.

Requests are partitioned by request date, and counts and rankings by the date of `window_end`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics import urls
from shoppulse.analytics.urls import DELAY_S, LATENESS_S, URL_WINDOWS
from shoppulse.functions.fields import all_not_null
from shoppulse.operators.windows import Sliding
from shoppulse.session import cached
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.access_log import REQUEST_COLUMNS, parse_access_log
from shoppulse.sources.feeds import ACCESS_LOG
from shoppulse.streaming.carry import Batch, Step
from shoppulse.streaming.job import Source, StreamJob
from shoppulse.streaming.ordered import process_in_arrival_order


def _read_parsed_lines(job: StreamJob, log: Source, log_zone: str) -> DataFrame:
    """Parse lines into requests. Malformed lines keep their text, with a `reason` and null `ts`."""
    parsed = parse_access_log(job.read(ACCESS_LOG, log), log_zone)
    is_malformed = all_not_null("reason")
    return parsed.withColumns(
        {
            "line": F.when(is_malformed, F.col("line")),
            "ts": F.when(~is_malformed, F.col("ts")),
        }
    )


def _quarantine_bad_lines(
    job: StreamJob, parsed: DataFrame, batch_id: int
) -> DataFrame:
    """Quarantine the malformed lines of a cached micro-batch and return the valid requests."""
    malformed = parsed.filter(all_not_null("reason")).select(
        *ACCESS_LOG.columns, "reason"
    )
    AppendTable(job.output / f"quarantine/{ACCESS_LOG.table}").commit(
        malformed, batch_id
    )
    return parsed.filter(~all_not_null("reason")).select(*REQUEST_COLUMNS)


def _process_requests(job: StreamJob, log: Source, log_zone: str, step: Step) -> None:
    """Call `step` with the requests in arrival order. Each line is read and parsed once."""

    def process_batch(batch: Batch) -> None:
        step(replace(batch, rows=_quarantine_bad_lines(job, batch.rows, batch.id)))

    process_in_arrival_order(
        job,
        _read_parsed_lines(job, log, log_zone),
        process_batch,
        time="ts",
        cache=True,
    )


def _merge_open_spans(
    batch: Batch, requests: DataFrame, windows: Sliding, delay_s: int, lateness_s: int
) -> DataFrame:
    """Merge this batch's spans with earlier spans whose windows were not final before the batch.

    `new_cnt` is the portion of `cnt` contributed by this batch.
    """
    new_spans = urls.accepted_spans(requests, windows, lateness_s).withColumn(
        "new_cnt", F.col("cnt")
    )
    merged_spans = batch.cache(batch.resume("spans", new_spans))
    open_spans = merged_spans.filter(
        F.col("last_end") + lateness_s > batch.until - delay_s
    )
    batch.carry("spans", open_spans.withColumn("new_cnt", F.lit(0).cast("long")))
    return merged_spans


def _compute_url_runs(spans: DataFrame, windows: Sliding) -> DataFrame:
    return windows.runs(spans, ["url"], ["cnt", "late_cnt", "new_cnt"])


def _upsert_counts(batch: Batch, runs: DataFrame, windows: Sliding) -> None:
    key_cols = ["url", "window_end"]
    updates = windows.expand(runs.filter("new_cnt > 0"))
    batch.upsert(
        "counts",
        updates.select(*key_cols, "cnt", "late_cnt"),
        key_cols,
        dated_by="window_end",
    )


def ingest_access_log(job: StreamJob, log: Source, *, log_zone: str = "UTC") -> None:
    """Parse log lines into the `requests` table and quarantine malformed lines."""

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            requests = _quarantine_bad_lines(job, parsed, batch_id)
            AppendTable(job.output / "requests", dated_by="ts").commit(
                requests, batch_id
            )

    job.for_each_batch("requests", _read_parsed_lines(job, log, log_zone), write_batch)


def hot_urls(
    job: StreamJob,
    log: Source,
    *,
    n: int = 5,
    windows: Sliding = URL_WINDOWS,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    log_zone: str = "UTC",
) -> None:
    """Rank the most requested URLs per sliding window, correcting for late data.

    A ranking is written to `rankings` when its window closes and upserted when late lines arrive.
    Also writes the parsed `requests`, the current `counts` per URL and window, and the `late`
    requests that exceeded the allowed lateness of all their windows.
    """

    def write_outputs(batch: Batch) -> None:
        batch.append("requests", batch.rows, dated_by="ts")
        requests = batch.cache(urls.with_watermark(batch.rows, delay_s, batch.since))
        batch.append("late", urls.late_requests(requests, windows, lateness_s))
        spans = _merge_open_spans(batch, requests, windows, delay_s, lateness_s)
        runs = batch.cache(_compute_url_runs(spans, windows))
        _upsert_counts(batch, runs, windows)
        closed_runs = windows.clip(
            runs,
            after=batch.since - delay_s - lateness_s,
            through=batch.until - delay_s,
        )
        rankings = urls.rank_urls(closed_runs, n, windows)
        batch.upsert(
            "rankings", rankings, ["window_end", "rank"], dated_by="window_end"
        )

    _process_requests(job, log, log_zone, write_outputs)


def url_counts(
    job: StreamJob,
    log: Source,
    *,
    windows: Sliding = URL_WINDOWS,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    log_zone: str = "UTC",
) -> None:
    """Maintain request counts per URL and sliding window, accepting late data for closed windows.

    `counts` holds the current `cnt` and `late_cnt`, the portion that arrived late.
    """

    def update_counts(batch: Batch) -> None:
        requests = urls.with_watermark(batch.rows, delay_s, batch.since)
        spans = _merge_open_spans(batch, requests, windows, delay_s, lateness_s)
        _upsert_counts(batch, _compute_url_runs(spans, windows), windows)

    _process_requests(job, log, log_zone, update_counts)


def late_requests(
    job: StreamJob,
    log: Source,
    *,
    windows: Sliding = URL_WINDOWS,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    log_zone: str = "UTC",
) -> None:
    """Write GET requests that exceed the allowed lateness of all their windows to `late`."""

    def write_late_requests(batch: Batch) -> None:
        requests = urls.with_watermark(batch.rows, delay_s, batch.since)
        batch.append("late", urls.late_requests(requests, windows, lateness_s))

    _process_requests(job, log, log_zone, write_late_requests)


def hot_url_revisions(
    job: StreamJob,
    log: Source,
    *,
    n: int = 5,
    windows: Sliding = URL_WINDOWS,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
    log_zone: str = "UTC",
) -> None:
    """Publish the changelog of the top URL rankings.

    Appends the full ranking to `revisions` when its window closes, and again with the next
    revision number whenever late data changes it.
    """

    def write_revisions(batch: Batch) -> None:
        previous_watermark = batch.since - delay_s
        watermark = batch.until - delay_s
        requests = urls.with_watermark(batch.rows, delay_s, batch.since)
        spans = _merge_open_spans(batch, requests, windows, delay_s, lateness_s)
        closed_spans = windows.clip(
            spans, after=previous_watermark - lateness_s, through=watermark
        )
        revisions = urls.ranking_revisions(closed_spans, n, windows, reuse=batch.cache)
        batch.append(
            "revisions",
            revisions.filter(
                F.col("published_at").between(previous_watermark + 1, watermark)
            ),
        )

    _process_requests(job, log, log_zone, write_revisions)
