"""Shared sources, time tracking and sinks for building streaming jobs."""

import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial, reduce
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shoppulse.functions.fields import all_not_null
from shoppulse.functions.time import HOUR
from shoppulse.operators.arrival import MAX_TIME
from shoppulse.session import is_local_mode, settings
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable, KeyedTable, read_output
from shoppulse.sources.csv_lines import CSV_FEEDS
from shoppulse.sources.feeds import ACCESS_LOG, Feed
from shoppulse.sources.text_files import with_file_metadata
from shoppulse.streaming import clock
from shoppulse.streaming.carry import BatchStateStore
from shoppulse.streaming.feedback import Feedback
from shoppulse.streaming.frontier import FeedProgressStore
from shoppulse.streaming.landing import QUARANTINE_COLUMNS, land_lines, read_landed

log = logging.getLogger(__name__)

# Applied to a job's queries unless already set on the session.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Always disabled: it would merge a late event into a session before the watermark check.
MERGE_SESSIONS_EARLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
# In local mode, Spark's default checkpoint file manager spawns a process for every file rename,
# and each of the default 200 shuffle partitions would open a state store.
SINGLE_NODE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.shuffle.partitions": "8",
}

SOURCE_FORMATS = ("parquet", "text")
# Default maximum delay for a job first started in follow mode.
FOLLOW_DELAY_S = 60
# Name of the single query in each job that tracks time and state.
STEP_QUERY = "step"

_DELAY_FILE = "delay.json"
_END_MARKERS_FILE = "markers.txt"
_RULES_FILE = "rules.txt"


class Mode(StrEnum):
    """Run mode that determines when a job stops."""

    FINISH = "finish"
    """The input is complete: process it, then close every open window and deadline."""
    CATCH_UP = "catch-up"
    """Process the available input and stop. A later run resumes with all open state."""
    FOLLOW = "follow"
    """Keep processing new files until stopped."""


@dataclass(frozen=True)
class Source:
    """A feed's input file or folder: 'parquet' with the declared schema, or raw 'text' lines."""

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.format not in SOURCE_FORMATS:
            raise ValueError(
                f"a source's format is one of {SOURCE_FORMATS}, got {self.format!r}"
            )


@dataclass(frozen=True)
class BatchTimes:
    """A micro-batch's timestamp and watermarks in epoch seconds, stable across retries."""

    now: int
    watermark: int
    """Windows ending at or before this time close in this micro-batch."""
    late_through: int
    """Windows ending at or before this time are already closed, so Spark drops their events."""


class StreamJob:
    """A set of streaming queries that share an output folder and run together.

    Each output is a table under `<output>/<label>`. Checkpoints are stored alongside the tables, so
    rerunning with the same folder resumes the job, and a new folder starts from scratch.

    `max_delay_s` is the allowed lateness: how far an event may lag the newest one and still be
    guaranteed to count. Results are written after that delay, and events that arrive too late go to
    the `too_late` output. If omitted, a resumed job uses its checkpointed value, and a new job in
    follow mode uses `FOLLOW_DELAY_S`. Otherwise lateness is unbounded, and results that depend on
    event time are written at the end of input.

    When a delay is set, `max_lead_s` protects the watermark from bad timestamps. Events more than
    that far ahead of the cluster clock go to the `too_early` output. A few outliers that are only
    that far ahead of their feed count in their own windows without closing any others.

    Callers use `run` and `result`. The other methods are helpers for job definition functions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        mode: Mode = Mode.FINISH,
        max_delay_s: int | None = None,
        trigger_s: int = 10,
        max_lead_s: int = HOUR,
    ) -> None:
        if min(max_delay_s or 0, max_lead_s) < 0:
            raise ValueError(
                f"delay and lead cannot be negative, got {max_delay_s}, {max_lead_s}"
            )
        self.spark = spark
        self.output = Folder(spark, output)
        self.checkpoint = self.output / "checkpoint"
        if self.output.names() and not self.checkpoint.exists():
            raise FileExistsError(
                f"{output} holds data but no checkpoint; use a new folder"
            )
        self.mode = Mode(mode)
        self.trigger_s = trigger_s
        self.max_lead_s = max_lead_s
        self._end = self.checkpoint / "end-of-input"
        self._end.create()
        self.max_delay_s = self._delay_to_use(max_delay_s)
        self.can_meet_late_events = self.max_delay_s is not None or self._has_ended()
        self.too_late = AppendTable(self.output / "too_late")
        self.too_early = AppendTable(self.output / "too_early")
        self.handovers = BatchStateStore(self.checkpoint / "carried", self.output)
        self.frontiers = FeedProgressStore(self.checkpoint / "frontiers", max_lead_s)
        self._feedback = self.checkpoint / "feedback"
        self.memory_changes = Feedback(self._feedback / "memory")
        self._ticks = Feedback(self._feedback / "ticks")
        self._landings: list[DataStreamWriter] = []
        self._writers: list[DataStreamWriter] = []

    def run(
        self, job_fn: Callable[..., None], *sources: Source, **parameters: object
    ) -> Self:
        """Run the job defined by `job_fn(self, *sources, **parameters)` in the configured mode.

        If any query fails, the others are stopped too.
        """
        self._check_unchanged(job_fn, sources, parameters)
        build_stages = partial(self._set_up, job_fn, sources, parameters)
        if self._has_ended():
            log.warning(
                "the input of %s has finished; any new event is too late",
                self.output.path,
            )
        elif self.mode is Mode.FOLLOW:
            interval = f"{self.trigger_s} seconds"
            self._run_together(
                chain(*build_stages()), _await_all, processingTime=interval
            )
            return self
        # The end markers may share a micro-batch with the last events, but must not precede any.
        if self.mode is Mode.CATCH_UP or any(
            source.files_per_batch for source in sources
        ):
            for stage in build_stages():
                self._catch_up(stage)
        if self.mode is Mode.FINISH:
            self._end.write_note(_END_MARKERS_FILE, clock.MARKER_LINES)
            for stage in build_stages():
                self._catch_up(stage)
        return self

    def result(self, *labels: str) -> DataFrame:
        """Return the union of the current rows of the outputs named by `labels`."""
        outputs = (
            read_output(self.spark, (self.output / label).path) for label in labels
        )
        return reduce(DataFrame.unionByName, outputs)

    def read(self, feed: Feed, source: Source, needed: Sequence[str] = ()) -> DataFrame:
        """Stream a feed's events, quarantining bad lines and rows missing a `needed` field."""
        if source.format == "text":
            return self._read_text(feed, source)
        df = self._reader(source).schema(feed.schema).load(self._pattern(source.path))
        df = df.select(*feed.columns)
        if not needed:
            return df
        reason = F.coalesce(
            *(F.when(~all_not_null(name), f"missing_{name}") for name in needed)
        )
        self.set_aside(
            feed, df.filter(~all_not_null(*needed)).withColumn("reason", reason)
        )
        return df.filter(all_not_null(*needed))

    def end_markers(self) -> DataFrame:
        """Return the stream of end-of-input markers, which is empty until the input ends."""
        return clock.parse_ticks(self.spark.readStream.text(self._end.path))

    def with_end(self, df: DataFrame, time: Column | str) -> DataFrame:
        """Add a `_time` column and, at the end of input, otherwise null rows at `MAX_TIME`."""
        markers_df = self.end_markers().select(F.lit(MAX_TIME).alias("_time"))
        timestamped_df = df.withColumn(
            "_time", F.col(time) if isinstance(time, str) else time
        )
        return timestamped_df.unionByName(markers_df, allowMissingColumns=True)

    def ticks(self) -> DataFrame:
        """Return a stream of the timestamps passed to `tick`, followed by the end markers."""
        return self.end_markers().union(clock.parse_ticks(self._ticks.lines()))

    def tick(self, time: int, batch_id: int) -> None:
        """Advance the watermark driven by `ticks` to `time`, effective two micro-batches later."""
        self._ticks.send_line(str(time), batch_id)

    def batch_times(self, batch_id: int) -> BatchTimes:
        """Read a running `STEP_QUERY` batch's timestamp and watermarks from the offset log."""
        offsets = self.checkpoint / f"query/{STEP_QUERY}/offsets"
        curr, prev = (
            json.loads(offsets.read_note(str(entry_id)).splitlines()[1])
            for entry_id in (batch_id, max(batch_id - 1, 0))
        )
        times_ms = (
            curr["batchTimestampMs"],
            curr["batchWatermarkMs"],
            prev["batchWatermarkMs"],
        )
        return BatchTimes(*(time_ms // 1000 for time_ms in times_ms))

    def is_too_early(self, time: Column, now: Column | int) -> Column:
        """Return whether `time` is further ahead of cluster time than allowed. Never null."""
        if self.max_delay_s is None:
            return F.lit(False)
        return (time > now + self.max_lead_s).eqNullSafe(True)

    def is_single_batch(self) -> bool:
        """Return whether a job with keyed state gets all input at once, so needs no lookups."""
        return self._has_ended() and not self.memory_changes.folder.exists()

    def ends_with_first_batch(self) -> bool:
        """Return whether the input has ended and `STEP_QUERY` has never started. Call during setup.

        A previously started query may retry a micro-batch planned before the end of input.
        """
        return (
            self._has_ended() and not (self.checkpoint / f"query/{STEP_QUERY}").exists()
        )

    def refuse_if_never_due(self) -> None:
        """Raise `ValueError` if this run could never emit results that depend on event time."""
        if self.mode is Mode.FOLLOW and self.max_delay_s is None:
            raise ValueError(
                f"{self.output.path} was started without a maximum delay, so following it would"
                " write no results; finish it, or start anew in another folder"
            )

    def append(self, label: str, df: DataFrame) -> None:
        """Append each finalized row of a stream to the `label` output exactly once."""
        writer = self._writer(label, df).format("parquet")
        self._writers.append(writer.option("path", (self.output / label).path))

    def add_if_any(
        self, table: AppendTable, df: DataFrame, row_count: int, batch_id: int
    ) -> None:
        """Commit a micro-batch to `table`, skipping empty batches once the table exists."""
        if row_count or not table.folder.exists():
            table.commit(df if row_count else df.limit(0), batch_id)

    def set_aside(self, feed: Feed, df: DataFrame) -> None:
        """Write a feed's invalid rows, which include a `reason` column, to `quarantine/<table>`."""
        self.append(f"quarantine/{feed.table}", df)

    def upsert(self, label: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert a streaming aggregation's latest row per key into the `label` output."""
        self.for_each_batch(
            label, df, KeyedTable(self.output / label, keys).upsert, "update"
        )

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `handler` with each micro-batch and its ID. Calls may repeat after a failure."""
        # Spark disables adaptive execution for stateful queries, but the handler runs batch plans.
        aqe_key = "spark.sql.adaptive.enabled"
        aqe_conf = {aqe_key: self.spark.conf.get(aqe_key)}

        def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            if name == STEP_QUERY:
                self._retire_feedback(batch_id)
            with settings(batch_df.sparkSession, aqe_conf):
                handler(batch_df, batch_id)

        writer = self._writer(name, df).outputMode(output_mode)
        self._writers.append(writer.foreachBatch(handle_with_aqe))

    def _set_up(self, job_fn: Callable, sources: tuple, parameters: dict) -> list[list]:
        """Build the job's writers in two stages: text landing writers, then all others."""
        self._landings, self._writers = [], []
        job_fn(self, *sources, **parameters)
        return [self._landings, self._writers]

    def _retire_feedback(self, running_batch_id: int | None = None) -> None:
        for channel in (self.memory_changes, self._ticks):
            channel.retire(running_batch_id)

    def _query_settings(self) -> dict[str, str]:
        defaults = STREAM_DEFAULTS | (
            SINGLE_NODE_DEFAULTS if is_local_mode(self.spark) else {}
        )
        conf = {key: self.spark.conf.get(key, value) for key, value in defaults.items()}
        return conf | {MERGE_SESSIONS_EARLY: "false"}

    def _delay_to_use(self, delay_s: int | None) -> int | None:
        initial_s = (
            FOLLOW_DELAY_S if delay_s is None and self.mode is Mode.FOLLOW else delay_s
        )
        self.checkpoint.write_note(_DELAY_FILE, json.dumps(initial_s))
        return (
            json.loads(self.checkpoint.read_note(_DELAY_FILE))
            if delay_s is None
            else delay_s
        )

    def _check_unchanged(
        self, job_fn: Callable, sources: tuple, parameters: dict
    ) -> None:
        """Reject resuming with a different job or parameters, which would mix their results."""
        bound = inspect.signature(job_fn).bind(self, *sources, **parameters)
        bound.apply_defaults()
        config = (
            f"{job_fn.__name__} with {bound.kwargs | {'max_delay_s': self.max_delay_s}}"
        )
        self.checkpoint.write_note(_RULES_FILE, config)
        saved_config = self.checkpoint.read_note(_RULES_FILE)
        if saved_config != config:
            raise ValueError(
                f"{self.output.path} was started as {saved_config}, not {config}"
            )

    def _has_ended(self) -> bool:
        return (self._end / _END_MARKERS_FILE).exists()

    def _read_text(self, feed: Feed, source: Source) -> DataFrame:
        if feed not in (ACCESS_LOG, *CSV_FEEDS.values()):
            raise ValueError(f"{feed.table} has no text format")
        landing_dir = self.checkpoint / f"landed/{feed.table}"
        lines = with_file_metadata(
            self._reader(source).load(self._pattern(source.path))
        )
        writer = self._writer(f"landing/{feed.table}", lines)
        self._landings.append(
            writer.foreachBatch(partial(land_lines, landing_dir, feed))
        )
        df = read_landed(
            landing_dir, Feed(feed.table, feed.columns | QUARANTINE_COLUMNS).schema
        )
        if feed is not ACCESS_LOG:
            self.set_aside(
                feed,
                df.filter(all_not_null("reason")).select("seq", *QUARANTINE_COLUMNS),
            )
        return df.filter(~all_not_null("reason")).select(*feed.columns)

    def _reader(self, source: Source) -> DataStreamReader:
        # By default Spark skips files a week older than the newest, which can drop copied files.
        reader = self.spark.readStream.format(source.format).option(
            "maxFileAge", "36500d"
        )
        if source.files_per_batch is None or self._has_ended():
            return reader
        return reader.option("maxFilesPerTrigger", source.files_per_batch)

    def _pattern(self, path: str) -> str:
        """Convert a single-file path to a glob, since file streams only accept folders or globs."""
        if not Folder(self.spark, path).is_file():
            return path
        parent, slash, name = path.rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint.path}/query/{name}"
        )

    def _catch_up(self, writers: Iterable[DataStreamWriter]) -> None:
        # `availableNow` lists files only once, so it would miss feedback written during the run.
        if self._feedback.exists():
            self._run_together(writers, _drain_all, processingTime="0 seconds")
            self._retire_feedback()
        else:
            self._run_together(writers, _await_all, availableNow=True)

    def _run_together(
        self,
        writers: Iterable[DataStreamWriter],
        wait_fn: Callable[[list[StreamingQuery]], None],
        **trigger: str | bool,
    ) -> None:
        queries: list[StreamingQuery] = []
        try:
            with settings(self.spark, self._query_settings()):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            wait_fn(queries)
        finally:
            for query in queries:
                query.stop()


def _await_all(running: list[StreamingQuery]) -> None:
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def _drain_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
