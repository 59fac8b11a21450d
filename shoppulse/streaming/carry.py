"""State persisted between micro-batches: event-time progress and pending rows.

Each micro-batch commits its own state directory next to the job's checkpoint and reads only those
of earlier batches. A retry therefore starts from the same state as the failed attempt.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.arrival import MAX_TIME, MIN_TIME
from shoppulse.operators.windows import Sliding
from shoppulse.session import Materializer, caching
from shoppulse.sinks.datasets import route_outputs
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable, KeyedTable

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class Progress:
    """A job's progress after a micro-batch."""

    time: int = MIN_TIME
    """The event time through which results have been written."""
    last_seq: int | None = None
    """The highest arrival sequence number seen."""
    carried_by: int | None = None
    """The ID of the latest micro-batch that ran the job's step and therefore saved its state."""
    held: list[tuple[int, int]] = field(default_factory=list)
    """IDs of micro-batches with buffered events, each with the time by which all are released."""


@dataclass
class Batch:
    """The context for a job's step: input rows, event-time bounds, state and output writers.

    Each batch advances event time from `since` to `until`. At end of input, `until` is
    `MAX_TIME`. A retry sees the same rows and state, and its writes are idempotent.
    """

    id: int
    rows: DataFrame
    since: int
    until: int
    cache: Materializer
    """Caches a DataFrame for the duration of this batch."""
    _output: Folder
    _received: Folder | None
    _handed_on: Folder
    recalled: DataFrame | None = None
    """The job's `KeyedMaxState` entries for the keys in `rows`. May include other keys."""

    def carried(self, name: str, like: DataFrame) -> DataFrame:
        """Read the state that the previous batch saved as `name`, using the schema of `like`."""
        if self._received is None:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(
            (self._received / name).path
        )

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the state that the previous batch saved as `name`."""
        return df.unionByName(self.carried(name, like=df))

    def carry(self, name: str, df: DataFrame) -> None:
        """Save `df` as state for the next batch, unless the input has ended."""
        if self.until != MAX_TIME:
            df.write.parquet((self._handed_on / name).path)

    def closed_spans(
        self, spans_df: DataFrame, windows: Sliding, lag_s: int = 0
    ) -> DataFrame:
        """Clip new and saved spans to the windows this batch closes, and save those still open.

        A window closes `lag_s` seconds after event time reaches its last second.
        """
        lower_bound = self.since + 1 - lag_s
        upper_bound = self.until + 1 - lag_s
        active_df = self.resume("spans", spans_df)
        self.carry("spans", active_df.filter(F.col("last_end") > upper_bound))
        return windows.clip(active_df, lower_bound, upper_bound)

    def append(
        self, output_name: str, df: DataFrame, dated_by: str | None = None
    ) -> None:
        """Append finalized rows to the named output table."""
        AppendTable(self._output / output_name, dated_by=dated_by).commit(df, self.id)

    def route(self, df: DataFrame, statuses: Sequence[str]) -> None:
        """Append each row to the output named by its `status`. `df` should come from a cache."""
        for output_name, routed_df in route_outputs(df, statuses).items():
            self.append(output_name, routed_df)

    def upsert(
        self,
        output_name: str,
        df: DataFrame,
        keys: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        """Upsert rows by key into the named output table."""
        KeyedTable(self._output / output_name, keys, dated_by=dated_by).upsert(
            df, self.id
        )


Step = Callable[[Batch], None]


class Handover:
    """One micro-batch's state transition from `before` to `after`, where the next batch starts."""

    def __init__(
        self,
        root: Folder,
        staging_dir: Folder,
        output: Folder,
        batch_id: int,
        before: Progress,
    ) -> None:
        self._root = root
        self._draft = staging_dir
        self._output = output
        self._id = batch_id
        self.before = self.after = before

    def note(self, **updates: object) -> None:
        """Update fields of the progress saved for the next micro-batch."""
        self.after = replace(self.after, **updates)

    def hold(self, events_df: DataFrame, released_by: int) -> None:
        """Buffer events for later micro-batches until event time reaches `released_by`."""
        events_df.write.parquet((self._draft / "held").path)
        self.note(held=[*self.after.held, (self._id, released_by)])

    def with_held(self, events_df: DataFrame) -> DataFrame:
        """Union `events_df` with all events in earlier micro-batches' pending buffer files."""
        paths = [
            (self._root.batch(batch_id) / "held").path
            for batch_id, _ in self.before.held
        ]
        if not paths:
            return events_df
        return events_df.unionByName(
            events_df.sparkSession.read.schema(events_df.schema).parquet(*paths)
        )

    def advance(self, step: Step, df: DataFrame, until: int) -> None:
        """Run a job's step on `df` and advance event time to `until`."""
        state_batch_id = self.before.carried_by
        previous_state_dir = (
            None if state_batch_id is None else self._root.batch(state_batch_id)
        )
        since = self.before.time
        with caching() as cache:
            step(
                Batch(
                    self._id,
                    df,
                    since,
                    until,
                    cache,
                    self._output,
                    previous_state_dir,
                    self._draft,
                )
            )
        pending = [
            (batch_id, release_time)
            for batch_id, release_time in self.after.held
            if release_time > until
        ]
        self.note(time=until, carried_by=self._id, held=pending)


class BatchStateStore:
    """Manages a job's per-micro-batch state directories under `root`."""

    def __init__(self, root: Folder, output: Folder) -> None:
        self._root = root
        self._output = output
        self._made_in_this_run: set[int] = set()

    @contextmanager
    def turn(self, batch_id: int) -> Iterator[Handover]:
        """Yield a micro-batch's state transition, and commit the new state on success."""
        committed_ids = self._root.batch_ids()
        previous_id = max(
            (committed_id for committed_id in committed_ids if committed_id < batch_id),
            default=None,
        )
        before = Progress()
        if previous_id is not None:
            progress_json = self._root.batch(previous_id).read_note(_PROGRESS_FILE)
            before = Progress(**json.loads(progress_json))
        with self._root.new_batch(batch_id) as staging_dir:
            transition = Handover(
                self._root, staging_dir, self._output, batch_id, before
            )
            yield transition
            staging_dir.write_note(_PROGRESS_FILE, json.dumps(asdict(transition.after)))

        ids_needed_for_retry = {
            previous_id,
            before.carried_by,
            *(buffered_id for buffered_id, _ in before.held),
        }
        for obsolete_id in self._made_in_this_run - ids_needed_for_retry:
            self._root.batch(obsolete_id).discard()
        self._made_in_this_run &= ids_needed_for_retry
        if batch_id not in committed_ids:
            self._made_in_this_run.add(batch_id)
