"""Load deliveries of raw lines into typed tables, quarantining invalid lines until repaired.

Every load goes through a journal under `<target>/journal`, so each line is loaded exactly once,
even with duplicate or out-of-order deliveries. See `sinks.lines`. The typed tables are partitioned
by event date, so `read_output` can read a single day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.operators.joins import lookup_join
from shoppulse.session import cached
from shoppulse.sinks.datasets import overwrite_table
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.lines import (
    LINE_COLUMNS,
    QUARANTINED,
    REPAIRED,
    CopyFn,
    LineJournal,
)
from shoppulse.sinks.tables import (
    TOMBSTONE_COLUMN,
    AppendTable,
    KeyedTable,
    read_output,
)
from shoppulse.sources.access_log import parse_access_log, scan_access_log
from shoppulse.sources.csv_lines import (
    CSV_FEEDS,
    check_delivered_lines,
    repair_invalid_lines,
    parse_csv,
    read_delivery,
)
from shoppulse.sources.feeds import DELIVERED_LINES

FILE_KEY = ("feed", "file_name")


class InvalidLineError(ValueError):
    """Raised when a line fails validation during a strict load."""


def receive_files(
    spark: SparkSession, path: str, target: str, *, feed_name: str
) -> DataFrame:
    """Stage one feed's raw text files as a delivery table for downstream load jobs."""
    return overwrite_table(read_delivery(spark, path, feed_name), target)


def load_csv_feed(
    delivery: DataFrame, target: str, *, feed_name: str, strict: bool = False
) -> DataFrame:
    """Load one feed's lines from a delivery, and return the typed table.

    Valid lines go to `<target>/<table>.parquet`. Invalid lines stay in
    `<target>/quarantine/<table>` until a corrected version is delivered. In strict mode, an invalid
    line fails the load before anything is written.
    """
    feed = CSV_FEEDS[feed_name]
    root = Folder(delivery.sparkSession, target)
    tables = _typed_tables(root, [feed_name])
    lines = delivery.filter(F.col("feed") == feed_name)
    _load(lines, root, feed.table, check_delivered_lines, tables, strict)
    return read_output(root.spark, feed.path(root.path)).select(*feed.columns)


def load_access_log(
    lines: DataFrame, target: str, *, log_zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Load web server access log lines, and return the requests table.

    Valid lines go to `<target>/requests` and invalid lines to `<target>/quarantine/access_log`.
    """
    root = Folder(lines.sparkSession, target)
    requests = AppendTable(root / "requests", dated_by="ts")
    tables = {
        requests: lambda entries: scan_access_log(entries.filter("is_valid"), log_zone)
    }
    _load(lines, root, "access_log", _validate_log_lines, tables, strict)
    return requests.read()


def load_delivery(
    delivery: DataFrame, target: str, *, strict: bool = False
) -> DataFrame:
    """Load a multi-feed delivery, and return the status of every line delivered so far.

    Valid lines go to their feed's `<target>/<table>.parquet` and invalid lines to
    `<target>/quarantine/feed_lines`. All feeds share one `seq` range. The result has one
    `(seq, feed, file_name, status, line)` row per line, with a status of 'loaded', 'repaired' or
    'quarantined'.
    """
    root = Folder(delivery.sparkSession, target)
    name = DELIVERED_LINES.table
    _load(
        delivery,
        root,
        name,
        check_delivered_lines,
        _typed_tables(root, CSV_FEEDS),
        strict,
    )
    columns = ["seq", *FILE_KEY, "status", "line"]
    quarantined_lines = (
        _get_quarantine_table(root, name)
        .read()
        .withColumn("status", F.lit(QUARANTINED))
    )
    valid_lines = _get_journal(root, name).read().filter("is_valid")
    return valid_lines.select(columns).union(quarantined_lines.select(columns))


def repair_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Repair the lines quarantined by `load_delivery`, and load those that become valid."""
    quarantined_lines = _get_quarantine_table(
        Folder(spark, target), DELIVERED_LINES.table
    ).read()
    return load_delivery(
        repair_invalid_lines(quarantined_lines.select(*DELIVERED_LINES.columns)), target
    )


def quarantine_lines(delivery: DataFrame, target: str) -> DataFrame:
    """Append a delivery's invalid lines to a table partitioned by feed, and return that table.

    The table is an audit log, so it retains every invalid version of a line even after a repair.
    Unknown feeds share one partition because their names can be arbitrary.
    """
    known_feed = F.when(F.col("feed").isin(*CSV_FEEDS), F.col("feed")).otherwise(
        "unknown"
    )
    quarantine = AppendTable(
        Folder(delivery.sparkSession, target), partition_by="known_feed"
    )

    def build_quarantine_rows(entries: DataFrame) -> DataFrame:
        lines = entries.select(_line_columns(delivery))
        return check_delivered_lines(lines).withColumn("known_feed", known_feed)

    invalid_lines = check_delivered_lines(delivery).filter(all_not_null("reason"))
    LineJournal(quarantine.folder / "_loads/faults").load(
        invalid_lines, {quarantine: build_quarantine_rows}
    )
    return quarantine.read().drop("known_feed")


def gate_files(delivery: DataFrame, target: str) -> DataFrame:
    """Accept or reject each file in a delivery as a whole, and return the validation manifest.

    Lines from fully valid files go to `<target>/accepted`. All lines from rejected files go to
    `<target>/held`, once per distinct version of the file. `<target>/manifest` holds each file's
    latest validation result. It is written last, so it lists only files already stored.
    """
    root = Folder(delivery.sparkSession, target)
    manifest = KeyedTable(root / "manifest", FILE_KEY)
    # Accepted lines already have their final `seq`. Omit `line_no` so later loads preserve it.
    accepted_sink = {
        AppendTable(root / "accepted"): lambda entries: entries.select(
            *DELIVERED_LINES.columns
        )
    }
    deduplicated = delivery.groupBy(*delivery.columns).agg(F.count("*").alias("copies"))
    with cached(check_delivered_lines(deduplicated)) as lines, cached(
        _summarize_file_validation(lines)
    ) as file_results:
        flagged_lines = lookup_join(
            lines, file_results.select(*FILE_KEY, "accepted", "digest"), FILE_KEY
        )
        _get_journal(root, "accepted").load(
            flagged_lines.filter("accepted"), accepted_sink
        )
        _quarantine_rejected_lines(
            AppendTable(root / "held"),
            flagged_lines.filter("NOT accepted").drop("accepted", "copies"),
        )
        manifest.upsert(file_results.drop("digest"))
    return manifest.read()


def _get_journal(root: Folder, name: str) -> LineJournal:
    return LineJournal(root / f"journal/{name}")


def _get_quarantine_table(root: Folder, name: str) -> KeyedTable:
    return KeyedTable(root / f"quarantine/{name}", ["seq"])


def _line_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name in LINE_COLUMNS]


def _validate_log_lines(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines).select(*lines.columns, "reason")


def _typed_tables(root: Folder, feed_names: Sequence[str]) -> dict[AppendTable, CopyFn]:
    def make_parser(name: str) -> CopyFn:
        feed = CSV_FEEDS[name]
        is_valid_for_feed = F.col("is_valid") & (F.col("feed") == name)
        return lambda entries: parse_csv(
            entries.filter(is_valid_for_feed), feed
        ).select(*feed.columns, "file_name")

    def get_table(name: str) -> AppendTable:
        return AppendTable(
            Folder(root.spark, CSV_FEEDS[name].path(root.path)), dated_by="epoch_s"
        )

    return {get_table(name): make_parser(name) for name in feed_names}


def _load(
    lines: DataFrame,
    root: Folder,
    name: str,
    validate: Callable[[DataFrame], DataFrame],
    tables: dict[AppendTable, CopyFn],
    strict: bool,
) -> None:
    """Load lines into `tables` and quarantine `name`. `validate` sets `reason` on invalid lines."""
    columns = _line_columns(lines)
    validated = validate(lines.select(columns))
    first_invalid = (
        validated.filter(all_not_null("reason")).orderBy("seq").first()
        if strict
        else None
    )
    if first_invalid is not None:
        raise InvalidLineError(
            f"nothing was loaded; the first invalid line is {first_invalid.asDict()}"
        )

    def build_quarantine_changes(entries: DataFrame) -> DataFrame:
        changes = entries.filter(F.col("status").isin(QUARANTINED, REPAIRED))
        return validate(changes.select(columns)).withColumn(
            TOMBSTONE_COLUMN, ~all_not_null("reason")
        )

    _get_journal(root, name).load(
        validated,
        tables | {_get_quarantine_table(root, name): build_quarantine_changes},
    )


def _quarantine_rejected_lines(
    quarantine: AppendTable, rejected_lines: DataFrame
) -> None:
    if quarantine.folder.batch_ids():
        existing_digests = quarantine.read().select("digest").distinct()
        rejected_lines = lookup_join(
            rejected_lines, existing_digests, ["digest"], "left_anti"
        )
    quarantine.commit(rejected_lines)


def _summarize_file_validation(lines: DataFrame) -> DataFrame:
    position_column = "line_no" if "line_no" in lines.columns else "seq"
    return lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("line_cnt"),
        F.count("reason").alias("bad_cnt"),
        F.min(F.when(all_not_null("reason"), F.col("seq"))).alias("first_bad_seq"),
        F.sum(F.col("copies") - 1).alias("repeated_cnt"),
        (F.count("reason") == 0).alias("accepted"),
        F.bit_xor(F.xxhash64(*FILE_KEY, position_column, "line")).alias("digest"),
    )
