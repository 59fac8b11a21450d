"""Shared test data builders and assertion helpers."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoppulse.sources.feeds import Feed

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def prepend_seq(events: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequence number (`seq`) to each event, in input order."""
    return [(seq, *event) for seq, event in enumerate(events, start)]


def view(seq: int, user: int | None, epoch_s: int | None) -> tuple:
    return seq, user, 1, 1, "pv", epoch_s


def make_failed_login(seq: int, epoch_s: int, user: int = 1) -> tuple:
    return seq, user, "10.0.0.1", "fail", epoch_s


def arrow_table(feed: Feed, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in feed.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(feed.columns, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, feed: Feed, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(feed, rows))


def make_events_df(spark: SparkSession, feed: Feed, rows: Iterable[tuple]) -> DataFrame:
    """Build a feed DataFrame, using the order of `rows` as the arrival order."""
    return frame(spark, feed, prepend_seq(rows))


def add_file(data_dir: Path, feed: Feed, rows: Sequence[tuple]) -> None:
    """Append a Parquet file to the feed's table in `data_dir`."""
    table_dir = Path(feed.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(arrow_table(feed, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def split_into_chunks(rows: Sequence, count: int) -> list[Sequence]:
    return [
        rows[len(rows) * i // count : len(rows) * (i + 1) // count]
        for i in range(count)
    ]


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding differences."""
    assert result.columns == expected.column_names
    actual_rows = rows_of(result)
    expected_rows = rows_of(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_is_close, row, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def executed_plan(result: DataFrame) -> str:
    """Execute `result` and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Collect metrics for the Spark stages that run inside the `with` block."""
    context, captured_stages = spark._jsc.sc(), []

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield captured_stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        captured_stages.append(stage)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows read, shuffled and written by Spark stages inside the `with` block."""
    row_counts = Counter()
    with stages_run(spark) as stages:
        yield row_counts
    for stage in stages:
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["written"] += stage.outputRecords()
