"""Batch job outputs that later runs overwrite in full, overwrite by label or upsert by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import KeyedTable, SnapshotTable


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the table."""
    table = SnapshotTable(Folder(df.sparkSession, path))
    table.commit(df)
    return table.read()


def upsert_by_day(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert `df` on `keys` into a table partitioned by `day` and return the table."""
    table = KeyedTable(Folder(df.sparkSession, path), keys, partition_by="day")
    table.upsert(df.hint("rebalance", "day"))
    return table.read()


def route_outputs(
    df: DataFrame, labels: Sequence[str], by: str = "status"
) -> dict[str, DataFrame]:
    """Split `df` into main and side outputs by label. Cache `df` before writing them all."""
    return {label: df.filter(F.col(by) == label) for label in labels}


def write_labelled(outputs: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Overwrite the table at `<path>/<label>` for each output and return the tables.

    Empty outputs are also written, so no stale data remains under their labels.
    """
    return {
        label: overwrite_table(df, f"{path}/{label}") for label, df in outputs.items()
    }
