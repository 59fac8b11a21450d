"""Helpers for Spark session configuration, caching and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoppulse.sinks.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]
"""Writes out or caches a reused DataFrame. Streaming jobs cache to avoid leaving files behind."""


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that survives executor loss."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="shoppulse-")).as_uri()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    return _materialize_as_parquet(rows, scratch_path(rows.sparkSession, "stage"))


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def storing() -> Iterator[Materializer]:
    """Yield a function like `materialize` whose scratch tables are deleted on exit."""
    with ExitStack() as stack:

        def materialize_temporarily(rows: DataFrame) -> DataFrame:
            folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "stage"))
            stack.callback(folder.discard)
            return _materialize_as_parquet(rows, folder.path)

        yield materialize_temporarily


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that caches DataFrames, all of which are unpersisted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
