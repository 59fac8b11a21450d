import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shoppulse.streaming.job import Mode, Source, StreamJob

pytest.register_assert_rewrite("tests.support")

_test_futures: dict[str, Future] = {}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving. Results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the tables in `tmp_path`, reusing one output path."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(
        job_fn, *inputs, mode=Mode.FINISH, max_delay_s=None, **params
    ) -> StreamJob:
        sources = [
            (
                job_input
                if isinstance(job_input, Source)
                else Source(job_input.path(str(tmp_path)))
            )
            for job_input in inputs
        ]
        job = StreamJob(session, str(tmp_path / "out"), mode, max_delay_s)
        return job.run(job_fn, *sources, **params)

    return run_job


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the hot-key threshold so that small inputs trigger hot-key splitting."""
    monkeypatch.setattr("shoppulse.operators.timeline.MIN_PIECE_ROWS", 3)


@pytest.fixture
def forgetful_spark(spark, monkeypatch):
    """Return a session that loses its cached blocks and shuffle files before each Parquet write."""
    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def evict_and_write(*args, **kwargs):
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", evict_and_write)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def side_by_side(request, spark):
    """Run `check(session, **params)` for all selected cases of a test in a thread pool.

    Small Spark jobs spend most of their time waiting, so this speeds up the suite. Each case is
    still reported separately.
    """

    def run_concurrently(check) -> None:
        if request.node.nodeid not in _test_futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case in cases:
                    future = pool.submit(
                        check, spark.newSession(), **case.callspec.params
                    )
                    _test_futures[case.nodeid] = future
        _test_futures.pop(request.node.nodeid).result()

    return run_concurrently
