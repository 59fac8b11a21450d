"""Run a streaming job to completion over stored tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from shoppulse.session import scratch_path
from shoppulse.sources.feeds import Feed
from shoppulse.streaming.job import Source, StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    define_job: Callable,
    *feeds: Feed,
    **job_kwargs: object
) -> StreamJob:
    """Stream the feed tables through the job set up by `define_job` and return the finished job."""
    job = StreamJob(spark, scratch_path(spark, define_job.__name__))
    return job.run(
        define_job, *(Source(feed.path(data_dir)) for feed in feeds), **job_kwargs
    )
