"""Utilities for reading text files with line numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.operators.joins import lookup_join
from shoppulse.operators.timeline import Timeline, sum_before
from shoppulse.session import Materializer, materialize


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file and split metadata."""
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.unix_millis("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def with_split_position(lines_df: DataFrame) -> DataFrame:
    """Add a `place` column that increments within each split, since tasks read splits in order."""
    return lines_df.withColumn("place", F.monotonically_increasing_id())


def number_lines(
    lines_df: DataFrame,
    file_order: Sequence[str],
    first_seq: int = 0,
    reuse: Materializer = materialize,
) -> DataFrame:
    """Assign each line a global sequence number and a zero-based line number within its file.

    Requires the file metadata and `place` columns. Returns `(seq, file_name, line, line_no)`.

    Only per-split line counts are sorted and summed, so a large file's lines stay distributed.
    `lines_df` is read twice, so it must be materialized or, like a micro-batch, have fixed
    partitions.
    """
    split_keys = [*file_order, "split_start"]
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("place").alias("top")
    )
    offsets_df = (
        Timeline.of(reuse(split_sizes_df), [], split_keys)
        .scan(lines_before=sum_before(F.col("size")))
        .rows
    )
    file_offset = F.min("lines_before").over(Window.partitionBy(*file_order))
    position = F.col("lines_before") + (F.col("place") - F.col("top"))
    return lookup_join(
        lines_df, offsets_df.withColumn("file_start", file_offset), split_keys
    ).select(
        (first_seq + position).alias("seq"),
        "file_name",
        "line",
        (position - F.col("file_start")).alias("line_no"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` and number their lines in file name order."""
    return number_lines(
        materialize(with_split_position(with_file_metadata(spark.read.text(path)))),
        ["file_name"],
    )
