"""Landing stage for text files. It numbers their lines, which a streaming plan cannot do.

Each micro-batch is written to Parquet, which the main job then reads as a stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.session import caching
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.csv_lines import parse_csv
from shoppulse.sources.feeds import ACCESS_LOG, Feed
from shoppulse.sources.text_files import number_lines, with_split_position

# Columns retained for an invalid CSV line, in addition to `seq`.
QUARANTINE_COLUMNS = {
    "file_name": "string",
    "line": "string",
    "reason": "string",
    "bad_field": "bigint",
}


def land_lines(folder: Folder, feed: Feed, lines: DataFrame, batch_id: int) -> None:
    """Write a micro-batch of lines, continuing `seq` from the last batch, oldest files first."""
    table = AppendTable(folder)
    first_seq = table.mark_before(batch_id) or 0
    with caching() as cache:
        df = number_lines(
            with_split_position(lines),
            ["file_time", "file_name"],
            first_seq,
            reuse=cache,
        )
        if feed is not ACCESS_LOG:
            invalid_line = F.when(all_not_null("reason"), F.col("line"))
            df = parse_csv(df, feed).withColumn("line", invalid_line)
        table.commit(df.drop("line_no"), batch_id, mark=first_seq + lines.count())


def read_landed(folder: Folder, schema: str) -> DataFrame:
    """Stream the rows written by `land_lines`. Each batch becomes visible atomically."""
    folder.create()
    return folder.spark.readStream.schema(schema).parquet(
        folder.path, recursiveFileLookup=True
    )
