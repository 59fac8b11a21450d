"""Compute digests of id groups that are too large to collect into a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.llm.frames import SLICE_ROWS, arrow_schema

# Ids that differ only in this many low bits form a range. Ranges are serialised in parallel.
RANGE_BITS = 12


def digest_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return the hex SHA-256 of each key's distinct ids, sorted ascending and joined by commas.

    SHA-256 is sequential, so a single task hashes all of a key's ids, streaming one range at a time.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    )
    ranges = df.groupBy(*keys, F.shiftright(id_col, RANGE_BITS).alias("_range")).agg(
        joined_ids.cast("binary").alias("_listing")
    )
    schema = StructType([*df.select(*keys).schema]).add(output_col, "string")
    batch_schema = arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, chunks in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(chunks)[-1])
            for chunk in chunks:
                digest.update(b"," + chunk[-1])
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while output_rows := list(islice(digests, SLICE_ROWS)):
            yield pa.record_batch(list(zip(*output_rows)), schema=batch_schema)

    sorted_ranges = ranges.repartition(*keys).sortWithinPartitions(*keys, "_range")
    return sorted_ranges.drop("_range").mapInArrow(hash_partition, schema)
