"""DataFrame helpers for document operators: Arrow batch slicing, row keys and materialization."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoppulse.llm.arrays import lengths_to_offsets, runs
from shoppulse.session import materialize, settings

# Byte and row limits for each slice passed to a UDF. One document may overrun the byte limit.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

ColumnMapping = Mapping[str, np.ndarray | pa.Array | list]
RowSizeFn = Callable[[pa.RecordBatch], pa.Array]


def _text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_fn: RowSizeFn = _text_bytes
) -> Iterator[pa.RecordBatch]:
    """Slice batches by cumulative row size to bound UDF memory usage."""
    for batch in batches:
        sizes = size_fn(batch).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS))[:-1]
        for start, length in zip(*runs(offsets // SLICE_BYTES)):
            yield batch.slice(start, length)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnMapping],
    schema: str | StructType,
    size_fn: RowSizeFn = _text_bytes,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size_fn):
            yield pa.RecordBatch.from_pydict(func(batch), output_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], ColumnMapping], schema: str
) -> DataFrame:
    """Replace `text` with the columns that `func` computes from it, one row per input row."""
    passthrough = [field for field in df.schema if field.name != "text"]

    def process_batch(batch: pa.RecordBatch) -> ColumnMapping:
        return {
            **{field.name: batch[field.name] for field in passthrough},
            **func(batch["text"]),
        }

    return map_slices(
        df, process_batch, StructType([*passthrough, *StructType.fromDDL(schema)])
    )


def sum_vectors(df: DataFrame) -> dict[object, np.ndarray]:
    """Sum `vector` by `key` and collect to the driver. The caller must bound key cardinality."""
    output_schema = arrow_schema(df.schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, vector in zip(batch["key"].to_pylist(), batch["vector"]):
                sums[key] = sums.get(key, 0) + vector.values.to_numpy()
        yield pa.RecordBatch.from_pydict(
            {"key": list(sums), "vector": list(sums.values())}, output_schema
        )

    totals = df.repartition("key").mapInArrow(sum_partition, df.schema)
    return {key: np.array(vector) for key, vector in totals.collect()}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up the shuffle files used to compute it."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def text_key() -> Column:
    """Return a hash of `text` that distinguishes rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_key")


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` (alias `doc`) to `results` (alias `result`) on `doc_id` and `text_key`."""
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("result.doc_id"))
    same_text = F.xxhash64("doc.text") == F.col("result.text_key")
    return docs.alias("doc").join(results.alias("result"), same_id & same_text, how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove an operator's `rejected` rows from `docs`, preserving all columns."""
    return join_results(
        docs, store(rejected.select("doc_id", "text_key").distinct()), "left_anti"
    )


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace. Null text returns an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    for whitespace in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]
