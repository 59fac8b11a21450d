"""Bucketed Spark tables that can be joined on the bucket key without a shuffle."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.sinks.folders import Folder

_BUCKET_METADATA_FILE = "_buckets"


class BucketedTable:
    """A Parquet table partitioned by the given columns and bucketed by a key.

    Spark reads bucketing metadata only from a catalog, so the folder is registered as an external
    table in the session catalog. The bucket count is fixed when the table is first opened.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str],
        key: str,
        buckets: int,
    ) -> None:
        if buckets < 1:
            raise ValueError(f"a table has at least one bucket, got {buckets}")
        folder.write_note(_BUCKET_METADATA_FILE, str(buckets))
        self._spark = folder.spark
        self._name = f"shoppulse_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
        self._partition_by = list(partition_by)
        num_buckets = int(folder.read_note(_BUCKET_METADATA_FILE))
        self._bucket = F.pmod(F.hash(key), F.lit(num_buckets))
        location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_by)})"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        self._spark.catalog.recoverPartitions(self._name)

    def append(self, df: DataFrame) -> None:
        """Append one file per partition and bucket, or several for a skewed bucket."""
        bucketed_df = df.withColumn("_bucket", self._bucket)
        rebalanced_df = bucketed_df.hint("rebalance", *self._partition_by, "_bucket")
        rebalanced_df.select(self.read().columns).write.insertInto(self._name)

    def read(self) -> DataFrame:
        """Return all rows. Filters on partition columns enable partition pruning."""
        return self._spark.table(self._name)
