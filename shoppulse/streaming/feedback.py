"""File-based feedback for passing small inputs from a query's micro-batch to its next one."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoppulse.sinks.folders import Folder


class Feedback:
    """A directory that a query both writes to and streams from, pruned to keep its size bounded.

    Micro-batch `n + 1` reads what `n` wrote. When `n + 2` starts, Spark has committed that
    read, and the files are deleted if the current run wrote them.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._sent: dict[int, Folder] = {}

    def rows(self, schema: StructType) -> DataFrame:
        """Return a stream of the rows written by `send_rows`."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def lines(self) -> DataFrame:
        """Return a stream of the lines written by `send_line`."""
        self.folder.create()
        return self.folder.spark.readStream.text(self.folder.path)

    def send_rows(self, df: DataFrame, batch_id: int) -> None:
        """Write `df`, unless an earlier attempt at this micro-batch already did."""
        if not self.folder.batch(batch_id).exists():
            with self.folder.new_batch(batch_id) as staging_dir:
                df.write.parquet(staging_dir.path, mode="append")
            self._sent[batch_id] = self.folder.batch(batch_id)

    def send_line(self, text: str, batch_id: int) -> None:
        """Write one line without running a Spark job, unless an earlier attempt already did."""
        file_name = f"{batch_id}.txt"
        if not (self.folder / file_name).exists():
            self.folder.write_note(file_name, text)
            self._sent[batch_id] = self.folder / file_name

    def retire(self, running_batch_id: int | None = None) -> None:
        """Delete this run's files whose reads are committed, or all if no micro-batches remain."""
        for batch_id in list(self._sent):
            if running_batch_id is None or batch_id + 2 <= running_batch_id:
                self._sent.pop(batch_id).discard()
