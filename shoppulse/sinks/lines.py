"""An ingestion journal that loads each input line into the target tables exactly once.

Lines are identified by `seq`. A producer-assigned `seq` is preserved, so lines may arrive out of
order and with gaps. Lines read from files have a `line_no` and are assigned a `seq` here: their
existing one if they were loaded before, and otherwise a new one above the current maximum.

A load first commits new line versions to the journal with an atomic rename, then copies that batch
to each target table. If copying is interrupted, the next load completes it.

Each batch has a sidecar index with a digest of every *chunk* ingested: a file or a `seq` range.
Chunks with a known digest are skipped. For the rest, the index identifies the batches to compare
against, from which only identifiers and fingerprints are read. The cost of a load is therefore
proportional to its input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import all_not_null
from shoppulse.operators.joins import lookup_join
from shoppulse.session import Materializer, storing
from shoppulse.sinks.folders import Folder
from shoppulse.sinks.tables import AppendTable, KeyedTable

LOADED = "loaded"
"""A line that was valid when first received."""
REPAIRED = "repaired"
"""The valid version of a line that also has an invalid version."""
QUARANTINED = "quarantined"
"""An invalid first version of a line."""
SUPERSEDED = "superseded"
"""An additional invalid version of a line, retained only in the journal."""

# Input columns. Only `seq` and `line` are required.
LINE_COLUMNS = {
    "seq": "long",
    "line": "string",
    "feed": "string",
    "file_name": "string",
    "line_no": "long",
}
# A span is a range of `seq` values that differ only in this many low-order bits.
SPAN_BITS = 12

_ENTRY_COLUMNS = LINE_COLUMNS | {
    "file": "long",
    "edition": "long",
    "fingerprint": "long",
    "is_valid": "boolean",
    "status": "string",
}
_INDEX_PATH = "_index/chunks"
_OWNER_METADATA_FILE = "_journal"

CopyFn = Callable[[DataFrame], DataFrame]
"""Transforms a batch of journal entries into rows for a target table."""


class LineConflictError(ValueError):
    """The input conflicts with itself or with previously loaded lines. Nothing was written."""


class LineJournal:
    """An append-only log of every distinct line version and its `status` at ingestion."""

    def __init__(self, folder: Folder) -> None:
        self._table = AppendTable(folder)
        self._folder = folder

    def read(self) -> DataFrame:
        """Return all journal entries."""
        return self._table.read()

    def load(
        self,
        validated_df: DataFrame,
        targets: Mapping[AppendTable | KeyedTable, CopyFn],
    ) -> None:
        """Journal the lines and sync the target tables. Invalid lines have a non-null `reason`."""
        journal_name = self._folder.path.rpartition("/")[2]
        for table in targets:
            if table.folder.batch_ids() and _read_owner(table.folder) != journal_name:
                raise FileExistsError(
                    f"{table.folder.path} is filled by another kind of load"
                )
        with storing() as materialize:
            self._record(validated_df, materialize)
        for table, transform in targets.items():
            table.folder.write_note(_OWNER_METADATA_FILE, journal_name)
            write = table.upsert if isinstance(table, KeyedTable) else table.commit
            for batch_id in sorted(
                {*self._folder.batch_ids()} - {*table.folder.batch_ids()}
            ):
                write(transform(self._entries([batch_id])), batch_id)

    def _record(self, validated_df: DataFrame, materialize: Materializer) -> None:
        batch_ids = self._folder.batch_ids()
        last_seq = self._table.mark_before(batch_ids[-1] + 1) if batch_ids else None
        lines_df = materialize(_to_journal_entries(validated_df).distinct())
        file_index_df = None

        if "line_no" in validated_df.columns:
            # Index each file by its first valid line, which is preserved by appends and repairs.
            first_valid_fingerprint = F.min_by(
                "fingerprint", F.when(F.col("is_valid"), F.col("line_no"))
            )
            lines_df, file_index_df = self._unseen(
                lines_df, "file", "line_no", F.xxhash64("file", first_valid_fingerprint)
            )
            lookup_keys = F.explode(
                F.array(F.xxhash64("file", "fingerprint"), F.xxhash64("file"))
            )
            lines_df = _assign_edition_and_seq(
                materialize(lines_df),
                self._near(lines_df.select(lookup_keys)),
                last_seq,
                materialize,
            )

        with_span_df = lines_df.withColumn("span", F.shiftright("seq", SPAN_BITS))
        lines_df, span_index_df = self._unseen(
            with_span_df, "span", "seq", F.col("span")
        )
        index_df = materialize(
            span_index_df
            if file_index_df is None
            else span_index_df.union(file_index_df)
        )
        if batch_ids and index_df.isEmpty():
            return
        existing_df = self._near(index_df.select("place"))
        new_df = (
            materialize(lines_df.join(existing_df, ["seq", "fingerprint"], "left_anti"))
            if batch_ids
            else lines_df
        )
        conflicts_df = materialize(_find_version_conflicts(new_df, existing_df))
        conflicting_seq = (
            conflicts_df.filter("valid_versions > 1").agg(F.min("seq")).first()[0]
        )
        if conflicting_seq is not None:
            raise LineConflictError(
                f"two different valid lines have the seq {conflicting_seq}"
            )

        entries_df = lookup_join(new_df, conflicts_df, ["seq"], "left").withColumn(
            "status", _version_status()
        )
        high_water_mark = new_df.agg(F.greatest(F.max("seq"), F.lit(last_seq))).first()[
            0
        ]
        batch_id = max(batch_ids, default=-1) + 1
        batch_df = (
            entries_df.select(*_ENTRY_COLUMNS)
            .hint("rebalance")
            .sortWithinPartitions("feed", "seq")
        )
        sidecars = {
            _INDEX_PATH: index_df.withColumn("batch_id", F.lit(batch_id)).hint(
                "rebalance"
            )
        }
        self._table.commit(batch_df, batch_id, high_water_mark, sidecars)

    def _unseen(
        self, lines_df: DataFrame, chunk_col: str, position_col: str, index_key: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lines and index rows of chunks whose digest is not yet in the index."""
        digest = F.bit_xor(F.xxhash64(chunk_col, position_col, "fingerprint")).alias(
            "digest"
        )
        chunks_df = lines_df.groupBy(chunk_col).agg(index_key.alias("place"), digest)
        if self._folder.batch_ids():
            chunks_df = chunks_df.join(self._index(), "digest", "left_anti")
            lines_df = lookup_join(
                lines_df, chunks_df.select(chunk_col), [chunk_col], "left_semi"
            )
        return lines_df, chunks_df.select("place", "digest")

    def _near(self, index_keys_df: DataFrame) -> DataFrame:
        """Return the entries of all batches with a chunk matching one of the index keys."""
        if not self._folder.batch_ids():
            return self._entries([])
        matched_df = self._index().join(
            index_keys_df.toDF("place").distinct(), "place", "left_semi"
        )
        return self._entries(matched_df.agg(F.collect_set("batch_id")).first()[0])

    def _index(self) -> DataFrame:
        paths = (
            (self._folder.batch(batch_id) / _INDEX_PATH).path
            for batch_id in self._folder.batch_ids()
        )
        reader = self._folder.spark.read.schema("place long, digest long, batch_id int")
        return reader.parquet(*paths)

    def _entries(self, batch_ids: list[int]) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMNS.items())
        if not batch_ids:
            return self._folder.spark.createDataFrame([], schema).limit(0)
        paths = (self._folder.batch(batch_id).path for batch_id in batch_ids)
        return self._folder.spark.read.schema(schema).parquet(*paths)


def _read_owner(folder: Folder) -> str | None:
    return (
        folder.read_note(_OWNER_METADATA_FILE)
        if (folder / _OWNER_METADATA_FILE).exists()
        else None
    )


def _to_journal_entries(validated_df: DataFrame) -> DataFrame:
    input_cols = (
        (F.col(name) if name in validated_df.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in LINE_COLUMNS.items()
    )
    return validated_df.select(
        *input_cols, (~all_not_null("reason")).alias("is_valid")
    ).withColumns(
        {
            "file": F.xxhash64("feed", "file_name"),
            "edition": F.lit(None).cast("long"),
            "fingerprint": F.xxhash64("feed", "line"),
        }
    )


def _find_version_conflicts(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Summarize the few `seq` values with multiple versions across new and existing entries."""
    version_keys = ["seq", "fingerprint"]
    is_valid = F.col("is_valid")
    return (
        new_df.select(*version_keys, is_valid, F.lit(True).alias("is_new"))
        .union(existing_df.select(*version_keys, is_valid, F.lit(False)))
        .groupBy("seq")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_valid).alias("valid_versions"),
            F.when(F.bool_and(F.col("is_new") & ~is_valid), F.min("fingerprint")).alias(
                "original"
            ),
        )
        .filter("versions > 1")
    )


def _version_status() -> Column:
    """Return the status of a new version joined to the output of `_find_version_conflicts`."""
    is_valid = F.col("is_valid")
    is_only_version = ~all_not_null("versions")
    return (
        F.when(is_valid & is_only_version, LOADED)
        .when(is_valid, REPAIRED)
        .when(
            is_only_version | (F.col("fingerprint") == F.col("original")), QUARANTINED
        )
        .otherwise(SUPERSEDED)
    )


def _assign_edition_and_seq(
    lines_df: DataFrame,
    existing_df: DataFrame,
    last_seq: int | None,
    materialize: Materializer,
) -> DataFrame:
    """Assign `edition` and `seq` to the lines of complete files.

    An edition is one logical file under a given name, across appends and repairs. Its ID is the
    first `seq` of the load that introduced it. New lines are numbered in order after `last_seq`.
    """
    line_keys = ["file", "edition", "line_no"]
    known_lines_df = existing_df.groupBy(line_keys).agg(
        F.max("seq").alias("known_seq"),
        F.collect_set("fingerprint").alias("versions"),
        F.bool_or("is_valid").alias("is_settled"),
    )
    editions_df = _match_existing_editions(lines_df.drop("edition"), known_lines_df)
    matched_df = lookup_join(lines_df.drop("edition"), editions_df, ["file"], "left")
    matched_df = materialize(
        lookup_join(
            matched_df,
            known_lines_df.select(*line_keys, "known_seq"),
            line_keys,
            "left",
        )
    )
    _reject_modified_files(matched_df.filter(~all_not_null("edition")), existing_df)

    first_new_seq = (
        matched_df.filter(~all_not_null("known_seq")).agg(F.min("seq")).first()[0]
    )
    seq_offset = (
        0 if None in (last_seq, first_new_seq) else max(0, last_seq + 1 - first_new_seq)
    )
    id_cols = {
        "seq": F.coalesce("known_seq", F.col("seq") + seq_offset),
        "edition": F.coalesce("edition", F.lit(first_new_seq) + seq_offset).cast(
            "long"
        ),
    }
    return matched_df.withColumns(id_cols).drop("known_seq")


def _match_existing_editions(
    lines_df: DataFrame, known_lines_df: DataFrame
) -> DataFrame:
    """Return `(file, edition)` for files that repeat or repair an edition and alter no valid line."""
    is_duplicate = F.array_contains("versions", F.col("fingerprint"))
    return (
        lines_df.join(known_lines_df, ["file", "line_no"])
        .groupBy("file", "edition")
        .agg(
            F.count_if(is_duplicate).alias("repeats"),
            F.bool_or(is_duplicate | F.col("is_valid")).alias("is_related"),
            F.bool_or(F.col("is_settled") & ~is_duplicate).alias("is_contradicted"),
        )
        .filter("is_related AND NOT is_contradicted")
        .groupBy("file")
        .agg(F.max_by("edition", F.struct("repeats", "edition")).alias("edition"))
    )


def _reject_modified_files(unmatched_df: DataFrame, existing_df: DataFrame) -> None:
    """Raise if a file matches no edition but most of its valid lines were loaded under its name."""
    join_keys = ["file", "fingerprint"]
    loaded_df = (
        existing_df.filter("is_valid")
        .select(*join_keys, F.lit(True).alias("is_loaded"))
        .distinct()
    )
    modified_file = (
        lookup_join(unmatched_df.filter("is_valid"), loaded_df, join_keys, "left")
        .groupBy("feed", "file_name")
        .agg((2 * F.count("is_loaded") > F.count("*")).alias("is_copy"))
        .filter("is_copy")
        .first()
    )
    if modified_file is not None:
        raise LineConflictError(
            f"{modified_file.file_name} changes or moves lines that are loaded; repair only its invalid"
            " lines, in their places, or deliver it under a new name if all its lines are new"
        )
