"""Find benchmark items in documents with a prefix-filtered set similarity join.

A *record* is a benchmark item, or one window of it, represented as a set of shingles. A document
span of the same length *contains* the record if it has at least the required fraction of those
shingles. Such a span must include one of the record's `size - needed + 1` rarest shingles, so only
that prefix is joined with the corpus. Length and positional filters prune the candidates, and the
rest are verified against their words. See Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008).

The corpus is scanned once. A Bloom filter of the benchmark's shingles drops text that cannot match
before the join.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.arrays import lengths_to_offsets, lists_by_row, runs, to_struct_array
from shoppulse.llm.bloom import BloomFilter
from shoppulse.llm.frames import ColumnMapping, map_slices, map_texts, store, text_key
from shoppulse.llm.words import ALPHANUMERIC, Words
from shoppulse.operators.joins import lookup_join

# Each excerpt covers the shingles that start in a block of this many words, plus their context.
EXCERPT_WORDS = 64

ROW_KEY = ["doc_id", "text_key"]
EXCERPT_KEY = [*ROW_KEY, "width", "first_mark"]
SCAN_SCHEMA = """n_words long, excerpts array<struct<
    width: int, first_word: int, words: array<string>, marks: array<int>, n_marks: int>>"""


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for matching a document span to a benchmark item."""

    window_words: int | None = 13
    """Sliding window size in words. A shorter item, or any item if None, is a single record."""
    shingle_words: int = 5
    """Shingle size in words. A shorter record is a single shingle."""
    percent: int = 100
    """Minimum percentage of a record's distinct shingles that a span must contain."""
    verbatim: bool = True
    """Whether the span must also match the record word for word."""

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            1 if self.window_words is None else self.window_words,
        )
        if min(sizes) < 1 or not (100 if self.verbatim else 1) <= self.percent <= 100:
            raise ValueError(f"{self} describes no occurrence")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    hit_percent: int = 5,
) -> DataFrame:
    """Find the word spans in each document that match an `(item_id, text)` benchmark item.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased. Each
    row gets `doc_id`, `text_key`, `n_words`, `n_hit`, `hits` (maximal half-open word spans),
    `item_ids` (sorted) and `contaminated`, which is true if there are hits and they cover at least
    `hit_percent` percent of the words.

    Null and empty texts in either input have no words, and very long texts are searched in full.
    Ties in shingle frequency are broken by text. Duplicate rows and null ids get no special
    handling. Item ids are deduplicated; an item with a null id produces hits but is not listed.
    An empty benchmark produces no hits, and an empty `docs` returns no rows. Other columns are
    ignored.
    """
    item_records = store(_build_benchmark_records(benchmark, rule))
    records = store(_with_shingle_sets(item_records.select("record").distinct(), rule))
    scan = _ShingleFilter(records).scan
    scanned = store(
        map_texts(docs.select("doc_id", text_key(), "text"), scan, SCAN_SCHEMA)
    )
    excerpts = scanned.select(*ROW_KEY, "n_words", F.inline("excerpts"))
    excerpts = excerpts.withColumn("first_mark", F.col("marks")[0])
    matches = _verify_candidates(
        _find_candidates(excerpts, records, rule), excerpts, records, rule
    )
    hits_by_doc = (
        lookup_join(matches, item_records, ["record"])
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
        )
        .select(
            *ROW_KEY,
            _merge_spans(F.col("starts"), F.col("ends")).alias("hits"),
            "item_ids",
        )
    )
    hits = F.coalesce("hits", F.array())
    n_hit = F.aggregate(
        hits, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return lookup_join(scanned.drop("excerpts"), hits_by_doc, ROW_KEY, "left").select(
        *ROW_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        hits.alias("hits"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _word_ngrams(words: Column, length: Column) -> Column:
    """Return all space-joined n-grams of `length` words. Requires at least `length` words."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )


def _build_benchmark_records(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return distinct `(item_id, record)` rows, where `record` is a space-joined word window."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(rule.window_words).cast("int"))
    records = F.explode(_word_ngrams(F.col("words"), length)).alias("record")
    return items.select("item_id", records).distinct()


def _with_shingle_sets(records: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Add each record's `length`, shingle `width`, ordered `shingles` and `needed` overlap."""
    return (
        records.withColumn("record_words", F.split("record", " "))
        .withColumn("length", F.size("record_words"))
        .withColumn("width", F.least("length", F.lit(rule.shingle_words)))
        .withColumn("shingles", _word_ngrams(F.col("record_words"), F.col("width")))
        .withColumn("set_size", F.size(F.array_distinct("shingles")))
        .withColumn("needed", F.ceil(F.col("set_size") * rule.percent / 100))
    )


class _ShingleFilter:
    """Uses a Bloom filter to find text positions that may match a benchmark shingle."""

    def __init__(self, records: DataFrame):
        shingles = records.select(
            "width", "length", F.explode("shingles").alias("text")
        )
        stats = (
            shingles.groupBy("width")
            .agg(F.max("length"), F.count_distinct("text"))
            .collect()
        )
        self.longest = {width: length for width, length, _ in stats}
        fingerprints = map_slices(
            shingles.select("text"), self._fingerprints, "fingerprint long"
        )
        self.filter = BloomFilter(fingerprints, sum(count for *_, count in stats))

    def _fingerprints(self, batch: pa.RecordBatch) -> ColumnMapping:
        words = Words(batch["text"], ALPHANUMERIC)
        starts = words.bounds[:-1]
        hashes = [
            words.gram_hashes(width)[starts[words.counts == width]]
            for width in self.longest
        ]
        return {"fingerprint": np.concatenate(hashes).view(np.int64)}

    def scan(self, texts: pa.Array) -> ColumnMapping:
        """Count each text's words and extract excerpts around shingles that pass the filter."""
        words = Words(texts, ALPHANUMERIC)
        if not self.longest:
            return {"n_words": words.counts, "excerpts": [[]] * len(texts)}
        rows, excerpts = zip(*(self._excerpts(words, width) for width in self.longest))
        rows = np.concatenate(rows)
        excerpts = pa.concat_arrays(excerpts)
        order = np.argsort(rows, kind="stable")
        excerpts_by_row = lists_by_row(rows[order], len(texts), excerpts.take(order))
        return {"n_words": words.counts, "excerpts": excerpts_by_row}

    def _excerpts(self, words: Words, width: int) -> tuple[np.ndarray, pa.Array]:
        """Return row indices and excerpts. `marks` holds the positions of Bloom filter hits."""
        hits = words.gram_starts(width)
        hits = hits[self.filter.passing(words.gram_hashes(width)[hits])]
        rows = words.rows[hits]
        positions = hits - words.bounds[rows]
        starts, counts = runs(rows, positions // EXCERPT_WORDS)
        hit_counts = np.bincount(rows)[rows[starts]]
        rows = rows[starts]
        max_record_length = self.longest[width]
        word_starts = np.maximum(
            hits[starts] + width - max_record_length, words.bounds[rows]
        )
        word_ends = np.minimum(
            hits[starts + counts - 1] + max_record_length, words.bounds[rows + 1]
        )
        return rows, to_struct_array(
            width=np.full(len(rows), width),
            first_word=word_starts - words.bounds[rows],
            words=pc.ascii_split_whitespace(
                words.passages(word_starts, word_ends - word_starts)
            ),
            marks=pa.ListArray.from_arrays(lengths_to_offsets(counts), positions),
            n_marks=hit_counts,
        )


def _find_candidates(
    excerpts: DataFrame, records: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return spans, keyed by excerpt and `start`, that have a prefix shingle and pass two filters.

    Length filter: the document must have at least as many benchmark shingles as the record needs.
    Positional filter: the span must fit in the document and cover the shingle. For a verbatim
    match, the shingle must have the same offset in the span as in the record.
    """

    def build_posting(position: Column) -> Column:
        start = position - F.col("first_word")
        offsets = F.sequence(start, start + F.col("width") - 1)
        shingle = F.array_join(
            F.transform(offsets, lambda offset: F.get("words", offset)), " "
        )
        return F.struct(position.alias("place"), shingle.alias("shingle"))

    posting_cols = F.inline(F.transform("marks", build_posting))
    postings = excerpts.select(*EXCERPT_KEY, "n_words", "n_marks", posting_cols)
    joined = lookup_join(
        postings, _select_prefix_shingles(records, postings), ["shingle"]
    )
    length_filtered = joined.filter(F.col("n_marks") >= F.col("needed"))

    position, length = F.col("place"), F.col("length")
    min_start = F.greatest(position + F.col("width") - length, F.lit(0))
    max_start = F.least(
        position, F.greatest(F.col("n_words").cast("int") - length, F.lit(0))
    )
    aligned_start = F.array(position - F.col("offset"))
    starts = F.explode(
        aligned_start if rule.verbatim else F.sequence(min_start, max_start)
    )
    candidates = length_filtered.withColumn("start", starts).filter(
        F.col("start").between(min_start, max_start)
    )
    return candidates.select(*EXCERPT_KEY, "record", "length", "start").distinct()


def _select_prefix_shingles(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each record's rarest shingles in the corpus, enough that any match must include one."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    record_cols = ["record", "length", "set_size", "needed"]
    record_shingles = (
        records.select(*record_cols, F.posexplode("shingles").alias("at", "shingle"))
        .groupBy(*record_cols, "shingle")
        .agg(F.min("at").alias("offset"))
    )
    rank_window = Window.partitionBy("record").orderBy(
        F.asc_nulls_first("frequency"), "shingle"
    )
    return (
        lookup_join(record_shingles, frequencies, ["shingle"], "left")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= F.col("set_size") - F.col("needed") + 1)
        .select("shingle", "record", "length", "needed", "offset")
    )


def _verify_candidates(
    candidates: DataFrame,
    excerpts: DataFrame,
    records: DataFrame,
    rule: ContainmentRule,
) -> DataFrame:
    """Keep the candidates whose span contains their record, and add the `end` offset."""
    word_slice = F.slice(
        "words", F.col("start") - F.col("first_word") + 1, F.col("length")
    )
    spans = lookup_join(candidates, excerpts, EXCERPT_KEY).select(
        *ROW_KEY, "record", "start", word_slice.alias("stretch")
    )
    span_words = F.col("stretch")
    overlap = F.array_intersect("shingles", _word_ngrams(span_words, F.col("width")))
    matches = lookup_join(spans, records, ["record"]).filter(
        F.size(overlap) >= F.col("needed")
    )
    if rule.verbatim:
        matches = matches.filter(F.array_join(span_words, " ") == F.col("record"))
    end = F.col("start") + F.size(span_words)
    return matches.select(*ROW_KEY, "record", "start", end.alias("end"))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends.

    There is a gap wherever the k-th end is less than the next start.
    """
    merged_starts = F.filter(
        starts, lambda start, k: (k == 0) | (F.get(ends, k - 1) < start)
    )
    merged_ends = F.filter(
        ends, lambda end, k: (k + 1 == F.size(ends)) | (end < F.get(starts, k + 1))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(
        "array<struct<start: int, end: int>>"
    )
