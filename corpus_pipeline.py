"""Build a training mix: quality filtering, fuzzy and substring dedup, decontamination and mixing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory that also contains the
`labels` and `benchmark` tables. All stages except the last preserve the columns of `docs`, including
extra columns of any name. No stage truncates its input text, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (
    decontamination,
    minhash,
    mixing,
    quality_classifier,
    substrings,
)
from shoppulse.llm.frames import store, drop_rejected
from shoppulse.llm.queries import SOURCE_WEIGHTS, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or toxic, or that contain no words.

    A document with a probability of exactly 0.5 is kept. Duplicate rows get the same prediction,
    and nulls in columns other than `text` are treated as regular values.
    """
    classifier = quality_classifier.fit_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return drop_rejected(
        docs, quality_classifier.classify_documents(docs, classifier).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, using MinHash.

    Each cluster keeps a single row, the one with the smallest id. Rows with a null id or no words
    are not clustered.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word sequence and recompute `n_chars`.

    Documents that lose all their words are dropped. Rows with a null id or no words pass through,
    and duplicate rows are trimmed identically.
    """
    return substrings.drop_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Duplicate rows and rows with null ids are checked as usual.
    """
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return drop_rejected(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks selected for the training mix, each with its shard and slot.

    A null source is treated as a separate source, and null or empty texts produce no chunks.
    Duplicate rows and null ids are included. Random tie-breaking is seeded for reproducibility.
    """
    sizes = mixing.token_sizes(docs)
    mix = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.extract_mixed_texts(docs, mix)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, storing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
