"""Queries that run each corpus operator with standard parameters, given `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (
    alignment,
    chat,
    decontamination,
    embeddings,
    language,
    minhash,
    mixing,
    prefix_trie,
    pseudo_likelihood,
    quality_classifier,
    quality_rules,
    substrings,
    token_counts,
)
from shoppulse.llm.frames import split_words, store
from shoppulse.llm.tokenizer import Tokenizer
from shoppulse.llm.vocabularies import ByteLevelBpe, SentencePieceVocabulary

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = substrings.remove_repeats(docs.select("doc_id", "text"))
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram benchmark overlap and a digest of the matching item ids."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted, corpus-sized source mix."""
    sizes = mixing.token_sizes(read_table(spark, data_dir, "documents"))
    mix = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, as text and as masked tokens."""
    views = chat.render_speaker_views(read_table(spark, data_dir, "conversations"))
    return chat.encode_views(views, Tokenizer(VOCABULARY_FILE))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and apply the rules calibrated for its language."""
    metrics = quality_rules.compute_text_metrics(
        read_table(spark, data_dir, "documents")
    )
    calibration = quality_rules.calibrate(
        metrics, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_rules(metrics, calibration).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def masked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_model(docs)
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per line using the 50k vocabulary in `TOKENIZER_DIR`."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, Tokenizer(VOCABULARY_FILE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's quality and toxicity probabilities from its text and source."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality_classifier.fit_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    scored = quality_classifier.classify_documents(docs, classifier)
    leading_cols = ["doc_id", "kept", "quality_score", "toxic_score"]
    return scored.select(*leading_cols, *scored.drop(*leading_cols, "text_key").columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    similarity = minhash.SimilarityConfig(shingle_words=3, percent=85)
    return minhash.group_near_duplicates(docs, similarity).drop("text_key")


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct turn prefix, the conversations sharing it and the savings from reuse."""
    return prefix_trie.build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).nodes


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alignment between each document's byte-level BPE and SentencePiece tokens."""
    vocabs = ByteLevelBpe(BYTE_LEVEL_FILE), SentencePieceVocabulary(PIECES_FILE)
    encoded = store(
        alignment.encode_with_both_tokenizers(
            read_table(spark, data_dir, "documents"), *vocabs
        )
    )
    aligned = alignment.align_groups(
        encoded, alignment.count_links(encoded, *vocabs), *vocabs
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return aligned.select("doc_id", *count_cols, digest.alias("groups_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and group embeddings within each label at a cosine similarity of at least 0.98."""
    return embeddings.group_near_embeddings(read_table(spark, data_dir, "embeddings"))
