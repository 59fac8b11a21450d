"""Classify documents for quality and toxicity using text features and site-level priors.

One logistic regression per label is trained on style features and *cues*: words and word stems
significantly associated with one class. Its log-odds minus the log-odds of the training data give
a log-likelihood ratio (the *evidence*), which updates the corpus-derived prior from `site_priors`.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import Adam, distinct, lists_by_row, runs
from shoppulse.llm.frames import ColumnMapping, map_slices, map_texts, store, text_key
from shoppulse.llm.minhash import SimilarityConfig, group_near_duplicates
from shoppulse.llm.site_priors import with_site_priors
from shoppulse.llm.words import ALPHANUMERIC, Words
from shoppulse.operators.joins import lookup_join

LABELS = ("quality", "toxic")
# Style features include the ratios of these character classes and of repeated n-grams.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "!?",
    "\n",
)
REPEAT_WORDS = (1, 2, 5)
NUM_DENSE_FEATURES = 3 + 2 * (
    len(CHARACTER_KINDS) + 1 + len(REPEAT_WORDS) + len(LABELS)
)
# Longer words also emit a prefix of this length, so cues generalise to unseen word forms.
STEM_BYTES = 6
# Minimum likelihood-ratio statistic for a cue; about one word in 50,000 reaches it by chance.
MIN_CUE_DEVIANCE = 18.0
FIT_STEPS, FIT_RATE, RIDGE = 400, 0.2, 1.0


@dataclass(frozen=True)
class FitConfig:
    """Training data settings for the classifier, which is fitted on the driver."""

    max_labels: int = 50_000
    """Maximum number of labelled documents; larger sets are sampled by a hash of `doc_id`."""
    similarity: SimilarityConfig = SimilarityConfig()
    """Settings for grouping near-duplicate labelled texts; each group counts as one example."""


@dataclass(frozen=True)
class Features:
    """Dense features for a batch of texts, plus sparse cue features as (row, cue index) pairs."""

    measures: np.ndarray
    rows: np.ndarray
    cues: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with `weights`, where the dense weights come first."""
        dense_weights, cue_weights = np.split(weights, [NUM_DENSE_FEATURES])
        cue_scores = np.bincount(self.rows, cue_weights[self.cues], len(self.measures))
        return self.measures @ dense_weights + cue_scores


@dataclass(frozen=True)
class CueVocabulary:
    """Words and stems that discriminate between a label's classes."""

    terms: pd.Index
    """Hashes of the words and stems."""
    strengths: dict[str, np.ndarray]
    """Per label, each term's increase in minority-class log-odds; 0 for another label's cue."""

    def describe(self, words: Words) -> Features:
        """Extract each text's style features, cue strength sums and densities, and cue indices."""
        rows, terms = _extract_terms(words)
        cue_ids = self.terms.get_indexer(terms)
        rows, cue_ids = rows[cue_ids >= 0], cue_ids[cue_ids >= 0]
        totals = [
            np.bincount(rows, s[cue_ids], len(words.counts))
            for s in self.strengths.values()
        ]
        densities = np.sqrt(totals / np.maximum(words.counts, 1))
        dense_features = np.column_stack(
            [_style_features(words), *np.log1p(totals), *densities]
        )
        pairs = distinct(rows * len(self.terms) + cue_ids)
        return Features(dense_features, *np.divmod(pairs, max(len(self.terms), 1)))


@dataclass(frozen=True)
class Classifier:
    """Fitted model returned by `fit_classifier`."""

    cues: CueVocabulary
    weights: dict[str, np.ndarray]
    """Per label, the coefficients that map features to a log-likelihood ratio."""
    shares: dict[str, float]
    """Per label, the smoothed positive rate of the training examples."""

    def evidence(self, texts: pa.Array) -> ColumnMapping:
        """Compute each text's log-likelihood ratio per label, or 0 if it has no words."""
        words = Words(texts, ALPHANUMERIC)
        features = self.cues.describe(words)
        has_words = words.counts > 0
        ratios = {
            f"{k}_evidence": has_words * features.times(w)
            for k, w in self.weights.items()
        }
        return {"has_words": has_words, **ratios}


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: FitConfig = FitConfig()
) -> Classifier:
    """Train a classifier on full document texts and binary `(doc_id, quality, toxic)` labels.

    Null labels are ignored. Exact duplicates count once, with their labels averaged. Near
    duplicates are all used, but share the weight of one example. A label with fewer than two
    observed classes yields zero evidence.
    """
    sampled = (
        _mean_labels_by_document(labels)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_labels)
    )
    texts = store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .where(F.length(F.trim("text")) > 0)
        .groupBy("text")
        .agg(*(F.avg(label).alias(label) for label in LABELS))
    )
    examples = _with_weights(texts, config.similarity)
    cues = _select_significant_terms(examples)

    def extract_features(texts: pa.Array) -> ColumnMapping:
        features = cues.describe(Words(texts, ALPHANUMERIC))
        cues_by_row = lists_by_row(features.rows, len(texts), features.cues)
        return {"measures": list(features.measures), "cues": cues_by_row}

    schema = "measures array<double>, cues array<int>"
    features_df = map_texts(examples, extract_features, schema)
    table = features_df.orderBy("text_key").limit(config.max_labels).toArrow()
    cue_lists = table["cues"].combine_chunks()
    features = Features(
        pc.list_flatten(table["measures"]).to_numpy().reshape(-1, NUM_DENSE_FEATURES),
        pc.list_parent_indices(cue_lists).to_numpy(),
        cue_lists.flatten().to_numpy(),
    )
    targets = {
        k: (table[k].to_numpy(), table[f"{k}_weight"].to_numpy()) for k in LABELS
    }
    weights = {
        label: _fit(features, *targets[label], len(cues.terms)) for label in LABELS
    }
    return Classifier(
        cues,
        weights,
        {label: _smoothed_positive_rate(*targets[label]) for label in LABELS},
    )


def classify_documents(
    docs: DataFrame,
    classifier: Classifier,
    host: str | Column = "source",
    path: str | Column = "lang",
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Score each row, returning `doc_id`, `text_key`, `host`, `path`, `kept` and per-label columns.

    Each label adds `<label>_evidence`, `<label>_prior` and the posterior probability
    `<label>_score`. For web pages, derive `host` and `path` from the URL with
    `site_priors.url_host` and `url_folder`. Any other two-level grouping also works; the default
    is language within source.

    Texts that are null or have no words get zero evidence and are not kept. Long texts are not
    truncated. Thresholds are inclusive, so a classifier trained without labels keeps all other
    rows. Null hosts and paths form their own groups. Duplicate rows and null ids get no special
    handling, empty input returns no rows, and extra columns are ignored.
    """
    site_docs = docs.select("doc_id", text_key(), host, path, "text")
    site_docs = site_docs.toDF("doc_id", "text_key", "host", "path", "text")
    schema = ", ".join(
        ["has_words boolean", *(f"{label}_evidence double" for label in LABELS)]
    )
    evidence_df = store(map_texts(site_docs, classifier.evidence, schema))

    def posterior(label: str, prior: Column) -> Column:
        return 1 / (1 + (1 - prior) / prior * F.exp(-F.col(f"{label}_evidence")))

    text_scores = {
        label: posterior(label, F.lit(classifier.shares[label])) for label in LABELS
    }
    scores = {
        f"{label}_score": posterior(label, F.col(f"{label}_prior")) for label in LABELS
    }
    meets_thresholds = (F.col("quality_score") >= min_quality) & (
        F.col("toxic_score") <= max_toxic
    )
    return (
        with_site_priors(evidence_df, text_scores)
        .withColumns(scores)
        .withColumn("kept", F.col("has_words") & meets_thresholds)
        .drop("has_words")
    )


def _mean_labels_by_document(labels: DataFrame) -> DataFrame:
    means = (F.avg(F.col(label).cast("double")).alias(label) for label in LABELS)
    return labels.groupBy("doc_id").agg(*means).dropna(how="all", subset=list(LABELS))


def _with_weights(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add `text_key` and `<label>_weight`. Labelled near duplicates share a total weight of 1."""
    keyed = texts.select("*", text_key())
    groups = group_near_duplicates(
        keyed.withColumnRenamed("text_key", "doc_id"), similarity
    )
    members = store(
        keyed.drop("text").join(groups.select("text_key", "component_id"), "text_key")
    )
    sizes = members.groupBy("component_id").agg(
        *(F.count(k).alias(f"n_{k}") for k in LABELS)
    )
    weight_cols = {
        f"{k}_weight": F.when(F.isnull(k), 0.0).otherwise(1 / F.col(f"n_{k}"))
        for k in LABELS
    }
    weights = lookup_join(members, sizes, ["component_id"]).withColumns(weight_cols)
    return keyed.join(
        F.broadcast(store(weights.select("text_key", *weight_cols))), "text_key"
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    stemmed, stems = words.stems(STEM_BYTES)
    terms = np.concatenate([words.hashes, stems]).view(np.int64)
    return np.concatenate([words.rows, words.rows[stemmed]]), terms


def _select_significant_terms(examples: DataFrame) -> CueVocabulary:
    """Select significant terms that at least double the odds of a label's minority class."""

    def count_terms(batch: pa.RecordBatch) -> ColumnMapping:
        rows, terms = _extract_terms(Words(batch["text"], ALPHANUMERIC))
        encoded = pa.array(terms).dictionary_encode()
        pairs = distinct(
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
        )
        term_ids, rows = np.divmod(pairs, len(batch))
        counts = {"term": encoded.dictionary}
        for label in LABELS:
            values = batch[label].to_numpy(zero_copy_only=False)[rows]
            weights = batch[f"{label}_weight"].to_numpy()[rows]
            counts[f"n_{label}"] = np.bincount(term_ids, weights)
            counts[label] = np.bincount(term_ids, weights * np.nan_to_num(values))
        return counts

    count_cols = [name for label in LABELS for name in (f"n_{label}", label)]
    schema = ", ".join(["term long", *(f"{name} double" for name in count_cols)])
    per_term = map_slices(examples, count_terms, schema).groupBy("term")
    counts = store(per_term.agg(*(F.sum(name).alias(name) for name in count_cols)))
    cues = {label: pd.Series(np.zeros(0), np.zeros(0, np.int64)) for label in LABELS}
    weight_cols = {label: F.col(f"{label}_weight") for label in LABELS}
    means = (
        F.try_divide(F.sum(F.col(k) * w), F.sum(w)) for k, w in weight_cols.items()
    )
    for label, positive_rate in zip(LABELS, examples.agg(*means).first()):
        if not positive_rate or positive_rate == 1:
            continue
        n = F.col(f"n_{label}")
        expected = min(positive_rate, 1 - positive_rate)
        observed = F.try_divide(
            F.col(label) if positive_rate < 0.5 else n - F.col(label), n
        )
        majority_part = F.coalesce(
            (1 - observed) * F.log((1 - observed) / (1 - expected)), F.lit(0.0)
        )
        deviance = 2 * n * (observed * F.log(observed / expected) + majority_part)
        doubles_odds = observed * (1 - expected) >= 2 * expected * (1 - observed)
        significant = counts.where(doubles_odds & (deviance >= MIN_CUE_DEVIANCE))
        odds = (n * observed + 0.5) / (n * (1 - observed) + 0.5)
        strength = F.log(odds * (1 - expected) / expected).alias("strength")
        cue_table = significant.select("term", strength).toArrow()
        cues[label] = pd.Series(
            cue_table["strength"].to_numpy(), cue_table["term"].to_numpy()
        )
    terms = pd.Index(distinct(np.concatenate([s.index for s in cues.values()])))
    return CueVocabulary(
        terms, {k: s.reindex(terms, fill_value=0).to_numpy() for k, s in cues.items()}
    )


def _style_features(words: Words) -> np.ndarray:
    """Return an intercept, two length features, and character and repetition ratios per text."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    texts = np.split(np.frombuffer(words.original, np.uint8), words.text_starts)[1:-1]
    byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in CHARACTER_KINDS
    ]
    ratios = [counts / np.diff(words.text_starts) for counts in class_counts]

    bigram_starts = words.gram_starts(2)
    adjacent_dups = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    ratios.append(np.bincount(words.rows[adjacent_dups], minlength=n_texts) / n_words)
    for n in REPEAT_WORDS:
        packed_keys = words.rows << 48 | (words.gram_hashes(n) >> 16).view(np.int64)
        keys = np.sort(packed_keys[words.gram_starts(n)])
        run_starts, run_lengths = runs(keys)
        ratios.append(
            np.bincount(keys[run_starts] >> 48, run_lengths - 1, n_texts) / n_words
        )

    mean_word_length = (
        np.bincount(words.rows, words.ends - words.starts, n_texts) / n_words
    )
    lengths = [np.log(n_words), np.log1p(mean_word_length)]
    return np.column_stack([np.ones(n_texts), *lengths, *ratios, *np.sqrt(ratios)])


def _smoothed_positive_rate(labels: np.ndarray, sample_weights: np.ndarray) -> float:
    return float(
        (np.nansum(sample_weights * labels) + 0.5) / (sample_weights.sum() + 1)
    )


def _fit(
    features: Features, labels: np.ndarray, sample_weights: np.ndarray, n_cues: int
) -> np.ndarray:
    """Fit a ridge logistic regression with the base-rate log-odds as a fixed offset.

    The returned weights exclude the offset. Rows are weighted by `sample_weights`, and NaN labels
    are ignored.
    """
    is_labelled = ~np.isnan(labels)
    weights = np.zeros(NUM_DENSE_FEATURES + n_cues)
    if len(np.unique(labels[is_labelled])) < 2:
        return weights
    mean = np.average(features.measures, axis=0, weights=sample_weights)
    std = (
        np.average((features.measures - mean) ** 2, axis=0, weights=sample_weights)
        ** 0.5
        + 0.01
    )
    mean[0], std[0] = 0, 1
    scaled = Features((features.measures - mean) / std, features.rows, features.cues)
    positive_rate = _smoothed_positive_rate(labels, sample_weights)
    optimiser = Adam(weights)
    for step in range(FIT_STEPS):
        log_odds = scaled.times(weights) + np.log(positive_rate / (1 - positive_rate))
        errors = sample_weights * np.where(
            is_labelled, 0.5 + 0.5 * np.tanh(log_odds / 2) - labels, 0
        )
        cue_gradient = np.bincount(scaled.cues, errors[scaled.rows], n_cues)
        gradient = (
            np.concatenate([errors @ scaled.measures, cue_gradient]) + RIDGE * weights
        )
        optimiser.step(gradient, FIT_RATE * (1 - step / FIT_STEPS))
    weights[:NUM_DENSE_FEATURES] /= std
    weights[0] -= weights[:NUM_DENSE_FEATURES] @ mean
    return weights
