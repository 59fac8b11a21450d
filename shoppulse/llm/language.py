"""Language identification with hyperdimensional profiles.

Each letter is assigned a random sign vector. A trigram vector binds its letter vectors by rotating
each by its position and multiplying them elementwise. A profile bundles trigram vectors by summing
them. Each document is assigned the language whose profile has the highest cosine similarity to its
own. See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrays import GOLDEN_GAMMA, runs, mix64
from shoppulse.llm.frames import (
    ColumnMapping,
    arrow_schema,
    map_slices,
    map_texts,
    store,
    sum_vectors,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Bits per code point when a trigram is packed into one integer.
LETTER_BITS = 21
# Batch size for generating trigram vectors.
TRIGRAMS_AT_ONCE = 1024


@dataclass(frozen=True)
class TrigramSpace:
    """Random letter vectors, generated deterministically from the seed and code point."""

    dimensions: int = 2048
    seed: int = 0

    def letter_signs(self, code_points: np.ndarray) -> np.ndarray:
        """Return one vector of +1 and -1 values per code point."""
        keys = mix64(
            code_points.astype(np.uint64) + np.uint64(self.seed << LETTER_BITS)
        )
        increments = GOLDEN_GAMMA * np.arange(
            -(-self.dimensions // 64), dtype=np.uint64
        )
        random_bytes = mix64(keys[:, None] + increments).view(np.uint8)
        return (
            np.unpackbits(random_bytes, axis=1, count=self.dimensions).view(np.int8) * 2
            - 1
        )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one sign vector per packed trigram."""
        vectors = np.ones((len(trigrams), self.dimensions), np.int8)
        for position in range(3):
            code_points = (trigrams >> (position * LETTER_BITS)) & (
                (1 << LETTER_BITS) - 1
            )
            letters, inverse_idx = np.unique(code_points, return_inverse=True)
            vectors *= np.roll(self.letter_signs(letters), position, axis=1)[
                inverse_idx
            ]
        return vectors

    def bundle(
        self, rows: np.ndarray, trigrams: np.ndarray, counts: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Build one profile per row from the counts of its distinct trigrams.

        Each trigram is weighted by the rounded square root of its count, so that a few frequent
        trigrams do not dominate. Integer weights make the result independent of summation order.
        """
        encoded = pa.array(trigrams).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        columns = encoded.indices.to_numpy()
        weights = np.rint(np.sqrt(counts))
        profiles = np.zeros((row_count, self.dimensions))
        for start in range(0, len(vocab), TRIGRAMS_AT_ONCE):
            vectors = self.bind(vocab[start : start + TRIGRAMS_AT_ONCE]).astype(
                np.float32
            )
            indices = np.flatnonzero(
                (columns >= start) & (columns < start + len(vectors))
            )
            block = np.zeros((row_count, len(vectors)), np.float32)
            block[rows[indices], columns[indices] - start] = weights[indices]
            profiles += block @ vectors
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language profiles, sorted by language name."""

    space: TrigramSpace
    languages: tuple[str, ...]
    profiles: np.ndarray


def fit_language_profiles(
    docs: DataFrame, space: TrigramSpace = TrigramSpace()
) -> LanguageProfiles:
    """Fit one trigram profile per language from all rows with a non-null `text` and `lang`.

    Duplicate rows are each counted. Languages whose texts contain no letters are omitted.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    partial_counts = map_slices(
        labelled, _count_by_language, "lang string, trigram long, n long"
    )
    totals = store(partial_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n")))
    if totals.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    schema = "key string, vector array<double>"
    output_schema = arrow_schema(schema)

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].dictionary_encode()
            columns = (
                c.to_numpy() for c in (lang.indices, batch["trigram"], batch["n"])
            )
            profiles = list(space.bundle(*columns, len(lang.dictionary)))
            yield pa.RecordBatch.from_pydict(
                {"key": lang.dictionary, "vector": profiles}, output_schema
            )

    sums = sum_vectors(totals.mapInArrow(build_partial_profiles, schema))
    languages = tuple(sorted(sums))
    profiles = np.array([sums[name] for name in languages]).reshape(
        -1, space.dimensions
    )
    return LanguageProfiles(space, languages, profiles)


def identify_languages(docs: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Return `(doc_id, lang_pred, score)` for every row, predicted from its text alone.

    `score` is the cosine similarity, with negative values clipped to 0. Ties go to the first
    language by name. Texts that are null or contain no letters get `und` and 0, as do all texts if
    the model has no languages. Long texts are not truncated. Duplicate rows and null ids get no
    special handling. Empty input returns no rows, and other columns are ignored.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    language_norms = np.linalg.norm(model.profiles, axis=1)

    def predict(texts: pa.Array) -> ColumnMapping:
        trigram_counts = count_trigrams(texts, np.arange(len(texts)))
        profiles = model.space.bundle(*trigram_counts, len(texts))
        norm_products = np.outer(np.linalg.norm(profiles, axis=1), language_norms)
        cosines = np.full(norm_products.shape, -np.inf)
        np.divide(
            profiles @ model.profiles.T,
            norm_products,
            out=cosines,
            where=norm_products > 0,
        )
        scores_with_fallback = np.column_stack([cosines, np.full(len(texts), -2.0)])
        return {
            "lang_pred": labels[scores_with_fallback.argmax(axis=1)],
            "score": scores_with_fallback.max(axis=1).clip(0, 1),
        }

    return map_texts(
        docs.select("doc_id", "text"), predict, "lang_pred string, score double"
    )


def _count_by_language(piece: pa.RecordBatch) -> ColumnMapping:
    lang = piece["lang"].dictionary_encode()
    groups, trigrams, counts = count_trigrams(piece["text"], lang.indices.to_numpy())
    return {"lang": lang.dictionary.take(groups), "trigram": trigrams, "n": counts}


def count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count trigrams per group of texts and return `(group, packed trigram, count)` arrays.

    Texts are lowercased, and each letter forms a trigram with its two adjacent characters.
    Non-letter characters are treated as spaces.
    """
    lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(point for point in unique_points if chr(point).isalpha())]
    )
    alphabet_size = len(alphabet)
    point_to_id = np.zeros(unique_points[-1] + 1, np.int64)
    point_to_id[alphabet] = np.arange(alphabet_size)
    letter_ids = point_to_id[code_points]

    keys = np.repeat(groups.astype(np.int64), [len(text) + 1 for text in lowercased])[
        :-1
    ]
    for shifted_ids in (letter_ids[:-2], letter_ids[1:-1], letter_ids[2:]):
        keys *= alphabet_size
        keys += shifted_ids
    keys = np.sort(keys[letter_ids[1:-1] > 0])
    run_starts, counts = runs(keys)
    key_prefixes, trigrams = keys[run_starts], 0
    for shift in (0, LETTER_BITS, 2 * LETTER_BITS):
        key_prefixes, letter_id = np.divmod(key_prefixes, alphabet_size)
        trigrams = trigrams | alphabet[letter_id] << shift
    return key_prefixes, trigrams, counts
