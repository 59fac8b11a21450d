"""Test hyperdimensional language identification on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import language, queries
from tests.llm.corpus import collect_by_doc_id, documents, frame
from tests.support import rows_of


def reference_profile(space: language.TrigramSpace, texts: list[str]) -> np.ndarray:
    joined = f" {' '.join(texts).lower()} "
    cleaned = "".join(char if char.isalpha() else " " for char in joined)
    counts = Counter(
        trigram
        for trigram in zip(cleaned, cleaned[1:], cleaned[2:])
        if trigram[1] != " "
    )
    profile = np.zeros(space.dimensions)
    for trigram, count in counts.items():
        first, middle, last = space.letter_signs(np.array(list(map(ord, trigram))))
        profile += round(count**0.5) * np.roll(first, 2) * np.roll(middle, 1) * last
    return profile


def test_profile_is_sum_of_bound_trigrams():
    space = language.TrigramSpace(dimensions=200, seed=3)
    text = "Ñandú, ñandú! aaaaaaaa 語"
    expected = reference_profile(space, [text])
    trigram_counts = language.count_trigrams(pa.array([None, text]), np.arange(2))
    assert space.bundle(*trigram_counts, 2).tolist() == [
        [0] * space.dimensions,
        expected.tolist(),
    ]


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs = queries.read_table(spark, str(sample_tables / "sf0.01"), "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).filter("held_out")
    rows = rows_of(
        predictions.join(docs, "doc_id").select("lang", "lang_pred", "score")
    )
    assert len(rows) > 200 and all(0 <= score <= 1 for *_, score in rows)
    assert sum(lang == lang_pred for lang, lang_pred, _ in rows) >= 0.98 * len(rows)


def test_uses_full_text_breaks_ties_by_name_and_returns_und_without_letters(spark):
    examples = [
        ("abc cab", "b"),
        ("abc cab", "a"),
        ("xyz zyx", "z"),
        ("qqq", None),
        ("12", "n"),
    ]
    labelled = frame(spark, "documents", [(None, *example) for example in examples])
    profiles = language.fit_language_profiles(labelled)
    assert profiles.languages == ("a", "b", "z")
    docs = documents(
        spark, ["ABC", "abc " * 5000 + "xyz " * 300_000, None, "", "1 + 2 😀"]
    )
    result = rows_of(language.identify_languages(docs, profiles))
    assert [lang for _, lang, _ in result] == ["a", "z", "und", "und", "und"]
    assert [score for *_, score in result[2:]] == [0, 0, 0]

    empty_profiles = language.fit_language_profiles(labelled.limit(0))
    assert (
        collect_by_doc_id(language.identify_languages(docs, empty_profiles))[0][
            "lang_pred"
        ]
        == "und"
    )


def test_predictions_and_scores_match_reference_cosine_similarity(spark):
    space = language.TrigramSpace(dimensions=256)
    rng = random.Random(0)
    alphabets = {"one": "aabcé ", "two": "abbxy.", "three": "語語bac "}
    rows = [
        (n, "".join(rng.choices(alphabets[lang], k=1 + n)) + "a", lang)
        for n, lang in enumerate([*alphabets] * 10)
    ]
    expected_profiles = {
        lang: reference_profile(
            space, [text for _, text, label in rows[:21] if label == lang]
        )
        for lang in alphabets
    }
    fitted_profiles = language.fit_language_profiles(
        frame(spark, "documents", rows[:21]), space
    )
    result = rows_of(
        language.identify_languages(frame(spark, "documents", rows), fitted_profiles)
    )
    for (doc_id, text, _), row in zip(rows, result, strict=True):
        doc_profile = reference_profile(space, [text])
        cosine, lang = max(
            (
                doc_profile
                @ profile
                / np.linalg.norm(doc_profile)
                / np.linalg.norm(profile),
                name,
            )
            for name, profile in expected_profiles.items()
        )
        assert row == (doc_id, lang, pytest.approx(max(cosine, 0)))
