"""Language profiles match a reference implementation and classify unseen texts correctly."""

import numpy as np

from cohortloom.llm import language_id
from cohortloom.llm.language_id import (
    LanguageProfiles,
    ProfileSpace,
    fit_language_profiles,
)
from cohortloom.llm.queries import identify_languages
from tests.compare import assert_rows
from tests.llm import corpora

SPACE = ProfileSpace(dimensions=512, seed=3)
# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "aa": corpora.SYLLABLES,
    "bb": [syllable[::-1] for syllable in corpora.SYLLABLES],
    "cc": list("日本語の文章です"),
}


def compute_reference_profile(text):
    """Compute a profile by binding each trigram's letter vectors and summing the results."""
    code_points = [ord(c.lower()[0]) if c.isalpha() else 32 for c in f" {text} "]
    signs = 1 - 2 * np.unpackbits(
        SPACE.letter_bits(np.array(code_points)), axis=1
    ).astype(int)
    trigrams = np.roll(signs[:-2], 16, 1) * np.roll(signs[1:-1], 8, 1) * signs[2:]
    return trigrams[np.array(code_points[1:-1]) != 32].sum(axis=0)


def test_bundle_is_the_sum_of_bound_trigrams(monkeypatch):
    monkeypatch.setattr(language_id, "TRIGRAMS_AT_ONCE", 50)
    texts = [
        corpora.generate_text(0, 200),
        "",
        "A",
        "12",
        "Ǆ İß, 😀 日本語",
        "".join(map(chr, range(3000))),
    ]
    assert (
        SPACE.bundle(texts, np.arange(6), 6)
        == [compute_reference_profile(text) for text in texts]
    ).all()
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 37)
    assert (
        SPACE.bundle(texts[:1], np.arange(1), 1) == compute_reference_profile(texts[0])
    ).all()


def test_scores_equal_cosine_similarity_to_summed_profiles(spark, tmp_path):
    train_rows = [
        (n, corpora.generate_text(n, 80, s), lang)
        for lang, s in LANGUAGES.items()
        for n in range(9)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (None, corpora.generate_text(0, 50), None),
    ]
    fitted_profiles = fit_language_profiles(
        corpora.create_docs_df(spark, train_rows + invalid_rows, more=["lang"]), SPACE
    )
    fitted_profiles.save(spark, f"{tmp_path}/profiles.json")

    held_out = [
        (lang, corpora.generate_text(99, 25, syllables))
        for lang, syllables in LANGUAGES.items()
    ]
    expected = []
    for lang, text in held_out:
        doc_profile = compute_reference_profile(text)
        prototype = sum(
            compute_reference_profile(row[1]) for row in train_rows if row[2] == lang
        )
        cosine = (
            doc_profile
            @ prototype
            / np.linalg.norm(doc_profile)
            / np.linalg.norm(prototype)
        )
        expected.append((0, text, lang, cosine))
    profiles = LanguageProfiles.load(spark, f"{tmp_path}/profiles.json")
    assert profiles.languages == list(LANGUAGES)
    assert_rows(
        profiles.predict(corpora.create_docs_df(spark, [row[:2] for row in expected])),
        expected,
    )

    edge_case_df = corpora.add_colliding_columns(
        corpora.create_docs_df(spark, corpora.make_edge_case_rows()), "score"
    )
    rows = profiles.predict(edge_case_df).collect()
    assert len(rows) == edge_case_df.count() and corpora.colliding_columns_preserved(
        rows
    )
    for row in rows:
        assert (row.lang_pred in LANGUAGES) == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_predicts_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(corpora.create_docs_df(spark, [], more=["lang"]))
    assert_rows(
        profiles.predict(corpora.create_docs_df(spark, [(1, "word")])),
        [(1, "word", "und", 0)],
    )
    assert profiles.predict(corpora.create_docs_df(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in corpora.read_parquet_rows(sample_folder)
    }
    rows = identify_languages(spark, sample_folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: corpora.assign_fold(n, 4) == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
