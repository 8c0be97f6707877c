"""Tests for language identification against a reference mixture model and held-out documents. All text is synthetic."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemalake.llm import language_id, mixtures, queries
from hemalake.llm.language_id import fit_language_model, identify_languages
from hemalake.runtime import create_small_dataframe
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import create_documents_df, collect_by_doc_id, stored

SYLLABLES = {
    "aa": "ka ki ko ta ti no na",
    "bb": "schü wer ung ach ein kei",
    "cc": "жу бо ла ми ст",
    "dd": "ell ou ais ré ta",
}


def generate_text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def create_labeled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


TRAINING_ROWS = [
    (generate_text(language, seed, 80), language)
    for language in SYLLABLES
    for seed in range(6)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "aa"), ("unlabelled words", None), ("123 ...", "digits")]
    return fit_language_model(
        create_labeled_df(spark, TRAINING_ROWS + edge_case_rows).repartition(3)
    )


def test_word_likelihoods_match_reference_ngram_counts(model):
    def extract_ngrams(word):
        padded = f" {word.lower()} "
        return [
            padded[i : i + size]
            for size in language_id.NGRAM_SIZES
            for i in range(len(padded) - size + 1)
        ]

    counts = {language: Counter() for language in SYLLABLES}
    for text, language in TRAINING_ROWS:
        counts[language].update(
            itertools.chain.from_iterable(map(extract_ngrams, text.split()))
        )

    def compute_likelihood(word, freqs):
        floor = language_id.SMOOTHING / language_id.MAX_BUCKETS
        weight = 1 - language_id.SMOOTHING
        return np.prod(
            [
                (weight * freqs[ngram] / freqs.total() + floor) ** 0.25
                for ngram in extract_ngrams(word)
            ]
        )

    words = ["ta", "Kata", "TAOU", "einta", "жула"]
    raw = np.array(
        [
            [compute_likelihood(word, freqs) for word in words]
            for freqs in counts.values()
        ]
    )
    expected = (
        1 - language_id.BACKGROUND_WEIGHT
    ) * raw + language_id.BACKGROUND_WEIGHT * raw.mean(axis=0)
    actual = model.word_likelihoods(pa.array(words))
    assert model.languages == tuple(SYLLABLES)
    np.testing.assert_allclose(
        actual / actual.sum(axis=0), expected / expected.sum(axis=0), rtol=1e-4
    )
    np.testing.assert_allclose(np.exp(model.log_priors), np.array([7, 6, 6, 6]) / 25)


def test_selected_languages_match_exhaustive_subset_search(model):
    def fit_mixture(likelihoods):
        shares = np.full(len(likelihoods), 1 / len(likelihoods))
        for _ in range(500):
            shares = (shares[:, None] * likelihoods / (shares @ likelihoods)).mean(
                axis=1
            )
        return shares, np.log(shares @ likelihoods).sum()

    rng = random.Random(1)
    texts = [
        " ".join(
            generate_text(lang, seed, rng.choice([1, 2, 5, 40]))
            for lang in rng.sample(list(SYLLABLES), size)
        )
        for seed, size in enumerate([1, 2, 3, 4] * 10)
    ]
    text_likelihoods = [
        model.word_likelihoods(pa.array(text.split())) for text in texts
    ]
    word_counts = np.array([matrix.shape[1] for matrix in text_likelihoods])
    costs = 2 * np.log(word_counts) - model.log_priors[:, None]
    actual = mixtures.select_shares(np.hstack(text_likelihoods), word_counts, costs)
    subsets = [
        list(subset)
        for size in range(1, 5)
        for subset in itertools.combinations(range(4), size)
    ]
    for likelihoods, cost, shares in zip(
        text_likelihoods, costs.T, actual.T, strict=True
    ):
        best_subset = max(
            subsets,
            key=lambda subset: fit_mixture(likelihoods[subset])[1] - cost[subset].sum(),
        )
        assert list(np.flatnonzero(shares)) == best_subset
        np.testing.assert_allclose(
            shares[best_subset], fit_mixture(likelihoods[best_subset])[0], atol=0.005
        )


def test_detects_mixed_language_shares_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_text('aa', 10, 30)}. {generate_text('bb', 11, 70)}",
        f"{generate_text('cc', 12, 50)}\n{generate_text('dd', 13, 30)}\n{generate_text('bb', 14, 20)}",
        f"{generate_text('aa', 15, 200)} schüwerung",
        f"{generate_text('aa', 16, 20_000)} {generate_text('cc', 17, 80_000)}",
    ]
    expected = [
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "dd": 0.3, "bb": 0.2},
        {"aa": 1},
        {"cc": 0.8, "aa": 0.2},
    ]
    result_df = identify_languages(create_documents_df(spark, texts), model)
    assert "Exchange" not in get_physical_plan(result_df)
    for (pred, score, languages), shares in zip(
        collect_by_doc_id(result_df, "lang_pred", "score", "languages"), expected
    ):
        assert [entry.lang for entry in languages] == list(
            shares
        ) and pred == languages[0].lang
        assert dict(languages) == pytest.approx(
            shares, abs=0.02
        ) and score == pytest.approx(shares[pred], abs=0.02)


def test_only_texts_without_letters_are_undetermined_and_ambiguity_lowers_score(
    spark, model
):
    texts = [None, "", "12 ½ ² _ … 😀 ́", "ta", "中文", "1ª", "kakino kono"]
    actual = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert actual[:3] == [("und", 0.0)] * 3 and all(
        language in SYLLABLES for language, _ in actual[3:]
    )
    assert (
        all(0 < score < 0.9 for _, score in actual[3:6])
        and actual[6][0] == "aa"
        and 0.99 < actual[6][1] <= 1
    )


def test_empty_training_set_yields_undetermined_and_ties_break_by_name(spark):
    docs_df = create_documents_df(spark, ["same words"])
    assert collect_by_doc_id(
        identify_languages(docs_df, fit_language_model(create_labeled_df(spark, []))),
        "lang_pred",
    ) == ["und"]
    tied_model = fit_language_model(
        create_labeled_df(spark, [("same words", "zz"), ("same words", "yy")])
    )
    assert collect_by_doc_id(
        identify_languages(docs_df, tied_model), "lang_pred", "score"
    ) == [("yy", 0.5)]


def test_model_size_and_language_count_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MODEL_CELLS", 4000)
    assert fit_language_model(
        create_labeled_df(spark, TRAINING_ROWS)
    ).log_probabilities.shape == (4, 1000)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="over 3 values"):
        fit_language_model(create_labeled_df(spark, TRAINING_ROWS))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result_df = queries.document_languages(spark, medium_dir)
    labels = stored(medium_dir, "documents", "doc_id", "lang")
    rows = result_df.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumns(
        {"lang": masked_lang, "source": F.lit("")}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(result_df)


def test_detects_language_shares_in_concatenated_held_out_documents(spark, medium_dir):
    texts, labels = (
        stored(medium_dir, "documents", "doc_id", column) for column in ("text", "lang")
    )
    sizes = {
        doc_id: len(language_id.LETTER_RUN.findall(text))
        for doc_id, text in texts.items()
        if doc_id % 4 == 0
    }
    pairs = [
        (a, b)
        for a, b in itertools.pairwise(
            doc_id for doc_id in sizes if sizes[doc_id] >= 100
        )
        if labels[a] != labels[b]
    ]
    fitted_model = fit_language_model(
        spark.read.parquet(f"{medium_dir}/documents.parquet").filter("doc_id % 4 != 0")
    )
    result_df = identify_languages(
        create_documents_df(spark, [f"{texts[a]}\n{texts[b]}" for a, b in pairs]),
        fitted_model,
    )
    n_correct = sum(
        dict(actual)
        == pytest.approx(
            {
                labels[doc_id]: sizes[doc_id] / (sizes[a] + sizes[b])
                for doc_id in (a, b)
            },
            abs=0.1,
        )
        for (a, b), actual in zip(
            pairs, collect_by_doc_id(result_df, "languages"), strict=True
        )
    )
    assert n_correct > 0.9 * len(pairs) > 45
