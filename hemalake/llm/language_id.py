"""Language identification for monolingual and mixed-language texts.

Each language is a distribution over hashed character n-grams, and a word's likelihood is computed from its n-grams.
A text is modeled as a mixture in which each word is drawn from one language; see `mixtures` for inference details.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.llm import mixtures
from hemalake.llm.arrays import (
    WordBatch,
    to_list_array,
    code_points,
    list_parent_indices,
    splitmix64_mix,
    rolling_hashes,
)
from hemalake.llm.documents import (
    batch_function,
    map_partitions,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
NGRAM_SIZES = (1, 2, 3, 4)
MAX_LANGUAGES = 4096
# Total cell budget across all languages, which caps the broadcast model at 64 MiB.
MODEL_CELLS = 2**24
MAX_BUCKETS = 2**18
# Probability mass that each language spreads uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# Probability that a word is a name or a loanword from any language. Limits the influence of a single word.
BACKGROUND_WEIGHT = 0.01

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors (share of training texts) and n-gram log probabilities per language, in code point order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a likelihood matrix of shape (n_languages, n_words), up to a scale factor per word."""
        word_idx, buckets = ngram_buckets(words, self.log_probabilities.shape[1])
        log_likelihoods = np.array(
            [
                np.bincount(word_idx, row.take(buckets), len(words))
                for row in self.log_probabilities
            ]
        )
        # Each n-gram size covers the whole word, so average over sizes to avoid overcounting the evidence.
        likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / len(NGRAM_SIZES)
        )
        return (
            1 - BACKGROUND_WEIGHT
        ) * likelihoods + BACKGROUND_WEIGHT * likelihoods.mean(axis=0)


def fit_language_model(labeled_docs: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. N-gram counts are aggregated per partition before the shuffle.

    Rows with a null ``lang`` are ignored, duplicate rows are all counted, and languages whose texts contain no
    letters are excluded. Empty input gives a model with no languages.
    """
    train_df = labeled_docs.select(
        text_or_empty(), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    docs_per_lang = dict(
        sorted(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(docs_per_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, so it cannot name languages."
        )
    labels = pa.array(docs_per_lang, pa.string())
    n_buckets = min(MAX_BUCKETS, MODEL_CELLS // max(1, len(labels)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(len(labels) * n_buckets, np.int64)
        for batch in batches:
            words = WordBatch.matching(batch["text"], LETTER_RUN)
            lang_idx = np.repeat(
                pc.index_in(batch["lang"], labels).to_numpy(), words.counts
            )
            pairs, pair_counts = np.unique(
                words.codes.astype(np.int64) * len(labels) + lang_idx,
                return_counts=True,
            )
            pair_idx, buckets = ngram_buckets(
                words.distinct.take(pairs // len(labels)), n_buckets
            )
            np.add.at(
                cell_counts,
                (pairs % len(labels))[pair_idx] * n_buckets + buckets,
                pair_counts[pair_idx],
            )
        nonzero_idx = np.flatnonzero(cell_counts)
        yield from pa.table(
            {"cell": nonzero_idx, "n": cell_counts[nonzero_idx]}
        ).to_batches(2**16)

    totals = (
        map_partitions(train_df, count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(labels), n_buckets))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    has_ngrams = counts.any(axis=1)
    counts = counts[has_ngrams]
    doc_counts = np.fromiter(docs_per_lang.values(), float)[has_ngrams]
    probabilities = (1 - SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / n_buckets
    languages = tuple(labels.filter(has_ngrams).to_pylist())
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(probabilities).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, using only the ``text`` column. No shuffle is required.

    ``languages`` lists each selected ``lang`` with its ``share`` of the words, sorted by descending share with ties
    in code point order. ``lang_pred`` is the first entry. ``score`` is its share times the probability that the
    text's best single language is in the list, so it is low for mixed-language texts and short, ambiguous ones.

    A language is selected if it raises the log-likelihood by more than ``penalty`` times the log of the word
    count, plus its negative log prior.

    Null texts and texts without letters get ``und``, a score of 0 and an empty list, as do all texts if the model
    has no languages. Texts are never truncated. Duplicate rows are preserved, existing columns with an output
    column's name are overwritten, and empty input gives empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, model.log_probabilities)
    )

    def predict_batch(texts: pa.Array) -> tuple:
        local_model = LanguageModel(*model_broadcast.value)
        shares, confidence = _estimate_language_shares(texts, local_model, penalty)
        row_idx, lang_idx = np.nonzero(shares.T)
        lang_idx = lang_idx[np.lexsort((-shares[lang_idx, row_idx], row_idx))]
        detected = {
            "lang": pa.array(local_model.languages, pa.string()).take(lang_idx),
            "share": shares[lang_idx, row_idx],
        }
        # Prepend a row of zeros so argmax selects UNDETERMINED only when no language was detected.
        pred_idx = np.vstack([np.zeros(len(texts)), shares]).argmax(axis=0)
        return (
            pa.array([UNDETERMINED, *local_model.languages]).take(pred_idx),
            shares.max(axis=0, initial=0) * confidence,
            to_list_array(
                pa.record_batch(detected).to_struct_array(),
                np.count_nonzero(shares, axis=0),
            ),
        )

    return with_struct_fields(
        docs,
        batch_function(docs.sparkSession, lambda: predict_batch, _RESULT_SCHEMA)(
            text_or_empty()
        ),
    )


def ngram_buckets(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram. Words are lowercased and space-padded on both sides."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    characters = code_points(padded.to_numpy(zero_copy_only=False))
    char_to_word = list_parent_indices(pc.utf8_length(padded).to_numpy())
    word_idx, hashes = [], []
    for size in NGRAM_SIZES:
        end_word_idx = char_to_word[size - 1 :]
        within_word = end_word_idx == char_to_word[: len(end_word_idx)]
        word_idx.append(end_word_idx[within_word])
        hashes.append(rolling_hashes(characters, size)[within_word])
    buckets = (splitmix64_mix(np.concatenate(hashes)) >> 32) * np.uint64(
        n_buckets
    ) >> 32
    return np.concatenate(word_idx), buckets.view(np.int64)


def _estimate_language_shares(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares and the probability that its best single language was selected."""
    words = WordBatch.matching(texts, LETTER_RUN)
    shares = np.zeros((len(model.languages), len(texts)))
    confidence = np.zeros(len(texts))
    if model.languages and len(words.codes):
        has_words = words.counts > 0
        likelihoods = model.word_likelihoods(words.distinct).take(words.codes, axis=1)
        counts = words.counts[has_words]
        log_priors = model.log_priors[:, None]
        shares[:, has_words] = mixtures.select_shares(
            likelihoods, counts, penalty * np.log(counts) - log_priors
        )
        monolingual_scores = (
            mixtures.sum_per_text(np.log(likelihoods), counts) + log_priors
        )
        odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
        confidence[has_words] = (odds * (shares[:, has_words] > 0)).sum(
            axis=0
        ) / odds.sum(axis=0)
    return shares.round(9), confidence.round(9)
