"""A unigram language model over the pieces of an existing subword vocabulary.

A text is modelled as a sequence of pieces followed by an end token, and its probability is the sum over all
possible segmentations. No piece spans two words, so the sum factorizes into one lattice per word, and each
distinct word is scored once per task. Byte fallback ensures that every text has a finite score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.llm.arrays import WordBatch, memoize_words, sum_per_list
from hemalake.llm.documents import (
    batch_function,
    map_partitions,
    text_or_empty,
    with_struct_fields,
)
from hemalake.llm.lattice import WORD_END, WORD_START, Lattice, PieceTrie
from hemalake.llm.word_model import END_TOKEN, WordCounts

# The frequency of a piece with rank r is assumed to be proportional to 1 / (r + ZIPF_OFFSET).
ZIPF_OFFSET = 10


@dataclass(frozen=True)
class SubwordModel:
    """UTF-8 pieces and their normalized natural log probabilities. A leading space marks the start of a word."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    end_log_prob: float

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> SubwordModel:
        """Build a model by normalizing log weights. The end token and missing single bytes get the minimum weight."""
        min_score = min(scores.values())
        weights = {
            bytes([byte]): min_score for byte in range(256) if byte != ord(WORD_END)
        }
        weights |= {
            piece.encode(): score
            for piece, score in scores.items()
            if WORD_START not in piece.encode()[1:]
        }
        log_total = np.logaddexp.reduce([min_score, *weights.values()])
        return cls(
            tuple(weights),
            np.array(list(weights.values())) - log_total,
            min_score - log_total,
        )


def read_subword_model(path: str) -> SubwordModel:
    """Load pieces and scores from a local SentencePiece model file.

    Unigram models store scores as log probabilities. BPE models store negative ranks, which are converted to
    probabilities using Zipf's law.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_token_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(tokenizer))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    scores = np.array([tokenizer.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log(np.minimum(-scores, len(tokenizer)) + ZIPF_OFFSET)
    pieces = (tokenizer.id_to_piece(piece_id).replace("▁", " ") for piece_id in ids)
    return SubwordModel.from_scores(dict(zip(pieces, scores, strict=True)))


def fit_subword_model(
    prior: SubwordModel, counts: WordCounts, steps: int = 2
) -> SubwordModel:
    """Fit piece probabilities to a corpus by expectation maximization, keeping the vocabulary fixed.

    Each step is one pass over all distinct words. The prior has a total weight of one pseudocount per piece, so
    it is returned unchanged when there is no training text.
    """
    trie = PieceTrie.of(prior.pieces)
    n_pieces = len(prior.pieces)
    model = prior
    for _ in range(steps):
        piece_counts = n_pieces * np.exp(prior.log_probs) + _expected_piece_counts(
            counts, trie, model.log_probs
        )
        end_count = n_pieces * math.exp(prior.end_log_prob) + counts.n_texts
        log_total = math.log(piece_counts.sum() + end_count)
        model = replace(
            prior,
            log_probs=np.log(piece_counts) - log_total,
            end_log_prob=math.log(end_count) - log_total,
        )
    return model


def score_by_subwords(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``: the log10 probability of the text's ASCII-lowercased words followed by the end token.

    A null or empty text gets the score of the end token alone. No shuffle is required.

    Texts are never truncated. Duplicate rows are preserved, an existing ``score`` column is overwritten, and
    empty input produces empty output.
    """
    trie = PieceTrie.of(model.pieces)
    log_probs = model.log_probs
    end_log_prob = model.end_log_prob

    def marginalize(words: list[str]) -> Iterator[tuple[str, float]]:
        return zip(
            words,
            Lattice(pa.array(words, pa.string()), trie)
            .log_likelihoods(log_probs)
            .tolist(),
            strict=True,
        )

    def create_scorer() -> Callable:
        get_log_likelihoods = memoize_words(marginalize)

        def score_batch(texts: pa.Array) -> tuple:
            words = WordBatch.split(texts)
            log_likelihoods = np.array(
                get_log_likelihoods(words.distinct.to_numpy(False).tolist())
            )
            return (
                (
                    sum_per_list(log_likelihoods[words.codes], words.counts)
                    + end_log_prob
                )
                / math.log(10),
            )

        return score_batch

    score_udf = batch_function(docs.sparkSession, create_scorer, "score double")
    return with_struct_fields(docs, score_udf(text_or_empty()))


def _expected_piece_counts(
    counts: WordCounts, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            piece_counts += Lattice(batch["word"], trie).expected_uses(
                log_probs, batch["count"].to_numpy()
            )
        used_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": used_ids, "uses": piece_counts[used_ids]})

    partial_counts = map_partitions(
        counts.table.filter(F.col("word") != END_TOKEN),
        compute_partial_counts,
        "piece bigint, uses double",
    )
    total_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        total_counts["piece"].to_numpy(),
        total_counts["uses"].to_numpy(),
        len(log_probs),
    )
