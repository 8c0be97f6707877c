"""Brute-force reference implementations of the text operators in pure Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_near_duplicates(
    texts: Sequence[str | None], shingle_size: int, min_jaccard_pct: int
) -> list[tuple[int, int, int]]:
    """Compare all pairs and return (shingle count, lowest index in its connected component, degree) per text."""
    shingle_sets, labels, degrees = (
        [shingles(text, shingle_size) for text in texts],
        list(range(len(texts))),
        Counter(),
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= min_jaccard_pct * (
            len(left) + len(right) - n_shared
        ):
            degrees.update((i, j))
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingle_sets[doc_id]), label, degrees[doc_id])
        for doc_id, label in enumerate(labels)
    ]


def remove_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove byte windows that repeat in the corpus and return (removed spans, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in encoded
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def remove_shared_lines(
    texts: Sequence[str | None], min_length: int, min_documents: int, select_canonical
) -> list[tuple]:
    """Deduplicate lines across documents and return (remaining text, line count, dropped line count) per text."""
    doc_lines = [
        [
            (line, ascii_lower(line).strip(WHITE_SPACE))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: select_canonical(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    deduplicated = [
        [line for line, key in lines if canonical_ids.get(key, doc_id) == doc_id]
        for doc_id, lines in enumerate(doc_lines)
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(doc_lines, deduplicated, strict=True)
    ]


def compute_text_metrics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a failure flag."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def max_window_entropy(text: str, window_size: int) -> float:
    histograms = (
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    )
    return max(
        -sum(
            count / window_size * math.log2(count / window_size) for count in histogram
        )
        for histogram in histograms
    )


def word_scores(
    train_texts: Sequence[str | None], texts: Sequence[str | None]
) -> list[tuple[int, int, float]]:
    """Return (token count, in-vocabulary count, log10 probability) per text. None is the end-of-text token."""
    counts = Counter(
        token for text in train_texts for token in [*words(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_text = (
        [counts[token] for token in [*words(ascii_lower(text)), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


def enumerate_segmentations(
    data: bytes, piece_probs: Mapping[bytes, float]
) -> list[tuple[list[bytes], float]]:
    """Return every segmentation of ``data`` with the product of its piece probabilities."""
    if not data:
        return [([], 1.0)]
    prefixes = (
        data[:end] for end in range(1, len(data) + 1) if data[:end] in piece_probs
    )
    return [
        ([prefix, *rest], piece_probs[prefix] * rest_prob)
        for prefix in prefixes
        for rest, rest_prob in enumerate_segmentations(data[len(prefix) :], piece_probs)
    ]


def find_shared_passages(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the word spans covered by n-grams that also occur in another text."""
    tokenized = [tuple(words(ascii_lower(text))) for text in texts]
    doc_freqs = Counter(
        ngram
        for tokens in tokenized
        for ngram in {tokens[i : i + window_size] for i in range(len(tokens))}
    )
    results = []
    for tokens in tokenized:
        shared_mask = bytearray(len(tokens))
        for i in range(len(tokens) - window_size + 1):
            if doc_freqs[tokens[i : i + window_size]] > 1:
                shared_mask[i : i + window_size] = b"x" * window_size
        results.append([match.span() for match in re.finditer(b"x+", shared_mask)])
    return results
