"""Byte-level BPE encoding and decoding. The encoder traverses a trie of the distinct words.

Removing the last token of an encoding gives the encoding of the remaining prefix. Each prefix's encoding is
therefore determined by its last token: the only suffix that is a token and would not merge with the preceding
token. A depth-first traversal tracks these tokens along the current path, so common prefixes are encoded only once.
"""

from __future__ import annotations

import array
import itertools
import json
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from hemalake.llm.arrays import to_list_array, code_points, list_offsets, memoize_words
from hemalake.llm.documents import batch_function, text_or_empty, with_struct_fields

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Equivalent pattern for ASCII text, which the standard library's regex engine splits faster.
ASCII_WORD_PATTERN = r"(?a) [A-Za-z]+|[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
MAX_CACHED_PAIRS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens by id, merge ranks, the merge that produces each token, and special tokens."""

    tokens: list[bytes]
    ranks: dict[tuple[int, int], int]
    made_by: dict[int, tuple[int, int, int]]
    special: dict[str, int]
    reachable: dict[bytes, int] = field(default_factory=dict)

    def stay_apart(self, left: int, right: int, before_rank: float = math.inf) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse rank order, checking at each step that the pair at the boundary has no merge
        that would have applied earlier. When two merges have the same rank, the leftmost applies first.
        """
        while self.ranks.get((left, right), math.inf) >= before_rank:
            left_rank, _, left_suffix = self.made_by.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self.made_by.get(right, (-1, right, right))
            if left_rank > right_rank:
                before_rank, left = left_rank, left_suffix
            elif right_rank >= 0:
                before_rank, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def read_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE tokenizer from a local file in the JSON format of the tokenizers library."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    unprintable = (value for value in range(256) if value not in PRINTABLE_BYTES)
    char_to_byte = {chr(value): value for value in PRINTABLE_BYTES} | {
        chr(256 + n): value for n, value in enumerate(unprintable)
    }
    ids = spec["model"]["vocab"]
    special = {added["content"]: added["id"] for added in spec["added_tokens"]}
    id_to_bytes = {
        token: bytes(map(char_to_byte.get, name))
        for name, token in ids.items()
        if name not in special
    }
    id_to_bytes |= {token: name.encode() for name, token in special.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    vocabulary = Vocabulary(
        tokens=[id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        },
        made_by={},
        special=special,
    )
    byte_tokens = {ids[name] for name in char_to_byte}
    reachable = set(byte_tokens)
    for rank, (left_name, right_name) in enumerate(merges):
        token, *parts = ids[left_name + right_name], ids[left_name], ids[right_name]
        if token in vocabulary.made_by or not all(
            part in byte_tokens or part in vocabulary.made_by for part in parts
        ):
            raise ValueError(
                f"The merges of {path} do not make each token once, from earlier tokens"
            )
        vocabulary.made_by[token] = (rank, *parts)
        if reachable.issuperset(parts) and vocabulary.stay_apart(
            *parts, before_rank=rank
        ):
            reachable.add(token)
    vocabulary.reachable.update({id_to_bytes[token]: token for token in reachable})
    return vocabulary


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null or empty text produces an empty array.

    Special tokens that appear in the text are mapped to their ids, but none are inserted. No truncation or
    padding is applied, regardless of text length.

    Duplicate rows are preserved, an existing ``token_ids`` column is overwritten, and empty input produces
    empty output.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    encode_udf = batch_function(
        docs_df.sparkSession,
        lambda: _Encoder(Vocabulary(**broadcast_vocab.value)),
        "token_ids array<int>",
    )
    return with_struct_fields(docs_df, encode_udf(text_or_empty()))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded_text`` column.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    Arrays are never truncated.

    Duplicate rows are preserved, an existing ``decoded_text`` column is overwritten, and empty input produces
    empty output.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.tokens, pa.binary())
    )

    def decode(id_lists: pa.ListArray) -> tuple:
        tokens = broadcast_tokens.value
        ids = id_lists.flatten()
        is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_bytes = tokens.take(pc.if_else(is_valid, ids, None)).fill_null(b"")
        texts = pc.binary_join(
            to_list_array(
                token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return ([text.decode(errors="replace") for text in texts.to_pylist()],)

    decode_udf = batch_function(df.sparkSession, lambda: decode, "decoded_text string")
    return with_struct_fields(df, decode_udf(F.col("token_ids")))


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        added[key]
        for added in spec["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


class _Encoder:
    """Encodes the batches of one task, reusing bounded word and token pair caches across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.apart: dict[int, bool] = {}
        self.encodings_of = memoize_words(self._encode_words)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: pa.Array) -> tuple:
        words_by_text = list(self._split(texts.to_pylist()))
        encodings = self.encodings_of(
            list(itertools.chain.from_iterable(words_by_text))
        )
        bounds = itertools.pairwise(list_offsets(list(map(len, words_by_text))))
        ids = [
            np.frombuffer(b"".join(encodings[start:end]), np.intc)
            for start, end in bounds
        ]
        return (to_list_array(np.concatenate(ids), list(map(len, ids))),)

    def _split(self, texts: list[str]) -> Iterator[list[str]]:
        """Pre-tokenize each text into words and special tokens.

        Unicode versions disagree on whether recently added characters are letters, so texts with unassigned
        code points fall back to the tokenizers library.
        """
        codepoints = code_points(itertools.filterfalse(str.isascii, texts))
        non_ascii_chars = map(chr, np.unique(codepoints[codepoints > 0x7F]))
        unassigned = {
            character
            for character in non_ascii_chars
            if unicodedata.category(character) == "Cn"
        }
        find_words = regex.compile(WORD_PATTERN).findall
        find_ascii_words = re.compile(ASCII_WORD_PATTERN).findall
        for text in texts:
            if text.isascii():
                split = find_ascii_words
            else:
                split = (
                    _pretokenize_with_library
                    if unassigned and not unassigned.isdisjoint(text)
                    else find_words
                )
            parts = self.special_pattern.split(text)
            words = split(parts[0])
            for special, part in zip(parts[1::2], parts[2::2], strict=True):
                words += [special, *split(part)]
            yield words

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token ids packed as bytes.

        ``last_tokens[n]`` is the last token in the encoding of the first n bytes of the current trie path. Exactly
        one suffix is valid, so the most likely candidate is tried first: the previous token extended by one byte.
        """
        tokens = self.vocabulary.tokens
        special = self.vocabulary.special
        lookup_token = self.vocabulary.reachable.get
        is_valid_pair = self.vocabulary.stay_apart
        pair_cache, n_tokens = self.apart, len(tokens)
        yield from (
            (word, array.array("i", [special[word]]).tobytes())
            for word in special.keys() & words
        )
        last_tokens: list[int | None] = [None]
        for word, prefix_len in _traverse_trie(
            _build_trie(word.encode() for word in words if word not in special)
        ):
            del last_tokens[prefix_len + 1 :]
            start = prefix_len - len(tokens[last_tokens[-1]]) if prefix_len else 0
            for end in range(prefix_len + 1, len(word) + 1):
                scan_pos = end
                while True:
                    token = lookup_token(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        is_valid = pair_cache.get(
                            pair_key := last_tokens[start] * n_tokens + token
                        )
                        if is_valid is None:
                            is_valid = is_valid_pair(last_tokens[start], token)
                            if len(pair_cache) < MAX_CACHED_PAIRS:
                                pair_cache[pair_key] = is_valid
                        if is_valid:
                            break
                    start = scan_pos = scan_pos - 1
                last_tokens.append(token)
            reversed_ids, n_remaining = [], len(word)
            while n_remaining:
                reversed_ids.append(last_tokens[n_remaining])
                n_remaining -= len(tokens[last_tokens[n_remaining]])
            yield word.decode(), array.array("i", reversed_ids[::-1]).tobytes()


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of distinct words as nested dicts keyed by byte. A single-word subtree is stored as the word itself."""
    root: dict = {}
    for word in words:
        node, depth = root, 1
        while (child := node.setdefault(word[depth - 1 : depth], word)) is not word:
            if isinstance(child, bytes):
                child = node[word[depth - 1 : depth]] = {
                    child[depth : depth + 1]: child
                }
            node, depth = child, depth + 1
    return root


def _traverse_trie(trie: dict) -> Iterator[tuple[bytes, int]]:
    """Yield each word in depth-first order with the length of the prefix it shares with the previous word."""
    stack = [(0, child) for child in trie.values()]
    prefix_len = 0
    while stack:
        depth, node = stack.pop()
        prefix_len = min(prefix_len, depth)
        if isinstance(node, bytes):
            yield node, prefix_len
            prefix_len = depth
        else:
            stack += [(depth + 1, child) for child in node.values()]


def _pretokenize_with_library(text: str) -> list[str]:
    pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]
