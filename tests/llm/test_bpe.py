"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from hemalake.llm import arrays, bpe, queries
from hemalake.llm.documents import BATCH_BYTES_SETTING
from hemalake.runtime import create_small_dataframe
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    read_document_texts,
)

PATH = queries.tokenizer_path(queries.BPE_FILE)


def encode_with_reference_tokenizer(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_edge_case_texts_match_reference_and_round_trip(spark, configure, monkeypatch):
    configure(BATCH_BYTES_SETTING, "4096")
    monkeypatch.setattr(arrays, "REMEMBERED_WORDS", 50)
    rng = random.Random(11)
    fragments = [
        "the",
        "re",
        "a",
        "aa",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\t",
        "0",
        "00",
        ".",
        "-",
        "=",
        "é",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += [
        character * length
        for character in "a0 -=.\n中"
        for length in (2, 3, 7, 65, 129, 1001)
    ]
    # Sample letters, numbers and unassigned code points across Unicode versions, each followed by a contraction.
    characters = [
        chr(code) for code in (*range(1, 0xD800, 7), *range(0xE000, 0x34000, 11))
    ]
    texts += [
        "'s1".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]

    vocabulary = bpe.read_vocabulary(PATH)
    result_df = bpe.decode_tokens(
        bpe.encode_texts(create_documents_df(spark, texts), vocabulary), vocabulary
    )
    ids, decoded = zip(
        *collect_by_doc_id(result_df, "token_ids", "decoded_text"), strict=True
    )
    assert list(ids) == encode_with_reference_tokenizer(PATH, texts)
    assert list(decoded) == [text or "" for text in texts]


def test_never_emits_tokens_unreachable_by_merges(spark, tmp_path):
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("aa", "a"),
        ("bc", "bc"),
        ("c", "ab"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    texts = [
        "abc",
        *("".join(random.Random(seed).choices("abc", k=25)) for seed in range(200)),
    ]
    actual = collect_by_doc_id(
        bpe.encode_texts(create_documents_df(spark, texts), bpe.read_vocabulary(path)),
        "token_ids",
    )
    assert actual == encode_with_reference_tokenizer(path, texts)


def test_decoding_arbitrary_ids_matches_reference(spark):
    id_lists = [
        random.Random(seed).choices(range(300), k=12) + [50256, 60000]
        for seed in range(100)
    ]
    df = create_small_dataframe(
        spark,
        enumerate([*id_lists, None, [64, None, -1, 65]]),
        "doc_id bigint, token_ids array<int>",
    )
    expected = Tokenizer.from_file(PATH).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert collect_by_doc_id(
        bpe.decode_tokens(df, bpe.read_vocabulary(PATH)), "decoded_text"
    ) == [*expected, "", "ab"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.read_vocabulary(queries.tokenizer_path("word_bpe_49k.json"))


def test_query_hashes_token_ids_and_decoded_text(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    encoded = zip(encode_with_reference_tokenizer(PATH, texts), texts, strict=True)
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in encoded
    ]
    assert (
        collect_by_doc_id(
            queries.bpe_round_trip(spark, medium_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_ascii_encoding_matches_reference_with_few_token_pair_checks(monkeypatch):
    vocabulary = bpe.read_vocabulary(PATH)
    checked_pairs = []
    original_stay_apart = bpe.Vocabulary.stay_apart
    monkeypatch.setattr(
        bpe.Vocabulary,
        "stay_apart",
        lambda self, *pair: checked_pairs.append(pair)
        or original_stay_apart(self, *pair),
    )
    encode = bpe._Encoder(vocabulary)
    rng = random.Random(4)
    assert (
        encode(pa.array([" there"]))[0].to_pylist()
        == encode_with_reference_tokenizer(PATH, [" there"])
        and not checked_pairs
    )
    fragments = [
        *map(chr, range(128)),
        *"     '''",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    assert encode(pa.array(texts))[0].to_pylist() == encode_with_reference_tokenizer(
        PATH, texts
    )
