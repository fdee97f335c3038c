"""Tests for BPE encoding and decoding against rank-based merging and the ``tokenizers`` library."""

import hashlib
import json
import os
import random
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wardhouse.llm import backtracking, bpe
from wardhouse.llm.backtracking import BacktrackingEncoder
from wardhouse.llm.bpe import TextEncoder, TokenDecoder, decode_tokens, encode_texts
from wardhouse.llm.jobs import document_tokens, read_table, resolve_tokenizer_path

# Synthetic fragments that cover tokenizer edge cases.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u2003\u200b\x00\x7f\xad",
    *[
        "It's",
        "'LL",
        "İ",
        "ΟΔΟΣ",
        "e\u0301",
        "\u0301",
        "ß",
        "Ⱥ",
        "½",
        "1234",
        "😀",
        "漢字",
        "a",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "</w>",
        "!!!",
        "  ",
        "the",
    ],
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_backtracking_matches_rank_based_merging_for_random_vocabularies():
    rng = random.Random(0)
    for _ in range(150):
        vocab, merges = list("ab"), []
        while len(merges) < 14:
            left, right = rng.choices(
                vocab, [1 / len(token) ** 2 for token in vocab], k=2
            )
            if left + right not in vocab:
                vocab.append(left + right)
                merges.append((left, right))
        encoder = BacktrackingEncoder(
            {token: i for i, token in enumerate(vocab)}, merges
        )
        for _ in range(30):
            word = "".join(rng.choices(vocab, k=rng.randrange(8)))
            assert [
                vocab[token_id] for token_id in encoder.encode(word)
            ] == apply_bpe_merges(word, merges)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(backtracking, "MAX_REMEMBERED_PAIRS", 100)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        f"A{chr(codepoint)}b {chr(codepoint) * 2}1" for codepoint in range(0x3000)
    ]
    texts += [
        " ".join(
            f"a{chr(codepoint)}" for codepoint in range(0xE000, sys.maxunicode, 37)
        )
    ]
    texts += ["".join(texts[:3000]), "".join(filter(str.isascii, texts[:3000])) * 9]
    texts += ["a" * 50_000, "".join(rng.choices("aeinrst", k=50_000))]
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = TextEncoder(tokenizer_config).encode_all(pa.array(texts).cast(pa.binary()))
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert TokenDecoder(tokenizer_config).decode_all(ids).to_pylist() == decoded


def test_edge_case_rows_round_trip(spark):
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (1, None),
        (2, ""),
        (None, "".join(FRAGMENTS)),
        *[(3, " long  text\n" * 99_999)] * 2,
    ]
    input_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS token_ids"
    )
    decoded_df = decode_tokens(encode_texts(input_df, byte_bpe_path), byte_bpe_path)
    assert all(
        decoded == (text or "")
        for text, decoded in collect_sorted_rows(decoded_df, "text", "decoded")
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert encode_texts(documents(spark, []), byte_bpe_path).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [-1, 320, None, 10**6, 321]), (3, [])]
    input_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    decoded = collect_sorted_rows(
        decode_tokens(input_df, resolve_tokenizer_path()), "doc_id", "decoded"
    )
    assert decoded == [(1, ""), (2, "a</w> b</w>"), (3, "")]


def test_job_digests_match_reference_tokenizer(spark, samples):
    data_dir = str(samples / "sf0.001")
    reference = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(document_tokens(spark, data_dir)) == expected
