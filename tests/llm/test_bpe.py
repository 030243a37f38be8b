from __future__ import annotations

import hashlib
import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import make_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from topicweir.llm.bpe.codec import decode_tokens, encode_texts
from topicweir.llm.bpe.trie import TrieEncoder, build_trie
from topicweir.llm.bpe.vocabulary import DEFAULT_FILE, Vocabulary
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import token_digests

TEXT_FRAGMENTS = [
    *"''   \n\ta1!=sté٣😀  \x1c\x85\U00010940",
    "re",
    "ll",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_corpus_encoding_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        )
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, library, vocabulary
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 30_000,
        " " * 5000,
        "word " * 250_000,
    ]
    texts.append("".join(chr(code_point) for code_point in range(0xE000, 0x32000, 7)))
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(1)
    id_sequences = [rng.choices(range(94, 256), k=6) for _ in range(500)]
    id_sequences += [None, [], [64, None, 50256, 60_000, -1, 65]]
    tokens_df = make_dataframe(
        spark, [(ids,) for ids in id_sequences], "token_ids array<int>"
    )
    for row in decode_tokens(tokens_df, vocabulary).collect():
        ids = [
            token_id for token_id in row.token_ids or [] if token_id not in (None, -1)
        ]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not decode_tokens(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).collect()


def test_trie_shares_nodes_for_common_prefixes():
    depths, labels, terminal_nodes = build_trie(
        pa.array([b"an", b"and", b"ant", b"bnt"])
    )
    assert (depths.tolist(), bytes(labels)) == ([1, 2, 3, 3, 1, 2, 3], b"andtbnt")
    assert terminal_nodes.tolist() == [1, 2, 3, 6]


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_rank_based_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([n]) for n in range(256)]
    merges = {}
    while len(merges) < 12:
        left, right = rng.choices([97, 98, *merges.values()], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges[left, right] = len(tokens)
            tokens.append(tokens[left] + tokens[right])

    def apply_merges(ids: list[int]) -> list[int]:
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        ]:
            token_id, position = min(candidates)
            ids[position : position + 2] = [token_id]
        return ids

    words = sorted(
        bytes(x) for n in range(1, 10) for x in itertools.product(b"ab", repeat=n)
    )
    encoder = TrieEncoder(
        Vocabulary(tokens, [(*pair, token_id) for pair, token_id in merges.items()], {})
    )
    assert encoder.encode(pa.array(words)).to_pylist() == [
        apply_merges(list(word)) for word in words
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
