from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tessera.llm.byte_pairs import (
    SPLIT_PATTERN, BytePairCodec, EncodedText, decode_ids, encode_texts, read_ranks, vocabulary_path,
)

PARTS = ["ab", "'re", "'", " ", "  ", "\n", "é", "世界", "x1", "…", "\U0001F600", "the", "ing", "===", " ", "A"]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_encodes_as_expected_and_decodes_back(ranks, expected):
    rng, codec = random.Random(1), BytePairCodec(ranks, remembered=500)  # so few that entries are forgotten
    texts = ["", "a" * 5000, "aB" * 700 + " " * 900, *("".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(1500))]
    for start in range(0, len(texts), 50):
        some = texts[start : start + 50]
        for text, ids in zip(some, codec.encode(some)):
            assert ids.tolist() == expected(text)
            assert codec.decode(ids.tolist()) == text.encode()


def test_appends_and_edits_stay_exact(ranks, expected):
    rng, codec = random.Random(2), BytePairCodec(ranks)
    some = lambda n: "".join(rng.choices(PARTS, k=rng.randrange(n)))
    for _ in range(700):
        encoded = EncodedText(codec, some(30))
        encoded.append(some(4))
        assert encoded.tokens() == expected(encoded.text)
        start = rng.randrange(len(encoded.text) + 1)
        end = rng.randrange(start, len(encoded.text) + 1)
        encoded.replace(start, end, some(4))
        assert encoded.tokens() == expected(encoded.text)
        encoded.append(some(4))
        assert encoded.tokens() == expected(encoded.text)


def test_small_vocabulary():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258}
    codec = BytePairCodec(ranks)
    assert [ids.tolist() for ids in codec.encode(["abc bc xbcb", "abab"])] == [[258, 32, 257, 32, 120, 257, 98], [256, 256]]
    with pytest.raises(ValueError, match="lacks the byte"):
        BytePairCodec({b"a": 0}).encode(["ab"])


def test_decodes_many_rows_at_once():
    codec = BytePairCodec({bytes([b]): b for b in range(256)} | {b"ab": 300})
    rows = pa.array([[300, 99], None, [], [255], [300]], pa.list_(pa.int32()))
    assert codec.decode_rows(rows).to_pylist() == [b"abc", b"", b"", b"\xff", b"ab"]
    assert codec.decode_rows(rows[3:]).to_pylist() == [b"\xff", b"ab"]
    assert codec.decode_rows(rows[:0]).to_pylist() == []
    for unknown in (270, 301):
        with pytest.raises((KeyError, IndexError)):
            codec.decode_rows(pa.array([[unknown]], pa.list_(pa.int32())))


def test_odd_rows(ranks, expected, odd_docs):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(odd_docs, path), path).collect()
    assert len(rows) == 10
    for row in rows:
        assert row.ids == expected(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert decode_ids(encode_texts(odd_docs.limit(0), path), path).count() == 0
