"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A text is split by a pattern and each piece is encoded by itself. The encoding
of every prefix of a piece ends in exactly one token, and without that token it
is the encoding of a shorter prefix. So one number per byte, the last token of
the prefix that ends there, holds the encodings of all prefixes. The last token
at a position is the one token ending there that stays apart from the last token
before it. Following the numbers back from the end gives the piece's tokens.

Appending continues the numbers where they end. After an edit, the pieces before
it stay, and so do those after the first boundary that old and new text share.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import blocks, read_corpus

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters beyond the end of a piece that the pattern may have looked at.
LOOKAHEAD = 2
# Characters of text that a task splits into pieces at once.
BLOCK_CHARS = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes with one vocabulary. ``remembered`` bounds the entries kept for reuse."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 600_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(pattern)
        self.remembered = remembered
        self.made_of: dict[bytes, tuple[bytes, bytes]] = {}
        self.apart: dict[bytes, dict[bytes, bool]] = {}
        self.pairs = 0
        self.pieces: dict[str, bytes] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        made_of = self.made_of.get(token)
        if made_of is None:
            parts = [bytes([b]) for b in token]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if max(self.ranks.get(part, 1 << 62) for part in parts) > self.ranks[token]:
                raise ValueError(f"{token!r} is not a merge of two earlier tokens")
            made_of = self.made_of[token] = (parts[0], parts[1])
        return made_of

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens, lowest rank first, ends with just these two.

        The merges are undone, the last one first. What then touches between the
        two must not merge earlier than the merge that was undone.
        """
        ranks, before = self.ranks, 1 << 62
        while True:
            if ranks.get(left + right, before) < before:
                return False
            if ranks[left] > ranks[right] and len(left) > 1:
                before, left = ranks[left], self.halves(left)[1]
            elif len(right) > 1:
                # Of two equal merges the one further left comes first.
                before, right = ranks[right] + 1, self.halves(right)[0]
            elif len(left) > 1:
                before, left = ranks[left], self.halves(left)[1]
            else:
                return True

    def extend_prefixes(self, piece: bytes, last: list[bytes]) -> list[bytes]:
        """Continue ``last``, the last token of each prefix of ``piece``, to the end of the piece."""
        ranks, longest = self.ranks, self.longest
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = piece[start:end]
                if token not in ranks:
                    continue
                if not start:
                    break
                known = self.apart.get(before := last[start - 1])
                if known is None:
                    known = self.apart[before] = {}
                fits = known.get(token)
                if fits is None:
                    fits = known[token] = self.stay_apart(before, token)
                    self.pairs += 1
                if fits:
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {piece[end - 1 : end]!r}")
            last.append(token)
        return last

    def follow_back(self, piece: bytes, last: list[bytes]) -> bytes:
        """The tokens of ``piece``, whose prefixes end in ``last``, as int32. A piece that is a token is that token."""
        if piece in self.packed:
            return self.packed[piece]
        ids, end = [], len(piece)
        while end:
            ids.append(self.packed[last[end - 1]])
            end -= len(last[end - 1])
        ids.reverse()
        return b"".join(ids)

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each continues the prefixes it shares with the one before."""
        before, last = b"", []
        for piece in sorted(pieces):
            data, shared = piece.encode(), 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            self.pieces[piece] = self.follow_back(data, self.extend_prefixes(data, last))
            before = data

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text. What is held grows with the texts given at once."""
        if len(self.pieces) > self.remembered:
            self.pieces.clear()
        if self.pairs > self.remembered:
            self.apart.clear()
            self.pairs = 0
        split, known = [self.split.findall(text) for text in texts], self.pieces
        self.learn({piece for pieces in split for piece in pieces if piece not in known})
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of tokens; they need not form whole characters."""
        return b"".join(map(self.tokens.__getitem__, ids))

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token at the position of its rank; NULL at numbers that are no rank."""
        return pa.array(map(self.tokens.get, range(max(self.tokens, default=-1) + 1)), pa.binary())

    def decode_rows(self, rows: pa.Array) -> pa.Array:
        """The bytes of each list of tokens, all lists at once; a NULL list gives no bytes."""
        tokens = self.token_bytes.take(rows.flatten())
        if tokens.null_count:
            raise KeyError("a token is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_numpy()], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), b"")


class EncodedText:
    """A text with its pieces and their tokens, kept exact under appends and edits."""

    def __init__(self, codec: BytePairCodec, text: str = ""):
        self.codec, self.text, self.ends, self.ids = codec, "", [], []
        self.last: list[bytes] = []  # the last token of each prefix of the last piece
        self.append(text)

    def tokens(self) -> list[int]:
        return np.frombuffer(b"".join(self.ids), np.int32).tolist()

    def append(self, more: str) -> None:
        """Add text at the end. If the last piece only grows, its prefixes are continued."""
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``; encode only pieces near them."""
        old_text, old_ends, old_ids, old_last = self.text, self.ends, self.ids, self.last
        self.text = old_text[:start] + new + old_text[end:]
        shift = len(self.text) - len(old_text)
        first = next((i for i, e in enumerate(old_ends) if e > start - LOOKAHEAD - 1), len(old_ends))
        at = old_ends[first - 1] if first else 0
        old_start = old_ends[-2] if len(old_ends) > 1 else 0
        self.ends, self.ids = old_ends[:first], old_ids[:first]
        after = {e + shift: i for i, e in enumerate(old_ends) if e >= end}
        for match in self.codec.split.finditer(self.text, at):
            piece = match.group().encode()
            known: list[bytes] = []
            if match.start() == old_start and piece.startswith(old_text[old_start:].encode()):
                known = old_last
            self.last = self.codec.extend_prefixes(piece, list(known))
            self.ends.append(match.end())
            self.ids.append(self.codec.follow_back(piece, self.last))
            if match.end() >= start + len(new) and match.end() in after:
                rest = after[match.end()] + 1
                if rest < len(old_ends):
                    self.ends += [e + shift for e in old_ends[rest:]]
                    self.ids += old_ids[rest:]
                    self.last = old_last
                return


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, pattern: str) -> BytePairCodec:
    """One codec per Python worker, so that what it remembers serves all its tasks."""
    lines = map(bytes.split, vocabulary.splitlines())
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole text as array<int>; a NULL or empty text has none.

    The rank file is read here and sent to the tasks; it has the size of a
    vocabulary, whatever the size of the corpus. Special tokens are plain text.
    """
    with open(ranks_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, texts, rows = _codec(sent.value, pattern), [t or "" for t in texts.to_pylist()], []
        for start, end in blocks(texts, BLOCK_CHARS):
            rows += codec.encode(texts[start:end])
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.empty(0, np.int32))

    return docs.withColumn("ids", encode(F.col(text)))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its tokens as binary; NULL tokens give no bytes."""
    with open(ranks_path, "rb") as file:
        sent = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return _codec(sent.value, SPLIT_PATTERN).decode_rows(rows)

    return encoded.withColumn("decoded", decode(F.col(ids)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the tokens and of the bytes they decode to."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
