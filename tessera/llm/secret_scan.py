"""Finding secrets in text, by their form and by the structure that they decode to.

Three kinds are found by form alone: values assigned to a telling name, access
key ids and long hexadecimal strings. Two more are reported only if they decode
to what they seem to be: tokens whose first part is a JSON header that names a
signature algorithm, and base64 or hexadecimal strings that hold a private key,
with every nested length in agreement.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import read_corpus

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "signed", "key"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
UPPER_HEX = re.compile(r"(?<![0-9A-Za-z])30[0-9A-F]{30,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# An encoded key starts with the bytes of a sequence, or with the name of the OpenSSH format.
ENCODED_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}")
KEY_START = re.compile(rb"0(?:[\0-\x7F]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\0\1]|openssh-key-v1\0", re.S)
# Its base64 may be broken into lines, which may be indented. In a quoted string the breaks may be escaped.
LINE_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
NEXT_LINE = re.compile(rf"{LINE_BREAK.pattern}([A-Za-z0-9+/]+)")

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
# No kind of private key has more parts than an RSA key.
MOST_PARTS = 9
OPENSSH_NAME = b"openssh-key-v1\0"


class EncodedBytes:
    """The bytes that base64 ``letters`` stand for from place ``first`` on, decoded only where they are read."""

    def __init__(self, letters: str, first: int) -> None:
        self.letters, self.first = letters, first

    def __len__(self) -> int:
        return (len(self.letters) - self.first) * 6 // 8

    def __getitem__(self, part: slice) -> bytes:
        start, end, _ = part.indices(len(self))
        group = self.letters[self.first + start // 3 * 4 : self.first + (end + 2) // 3 * 4]
        return base64.b64decode(group + "A" * (-len(group) % 4))[start % 3 :][: max(0, end - start)]


def der_element(data: bytes | EncodedBytes, at: int, end: int) -> tuple[int, int, int] | None:
    """The tag, start and end of the content of the DER element at ``at``; None if it goes beyond ``end``."""
    head = data[at : min(at + 6, end)]
    if len(head) < 2:
        return None
    tag, length, start = head[0], head[1], at + 2
    if length >= 128:
        size = length - 128
        length, start = int.from_bytes(head[2 : 2 + size], "big"), start + size
        if not 1 <= size <= 4 or length < 128:
            return None
    return (tag, start, start + length) if start + length <= end else None


def private_key_bytes(data: bytes | EncodedBytes) -> int:
    """How many bytes at the start of ``data`` are an encoded private key; 0 if they are none."""
    if data[: len(OPENSSH_NAME)] == OPENSSH_NAME:
        return _openssh_key_bytes(data)
    outer = der_element(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE:
        return 0
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = der_element(data, at, outer[2])
        if not inner or len(tags) == MOST_PARTS:
            return 0
        if not tags and (inner[2] != inner[1] + 1 or data[inner[1] : inner[2]] > b"\1"):
            return 0  # no version number
        tags.append(inner[0])
        at = inner[2]
    rsa = tags == [INTEGER] * 9
    dsa = tags == [INTEGER] * 6
    wrapped = tags[:3] == [INTEGER, SEQUENCE, OCTETS]
    curve = tags[:2] == [INTEGER, OCTETS]
    return outer[2] if rsa or dsa or wrapped or curve else 0


def _openssh_key_bytes(data: bytes | EncodedBytes) -> int:
    """The same for the OpenSSH format: three strings, a number of keys, and that many public and one private part."""
    number = lambda at: int.from_bytes(data[at : at + 4], "big")

    def skip(at: int, strings: int) -> int:
        for _ in range(strings):
            if at + 4 > len(data):
                return len(data) + 1
            at += 4 + number(at)
        return at

    at = skip(len(OPENSSH_NAME), 3)
    if at + 4 > len(data) or not 1 <= number(at) <= 16:
        return 0
    at = skip(at + 4, number(at) + 1)
    return at if at <= len(data) else 0


def _is_signed_header(part: str) -> bool:
    """Whether base64url text is a JSON object that names a signature algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


class EncodedLines:
    """Base64 broken into lines: all lines from ``start`` on, of which the first ends at ``end``.

    They are joined once, however many of them look like the start of a key.
    """

    def __init__(self, text: str, start: int, end: int) -> None:
        self.text, self.starts, self.places, lines = text, [start], [0], [text[start:end]]
        while line := NEXT_LINE.match(text, end):
            self.starts.append(line.start(1))
            self.places.append(self.places[-1] + len(lines[-1]))
            lines.append(line[1])
            end = line.end()
        self.letters, self.end = "".join(lines), end

    def key_end(self, start: int) -> int:
        """Where the private key ends that starts with the line at ``start``; 0 if there is none."""
        first = self.places[bisect_left(self.starts, start)]
        size = private_key_bytes(EncodedBytes(self.letters, first))
        if not size:
            return 0
        last = first + (size * 8 + 5) // 6 - 1
        line = bisect_right(self.places, last) - 1
        end = self.starts[line] + last - self.places[line] + 1
        while self.text.startswith("=", end) and size % 3:
            end += 1
            size += 1
        return end


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by kind as listed in KINDS."""
    spans, small = [], text.lower()
    if any(word in small for word in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    hexes = [m.span() for m in HEX.finditer(text)]
    spans += [(*span, "hex") for span in hexes]
    spans += [(*m.span(), "signed") for m in SIGNED.finditer(text) if _is_signed_header(m[1])]
    for start, end in hexes + [m.span() for m in UPPER_HEX.finditer(text)]:
        if size := private_key_bytes(bytes.fromhex(text[start : end - (end - start) % 2])):
            spans.append((start, start + 2 * size, "key"))
    at, lines = 0, None
    while m := ENCODED_KEY.search(text, at):
        at = m.end()
        if not KEY_START.match(base64.b64decode(m[0][:28])):
            continue
        if lines is None or m.start() >= lines.end:
            lines = EncodedLines(text, *m.span())
        if end := lines.key_end(m.start()):
            spans.append((m.start(), end, "key"))
            at = end
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()),
]))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of spans (start, end, kind) of each whole text, in order.

    Positions are code points and ``end`` is exclusive. A span of one kind may lie
    in a span of another. NULL and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t.as_py() or "") for t in texts]
        flat: Iterator = [span for spans in found for span in spans]
        offsets = [0]
        for spans in found:
            offsets.append(offsets[-1] + len(spans))
        columns = [pa.array([s[0] for s in flat], pa.int64()), pa.array([s[1] for s in flat], pa.int64()),
                   pa.array([s[2] for s in flat], pa.string())]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names=["start", "end", "kind"])
        )

    return docs.withColumn("secrets", scan(F.col(text)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each simple kind it holds, their digest, and all spans found."""
    found = scan_secrets(read_corpus(spark, root, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
