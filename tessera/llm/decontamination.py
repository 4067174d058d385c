"""Finding passages of evaluation benchmarks in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer words is one window. A document contains a window if all of the
window's shingles stand in it in order, so it must contain the rarest one.
The join therefore has one key per window: its shingle with the smallest count
in the corpus. A document that has the key at some position can hold the window
at one place only; if that place lies within the document, the words are
compared exactly.

The benchmark is taken in blocks of bounded size, each sent to all tasks and
matched against every document, so its size has no limit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

# ASCII bytes to themselves for words (0-9, a-z and all bytes of other scripts), A-Z to a-z, the rest to spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])
HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])

Words = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for NULL."""
    return (text or "").encode().translate(WORD_BYTES).split()


def shingles(words: Iterable[bytes], size: int) -> Iterator[Words]:
    return zip(*(words[i:] for i in range(size)))


class WindowIndex:
    """The windows of a block of benchmark items, found by their rarest shingle."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, shingle: int):
        self.items: dict[Words, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for found in shingles(words, size) if size else ():
                self.items[found].add(item_id)
        self.shingle = shingle
        self.keys: dict[int, dict[Words, list[tuple[Words, int]]]] = {}

    def shingles_by_size(self) -> dict[int, set[Words]]:
        """All shingles of the windows; a window shorter than a shingle is its own."""
        found: dict[int, set[Words]] = defaultdict(set)
        for window in self.items:
            size = min(self.shingle, len(window))
            found[size].update(shingles(window, size))
        return found

    def file_by_rarity(self, counts: dict[Words, int]) -> None:
        """Choose the key of each window: its shingle with the smallest count, then the smallest in order."""
        keys: dict[int, dict[Words, list[tuple[Words, int]]]] = defaultdict(lambda: defaultdict(list))
        for window in self.items:
            size = min(self.shingle, len(window))
            rarest, at = min((counts.get(s, 0), s, i) for i, s in enumerate(shingles(window, size)))[1:]
            keys[size][rarest].append((window, at))
        self.keys = {size: dict(filed) for size, filed in keys.items()}

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The spans of words that windows cover, and the items these windows belong to."""
        spans, items = [], set()
        for size, filed in self.keys.items():
            for i, key in enumerate(shingles(words, size)):
                for window, at in filed.get(key, ()):
                    start, end = i - at, i - at + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        spans.append((start, end))
                        items |= self.items[window]
        return spans, items


def joined_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def shingle_counts(texts: DataFrame, wanted: dict[int, set[Words]]) -> dict[Words, int]:
    """How often each of the wanted shingles occurs in the one text column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Words] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                for size, some in wanted.items():
                    counts.update(filter(some.__contains__, shingles(words, size)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([b" ".join(s) for s in counts], pa.binary()), pa.array(counts.values(), pa.int64())],
            names=["shingle", "n"],
        )

    totals = texts.mapInArrow(count, "shingle binary, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {tuple(bytes(row.shingle).split(b" ")): row.n for row in totals.toLocalIterator()}


def benchmark_blocks(
    benchmark: DataFrame, item_id: str, text: str, block_bytes: int
) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_bytes`` of text, read one block at a time."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        mine = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(row.item, row.text) for row in mine.toLocalIterator()]


def passage_search(sent: Broadcast):
    """A function of (text, earlier passages) that adds the passages found with the index in ``sent``."""

    @F.arrow_udf(HITS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for text, before in zip(texts, earlier):
            words, before = words_of(text.as_py()), before.as_py() or {"spans": [], "items": []}
            spans, items = sent.value.hits(words)
            spans = joined_spans(spans + [(s["start"], s["end"]) for s in before["spans"]])
            found.append({
                "n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                "items": sorted((items - {None}).union(before["items"])),
            })
        return pa.array(found, HITS_ARROW)

    return search


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3, block_bytes: int = 16_000_000,
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``docs`` with the struct ``passages``: n_words, the spans of words found in the benchmark, and the items.

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z
    in lower case. ``spans`` are word positions (start, end exclusive) in order,
    disjoint and apart; ``items`` are distinct ids as strings, sorted.

    NULL and empty texts have no words and match nothing, on either side. Equal
    items are all reported. An item with a NULL id marks its words but is not listed.
    """
    rows = masked(docs).withColumn("passages", F.lit(None).cast(HITS))
    texts = docs.select(F.col(text).cast("string"))
    blocks = 0
    for items in benchmark_blocks(benchmark, item_id, item_text, block_bytes):
        index = WindowIndex(items, window, shingle)
        index.file_by_rarity(shingle_counts(texts, index.shingles_by_size()) if index.items else {})
        search = passage_search(docs.sparkSession.sparkContext.broadcast(index))
        if blocks:
            rows = stored(rows, "benchmark-passages")
        rows = rows.withColumn("passages", search(F.col(masked_name(docs, text)), "passages"))
        blocks += 1
    return rows.select(*unmasked(docs, {"passages": F.col("passages")}))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those that lie in a benchmark passage, and the items found."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_corpus(spark, root, "benchmark")).select("doc_id", "passages.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
