"""How filters of a corpus act on each other: what each removes first, too late or alone.

For every part of the corpus and every filter the ids of failing documents are kept as
sorted lists, cut into ranges of ids so that no list outgrows a task. The documents that
a set of filters removes are the union of their lists, found by merging them; a list
skips ahead by galloping to where the next one goes on. Union sizes are summed over the
ranges, and their differences tell what a filter removes in any order of the filters.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from itertools import permutations
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

# Ids whose lists are merged together; the rows of one range lie in one task.
RANGE_BITS = 16
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
EFFECTS = T.ArrayType(T.StructType([
    T.StructField("filter_order", T.StringType()), T.StructField("step", T.IntegerType()),
    *[T.StructField(name, T.LongType()) for name in COUNTS],
]))
MARKS = ["good", "toxic"]


def gallop(ids: list[int], least: float, start: int) -> int:
    """The first position from ``start`` on whose id is ``least`` or more, sought in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < least:
        step *= 2
    return bisect_left(ids, least, min(start + step // 2, len(ids)), min(start + step + 1, len(ids)))


def merged(lists: list[list[int]]) -> list[int]:
    """The union of sorted lists without repeats, sorted."""
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapq.heapify(heads)
    union: list[int] = []
    while heads:
        head, k, at = heads[0]
        # Up to the smallest head of another list, ids can be taken in one go.
        others = min((h[0] for h in heads[1:3]), default=inf)
        end = gallop(lists[k], others, at + 1)
        union += lists[k][at + (bool(union) and union[-1] == head) : end]
        if end < len(lists[k]):
            heapq.heapreplace(heads, (lists[k][end], k, end))
        else:
            heapq.heappop(heads)
    return union


def union_sizes(failing: list[list[int]], marked: list[list[int]]) -> list[int]:
    """For every set of filters, as a bit mask, the size of the union of their lists.

    After these sizes follow, for each list in ``marked``, the sizes of the parts of the
    same unions that are marked.
    """
    sets = [[ids for k, ids in enumerate(failing) if mask >> k & 1] for mask in range(1 << len(failing))]
    sizes = [len(merged(lists)) for lists in sets]
    return sizes + [
        size + len(marks) - len(merged([*lists, marks])) for marks in marked for lists, size in zip(sets, sizes)
    ]


def order_effects(names: str, rows: int, sizes: list[int]) -> list[tuple]:
    """What each filter does at each step of every order, from the sizes of all unions (EFFECTS)."""
    masks, everything = 1 << len(names), (1 << len(names)) - 1
    removed, good, toxic = (sizes[k * masks : (k + 1) * masks] for k in range(3))
    steps, shapley = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            after = before | bit
            here = removed[after] - removed[before]
            shapley[name] += here
            steps.append((name, (
                "".join(order), step, rows - removed[after], here, removed[bit] - here,
                removed[everything] - removed[everything ^ bit], good[after] - good[before], toxic[after] - toxic[before],
            )))
            before = after
    return [(*effect, shapley[name]) for name, effect in steps]


def failing_lists(judged: DataFrame, filters: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """Sorted lists of row numbers: (part, range, rows, one list per filter, one per mark).

    ``filters`` and ``marks`` map a name to a condition on ``judged``; where it is NULL
    it does not hold. Rows get numbers of their own, so repeated or missing ids do no harm.
    """
    conditions = filters | marks
    rows = judged.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        *[condition.alias(f"is_{k}") for k, condition in enumerate(conditions.values())],
    )
    return rows.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sort_array(F.collect_list(F.when(F.col(f"is_{k}"), F.col("row")))).alias(n) for k, n in enumerate(conditions)],
    )


def audit_filters(lists: DataFrame, names: str) -> DataFrame:
    """Per part, order of the filters and step: the counts in COUNTS.

    ``lists`` is a result of ``failing_lists`` with a list per letter in ``names`` and the
    marks ``good`` and ``toxic``. ``removed`` are the rows that the step's filter removes
    there, ``redundant`` those it would have removed had an earlier one not, ``unique_fails``
    those that fail no other filter, and ``shapley`` what it removes in all orders together.
    A part appears with all its orders also if nothing fails; without rows there are no parts.
    The orders of n filters are n!, so keep these few.
    """
    sizes_of = F.udf(lambda failing, marked: union_sizes(failing, marked), "array<bigint>")
    effects_of = F.udf(lambda rows, sizes: order_effects(names, rows, sizes), EFFECTS)
    # Merging takes long for the size of the lists, so they are dealt to more tasks than their size asks for.
    # Outer generators, as others would first test their arrays, which computes these twice.
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = lists.repartition(tasks).select("part", "rows", sizes_of(F.array(*names), F.array(*MARKS)).alias("sizes"))
    summed = sized.select("part", "rows", F.posexplode_outer("sizes").alias("at", "size")).groupBy("part", "at").agg(
        F.sum("rows").alias("rows"), F.sum("size").alias("size")
    )
    parts = summed.groupBy("part", "rows").agg(F.sort_array(F.collect_list(F.struct("at", "size")))["size"].alias("sizes"))
    return parts.select("part", F.inline_outer(effects_of("rows", "sizes")))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without their text, and with ``copied``: whether a document with a smaller id has the same text.

    128 bits of hash stand for the text when documents meet. A NULL text equals an empty one.
    Of repeated ids none is smaller, and a NULL id is neither smaller nor larger than any.
    """
    whole = F.coalesce(F.col(masked_name(docs, text)), F.lit(""))
    rows = stored(masked(docs).withColumns({
        "id": F.col(masked_name(docs, doc_id)), "h1": F.xxhash64(whole), "h2": F.xxhash64(F.lit("text"), whole),
        masked_name(docs, text): F.lit(None).cast("string"),
    }), "audited-documents")
    # Stored, so that the join below can split a text with very many copies.
    first = stored(
        rows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("last > first").select("h1", "h2", "first"), "copied-texts",
    )
    copied = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return rows.join(first, ["h1", "h2"], "left").select(*unmasked(docs, {"copied": copied})).drop(text)


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """How five filters act on each other, per language of the documents.

    A: fewer than 100 words. B: under 80 different words in 100. C: over 10 capitals in 100
    characters. D: holds one of #$%&*|. E: copies the text of a document with a smaller id.
    """
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    judged = mark_copies(docs.select(
        "doc_id", "text", "lang", (F.size(words) < 100).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    ))
    labels = read_corpus(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = judged.join(labels, "doc_id", "left")
    filters = {name: F.col(name) for name in "ABCD"} | {"E": F.col("copied")}
    lists = failing_lists(judged, filters, F.col("lang"), {mark: F.col(mark) for mark in MARKS})
    return audit_filters(lists, "".join(filters))
