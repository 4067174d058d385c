"""Loading feed lines in one pass: each line is parsed once and written to its table or to quarantine.

One job writes a folder with a part for each bronze table and one for rejected lines, and
counts both on the way. Nothing is visible until the counts are known: a table then
either takes its part as its new version or keeps what it holds.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import BRONZE, TABLE_FEED, TABLE_ORDER
from tessera.sources.feeds import content_lines, typed
from tessera.sources.store import Part, discard, new_version, publish, replace_table, table_path

REJECTED = "rejected"
REJECTED_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


@dataclass
class SortedLines:
    """Feed lines that were sorted into a folder under ``warehouse``, with the number of lines of each part."""

    spark: SparkSession
    warehouse: str
    version: str
    good: dict[str, int]
    bad: dict[str, int]
    rejected: int

    def _part(self, part: str) -> tuple[str, T.StructType, int]:
        if part == REJECTED:
            return f"loads/{self.version}/part={part}", REJECTED_SCHEMA, self.rejected
        return f"loads/{self.version}/part={part}", BRONZE[part], self.good[part]

    def read(self, part: str) -> DataFrame:
        """The rows of a bronze table, or the rejected lines."""
        path, schema, rows = self._part(part)
        # A part without rows has no folder.
        return self.spark.read.schema(schema).parquet(f"{self.warehouse}/{path}") if rows else self.spark.createDataFrame([], schema)

    def publish(self, part: str, layer: str, table: str) -> int:
        """Make a part the new version of a stored table; returns its number of rows."""
        path, schema, rows = self._part(part)
        if rows:
            publish(self.spark, table_path(self.warehouse, layer, table), [Part(f"../../{path}", tuple(schema.names))])
        else:
            replace_table(self.read(part), table_path(self.warehouse, layer, table))
        return rows

    def discard(self, part: str) -> None:
        """Remove a part that no table takes."""
        discard(self.spark, f"{self.warehouse}/{self._part(part)[0]}")


def sort_lines(lines: DataFrame, warehouse: str, tables: Collection[str] = TABLE_ORDER) -> SortedLines:
    """Parse feed lines (file, line_no, line) and write them by table, those that can't be loaded apart.

    Lines of feeds that load none of ``tables`` are rejected as of an unknown feed.
    """
    version, sorting = new_version(), Observation()
    rows, good = typed(content_lines(lines), tables), F.col("reason").isNull()
    part = F
    for table in tables:
        part = part.when(good & (F.col("feed") == TABLE_FEED[table]), table)
    rejected = [F.when(~good, F.col(f.name).cast(f.dataType)).alias(f.name) for f in REJECTED_SCHEMA]
    of = {f"{kind}_{table}": is_kind & (F.col("feed") == TABLE_FEED[table])
          for kind, is_kind in (("good", good), ("bad", ~good)) for table in tables}
    counted = rows.observe(sorting, F.count_if(~good).alias(REJECTED), *[F.count_if(c).alias(name) for name, c in of.items()])
    names = dict.fromkeys(name for table in tables for name in BRONZE[table].names)
    values = [F.when(good, F.col(f"values.{name}")).alias(name) for name in names]
    sorted_rows = counted.select(*rejected, *values, part.otherwise(REJECTED).alias("part"))
    sorted_rows.write.partitionBy("part").parquet(f"{warehouse}/loads/{version}")
    counts = sorting.get
    of_kind = lambda kind: {table: int(counts[f"{kind}_{table}"]) for table in tables}
    return SortedLines(lines.sparkSession, warehouse, version, of_kind("good"), of_kind("bad"), int(counts[REJECTED]))
