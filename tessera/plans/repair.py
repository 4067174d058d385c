"""Repairing quarantined feed lines that were rejected only for their quoting or for stray spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import trim_spaces
from tessera.plans.warehouse import run_bronze_load
from tessera.schemas import BRONZE, TABLE_FEED, TABLE_ORDER
from tessera.settings import fresh_work_dir
from tessera.sources.feeds import body_of, feed_of, typed
from tessera.sources.store import add_rows, live_parts, read_table, replace_table, stored_table, table_path
from tessera.sources.tables import read_landing

# A field after its comma: in quotes, where two quotes mean one, or without any quote. The repeats
# give nothing back (++, *+), so long lines need no deep stack.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
QUARANTINE = ("quarantine", "rejected_feed_lines")


def quoted_fields(body):
    """The fields of a line by the rules of quoted CSV; NULL if a quote stands where none may."""
    line = F.concat(F.lit(","), body)
    found = F.regexp_extract_all(line, F.lit(FIELD), F.lit(1))
    inner = lambda field: F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    plain = F.transform(found, lambda field: F.when(field.startswith('"'), inner(field)).otherwise(field))
    return F.when(line.rlike(rf"\A(?:{FIELD})++\z"), plain)


def _without_stray_spaces(fields):
    """Spaces dropped around the fields that hold numbers, dates or times."""
    tidy = F
    for table in TABLE_ORDER:
        text = [i for i, field in enumerate(BRONZE[table]) if isinstance(field.dataType, T.StringType)]
        kept = F.transform(fields, lambda field, i: F.when(i.isin(text), field).otherwise(trim_spaces(field)))
        tidy = tidy.when(F.col("feed") == TABLE_FEED[table], kept)
    return tidy


def reread(rejected: DataFrame) -> DataFrame:
    """Rejected lines (file, line_no, line, reason) with ``repaired`` and, if so, the ``fields`` as they load now."""
    read = rejected.withColumnRenamed("reason", "was").withColumn("feed", feed_of(F.col("file")))
    # A generator computes the fields once, wherever they are used.
    read = read.withColumn("quoted", F.explode(F.array(quoted_fields(body_of(F.col("line"))))))
    read = read.withColumn("fields", F.explode(F.array(_without_stray_spaces(F.col("quoted")))))
    judged = typed(read.withColumn("n_fields", F.size("fields")))
    repaired = F.col("fields").isNotNull() & F.col("reason").isNull()
    texts = F.transform("fields", lambda field: F.nullif(field, F.lit("")))
    return judged.select("file", "line_no", "line", F.col("was").alias("reason"), repaired.alias("repaired"),
                         F.when(repaired, texts).alias("fields"))


def repaired_rows(lines: DataFrame, table: str) -> DataFrame:
    """The bronze rows of ``table`` among reread lines."""
    own = lines.where(F.col("repaired")).drop("reason").withColumn("feed", feed_of(F.col("file")))
    own = own.where(F.col("feed") == TABLE_FEED[table]).withColumn("n_fields", F.size("fields"))
    return typed(own, [table]).select(*[f"values.{name}" for name in BRONZE[table].names])


def repair_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the quarantined lines of ``warehouse`` that can be repaired; returns all that were there, with the outcome.

    Rows loaded before stay as they are, and only lines that still need the source system stay in quarantine. Added
    rows name the quarantine they came from, so a repair that was stopped adds none of them twice when it runs again.
    """
    quarantine = table_path(warehouse, *QUARANTINE)
    source = (live_parts(spark, quarantine)[-1].folder,)
    lines = stored_table(reread(read_table(spark, quarantine)), table_path(warehouse, "quarantine", "reread_lines"))
    for table in TABLE_ORDER:
        path = table_path(warehouse, "bronze", table)
        if all(part.sources != source for part in live_parts(spark, path)):
            add_rows(repaired_rows(lines, table), path, source)
    replace_table(lines.where(~F.col("repaired")).select("file", "line_no", "line", "reason"), quarantine)
    return lines.drop("line")


def repair_rejected_lines(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the feed lines of landing folder ``root``, then repair what was quarantined."""
    warehouse = warehouse or fresh_work_dir(spark, "warehouse")
    run_bronze_load(spark, read_landing(spark, root, "feed_lines"), warehouse)
    return repair_quarantine(spark, warehouse)
