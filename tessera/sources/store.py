"""Stored tables that are replaced, or added to, in one step.

A table is a folder of immutable parts plus a small pointer file naming the
live ones. A write goes to a new folder and only then moves the pointer (an
atomic rename), so a reader sees the old table or the new one, never a
half-written mix, and a job killed mid-write leaves the live table untouched.
Replacing a table leaves one part; added rows are a part of their own, and the
rows stored before are not written again. A part can name the parts of other
tables that its rows were made from, so that a later run sees what is new there.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"

# Versions that a table keeps of those written by one run, unless the caller says otherwise.
KEPT_VERSIONS = 3

# A table with this many parts is written as one when rows are added.
MAX_PARTS = 32

# Versions that this run published, by table, oldest first, each with the folders of its parts.
_published: dict[str, list[list[str]]] = {}
# Folders that this run wrote; only these are ever removed.
_written: set[str] = set()


@dataclass(frozen=True)
class Part:
    """A folder of files, named relative to that of the table.

    With ``columns`` the table has only these of the columns in the files. ``sources``
    are the newest parts of other tables among those that the rows were made from.
    """

    folder: str
    columns: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()

    def line(self) -> str:
        return " ".join([self.folder, f"columns={','.join(self.columns)}", f"sources={','.join(self.sources)}"])


def _part(line: str) -> Part:
    folder, *rest = line.split(" ")
    listed = {name: tuple(filter(None, values.split(","))) for name, _, values in (item.partition("=") for item in rest)}
    return Part(folder, listed.get("columns", ()), listed.get("sources", ()))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_path(warehouse: str, layer: str, table: str) -> str:
    """Folder of a stored table: ``<warehouse>/<layer>/<table>``."""
    return f"{warehouse.rstrip('/')}/{layer}/{table}"


def new_version() -> str:
    """A folder name that no other version has."""
    return f"v-{uuid.uuid4().hex}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made and no table needs."""
    _, folder, fs = _fs(spark, path)
    fs.delete(folder, True)


def read_pointer(spark: SparkSession, table: str) -> str | None:
    """The text in the pointer file of ``table``, or None if it was never written."""
    jvm, _, fs = _fs(spark, table)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{table}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8").strip()
    finally:
        stream.close()


def live_parts(spark: SparkSession, table: str) -> list[Part]:
    """The parts that make up ``table``, oldest first; none if it was never written."""
    return [_part(line) for line in (read_pointer(spark, table) or "").splitlines()]


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest part of ``table``, or None if it was never written."""
    parts = live_parts(spark, table)
    return f"{table}/{parts[-1].folder}" if parts else None


def write_pointer(spark: SparkSession, table: str, version: str) -> None:
    """Replace the text in the pointer file of ``table`` in one step."""
    jvm, _, fs = _fs(spark, table)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table}/.{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename_opts = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename_opts, 1)
    overwrite[0] = rename_opts.OVERWRITE
    ctx.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{table}/{POINTER}"), overwrite)


def publish(spark: SparkSession, table: str, parts: Sequence[Part], keep: int = KEPT_VERSIONS) -> None:
    """Make these the parts of ``table``, the last of them written by this run, and remove old versions."""
    write_pointer(spark, table, "\n".join(part.line() for part in parts))
    _written.add(f"{table}/{parts[-1].folder}")
    _published.setdefault(table, []).append([part.folder for part in parts])
    purge(spark, table, keep)


def purge(spark: SparkSession, table: str, keep: int = 1) -> int:
    """Remove the versions of ``table`` that this run published, but for the newest ``keep``; returns how many.

    The live version always stays, and so do folders that other runs wrote.
    """
    versions, removed = _published.get(table, []), 0
    while len(versions) > max(keep, 1):
        for folder in set(versions.pop(0)).difference(*versions):
            if f"{table}/{folder}" in _written:
                discard(spark, f"{table}/{folder}")
                _written.remove(f"{table}/{folder}")
        removed += 1
    return removed


def _write_part(df: DataFrame, table: str, counts: Mapping[str, Column]) -> tuple[str, dict[str, int]]:
    """Write ``df`` to a new folder; returns its name and the counts. What a failed write leaves is removed."""
    version, seen = new_version(), Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in counts.items()])
    try:
        counted.write.mode("errorifexists").parquet(f"{table}/{version}")
    except Exception:
        discard(df.sparkSession, f"{table}/{version}")
        raise
    return version, {name: int(n) for name, n in seen.get.items()}


def replace_and_count(
    df: DataFrame, table: str, counts: Mapping[str, Column], keep: int = KEPT_VERSIONS, sources: Sequence[str] = ()
) -> dict[str, int]:
    """Replace the contents of ``table`` with ``df``; returns its ``rows`` and, by name, those that meet each condition.

    Rows are counted while they are written, so the data is computed once. The last
    ``keep`` versions published by this run stay, the live one included, so that readers
    of an older version have time to finish.
    """
    version, seen = _write_part(df, table, counts)
    publish(df.sparkSession, table, [Part(version, sources=tuple(sources))], keep)
    return seen


def replace_table(df: DataFrame, table: str, keep: int = KEPT_VERSIONS, sources: Sequence[str] = ()) -> int:
    """Replace the contents of ``table`` with ``df`` and return the number of rows written."""
    return replace_and_count(df, table, {}, keep, sources)["rows"]


def add_rows(df: DataFrame, table: str, sources: Sequence[str] = ()) -> int:
    """Add ``df`` to a stored table without writing its other rows again; returns the number of rows added.

    Without rows the table stays as it is. Many small parts are written as one now and then.
    """
    spark, parts = df.sparkSession, live_parts(df.sparkSession, table)
    version, seen = _write_part(df, table, {})
    if not seen["rows"]:
        discard(spark, f"{table}/{version}")
    elif len(parts) < MAX_PARTS:
        publish(spark, table, [*parts, Part(version, sources=tuple(sources))])
    else:
        added = spark.read.parquet(f"{table}/{version}")
        replace_table(read_parts(spark, table, parts).unionByName(added), table, sources=sources)
        discard(spark, f"{table}/{version}")
    return seen["rows"]


def stored_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the contents of ``table`` with ``df`` and return the stored rows."""
    replace_table(df, table)
    return read_table(df.sparkSession, table)


def read_parts(spark: SparkSession, table: str, parts: Sequence[Part]) -> DataFrame:
    """The rows in some parts of a stored table."""
    rows = [spark.read.parquet(f"{table}/{part.folder}").select(*(part.columns or ["*"])) for part in parts]
    return reduce(DataFrame.unionByName, rows)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The live version of a stored table."""
    parts = live_parts(spark, table)
    if not parts:
        raise FileNotFoundError(f"table {table} has not been written")
    return read_parts(spark, table, parts)


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def readable_versions(spark: SparkSession, table: str) -> int:
    """How many finished versions the folder of ``table`` holds."""
    jvm, folder, fs = _fs(spark, table)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "v-*/_SUCCESS"))
    return len(found) if found else 0
