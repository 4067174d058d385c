"""Streaming reads of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import landing_path, typed


def stream_table(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files of bronze ``table`` arriving in ``folder``, as a stream with declared types.

    ``file_glob`` restricts the files read (for a folder that holds other
    tables too); ``max_files`` bounds how many new files one micro-batch takes.
    """
    sample = spark.read.parquet(landing_path(folder, table) if file_glob else folder)
    # The sample only supplies the file schema; streaming sources need it up front.
    reader = spark.readStream.schema(sample.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return typed(reader.parquet(folder), table)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_landing(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Bronze ``table`` of landing folder ``root`` as a stream.

    The table is ``<root>/<table>.parquet``: either one file (streamed from
    ``root`` with a file-name filter) or a folder of part files, where new
    files arriving later are picked up by the next micro-batch.
    """
    path = landing_path(root, table)
    if _is_dir(spark, path):
        return stream_table(spark, path, table, None, max_files)
    return stream_table(spark, root, table, f"{table}.parquet", max_files)
