"""Reading the raw bronze extracts from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import BRONZE


def landing_path(root: str, name: str) -> str:
    """Path of table ``name`` in a landing folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``, as Parquet."""
    return spark.read.parquet(landing_path(root, name))


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame to the declared bronze schema of table ``name``, columns in file order."""
    schema = BRONZE[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Bronze table ``name`` from a landing folder, with its declared types."""
    return typed(read_landing(spark, root, name), name)
