"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import checkpoint_dir

# Rows and bytes up to which a side of a join may be broadcast, once it has been measured.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


class Scratch:
    """A new folder of one run, under the session's checkpoint folder.

    Tables kept here survive lost executors and cut the lineage of what follows.
    The folder is removed when the session's JVM ends; a table that is no longer
    needed can be dropped earlier.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
        folder, files = self._hadoop(self.path)
        files.mkdirs(folder)
        files.deleteOnExit(folder)

    def _hadoop(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this run has kept."""
        folder, files = self._hadoop(f"{self.path}/{name}")
        files.delete(folder, True)

    def folder(self, name: str) -> str:
        """A subfolder for files that tasks write with :func:`open_folder`."""
        folder, files = self._hadoop(f"{self.path}/{name}")
        files.mkdirs(folder)
        return f"{self.path}/{name}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's URI, as tasks use them."""
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    uri = re.sub("^s3[an]:", "s3:", uri)
    return fs.FileSystem.from_uri(uri)


def spread(files: DataFrame) -> DataFrame:
    """A stored list of files with about one to a partition, however short the list is."""
    return files.repartition(max(1, files.count()))


def fixed_width(kind: T.DataType) -> int | None:
    """About how many bytes each value of a type takes in memory; None if that varies."""
    if isinstance(kind, T.StructType):
        widths = [fixed_width(field.dataType) for field in kind.fields]
        return None if None in widths else 8 + sum(widths)
    return None if isinstance(kind, (T.StringType, T.BinaryType, T.ArrayType)) else 8


def width_of(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory."""
    width = fixed_width(kind)
    if width is not None:
        return F.lit(width)
    if isinstance(kind, T.StructType):
        return sum((width_of(value[field.name], field.dataType) for field in kind.fields), F.lit(8))
    if isinstance(kind, T.ArrayType):
        each = fixed_width(kind.elementType)
        total = F.size(value) * each if each else F.aggregate(
            value, F.lit(0).cast("long"), lambda total, x: total + width_of(x, kind.elementType).cast("long"))
        return F.lit(16) + F.when(value.isNotNull(), total).otherwise(0)
    return F.lit(16) + F.coalesce(F.octet_length(value), F.lit(0))


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether a stored table may be broadcast, by its measured rows and bytes."""
    width = sum((width_of(F.col(f"`{field.name}`"), field.dataType) for field in df.schema.fields), F.lit(0))
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def join_small(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a stored ``small`` side, broadcast only when its measured size allows it.

    Beyond the limits it is an ordinary join, whose hot keys adaptive execution splits.
    """
    return large.join(F.broadcast(small) if is_small(small) else small, on, how)
