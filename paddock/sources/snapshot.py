"""Landing snapshots: the landing datasets already collected into tables.

A snapshot folder holds one Parquet table per dataset, ``landing_<name>``,
with the landing columns as delivered (coordinates still as text). The
session datasets also carry ``source_file`` (the landing file, relative to
the landing root) and ``landed_at`` (when that file arrived). Reading a
snapshot as bronze gives the same rows as ingesting the landing files, with
``source_file`` taken from the column instead of the file scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.datasets import Dataset
from paddock.functions.columns import decimal_number
from paddock.sources.readers import load_time


def snapshot_path(tables_dir: str, dataset: Dataset | str) -> str:
    name = dataset if isinstance(dataset, str) else dataset.name
    return f"{tables_dir.rstrip('/')}/landing_{name}.parquet"


def read_snapshot(spark: SparkSession, tables_dir: str, dataset: Dataset) -> DataFrame:
    """The raw snapshot table, all columns as stored."""
    return spark.read.parquet(snapshot_path(tables_dir, dataset))


def bronze_from_snapshot(spark: SparkSession, tables_dir: str, dataset: Dataset,
                         loaded_at: datetime | str | None = None,
                         keep_arrival: bool = False) -> DataFrame:
    """Bronze rows of a dataset from its snapshot table.

    Columns are cast to the declared schema the way the landing reader parses
    them: a coordinate text that is not a plain decimal becomes NULL. ``keep_arrival``
    keeps ``landed_at`` for jobs that order deliveries by arrival.
    """
    raw = read_snapshot(spark, tables_dir, dataset)
    stored = dict(raw.dtypes)
    cols = []
    for field in dataset.struct.fields:
        col = F.col(field.name)
        if stored.get(field.name) != field.dataType.simpleString():
            col = decimal_number(col) if field.dataType == T.DoubleType() else col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    source = F.col("source_file") if "source_file" in stored else F.lit(dataset.landing_path)
    cols += [load_time(loaded_at).alias("ingestion_timestamp"), source.alias("source_file")]
    if keep_arrival:
        cols.append(F.col("landed_at"))
    return raw.select(*cols)
