"""Loads that set broken landing files aside instead of failing as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.datasets import Dataset
from paddock.plans.refresh import store_table
from paddock.session import pack_small_files
from paddock.sources.readers import add_lineage, landing_path, read_json, relative_to
from paddock.sources.store import TableStore

BROKEN = "_corrupt_record"  # where Spark's parser leaves a line that it can't read


def checked_lines(spark: SparkSession, landing_root: str, dataset: Dataset) -> DataFrame:
    """Every line of a JSON Lines dataset: ``source_file``, ``line`` and whether it is ``broken``.

    A line is broken if it isn't a JSON object or a declared field holds a value of another type.
    """
    pack_small_files(spark)
    parser = T.StructType([*dataset.struct.fields, T.StructField(BROKEN, T.StringType())])
    parsed = F.from_json("value", parser, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN})
    return (spark.read.text(landing_path(landing_root, dataset))
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"),
                    parsed[BROKEN].isNotNull().alias("broken")))


def load_sound_files(spark: SparkSession, landing_root: str, store: TableStore, dataset: Dataset) -> DataFrame:
    """Replace a bronze table with the records of all files that have no broken line.

    Broken lines go to ``audit.<name>_broken_lines`` with their file, and the verdict on each file to
    ``audit.<name>_files``, which is returned: ``source_file`` (relative to the landing root),
    ``line_count, broken_count, loaded``. Landing files stay as they are. Files without any line have no row.
    """
    lines = checked_lines(spark, landing_root, dataset)
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"), F.count_if("broken").alias("broken_count"))
    store.overwrite(files.withColumn("loaded", F.col("broken_count") == 0), "audit", f"{dataset.name}_files")
    store.overwrite(lines.where("broken").select("source_file", "line"), "audit", f"{dataset.name}_broken_lines")
    verdicts = store.table("audit", f"{dataset.name}_files")
    rows = add_lineage(read_json(spark, landing_path(landing_root, dataset), dataset.schema, strict=False))
    store_table(store, rows.join(verdicts.where("loaded"), "source_file", "left_semi").select(*rows.columns), "bronze", dataset.name)
    return verdicts.withColumn("source_file", relative_to(F.col("source_file"), landing_root))
