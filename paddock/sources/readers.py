"""Readers for landing files, with the lineage columns every bronze table carries.

Schemas are always declared: schema inference would cost a full extra pass over
the input and could change types from one delivery to the next.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.datasets import Dataset
from paddock.functions.columns import decimal_number
from paddock.session import pack_small_files


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             strict: bool = False, infer: bool = False) -> DataFrame:
    """Read headed CSV.

    Columns bind by position; the header line is skipped, not matched. With
    ``strict`` a field that does not parse fails the read (FAILFAST); otherwise
    it becomes NULL, short lines are padded with NULL and long lines are cut;
    only plain decimals count as numbers for a double, so ``1e3`` becomes NULL.
    ``infer=True`` without a schema asks Spark to infer types (an extra pass).
    """
    reader = spark.read.option("header", True)
    if schema is not None and not strict:
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        doubles = [f.name for f in fields if f.dataType == T.DoubleType()]
        as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in doubles else f.dataType) for f in fields])
        rows = reader.schema(as_text).option("mode", "PERMISSIVE").csv(path)
        return rows.withColumns({c: decimal_number(F.col(c)) for c in doubles}) if doubles else rows
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str,
              multiline: bool = False, strict: bool = True) -> DataFrame:
    """Read JSON under a declared schema (StructType or DDL string).

    ``path`` may be a file or a folder; a folder read takes the files directly
    in it and skips names starting with ``_`` or ``.``. Missing fields read as
    NULL and unknown fields are ignored; with ``strict`` a value that does not
    fit its type fails the read. ``multiline`` reads one document per file; an
    array document yields one row per element.
    """
    pack_small_files(spark)
    reader = spark.read.schema(schema).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def load_time(value: datetime | str | None = None) -> Column:
    """The run's load time: a fixed value when given, else the query start time."""
    if value is None:
        return F.current_timestamp()
    return F.lit(value).cast("timestamp")


def add_lineage(df: DataFrame, loaded_at: datetime | str | None = None) -> DataFrame:
    """Append ``ingestion_timestamp`` and ``source_file`` (the row's file URI).

    Must run directly on a file scan: the hidden ``_metadata`` column does not
    exist after a union or on a frame that was not read from files.
    """
    return df.withColumns({
        "ingestion_timestamp": load_time(loaded_at),
        "source_file": F.col("_metadata.file_path"),
    })


def landing_path(root: str, dataset: Dataset) -> str:
    return f"{root.rstrip('/')}/{dataset.landing_path}"


def read_landing(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read one dataset's landing file or folder under its declared schema."""
    path = landing_path(root, dataset)
    if dataset.fmt == "csv":
        return read_csv(spark, path, dataset.schema, strict=dataset.strict)
    return read_json(spark, path, dataset.schema, multiline=dataset.multiline,
                     strict=dataset.strict)


def ingest(spark: SparkSession, root: str, dataset: Dataset,
           loaded_at: datetime | str | None = None) -> DataFrame:
    """Bronze table of one dataset: landing columns unchanged plus lineage."""
    return add_lineage(read_landing(spark, root, dataset), loaded_at)


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List every landing file under ``root`` with its dataset and size.

    Uses the binary-file source with only ``path`` and ``length`` selected, so
    file contents are never read. The dataset is the first folder or file name
    under the root, without a file extension.
    """
    pack_small_files(spark)
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", True)
             .load(base)
             .select("path", "length"))
    return files.select(
        F.col("path"),
        F.regexp_extract(relative_to(F.col("path"), base), r"^([^/.]+)", 1).alias("dataset"),
        F.col("length").cast("long").alias("size_bytes"),
    )


def relative_to(uri: Column, root: str) -> Column:
    """Path of a file URI relative to ``root``, percent-decoded.

    ``root`` may be a plain path or a URI; the match is on its path part, which
    the file URI contains after the scheme. A URI outside the root is returned
    decoded but otherwise unchanged.
    """
    root_path = root.split(":", 1)[1] if re.match(r"^[a-zA-Z][\w+.-]*:", root) else root
    root_path = "/" + root_path.strip("/")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    idx = F.locate(root_path + "/", decoded)
    after_root = F.substring(decoded, idx + len(root_path) + 1, F.length(decoded))
    return F.when(idx > 0, after_root).otherwise(decoded)
