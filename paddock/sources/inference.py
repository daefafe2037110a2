"""Exploratory type inference for a headed CSV file.

Every row is read as text and one aggregate pass decides each column's type:
INT when every non-empty value is a whole number in the 32-bit range, else
DOUBLE when every non-empty value is a plain decimal number, else STRING (also
for a column with no non-empty value). A single bad value decides the type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import PLAIN_DECIMAL

WHOLE_NUMBER = r"^-?[0-9]+$"


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """``position, column_name, inferred_type`` for each column of a headed CSV."""
    raw = spark.read.option("header", True).csv(path)
    aggs = []
    for i, name in enumerate(raw.columns):
        text = F.col(f"`{name}`")
        filled = text.isNotNull() & (text != "")
        is_int = text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull()
        is_dec = text.rlike(PLAIN_DECIMAL)
        aggs += [F.count_if(filled).alias(f"filled_{i}"),
                 F.count_if(filled & ~is_int).alias(f"not_int_{i}"),
                 F.count_if(filled & ~is_dec).alias(f"not_dec_{i}")]
    counts = raw.agg(*aggs)
    entries = []
    for i, name in enumerate(raw.columns):
        kind = (F.when(F.col(f"filled_{i}") == 0, "STRING")
                .when(F.col(f"not_int_{i}") == 0, "INT")
                .when(F.col(f"not_dec_{i}") == 0, "DOUBLE")
                .otherwise("STRING"))
        entries.append(F.struct(F.lit(i + 1).alias("position"),
                                F.lit(name).alias("column_name"),
                                kind.alias("inferred_type")))
    return counts.select(F.inline(F.array(*entries)))
