"""What the raw datasets look like, column by column, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_COLUMNS = ("source_file", "landed_at")


def flat_fields(schema: T.StructType, parent: str = "") -> list[tuple[str, T.DataType]]:
    """Names and types of all columns; fields of a struct count as columns, as in ``name.givenName``."""
    fields = []
    for field in schema.fields:
        name = parent + field.name
        fields += flat_fields(field.dataType, f"{name}.") if isinstance(field.dataType, T.StructType) else [(name, field.dataType)]
    return fields


def column_profile(df: DataFrame) -> DataFrame:
    """One row for each column of ``df``: its rows, NULLs, distinct values and most common value.

    ``folded_count`` are the distinct values of a text column that differ by more than case and outer spaces.
    All columns are counted in one pass: rows shrink to one count for each column and value before they are shuffled.
    """
    fields = flat_fields(df.schema)
    texts = [name for name, kind in fields if isinstance(kind, T.StringType)]
    floats = (T.FloatType, T.DoubleType)
    # Adding zero turns a negative zero into the ordinary one.
    values = [(F.col(name) + F.lit(0).cast(kind) if isinstance(kind, floats) else F.col(name)).cast("string").alias(f"c{i}")
              for i, (name, kind) in enumerate(fields)]
    named = F.create_map(*(F.lit(x) for i, (name, _) in enumerate(fields) for x in (f"c{i}", name)))
    cells = (df.select(*values).unpivot([], [f"c{i}" for i in range(len(fields))], "at", "value")
             .groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")))
    nothing = df.sparkSession.createDataFrame([(f"c{i}", None, 0) for i in range(len(fields))], "at string, value string, n long")
    held = F.col("value").isNotNull()
    is_text = named[F.col("at")].isin(texts)
    return cells.unionByName(nothing).groupBy("at").agg(  # columns of an empty table appear too
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(~held, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.countDistinct(F.lower(F.trim("value"))).alias("folded_count"),
        F.max(F.when(held, F.struct("n", "value"))).alias("top"),
    ).select(named[F.col("at")].alias("column_name"), "row_count", "null_count", "distinct_count",
             F.when(is_text, F.col("folded_count")).alias("folded_count"), F.col("top.value").alias("top_value"),
             F.coalesce("top.n", F.lit(0)).alias("top_count"))


def landing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column profile of each raw dataset, without the columns that say where and when a row landed."""
    profiles = [column_profile(table.drop(*LANDING_COLUMNS)).select(F.lit(name).alias("dataset"), "*") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, profiles)


# ---- reference SQL (DuckDB, over the landing tables); top_value is left out, as ties leave it open ----

def _column_sql(dataset: str, column: str, text: bool) -> str:
    folded = f"count(DISTINCT lower(trim({column})))" if text else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, {folded} AS folded_count,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM landing_{dataset} GROUP BY {column})), 0) AS top_count
FROM landing_{dataset}"""


SESSION_TEXTS, SESSION_VALUES = ("raceName url constructorId driverId positionText status",
                                 "date round season grid laps number points position")
TEXTS_AND_VALUES = {
    "circuits": ("circuitId url circuitName lat long locality country", ""),
    "races": ("url raceName circuitId", "season round date"),
    "constructors": ("constructorId name nationality url", ""),
    "drivers": ("driverId name.givenName name.familyName nationality url", "dateOfBirth"),
    "results": (SESSION_TEXTS, SESSION_VALUES),
    "sprints": (SESSION_TEXTS, SESSION_VALUES),
}
LANDING_PROFILE_COUNTS_SQL = " UNION ALL ".join(
    _column_sql(dataset, column, columns is texts)
    for dataset, (texts, values) in TEXTS_AND_VALUES.items() for columns in (texts, values) for column in columns.split())
