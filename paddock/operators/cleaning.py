"""Key validation and de-duplication.

De-duplication by key keeps a repeatable survivor: the first row of each key
by a stated column order, NULLs last. It is written as ``row_number() = 1``
over a window so Spark inserts a partial group limit before the shuffle; a
key repeated in many map partitions therefore sends at most one row per
partition across the network, which keeps a hot key cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keys_present(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    if not keys:
        return df
    return df.filter(keys_present(keys))


def rejected_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total, rejected (a NULL in some key) and kept rows, in one pass."""
    bad = ~keys_present(keys)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(bad).alias("rejected_rows"),
    ).withColumn("kept_rows", F.col("total_rows") - F.col("rejected_rows"))


def key_faults(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``null_key_rows`` (rows with a NULL in some key column) and ``repeated_keys``
    (distinct keys without NULLs that several rows hold)."""
    whole = keys_present(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return sizes.agg(
        F.coalesce(F.sum(F.when(~whole, F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(whole & (F.col("_rows") > 1)).alias("repeated_keys"))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) collapse to one."""
    return df.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key by ``order`` (ascending, NULLs last for names).

    NULL key values form their own group, as in ``dropDuplicates``.
    """
    ordering = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (df.withColumn("_survivor", F.row_number().over(window))
              .filter(F.col("_survivor") == 1)
              .drop("_survivor"))


def survivor_order(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """The non-key columns in table order, lineage file last.

    The load time is skipped: it is one value per run and says nothing about
    which copy of a row is preferable.
    """
    skip = set(keys) | set(exclude) | {"ingestion_timestamp", "source_file"}
    cols = [c for c in df.columns if c not in skip]
    if "source_file" in df.columns:
        cols.append("source_file")
    return cols


def dedup(df: DataFrame, keys: Sequence[str] | None = None,
          order: Sequence[Column | str] | None = None) -> DataFrame:
    """Whole-row de-duplication when ``keys`` is None, else first row per key."""
    if keys is None:
        return drop_exact_repeats(df)
    return keep_first(df, keys, order if order is not None else survivor_order(df, keys))
