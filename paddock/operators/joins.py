"""Lookups against dimension-like tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, other: DataFrame, on: str | Sequence[str],
           columns: Sequence[str], how: str = "left", bounded: bool = False) -> DataFrame:
    """Join ``other`` on ``on`` and add its ``columns``.

    ``bounded=True`` marks ``other`` as a table of fixed small size (such as a
    literal lookup) and broadcasts it. Otherwise the join strategy is left to
    Spark: it broadcasts sides measured under the broadcast threshold, and
    adaptive execution splits skewed partitions of a sort-merge join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = other.select(*keys, *columns)
    if bounded:
        right = F.broadcast(right)
    return df.join(right, on=keys, how=how)


def spread_lookup(df: DataFrame, lookup: DataFrame, on: str, columns: Sequence[str], pieces: int = 32) -> DataFrame:
    """Left join a ``lookup`` of unique keys, some of which a large share of ``df`` holds.

    The rows of each key are dealt into ``pieces`` by a hash of all their columns, and the lookup's
    row goes to every piece. No key then meets in one task, at the price of ``pieces`` times the lookup.
    """
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(pieces)).cast("int")
    right = lookup.select(on, *columns, F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("_piece"))
    return df.withColumn("_piece", piece).join(right, [on, "_piece"], "left").drop("_piece")


def distinct_keys(df: DataFrame, keys: Sequence[str], marker: str) -> DataFrame:
    """Distinct key values of ``df`` with a constant true ``marker`` column,
    for counting how many rows of another table find a match."""
    return df.select(*keys).dropDuplicates().withColumn(marker, F.lit(True))
