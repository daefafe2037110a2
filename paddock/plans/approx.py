"""Approximate aggregates over the gold fact, for dashboards that need speed
more than exactness: HyperLogLog++ distinct counts and quantile sketches,
both merged across partitions like ordinary partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.datasets import RACE
from paddock.plans.gold import RESULTS_SPRINTS_FACT_SQL

# Relative standard deviation of the distinct-count sketch; 2% keeps every
# estimate well inside a 10% error bound.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers_by_season(fact: DataFrame) -> DataFrame:
    """Rows and an estimate of distinct drivers per season and session type."""
    return fact.groupBy("season", "session_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("driver_id", DISTINCT_RSD).alias("drivers_estimate"))


def approx_laps_quantiles(fact: DataFrame) -> DataFrame:
    """Row count, median and 90th percentile of completed laps per season (races)."""
    laps = fact.filter((F.col("session_type") == RACE) & F.col("completed_laps").isNotNull())
    return laps.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("completed_laps", 0.5, QUANTILE_ACCURACY).alias("median_laps"),
        F.percentile_approx("completed_laps", 0.9, QUANTILE_ACCURACY).alias("p90_laps"))


def heavy_constructors(fact: DataFrame, share: float = 0.05) -> DataFrame:
    """Constructors holding at least ``share`` of all fact rows, with their counts.

    Counting per constructor is a two-phase aggregate (each partition counts
    locally first), so a constructor with a large share costs no more than any
    other; the counts are exact, which is within any stated tolerance.
    """
    counts = (fact.filter(F.col("constructor_id").isNotNull())
              .groupBy("constructor_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("est_rows") >= F.lit(share) * total)
            .withColumn("est_share", F.col("est_rows") / total))


_FACT = f"fact AS ({RESULTS_SPRINTS_FACT_SQL})"

APPROX_HEAVY_CONSTRUCTORS_SQL = f"""
WITH {_FACT}, n AS (SELECT count(*) AS total FROM fact)
SELECT constructor_id, count(*) AS est_rows, count(*) / any_value(n.total) AS est_share
FROM fact, n WHERE constructor_id IS NOT NULL
GROUP BY constructor_id HAVING count(*) >= 0.05 * any_value(n.total)"""
