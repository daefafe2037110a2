"""Bronze layer: landing files read under declared schemas, plus lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.datasets import Dataset
from paddock.sources.readers import relative_to


def season_counts(bronze: DataFrame, dataset: str) -> DataFrame:
    """Load audit: rows per season (NULL its own group), season ascending, NULL first."""
    return (bronze.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(dataset).alias("dataset"), "season", "row_count"))


def session_season_counts(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Rows per season of bronze results and sprints, ordered by dataset then season."""
    return (season_counts(results, "results").unionByName(season_counts(sprints, "sprints"))
            .orderBy(F.col("dataset"), F.col("season").asc_nulls_first()))


def rows_per_file(bronze: DataFrame, dataset: Dataset, landing_root: str | None = None) -> DataFrame:
    """Lineage audit: bronze rows per landing file, path relative to the landing root.

    With no ``landing_root`` the lineage is taken as already relative.
    """
    path = (relative_to(F.col("source_file"), landing_root) if landing_root
            else F.url_decode(F.col("source_file")))
    return (bronze.groupBy(path.alias("file_path")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(dataset.name).alias("dataset"), "file_path", "row_count"))


BRONZE_SEASON_COUNTS_SQL = """
SELECT 'results' AS dataset, season, count(*) AS row_count FROM landing_results GROUP BY season
UNION ALL
SELECT 'sprints' AS dataset, season, count(*) AS row_count FROM landing_sprints GROUP BY season
ORDER BY dataset, season NULLS FIRST
"""
