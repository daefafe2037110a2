"""Silver layer: one cleaning chain for all six datasets.

drop url -> rename -> (flatten the driver name) -> require keys -> de-duplicate
-> title-case. The chain has no actions inside, so Spark plans it as one job:
projections collapse, the key filter is pushed to the scan, and the only
shuffle is the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.datasets import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, SESSION_KEY, SPRINTS, Dataset
from paddock.functions.columns import join_fields, title_case
from paddock.operators.cleaning import dedup, rejected_counts, require_keys, survivor_order
from paddock.plans.sqltext import nulls_last, title_case_sql

BRONZE_SESSION_KEY = ("season", "round", "constructorId", "driverId")


def rename_and_shape(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop unused columns, flatten the driver name and apply the silver names."""
    df = bronze.drop(*dataset.dropped)
    if dataset is DRIVERS:
        df = df.withColumn("name", join_fields("name", ("givenName", "familyName")))
    return df.withColumnsRenamed(dataset.renames)


def clean(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """The silver table of ``dataset`` from its bronze rows.

    Key de-duplication keeps the first row of each key by the non-key columns
    in table order and then the lineage file, all ascending with NULLs last,
    so reruns and repartitioned inputs give identical tables. Circuits compare
    whole rows, lineage included, before title-casing.
    """
    df = rename_and_shape(bronze, dataset)
    df = require_keys(df, dataset.required_keys)
    if dataset.dedup_keys is None:
        df = dedup(df)
    else:
        df = dedup(df, dataset.dedup_keys, survivor_order(df, dataset.dedup_keys))
    return title_case(df, dataset.title_cased)


def clean_circuits(bronze: DataFrame) -> DataFrame:
    return clean(bronze, CIRCUITS)


def clean_races(bronze: DataFrame) -> DataFrame:
    return clean(bronze, RACES)


def clean_constructors(bronze: DataFrame) -> DataFrame:
    return clean(bronze, CONSTRUCTORS)


def clean_drivers(bronze: DataFrame) -> DataFrame:
    return clean(bronze, DRIVERS)


def clean_results(bronze: DataFrame) -> DataFrame:
    return clean(bronze, RESULTS)


def clean_sprints(bronze: DataFrame) -> DataFrame:
    return clean(bronze, SPRINTS)


def rejected_key_counts(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Session rows rejected for a missing key part, per dataset, before de-duplication."""
    return (rejected_counts(results, BRONZE_SESSION_KEY).select(F.lit("results").alias("dataset"), "*")
            .unionByName(rejected_counts(sprints, BRONZE_SESSION_KEY)
                         .select(F.lit("sprints").alias("dataset"), "*")))


# ---- reference SQL (DuckDB, over the landing tables; lineage left out) ----

_SESSION_ORDER = ("date", "raceName", "grid", "laps", "number", "points", "position",
                  "positionText", "status", "source_file")


def _silver_sessions_sql(table: str) -> str:
    return f"""
SELECT date AS race_date, {title_case_sql('raceName')} AS race_name, round, season,
       constructorId AS constructor_id, driverId AS driver_id, grid AS grid_position,
       laps AS completed_laps, number AS car_number, points, position AS final_position,
       positionText AS final_position_text, status
FROM (SELECT *, row_number() OVER (PARTITION BY driverId, season, constructorId, round
                                   ORDER BY {nulls_last(_SESSION_ORDER)}) AS survivor
      FROM {table}
      WHERE season IS NOT NULL AND round IS NOT NULL
        AND constructorId IS NOT NULL AND driverId IS NOT NULL) s
WHERE survivor = 1"""


SILVER_RESULTS_SQL = _silver_sessions_sql("landing_results")
SILVER_SPRINTS_SQL = _silver_sessions_sql("landing_sprints")

SILVER_RACES_SQL = f"""
SELECT season, round, {title_case_sql('raceName')} AS race_name, date AS race_date,
       circuitId AS circuit_id
FROM (SELECT *, row_number() OVER (PARTITION BY season, round
                                   ORDER BY {nulls_last(('raceName', 'date', 'circuitId'))}) AS survivor
      FROM landing_races) s
WHERE survivor = 1"""

SILVER_CIRCUITS_SQL = f"""
SELECT circuit_id, {title_case_sql('circuit_name')} AS circuit_name, latitude, longitude,
       {title_case_sql('locality')} AS locality, country
FROM (SELECT DISTINCT circuitId AS circuit_id, circuitName AS circuit_name,
             TRY_CAST(lat AS DOUBLE) AS latitude, TRY_CAST(long AS DOUBLE) AS longitude,
             locality, country
      FROM landing_circuits WHERE circuitId IS NOT NULL) s"""

SILVER_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, name AS constructor_name,
       {title_case_sql('nationality')} AS nationality
FROM (SELECT *, row_number() OVER (PARTITION BY constructorId
                                   ORDER BY {nulls_last(('name', 'nationality'))}) AS survivor
      FROM landing_constructors) s
WHERE survivor = 1"""

SILVER_DRIVERS_SQL = f"""
SELECT driver_id, {title_case_sql('driver_name')} AS driver_name, date_of_birth,
       {title_case_sql('nationality')} AS nationality
FROM (SELECT driverId AS driver_id, name.givenName || ' ' || name.familyName AS driver_name,
             dateOfBirth AS date_of_birth, nationality,
             row_number() OVER (PARTITION BY driverId
                                ORDER BY name.givenName || ' ' || name.familyName NULLS LAST,
                                         dateOfBirth NULLS LAST, nationality NULLS LAST) AS survivor
      FROM landing_drivers) s
WHERE survivor = 1"""

REJECTED_KEY_COUNTS_SQL = """
SELECT 'results' AS dataset, count(*) AS total_rows,
       count(*) FILTER (WHERE season IS NULL OR round IS NULL OR constructorId IS NULL
                              OR driverId IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE season IS NOT NULL AND round IS NOT NULL
                              AND constructorId IS NOT NULL AND driverId IS NOT NULL) AS kept_rows
FROM landing_results
UNION ALL
SELECT 'sprints', count(*),
       count(*) FILTER (WHERE season IS NULL OR round IS NULL OR constructorId IS NULL
                              OR driverId IS NULL),
       count(*) FILTER (WHERE season IS NOT NULL AND round IS NOT NULL
                              AND constructorId IS NOT NULL AND driverId IS NOT NULL)
FROM landing_sprints
"""

__all__ = ["SESSION_KEY", "clean", "rename_and_shape"]
