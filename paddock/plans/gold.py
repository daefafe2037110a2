"""Gold layer: the star schema.

* ``dim_races``: silver races inner-joined to silver circuits on circuit id.
* ``dim_constructors`` / ``dim_drivers``: silver rows with the region of their
  nationality from the 45-row lookup (broadcast: its size is fixed).
* ``results_sprints``: silver results and sprints stacked with a session tag
  and three flags. It is map-only: a union and projections, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.datasets import RACE, SPRINT
from paddock.functions.columns import has_points, is_podium, is_win
from paddock.operators.joins import enrich
from paddock.plans.silver import (
    SILVER_CIRCUITS_SQL,
    SILVER_CONSTRUCTORS_SQL,
    SILVER_DRIVERS_SQL,
    SILVER_RACES_SQL,
    SILVER_RESULTS_SQL,
    SILVER_SPRINTS_SQL,
)
from paddock.sources.lookup import NATIONALITY_REGION_SQL

FACT_COLUMNS = ("round", "season", "constructor_id", "driver_id", "grid_position",
                "completed_laps", "car_number", "points", "final_position",
                "final_position_text", "status", "session_type", "is_win", "is_podium",
                "has_points")


def dim_races(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per matching (race, circuit) pair; races at a NULL or unknown
    circuit drop out, and a circuit id kept twice in silver doubles its races."""
    r, c = races.alias("r"), circuits.alias("c")
    return (r.join(c, F.col("r.circuit_id") == F.col("c.circuit_id"), "inner")
            .select("r.season", "r.round", "r.race_name", "r.race_date",
                    "c.circuit_name", "c.locality", "c.country"))


def dim_constructors(constructors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver constructors with ``nationality_region``; unmatched rows keep a NULL."""
    regions = lookup.withColumnRenamed("region", "nationality_region")
    return (enrich(constructors, regions, "nationality", ["nationality_region"], bounded=True)
            .select("constructor_id", "constructor_name", "nationality", "nationality_region"))


def dim_drivers(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver drivers with ``nationality_region``; unmatched rows keep a NULL."""
    regions = lookup.withColumnRenamed("region", "nationality_region")
    return (enrich(drivers, regions, "nationality", ["nationality_region"], bounded=True)
            .select("driver_id", "driver_name", "date_of_birth", "nationality",
                    "nationality_region"))


def _tagged(sessions: DataFrame, tag: str) -> DataFrame:
    return (sessions.drop("race_date", "race_name", "ingestion_timestamp", "source_file")
            .withColumn("session_type", F.lit(tag)))


def results_sprints(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """The fact: tagged results and sprints, stacked, with win/podium/points flags.

    Flags are three-valued: a NULL position or NULL points gives NULL.
    """
    stacked = _tagged(results, RACE).unionByName(_tagged(sprints, SPRINT))
    return stacked.withColumns({
        "is_win": is_win(),
        "is_podium": is_podium(),
        "has_points": has_points(),
    }).select(*FACT_COLUMNS)


def season_slice(fact: DataFrame, season: int = 2025) -> DataFrame:
    """All fact rows of one season, both session types, flags as stored.

    The filter is pushed through the union to both scans.
    """
    return fact.filter(F.col("season") == F.lit(season))


# ---- reference SQL (DuckDB, over the landing tables) ----

RESULTS_SPRINTS_FACT_SQL = f"""
SELECT round, season, constructor_id, driver_id, grid_position, completed_laps, car_number,
       points, final_position, final_position_text, status, session_type,
       final_position = 1 AS is_win, final_position BETWEEN 1 AND 3 AS is_podium,
       points > 0 AS has_points
FROM (SELECT *, 'RACE' AS session_type FROM ({SILVER_RESULTS_SQL}) r
      UNION ALL
      SELECT *, 'SPRINTS' AS session_type FROM ({SILVER_SPRINTS_SQL}) s) u"""

SEASON_FACT_SLICE_SQL = f"SELECT * FROM ({RESULTS_SPRINTS_FACT_SQL}) f WHERE season = 2025"

DIM_RACES_SQL = f"""
SELECT r.season, r.round, r.race_name, r.race_date, c.circuit_name, c.locality, c.country
FROM ({SILVER_RACES_SQL}) r JOIN ({SILVER_CIRCUITS_SQL}) c ON r.circuit_id = c.circuit_id"""

DIM_CONSTRUCTORS_SQL = f"""
SELECT c.constructor_id, c.constructor_name, c.nationality, l.region AS nationality_region
FROM ({SILVER_CONSTRUCTORS_SQL}) c LEFT JOIN ({NATIONALITY_REGION_SQL}) l
  ON c.nationality = l.nationality"""

DIM_DRIVERS_SQL = f"""
SELECT d.driver_id, d.driver_name, d.date_of_birth, d.nationality, l.region AS nationality_region
FROM ({SILVER_DRIVERS_SQL}) d LEFT JOIN ({NATIONALITY_REGION_SQL}) l
  ON d.nationality = l.nationality"""

NATIONALITY_REGION_LOOKUP_SQL = NATIONALITY_REGION_SQL
