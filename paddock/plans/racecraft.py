"""Race reports: grid gains, poles, retirements, teammates, venues, statuses,
regions and the readable classification sheet.

Joins against dimensions are made after aggregating the fact to one row per
dimension key wherever the report allows it, so a constructor or driver that
holds a large share of all rows never becomes one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import RACE
from paddock.functions.columns import trimmed_lower
from paddock.operators.joins import spread_lookup
from paddock.plans.gold import (
    DIM_CONSTRUCTORS_SQL,
    DIM_DRIVERS_SQL,
    DIM_RACES_SQL,
    RESULTS_SPRINTS_FACT_SQL,
)
from paddock.plans.silver import SILVER_RACES_SQL


def _race():
    return F.col("session_type") == RACE


def grid_to_finish_gain(fact: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season (grid 0 excluded)."""
    starts = fact.filter(_race() & (F.col("grid_position") > 0) & F.col("final_position").isNotNull())
    gain = F.col("grid_position") - F.col("final_position")
    return starts.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).alias("best_gain"),
        F.min(gain).alias("worst_gain"),
    )


def pole_to_win_rate(fact: DataFrame) -> DataFrame:
    """How often the car starting first won, per season."""
    pole = F.col("grid_position") == 1
    per = fact.filter(_race()).groupBy("season").agg(
        F.count_if(pole).alias("poles"),
        F.count_if(pole & F.col("is_win")).alias("pole_wins"),
        F.count_if(F.col("is_win")).alias("wins"),
    )
    return per.withColumn("pole_win_rate", F.when(F.col("poles") > 0,
                                                  F.col("pole_wins") / F.col("poles")))


def dnf_rate_by_constructor(fact: DataFrame) -> DataFrame:
    """Share of race entries that ended in retirement ('R'), per constructor and season."""
    per = fact.filter(_race()).groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("final_position_text") == "R").alias("retirements"),
    )
    return per.withColumn("dnf_rate", F.col("retirements") / F.col("entries"))


def teammate_head_to_head(fact: DataFrame) -> DataFrame:
    """For teammates (same season, round and constructor), shared finishes and
    how often each finished ahead.

    The self-join is on the race and the team, so each join group is one
    team's cars in one race.
    """
    finishes = fact.filter(_race() & F.col("final_position").isNotNull()).select(
        "season", "round", "constructor_id", "driver_id", "final_position")
    a, b = finishes.alias("a"), finishes.alias("b")
    pairs = a.join(b, (F.col("a.season") == F.col("b.season"))
                   & (F.col("a.round") == F.col("b.round"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    return pairs.groupBy(
        F.col("a.season").alias("season"),
        F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.driver_id").alias("driver_a"),
        F.col("b.driver_id").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.final_position") < F.col("b.final_position")).alias("a_ahead"),
        F.count_if(F.col("b.final_position") < F.col("a.final_position")).alias("b_ahead"),
    )


def circuit_most_wins(fact: DataFrame, races: DataFrame) -> DataFrame:
    """The driver or drivers with the most race wins at each venue (by name)."""
    wins = (fact.filter(_race() & F.col("is_win"))
            .groupBy("season", "round", "driver_id").agg(F.count(F.lit(1)).alias("n")))
    venues = (races.filter(F.col("circuit_name").isNotNull())
              .select("season", "round", "circuit_name").dropDuplicates())
    per = (wins.join(venues, ["season", "round"])
           .groupBy("circuit_name", "driver_id").agg(F.sum("n").alias("wins")))
    best = F.max("wins").over(Window.partitionBy("circuit_name"))
    return (per.withColumn("_best", best).filter(F.col("wins") == F.col("_best"))
            .select("circuit_name", "driver_id", "wins"))


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Fact rows per session type and status, status trimmed and lower-cased."""
    return (fact.groupBy("session_type", trimmed_lower(F.col("status")).alias("status_key"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def podiums_by_region(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Entries, podiums and podium drivers per driver nationality region and session type."""
    per_driver = fact.groupBy("driver_id", "session_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("is_podium")).alias("podiums"))
    regions = drivers.select("driver_id", F.col("nationality_region").alias("region"))
    return (per_driver.join(regions, "driver_id", "left")
            .groupBy("region", "session_type").agg(
                F.sum("entries").alias("entries"),
                F.sum("podiums").alias("podiums"),
                F.count_if(F.col("podiums") > 0).alias("podium_drivers"))
            .select("region", "session_type", "entries", "podiums", "podium_drivers"))


def points_by_constructor_region(fact: DataFrame, constructors: DataFrame) -> DataFrame:
    """Points, constructors and race wins per season and constructor nationality region."""
    per_team = fact.groupBy("season", "constructor_id").agg(
        F.sum("points").cast("double").alias("points"),
        F.count_if(_race() & F.col("is_win")).alias("wins"))
    regions = constructors.select("constructor_id", F.col("nationality_region").alias("region"))
    return (per_team.join(regions, "constructor_id", "left")
            .groupBy("season", "region").agg(
                F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
                F.count(F.lit(1)).alias("constructors"),
                F.sum("wins").alias("wins")))


def races_per_country(races: DataFrame) -> DataFrame:
    """Races, venues and season span per circuit country, from the race dimension."""
    return races.groupBy("country").agg(
        F.countDistinct(F.struct("season", "round")).alias("races"),
        F.countDistinct("circuit_name").alias("venues"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def race_classification_sheet(fact: DataFrame, races: DataFrame, drivers: DataFrame,
                              constructors: DataFrame) -> DataFrame:
    """Every race entry with race, driver and constructor names.

    Each lookup side is unique on its key, so no entry is dropped or repeated.
    One constructor holds a large share of entries, so its entries are spread over several tasks.
    """
    entries = fact.filter(_race()).select(
        "season", "round", "driver_id", "constructor_id", "final_position",
        "final_position_text", "points", "status")
    named = (entries
             .join(races.select("season", "round", "race_name", "race_date"),
                   ["season", "round"], "left")
             .join(drivers.select("driver_id", "driver_name"), "driver_id", "left"))
    return (spread_lookup(named, constructors, "constructor_id", ["constructor_name"])
            .select("season", "round", "race_name", "race_date", "driver_id", "driver_name",
                    "constructor_id", "constructor_name", "final_position",
                    "final_position_text", "points", "status"))


# ---- reference SQL (DuckDB, over the landing tables) ----

_FACT = f"fact AS ({RESULTS_SPRINTS_FACT_SQL})"

GRID_TO_FINISH_GAIN_SQL = f"""
WITH {_FACT}
SELECT season, driver_id, count(*) AS starts,
       avg(grid_position - final_position) AS avg_gain,
       CAST(max(grid_position - final_position) AS INTEGER) AS best_gain,
       CAST(min(grid_position - final_position) AS INTEGER) AS worst_gain
FROM fact WHERE session_type = 'RACE' AND grid_position > 0 AND final_position IS NOT NULL
GROUP BY season, driver_id"""

POLE_TO_WIN_RATE_SQL = f"""
WITH {_FACT},
per AS (SELECT season, count(*) FILTER (WHERE grid_position = 1) AS poles,
               count(*) FILTER (WHERE grid_position = 1 AND is_win) AS pole_wins,
               count(*) FILTER (WHERE is_win) AS wins
        FROM fact WHERE session_type = 'RACE' GROUP BY season)
SELECT *, CASE WHEN poles > 0 THEN pole_wins / poles END AS pole_win_rate FROM per"""

DNF_RATE_BY_CONSTRUCTOR_SQL = f"""
WITH {_FACT}
SELECT season, constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE final_position_text = 'R') AS retirements,
       count(*) FILTER (WHERE final_position_text = 'R') / count(*) AS dnf_rate
FROM fact WHERE session_type = 'RACE' GROUP BY season, constructor_id"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {_FACT},
fin AS (SELECT season, round, constructor_id, driver_id, final_position
        FROM fact WHERE session_type = 'RACE' AND final_position IS NOT NULL)
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races,
       count(*) FILTER (WHERE a.final_position < b.final_position) AS a_ahead,
       count(*) FILTER (WHERE b.final_position < a.final_position) AS b_ahead
FROM fin a JOIN fin b ON a.season = b.season AND a.round = b.round
  AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.season, a.constructor_id, a.driver_id, b.driver_id"""

CIRCUIT_MOST_WINS_SQL = f"""
WITH {_FACT}, dim AS ({DIM_RACES_SQL}),
venues AS (SELECT DISTINCT season, round, circuit_name FROM dim WHERE circuit_name IS NOT NULL),
per AS (SELECT v.circuit_name, f.driver_id, count(*) AS wins
        FROM fact f JOIN venues v ON f.season = v.season AND f.round = v.round
        WHERE f.session_type = 'RACE' AND f.is_win
        GROUP BY v.circuit_name, f.driver_id)
SELECT circuit_name, driver_id, wins FROM
  (SELECT *, max(wins) OVER (PARTITION BY circuit_name) AS best FROM per) t
WHERE wins = best"""

STATUS_BREAKDOWN_SQL = f"""
WITH {_FACT}
SELECT session_type, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status_key,
       count(*) AS row_count
FROM fact GROUP BY ALL"""

PODIUMS_BY_REGION_SQL = f"""
WITH {_FACT}, dims AS ({DIM_DRIVERS_SQL})
SELECT d.nationality_region AS region, f.session_type, count(*) AS entries,
       count(*) FILTER (WHERE f.is_podium) AS podiums,
       count(DISTINCT f.driver_id) FILTER (WHERE f.is_podium) AS podium_drivers
FROM fact f LEFT JOIN dims d ON f.driver_id = d.driver_id
GROUP BY d.nationality_region, f.session_type"""

POINTS_BY_CONSTRUCTOR_REGION_SQL = f"""
WITH {_FACT}, dims AS ({DIM_CONSTRUCTORS_SQL})
SELECT f.season, d.nationality_region AS region,
       coalesce(CAST(sum(f.points) AS DOUBLE), 0) AS points,
       count(DISTINCT f.constructor_id) AS constructors,
       count(*) FILTER (WHERE f.session_type = 'RACE' AND f.is_win) AS wins
FROM fact f LEFT JOIN dims d ON f.constructor_id = d.constructor_id
GROUP BY f.season, d.nationality_region"""

RACES_PER_COUNTRY_SQL = f"""
WITH dim AS ({DIM_RACES_SQL})
SELECT country, count(DISTINCT {{'s': season, 'r': round}}) AS races,
       count(DISTINCT circuit_name) AS venues, min(season) AS first_season,
       max(season) AS last_season
FROM dim GROUP BY country"""

RACE_CLASSIFICATION_SHEET_SQL = f"""
WITH {_FACT}, races AS ({SILVER_RACES_SQL}), drivers AS ({DIM_DRIVERS_SQL}),
constructors AS ({DIM_CONSTRUCTORS_SQL})
SELECT f.season, f.round, r.race_name, r.race_date, f.driver_id, d.driver_name,
       f.constructor_id, c.constructor_name, f.final_position, f.final_position_text,
       f.points, f.status
FROM fact f
LEFT JOIN races r ON f.season = r.season AND f.round = r.round
LEFT JOIN drivers d ON f.driver_id = d.driver_id
LEFT JOIN constructors c ON f.constructor_id = c.constructor_id
WHERE f.session_type = 'RACE'"""
