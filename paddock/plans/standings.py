"""Championship tables and points reports over the gold fact.

Every report aggregates first (map-side partial aggregation) and ranks after,
so a season's window holds one row per driver or constructor of that season,
never its raw entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import RACE, SPRINT
from paddock.plans.gold import DIM_DRIVERS_SQL, RESULTS_SPRINTS_FACT_SQL


def _race():
    return F.col("session_type") == RACE


def _sprint():
    return F.col("session_type") == SPRINT


def _points_sum(condition=None):
    value = F.col("points") if condition is None else F.when(condition, F.col("points"))
    return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))


def driver_season_standings(fact: DataFrame) -> DataFrame:
    """Per season and driver: points (race + sprint), sprint points, race wins,
    race entries and the standing (1 + drivers with strictly more points)."""
    totals = fact.groupBy("season", "driver_id").agg(
        _points_sum().alias("points"),
        _points_sum(_sprint()).alias("sprint_points"),
        F.count_if(_race() & F.col("is_win")).alias("race_wins"),
        F.count_if(_race()).alias("race_entries"),
    )
    by_points = Window.partitionBy("season").orderBy(F.desc("points"))
    return totals.withColumn("standing", F.rank().over(by_points))


def constructor_season_standings(fact: DataFrame) -> DataFrame:
    """Per season and constructor: points of all cars, race wins, distinct
    drivers (cars) and the standing."""
    totals = fact.groupBy("season", "constructor_id").agg(
        _points_sum().alias("points"),
        F.count_if(_race() & F.col("is_win")).alias("race_wins"),
        F.countDistinct("driver_id").alias("cars"),
    )
    by_points = Window.partitionBy("season").orderBy(F.desc("points"))
    return totals.withColumn("standing", F.rank().over(by_points))


def season_champions(standings: DataFrame, drivers: DataFrame) -> DataFrame:
    """The driver or drivers with standing 1 in each season, with their name."""
    top = standings.filter(F.col("standing") == 1)
    return (top.join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
            .select("season", "driver_id", "driver_name", "points", "race_wins"))


def title_margin(standings: DataFrame) -> DataFrame:
    """Champion's and runner-up's points per season and the margin between them.

    One window per season over the season's standings (one row per driver):
    the first and second entries by points; the runner-up equals the champion
    when two drivers share the top, and is NULL for a one-driver season.
    """
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.col("driver_id"))
    ranked = standings.withColumn("_place", F.row_number().over(order))
    return (ranked.groupBy("season").agg(
                F.count(F.lit(1)).alias("drivers"),
                F.max(F.when(F.col("_place") == 1, F.col("points"))).alias("champion_points"),
                F.max(F.when(F.col("_place") == 2, F.col("points"))).alias("runner_up_points"))
            .withColumn("margin", F.col("champion_points") - F.col("runner_up_points")))


def points_running_total(fact: DataFrame) -> DataFrame:
    """Each driver's points per round and cumulative through the season."""
    per_round = fact.groupBy("season", "driver_id", "round").agg(
        _points_sum().alias("round_points"))
    to_date = (Window.partitionBy("season", "driver_id").orderBy("round")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.withColumn("cumulative_points", F.sum("round_points").over(to_date))


def constructor_points_running_total(fact: DataFrame) -> DataFrame:
    """Each constructor's points per round (all its cars, both sessions) and
    cumulative through the season, for team-title progress charts."""
    per_round = fact.groupBy("season", "constructor_id", "round").agg(
        _points_sum().alias("round_points"))
    to_date = (Window.partitionBy("season", "constructor_id").orderBy("round")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.withColumn("cumulative_points", F.sum("round_points").over(to_date))


def sprint_vs_race_points(fact: DataFrame) -> DataFrame:
    """For drivers with a sprint in a season: race points, sprint points and the sprint share."""
    per = fact.groupBy("season", "driver_id").agg(
        _points_sum(_race()).alias("race_points"),
        _points_sum(_sprint()).alias("sprint_points"),
        F.count_if(_sprint()).alias("_sprints"),
    ).filter(F.col("_sprints") > 0)
    total = F.col("race_points") + F.col("sprint_points")
    return per.select(
        "season", "driver_id", "race_points", "sprint_points",
        F.when(total != 0, F.col("sprint_points") / total).alias("sprint_share"))


def top_drivers_by_wins(fact: DataFrame, drivers: DataFrame, top: int = 10) -> DataFrame:
    """Drivers ranked in the top ``top`` by race wins, ties at the cut included.

    The cut is the win count of the ``top``-th driver, found by a distributed
    top-k (each partition keeps its best rows) and applied as a scalar
    sub-query; only the drivers above the cut are ranked together.
    """
    wins = (fact.filter(_race() & F.col("is_win"))
            .groupBy("driver_id").agg(F.count(F.lit(1)).alias("race_wins")))
    cut = wins.orderBy(F.desc("race_wins")).limit(top).agg(F.min("race_wins")).scalar()
    leaders = wins.filter(F.col("race_wins") >= cut)
    ranked = leaders.withColumn("rank", F.rank().over(Window.orderBy(F.desc("race_wins"))))
    return (ranked.join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
            .select("rank", "driver_id", "driver_name", "race_wins"))


def wins_by_season(fact: DataFrame) -> DataFrame:
    """Per season and session type: entries, wins, distinct winners, podiums, scoring entries."""
    return fact.groupBy("season", "session_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("is_win")).alias("wins"),
        F.countDistinct(F.when(F.col("is_win"), F.col("driver_id"))).alias("winners"),
        F.count_if(F.col("is_podium")).alias("podiums"),
        F.count_if(F.col("has_points")).alias("scoring"),
    )


# ---- reference SQL (DuckDB, over the landing tables) ----

_FACT = f"fact AS ({RESULTS_SPRINTS_FACT_SQL})"

DRIVER_SEASON_STANDINGS_SQL = f"""
WITH {_FACT},
totals AS (
  SELECT season, driver_id,
         coalesce(CAST(sum(points) AS DOUBLE), 0) AS points,
         coalesce(CAST(sum(points) FILTER (WHERE session_type = 'SPRINTS') AS DOUBLE), 0) AS sprint_points,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS race_wins,
         count(*) FILTER (WHERE session_type = 'RACE') AS race_entries
  FROM fact GROUP BY season, driver_id)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS standing
FROM totals"""

CONSTRUCTOR_SEASON_STANDINGS_SQL = f"""
WITH {_FACT},
totals AS (
  SELECT season, constructor_id,
         coalesce(CAST(sum(points) AS DOUBLE), 0) AS points,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS race_wins,
         count(DISTINCT driver_id) AS cars
  FROM fact GROUP BY season, constructor_id)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS standing
FROM totals"""

SEASON_CHAMPIONS_SQL = f"""
WITH standings AS ({DRIVER_SEASON_STANDINGS_SQL}), dims AS ({DIM_DRIVERS_SQL})
SELECT s.season, s.driver_id, d.driver_name, s.points, s.race_wins
FROM standings s LEFT JOIN dims d ON s.driver_id = d.driver_id
WHERE s.standing = 1"""

TITLE_MARGIN_SQL = f"""
WITH standings AS ({DRIVER_SEASON_STANDINGS_SQL}),
placed AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY points DESC, driver_id) AS place
           FROM standings)
SELECT season, count(*) AS drivers,
       max(points) FILTER (WHERE place = 1) AS champion_points,
       max(points) FILTER (WHERE place = 2) AS runner_up_points,
       max(points) FILTER (WHERE place = 1) - max(points) FILTER (WHERE place = 2) AS margin
FROM placed GROUP BY season"""

POINTS_RUNNING_TOTAL_SQL = f"""
WITH {_FACT},
per_round AS (SELECT season, driver_id, round, coalesce(CAST(sum(points) AS DOUBLE), 0) AS round_points
              FROM fact GROUP BY season, driver_id, round)
SELECT *, sum(round_points) OVER (PARTITION BY season, driver_id ORDER BY round
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_round"""

CONSTRUCTOR_POINTS_RUNNING_TOTAL_SQL = f"""
WITH {_FACT},
per_round AS (SELECT season, constructor_id, round,
                     coalesce(CAST(sum(points) AS DOUBLE), 0) AS round_points
              FROM fact GROUP BY season, constructor_id, round)
SELECT *, sum(round_points) OVER (PARTITION BY season, constructor_id ORDER BY round
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_round"""

SPRINT_VS_RACE_POINTS_SQL = f"""
WITH {_FACT},
per AS (SELECT season, driver_id,
               coalesce(CAST(sum(points) FILTER (WHERE session_type = 'RACE') AS DOUBLE), 0) AS race_points,
               coalesce(CAST(sum(points) FILTER (WHERE session_type = 'SPRINTS') AS DOUBLE), 0) AS sprint_points,
               count(*) FILTER (WHERE session_type = 'SPRINTS') AS sprints
        FROM fact GROUP BY season, driver_id)
SELECT season, driver_id, race_points, sprint_points,
       CASE WHEN race_points + sprint_points <> 0
            THEN sprint_points / (race_points + sprint_points) END AS sprint_share
FROM per WHERE sprints > 0"""

TOP_DRIVERS_BY_WINS_SQL = f"""
WITH {_FACT}, dims AS ({DIM_DRIVERS_SQL}),
wins AS (SELECT driver_id, count(*) AS race_wins FROM fact
         WHERE session_type = 'RACE' AND is_win GROUP BY driver_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY race_wins DESC) AS INTEGER) AS rank FROM wins)
SELECT r.rank, r.driver_id, d.driver_name, r.race_wins
FROM ranked r LEFT JOIN dims d ON r.driver_id = d.driver_id
WHERE r.rank <= 10"""

WINS_BY_SEASON_SQL = f"""
WITH {_FACT}
SELECT season, session_type, count(*) AS entries,
       count(*) FILTER (WHERE is_win) AS wins,
       count(DISTINCT driver_id) FILTER (WHERE is_win) AS winners,
       count(*) FILTER (WHERE is_podium) AS podiums,
       count(*) FILTER (WHERE has_points) AS scoring
FROM fact GROUP BY season, session_type"""
