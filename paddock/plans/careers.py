"""Career reports: totals, debut cohorts, team stints, first wins and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import RACE
from paddock.plans.gold import DIM_CONSTRUCTORS_SQL, DIM_DRIVERS_SQL, RESULTS_SPRINTS_FACT_SQL
from paddock.plans.merge import MERGE_CORRECTED_RESULTS_SQL
from paddock.plans.silver import SILVER_RESULTS_SQL


def _race():
    return F.col("session_type") == RACE


def _career_totals(fact: DataFrame, key: str, other: str, other_alias: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.countDistinct("season").alias("seasons"),
        F.count_if(_race()).alias("race_entries"),
        F.count_if(_race() & F.col("is_win")).alias("race_wins"),
        F.count_if(_race() & F.col("is_podium")).alias("race_podiums"),
        F.coalesce(F.sum("points").cast("double"), F.lit(0.0)).alias("points"),
        F.countDistinct(other).alias(other_alias),
    )


def driver_career_summary(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career span, entries, wins, podiums, points and teams per driver."""
    totals = _career_totals(fact, "driver_id", "constructor_id", "constructors")
    return (totals.join(drivers.select("driver_id", "driver_name", "nationality_region"),
                        "driver_id", "left")
            .select("driver_id", "driver_name", "nationality_region", "first_season",
                    "last_season", "seasons", "race_entries", "race_wins", "race_podiums",
                    "points", "constructors"))


def constructor_career_summary(fact: DataFrame, constructors: DataFrame) -> DataFrame:
    """Span, entries, wins, podiums, points and drivers used per constructor."""
    totals = _career_totals(fact, "constructor_id", "driver_id", "drivers")
    return (totals.join(constructors.select("constructor_id", "constructor_name",
                                            "nationality_region"), "constructor_id", "left")
            .select("constructor_id", "constructor_name", "nationality_region", "first_season",
                    "last_season", "seasons", "race_entries", "race_wins", "race_podiums",
                    "points", "drivers"))


def debut_cohorts(fact: DataFrame) -> DataFrame:
    """Drivers by debut season: cohort size, how many ever won, mean career length."""
    careers = fact.filter(_race()).groupBy("driver_id").agg(
        F.min("season").alias("debut_season"),
        F.countDistinct("season").alias("career_seasons"),
        F.bool_or(F.col("is_win")).alias("won"),
    )
    return careers.groupBy("debut_season").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("won")).alias("winners"),
        F.avg("career_seasons").alias("avg_career_seasons"),
    )


def driver_constructor_stints(fact: DataFrame) -> DataFrame:
    """Runs of consecutive seasons a driver raced for one constructor.

    Seasons are numbered within each (driver, constructor); a run keeps
    ``season - number`` constant, which is the classic gaps-and-islands key.
    """
    seasons = (fact.filter(_race())
               .groupBy("driver_id", "constructor_id", "season")
               .agg(F.count(F.lit(1)).alias("entries")))
    order = Window.partitionBy("driver_id", "constructor_id").orderBy("season")
    islands = seasons.withColumn("_run", F.col("season") - F.row_number().over(order))
    return (islands.groupBy("driver_id", "constructor_id", "_run").agg(
                F.min("season").alias("first_season"),
                F.max("season").alias("last_season"),
                F.sum("entries").alias("race_entries"))
            .select("driver_id", "constructor_id", "first_season", "last_season",
                    (F.col("last_season") - F.col("first_season") + 1).alias("seasons"),
                    "race_entries"))


def full_years_between(born: F.Column, on: F.Column) -> F.Column:
    """Whole years from ``born`` to ``on``: the largest n with born + n years <= on,
    where 29 February moves to 28 February in other years."""
    n = F.year(on) - F.year(born)
    return F.when(born.isNull() | on.isNull(), F.lit(None).cast("int")) \
        .when(F.add_months(born, n * 12) <= on, n).otherwise(n - 1)


def driver_age_at_first_win(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win (earliest date, then smallest season and round)
    and the driver's age in whole years on that day."""
    wins = results.filter((F.col("final_position") == 1) & F.col("race_date").isNotNull())
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct("race_date", "season", "round")).alias("first"))
    born = drivers.select("driver_id", "date_of_birth")
    return (first.join(born, "driver_id", "left")
            .select("driver_id",
                    F.col("first.race_date").alias("first_win_date"),
                    F.col("first.season").alias("season"),
                    F.col("first.round").alias("round"),
                    full_years_between(F.col("date_of_birth"),
                                       F.col("first.race_date")).alias("age_years")))


def win_streaks(fact: DataFrame) -> DataFrame:
    """Longest run of consecutive race entries that were all wins, per winning driver.

    Entries are ordered by season, round and constructor. Each entry that was not won
    starts a new run, so one window over a driver's career numbers the runs; of equally
    long ones the earliest counts.
    """
    career = (Window.partitionBy("driver_id").orderBy("season", "round", "constructor_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    won = F.coalesce(F.col("is_win"), F.lit(False))
    runs = (fact.filter(_race()).select("driver_id", "season", "round", "constructor_id", won.alias("won"))
            .withColumn("run", F.count_if(~F.col("won")).over(career))
            .filter("won").groupBy("driver_id", "run").agg(
                F.count(F.lit(1)).alias("length"), F.min(F.struct("season", "round")).alias("start")))
    return (runs.groupBy("driver_id").agg(F.min(F.struct((-F.col("length")).alias("less"), "start")).alias("best"))
            .select("driver_id", (-F.col("best.less")).cast("int").alias("longest_streak"),
                    F.col("best.start.season").alias("start_season"), F.col("best.start.round").alias("start_round")))


def record_progression(entries: DataFrame) -> DataFrame:
    """Who first brought the all-time record of race entries, podiums and wins to each number, and in which race.

    Takes one row for each race entry. A driver gains at most one of each in a race, so a number is a record
    in the first race after which anyone has it; all who reach it there are listed.
    """
    races = entries.groupBy("driver_id", "season", "round").agg(
        F.lit(True).alias("entries"), F.bool_or(F.col("final_position").between(1, 3)).alias("podiums"),
        F.bool_or(F.col("final_position") == 1).alias("wins"))
    so_far = Window.partitionBy("driver_id").orderBy("season", "round")
    gained = ("entries", "podiums", "wins")
    counts = races.select("driver_id", "season", "round", *(  # NULL where the race added nothing
        F.when(F.col(c), F.count_if(F.col(c)).over(so_far)).alias(c) for c in gained))
    reached = counts.unpivot(["driver_id", "season", "round"], list(gained), "record", "record_count").where("record_count is not null")
    first = F.rank().over(Window.partitionBy("record", "record_count").orderBy("season", "round"))
    return (reached.withColumn("nth", first).where("nth = 1")
            .select("record", "record_count", "driver_id", "season", "round"))


# ---- reference SQL (DuckDB, over the landing tables) ----

_FACT = f"fact AS ({RESULTS_SPRINTS_FACT_SQL})"


def _career_sql(key: str, other: str, alias: str, dims: str, dim_cols: str) -> str:
    return f"""
WITH {_FACT}, dims AS ({dims}),
totals AS (
  SELECT {key}, min(season) AS first_season, max(season) AS last_season,
         count(DISTINCT season) AS seasons,
         count(*) FILTER (WHERE session_type = 'RACE') AS race_entries,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_win) AS race_wins,
         count(*) FILTER (WHERE session_type = 'RACE' AND is_podium) AS race_podiums,
         coalesce(CAST(sum(points) AS DOUBLE), 0) AS points,
         count(DISTINCT {other}) AS {alias}
  FROM fact GROUP BY {key})
SELECT t.{key}, {dim_cols}, t.first_season, t.last_season, t.seasons, t.race_entries,
       t.race_wins, t.race_podiums, t.points, t.{alias}
FROM totals t LEFT JOIN dims d ON t.{key} = d.{key}"""


DRIVER_CAREER_SUMMARY_SQL = _career_sql("driver_id", "constructor_id", "constructors",
                                        DIM_DRIVERS_SQL, "d.driver_name, d.nationality_region")
CONSTRUCTOR_CAREER_SUMMARY_SQL = _career_sql("constructor_id", "driver_id", "drivers",
                                             DIM_CONSTRUCTORS_SQL,
                                             "d.constructor_name, d.nationality_region")

DEBUT_COHORTS_SQL = f"""
WITH {_FACT},
careers AS (SELECT driver_id, min(season) AS debut_season, count(DISTINCT season) AS career_seasons,
                   bool_or(is_win) AS won
            FROM fact WHERE session_type = 'RACE' GROUP BY driver_id)
SELECT debut_season, count(*) AS drivers, count(*) FILTER (WHERE won) AS winners,
       avg(career_seasons) AS avg_career_seasons
FROM careers GROUP BY debut_season"""

DRIVER_CONSTRUCTOR_STINTS_SQL = f"""
WITH {_FACT},
seasons AS (SELECT driver_id, constructor_id, season, count(*) AS entries
            FROM fact WHERE session_type = 'RACE' GROUP BY driver_id, constructor_id, season),
islands AS (SELECT *, season - row_number() OVER (PARTITION BY driver_id, constructor_id
                                                   ORDER BY season) AS run
            FROM seasons)
SELECT driver_id, constructor_id, min(season) AS first_season, max(season) AS last_season,
       CAST(max(season) - min(season) + 1 AS INTEGER) AS seasons, sum(entries) AS race_entries
FROM islands GROUP BY driver_id, constructor_id, run"""

DRIVER_AGE_AT_FIRST_WIN_SQL = f"""
WITH silver AS ({SILVER_RESULTS_SQL}), dims AS ({DIM_DRIVERS_SQL}),
wins AS (SELECT driver_id, race_date, season, round,
                row_number() OVER (PARTITION BY driver_id ORDER BY race_date, season, round) AS pick
         FROM silver WHERE final_position = 1 AND race_date IS NOT NULL),
first AS (SELECT * FROM wins WHERE pick = 1),
aged AS (SELECT f.*, d.date_of_birth,
                CAST(year(f.race_date) - year(d.date_of_birth) AS INTEGER) AS n
         FROM first f LEFT JOIN dims d ON f.driver_id = d.driver_id)
SELECT driver_id, race_date AS first_win_date, season, round,
       CAST(CASE WHEN date_of_birth IS NULL THEN NULL
                 WHEN CAST(date_of_birth + to_years(n) AS DATE) <= race_date THEN n
                 ELSE n - 1 END AS INTEGER) AS age_years
FROM aged"""

WIN_STREAKS_SQL = f"""
WITH {_FACT},
entries AS (SELECT driver_id, season, round, constructor_id, coalesce(is_win, false) AS won,
                   row_number() OVER (PARTITION BY driver_id ORDER BY season, round, constructor_id) AS entry
            FROM fact WHERE session_type = 'RACE'),
wins AS (SELECT *, entry - row_number() OVER (PARTITION BY driver_id
                                               ORDER BY season, round, constructor_id) AS run
         FROM entries WHERE won),
runs AS (SELECT driver_id, run, CAST(count(*) AS INTEGER) AS longest_streak,
                min(season * 100000 + round) AS start_key
         FROM wins GROUP BY driver_id, run),
picked AS (SELECT *, row_number() OVER (PARTITION BY driver_id
                                         ORDER BY longest_streak DESC, start_key) AS pick
           FROM runs)
SELECT p.driver_id, p.longest_streak, w.season AS start_season, w.round AS start_round
FROM picked p JOIN (SELECT driver_id, run, season, round,
                           row_number() OVER (PARTITION BY driver_id, run ORDER BY season, round) AS k
                    FROM wins) w
  ON p.driver_id = w.driver_id AND p.run = w.run AND w.k = 1
WHERE p.pick = 1"""

RECORD_PROGRESSION_SQL = f"""
WITH races AS (
  SELECT driver_id, season, round, 1 AS entries, max(CASE WHEN final_position BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS podiums,
         max(CASE WHEN final_position = 1 THEN 1 ELSE 0 END) AS wins
  FROM ({MERGE_CORRECTED_RESULTS_SQL}) GROUP BY driver_id, season, round),
careers AS (
  SELECT record, driver_id, season, round, CAST(sum(gained) OVER (PARTITION BY record, driver_id ORDER BY season, round) AS BIGINT) AS record_count
  FROM (UNPIVOT races ON entries, podiums, wins INTO NAME record VALUE gained))
SELECT record, record_count, driver_id, season, round FROM (
  SELECT *, max(record_count) OVER (PARTITION BY record ORDER BY season, round GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM careers)
WHERE record_count > coalesce(before, 0)"""
