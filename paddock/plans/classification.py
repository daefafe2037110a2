"""Reports over the latest version of each race and sprint entry: contradictions in a
classification, when titles were settled, and the longest races of each venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import RACE, SPRINT
from paddock.functions.columns import title_case
from paddock.plans.merge import LATEST_SPRINTS_SQL, MERGE_CORRECTED_RESULTS_SQL
from paddock.plans.sqltext import title_case_sql


def classification_conflicts(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Sessions whose classification contradicts itself, with what is wrong.

    ``shared_positions`` counts positions that several entries hold, ``missing_positions`` those from 1 to
    the last that none holds, ``points_out_of_order`` entries with more points than one placed better.
    That is found by the fewest points so far in order of position, so no entries are compared in pairs.
    Entries without a position are left out; NULL points are never more or less.
    """
    session = ("session_type", "season", "round")
    better = Window.partitionBy(*session).orderBy("final_position").rangeBetween(Window.unboundedPreceding, -1)
    entries = results.withColumn("session_type", F.lit(RACE)).unionByName(sprints.withColumn("session_type", F.lit(SPRINT)))
    placed = (entries.where("final_position is not null").select(*session, "final_position", "points")
              .withColumn("fewest", F.min("points").over(better)))
    positions = placed.groupBy(*session, "final_position").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("points") > F.col("fewest")).alias("out"))
    last = F.greatest(F.max("final_position"), F.lit(0))
    return positions.groupBy(*session).agg(
        F.count_if(F.col("entries") > 1).alias("shared_positions"),
        (last - F.count_if(F.col("final_position") >= 1)).alias("missing_positions"),
        F.sum("out").alias("points_out_of_order"),
    ).where("shared_positions > 0 or missing_positions > 0 or points_out_of_order > 0")


def title_clinch_round(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Per season the champion, the round after which nobody could catch them, and the rounds then left.

    A later round can bring a driver at most its stake, the most points that anyone took in it. The
    title is settled once the champion leads by more than all later stakes together. Seasons with a
    shared title have NULLs. Points are never negative, so the best total of the others only grows.
    """
    columns = ("season", "round", "driver_id", "points")
    points = (results.select(*columns).unionByName(sprints.select(*columns)).groupBy("season", "round", "driver_id")
              .agg(F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points")))
    totals = points.groupBy("season", "driver_id").agg(F.sum("points").alias("total"))
    champions = (totals.groupBy("season", "total").agg(F.count(F.lit(1)).alias("level"), F.min("driver_id").alias("champion"))
                 .groupBy("season").agg(F.max(F.struct("total", "level", "champion")).alias("top"), F.sum("level").alias("drivers"))
                 .select("season", "drivers", F.when(F.col("top.level") == 1, F.col("top.champion")).alias("champion")))
    so_far = F.sum("points").over(Window.partitionBy("season", "driver_id").orderBy("round"))
    leads = F.col("driver_id") == F.col("champion")
    rounds = (points.withColumn("so_far", so_far).join(champions, "season").groupBy("season", "round", "champion", "drivers")
              .agg(F.max("points").alias("stake"), F.max(F.when(leads, F.col("so_far"))).alias("own"),
                   F.max(F.when(~leads, F.col("so_far"))).alias("best")))
    by_round = Window.partitionBy("season").orderBy("round")
    later = by_round.rowsBetween(1, Window.unboundedFollowing)
    lead = F.coalesce(F.max("own").over(by_round), F.lit(0.0)) - F.coalesce(F.max("best").over(by_round), F.lit(0.0))
    settled = F.col("champion").isNotNull() & ((F.col("drivers") == 1) | (F.col("lead") > F.coalesce("open", F.lit(0.0))))
    first = (rounds.withColumns({"lead": lead, "open": F.sum("stake").over(later), "left": F.count(F.lit(1)).over(later)})
             .groupBy("season", "champion").agg(F.min(F.when(settled, F.struct("round", "left"))).alias("clinch")))
    return first.select("season", F.col("champion").alias("driver_id"), F.col("clinch.round").alias("clinch_round"),
                        F.col("clinch.left").alias("rounds_left"))


def circuit_lap_records(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per venue and season, who completed the most laps in a race there, beside the venue's record.

    ``races`` and ``circuits`` are as landed: a race counts for every venue that some row of it names, and
    a venue's name is the first by code point once title-cased. Ties all appear.
    """
    laps = results.where("completed_laps is not null").groupBy("season", "round", "driver_id").agg(F.max("completed_laps").alias("most_laps"))
    venues = races.where("circuitId is not null").select("season", "round", F.col("circuitId").alias("circuit_id")).distinct()
    names = (title_case(circuits.select(F.col("circuitId").alias("circuit_id"), F.col("circuitName").alias("circuit_name")), ("circuit_name",))
             .groupBy("circuit_id").agg(F.min("circuit_name").alias("circuit_name")))
    # A calendar takes far more memory than its file tells, so it is not broadcast.
    best = (laps.join(venues.hint("merge"), ["season", "round"]).groupBy("circuit_id", "season", "driver_id")
            .agg(F.max("most_laps").alias("most_laps")))
    tops = (best.withColumn("top", F.max("most_laps").over(Window.partitionBy("circuit_id", "season"))).where("most_laps = top")
            .withColumn("record_laps", F.max("most_laps").over(Window.partitionBy("circuit_id"))))
    return (tops.join(names, "circuit_id", "left")
            .select("circuit_id", "circuit_name", "season", "driver_id", "most_laps", "record_laps"))


# ---- reference SQL (DuckDB, over the landing tables) ----

_ENTRIES_SQL = f"""
SELECT 'RACE' AS session_type, * FROM ({MERGE_CORRECTED_RESULTS_SQL}) r
UNION ALL SELECT 'SPRINTS', * FROM ({LATEST_SPRINTS_SQL}) s"""

CLASSIFICATION_CONFLICTS_SQL = f"""
WITH placed AS (SELECT session_type, season, round, final_position AS place, points FROM ({_ENTRIES_SQL}) e
                WHERE final_position IS NOT NULL),
held AS (SELECT session_type, season, round, place, count(*) AS n FROM placed GROUP BY ALL),
faults AS (
  SELECT session_type, season, round, count(*) FILTER (n > 1) AS shared_positions,
         greatest(max(place), 0) - count(*) FILTER (place >= 1) AS missing_positions,
         (SELECT count(*) FROM placed p WHERE p.session_type = h.session_type AND p.season = h.season AND p.round = h.round
            AND EXISTS (SELECT 1 FROM placed b WHERE b.session_type = p.session_type AND b.season = p.season
                          AND b.round = p.round AND b.place < p.place AND b.points < p.points)) AS points_out_of_order
  FROM held h GROUP BY session_type, season, round)
SELECT * FROM faults WHERE shared_positions > 0 OR missing_positions > 0 OR points_out_of_order > 0"""

TITLE_CLINCH_ROUND_SQL = f"""
WITH entries AS ({_ENTRIES_SQL}),
points AS (SELECT season, round, driver_id, coalesce(CAST(sum(points) AS DOUBLE), 0) AS points FROM entries GROUP BY ALL),
rounds AS (SELECT season, round, max(points) AS stake FROM points GROUP BY ALL),
drivers AS (SELECT season, driver_id, sum(points) AS total FROM points GROUP BY ALL),
champions AS (SELECT season, CASE WHEN count(*) = 1 THEN min(driver_id) END AS driver_id
              FROM (SELECT * FROM drivers QUALIFY rank() OVER (PARTITION BY season ORDER BY total DESC) = 1) t GROUP BY season),
tables AS (SELECT r.season, r.round, d.driver_id, coalesce(sum(p.points), 0) AS so_far
           FROM rounds r JOIN drivers d ON r.season = d.season
           LEFT JOIN points p ON p.season = r.season AND p.driver_id = d.driver_id AND p.round <= r.round GROUP BY ALL),
settled AS (
  SELECT c.season, t.round FROM champions c JOIN tables t ON t.season = c.season AND t.driver_id = c.driver_id
  WHERE NOT EXISTS (SELECT 1 FROM tables o WHERE o.season = t.season AND o.round = t.round AND o.driver_id <> t.driver_id
                      AND t.so_far - o.so_far <= coalesce((SELECT sum(stake) FROM rounds l WHERE l.season = t.season AND l.round > t.round), 0))),
firsts AS (SELECT season, min(round) AS round FROM settled GROUP BY season)
SELECT c.season, c.driver_id, f.round AS clinch_round,
       CASE WHEN f.round IS NOT NULL THEN (SELECT count(*) FROM rounds r WHERE r.season = c.season AND r.round > f.round) END AS rounds_left
FROM champions c LEFT JOIN firsts f ON c.season = f.season"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH best AS (
  SELECT v.circuit_id, r.season, r.driver_id, max(r.completed_laps) AS most_laps
  FROM ({MERGE_CORRECTED_RESULTS_SQL}) r
  JOIN (SELECT DISTINCT season, round, circuitId AS circuit_id FROM landing_races WHERE circuitId IS NOT NULL) v
    ON r.season = v.season AND r.round = v.round
  WHERE r.completed_laps IS NOT NULL GROUP BY ALL)
SELECT b.circuit_id, (SELECT min({title_case_sql('circuitName')}) FROM landing_circuits c WHERE c.circuitId = b.circuit_id) AS circuit_name,
       b.season, b.driver_id, b.most_laps, b.record_laps
FROM (SELECT *, max(most_laps) OVER (PARTITION BY circuit_id) AS record_laps,
             rank() OVER (PARTITION BY circuit_id, season ORDER BY most_laps DESC) AS place FROM best) b
WHERE place = 1"""
