"""Data-quality audits and quarantines across the layers.

Each audit is a grouped aggregate or an anti/semi join; none collects rows to
the driver. Quarantines keep every offending row (repeats stay repeated) so
nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.datasets import RACE, SPRINT
from paddock.functions.columns import PLAIN_DECIMAL, missing_key_names, plain_decimal
from paddock.operators.cleaning import keys_present
from paddock.operators.joins import distinct_keys
from paddock.plans.gold import (
    DIM_CONSTRUCTORS_SQL,
    DIM_DRIVERS_SQL,
    DIM_RACES_SQL,
    RESULTS_SPRINTS_FACT_SQL,
)
from paddock.plans.silver import SILVER_CIRCUITS_SQL, SILVER_RACES_SQL

BRONZE_KEY = ("season", "round", "constructorId", "driverId")
BUSINESS_FIELDS = ("date", "raceName", "url", "grid", "laps", "number", "points", "position",
                   "positionText", "status")

QUARANTINE_COLUMNS = ("session_type", "missing_keys", "date", "raceName", "round", "season",
                      "constructorId", "driverId", "grid", "laps", "number", "points",
                      "position", "positionText", "status", "source_file")


def quarantine_null_key_sessions(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Every bronze race and sprint row lacking a key part, with the missing parts named."""
    names = {"season": "season", "round": "round", "constructorId": "constructor_id",
             "driverId": "driver_id"}

    def rejected(df: DataFrame, tag: str) -> DataFrame:
        return (df.filter(~keys_present(BRONZE_KEY))
                .withColumns({"session_type": F.lit(tag), "missing_keys": missing_key_names(names)})
                .select(*QUARANTINE_COLUMNS))

    return rejected(results, RACE).unionByName(rejected(sprints, SPRINT))


def _tagged_keys(results: DataFrame, sprints: DataFrame) -> DataFrame:
    return (results.withColumn("dataset", F.lit("results"))
            .unionByName(sprints.withColumn("dataset", F.lit("sprints")))
            .filter(keys_present(BRONZE_KEY)))


def _key_columns():
    return (F.col("dataset"), F.col("season"), F.col("round"),
            F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id"))


def duplicate_session_keys(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the number of differing versions and files."""
    version = F.struct(*BUSINESS_FIELDS)
    return (_tagged_keys(results, sprints).groupBy(*_key_columns()).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.size(F.collect_set(version)).cast("long").alias("distinct_versions"),
                F.size(F.collect_set("source_file")).cast("long").alias("file_count"))
            .filter(F.col("row_count") >= 2))


def car_number_conflicts(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Keys listed with two or more distinct car numbers."""
    return (_tagged_keys(results, sprints).groupBy(*_key_columns()).agg(
                F.countDistinct("number").alias("numbers"),
                F.min("number").alias("min_number"),
                F.max("number").alias("max_number"),
                F.count(F.lit(1)).alias("rows"))
            .filter(F.col("numbers") >= 2))


def invalid_coordinates(circuits_raw: DataFrame) -> DataFrame:
    """Circuit rows whose latitude or longitude text is missing, not a plain
    decimal number or out of range. Takes the landing rows with coordinates as text."""
    def valid(col: str, bound: int) -> F.Column:
        text = F.col(col)
        value = text.try_cast("double")
        return F.coalesce(plain_decimal(text) & value.between(-bound, bound), F.lit(False))

    lat_ok, long_ok = valid("lat", 90), valid("long", 180)
    problem = (F.when(~lat_ok & ~long_ok, "both").when(~lat_ok, "lat").when(~long_ok, "long"))
    return (circuits_raw.select("circuitId", F.col("lat").cast("string").alias("lat"),
                                F.col("long").cast("string").alias("long"),
                                problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def late_arrivals_by_season(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """How late session records land after their race, per dataset and season.

    Inputs carry ``date`` and ``landed_at``; the delay is whole days from the
    race date at 00:00 UTC, rounded down.
    """
    day_micros = 86_400_000_000
    delay = F.floor((F.unix_micros("landed_at") - F.unix_date("date").cast("long") * day_micros)
                    / F.lit(day_micros)).cast("int")

    def per(df: DataFrame, name: str) -> DataFrame:
        return (df.withColumn("_delay", delay).groupBy("season").agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count("date").alias("dated_rows"),
                    F.count_if(F.col("_delay") > 7).alias("late_rows"),
                    F.max("_delay").alias("max_delay_days"))
                .select(F.lit(name).alias("dataset"), "season", "rows", "dated_rows",
                        "late_rows", "max_delay_days"))

    return per(results, "results").unionByName(per(sprints, "sprints"))


def orphan_fact_races(fact: DataFrame, races_dim: DataFrame, races: DataFrame) -> DataFrame:
    """Races with fact rows but no race-dimension row, and whether silver knows them."""
    per_race = fact.groupBy("season", "round").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = races_dim.select("season", "round").dropDuplicates()
    in_silver = distinct_keys(races, ["season", "round"], "race_in_silver")
    return (per_race.join(known, ["season", "round"], "left_anti")
            .join(in_silver, ["season", "round"], "left")
            .select("season", "round", "fact_rows",
                    F.coalesce(F.col("race_in_silver"), F.lit(False)).alias("race_in_silver")))


def unmapped_nationalities(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Nationality values without a region, per entity, with their row counts."""
    def per(df: DataFrame, entity: str) -> DataFrame:
        return (df.filter(F.col("nationality_region").isNull())
                .groupBy("nationality").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(entity).alias("entity"), "nationality", "row_count"))

    return per(drivers, "driver").unionByName(per(constructors, "constructor"))


def circuit_id_conflicts(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Circuit ids kept more than once in silver and the extra race-dimension rows they cause."""
    repeated = (circuits.groupBy("circuit_id").agg(
                    F.count(F.lit(1)).alias("circuit_rows"),
                    F.countDistinct(F.struct("circuit_name")).alias("distinct_names"))
                .filter(F.col("circuit_rows") >= 2))
    race_counts = races.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races"))
    return (repeated.join(race_counts, "circuit_id", "left")
            .withColumn("races", F.coalesce(F.col("races"), F.lit(0)).cast("long"))
            .withColumn("extra_dim_rows", F.col("races") * (F.col("circuit_rows") - 1))
            .select("circuit_id", "circuit_rows", "distinct_names", "races", "extra_dim_rows"))


def fact_dimension_coverage(fact: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    """Fact rows per session type that find their race, driver and constructor.

    One pass over the fact counts rows per race, per driver and per constructor
    (grouping sets). The counts then meet the keys of all three lookups in a single join,
    each under its own kind of key, so neither a busy driver or team nor the keys
    that a grouping set leaves out gather in one task.
    """
    keys = ["session_type", "season", "round", "driver_id", "constructor_id"]
    counts = fact.groupingSets(
        [["session_type", "season", "round"], ["session_type", "driver_id"],
         ["session_type", "constructor_id"]], *keys,
    ).agg(F.count(F.lit(1)).alias("_n"),
          F.when(F.grouping("season") == 0, "race").when(F.grouping("driver_id") == 0, "driver")
          .otherwise("team").alias("_kind"))

    def keyed(df, kind, key, part):
        return df.select(F.lit(kind).alias("_kind"), F.col(key).cast("string").alias("_key"),
                         part.cast("string").alias("_part"))

    known = (keyed(races.filter(keys_present(["season", "round"])), "race", "season", F.col("round"))
             .union(keyed(drivers, "driver", "driver_id", F.lit("")))
             .union(keyed(constructors, "team", "constructor_id", F.lit("")))
             .distinct().withColumn("_found", F.lit(True)))
    is_race = F.col("_kind") == "race"
    asked = counts.select(
        "session_type", "_n", "_kind",
        F.when(is_race, F.col("season").cast("string")).otherwise(
            F.coalesce("driver_id", "constructor_id")).alias("_key"),
        F.when(is_race, F.col("round").cast("string")).otherwise("").alias("_part"))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    return (asked.join(known, ["_kind", "_key", "_part"], "left")
            .groupBy("session_type").agg(
                total(is_race).alias("fact_rows"),
                total(is_race & F.col("_found")).alias("with_race"),
                total((F.col("_kind") == "driver") & F.col("_found")).alias("with_driver"),
                total((F.col("_kind") == "team") & F.col("_found")).alias("with_constructor")))


def races_without_results(races: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver races with no race result in the fact (NULL keys never match)."""
    raced = fact.filter(F.col("session_type") == RACE).select("season", "round")
    return (races.join(raced, ["season", "round"], "left_anti")
            .select("season", "round", "race_name", "race_date"))


# ---- reference SQL (DuckDB, over the landing tables) ----

_FACT = f"fact AS ({RESULTS_SPRINTS_FACT_SQL})"

QUARANTINE_NULL_KEY_SESSIONS_SQL = """
SELECT session_type,
       concat_ws(',', CASE WHEN season IS NULL THEN 'season' END,
                      CASE WHEN round IS NULL THEN 'round' END,
                      CASE WHEN constructorId IS NULL THEN 'constructor_id' END,
                      CASE WHEN driverId IS NULL THEN 'driver_id' END) AS missing_keys,
       date, raceName, round, season, constructorId, driverId, grid, laps, number, points,
       position, positionText, status, source_file
FROM (SELECT *, 'RACE' AS session_type FROM landing_results
      UNION ALL SELECT *, 'SPRINTS' FROM landing_sprints) s
WHERE season IS NULL OR round IS NULL OR constructorId IS NULL OR driverId IS NULL"""

_KEYED = """(SELECT *, 'results' AS dataset FROM landing_results
      UNION ALL SELECT *, 'sprints' FROM landing_sprints) s
WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL
  AND driverId IS NOT NULL
GROUP BY dataset, season, round, constructorId, driverId"""

DUPLICATE_SESSION_KEYS_SQL = f"""
SELECT dataset, season, round, constructorId AS constructor_id, driverId AS driver_id,
       count(*) AS row_count,
       count(DISTINCT {{'a': date, 'b': raceName, 'c': url, 'd': grid, 'e': laps, 'f': number,
                        'g': points, 'h': position, 'i': positionText, 'j': status}}) AS distinct_versions,
       count(DISTINCT source_file) AS file_count
FROM {_KEYED}
HAVING count(*) >= 2"""

CAR_NUMBER_CONFLICTS_SQL = f"""
SELECT dataset, season, round, constructorId AS constructor_id, driverId AS driver_id,
       count(DISTINCT number) AS numbers, min(number) AS min_number, max(number) AS max_number,
       count(*) AS rows
FROM {_KEYED}
HAVING count(DISTINCT number) >= 2"""

_VALID = "coalesce(regexp_full_match({c}, '{p}') AND TRY_CAST({c} AS DOUBLE) BETWEEN -{b} AND {b}, false)"
_LAT_OK = _VALID.format(c="lat", p=PLAIN_DECIMAL.strip("^$"), b=90)
_LONG_OK = _VALID.format(c="long", p=PLAIN_DECIMAL.strip("^$"), b=180)

INVALID_COORDINATES_SQL = f"""
SELECT circuitId, lat, long,
       CASE WHEN NOT {_LAT_OK} AND NOT {_LONG_OK} THEN 'both'
            WHEN NOT {_LAT_OK} THEN 'lat' ELSE 'long' END AS problem
FROM landing_circuits
WHERE NOT {_LAT_OK} OR NOT {_LONG_OK}"""

LATE_ARRIVALS_BY_SEASON_SQL = """
WITH s AS (SELECT 'results' AS dataset, season, date, landed_at FROM landing_results
           UNION ALL SELECT 'sprints', season, date, landed_at FROM landing_sprints),
d AS (SELECT *, CAST(floor((epoch_us(landed_at) - epoch_us(CAST(date AS TIMESTAMPTZ)))
                           / 86400000000.0) AS INTEGER) AS delay FROM s)
SELECT dataset, season, count(*) AS rows, count(date) AS dated_rows,
       count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay) AS max_delay_days
FROM d GROUP BY dataset, season"""

ORPHAN_FACT_RACES_SQL = f"""
WITH {_FACT}, dim AS ({DIM_RACES_SQL}), races AS ({SILVER_RACES_SQL}),
per AS (SELECT season, round, count(*) AS fact_rows FROM fact GROUP BY season, round)
SELECT p.season, p.round, p.fact_rows,
       EXISTS (SELECT 1 FROM races r WHERE r.season = p.season AND r.round = p.round) AS race_in_silver
FROM per p
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.season = p.season AND d.round = p.round)"""

UNMAPPED_NATIONALITIES_SQL = f"""
WITH drivers AS ({DIM_DRIVERS_SQL}), constructors AS ({DIM_CONSTRUCTORS_SQL})
SELECT 'driver' AS entity, nationality, count(*) AS row_count FROM drivers
WHERE nationality_region IS NULL GROUP BY nationality
UNION ALL
SELECT 'constructor', nationality, count(*) FROM constructors
WHERE nationality_region IS NULL GROUP BY nationality"""

CIRCUIT_ID_CONFLICTS_SQL = f"""
WITH circuits AS ({SILVER_CIRCUITS_SQL}), races AS ({SILVER_RACES_SQL}),
rep AS (SELECT circuit_id, count(*) AS circuit_rows,
               count(DISTINCT {{'n': circuit_name}}) AS distinct_names
        FROM circuits GROUP BY circuit_id HAVING count(*) >= 2),
rc AS (SELECT circuit_id, count(*) AS races FROM races GROUP BY circuit_id)
SELECT rep.circuit_id, circuit_rows, distinct_names, coalesce(rc.races, 0) AS races,
       coalesce(rc.races, 0) * (circuit_rows - 1) AS extra_dim_rows
FROM rep LEFT JOIN rc ON rep.circuit_id = rc.circuit_id"""

FACT_DIMENSION_COVERAGE_SQL = f"""
WITH {_FACT}, races AS ({DIM_RACES_SQL}), drivers AS ({DIM_DRIVERS_SQL}),
constructors AS ({DIM_CONSTRUCTORS_SQL})
SELECT session_type, count(*) AS fact_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM races r
                                      WHERE r.season = f.season AND r.round = f.round)) AS with_race,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM drivers d
                                      WHERE d.driver_id = f.driver_id)) AS with_driver,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM constructors c
                                      WHERE c.constructor_id = f.constructor_id)) AS with_constructor
FROM fact f GROUP BY session_type"""

RACES_WITHOUT_RESULTS_SQL = f"""
WITH {_FACT}, races AS ({SILVER_RACES_SQL})
SELECT season, round, race_name, race_date FROM races r
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.session_type = 'RACE'
                  AND f.season = r.season AND f.round = r.round)"""
