"""What was known when: every version of an entry, and what corrections changed.

An entry is one driver, season, constructor and round. Deliveries repeat and correct it; at any
moment its current row is the one that a latest-version merge picks from the rows landed by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import SESSION_KEY
from paddock.functions.columns import title_case
from paddock.operators.cleaning import keep_first
from paddock.plans.merge import (
    LATEST_COLUMNS, MERGE_CORRECTED_RESULTS_SQL, TIE_BREAKS, TIE_COLUMNS, latest_order, seasons_in, tie_order,
)
from paddock.plans.sqltext import nulls_last, title_case_sql
from paddock.sources.store import TableStore

VALUES = ("race_date", "race_name", "grid_position", "completed_laps", "car_number", "points",
          "final_position", "final_position_text", "status")
HISTORY_COLUMNS = ("race_date", "race_name", "round", "season", "constructor_id", "driver_id", "grid_position",
                   "completed_laps", "car_number", "points", "final_position", "final_position_text", "status",
                   "version", "valid_from", "valid_to")
HISTORY = ("silver", "entry_history")


def by_season_and_driver(versions: DataFrame) -> DataFrame:
    """All versions of an entry in one task and those of a season in few, so that neither periods nor files need another shuffle."""
    return versions.repartitionByRange("season", "driver_id")


def states(versions: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """The current row of each entry at each time something of it landed (``valid_from``): the first by ``order``, then by the usual ties."""
    current = keep_first(versions, (*SESSION_KEY, "landed_at"), [*order, *tie_order()])
    return title_case(current, ("race_name",)).select(*SESSION_KEY, *VALUES, F.col("landed_at").alias("valid_from"))


def periods(states: DataFrame) -> DataFrame:
    """Unbroken periods without a changed value, numbered per entry; the last one is open."""
    by_time = Window.partitionBy(*SESSION_KEY).orderBy("valid_from")
    values = F.struct(*VALUES)
    changed = states.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_time))).where(~F.col("_same"))
    return changed.withColumns({"version": F.row_number().over(by_time), "valid_to": F.lead("valid_from").over(by_time)}
                               ).select(*HISTORY_COLUMNS)


def store_history(store: TableStore, versions: DataFrame) -> None:
    """Start a history from a first delivery, stored by season."""
    store.overwrite(periods(states(by_season_and_driver(versions))), *HISTORY, partition_by="season", gathered=True)


def extend_history(store: TableStore, versions: DataFrame) -> list[int]:
    """Add a delivery that landed after all stored ones: close the versions it changes and open new ones.

    Only the seasons it names are rewritten, and the same delivery twice changes nothing. Returns those seasons.
    """
    touched = seasons_in(versions)
    if touched:
        stored = store.table(*HISTORY).where(F.col("season").isin(touched)).select(
            *SESSION_KEY, *VALUES, F.col("valid_from").alias("landed_at"), F.lit(None).cast("string").alias("source_file"), F.lit(False).alias("new"))
        both = by_season_and_driver(stored.unionByName(versions.select(*LATEST_COLUMNS, F.lit(True).alias("new"))))
        store.replace_partitions(periods(states(both, [F.col("new")])), *HISTORY, "season", touched, gathered=True)
    return touched


def read_history(store: TableStore) -> DataFrame:
    return store.table(*HISTORY).select(*HISTORY_COLUMNS)


def corrections_effect(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Per season and driver: points and standing by the first delivery of each entry, and by the latest.

    Both come from one aggregation of the delivered versions. NULL points count as none; ties
    share a standing.
    """
    ties = [part for c in TIE_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    at = F.unix_micros("landed_at")

    def totals(versions: DataFrame) -> DataFrame:
        entries = versions.groupBy(*SESSION_KEY).agg(
            F.min(F.struct(at.alias("at"), *ties)).alias("first"), F.min(F.struct((-at).alias("at"), *ties)).alias("latest"))
        return entries.groupBy("season", "driver_id").agg(
            *(F.sum(F.col(f"{c}.points").cast("double")).alias(f"{c}_points") for c in ("first", "latest")))

    both = totals(results).unionByName(totals(sprints)).groupBy("season", "driver_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("first_points", "latest_points")))
    standing = {c: F.rank().over(Window.partitionBy("season").orderBy(F.desc(f"{c}_points"))) for c in ("first", "latest")}
    return both.withColumns({f"{c}_standing": rank for c, rank in standing.items()})


MEASURES = ("entries", "wins", "points")


def record_changes(versions: DataFrame) -> DataFrame:
    """What each delivery added to the entries, wins and points known of an entry, less what it took back (``at``: epoch microseconds)."""
    by_time = Window.partitionBy(*SESSION_KEY).orderBy("landed_at")
    known = {"entries": F.lit(1).cast("long"), "wins": F.coalesce((F.col("final_position") == 1).cast("long"), F.lit(0)),
             "points": F.coalesce(F.col("points").cast("double"), F.lit(0.0))}
    current = keep_first(versions, (*SESSION_KEY, "landed_at"), tie_order()).withColumns(known)
    return current.select("driver_id", "constructor_id", F.unix_micros("landed_at").alias("at"),
                          *((F.col(c) - F.coalesce(F.lag(c).over(by_time), F.lit(0))).alias(c) for c in MEASURES))


def records_before(changes: DataFrame, moments: DataFrame, who: str, prefix: str) -> DataFrame:
    """The record of ``who`` known just before each of ``moments`` (``who, at``).

    Changes are summed for each landing time first, so a busy constructor has no more rows here than there are deliveries.
    """
    steps = changes.groupBy(who, "at").agg(*(F.sum(c).alias(c) for c in MEASURES), F.lit(False).alias("asked"))
    asked = moments.select(who, "at").distinct().withColumns({**{c: F.lit(0) for c in MEASURES}, "asked": F.lit(True)})
    before = Window.partitionBy(who).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = {f"{prefix}_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in MEASURES}
    return steps.unionByName(asked).withColumns(sums).where("asked").select(who, "at", *sums)


def form_known_before_race(versions: DataFrame) -> DataFrame:
    """Per entry, the record of its driver and of its constructor as it was known when the race day began (00:00 UTC).

    A result corrected later counts as it stood then. Entries without a race date have no record (NULL).
    """
    day = F.unix_date("race_date").cast("long") * 86_400_000_000
    versions = versions.repartition("driver_id")  # one shuffle for all that is asked of entries and of drivers
    entries = keep_first(versions, SESSION_KEY, latest_order()).select(*SESSION_KEY, day.alias("at"))
    changes, dated = record_changes(versions), entries.where("at is not null")
    for who, prefix in (("driver_id", "driver"), ("constructor_id", "constructor")):
        entries = entries.join(records_before(changes, dated, who, prefix), [who, "at"], "left")
    return entries.select(*SESSION_KEY, *(f"{prefix}_{c}" for prefix in ("driver", "constructor") for c in MEASURES))


# ---- reference SQL (DuckDB, over the landing tables) ----

_KEY_SQL = "driver_id, season, constructor_id, round"
_VALUES_SQL = ", ".join(VALUES)

ENTRY_VERSION_HISTORY_SQL = f"""
WITH landed AS (
  SELECT date AS race_date, {title_case_sql('raceName')} AS race_name, round, season, constructorId AS constructor_id,
         driverId AS driver_id, grid AS grid_position, laps AS completed_laps, number AS car_number, points,
         position AS final_position, positionText AS final_position_text, status, landed_at AS valid_from
  FROM landing_results
  WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY driverId, season, constructorId, round, landed_at ORDER BY {nulls_last(TIE_BREAKS)}) = 1),
changed AS (
  SELECT * FROM landed
  WINDOW entry AS (PARTITION BY {_KEY_SQL} ORDER BY valid_from)
  QUALIFY lag(valid_from) OVER entry IS NULL OR row({_VALUES_SQL}) IS DISTINCT FROM lag(row({_VALUES_SQL})) OVER entry)
SELECT race_date, race_name, round, season, constructor_id, driver_id, grid_position, completed_laps, car_number, points,
       final_position, final_position_text, status, CAST(row_number() OVER entry AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER entry AS valid_to
FROM changed WINDOW entry AS (PARTITION BY {_KEY_SQL} ORDER BY valid_from)"""


def _points_sql(table: str, direction: str) -> str:
    return f"""
SELECT season, driverId AS driver_id, points FROM {table}
WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driverId, season, constructorId, round
                           ORDER BY landed_at {direction}, {nulls_last(TIE_BREAKS)}) = 1"""


def _totals_sql(direction: str) -> str:
    return f"""
SELECT season, driver_id, coalesce(CAST(sum(points) AS DOUBLE), 0) AS points
FROM ({_points_sql('landing_results', direction)} UNION ALL {_points_sql('landing_sprints', direction)}) u
GROUP BY season, driver_id"""


CORRECTIONS_EFFECT_SQL = f"""
SELECT f.season, f.driver_id, f.points AS first_points, l.points AS latest_points,
       CAST(rank() OVER (PARTITION BY f.season ORDER BY f.points DESC) AS INTEGER) AS first_standing,
       CAST(rank() OVER (PARTITION BY f.season ORDER BY l.points DESC) AS INTEGER) AS latest_standing
FROM ({_totals_sql('ASC')}) f JOIN ({_totals_sql('DESC')}) l ON f.season = l.season AND f.driver_id = l.driver_id"""


def _known_sql(who: str) -> str:
    return f"""
SELECT day, {who}, count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins, coalesce(CAST(sum(points) AS DOUBLE), 0) AS points
FROM known GROUP BY day, {who}"""


FORM_KNOWN_BEFORE_RACE_SQL = f"""
WITH latest AS ({MERGE_CORRECTED_RESULTS_SQL}),
known AS (
  SELECT d.day, r.* FROM (SELECT DISTINCT race_date AS day FROM latest WHERE race_date IS NOT NULL) d
  JOIN landing_results r ON r.landed_at < CAST(d.day AS TIMESTAMPTZ)
  WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.day, driverId, season, constructorId, round
                             ORDER BY landed_at DESC NULLS LAST, {nulls_last(TIE_BREAKS)}) = 1),
drivers AS ({_known_sql('driverId')}), teams AS ({_known_sql('constructorId')})
SELECT driver_id, season, constructor_id, round,
       {', '.join(f"CASE WHEN race_date IS NOT NULL THEN coalesce({side}.{c}, 0) END AS {name}_{c}"
                  for side, name in (('d', 'driver'), ('t', 'constructor')) for c in MEASURES)}
FROM latest l LEFT JOIN drivers d ON d.day = race_date AND d.driverId = driver_id
LEFT JOIN teams t ON t.day = race_date AND t.constructorId = constructor_id"""
