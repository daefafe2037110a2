"""Job entry points over a landing snapshot folder.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds the landing
datasets as Parquet tables (``landing_circuits`` ... ``landing_sprints``, see
``paddock.sources.snapshot``). A job builds the layers it needs from the
snapshot within one plan (bronze -> silver -> gold -> report), so Catalyst
prunes every column and row the report does not use, and returns a lazy
DataFrame; writing it is up to the caller. The jobs that make a table of a layer
(``clean_*``, ``dim_*``, ``results_sprints_fact`` and the quarantines) store it, built
from the stored layer below, and return it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.datasets import ALL, CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, SPRINTS, Dataset
from paddock.plans import (
    approx, audits, careers, classification, gold, history, identities, merge, models, network, profile, racecraft, ratings, refresh,
    silver, standings,
)
from paddock.session import new_run_id, warehouse_dir
from paddock.sources.lookup import nationality_region
from paddock.sources.snapshot import bronze_from_snapshot, read_snapshot
from paddock.sources.store import TableStore


# ---- layers built from the snapshot ----

def bronze(spark: SparkSession, tables_dir: str, dataset: Dataset) -> DataFrame:
    return bronze_from_snapshot(spark, tables_dir, dataset)


def silver_table(spark: SparkSession, tables_dir: str, dataset: Dataset) -> DataFrame:
    return silver.clean(bronze(spark, tables_dir, dataset), dataset)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.results_sprints(silver_table(spark, tables_dir, RESULTS),
                                silver_table(spark, tables_dir, SPRINTS))


def races_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_races(silver_table(spark, tables_dir, RACES),
                          silver_table(spark, tables_dir, CIRCUITS))


def drivers_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_drivers(silver_table(spark, tables_dir, DRIVERS), nationality_region(spark))


def constructors_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_constructors(silver_table(spark, tables_dir, CONSTRUCTORS),
                                 nationality_region(spark))


# ---- stored tables ----

def job_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table store for one job run, under the session's warehouse folder."""
    run = new_run_id()
    return TableStore(spark, f"{warehouse_dir(spark)}/paddock-jobs/{label}-{run}",
                      prefix=f"pj_{run}")


def stored(spark: SparkSession, tables_dir: str, layer: str, name: str) -> DataFrame:
    """One table of a layer, stored after the tables below it and read back."""
    return refresh.store_with_inputs(job_store(spark, name), lambda dataset: bronze(spark, tables_dir, dataset), layer, name)


# ---- silver ----

def clean_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver circuits: id required, whole-row repeats removed, name and locality title-cased."""
    return stored(spark, tables_dir, "silver", "circuits")


def clean_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver races: one row per (season, round), race name title-cased."""
    return stored(spark, tables_dir, "silver", "races")


def clean_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver constructors: one row per id, nationality title-cased."""
    return stored(spark, tables_dir, "silver", "constructors")


def clean_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver drivers: name flattened, one row per id, name and nationality title-cased."""
    return stored(spark, tables_dir, "silver", "drivers")


def clean_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver results: four-part key required and unique, repeatable survivor."""
    return stored(spark, tables_dir, "silver", "results")


def clean_sprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sprints: the cleaning of silver results, on sprint rows."""
    return stored(spark, tables_dir, "silver", "sprints")


def rejected_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rows rejected for a missing key part, per dataset."""
    return silver.rejected_key_counts(bronze(spark, tables_dir, RESULTS),
                                      bronze(spark, tables_dir, SPRINTS))


def bronze_season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load audit: bronze rows per season for results and sprints."""
    from paddock.plans.bronze import session_season_counts
    return session_season_counts(bronze(spark, tables_dir, RESULTS),
                                 bronze(spark, tables_dir, SPRINTS))


# ---- gold ----

def dim_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold race dimension."""
    return stored(spark, tables_dir, "gold", "dim_races")


def dim_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold constructor dimension with nationality regions."""
    return stored(spark, tables_dir, "gold", "dim_constructors")


def dim_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold driver dimension with nationality regions."""
    return stored(spark, tables_dir, "gold", "dim_drivers")


def results_sprints_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold fact of race and sprint entries with win, podium and points flags."""
    return stored(spark, tables_dir, "gold", "results_sprints")


def season_fact_slice(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """All fact entries of one season (default 2025); readers filter on the flags."""
    return gold.season_slice(fact(spark, tables_dir), season)


# ---- standings ----

def driver_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.driver_season_standings(fact(spark, tables_dir))


def constructor_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.constructor_season_standings(fact(spark, tables_dir))


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.season_champions(driver_season_standings(spark, tables_dir),
                                      drivers_dimension(spark, tables_dir))


def title_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.title_margin(driver_season_standings(spark, tables_dir))


def points_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.points_running_total(fact(spark, tables_dir))


def constructor_points_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.constructor_points_running_total(fact(spark, tables_dir))


def sprint_vs_race_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.sprint_vs_race_points(fact(spark, tables_dir))


def top_drivers_by_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.top_drivers_by_wins(fact(spark, tables_dir),
                                         drivers_dimension(spark, tables_dir))


def wins_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.wins_by_season(fact(spark, tables_dir))


# ---- careers ----

def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.driver_career_summary(fact(spark, tables_dir),
                                         drivers_dimension(spark, tables_dir))


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.constructor_career_summary(fact(spark, tables_dir),
                                              constructors_dimension(spark, tables_dir))


def debut_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.debut_cohorts(fact(spark, tables_dir))


def driver_constructor_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.driver_constructor_stints(fact(spark, tables_dir))


def driver_age_at_first_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.driver_age_at_first_win(silver_table(spark, tables_dir, RESULTS),
                                           drivers_dimension(spark, tables_dir))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.win_streaks(fact(spark, tables_dir))


# ---- race reports ----

def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.grid_to_finish_gain(fact(spark, tables_dir))


def pole_to_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.pole_to_win_rate(fact(spark, tables_dir))


def dnf_rate_by_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.dnf_rate_by_constructor(fact(spark, tables_dir))


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.teammate_head_to_head(fact(spark, tables_dir))


def circuit_most_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.circuit_most_wins(fact(spark, tables_dir), races_dimension(spark, tables_dir))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.status_breakdown(fact(spark, tables_dir))


def podiums_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.podiums_by_region(fact(spark, tables_dir), drivers_dimension(spark, tables_dir))


def points_by_constructor_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.points_by_constructor_region(fact(spark, tables_dir),
                                                  constructors_dimension(spark, tables_dir))


def races_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.races_per_country(races_dimension(spark, tables_dir))


def race_classification_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racecraft.race_classification_sheet(
        fact(spark, tables_dir), silver_table(spark, tables_dir, RACES),
        drivers_dimension(spark, tables_dir), constructors_dimension(spark, tables_dir))


# ---- audits ----

def quarantine_null_key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze results and sprints, then the rows without a whole key in a table of their own."""
    store = job_store(spark, "quarantine-sessions")
    results, sprints = (refresh.store_with_inputs(store, lambda dataset: bronze(spark, tables_dir, dataset), "bronze", d.name)
                        for d in (RESULTS, SPRINTS))
    store.overwrite(audits.quarantine_null_key_sessions(results, sprints), "audit", "quarantined_sessions")
    return store.table("audit", "quarantined_sessions")


def duplicate_session_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_session_keys(bronze(spark, tables_dir, RESULTS),
                                         bronze(spark, tables_dir, SPRINTS))


def car_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.car_number_conflicts(bronze(spark, tables_dir, RESULTS),
                                       bronze(spark, tables_dir, SPRINTS))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the venues with an unusable coordinate text in a table of their own."""
    store = job_store(spark, "quarantine-circuits")
    store.overwrite(audits.invalid_coordinates(read_snapshot(spark, tables_dir, CIRCUITS)), "audit", "quarantined_circuits")
    return store.table("audit", "quarantined_circuits")


def late_arrivals_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arrivals_by_season(read_snapshot(spark, tables_dir, RESULTS),
                                          read_snapshot(spark, tables_dir, SPRINTS))


def orphan_fact_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_fact_races(fact(spark, tables_dir), races_dimension(spark, tables_dir),
                                    silver_table(spark, tables_dir, RACES))


def unmapped_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unmapped_nationalities(drivers_dimension(spark, tables_dir),
                                         constructors_dimension(spark, tables_dir))


def circuit_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.circuit_id_conflicts(silver_table(spark, tables_dir, CIRCUITS),
                                       silver_table(spark, tables_dir, RACES))


def fact_dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fact_dimension_coverage(
        fact(spark, tables_dir), races_dimension(spark, tables_dir),
        drivers_dimension(spark, tables_dir), constructors_dimension(spark, tables_dir))


def races_without_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.races_without_results(silver_table(spark, tables_dir, RACES),
                                        fact(spark, tables_dir))


# ---- stored-table jobs: merges, partitioned writes, incremental refresh ----

def median_arrival(rows: DataFrame) -> int:
    """Approximate median of ``landed_at`` in epoch microseconds (one scalar)."""
    return rows.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5, 10000)).first()[0]


def _arrived_by(cutoff: int):
    return F.unix_micros("landed_at") <= F.lit(cutoff)


def merge_corrected_results(spark: SparkSession, tables_dir: str,
                            cutoff: int | None = None) -> DataFrame:
    """Latest delivered version of every result entry, loaded in two steps: the
    deliveries up to ``cutoff`` (epoch microseconds; default the median arrival),
    then the rest merged in. The result is the same for any cutoff."""
    rows = bronze_from_snapshot(spark, tables_dir, RESULTS, keep_arrival=True)
    versions = merge.entry_versions(rows)
    cut = median_arrival(rows) if cutoff is None else cutoff
    store = job_store(spark, "merge")
    merge.load_latest(store, versions.filter(_arrived_by(cut)))
    merge.merge_latest(store, versions.filter(~_arrived_by(cut)))
    return merge.read_latest(store)


def partitioned_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gold fact partitioned by season and report rows per partition."""
    store = job_store(spark, "partitioned")
    store.overwrite(fact(spark, tables_dir), "gold", "results_sprints", partition_by="season")
    return merge.rows_per_season_partition(store)


def incremental_season_refresh(spark: SparkSession, tables_dir: str,
                               cutoff: int | None = None) -> DataFrame:
    """Store the fact from deliveries up to ``cutoff``, then rebuild only the
    seasons that later deliveries touch; return the whole stored fact."""
    results = bronze_from_snapshot(spark, tables_dir, RESULTS, keep_arrival=True)
    sprints = bronze_from_snapshot(spark, tables_dir, SPRINTS, keep_arrival=True)
    cut = median_arrival(results) if cutoff is None else cutoff
    store = job_store(spark, "incremental")
    old_r, old_s = results.filter(_arrived_by(cut)), sprints.filter(_arrived_by(cut))
    merge.store_fact(store, old_r.drop("landed_at"), old_s.drop("landed_at"))
    merge.refresh_seasons(store, results.drop("landed_at"), sprints.drop("landed_at"),
                          results.filter(~_arrived_by(cut)), sprints.filter(~_arrived_by(cut)))
    return merge.read_fact(store)


# ---- reports over delivered versions ----

def delivered_versions(spark: SparkSession, tables_dir: str, dataset: Dataset) -> DataFrame:
    """All delivered rows of race or sprint entries with a whole key."""
    return merge.entry_versions(bronze_from_snapshot(spark, tables_dir, dataset, keep_arrival=True))


def latest_entries(spark: SparkSession, tables_dir: str, dataset: Dataset) -> DataFrame:
    """The latest version of each race or sprint entry."""
    return merge.latest_versions(delivered_versions(spark, tables_dir, dataset))


def entry_version_history(spark: SparkSession, tables_dir: str, cutoff: int | None = None) -> DataFrame:
    """Every version of each result entry with the period in which it was current.

    The history is stored from the deliveries up to ``cutoff`` (epoch microseconds; default the
    median arrival) and then extended by the later ones; the result is the same for any cutoff.
    """
    versions = delivered_versions(spark, tables_dir, RESULTS)
    cut = median_arrival(versions) if cutoff is None else cutoff
    store = job_store(spark, "history")
    history.store_history(store, versions.filter(_arrived_by(cut)))
    history.extend_history(store, versions.filter(~_arrived_by(cut)))
    return history.read_history(store)


def corrections_effect_on_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's standings as first delivered and as they stand now."""
    return history.corrections_effect(delivered_versions(spark, tables_dir, RESULTS), delivered_versions(spark, tables_dir, SPRINTS))


def classification_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification.classification_conflicts(latest_entries(spark, tables_dir, RESULTS), latest_entries(spark, tables_dir, SPRINTS))


def title_clinch_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification.title_clinch_round(latest_entries(spark, tables_dir, RESULTS), latest_entries(spark, tables_dir, SPRINTS))


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification.circuit_lap_records(latest_entries(spark, tables_dir, RESULTS), read_snapshot(spark, tables_dir, RACES),
                                              read_snapshot(spark, tables_dir, CIRCUITS))


def driver_and_car_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.driver_and_car_ratings(ratings.race_scores(latest_entries(spark, tables_dir, RESULTS)))


def form_known_before_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.form_known_before_race(delivered_versions(spark, tables_dir, RESULTS))


def record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.record_progression(latest_entries(spark, tables_dir, RESULTS))


# ---- raw datasets ----

def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.landing_profile({dataset.name: read_snapshot(spark, tables_dir, dataset) for dataset in ALL})


def driver_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identities.driver_identities(read_snapshot(spark, tables_dir, DRIVERS))


# ---- approximate aggregates, networks and models ----

def approx_distinct_drivers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_drivers_by_season(fact(spark, tables_dir))


def approx_laps_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_laps_quantiles(fact(spark, tables_dir))


def approx_heavy_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_constructors(fact(spark, tables_dir))


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.teammate_components(fact(spark, tables_dir))


def driver_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.driver_pagerank(fact(spark, tables_dir))


def podium_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.podium_classifier(fact(spark, tables_dir))


def dnf_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dnf_classifier(fact(spark, tables_dir))


def driver_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.driver_clusters(fact(spark, tables_dir))


# ---- single operators over the landing tables ----

def session_rows_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze result rows whose four key parts are all present (before de-duplication)."""
    from paddock.operators.cleaning import require_keys
    return require_keys(bronze(spark, tables_dir, RESULTS),
                        ("season", "round", "constructorId", "driverId"))


def fact_where(spark: SparkSession, tables_dir: str, predicate: str = "season = 2025") -> DataFrame:
    """Fact rows matching a SQL predicate string, pushed down like any filter."""
    return fact(spark, tables_dir).filter(predicate)
