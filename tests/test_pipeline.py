"""Stored layers, refreshes and streams on small landing areas built by the tests."""

import os

import pytest
from pyspark.sql import functions as F
from paddock.plans import refresh
from paddock.sources.store import TableStore
from tests.files import landing_area, session_record, write_json_lines, write_lines

EXPECTED_COUNTS = {
    ("bronze", "circuits"): 3, ("bronze", "races"): 3, ("bronze", "constructors"): 2,
    ("bronze", "drivers"): 2, ("bronze", "results"): 3, ("bronze", "sprints"): 2,
    ("silver", "circuits"): 2, ("silver", "races"): 3, ("silver", "constructors"): 2,
    ("silver", "drivers"): 2, ("silver", "results"): 3, ("silver", "sprints"): 2,
    ("gold", "dim_races"): 2, ("gold", "ref_nationality_region"): 45,
    ("gold", "dim_constructors"): 2, ("gold", "dim_drivers"): 2, ("gold", "results_sprints"): 5,
}


def _store(spark, workdir, prefix):
    return TableStore(spark, os.path.join(workdir, "tables"), prefix=prefix)


def _counts(df):
    return {(r.layer, r.table_name): r.row_count for r in df.collect()}


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_refreshes_leave_no_shuffle_files_behind(spark, workdir):
    root, store = landing_area(os.path.join(workdir, "landing")), TableStore(spark, os.path.join(workdir, "tables"), prefix="swept")
    before = _shuffle_files(spark)
    refresh.full_refresh(spark, root, store)
    refresh.checked_gold_refresh(store)
    assert _shuffle_files(spark) <= before


def test_full_refresh_counts_and_rerun(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "fr")
    assert _counts(refresh.full_refresh(spark, root, store)) == EXPECTED_COUNTS
    first = store.table("gold", "results_sprints").collect()
    assert _counts(refresh.full_refresh(spark, root, store)) == EXPECTED_COUNTS
    assert sorted(map(tuple, store.table("gold", "results_sprints").collect())) == \
        sorted(map(tuple, first))


def test_failed_refresh_keeps_the_previous_table(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "ff")
    refresh.full_refresh(spark, root, store)
    before = store.table("bronze", "races").count()
    write_lines(os.path.join(root, "races.csv"), [
        "season,round,url,raceName,date,circuitId", 'oops,1,"u","a",2001-05-06,"c1"'])
    with pytest.raises(Exception):
        refresh.full_refresh(spark, root, store)
    assert store.table("bronze", "races").count() == before


def test_resume_rebuilds_only_what_is_missing_or_stale(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "rs")
    refresh.refresh(spark, root, store, refresh.ALL_TABLES[:8])
    kept = store.version("bronze", "results")
    store.write_version(refresh.build_table(store, "silver", "drivers").limit(0), "silver", "drivers")  # never published
    assert _counts(refresh.resume_refresh(spark, root, store)) == EXPECTED_COUNTS
    assert store.version("bronze", "results") == kept
    # New landing data makes the stored bronze stale: a resume rebuilds it and its dependants.
    write_json_lines(os.path.join(root, "results", "c.json"), [session_record(rnd=3, driver="d2")])
    counts = _counts(refresh.resume_refresh(spark, root, store))
    assert counts[("bronze", "results")] == 4 and counts[("gold", "results_sprints")] == 6


def test_layer_refreshes_in_turn_equal_a_full_refresh(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "lr")
    counts = {}
    for layer in ("bronze", "silver", "gold"):
        counts.update(_counts(refresh.layer_refresh(spark, root, store, layer)))
    assert counts == EXPECTED_COUNTS


def test_schema_catalog_lists_every_column(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "sc")
    refresh.full_refresh(spark, root, store)
    catalog = refresh.table_schema_catalog(store)
    per_layer = dict(catalog.groupBy("layer").count().collect())
    assert per_layer == {"bronze": 62, "silver": 56, "gold": 33}
    name_type = catalog.filter("table_name = 'drivers' AND layer = 'bronze' AND position = 2").first()
    assert name_type.data_type == "struct<givenName:string,familyName:string>"


def test_partition_replacement_leaves_other_seasons_untouched(spark, workdir):
    store = _store(spark, workdir, "pr")
    df = spark.createDataFrame([(1, 2000), (2, 2001), (3, 2002)], "v int, season int")
    store.overwrite(df, "gold", "t", partition_by="season")
    untouched = set(store.table("gold", "t").filter("season = 2000")
                    .select(F.input_file_name()).distinct().collect())
    store.replace_partitions(spark.createDataFrame([(20, 2001), (30, 2003)], "v int, season int"),
                             "gold", "t", "season", [2001, 2002, 2003])
    rows = sorted(tuple(r) for r in store.table("gold", "t").collect())
    assert rows == [(1, 2000), (20, 2001), (30, 2003)]
    assert set(store.table("gold", "t").filter("season = 2000")
               .select(F.input_file_name()).distinct().collect()) == untouched


def test_a_partition_can_be_replaced_from_its_own_rows(spark, workdir):
    store = _store(spark, workdir, "po")
    store.overwrite(spark.createDataFrame([(1, 2000), (2, 2001)], "v int, season int"), "gold", "t", partition_by="season")
    doubled = store.table("gold", "t").where("season = 2001").selectExpr("v * 2 as v", "season")
    store.replace_partitions(doubled, "gold", "t", "season", [2001])
    assert sorted(map(tuple, store.table("gold", "t").collect())) == [(1, 2000), (4, 2001)]


def test_whole_tables_are_replaced_in_one_step(spark, workdir):
    """Rows, columns and types may all change; a reader that has opened the old version keeps it."""
    store = _store(spark, workdir, "ow")
    store.overwrite(spark.range(3), "gold", "t", built_from="a")
    opened = store.table("gold", "t")
    version = store.write_version(spark.createDataFrame([("x", 1.5)], "name string, v double"), "gold", "t", built_from="b")
    assert store.table("gold", "t").count() == 3 and store.built_from("gold", "t") == "a"
    store.publish(version, "gold", "t")
    assert [tuple(r) for r in store.table("gold", "t").collect()] == [("x", 1.5)]
    assert store.built_from("gold", "t") == "b" and opened.count() == 3
    assert [r.tableName for r in spark.sql("SHOW TABLES IN ow_gold").collect()] == ["t"]


def test_reading_an_unpublished_table_fails(spark, workdir):
    with pytest.raises(LookupError):
        _store(spark, workdir, "no").table("gold", "t")


def test_loads_record_their_audits(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"), results={"results/a.json": [
        session_record(driver="d1"), session_record(driver=None), session_record(season=2002, constructor=None)]})
    store = _store(spark, workdir, "au")
    refresh.full_refresh(spark, root, store)
    assert sorted(tuple(r) for r in store.table("audit", "bronze_results").collect()) == [("results", 2001, 2), ("results", 2002, 1)]
    assert tuple(store.table("audit", "silver_results").first()) == (3, 2, 1)


def test_one_table_is_rebuilt_from_stored_tables_alone(spark, workdir):
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "tr")
    refresh.full_refresh(spark, root, store)
    before = {t: store.version(*t) for t in refresh.ALL_TABLES}
    write_lines(os.path.join(root, "races.csv"), ["not,a,landing,file"])
    got = refresh.table_rebuild(store, "silver", "results").collect()
    assert {(r.layer, r.table_name): r.row_count for r in got} == EXPECTED_COUNTS
    assert [(r.layer, r.table_name) for r in got if r.rebuilt] == [("silver", "results")]
    assert [t for t in before if store.version(*t) != before[t]] == [("silver", "results")]
    with pytest.raises(KeyError):
        refresh.table_rebuild(store, "bronze", "results")


def test_gold_tables_are_published_only_if_their_key_holds(spark, workdir):
    """Circuit c1 stands twice in silver, with two names, so its race comes twice; a driver lacks an id."""
    root = landing_area(os.path.join(workdir, "landing"))
    store = _store(spark, workdir, "cg")
    refresh.full_refresh(spark, root, store)
    before = {name: store.version("gold", name) for name in refresh.GOLD_KEYS}
    circuits, drivers = store.table("silver", "circuits"), store.table("silver", "drivers")
    store.overwrite(circuits.unionByName(circuits.where("circuit_id = 'c1'").withColumn("circuit_name", F.lit("Other"))), "silver", "circuits")
    store.overwrite(drivers.withColumn("driver_id", F.when(F.col("driver_id") != "d2", F.col("driver_id"))), "silver", "drivers")
    got = {r.table_name: tuple(r)[1:] for r in refresh.checked_gold_refresh(store).collect()}
    good = (0, 0, True)
    assert got == {"dim_races": (0, 1, False), "ref_nationality_region": good, "dim_constructors": good,
                   "dim_drivers": (1, 0, False), "results_sprints": good}
    assert {name for name in before if store.version("gold", name) == before[name]} == {"dim_races", "dim_drivers"}
    assert store.table("gold", "dim_races").count() == 2
