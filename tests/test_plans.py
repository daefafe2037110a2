"""Physical plan shape: pushed filters, pruned columns, broadcast lookups,
one shuffle per de-duplication and no Python in the core jobs."""

import re

from pyspark.sql import functions as F

from paddock import jobs
from paddock.datasets import RESULTS
from paddock.operators.joins import spread_lookup

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_season_filter_reaches_both_scans(spark, small):
    plan = _plan(jobs.season_fact_slice(spark, small, 2001))
    assert len(re.findall(r"PushedFilters: \[[^\]]*EqualTo\(season,2001\)", plan)) == 2


def test_fact_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.fact(spark, small))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "url" not in schema and "landed_at" not in schema


def test_lookup_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.drivers_dimension(spark, small))
    assert "BroadcastHashJoin" in _plan(jobs.constructors_dimension(spark, small))


def test_keyed_dedup_shuffles_once_after_a_partial_group_limit(spark, small):
    plan = _plan(jobs.silver_table(spark, small, RESULTS))
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_core_jobs_stay_in_the_jvm(spark, small):
    for name in ("fact", "driver_season_standings", "race_classification_sheet",
                 "win_streaks", "fact_dimension_coverage", "duplicate_session_keys"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_top_drivers_uses_a_distributed_top_k_cut(spark, small):
    plan = _plan(jobs.top_drivers_by_wins(spark, small))
    assert "TakeOrderedAndProject" in plan or "Subquery" in plan


def test_coverage_joins_all_lookups_at_once(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.fact_dimension_coverage(spark, small)).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = re.findall(r"Left keys \[\d+\]: \[([^\]]*_kind[^\]]*)\]", plan)
    assert len(joins) == 1


def test_busy_key_is_spread_over_tasks(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") > 9, "busy").otherwise(F.col("id").cast("string")).alias("team"))
    names = spark.createDataFrame([("busy", "Busy Racing"), ("1", "One Racing")], "team string, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = spread_lookup(rows, names, "team", ["name"]).withColumn("task", F.spark_partition_id())
        found = joined.groupBy("name").agg(F.count("*"), F.countDistinct("task")).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    counts = {name: (n, tasks) for name, n, tasks in found}
    assert counts["Busy Racing"][0] == 3990 and counts["Busy Racing"][1] > 4
    assert counts["One Racing"][0] == 1 and counts[None][0] == 9


def test_lap_records_do_not_broadcast_the_calendar(spark, small):
    plan = _plan(jobs.circuit_lap_records(spark, small))
    assert re.search(r"SortMergeJoin[^\n]*\n(?:[^\n]+\n)*Left keys \[2\]: \[season", plan)


def test_driver_profiles_are_built_once(spark, small):
    assert "Scan parquet" not in _plan(jobs.driver_clusters(spark, small))
