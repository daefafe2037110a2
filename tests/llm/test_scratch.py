"""Which side of a join counts as small. The rows are made up."""

from pyspark.sql import functions as F

from paddock.llm.scratch import is_small, join_small


def test_size_is_measured_in_rows_and_bytes(spark):
    rows = spark.range(100).select("id", F.lit(None).cast("string").alias("none"), F.repeat(F.lit("x"), 1000).alias("text"),
                                   F.array_repeat(F.struct(F.lit(1).alias("a"), F.lit("long" * 25).alias("b")), 10).alias("pairs"),
                                   F.array_repeat(F.col("id"), 50).alias("ids"))
    assert is_small(rows) and is_small(rows.limit(0)) and not is_small(rows, max_rows=99)
    for column, size in (("text", 100_000), ("pairs", 100_000), ("ids", 40_000), ("id", 800)):
        assert not is_small(rows.select(column), max_bytes=size - 1) and is_small(rows.select(column), max_bytes=2 * size), column


def test_large_sides_are_not_broadcast(spark):
    big = spark.range(300_000)
    assert "BroadcastExchange" in join_small(big, spark.range(10), "id")._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastExchange" not in join_small(big, big, "id")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
