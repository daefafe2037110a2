"""Exact deduplication of documents against everything that a stream has seen before.

A stateful stream keeps one entry for each distinct text: its digest, the smallest
document id that carries it, where that document lies (file and row) and the number of
copies. The state is kept on disk, never expires and is committed to the shared checkpoint
folder, so documents delivered later are compared with all earlier ones. A digest met twice
is only a hit: the whole texts behind it are then compared byte by byte. Everything runs on
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own, most of them small: don't set disk aside for their logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _described(rows: DataFrame, digest) -> DataFrame:
    """Each row's place (id, file and row), its text with single spaces, and the digest of that."""
    at = rows.metadataColumn("_metadata")
    place = F.struct(F.col("doc_id").alias("id"), at["file_path"].alias("file"), at["row_index"].alias("row"))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    return rows.select(place.alias("place"), text.alias("plain")).withColumn("digest", digest(F.col("plain")))


def remember(spark: SparkSession, path: str, state: str, digest=sha256) -> None:
    """Add the files of the Parquet table ``path`` that the state has not seen yet.

    ``state`` is the stream's checkpoint folder. A run that was cut off is taken up where it
    last committed, so no row counts twice.
    """
    schema = spark.read.parquet(path).schema
    folder, name = path.rstrip("/").rsplit("/", 1)
    rows = spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}")  # a pattern may also name a single file
    seen = (_described(rows, digest).groupBy("digest")
            .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")))
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    try:
        for key, value in ON_DISK.items():
            spark.conf.set(key, value)
        query = (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remembered(spark: SparkSession, state: str) -> DataFrame:
    """One row for each digest in the state: ``digest``, ``first`` (id, file, row) and ``copies``."""
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("copies"))


def find_copies(spark: SparkSession, path: str, digest=sha256) -> DataFrame:
    """Each row of the Parquet table ``path`` with the row that stays of its equals.

    Returns ``place`` (id, file and row), ``digest``, ``first`` (the place of the row that stays)
    and ``copies``. Texts are equal when they are identical once each run of white space is one
    space; null counts as empty. The row with the smallest id stays; of rows that share the id
    as well, the one first by file and row. An empty table gives an empty result, and other
    columns are not read. Only texts whose digest occurs twice are compared, and copies
    meet once they are combined within each partition, so a text that fills a third of
    the table is no hot spot.
    """
    scratch = Scratch(spark, "seen-texts")
    remember(spark, path, scratch.folder("state"), digest)
    rows = _described(spark.read.parquet(path), digest)
    hits = scratch.keep("hits", remembered(spark, f"{scratch.path}/state").where("copies > 1").select("digest"))
    texts = (join_small(rows, hits, "digest", "inner").groupBy("digest", "plain")
             .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")))
    alone = F.count(F.lit(1)).over(Window.partitionBy("digest")) == 1
    texts = scratch.keep("texts", texts.withColumn("plain", F.when(~alone, F.col("plain"))))

    found = join_small(rows.select("place", "digest"), texts.where("plain is null").drop("plain"), "digest")
    clashes = texts.where("plain is not null")
    if not clashes.isEmpty():  # different texts share a digest: their rows are told apart by the text itself
        apart = join_small(rows, clashes, ["digest", "plain"], "inner").select("place", "digest", "first", "copies")
        found = found.join(clashes.select("digest").distinct(), "digest", "left_anti").unionByName(apart)
    return found.select("place", "digest", F.coalesce("first", "place").alias("first"),
                        F.coalesce("copies", F.lit(1).cast("long")).alias("copies"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the equal one that stays, and where that lies."""
    return find_copies(spark, f"{tables_dir}/documents.parquet").select(
        F.col("place.id").alias("doc_id"), F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("place") == F.col("first")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("first.file").alias("keep_file"), F.col("first.row").alias("keep_row"))
