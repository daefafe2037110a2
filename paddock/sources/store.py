"""Layered tables in Spark's catalog.

Published tables live in one database for each layer (``<prefix>_bronze``, ``_silver``,
``_gold``, and ``_audit`` for what the loads record). Each published name is a view on an ordinary
Parquet table in ``<prefix>_versions``. To replace a table whole, a new version is written beside the
old one and the view is then altered in one step: readers always see a complete table, a failed write
changes nothing, and a version can be checked before it is published. Partitioned tables
can also have single partitions replaced, with Spark's dynamic partition overwrite.

The tables last as long as the catalog does: on a cluster use a persistent metastore.
Superseded versions are kept; ``SHOW TABLES IN <prefix>_versions`` lists what a retention
job may drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.session import new_run_id, pack_small_files

LAYERS = ("bronze", "silver", "gold")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class TableStore:
    """Tables published as ``<prefix>_<layer>.<name>``, with their files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "paddock"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def ensure_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create the databases of ``layers`` and of the versions if missing; safe to repeat."""
        for layer in (*layers, "versions"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} LOCATION '{self.root}/{layer}'")

    # ---- reading ----

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        """The published version of a table."""
        if not self.exists(layer, name):
            raise LookupError(f"table {self.qualified(layer, name)} has never been published")
        return self.spark.table(self.qualified(layer, name))

    def version(self, layer: str, name: str) -> str | None:
        """The table behind a published name, or None before the first publication."""
        if not self.exists(layer, name):
            return None
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
        return about.where("col_name = 'View Text'").first().data_type.split()[-1]

    def built_from(self, layer: str, name: str) -> str | None:
        """The fingerprint of the inputs that the published version was built from."""
        version = self.version(layer, name)
        return version and self.spark.sql(f"SHOW TBLPROPERTIES {version} ('built_from')").first().value

    # ---- writing ----

    def write_version(self, df: DataFrame, layer: str, name: str, built_from: str = "", partition_by: str | None = None,
                      gathered: bool = False) -> str:
        """Write ``df`` as a version of a table that nobody reads yet, and return its name.

        ``gathered`` says that the rows of a partition already meet in few tasks, so they are not moved again.
        """
        self.ensure_layers((layer,))
        version = f"{self.namespace('versions')}.{layer}_{name}_{new_run_id()}"
        if partition_by and not gathered:
            df = df.hint("rebalance", partition_by)  # a partition's rows meet in few files
        writer = df.writeTo(version).using("parquet").tableProperty("built_from", built_from)
        (writer.partitionedBy(F.col(partition_by)) if partition_by else writer).create()
        return version

    def publish(self, version: str, layer: str, name: str) -> None:
        """Let readers of a published name see ``version`` from now on."""
        verb = "ALTER" if self.exists(layer, name) else "CREATE"
        self.spark.sql(f"{verb} VIEW {self.qualified(layer, name)} AS SELECT * FROM {version}")

    def overwrite(self, df: DataFrame, layer: str, name: str, built_from: str = "", partition_by: str | None = None,
                  gathered: bool = False) -> None:
        """Replace a table whole. If the write fails, the published version stays."""
        self.publish(self.write_version(df, layer, name, built_from, partition_by, gathered), layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: Sequence,
                           gathered: bool = False) -> None:
        """Replace the partitions ``values`` of a table partitioned by ``column`` with the rows of ``df``.

        All other partitions keep their files. ``df`` may read from the table itself: the old
        files give way only once all new ones are written. A partition without new rows is dropped.
        ``gathered`` is as in ``write_version``.
        """
        version, spark, written = self.version(layer, name), df.sparkSession, Observation()
        before = spark.conf.get(OVERWRITE_MODE)
        spark.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            rows = df.select(*spark.table(version).columns).observe(written, F.collect_set(column).alias("values"))
            (rows if gathered else rows.hint("rebalance", column)).write.mode("overwrite").insertInto(version)
        finally:
            spark.conf.set(OVERWRITE_MODE, before)
        gone = set(values) - set(written.get["values"])
        if gone:
            partitions = ", ".join(f"PARTITION ({column} = {value!r})" for value in sorted(gone))
            spark.sql(f"ALTER TABLE {version} DROP IF EXISTS {partitions}")
        self.spark.catalog.refreshTable(version)


def row_counts(store: TableStore, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """``layer, table_name, row_count`` of published tables, counted in one job."""
    counts = [store.table(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count") for layer, name in tables]
    return reduce(DataFrame.unionByName, counts)


def fingerprint_of(*parts: str) -> str:
    """A stable text fingerprint built from the given parts."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()


def folder_fingerprints(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, str]:
    """Fingerprints of the top-level files and folders ``names`` under ``root``
    from one recursive listing (names, sizes, modification times); one row per
    name reaches the driver."""
    from paddock.sources.readers import relative_to
    pack_small_files(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(root).select("path", "length", "modificationTime"))
    top = F.regexp_extract(relative_to(F.col("path"), root), r"^([^/]+)", 1)
    rows = (files.groupBy(top.alias("name"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
                 .alias("h"))
            .collect())
    found = {r["name"]: fingerprint_of(r["name"], str(r["n"]), str(r["h"])) for r in rows}
    return {name: found.get(name, fingerprint_of(name, "missing")) for name in names}
