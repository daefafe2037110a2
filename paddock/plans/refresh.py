"""Full, per-layer, resumable and checked refreshes of the seventeen published tables.

Layers pass data only through stored tables: bronze is read from the landing
files, silver from stored bronze, gold from stored silver. Each table records
the fingerprint of what it was built from (landing file listing, or the
versions of its input tables). A resumed refresh rebuilds a table only when
its published version is missing or was built from other inputs, so a
refresh that stopped part-way (even inside a write) finishes with the same
tables a clean run makes and never exposes a half-written one.

Loads of race and sprint entries leave an audit: ``audit.bronze_results`` and
``audit.bronze_sprints`` hold the rows of each season, ``audit.silver_results`` and
``audit.silver_sprints`` the rows rejected for a missing key part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.datasets import ALL, BY_NAME, RESULTS, SPRINTS, Dataset
from paddock.operators.cleaning import key_faults, rejected_counts
from paddock.plans import gold, silver
from paddock.plans.bronze import season_counts
from paddock.session import shuffles_dropped
from paddock.sources.lookup import nationality_region
from paddock.sources.readers import ingest
from paddock.sources.store import TableStore, fingerprint_of, folder_fingerprints, row_counts

BRONZE = tuple(("bronze", d.name) for d in ALL)
SILVER = tuple(("silver", d.name) for d in ALL)
GOLD = (("gold", "dim_races"), ("gold", "ref_nationality_region"),
        ("gold", "dim_constructors"), ("gold", "dim_drivers"), ("gold", "results_sprints"))
ALL_TABLES = BRONZE + SILVER + GOLD
BY_LAYER = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# Tables of one step don't depend on each other and are built side by side.
STEPS = (BRONZE, SILVER, GOLD[:2], GOLD[2:])

# Inputs of each gold table, as (layer, table) pairs.
GOLD_INPUTS = {
    "dim_races": (("silver", "races"), ("silver", "circuits")),
    "ref_nationality_region": (),
    "dim_constructors": (("silver", "constructors"), ("gold", "ref_nationality_region")),
    "dim_drivers": (("silver", "drivers"), ("gold", "ref_nationality_region")),
    "results_sprints": (("silver", "results"), ("silver", "sprints")),
}

GOLD_KEYS = {
    "dim_races": ("season", "round"),
    "ref_nationality_region": ("nationality",),
    "dim_constructors": ("constructor_id",),
    "dim_drivers": ("driver_id",),
    "results_sprints": ("driver_id", "season", "constructor_id", "round", "session_type"),
}


def inputs_of(layer: str, name: str) -> tuple[tuple[str, str], ...]:
    """The stored tables that a silver or gold table is built from."""
    if layer == "silver":
        return (("bronze", name),)
    if layer == "gold":
        return GOLD_INPUTS[name]
    return ()


def _fingerprint(store: TableStore, landing: dict[str, str], layer: str, name: str) -> str:
    if layer == "bronze":
        return landing[BY_NAME[name].landing_path]
    return fingerprint_of(layer, name, *(store.version(*table) or "missing" for table in inputs_of(layer, name)))


def build_table(store: TableStore, layer: str, name: str) -> DataFrame:
    """The DataFrame of one silver or gold table, from its stored inputs."""
    if layer == "silver":
        return silver.clean(store.table("bronze", name), BY_NAME[name])
    if (layer, name) == ("gold", "ref_nationality_region"):
        return nationality_region(store.spark)
    build = {"dim_races": gold.dim_races, "dim_constructors": gold.dim_constructors, "dim_drivers": gold.dim_drivers,
             "results_sprints": gold.results_sprints}[name]
    return build(*(store.table(*table) for table in GOLD_INPUTS[name]))


def store_table(store: TableStore, df: DataFrame, layer: str, name: str, built_from: str = "") -> None:
    """Replace a published table whole and record the audit of its load."""
    store.overwrite(df, layer, name, built_from)
    if name in (RESULTS.name, SPRINTS.name):
        bronze = store.table("bronze", name)
        audit = season_counts(bronze, name) if layer == "bronze" else rejected_counts(bronze, silver.BRONZE_SESSION_KEY)
        store.overwrite(audit, "audit", f"{layer}_{name}")


def store_with_inputs(store: TableStore, bronze: Callable[[Dataset], DataFrame], layer: str, name: str) -> DataFrame:
    """Store one table after all tables that it is built from, and return it as stored.

    ``bronze`` gives the bronze rows of a dataset.
    """
    for table in inputs_of(layer, name):
        store_with_inputs(store, bronze, *table)
    store_table(store, bronze(BY_NAME[name]) if layer == "bronze" else build_table(store, layer, name), layer, name)
    return store.table(layer, name)


def refresh(spark: SparkSession, landing_root: str, store: TableStore,
            tables: Sequence[tuple[str, str]] = ALL_TABLES, resume: bool = False,
            loaded_at: datetime | str | None = None) -> DataFrame:
    """Rebuild ``tables`` in dependency order and report their row counts.

    With ``resume`` a table whose published version was built from the
    same inputs is kept. A failure stops the run after the current step; tables
    finished by then stay published and readable.
    """
    store.ensure_layers()
    with shuffles_dropped(spark):
        landing = folder_fingerprints(spark, landing_root, [d.landing_path for d in ALL]) \
            if any(layer == "bronze" for layer, _ in tables) else {}

    def renew(table: tuple[str, str]) -> None:
        fingerprint = _fingerprint(store, landing, *table)
        if not (resume and store.built_from(*table) == fingerprint):
            layer, name = table
            df = ingest(spark, landing_root, BY_NAME[name], loaded_at) if layer == "bronze" else build_table(store, *table)
            store_table(store, df, *table, fingerprint)

    with shuffles_dropped(spark):
        for step in STEPS:
            with ThreadPoolExecutor(len(step)) as pool:
                list(pool.map(renew, [table for table in step if table in tables]))
    return row_counts(store, [table for table in ALL_TABLES if table in tables])


def full_refresh(spark: SparkSession, landing_root: str, store: TableStore,
                 loaded_at: datetime | str | None = None) -> DataFrame:
    """Rebuild all seventeen tables: bronze, then silver, then gold."""
    return refresh(spark, landing_root, store, ALL_TABLES, loaded_at=loaded_at)


def layer_refresh(spark: SparkSession, landing_root: str, store: TableStore, layer: str,
                  loaded_at: datetime | str | None = None) -> DataFrame:
    """Rebuild one layer from the stored layer below it (bronze from landing files)."""
    return refresh(spark, landing_root, store, BY_LAYER[layer], loaded_at=loaded_at)


def resume_refresh(spark: SparkSession, landing_root: str, store: TableStore,
                   loaded_at: datetime | str | None = None) -> DataFrame:
    """Finish an interrupted full refresh, rebuilding only missing or stale tables."""
    return refresh(spark, landing_root, store, ALL_TABLES, resume=True, loaded_at=loaded_at)


def table_rebuild(store: TableStore, layer: str, name: str) -> DataFrame:
    """Rebuild one silver or gold table from the stored tables it is built from.

    Neither landing files nor other tables are touched. Returns ``layer, table_name,
    row_count, rebuilt`` for every stored table; ``rebuilt`` marks the one.
    """
    if (layer, name) not in SILVER + GOLD:
        raise KeyError(f"no silver or gold table {layer}.{name}")
    store_table(store, build_table(store, layer, name), layer, name, _fingerprint(store, {}, layer, name))
    one = (F.col("layer") == layer) & (F.col("table_name") == name)
    return row_counts(store, ALL_TABLES).withColumn("rebuilt", one)


def checked_gold_refresh(store: TableStore) -> DataFrame:
    """Rebuild the gold tables from stored silver and publish those whose key holds.

    Each new version is written beside the published one and read back to check its key
    (``GOLD_KEYS``). A version that fails stays unpublished, for inspection, and readers keep the
    table they had. Returns ``table_name, null_key_rows, repeated_keys, published``.
    """
    def renew(table: tuple[str, str]) -> tuple[str, int, int, bool]:
        layer, name = table
        version = store.write_version(build_table(store, layer, name), layer, name, _fingerprint(store, {}, layer, name))
        faults = key_faults(store.spark.table(version), GOLD_KEYS[name]).first()
        good = not (faults.null_key_rows or faults.repeated_keys)
        if good:
            store.publish(version, layer, name)
        return name, faults.null_key_rows, faults.repeated_keys, good

    rows = []
    with shuffles_dropped(store.spark):
        for step in STEPS[2:]:
            with ThreadPoolExecutor(len(step)) as pool:
                rows += pool.map(renew, step)
    return store.spark.createDataFrame(rows, "table_name string, null_key_rows long, repeated_keys long, published boolean")


SCHEMA_CATALOG_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def table_schema_catalog(store: TableStore,
                         tables: Sequence[tuple[str, str]] = ALL_TABLES) -> DataFrame:
    """Every column of the stored tables with its 1-based position and type.

    Built from table metadata only; no table data is read.
    """
    rows = []
    for layer, name in tables:
        for i, field in enumerate(store.table(layer, name).schema.fields, start=1):
            rows.append((layer, name, i, field.name, field.dataType.simpleString()))
    return store.spark.createDataFrame(rows, SCHEMA_CATALOG_SCHEMA)
