"""The six landing datasets, described once as data.

Each description carries what the generic ingest and cleaning steps need:
where the landing file sits and how it is parsed, the declared schema, the
bronze-to-silver renames, the key columns that must be present, the key that
de-duplication keeps unique, and the columns that are title-cased.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file")

SESSION_FIELDS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("raceName", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("constructorId", T.StringType()),
    T.StructField("driverId", T.StringType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("points", T.FloatType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("status", T.StringType()),
])

SESSION_RENAMES = {
    "raceName": "race_name",
    "constructorId": "constructor_id",
    "driverId": "driver_id",
    "date": "race_date",
    "grid": "grid_position",
    "laps": "completed_laps",
    "number": "car_number",
    "position": "final_position",
    "positionText": "final_position_text",
}

# The silver key of a race or sprint entry. The car number is deliberately not
# part of it: one driver listed in two cars of a team collapses to one row.
SESSION_KEY = ("driver_id", "season", "constructor_id", "round")


@dataclass(frozen=True)
class Dataset:
    """One landing dataset and the rules that turn it into its silver table."""

    name: str
    landing_path: str          # file or folder, relative to the landing root
    fmt: str                   # "csv" or "json"
    schema: T.StructType | str  # StructType, or a DDL string
    strict: bool = True        # FAILFAST; False reads malformed fields as NULL
    multiline: bool = False    # one JSON document (an array) per file
    folder: bool = False       # a folder of files rather than one file
    renames: dict = field(default_factory=dict)
    dropped: tuple = ("url",)
    required_keys: tuple = ()  # silver drops rows with a NULL in any of these
    dedup_keys: tuple | None = None  # None: whole-row de-duplication
    title_cased: tuple = ()

    @property
    def struct(self) -> T.StructType:
        if isinstance(self.schema, str):
            return T._parse_datatype_string(self.schema)
        return self.schema

    @property
    def landing_columns(self) -> list[str]:
        return self.struct.fieldNames()


CIRCUITS = Dataset(
    name="circuits",
    landing_path="circuits.csv",
    fmt="csv",
    schema=T.StructType([
        T.StructField("circuitId", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("circuitName", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    strict=False,
    renames={"circuitId": "circuit_id", "circuitName": "circuit_name",
             "lat": "latitude", "long": "longitude"},
    required_keys=("circuit_id",),
    dedup_keys=None,
    title_cased=("circuit_name", "locality"),
)

RACES = Dataset(
    name="races",
    landing_path="races.csv",
    fmt="csv",
    schema=T.StructType([
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("raceName", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("circuitId", T.StringType()),
    ]),
    renames={"circuitId": "circuit_id", "raceName": "race_name", "date": "race_date"},
    dedup_keys=("season", "round"),
    title_cased=("race_name",),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    landing_path="constructors.json",
    fmt="json",
    schema="constructorId STRING, name STRING, nationality STRING, url STRING",
    renames={"constructorId": "constructor_id", "name": "constructor_name"},
    dedup_keys=("constructor_id",),
    title_cased=("nationality",),
)

DRIVERS = Dataset(
    name="drivers",
    landing_path="drivers.json",
    fmt="json",
    schema=T.StructType([
        T.StructField("driverId", T.StringType()),
        T.StructField("name", T.StructType([
            T.StructField("givenName", T.StringType()),
            T.StructField("familyName", T.StringType()),
        ])),
        T.StructField("dateOfBirth", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    renames={"name": "driver_name", "driverId": "driver_id", "dateOfBirth": "date_of_birth"},
    dedup_keys=("driver_id",),
    title_cased=("nationality", "driver_name"),
)

RESULTS = Dataset(
    name="results",
    landing_path="results",
    fmt="json",
    schema=SESSION_FIELDS,
    folder=True,
    renames=SESSION_RENAMES,
    required_keys=SESSION_KEY,
    dedup_keys=SESSION_KEY,
    title_cased=("race_name",),
)

SPRINTS = Dataset(
    name="sprints",
    landing_path="sprints",
    fmt="json",
    schema=SESSION_FIELDS,
    folder=True,
    multiline=True,
    renames=SESSION_RENAMES,
    required_keys=SESSION_KEY,
    dedup_keys=SESSION_KEY,
    title_cased=("race_name",),
)

ALL = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)
BY_NAME = {d.name: d for d in ALL}

# Session tags of the fact table, as the published table spells them.
RACE = "RACE"
SPRINT = "SPRINTS"
