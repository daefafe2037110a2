"""The nationality-to-region lookup published as gold.ref_nationality_region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Nationality demonyms and their regions: 45 rows, unique on nationality.
# The spellings follow the silver title-casing rule (only the first letter of a
# space-separated word is upper case), so "Argentine-italian" matches cleaned
# data; "Belgium" and "New Zealand" are kept as listed.
NATIONALITY_REGIONS = [
    ("British", "Europe"),
    ("Italian", "Europe"),
    ("French", "Europe"),
    ("German", "Europe"),
    ("Swiss", "Europe"),
    ("Dutch", "Europe"),
    ("Belgium", "Europe"),
    ("Belgian", "Europe"),
    ("Irish", "Europe"),
    ("Spanish", "Europe"),
    ("Austrian", "Europe"),
    ("East German", "Europe"),
    ("Russian", "Europe"),
    ("Finnish", "Europe"),
    ("Polish", "Europe"),
    ("Portuguese", "Europe"),
    ("Hungarian", "Europe"),
    ("Danish", "Europe"),
    ("Czech", "Europe"),
    ("Liechtensteiner", "Europe"),
    ("Monegasque", "Europe"),
    ("Swedish", "Europe"),
    ("Argentine-italian", "Europe"),
    ("American-italian", "Europe"),
    ("American", "North America"),
    ("Canadian", "North America"),
    ("Mexican", "North America"),
    ("Brazilian", "South America"),
    ("Chilean", "South America"),
    ("Argentine", "South America"),
    ("Uruguayan", "South America"),
    ("Venezuelan", "South America"),
    ("Colombian", "South America"),
    ("South African", "Africa"),
    ("Rhodesian", "Africa"),
    ("Indian", "Asia"),
    ("Chinese", "Asia"),
    ("Japanese", "Asia"),
    ("Malaysian", "Asia"),
    ("Hong Kong", "Asia"),
    ("Indonesian", "Asia"),
    ("Thai", "Asia"),
    ("Australian", "Oceania"),
    ("New Zealand", "Oceania"),
    ("New Zealander", "Oceania"),
]


def _values_sql() -> str:
    rows = ",\n  ".join(f"('{n}', '{r}')" for n, r in NATIONALITY_REGIONS)
    return f"SELECT * FROM VALUES\n  {rows}\nAS t(nationality, region)"


# The same rows as SQL; Spark plans VALUES as a local relation, and the DuckDB
# checks use this text as a sub-query.
NATIONALITY_REGION_SQL = _values_sql().replace("SELECT * FROM VALUES", "SELECT * FROM (VALUES", 1) \
    .replace("\nAS t(", ")\nAS t(", 1)


def nationality_region(spark: SparkSession) -> DataFrame:
    """The lookup as a local relation (``nationality STRING, region STRING``)."""
    return spark.sql(_values_sql())
