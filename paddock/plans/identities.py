"""One id for each person, where archives with different driver ids were loaded together."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.graph import connected_components


def name_key(name: str) -> str:
    """The letters and decimal digits of a name, without accents and in lower case."""
    plain = unicodedata.normalize("NFKD", name).lower()
    return "".join(c for c in plain if c.isalpha() or c.isdecimal())


@F.pandas_udf(T.StringType())
def _name_keys(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(name_key, na_action="ignore")


def driver_identities(drivers: DataFrame) -> DataFrame:
    """``driver_id, person_id, id_count`` for each driver id of the landing table.

    Ids stand for one person if they share a name, apart from case, accents, spaces and punctuation, and a
    date of birth, or are linked by a chain of such ids. ``person_id`` is the person's smallest id.
    Rows without a whole name or a date of birth link nothing.
    """
    known = drivers.where("driverId is not null").select(
        F.col("driverId").alias("node"), _name_keys(F.concat("name.givenName", "name.familyName")).alias("key"), "dateOfBirth")
    person = F.when((F.col("key") != "") & F.col("dateOfBirth").isNotNull(), F.struct("key", "dateOfBirth"))
    people = connected_components(known.select("node", person.alias("group")))
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("id_count"))
    return people.join(sizes, "component").select(F.col("node").alias("driver_id"), F.col("component").alias("person_id"), "id_count")
