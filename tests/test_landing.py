"""Raw datasets: checks before the load, profiles, and ids that stand for one person. All rows are made up."""

import os

from paddock.datasets import RESULTS
from paddock.plans.identities import driver_identities
from paddock.plans.intake import load_sound_files
from paddock.plans.profile import column_profile
from paddock.sources.readers import ingest, read_json
from paddock.sources.store import TableStore
from tests.files import session_record, write_json_lines, write_lines

DRIVER = "driverId string, name struct<givenName string, familyName string>, dateOfBirth string"


def test_one_broken_line_sets_its_file_aside(spark, workdir):
    landing = os.path.join(workdir, "landing area")
    write_json_lines(f"{landing}/results/good.json", [session_record(driver="d1", extra="unknown field"), {}])
    sound, before = '{"season": 2001}', TableStore(spark, f"{workdir}/store", prefix="intake")
    broken = ['{"points": "7"}', '{"date": "2021-02-30"}', '{"season": 20', '[{"season": 2001}]', '"text"', '{"round": 1.5}']
    for i, line in enumerate(broken):
        write_lines(f"{landing}/results/bad {i}.json", [sound, line])
    got = {tuple(r) for r in load_sound_files(spark, landing, before, RESULTS).collect()}
    assert got == {("results/good.json", 2, 0, True), *((f"results/bad {i}.json", 2, 1, False) for i in range(len(broken)))}
    assert sorted(r.line for r in before.table("audit", "results_broken_lines").collect()) == sorted(broken)
    alone = write_json_lines(f"{workdir}/alone/results/good.json", [session_record(driver="d1"), {}])
    kept, expected = before.table("bronze", "results"), ingest(spark, os.path.dirname(os.path.dirname(alone)), RESULTS)
    assert kept.schema.names == expected.schema.names
    assert sorted(map(str, kept.select(*RESULTS.landing_columns).collect())) == sorted(map(str, expected.select(*RESULTS.landing_columns).collect()))


def test_profile_counts_values_of_every_column(spark):
    rows = [("A ", 0.0, ("x",)), ("a", -0.0, None), ("a", None, (None,)), ("", 1.5, ("x",)), (None, None, ("y",))]
    df = spark.createDataFrame(rows, "t string, f float, s struct<in: string>")
    expected = {("t", 5, 1, 3, 2, "a", 2), ("f", 5, 2, 2, None, "0.0", 2), ("s.in", 5, 2, 2, 2, "x", 2)}
    assert {tuple(r) for r in column_profile(df).collect()} == expected
    assert {tuple(r) for r in column_profile(df.limit(0)).collect()} == {
        (c, 0, 0, 0, None if c == "f" else 0, None, 0) for c in ("t", "f", "s.in")}


def test_ids_of_one_person_are_linked_through_spellings(spark):
    rows = [("b", ("José", "O'Neil"), "1980-01-01"), ("c", ("JOSE", "oneil"), "1980-01-01"), ("c", ("Pepe", "Oneil"), "1980-01-01"),
            ("a", ("pepe o", "NEIL"), "1980-01-01"), ("a", ("pepe o", "NEIL"), "1980-01-01"),  # linked to b by c alone
            ("d", ("Jose", "Oneil"), "1981-01-01"), ("e", ("Jose", "Oneil"), None), ("f", ("Jose", "Oneil"), None),
            ("g", ("-", "."), "1980-01-01"), ("h", (" ", "'"), "1980-01-01"), ("i", (None, "Li"), "1980-01-01"), ("j", None, "1980-01-01"),
            (None, ("Jose", "Oneil"), "1980-01-01")]
    got = {tuple(r) for r in driver_identities(spark.createDataFrame(rows, DRIVER)).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), *((x, x, 1) for x in "defghij")}


def test_many_small_files_are_read_in_few_tasks(spark, workdir):
    for i in range(300):
        write_json_lines(f"{workdir}/results/{i}.json", [session_record(rnd=i)])
    rows = read_json(spark, f"{workdir}/results", RESULTS.schema)
    assert rows.rdd.getNumPartitions() <= 5
    assert rows.select("round").distinct().count() == 300
