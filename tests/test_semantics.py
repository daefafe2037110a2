"""Edge cases of the readers, the cleaning chain and the star schema."""

import os
from datetime import date

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paddock.datasets import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, SPRINTS
from paddock.functions.columns import has_points, is_podium, is_win, join_fields, title_case
from paddock.operators.cleaning import keep_first, rejected_counts
from paddock.plans import gold, silver
from paddock.sources.lookup import NATIONALITY_REGIONS, nationality_region
from paddock.sources.readers import ingest, landing_inventory, read_csv, read_json
from tests.files import landing_area, session_record, write_json_array, write_json_lines, write_lines


def test_permissive_csv_keeps_every_line(spark, workdir):
    path = write_lines(os.path.join(workdir, "circuits.csv"), [
        "circuitId,url,circuitName,lat,long,locality,country",
        '"c1","u","ring","oops","1.5","town","UK"',
        '"c2","u","short"',
        '"c3","u","long","1","2","a","b","extra","more"',
        '"c4","u","deg","12.5°E","","t","c"',
    ])
    rows = {r.circuitId: r for r in read_csv(spark, path, CIRCUITS.schema).collect()}
    assert len(rows) == 4
    assert rows["c1"].lat is None and rows["c1"].long == 1.5
    assert rows["c2"].lat is None and rows["c2"].country is None
    assert rows["c3"].country == "b"
    assert rows["c4"].lat is None and rows["c4"].long is None


def test_only_plain_decimals_are_coordinates(spark, workdir):
    texts = ["1e3", "12.5d", "NaN", "Infinity", "-12.50"]
    path = write_lines(os.path.join(workdir, "circuits.csv"), ["circuitId,url,circuitName,lat,long,locality,country"] + [
        f'"c{i}","u","ring","{x}","7","town","UK"' for i, x in enumerate(texts)])
    rows = read_csv(spark, path, CIRCUITS.schema).orderBy("circuitId").collect()
    assert [r.lat for r in rows] == [None, None, None, None, -12.5]


def test_csv_binds_by_position_not_header(spark, workdir):
    path = write_lines(os.path.join(workdir, "races.csv"), [
        "season,round,url,circuitId,date,raceName",
        '2001,1,"u","north grand prix",2001-05-06,"c1"',
    ])
    row = read_csv(spark, path, RACES.schema, strict=True).first()
    assert row.raceName == "north grand prix" and row.circuitId == "c1"


def test_strict_csv_fails_on_a_bad_field_when_every_column_is_read(spark, workdir):
    path = write_lines(os.path.join(workdir, "races.csv"), [
        "season,round,url,raceName,date,circuitId",
        '2001,1,"u","a",2001-05-06,"c1"',
        'oops,2,"u","b",2001-06-06,"c1"',
    ])
    df = read_csv(spark, path, RACES.schema, strict=True)
    with pytest.raises(Exception):
        df.collect()


def test_strict_json_missing_unknown_and_case_sensitive_fields(spark, workdir):
    path = write_lines(os.path.join(workdir, "constructors.json"), [
        '{"constructorId":"a","name":"A"}',
        '{"constructorId":"b","name":"B","founded":1950}',
        '{"ConstructorId":"c","name":"C"}',
    ])
    rows = read_json(spark, path, CONSTRUCTORS.schema).collect()
    assert [r.constructorId for r in rows] == ["a", "b", None]
    assert rows[0].nationality is None


def test_strict_json_rejects_quoted_numbers_and_bad_dates(spark, workdir):
    quoted = write_json_lines(os.path.join(workdir, "q", "r.json"), [session_record(grid="1")])
    with pytest.raises(Exception):
        read_json(spark, quoted, RESULTS.schema).collect()
    bad_date = write_lines(os.path.join(workdir, "d", "drivers.json"),
                           ['{"driverId":"x","dateOfBirth":"1990-13-45"}'])
    with pytest.raises(Exception):
        read_json(spark, bad_date, DRIVERS.schema).collect()


def test_nested_name_struct_is_kept(spark, workdir):
    path = write_lines(os.path.join(workdir, "drivers.json"), [
        '{"driverId":"a","name":{"givenName":"Ann","familyName":"Lee"}}',
        '{"driverId":"b","name":{"givenName":"Bo"}}',
        '{"driverId":"c"}',
    ])
    rows = {r.driverId: r for r in read_json(spark, path, DRIVERS.schema).collect()}
    assert rows["a"].name.familyName == "Lee"
    assert rows["b"].name.familyName is None
    assert rows["c"].name is None


def test_multiline_reads_arrays_whole_and_only_first_json_line(spark, workdir):
    folder = os.path.join(workdir, "sprints")
    write_json_array(os.path.join(folder, "a.json"), [session_record(driver="x"),
                                                      session_record(driver="y")])
    assert read_json(spark, folder, SPRINTS.schema, multiline=True).count() == 2
    lines = os.path.join(workdir, "lines")
    write_json_lines(os.path.join(lines, "b.json"), [session_record(driver="x"),
                                                     session_record(driver="y")])
    assert read_json(spark, lines, SPRINTS.schema, multiline=True).count() == 1


def test_folder_scan_skips_hidden_files_and_subfolders_and_keeps_file_lineage(spark, workdir):
    root = landing_area(workdir)
    write_json_lines(os.path.join(root, "results", "_skip.json"), [session_record(driver="zz")])
    write_json_lines(os.path.join(root, "results", "sub", "extra.json"),
                     [session_record(driver="zz")])
    bronze = ingest(spark, root, RESULTS).collect()
    assert len(bronze) == 3 and all(r.driverId != "zz" for r in bronze)
    assert {os.path.basename(r.source_file) for r in bronze} == {"a.json", "b.json"}
    assert len({r.ingestion_timestamp for r in bronze}) == 1


def test_landing_inventory_lists_files_by_dataset(spark, workdir):
    root = landing_area(workdir)
    inv = {r.dataset: r for r in landing_inventory(spark, root)
           .groupBy("dataset").agg(F.count("*").alias("n"), F.min("size_bytes").alias("m"))
           .collect()}
    assert {k: v.n for k, v in inv.items()} == {"circuits": 1, "races": 1, "constructors": 1,
                                                "drivers": 1, "results": 2, "sprints": 1}
    assert all(v.m > 0 for v in inv.values())


def test_title_case_splits_on_single_spaces_only(spark):
    df = spark.createDataFrame([("McDONALD",), ("Argentine-Italian",), ("o'neil",),
                                ("são tomé",), (" british",), ("van der berg",), (None,)], "s string")
    out = [r.s for r in title_case(df, ["s"]).collect()]
    assert out == ["Mcdonald", "Argentine-italian", "O'neil", "São Tomé", " British",
                   "Van Der Berg", None]


def test_name_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([Row(n=Row(givenName="a", familyName="b")),
                                Row(n=Row(givenName="a", familyName=None)), Row(n=None)],
                               "n struct<givenName:string,familyName:string>")
    out = [r.x for r in df.select(join_fields("n", ("givenName", "familyName")).alias("x")).collect()]
    assert out == ["a b", None, None]


def test_flags_are_three_valued(spark):
    df = spark.createDataFrame([(1, 0.5), (3, 0.0), (4, None), (None, 1.0)],
                               "final_position int, points float")
    rows = df.select(is_win().alias("w"), is_podium().alias("p"), has_points().alias("h")).collect()
    assert [r.w for r in rows] == [True, False, False, None]
    assert [r.p for r in rows] == [True, True, False, None]
    assert [r.h for r in rows] == [True, False, None, True]


def test_keyed_dedup_is_repeatable_under_any_partitioning(spark):
    rows = [("k", 51, "b.json"), ("k", 50, "c.json"), ("k", 50, "a.json"), ("j", None, "x"),
            ("j", 3, "y")]
    df = spark.createDataFrame(rows, "key string, laps int, source_file string")
    expected = {("k", 50, "a.json"), ("j", 3, "y")}
    for n in (1, 3, 7):
        got = keep_first(df.repartition(n), ["key"], ["laps", "source_file"]).collect()
        assert {tuple(r) for r in got} == expected


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, "x", "D1"), (None, "y", "D2")],
                               "driverId string, nationality string, url string")
    bronze = df.select("driverId", F.lit(None).cast("struct<givenName:string,familyName:string>")
                       .alias("name"), F.lit(None).cast("date").alias("dateOfBirth"),
                       "nationality", "url", F.current_timestamp().alias("ingestion_timestamp"),
                       F.lit("drivers.json").alias("source_file"))
    assert silver.clean(bronze, DRIVERS).count() == 1


def test_results_key_ignores_car_number_and_rejects_null_keys(spark, workdir):
    root = landing_area(workdir, results={"results/a.json": [
        session_record(driver="d1", number=7), session_record(driver="d1", number=8),
        session_record(driver=None), session_record(season=None, driver="d3")]})
    bronze = ingest(spark, root, RESULTS)
    assert silver.clean(bronze, RESULTS).count() == 1
    counts = rejected_counts(bronze, ("season", "round", "constructorId", "driverId")).first()
    assert (counts.total_rows, counts.rejected_rows, counts.kept_rows) == (4, 2, 2)


def test_circuit_dedup_compares_whole_rows_before_title_case(spark, workdir):
    root = landing_area(workdir, circuits=[
        '"c1","u","north ring","1","2","t","UK"',
        '"c1","u","NORTH RING","1","2","t","UK"',
        '"c1","u","north ring","1","2","t","UK"',
        ',"u","nameless","1","2","t","UK"',
    ], races=['2001,1,"u","a",2001-05-06,"c1"'])
    circuits = silver.clean(ingest(spark, root, CIRCUITS), CIRCUITS)
    assert sorted(r.circuit_name for r in circuits.collect()) == ["North Ring", "North Ring"]
    races = silver.clean(ingest(spark, root, RACES), RACES)
    assert gold.dim_races(races, circuits).count() == 2


def test_lookup_is_exact_and_keeps_unmatched_rows(spark, workdir):
    root = landing_area(workdir)
    drivers = silver.clean(ingest(spark, root, DRIVERS), DRIVERS)
    dims = {r.driver_id: r for r in gold.dim_drivers(drivers, nationality_region(spark)).collect()}
    assert dims["d1"].nationality == "Argentine-italian"
    assert dims["d1"].nationality_region == "Europe"
    assert dims["d1"].driver_name == "Ann O'neil"
    assert dims["d2"].nationality_region is None and dims["d2"].driver_name is None
    constructors = silver.clean(ingest(spark, root, CONSTRUCTORS), CONSTRUCTORS)
    regions = {r.constructor_id: r.nationality_region for r in
               gold.dim_constructors(constructors, nationality_region(spark)).collect()}
    assert regions == {"alpha": "Europe", "beta": None}


def test_lookup_has_45_unique_nationalities(spark):
    lookup = nationality_region(spark)
    assert lookup.count() == 45 == len({n for n, _ in NATIONALITY_REGIONS})
    assert "LocalTableScan" in lookup._jdf.queryExecution().executedPlan().toString()


def test_fact_tags_sessions_and_keeps_every_season(spark, workdir):
    root = landing_area(workdir, results={"results/a.json": [
        session_record(season=2000, driver="d1"), session_record(season=2001, driver="d1")]},
        sprints={"sprints/s.json": [session_record(season=2001, driver="d1")]})
    fact = gold.results_sprints(silver.clean(ingest(spark, root, RESULTS), RESULTS),
                                silver.clean(ingest(spark, root, SPRINTS), SPRINTS))
    rows = fact.collect()
    assert sorted((r.season, r.session_type) for r in rows) == [
        (2000, "RACE"), (2001, "RACE"), (2001, "SPRINTS")]
    assert fact.columns == list(gold.FACT_COLUMNS)


def test_race_at_unknown_circuit_keeps_its_fact_rows(spark, workdir):
    root = landing_area(workdir)
    races = silver.clean(ingest(spark, root, RACES), RACES)
    circuits = silver.clean(ingest(spark, root, CIRCUITS), CIRCUITS)
    assert {(r.season, r.round) for r in gold.dim_races(races, circuits).collect()} == {
        (2001, 1), (2001, 2)}


def test_union_with_a_missing_column_raises(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(AnalysisException):
        a.unionByName(b).collect()


def test_silver_schemas(spark, workdir):
    root = landing_area(workdir)
    expected = {
        "circuits": "circuit_id circuit_name latitude longitude locality country",
        "races": "season round race_name race_date circuit_id",
        "constructors": "constructor_id constructor_name nationality",
        "drivers": "driver_id driver_name date_of_birth nationality",
        "results": "race_date race_name round season constructor_id driver_id grid_position "
                   "completed_laps car_number points final_position final_position_text status",
    }
    for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS):
        cols = silver.clean(ingest(spark, root, d), d).columns
        assert cols == expected[d.name].split() + ["ingestion_timestamp", "source_file"]


def test_age_counts_whole_years_with_leap_day_birthdays(spark):
    from paddock.plans.careers import full_years_between
    df = spark.createDataFrame([(date(1980, 2, 29), date(1981, 2, 28)),
                                (date(1980, 2, 29), date(1981, 2, 27)),
                                (date(1990, 6, 1), date(2000, 5, 31)),
                                (None, date(2000, 1, 1))], "b date, d date")
    out = [r.a for r in df.select(full_years_between(F.col("b"), F.col("d")).alias("a")).collect()]
    assert out == [1, 0, 9, None]
