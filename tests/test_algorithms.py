"""Graph, ranking, approximate and learned jobs against brute-force references."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.models import RACE, entry_features


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = collections.defaultdict(list)
    for node, group in pairs:
        groups[group].append(node)
        find(node)
    for members in groups.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _pagerank_reference(races, damping=0.85):
    nodes = sorted({n for race in races for n, _ in race})
    idx = {n: i for i, n in enumerate(nodes)}
    weights = collections.Counter()
    for race in races:
        for (a, pa), (b, pb) in itertools.permutations(race, 2):
            if pa > pb:
                weights[(idx[a], idx[b])] += 1
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[a] += w
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - damping) / n)
        for (a, b), w in weights.items():
            new[b] += damping * s[a] * w / out[a]
        new += damping * s[out == 0].sum() / n
        s = new
    return {node: s[idx[node]] for node in nodes}


@pytest.fixture(scope="module")
def medium_fact(spark, medium):
    return jobs.fact(spark, medium).persist()


def test_distinct_estimates_within_ten_percent(spark, medium, medium_fact):
    est = jobs.approx_distinct_drivers_by_season(spark, medium)
    exact = medium_fact.groupBy("season", "session_type").agg(
        F.countDistinct("driver_id").alias("exact"), F.count("*").alias("n"))
    joined = est.join(exact, ["season", "session_type"]).collect()
    assert joined and all(abs(r.drivers_estimate - r.exact) <= 0.1 * r.exact for r in joined)
    assert all(r.rows == r.n for r in joined)


def test_laps_quantiles_within_rank_error(spark, medium, medium_fact):
    got = {r.season: r for r in jobs.approx_laps_quantiles(spark, medium).collect()}
    laps = (medium_fact.filter("session_type = 'RACE' AND completed_laps IS NOT NULL")
            .groupBy("season").agg(F.sort_array(F.collect_list("completed_laps")).alias("v"))
            .collect())
    for r in laps:
        values, n = r.v, len(r.v)
        tolerance = max(1, int(np.ceil(0.01 * n)))
        for q, got_value in ((0.5, got[r.season].median_laps), (0.9, got[r.season].p90_laps)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got_value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tolerance


def test_heavy_constructors_are_all_found(spark, medium, medium_fact):
    total = medium_fact.count()
    exact = {r.constructor_id: r["count"] for r in
             medium_fact.filter("constructor_id IS NOT NULL").groupBy("constructor_id").count()
             .collect()}
    got = {r.constructor_id: r for r in jobs.approx_heavy_constructors(spark, medium).collect()}
    assert {c for c, n in exact.items() if n >= 0.05 * total} <= set(got)
    assert all(exact[c] >= 0.04 * total and abs(r.est_rows - exact[c]) <= 0.01 * total
               for c, r in got.items())


def test_podium_and_dnf_models_beat_their_quality_bars(spark, medium, medium_fact):
    races = medium_fact.filter("session_type = 'RACE'")
    key = ["driver_id", "season", "constructor_id", "round"]
    podium = jobs.podium_classifier(spark, medium).join(
        races.select(*key, F.col("is_podium").cast("double").alias("label")), key)
    auc = BinaryClassificationEvaluator(rawPredictionCol="podium_probability").evaluate(podium)
    assert auc >= 0.85
    dnf = jobs.dnf_classifier(spark, medium).join(
        races.select(*key, F.coalesce(F.col("final_position_text") == "R", F.lit(False))
                     .cast("double").alias("label")), key)
    assert BinaryClassificationEvaluator(rawPredictionCol="dnf_probability").evaluate(dnf) >= 0.55
    assert dnf.filter("season < 2016 OR dnf_probability < 0 OR dnf_probability > 1").count() == 0


def test_driver_clusters_cover_every_driver_once(spark, medium, medium_fact):
    clusters = jobs.driver_clusters(spark, medium)
    drivers = medium_fact.filter("session_type = 'RACE'").select("driver_id").distinct().count()
    assert clusters.count() == drivers == clusters.select("driver_id").distinct().count()


def test_win_streaks_match_a_sequential_scan(spark):
    from paddock.plans.careers import win_streaks
    rng = random.Random(11)
    rows = []
    for d in range(12):
        seasons = sorted(rng.sample(range(2000, 2012), rng.randrange(1, 7)))
        for season in seasons:
            all_wins = rng.random() < 0.3
            for rnd in sorted(rng.sample(range(1, 30), rng.randrange(1, 6))):
                for team in rng.sample(["a", "b"], rng.randrange(1, 3)):
                    won = True if all_wins else rng.choice([True, True, False, None])
                    rows.append((f"d{d}", season, rnd, team, won, "RACE"))
    rows.append(("d99", 2001, 1, "a", False, "RACE"))  # never wins: no row
    rows.append(("d0", 2001, 1, "z", True, "SPRINTS"))  # sprints do not count
    df = spark.createDataFrame(rows, "driver_id string, season int, round int, "
                                     "constructor_id string, is_win boolean, session_type string")
    expected = {}
    per_driver = collections.defaultdict(list)
    for r in sorted(x for x in rows if x[5] == "RACE"):
        per_driver[r[0]].append(r)
    for driver, entries in per_driver.items():
        best, run, start = 0, 0, None
        for e in entries:
            if e[4]:
                run += 1
                start = (e[1], e[2]) if run == 1 else start
                if run > best:
                    best, best_start = run, start
            else:
                run = 0
        if best:
            expected[driver] = (best, *best_start)
    got = {r.driver_id: (r.longest_streak, r.start_season, r.start_round)
           for r in win_streaks(df).collect()}
    assert got == expected


def test_results_to_be_predicted_do_not_reach_the_features(spark):
    columns = ("session_type string, season int, round int, driver_id string, constructor_id string, "
               "grid_position int, final_position int, is_podium boolean, final_position_text string, status string")
    rows = [(RACE, y, 1, f"d{i}", f"c{i % 2}", i + 1, i + 1, i < 3, str(i + 1), "Finished") for y in (2014, 2015, 2016) for i in range(6)]
    turned = [(*r[:6], 7 - r[6], not r[7], "R", "Engine") if r[1] == 2016 else r for r in rows]

    def first_scored(data):
        entries, names = entry_features(spark.createDataFrame(data, columns))
        return sorted(entries.filter("season = 2016").select("driver_id", *names).collect())

    assert first_scored(rows) == first_scored(turned)
