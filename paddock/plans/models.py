"""Learned models over the gold fact, trained with Spark ML.

Entry features use only what is known before a race: the starting grid, the
season, and the driver's and constructor's record in earlier seasons
(entries, podium and retirement rates, smoothed toward the overall rate so
newcomers get a sensible prior). Earlier-season records come from per-season
totals with a running window, so no race result of the scored season leaks in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.datasets import RACE
from paddock.session import checkpoint_dir

KEY = ("driver_id", "season", "constructor_id", "round")
SMOOTHING = 20.0  # pseudo-entries pulling a short record toward the overall rate


def _retired() -> Column:
    return F.coalesce(F.col("final_position_text") == "R", F.lit(False))


def _season_records(races: DataFrame, who: str) -> DataFrame:
    """Per ``who`` and season: the record of all earlier seasons and of the previous one."""
    per_season = races.groupBy(who, "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_podium")).alias("podiums"),
        F.count_if(_retired()).alias("dnfs"),
        F.avg("final_position").alias("avg_finish"))
    earlier = Window.partitionBy(who).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    previous = Window.partitionBy(who).orderBy("season")
    return per_season.select(
        who, "season",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{who}_prior_n"),
        F.coalesce(F.sum("podiums").over(earlier), F.lit(0)).alias(f"{who}_prior_podiums"),
        F.coalesce(F.sum("dnfs").over(earlier), F.lit(0)).alias(f"{who}_prior_dnfs"),
        F.lag("n").over(previous).alias(f"{who}_last_n"),
        F.lag("podiums").over(previous).alias(f"{who}_last_podiums"),
        F.lag("avg_finish").over(previous).alias(f"{who}_last_finish"))


def entry_features(fact: DataFrame, last_training_season: int = 2015) -> tuple[DataFrame, list[str]]:
    """Race entries with pre-race features; returns the frame and feature names.

    Usual rates, which stand in for short records, come from the training seasons only. The few
    columns of the fact that features need are kept once, since rates, records and entries all read them.
    """
    checkpoint_dir(fact.sparkSession)
    races = fact.filter(F.col("session_type") == RACE).select(
        *KEY, "grid_position", "final_position", "final_position_text", "is_podium").checkpoint()
    base = races.filter(F.col("season") <= last_training_season).agg(F.avg(F.col("is_podium").cast("double")).alias("p"),
                     F.avg(_retired().cast("double")).alias("r"))
    podium_rate, dnf_rate = (F.lit(x if x is not None else 0.0) for x in base.first())
    df = races
    for who in ("driver_id", "constructor_id"):
        df = df.join(_season_records(races, who), [who, "season"], "left")
    grid = F.col("grid_position")
    cols = {
        "grid": F.coalesce(grid, F.lit(0)).cast("double"),
        "pit_start": (F.coalesce(grid, F.lit(0)) <= 0).cast("double"),
        "log_grid": F.log1p(F.greatest(F.coalesce(grid, F.lit(0)), F.lit(0)).cast("double")),
        "front_row": (grid.between(1, 2)).cast("double"),
        "top_three_start": (grid.between(1, 3)).cast("double"),
        "season_index": (F.col("season") - F.lit(1950)).cast("double"),
    }
    for who, tag in (("driver_id", "driver"), ("constructor_id", "team")):
        n = F.coalesce(F.col(f"{who}_prior_n"), F.lit(0)).cast("double")
        cols[f"{tag}_podium_rate"] = ((F.coalesce(F.col(f"{who}_prior_podiums"), F.lit(0))
                                       + SMOOTHING * podium_rate) / (n + SMOOTHING))
        cols[f"{tag}_dnf_rate"] = ((F.coalesce(F.col(f"{who}_prior_dnfs"), F.lit(0))
                                    + SMOOTHING * dnf_rate) / (n + SMOOTHING))
        cols[f"{tag}_experience"] = F.log1p(n)
        last_n = F.coalesce(F.col(f"{who}_last_n"), F.lit(0)).cast("double")
        cols[f"{tag}_last_podium_rate"] = ((F.coalesce(F.col(f"{who}_last_podiums"), F.lit(0))
                                            + SMOOTHING * podium_rate) / (last_n + SMOOTHING))
        cols[f"{tag}_last_finish"] = F.coalesce(F.col(f"{who}_last_finish"), F.lit(15.0))
    filled = {name: F.coalesce(col.cast("double"), F.lit(0.0)) for name, col in cols.items()}
    return df.withColumns(filled), list(cols)


def _fit_and_score(labelled: DataFrame, features: list[str], label: str, output: str,
                   last_training_season: int, first_scored: int, last_scored: int) -> DataFrame:
    """Fit on the ``labelled`` entries of the training seasons and score those of the scored ones.

    The features are kept once, so that fitting passes don't rebuild them.
    """
    kept = labelled.select(*KEY, "grid_position", label, *features).checkpoint()
    train = kept.filter(F.col("season") <= last_training_season)
    scored = kept.filter(F.col("season").between(first_scored, last_scored) & F.col("grid_position").isNotNull())
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100,
                               regParam=0.001)
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(train)
    return (fitted.transform(scored)
            .select(*KEY, vector_to_array("probability")[1].alias(output)))


def podium_classifier(fact: DataFrame, last_training_season: int = 2015,
                      first_scored: int = 2016, last_scored: int = 2026) -> DataFrame:
    """Chance that a race entry finishes on the podium, trained on older seasons."""
    entries, features = entry_features(fact, last_training_season)
    labelled = entries.filter(F.col("is_podium").isNotNull()) \
        .withColumn("label", F.col("is_podium").cast("double"))
    return _fit_and_score(labelled, features, "label", "podium_probability", last_training_season, first_scored, last_scored)


def dnf_classifier(fact: DataFrame, last_training_season: int = 2015,
                   first_scored: int = 2016, last_scored: int = 2026) -> DataFrame:
    """Chance that a race entry retires ('R'), trained on older seasons."""
    entries, features = entry_features(fact, last_training_season)
    labelled = entries.withColumn("label", _retired().cast("double"))
    return _fit_and_score(labelled, features, "label", "dnf_probability", last_training_season, first_scored, last_scored)


PROFILE = ("seasons", "entries", "win_rate", "podium_rate", "points_per_entry", "dnf_rate",
           "avg_grid", "avg_finish")


def career_profiles(fact: DataFrame) -> DataFrame:
    """One row per driver with race-career rates used for clustering."""
    races = fact.filter(F.col("session_type") == RACE)
    return races.groupBy("driver_id").agg(
        F.countDistinct("season").cast("double").alias("seasons"),
        F.count(F.lit(1)).cast("double").alias("entries"),
        F.avg(F.coalesce(F.col("is_win"), F.lit(False)).cast("double")).alias("win_rate"),
        F.avg(F.coalesce(F.col("is_podium"), F.lit(False)).cast("double")).alias("podium_rate"),
        F.avg(F.coalesce(F.col("points"), F.lit(0.0))).alias("points_per_entry"),
        F.avg(_retired().cast("double")).alias("dnf_rate"),
        F.coalesce(F.avg("grid_position"), F.lit(0.0)).alias("avg_grid"),
        F.coalesce(F.avg("final_position"), F.lit(0.0)).alias("avg_finish"))


def driver_clusters(fact: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Group drivers by career profile with k-means on standardised rates.

    The profiles are kept once, so that fitting passes don't rebuild them from the fact.
    """
    checkpoint_dir(fact.sparkSession)
    profiles = career_profiles(fact).checkpoint()
    assembler = VectorAssembler(inputCols=list(PROFILE), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return fitted.transform(profiles).select("driver_id", F.col("cluster").cast("int"), *PROFILE)
