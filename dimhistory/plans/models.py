"""Models learned from player histories with Spark ML.

Features come from each snapshot's whole season array through built-in
higher-order functions, so they are computed in the JVM next to the data, and
training runs as distributed Spark ML jobs. Examples pair the snapshot at
season s with the snapshot at s + 1; snapshots are dense, so every player
with a snapshot at s has one at s + 1 through the last season.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import build_snapshots, snapshot_of
from dimhistory.session import new_work_dir
from dimhistory.spec import CLASSES, LAST_SEASON

FEATURES = [
    "seasons_played", "career_span", "active_share", "years_since_last_played", "isactive_num",
    "last_pts", "last_gp", "last_reb", "last_ast", "mean_pts", "max_pts", "recent_pts", "pts_trend",
    "is_star", "is_good", "is_average", "is_bad",
]
# Seasons held out to measure accuracy: the last four with a known next season.
HOLDOUT_FROM = LAST_SEASON - 4


def history_features(snapshots: DataFrame, *keep: Column) -> DataFrame:
    """Numeric features of each snapshot from its season array and state, and the columns ``keep``."""
    h = F.col("season_stats")
    n = F.size(h)
    last = F.try_element_at(h, F.lit(-1))
    first_season = F.try_element_at(h, F.lit(1)).getField("season")
    pts = F.transform(h, lambda e: F.coalesce(e["pts"].cast("double"), F.lit(0.0)))
    total = F.aggregate(pts, F.lit(0.0), lambda a, x: a + x)
    recent = F.slice(pts, F.greatest(n - 2, F.lit(1)), 3)
    recent_mean = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent)
    prev_pts = F.element_at(pts, F.greatest(n - 1, F.lit(1)))
    span = (F.col("current_season") - first_season + 1).cast("double")
    return snapshots.select(
        "player_id", "current_season", "scoring_class", "isactive",
        n.cast("double").alias("seasons_played"),
        span.alias("career_span"),
        (n / span).alias("active_share"),
        F.col("years_since_last_played").cast("double").alias("years_since_last_played"),
        F.col("isactive").cast("double").alias("isactive_num"),
        F.coalesce(last.getField("pts").cast("double"), F.lit(0.0)).alias("last_pts"),
        F.coalesce(last.getField("gp").cast("double"), F.lit(0.0)).alias("last_gp"),
        F.coalesce(last.getField("reb").cast("double"), F.lit(0.0)).alias("last_reb"),
        F.coalesce(last.getField("ast").cast("double"), F.lit(0.0)).alias("last_ast"),
        (total / n).alias("mean_pts"),
        F.array_max(pts).alias("max_pts"),
        recent_mean.alias("recent_pts"),
        (F.element_at(pts, n) - prev_pts).alias("pts_trend"),
        *[(F.col("scoring_class") == F.lit(c)).cast("double").alias(f"is_{c}") for c in CLASSES],
        *keep,
    )


def next_season_examples(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's features with the next season's active flag and class; snapshots built with ``upcoming``."""
    known = snapshots.where(F.col("next_scoring_class").isNotNull())
    return history_features(known, F.col("next_isactive").alias("next_active"), F.col("next_scoring_class").alias("next_class"))


def stored_examples(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """The examples, written once, since every stage of a fit reads them again."""
    path = new_work_dir(spark, "examples")
    next_season_examples(snapshots).write.parquet(path)
    return spark.read.parquet(path)


def _assembler():
    return VectorAssembler(inputCols=FEATURES, outputCol="raw_features")


def _scaler():
    return StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)


def active_model(examples: DataFrame):
    """Logistic regression for next-season activity of players active now."""
    train = examples.where(F.col("isactive")).withColumn("label", F.col("next_active").cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[_assembler(), _scaler(), lr]).fit(train)


def class_model(examples: DataFrame):
    """Multinomial logistic regression for the next season's scoring class.

    Learns from players who play that season: an idle player keeps the class by definition.
    """
    indexer = StringIndexer(inputCol="next_class", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            family="multinomial")
    return Pipeline(stages=[indexer, _assembler(), _scaler(), lr]).fit(examples.where("next_active"))


def holdout_scores(spark: SparkSession, source_dir: str) -> dict:
    """Accuracy on seasons held out from training: AUC for activity, accuracy for class."""
    examples = stored_examples(spark, build_snapshots(season_facts_frame(spark, source_dir), upcoming=True))
    train = examples.where(F.col("current_season") < HOLDOUT_FROM)
    test = examples.where(F.col("current_season") >= HOLDOUT_FROM)
    act = active_model(train).transform(test.where(F.col("isactive")).withColumn(
        "label", F.col("next_active").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(act)
    playing = test.where("next_active")
    cls = class_model(train).transform(playing)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(cls)
    base = playing.select(F.avg((F.col("next_class") == F.col("scoring_class")).cast("double"))).first()[0]
    return {"active_auc": auc, "class_accuracy": acc, "class_baseline": base}


def next_season_active_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains on every season with a known next season; scores the players active in 2022."""
    snaps = build_snapshots(season_facts_frame(spark, source_dir), upcoming=True)
    model = active_model(stored_examples(spark, snaps))
    now = history_features(snaps.where((F.col("current_season") == LAST_SEASON) & F.col("isactive")))
    scored = model.transform(now)
    p = vector_to_array("probability")[1]
    return scored.select("player_id", "current_season", p.alias("active_probability"),
                         (p >= 0.5).alias("predicted_active"))


def next_season_class_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts the scoring class that each 2022 player would have in 2023, if playing then."""
    snaps = build_snapshots(season_facts_frame(spark, source_dir), upcoming=True)
    model = class_model(stored_examples(spark, snaps))
    labels = model.stages[0].labelsArray[0]
    now = history_features(snaps.where(F.col("current_season") == LAST_SEASON))
    scored = model.transform(now)
    names = F.array(*[F.lit(x) for x in labels])
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select("player_id", "scoring_class", predicted.alias("predicted_next_class"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def _part_mean(pts, n, part: int, parts: int):
    """Mean of an array over one of ``parts`` equal parts of its length ``n``."""
    share = lambda i: F.greatest(
        F.lit(0.0), F.least((i + 1) / n, F.lit((part + 1) / parts)) - F.greatest(i / n, F.lit(part / parts)))
    return parts * F.aggregate(F.transform(pts, lambda p, i: p * share(i)), F.lit(0.0), lambda a, x: a + x)


def career_shape(snapshot: DataFrame, points: int = 5) -> DataFrame:
    """Mean points per game of equal parts of the whole career, scaled by its peak.

    A season that lies across two parts counts in both by its share, so every season counts.
    """
    h = F.col("season_stats")
    n = F.size(h)
    pts = F.transform(h, lambda e: F.coalesce(e["pts"].cast("double"), F.lit(0.0)))
    peak = F.greatest(F.array_max(pts), F.lit(1e-9))
    cols = []
    for k in range(points):
        cols.append((_part_mean(pts, n, k, points) / peak).alias(f"shape_{k}"))
    peak_pos = ((F.array_position(pts, F.array_max(pts)) - 1) / F.greatest(n - 1, F.lit(1))).alias("peak_position")
    length = F.log1p(n.cast("double")).alias("career_length")
    return snapshot.select("player_id", n.alias("seasons_played"), F.array_max(pts).alias("peak_pts"),
                           *cols, peak_pos, length)


def player_career_clusters(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Clusters the 2022 players by the shape of their whole points history."""
    snap = snapshot_of(season_facts_frame(spark, source_dir), LAST_SEASON)
    # Stored once: the fit reads them several times, and the scoring once more.
    shapes = career_shape(snap).checkpoint()
    feats = [c for c in shapes.columns if c.startswith("shape_")] + ["peak_position", "career_length"]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembler.transform(shapes))
    out = model.transform(assembler.transform(shapes))
    return out.select("player_id", F.col("cluster").cast("int"), "seasons_played", "peak_pts")
