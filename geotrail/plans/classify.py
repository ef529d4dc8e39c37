"""Transport-mode classifier trained on labeled activities' movement.

Features come only from the points and times of an activity (size, distance,
duration, average, peak, median and 90th-percentile speed, invalid altitude
share, long gaps), never from user or activity ids. Labeled activities whose id leaves remainder 0 modulo 5 are held
out: they get predictions but never reach training. The model is Spark ML's
random forest, trained and applied on executors; it is saved with its
hold-out accuracy so the figure travels with the model.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.pairs import point_pairs
from geotrail.plans.movement import MOVES, PAIRS_SQL, activity_features
from geotrail.session import materialize
from geotrail.sources.tables import distinct_activities, distinct_points

FEATURES = [
    "n_points",
    "distance_km",
    "elapsed_s",
    "avg_kmh",
    "max_kmh",
    "median_kmh",
    "p90_kmh",
    "invalid_altitude_share",
    "n_long_gaps",
]
HOLDOUT_MODULUS = 5
# Lowest median speed in km/h of each mode, for the guess by speed alone.
SPEED_BANDS = {"walk": 0, "bike": 7, "bus": 18, "car": 28, "train": 60, "airplane": 250}


def is_holdout() -> Column:
    return F.col("label").isNotNull() & (F.pmod("activity_id", F.lit(HOLDOUT_MODULUS)) == 0)


def feature_table(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    feats = activity_features(activities, trackpoints, speed_quantiles=True)
    return feats.select(
        "activity_id",
        "label",
        is_holdout().alias("is_holdout"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    ).fillna(0.0, subset=FEATURES)


def mode_classifier(
    activities: DataFrame, trackpoints: DataFrame, model_path: str | None = None, seed: int = 7,
    num_trees: int = 60,
) -> DataFrame:
    """Predicted mode for every activity with movement, with hold-out flags.

    When ``model_path`` is given (a folder that must not exist yet), the fitted pipeline is saved there and the
    hold-out accuracy (with the majority-mode baseline) is written beside it
    as ``metrics.json``.
    """
    table = feature_table(activities, trackpoints).cache()
    train = table.where(F.col("label").isNotNull() & ~F.col("is_holdout"))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_idx", featuresCol="features", numTrees=num_trees, maxDepth=8, seed=seed,
    )
    indexer_model = indexer.fit(train)
    fitted = Pipeline(stages=[assembler, forest]).fit(indexer_model.transform(train))
    to_mode = IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=indexer_model.labels)
    model = PipelineModel(stages=[*fitted.stages, to_mode])
    scored = model.transform(table)
    result = scored.select("activity_id", "is_holdout", "predicted_mode")
    if model_path:
        model.write().save(f"{model_path.rstrip('/')}/model")
        metrics = holdout_metrics(table, result, train)
        _write_metrics(table.sparkSession, metrics, model_path)
    return result


def _write_metrics(spark: SparkSession, metrics: dict, folder: str) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(f"{folder.rstrip('/')}/metrics.json")


def holdout_metrics(table: DataFrame, predictions: DataFrame, train: DataFrame) -> dict:
    """Hold-out accuracy and the share of the training set's commonest mode among hold-out rows."""
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    held = table.where("is_holdout").select("activity_id", "label").join(predictions, "activity_id")
    row = held.agg(
        F.count("*").alias("n"),
        F.avg((F.col("predicted_mode") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority["label"] if majority else None)).cast("double")).alias("baseline"),
    ).first()
    return {"n_holdout": row["n"], "accuracy": row["accuracy"], "majority_baseline": row["baseline"],
            "majority_mode": majority["label"] if majority else None}


def activity_mode_by_speed_rule(
    activities: DataFrame, trackpoints: DataFrame, bands: dict[str, float] = SPEED_BANDS, metrics_path: str | None = None
) -> DataFrame:
    """A mode for every activity with movement by its median speed alone: a
    baseline for the classifier, which no label influences.

    ``bands`` gives each mode's lowest speed. With ``metrics_path``, accuracy on
    the classifier's held-out activities is written there as ``metrics.json``."""
    speed = F.when(F.col("gap_s") > 0, F.col("distance_km") / (F.col("gap_s") / 3600))
    speeds = point_pairs(distinct_points(trackpoints, *MOVES)).groupBy("activity_id").agg(
        F.count("*").alias("n_points"), F.median(speed).alias("speed_kmh")
    ).where("n_points >= 2")
    guess = F.lit(None).cast("string")
    for mode, lowest in sorted(bands.items(), key=lambda band: band[1]):
        guess = F.when(F.col("speed_kmh") >= lowest, mode).otherwise(guess)
    labels = distinct_activities(activities, "activity_id", "transportation_mode")
    table = speeds.join(labels, "activity_id").select(
        "activity_id", "speed_kmh", guess.alias("guessed_mode"), F.lower("transportation_mode").alias("label")
    )
    if metrics_path:
        table = materialize(table)
        judged = table.withColumn("is_holdout", is_holdout())
        guesses = table.select("activity_id", F.coalesce("guessed_mode", F.lit("")).alias("predicted_mode"))
        metrics = holdout_metrics(judged, guesses, judged.where("label IS NOT NULL AND NOT is_holdout"))
        _write_metrics(table.sparkSession, metrics, metrics_path)
    return table


ACTIVITY_MODE_BY_SPEED_RULE_SQL = f"""
WITH speeds AS (
  SELECT activity_id, median(distance_km / (gap_s / 3600.0)) FILTER (WHERE gap_s > 0 AND distance_km IS NOT NULL) AS speed_kmh
  FROM ({PAIRS_SQL}) GROUP BY activity_id HAVING count(*) >= 2)
SELECT s.activity_id, s.speed_kmh,
       CASE WHEN speed_kmh >= 250 THEN 'airplane' WHEN speed_kmh >= 60 THEN 'train' WHEN speed_kmh >= 28 THEN 'car'
            WHEN speed_kmh >= 18 THEN 'bus' WHEN speed_kmh >= 7 THEN 'bike' WHEN speed_kmh >= 0 THEN 'walk' END AS guessed_mode,
       lower(a.transportation_mode) AS label
FROM speeds s JOIN (SELECT DISTINCT activity_id, transportation_mode FROM activities) a USING (activity_id)
"""
