"""Brewery type classifier: learn the type from name and location where it is
a known code, predict it where it is missing or unknown.

Features are hashed word tokens of the folded name plus country, state and
city tokens; the model is multinomial Naive Bayes from Spark ML, trained and
applied as distributed jobs (the model itself is a small matrix of
per-type token weights).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taproom.functions.text import normalize_key, trim_ws
from taproom.operators.snapshots import dedup_snapshots
from taproom.sources import tables

N_FEATURES = 1 << 16


def with_tokens(records: DataFrame) -> DataFrame:
    """Word tokens of the name, and the location as whole-value tokens."""
    words = F.split(F.regexp_replace(normalize_key("name"), "[^\\p{L}\\p{N}]+", " "), " ")
    loc = F.array(
        F.concat(F.lit("country="), F.coalesce(normalize_key("country"), F.lit(""))),
        F.concat(F.lit("state="), F.coalesce(normalize_key("state_province"), F.lit(""))),
        F.concat(F.lit("city="), F.coalesce(normalize_key("city"), F.lit(""))),
    )
    return records.withColumn(
        "tokens", F.concat(F.filter(F.coalesce(words, F.array().cast("array<string>")), lambda t: t != ""), loc))


def labelled(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds known_type: the type code the row's type folds to, or null."""
    code = F.broadcast(codes.select(F.col("type_code").alias("known_type")))
    return records.join(code, F.lower(trim_ws("brewery_type")) == F.col("known_type"), "left")


def type_pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="known_type", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=N_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train_type_model(train: DataFrame, smoothing: float = 1.0):
    model = type_pipeline(smoothing).fit(train)
    labels = model.stages[0].labels
    return model, IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)


def predict_types(model, to_type: IndexToString, rows: DataFrame) -> DataFrame:
    """Apply the featurizer and classifier (not the label indexer) to rows."""
    featurized = model.stages[1].transform(rows)
    scored = to_type.transform(model.stages[2].transform(featurized))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted type for each record of any snapshot whose type is missing or
    not a known code, with the model's probability for that type."""
    records = dedup_snapshots(tables.brewery_raw(spark, tables_dir))
    rows = with_tokens(labelled(records, tables.type_codes(spark, tables_dir)))
    model, to_type = train_type_model(rows.where(F.col("known_type").isNotNull()))
    unknown = rows.where(F.col("known_type").isNull())
    return predict_types(model, to_type, unknown).select(
        "id", "snapshot_date", "name", "brewery_type", "country", "city", "predicted_type", "confidence")


def held_out_accuracy(spark: SparkSession, tables_dir: str) -> tuple[float, float]:
    """Share of correct predictions for a fifth of the breweries, and the share that
    the most frequent type would get. No brewery is on both sides."""
    records = dedup_snapshots(tables.brewery_raw(spark, tables_dir))
    rows = with_tokens(labelled(records, tables.type_codes(spark, tables_dir))).where(
        F.col("known_type").isNotNull())
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model, to_type = train_type_model(rows.where(~held_out))
    test = rows.where(held_out)
    usual = rows.where(~held_out).groupBy("known_type").count().orderBy(F.desc("count"), "known_type").first()[0]
    share = lambda ok: F.avg(ok.cast("double"))
    scored = predict_types(model, to_type, test)
    return tuple(scored.select(share(F.col("predicted_type") == F.col("known_type")), share(F.col("known_type") == usual)).first())
