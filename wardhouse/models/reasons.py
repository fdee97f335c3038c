"""Predict an encounter's reason code from the care provided, using naive Bayes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import business_day
from wardhouse.errors import ValidationFailed
from wardhouse.hospital import FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.plans.layers import Layers, open_layers
from wardhouse.scratch import checkpoint, scratch_folder

FEATURES = 4096
SMOOTHING = 0.05

# The model stores ``FEATURES`` weights per reason, which totals 256 MB at this limit.
MAX_REASONS = 8192

# Procedure codes are hashed into this many buckets before aggregation, which bounds the size of
# an encounter's row regardless of how many procedures it has.
PROCEDURE_TERMS = 65_536


def encounter_terms(layers: Layers) -> DataFrame:
    """Return each encounter fact with hashed ``terms`` for its class, code and procedures."""
    procedure_terms = (
        layers.facts(FACT_PROCEDURE)
        .groupBy("encounter_id")
        .agg(
            F.collect_set(F.pmod(F.xxhash64("code"), F.lit(PROCEDURE_TERMS))).alias(
                "performed"
            )
        )
    )
    base_terms_expr = (
        "array(xxhash64('class', encounter_class), xxhash64('code', code))"
    )
    terms_expr = f"concat({base_terms_expr}, coalesce(performed, array())) AS terms"
    return (
        layers.facts(FACT_ENCOUNTER)
        .join(procedure_terms, "encounter_id", "left")
        .selectExpr("encounter_id", "date", "reason_code", terms_expr)
    )


def _features(encounters: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    return hashing_tf.transform(encounters)


def fit_reason_model(train_df: DataFrame, path: str) -> None:
    """Train on ``encounter_terms`` rows that have a reason code and save the model to ``path``."""
    if train_df.select("reason_code").distinct().count() > MAX_REASONS:
        raise ValidationFailed(
            f"a model of over {MAX_REASONS} reasons would not fit in memory"
        )
    indexer = StringIndexer(inputCol="reason_code", outputCol="label")
    Pipeline(stages=[indexer, NaiveBayes(smoothing=SMOOTHING)]).fit(
        _features(train_df)
    ).save(path)


def predict_reasons(encounters: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_reason_code`` to ``encounter_terms`` rows using the model at ``path``."""
    indexer, classifier = PipelineModel.load(path).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_reason_code", labels=indexer.labels
    )
    predictions = label_decoder.transform(classifier.transform(_features(encounters)))
    return predictions.select(*encounters.columns, "predicted_reason_code")


def reason_code_model(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2022-03-01",
    model_path: str | None = None,
) -> DataFrame:
    """Predict a reason code for encounters that lack one or are dated on or after ``cutoff``.

    The prediction is null only if there are no labelled encounters before ``cutoff`` to train on.
    """
    model_path = model_path or f"{scratch_folder(spark, 'model')}/reason"
    encounters = checkpoint(encounter_terms(open_layers(spark, folder)))
    is_train = (F.col("date") < business_day(cutoff)) & F.isnotnull("reason_code")
    train_df = encounters.filter(is_train)
    score_df = encounters.filter(~is_train)
    if train_df.isEmpty():
        return score_df.withColumn(
            "predicted_reason_code", F.lit(None).cast("string")
        ).drop("terms")
    fit_reason_model(train_df, model_path)
    return predict_reasons(score_df, model_path).drop("terms")
