"""Predict an encounter's claim amount from the care provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.days import business_day
from wardhouse.models.linear import AmountModel
from wardhouse.plans.layers import open_layers
from wardhouse.reports.billing import encounters_with_procedures
from wardhouse.scratch import checkpoint, scratch_folder

_MEASURES = (
    "base_cost_amount",
    "procedure_cost",
    "procedure_count",
    "length_of_stay_num",
)

CLAIM = AmountModel(
    numbers=tuple(
        f"log1p(greatest({measure}, 0))"
        for measure in ("coalesce(base_cost_amount, 0) + procedure_cost", *_MEASURES)
    ),
    categories=("encounter_class", "code", "payer_id"),
    penalty=0.001,
)


def claim_amount_model(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2022-03-01",
    model_path: str | None = None,
) -> DataFrame:
    """Train on positive claims before ``cutoff`` to estimate missing claims and check new ones."""
    model_path = model_path or f"{scratch_folder(spark, 'model')}/claim"
    output_cols = ["encounter_id", "date", "claim_amount"]
    encounters = encounters_with_procedures(open_layers(spark, folder))
    encounters = checkpoint(
        encounters.select(*output_cols, *_MEASURES, *CLAIM.categories)
    )

    is_train = (F.col("date") < business_day(cutoff)) & (
        F.zeroifnull("claim_amount") > 0
    )
    CLAIM.fit(encounters.filter(is_train), "claim_amount", model_path)
    scored = CLAIM.score(encounters.filter(~is_train), model_path)
    return scored.selectExpr(*output_cols, "prediction AS predicted_claim")
