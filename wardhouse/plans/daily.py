"""Daily aggregate of completed encounters, procedures and payment amounts by patient and payer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days
from wardhouse.functions.money import total
from wardhouse.hospital import DAILY_KEY, DAILY_TABLE, FACT_ENCOUNTER, FACT_PROCEDURE
from wardhouse.operators.constraints import enforce_primary_key
from wardhouse.plans.facts import require_days_not_loaded
from wardhouse.plans.warehouse import Warehouse

AMOUNTS = ("claim_amount", "coverage_amount", "patient_pay_amount")


def daily_totals(
    encounters: DataFrame,
    procedures: DataFrame,
    group_cols: Sequence[str] = DAILY_KEY,
    *,
    with_joined_amounts: bool = False,
) -> DataFrame:
    """Count encounters and their same-day procedures by ``group_cols``, and sum their amounts.

    Procedures are pre-aggregated per encounter to avoid join fan-out, so each encounter's amounts
    are summed once. ``with_joined_amounts`` adds ``joined_`` totals that repeat the amounts for
    every procedure, as a plain join would, for reconciling with reports that were built that way.
    """
    procedure_counts = procedures.groupBy("encounter_id", "date").agg(
        F.count("*").alias("procedures"), F.count("code").alias("diagnoses")
    )
    measures = [
        # The fact table's key is encounter_id, so its rows are distinct encounters.
        F.count("*").alias("total_encounter_num"),
        F.zeroifnull(F.sum("procedures")).alias("total_procedure_num"),
        F.zeroifnull(F.sum("diagnoses")).alias("total_diagnosis_num"),
        *(total(amount).alias(f"total_{amount}") for amount in AMOUNTS),
    ]
    if with_joined_amounts:
        fan_out = F.coalesce("procedures", F.lit(1))
        measures += [
            total(F.col(amount) * fan_out).alias(f"joined_{amount}")
            for amount in AMOUNTS
        ]
    joined_df = encounters.join(procedure_counts, ["encounter_id", "date"], "left")
    return joined_df.groupBy(*group_cols).agg(*measures)


def load_daily_totals(
    warehouse: Warehouse, days: Days, *, replace: bool = False
) -> None:
    """Load daily totals from the stored facts for ``days``. Overwriting rows needs ``replace``."""
    table = warehouse.daily_table()
    if not replace:
        require_days_not_loaded(table, DAILY_TABLE, days)
    encounters = warehouse.fact_table(FACT_ENCOUNTER).read(days)
    procedures = warehouse.fact_table(FACT_PROCEDURE).read(days)
    error_message = f"{DAILY_TABLE} would get an incomplete or repeated key"
    totals = enforce_primary_key(
        daily_totals(encounters, procedures), DAILY_KEY, error_message
    )
    table.replace(totals, days)
