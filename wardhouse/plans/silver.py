"""Silver layer: clean and rename bronze columns. No rows are added or removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.days import Days
from wardhouse.functions.text import (
    GENDER_LABELS,
    MARITAL_STATUS_LABELS,
    clean_text,
    decode,
    full_name,
)
from wardhouse.hospital import ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES, Entity
from wardhouse.plans.bronze import explode_load_dates
from wardhouse.plans.warehouse import Warehouse

# Text columns to clean, mapped from silver column name to raw column name.
CLEANED_COLUMNS = {
    PATIENTS: {
        "patient_id": "id",
        "race": "race",
        "ethnicity": "ethnicity",
        "birth_place": "birthplace",
        "address": "address",
        "city": "city",
        "state": "state",
        "county": "county",
        "zip": "zip",
    },
    PAYERS: {"payer_id": "id", "address": "address", "city": "city"},
    ENCOUNTERS: {
        "encounter_id": "id",
        "patient_id": "patient",
        "payer_id": "payer",
        "description": "description",
        "reason_description": "reasondescription",
    },
    PROCEDURES: {
        "patient_id": "patient",
        "encounter_id": "encounter",
        "description": "description",
        "reason_description": "reasondescription",
    },
}

# Columns that are only renamed, mapped from silver column name to raw column name.
_EVENT_RENAMES = {
    "start_time": "start_ts",
    "stop_time": "stop_ts",
    "reason_code": "reasoncode",
}
RENAMED_COLUMNS = {
    PATIENTS: {"birth_date": "birthdate", "death_date": "deathdate"},
    PAYERS: {},
    ENCOUNTERS: {
        **_EVENT_RENAMES,
        "base_cost_amount": "base_encounter_cost",
        "claim_amount": "total_claim_cost",
        "coverage_amount": "payer_coverage",
    },
    PROCEDURES: {**_EVENT_RENAMES, "base_cost_amount": "base_cost"},
}


def _derived_columns(entity: Entity, name_separator: str) -> dict[str, Column]:
    if entity is PATIENTS:
        return {
            "patient_fullname": full_name("first_name", "last_name", name_separator),
            "marital_status": decode("marital", MARITAL_STATUS_LABELS),
            "gender": decode("gender", GENDER_LABELS),
        }
    if entity is ENCOUNTERS:
        return {"encounter_class": F.upper("encounterclass")}
    return {}


def bronze_to_silver(
    bronze_df: DataFrame,
    entity: Entity,
    *,
    remove_all: bool = False,
    name_separator: str = ""
) -> DataFrame:
    """Transform bronze rows to the silver schema. Columns not mapped above are copied unchanged.

    The options are passed to ``clean_text`` and ``full_name``. Loads always use the defaults,
    since other values would change the ids and names of patients that are already stored.
    """
    columns_to_clean = CLEANED_COLUMNS[entity].items()
    columns = {
        name: clean_text(raw_name, remove_all=remove_all)
        for name, raw_name in columns_to_clean
    }
    columns |= {
        name: F.col(raw_name) for name, raw_name in RENAMED_COLUMNS[entity].items()
    }
    columns |= _derived_columns(entity, name_separator)
    return bronze_df.withColumns(columns).selectExpr(*entity.silver_schema.names)


def raw_to_silver(
    raw_df: DataFrame, entity: Entity, days: Days | None = None
) -> DataFrame:
    """Transform raw rows to silver without materializing the bronze layer."""
    return bronze_to_silver(explode_load_dates(raw_df, entity, days), entity)


def load_silver(warehouse: Warehouse, entity: Entity, days: Days) -> None:
    """Overwrite the silver partitions for ``days`` with cleaned rows from the bronze partitions."""
    silver_df = bronze_to_silver(warehouse.bronze(entity, days), entity)
    is_grouped_by_day = warehouse.stores(entity.bronze_table)
    warehouse.silver_table(entity).replace(
        silver_df, days, grouped_by_day=is_grouped_by_day
    )
