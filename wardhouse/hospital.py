"""Hospital data model: four source entities, two dimensions, two facts and a daily aggregate."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardhouse.functions.money import patient_responsibility
from wardhouse.functions.temporal import full_days_between, minutes_between
from wardhouse.operators.versioning import VersioningSpec

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
BALANCE = DecimalType(19, 2)
TOTAL = DecimalType(38, 2)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by the ``name=type`` keyword columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


@dataclass(frozen=True, eq=False, kw_only=True)
class Entity:
    """A source entity with its raw and silver schemas.

    Snapshot entities (``is_snapshot``) arrive as full dated exports; all others are events with
    start and stop times. ``required`` lists the silver columns that the gold layer requires.
    """

    name: str
    is_snapshot: bool
    raw_schema: StructType
    silver_schema: StructType
    required: tuple[str, ...]

    @property
    def bronze_schema(self) -> StructType:
        """The raw schema with ``load_date`` added and any ``export_date`` dropped."""
        return build_schema(
            *drop_fields(self.raw_schema, "export_date"), load_date=DATE
        )

    @property
    def bronze_table(self) -> str:
        """The name of the bronze table, which holds unmodified source rows."""
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        """The name of the silver table, which holds cleaned rows."""
        return f"silver_{self.name}"


@dataclass(frozen=True, kw_only=True)
class Dimension(VersioningSpec):
    """An SCD Type 2 dimension maintained from the snapshots of one entity."""

    name: str
    entity: Entity

    @classmethod
    def tracking(cls, name: str, entity: Entity) -> "Dimension":
        """Create a dimension keyed by ``<name>_id``, tracking all of the entity's silver attributes."""
        natural_key = f"{name}_id"
        return cls(
            name=name,
            entity=entity,
            surrogate_key=f"dim_{name}_key",
            natural_key=natural_key,
            attributes=tuple(
                drop_fields(entity.silver_schema, natural_key, "load_date").names
            ),
        )

    @property
    def table(self) -> str:
        """The name of the gold dimension table."""
        return f"gold_dim_{self.name}"

    @property
    def version_start(self) -> str:
        """The alias for a version's ``start_date`` when joined to a fact."""
        return f"{self.name}_start_date"

    @property
    def schema(self) -> StructType:
        """The table schema: surrogate key, tracked columns and validity period."""
        return build_schema(
            StructField(self.surrogate_key, LONG),
            *(self.entity.silver_schema[column] for column in self.tracked),
            start_date=DATE,
            end_date=DATE,
            is_active=BOOLEAN,
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact:
    """A fact table of completed events, dated by stop time and referencing dimension versions."""

    table: str
    entity: Entity
    key: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    measures: Callable[[], dict[str, Column]]
    schema: StructType


PATIENTS = Entity(
    name="patients",
    is_snapshot=True,
    raw_schema=build_schema(
        id=TEXT,
        birthdate=DATE,
        deathdate=DATE,
        prefix=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        marital=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        gender=TEXT,
        birthplace=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        county=TEXT,
        zip=TEXT,
        export_date=DATE,
    ),
    silver_schema=build_schema(
        patient_id=TEXT,
        patient_fullname=TEXT,
        birth_date=DATE,
        death_date=DATE,
        marital_status=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        gender=TEXT,
        birth_place=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        county=TEXT,
        zip=TEXT,
        load_date=DATE,
    ),
    required=("patient_id", "patient_fullname"),
)

PAYERS = Entity(
    name="payers",
    is_snapshot=True,
    raw_schema=build_schema(
        id=TEXT,
        payer_name=TEXT,
        address=TEXT,
        city=TEXT,
        zip=TEXT,
        phone=TEXT,
        export_date=DATE,
    ),
    silver_schema=build_schema(
        payer_id=TEXT,
        payer_name=TEXT,
        address=TEXT,
        city=TEXT,
        zip=TEXT,
        load_date=DATE,
    ),
    required=("payer_id", "payer_name"),
)

ENCOUNTERS = Entity(
    name="encounters",
    is_snapshot=False,
    raw_schema=build_schema(
        id=TEXT,
        start_ts=TIMESTAMP,
        stop_ts=TIMESTAMP,
        patient=TEXT,
        organization=TEXT,
        payer=TEXT,
        encounterclass=TEXT,
        code=TEXT,
        description=TEXT,
        base_encounter_cost=MONEY,
        total_claim_cost=MONEY,
        payer_coverage=MONEY,
        reasoncode=TEXT,
        reasondescription=TEXT,
        received_at=TIMESTAMP,
    ),
    silver_schema=build_schema(
        encounter_id=TEXT,
        start_time=TIMESTAMP,
        stop_time=TIMESTAMP,
        patient_id=TEXT,
        payer_id=TEXT,
        encounter_class=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost_amount=MONEY,
        claim_amount=MONEY,
        coverage_amount=MONEY,
        reason_code=TEXT,
        reason_description=TEXT,
        load_date=DATE,
    ),
    required=("encounter_id", "patient_id", "payer_id", "encounter_class"),
)

PROCEDURES = Entity(
    name="procedures",
    is_snapshot=False,
    raw_schema=build_schema(
        start_ts=TIMESTAMP,
        stop_ts=TIMESTAMP,
        patient=TEXT,
        encounter=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost=MONEY,
        reasoncode=TEXT,
        reasondescription=TEXT,
        received_at=TIMESTAMP,
    ),
    silver_schema=build_schema(
        start_time=TIMESTAMP,
        stop_time=TIMESTAMP,
        patient_id=TEXT,
        encounter_id=TEXT,
        code=TEXT,
        description=TEXT,
        base_cost_amount=MONEY,
        reason_code=TEXT,
        reason_description=TEXT,
        load_date=DATE,
    ),
    required=("patient_id", "encounter_id", "code"),
)

DIM_PATIENT = Dimension.tracking("patient", PATIENTS)
DIM_PAYER = Dimension.tracking("payer", PAYERS)

FACT_ENCOUNTER = Fact(
    table="gold_fact_encounter",
    entity=ENCOUNTERS,
    key=("encounter_id",),
    dimensions=(DIM_PATIENT, DIM_PAYER),
    measures=lambda: {
        "patient_pay_amount": patient_responsibility("claim_amount", "coverage_amount"),
        "length_of_stay_num": full_days_between("start_time", "stop_time"),
    },
    schema=build_schema(
        date=DATE,
        encounter_id=TEXT,
        dim_patient_key=LONG,
        dim_payer_key=LONG,
        encounter_class=TEXT,
        code=TEXT,
        description=TEXT,
        reason_code=TEXT,
        reason_description=TEXT,
        start_time=TIMESTAMP,
        stop_time=TIMESTAMP,
        base_cost_amount=MONEY,
        claim_amount=MONEY,
        coverage_amount=MONEY,
        patient_pay_amount=BALANCE,
        length_of_stay_num=INT,
    ),
)

FACT_PROCEDURE = Fact(
    table="gold_fact_procedure",
    entity=PROCEDURES,
    key=("encounter_id", "code"),
    dimensions=(DIM_PATIENT,),
    measures=lambda: {
        "duration_minute_num": minutes_between("start_time", "stop_time")
    },
    schema=build_schema(
        date=DATE,
        encounter_id=TEXT,
        code=TEXT,
        dim_patient_key=LONG,
        description=TEXT,
        reason_code=TEXT,
        reason_description=TEXT,
        start_time=TIMESTAMP,
        stop_time=TIMESTAMP,
        base_cost_amount=MONEY,
        duration_minute_num=LONG,
    ),
)

DAILY_TABLE = "gold_daily_encounter"
DAILY_KEY = ("date", "dim_patient_key", "dim_payer_key")
DAILY_SCHEMA = build_schema(
    date=DATE,
    dim_patient_key=LONG,
    dim_payer_key=LONG,
    total_encounter_num=LONG,
    total_procedure_num=LONG,
    total_diagnosis_num=LONG,
    total_claim_amount=TOTAL,
    total_coverage_amount=TOTAL,
    total_patient_pay_amount=TOTAL,
)

ENTITIES = (PATIENTS, PAYERS, ENCOUNTERS, PROCEDURES)
DIMENSIONS = (DIM_PATIENT, DIM_PAYER)
FACTS = (FACT_ENCOUNTER, FACT_PROCEDURE)

# Each event entity's cost column, in the raw tables and from silver onward.
RAW_AMOUNT_COLUMNS = {ENCOUNTERS: "total_claim_cost", PROCEDURES: "base_cost"}
CLEAN_AMOUNT_COLUMNS = {ENCOUNTERS: "claim_amount", PROCEDURES: "base_cost_amount"}

# The raw source column for ``patient_id``.
RAW_PATIENT_ID_COLUMNS = {PATIENTS: "id", ENCOUNTERS: "patient", PROCEDURES: "patient"}

# Encounter classes used by reports, in the normalised form stored from silver onward.
INPATIENT = "INPATIENT"
EMERGENCY = "EMERGENCY"
ACUTE_CLASSES = ("URGENTCARE", EMERGENCY, INPATIENT)


def get_referencing_facts(dimension: Dimension) -> list[Fact]:
    """Return the facts that reference ``dimension``."""
    return [fact for fact in FACTS if dimension in fact.dimensions]
