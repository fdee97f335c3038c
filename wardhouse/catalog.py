"""Job registry, keyed by CLI name. Each job takes ``(spark, folder)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardhouse.identity import clusters, matching
from wardhouse.ingest import dialects, inference, typed
from wardhouse.models import claims, reasons, segments, volume
from wardhouse.models import stays as stay_models
from wardhouse.plans import trials
from wardhouse.quality import facts, loads, raw_tables, registry
from wardhouse.reports import (
    billing,
    estimates,
    journeys,
    patients,
    procedures,
    spending,
    star,
    stays,
)

Job = Callable[[SparkSession, str], DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Jobs that read either a warehouse or a directory of raw Parquet tables.
LAYER_JOBS = _index_by_name(
    loads.dimension_replay_guard,
    loads.load_reconciliation,
    loads.orphan_event_check,
    loads.required_value_check,
    loads.unique_key_check,
    facts.daily_encounter_joined_totals,
    facts.implausible_events,
    facts.uncounted_procedures,
    registry.export_change_rates,
    registry.patient_attribute_changes,
    registry.patient_change_set,
    registry.patients_missing_from_export,
    billing.billing_windows,
    billing.claim_outliers,
    billing.encounter_cost_breakdown,
    billing.patient_running_pay,
    journeys.care_episodes,
    journeys.payer_spells,
    journeys.transfer_chains,
    patients.patient_population_by_day,
    patients.patient_summary,
    procedures.procedure_pairs,
    procedures.top_procedures_by_cost,
    spending.cost_cube,
    spending.county_spend_then_and_now,
    spending.payer_coverage_summary,
    spending.rolling_payer_totals,
    spending.spend_by_demographics,
    star.encounter_star_view,
    stays.daily_census,
    stays.length_of_stay_stats,
    stays.readmissions_30_day,
    claims.claim_amount_model,
    reasons.reason_code_model,
    segments.patient_segments,
    stay_models.length_of_stay_model,
    stay_models.readmission_risk_model,
    volume.daily_volume_forecast,
)

# Jobs that require a directory of raw Parquet tables.
RAW_TABLE_JOBS = _index_by_name(
    raw_tables.cleaned_id_collisions,
    raw_tables.late_arrival_report,
    raw_tables.source_column_profile,
    raw_tables.text_cleaning_audit,
    dialects.csv_auto_read,
    dialects.csv_dialect_detection,
    dialects.partner_csv_dialects,
    inference.csv_schema_inference,
    typed.csv_encounter_ingest,
    typed.csv_patient_conform,
    clusters.patient_identity_clusters,
    matching.probable_patient_matches,
    estimates.approx_claim_percentiles,
    estimates.approx_distinct_patients,
    estimates.approx_heavy_keys,
    estimates.approx_rolling_patients,
    trials.silver_patients,
    trials.silver_payers,
    trials.silver_encounters,
    trials.silver_procedures,
    trials.gold_dim_patient,
    trials.gold_dim_payer,
    trials.gold_fact_encounter,
    trials.gold_fact_procedure,
    trials.gold_daily_encounter,
    trials.patient_quarantine,
    trials.encounter_quarantine,
    trials.procedure_quarantine,
    trials.dim_patient_rewind,
    trials.dimension_history_rebuild,
    trials.export_withdrawal,
    trials.fact_replay_guard,
    trials.late_patient_recovery,
    trials.patient_erasure,
    trials.patient_merge,
    trials.warehouse_backfill,
    trials.warehouse_integrity,
)

JOBS = LAYER_JOBS | RAW_TABLE_JOBS
