"""Change detection across patient registry exports. ``folder`` contains a warehouse or raw tables.

Windows here run over one row per patient and export, so their size is bounded by the number of days.
"""

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.hospital import DIM_PATIENT, PATIENTS
from wardhouse.operators.versioning import active_versions, rewind_versions
from wardhouse.plans.dimensions import screen_snapshots
from wardhouse.plans.layers import Layers, accepted_snapshots, open_layers


def patient_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the merge of the latest export and return the action for each patient.

    The ``action`` is ``new``, ``changed`` (with the ``changed_columns``), ``unchanged``,
    ``rejected`` or ``absent``.
    """
    layers = open_layers(spark, folder)
    silver = layers.silver(PATIENTS)
    latest_date = silver.agg(F.max("load_date")).first()[0]
    export = silver.filter(F.col("load_date") == latest_date)

    record_struct = F.struct(
        *DIM_PATIENT.attributes, DIM_PATIENT.signature().alias("signature")
    )
    prior_versions = active_versions(
        rewind_versions(layers.dimension(DIM_PATIENT), latest_date)
    ).select(
        "patient_id",
        F.col("start_date").alias("prior_start_date"),
        record_struct.alias("old"),
    )
    accepted = screen_snapshots(export, DIM_PATIENT).accepted()
    export_ids = export.filter("patient_id IS NOT NULL").groupBy("patient_id").count()
    incoming = export_ids.join(
        accepted.select("patient_id", record_struct.alias("new")), "patient_id", "left"
    )

    action_sql = """
        CASE WHEN count IS NULL THEN 'absent'
             WHEN new IS NULL THEN 'rejected'
             WHEN old IS NULL THEN 'new'
             WHEN new.signature != old.signature THEN 'changed'
             ELSE 'unchanged'
        END
    """
    changed_columns_sql = ", ".join(
        f"if(coalesce(string(old.{name}), '') != coalesce(string(new.{name}), ''), '{name}', NULL)"
        for name in sorted(DIM_PATIENT.attributes)
    )
    return (
        incoming.join(prior_versions, "patient_id", "full")
        .withColumn("action", F.expr(action_sql))
        .withColumn("differing", F.expr(f"array_compact(array({changed_columns_sql}))"))
        .withColumn(
            "changed_columns", F.expr("if(action = 'changed', differing, array())")
        )
        .select("patient_id", "action", "prior_start_date", "changed_columns")
    )


def _with_previous_row(layers: Layers) -> DataFrame:
    """Pair each accepted patient row (``new``) with that patient's previous row (``old``)."""
    snapshots = accepted_snapshots(layers, DIM_PATIENT).select(
        "patient_id", "load_date", F.struct(*DIM_PATIENT.attributes).alias("new")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("load_date")
    return snapshots.withColumns(
        {
            "previous_date": F.lag("load_date").over(patient_window),
            "old": F.lag("new").over(patient_window),
        }
    ).filter("previous_date IS NOT NULL")


def patient_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of field changes, including null vs. empty, which the hash ignores."""
    stack_args = [
        f"'{name}', string(old.{name}), string(new.{name})"
        for name in DIM_PATIENT.attributes
    ]
    unpivot_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (attribute, old_value, new_value)"
    return (
        _with_previous_row(open_layers(spark, folder))
        .filter("old != new")
        .selectExpr("patient_id", "load_date", "previous_date", unpivot_sql)
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "patient_id",
            "load_date",
            "attribute",
            "previous_date",
            "old_value",
            "new_value",
        )
    )


def export_change_rates(
    spark: SparkSession,
    folder: str,
    factor: float = 2.0,
    correction_rate: float = 0.001,
    significance: float = 0.005,
) -> DataFrame:
    """Count changed patients per export and attribute, and flag anomalous exports.

    ``daily_rate`` is changes per patient per day since the patient's previous export, and
    ``usual_rate`` is its median over all exports. Bad data is flagged as ``suspect`` twice: when
    it is introduced and when it is reverted. The first of the two is the export to roll back.

    A valid export may change an attribute at up to ``factor`` times the greater of ``usual_rate``
    and ``correction_rate``. An export is suspect if, at that rate, the Chernoff bound on the
    Poisson upper-tail probability of its change count is below ``significance``.
    """
    change_counts = (
        F.expr(f"count_if(old.{name} IS DISTINCT FROM new.{name}) AS {name}")
        for name in DIM_PATIENT.attributes
    )
    id_columns = ["load_date", "compared_count", "patient_days"]
    rates = (
        _with_previous_row(open_layers(spark, folder))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("compared_count"),
            F.sum(F.datediff("load_date", "previous_date")).alias("patient_days"),
            *change_counts,
        )
        .unpivot(id_columns, None, "attribute", "changed_count")
        .withColumn("daily_rate", F.col("changed_count") / F.col("patient_days"))
        .withColumn(
            "usual_rate", F.median("daily_rate").over(Window.partitionBy("attribute"))
        )
    )
    expected = (
        factor
        * F.greatest("usual_rate", F.lit(correction_rate))
        * F.col("patient_days")
    )
    observed = F.greatest("changed_count", expected)
    chernoff_exponent = observed * F.log(observed / expected) - observed + expected
    output_columns = ["load_date", "attribute", "compared_count", "changed_count"]
    is_suspect = (chernoff_exponent > -log(significance)).alias("suspect")
    return rates.select(*output_columns, "daily_rate", "usual_rate", is_suspect)


def patients_missing_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive exports that omit a patient who remains active in the dimension."""
    snapshots = (
        open_layers(spark, folder).silver(PATIENTS).select("patient_id", "load_date")
    )
    export_dates = snapshots.agg(F.sort_array(F.collect_set("load_date")).alias("days"))
    exports = export_dates.selectExpr(
        "days", "posexplode(days) AS (place, load_date)"
    ).selectExpr(
        "load_date",
        "size(days) - place AS exports_left",
        "get(days, place + 1) AS next_export",
    )
    patient_dates = (
        snapshots.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.explode(F.collect_set("load_date")).alias("load_date"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("load_date")
    missed_count = (
        F.col("exports_left")
        - F.lead("exports_left", default=0).over(patient_window)
        - 1
    )
    return (
        # Safe to broadcast: there is at most one export per day.
        patient_dates.join(F.broadcast(exports), "load_date")
        .select(
            "patient_id",
            F.col("next_export").alias("missing_from"),
            missed_count.alias("missed_exports"),
            F.col("load_date").alias("last_seen"),
            F.lead("load_date").over(patient_window).alias("returned_on"),
        )
        .filter("missed_exports > 0")
    )
