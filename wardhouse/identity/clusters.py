"""Deterministic record linkage: cluster patient ids transitively by exact matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import normalise_for_matching
from wardhouse.hospital import PATIENTS
from wardhouse.operators.graph import connected_components, star_edges
from wardhouse.operators.joins import join_summary
from wardhouse.scratch import checkpoint
from wardhouse.sources.raw import read_raw

# Two ids are linked if they share a birth date and both columns of one of these pairs.
LINKAGE_FIELD_PAIRS = (("first_name", "last_name"), ("address", "zip"))


def cluster_ids(patients: DataFrame) -> DataFrame:
    """Return each raw id with its cluster id (the cluster's minimum id) and cluster size.

    Records from all exports are used, so links persist across name and address changes.
    """

    def build_link_key(first_field: str, second_field: str) -> Column:
        return F.struct(
            F.lit(first_field).alias("rule"),
            "birthdate",
            normalise_for_matching(first_field).alias("one"),
            normalise_for_matching(second_field).alias("other"),
        )

    is_complete = (
        "link.birthdate IS NOT NULL AND link.one IS NOT NULL AND link.other IS NOT NULL"
    )
    link_keys = checkpoint(
        patients.filter("id IS NOT NULL")
        .select(
            "id",
            F.explode(
                F.array(*(build_link_key(*pair) for pair in LINKAGE_FIELD_PAIRS))
            ).alias("link"),
        )
        .selectExpr("id", f"if({is_complete}, link, NULL) AS link")
        .distinct()
    )
    components = connected_components(star_edges(link_keys.dropna(), "id", "link"))
    components = components.toDF("id", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").count()
    members = (
        link_keys.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "id"))
    )
    members_with_counts = join_summary(members, non_root_counts, ["cluster_id"], "left")
    return members_with_counts.selectExpr(
        "id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient ids that share a birth date and either a name or an address."""
    return cluster_ids(read_raw(spark, folder, PATIENTS))
