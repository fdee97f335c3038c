"""Probabilistic record linkage: score likely duplicate patient ids for manual review.

Candidate pairs agree on three identifying fields, one of which may contain a typo. They are
scored as in Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field adds the
log-likelihood ratio of its comparison outcome for a match versus a non-match.
"""

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.hospital import PATIENTS
from wardhouse.operators.graph import connected_components
from wardhouse.operators.joins import join_summary
from wardhouse.scratch import checkpoint, scratch_table
from wardhouse.sources.raw import read_raw

# The assumed probability that two records of the same person agree on each compared field.
M_PROBABILITIES = {
    "birthdate": 0.96,
    "first_name": 0.94,
    "last_name": 0.70,
    "gender": 0.98,
    "birthplace": 0.90,
    "address": 0.50,
}

# Fields where a near miss counts as a typo, the typo rate among true matches, and how many
# times more likely a near miss is than an exact agreement among non-matches.
TYPO_FIELDS = ("birthdate", "first_name", "last_name", "address")
TYPO_RATE = 0.03
NEAR_MISS_FACTOR = 30

# Fields a candidate pair must agree on. The first field of a rule may differ by one character.
BLOCKING_RULES = (
    ("first_name", "last_name", "birthdate"),
    ("last_name", "first_name", "birthdate"),
    ("birthdate", "first_name", "last_name"),
    ("first_name", "birthdate", "address"),
    ("first_name", "birthdate", "birthplace"),
    ("last_name", "birthdate", "address"),
    ("first_name", "last_name", "address"),
)

# Distinct records that share a blocking key are compared in tiles of about this many per side.
TILE_RECORDS = 256

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def get_distinct_normalised_records(patients: DataFrame) -> DataFrame:
    """Return each id's distinct records, normalised to unaccented lowercase letters and digits."""

    def normalise(field: str) -> Column:
        unaccented = F.translate(
            F.lower(F.col(field).cast("string")), _ACCENTED, _UNACCENTED
        )
        return F.nullif(
            F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit("")
        ).alias(field)

    raw_records = (
        patients.filter("id IS NOT NULL").select("id", *M_PROBABILITIES).distinct()
    )
    return raw_records.select("id", *map(normalise, M_PROBABILITIES)).distinct()


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return record pairs, as structs ``a`` and ``b``, that satisfy one of ``BLOCKING_RULES``.

    Two strings one edit apart become equal after deleting at most one character from each, so
    each rule runs as an equi-join. A record shared by several ids is represented by the minimum
    id, which is paired with each of the others. All distinct records that share a blocking key
    are paired, using tiles to distribute the work across tasks.
    """

    def build_blocking_keys_sql(
        rule_index: int, fuzzy_field: str, *exact_fields: str
    ) -> str:
        deletion_variant = f"if(place = 0, {fuzzy_field}, overlay({fuzzy_field} PLACING '' FROM place FOR 1))"
        key = f"xxhash64({rule_index}, {deletion_variant}, {', '.join(exact_fields)})"
        is_complete = " AND ".join(
            f"{field} IS NOT NULL" for field in (fuzzy_field, *exact_fields)
        )
        return f"if({is_complete}, transform(sequence(0, length({fuzzy_field})), place -> {key}), array())"

    all_keys_sql = ", ".join(
        build_blocking_keys_sql(index, *rule)
        for index, rule in enumerate(BLOCKING_RULES)
    )
    eligible_records = records.select(F.struct(*M_PROBABILITIES).alias("values"), "id")
    eligible_records = eligible_records.filter(
        F.greatest(*(_all_fields_not_null("values", rule) for rule in BLOCKING_RULES))
    )
    min_ids = eligible_records.groupBy("values").agg(F.min("id").alias("least"))
    distinct_records = scratch_table(
        min_ids.withColumn("number", F.monotonically_increasing_id())
    )
    duplicate_pairs = (
        eligible_records.join(distinct_records, "values")
        .filter("id > least")
        .selectExpr(
            "struct(least AS id, values.*) AS one", "struct(id, values.*) AS other"
        )
    )

    blocking_keys = distinct_records.select("number", "values.*").selectExpr(
        "number", f"explode(array_distinct(concat({all_keys_sql}))) AS key"
    )
    record_lookup = distinct_records.selectExpr(
        "number", "struct(least AS id, values.*)"
    )
    similar_pairs = (
        _pair_by_blocking_key(blocking_keys)
        .join(record_lookup.toDF("lower", "one"), "lower")
        .join(record_lookup.toDF("higher", "other"), "higher")
        .filter("one.id != other.id")
    )
    pairs = similar_pairs.select("one", "other").union(duplicate_pairs)
    return pairs.selectExpr("least(one, other) AS a", "greatest(one, other) AS b")


def _all_fields_not_null(struct_column: str, fields: tuple[str, ...]) -> Column:
    return F.least(*(F.col(struct_column)[field].isNotNull() for field in fields))


def _pair_by_blocking_key(blocking_keys: DataFrame) -> DataFrame:
    """Return all pairs of record numbers, ``lower`` and ``higher``, that share a blocking key."""
    block_sizes = blocking_keys.groupBy("key").count().filter("count > 1")
    tiles_per_side = F.ceil(F.col("count") / TILE_RECORDS)
    tile_assignments = scratch_table(
        join_summary(blocking_keys, block_sizes, ["key"]).select(
            "key",
            F.pmod(F.xxhash64("number"), tiles_per_side).alias("own"),
            tiles_per_side.alias("tiles"),
            "number",
        )
    )
    replicated = tile_assignments.selectExpr(
        "key", "own", "explode(sequence(0, tiles - 1))", "number"
    )
    left = replicated.toDF("key", "row", "column", "lower")
    right = replicated.toDF("key", "column", "row", "higher")
    pairs = left.join(right, ["key", "row", "column"]).filter("lower < higher")
    return pairs.select("lower", "higher").distinct()


def estimate_u_probabilities(records: DataFrame) -> dict[str, float]:
    """Estimate, for each field, the probability that two randomly chosen ids agree on it."""
    values = records.unpivot("id", list(M_PROBABILITIES), "field", "value").dropna()
    value_counts = values.groupBy("field", "value").agg(
        F.count_distinct("id").cast("double").alias("n")
    )
    # Add-one smoothing keeps the estimate above zero when all of a field's values are unique.
    u_probability = F.expr("(sum(n * (n - 1)) + 1) / (sum(n) * (sum(n) - 1) + 1)")
    return dict.fromkeys(M_PROBABILITIES, 1.0) | dict(
        value_counts.groupBy("field").agg(u_probability).collect()
    )


def score_pairs(
    pairs: DataFrame, u_probabilities: dict[str, float], id_count: int
) -> DataFrame:
    """Score candidate pairs, keeping the highest-scoring record pair for each pair of ids."""

    def build_comparison_sql(field: str) -> str:
        is_similar = (
            f"levenshtein(a.{field}, b.{field}, 2) >= 0"
            if field in TYPO_FIELDS
            else "false"
        )
        return f"""
            CASE WHEN a.{field} = b.{field} THEN 'same' WHEN {is_similar} THEN 'similar'
                 WHEN a.{field} != b.{field} THEN 'different' ELSE 'unknown' END AS {field}_match
        """

    def build_weight_sql(field: str) -> str:
        typo_rate = TYPO_RATE if field in TYPO_FIELDS else 0
        same_weight = log2(M_PROBABILITIES[field] / u_probabilities[field])
        similar_weight = max(
            0.0, log2(TYPO_RATE / (NEAR_MISS_FACTOR * u_probabilities[field]))
        )
        different_weight = log2(
            (1 - M_PROBABILITIES[field] - typo_rate)
            / max(1 - u_probabilities[field], 0.5)
        )
        return (
            f"CASE {field}_match WHEN 'same' THEN {same_weight}D WHEN 'similar' THEN {similar_weight}D"
            f" WHEN 'different' THEN {different_weight}D ELSE 0 END"
        )

    weight = F.expr(" + ".join(map(build_weight_sql, M_PROBABILITIES))).alias(
        "match_weight"
    )
    comparison_columns = [f"{field}_match" for field in M_PROBABILITIES]
    # The prior assumes that each id has about one duplicate among all other ids.
    probability = 1 / (1 + id_count * F.pow(2.0, -F.col("best.match_weight")))
    return (
        pairs.selectExpr(
            "a.id AS id_a", "b.id AS id_b", *map(build_comparison_sql, M_PROBABILITIES)
        )
        .groupBy("id_a", "id_b")
        .agg(F.max(F.struct(weight, *comparison_columns)).alias("best"))
        .select("id_a", "id_b", probability.alias("match_probability"), "best.*")
    )


def match_patients(patients: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return probable matches as pairs ``id_a < id_b``, with each field's comparison outcome.

    ``group_id`` is the minimum id in the pair's connected component. Ids with an identical record
    are paired with the minimum id among them, so the result stays linear in their number.
    """
    records = checkpoint(get_distinct_normalised_records(patients))
    id_count = records.select("id").distinct().count()
    scored = score_pairs(
        generate_candidate_pairs(records), estimate_u_probabilities(records), id_count
    )
    matches = scratch_table(
        scored.filter(F.col("match_probability") >= min_probability)
    )
    groups = connected_components(matches.select("id_a", "id_b")).toDF(
        "id_b", "group_id"
    )
    return matches.join(groups, "id_b").select(*matches.columns, "group_id")


def probable_patient_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Score likely duplicate patient ids, tolerating typos and name or address changes."""
    return match_patients(read_raw(spark, folder, PATIENTS))
