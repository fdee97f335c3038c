"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.scratch import scratch_table

# Baskets are aggregated in chunks of about this many items; no row holds more than two chunks.
PIECE_ITEMS = 128


def frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Return exactly the pairs ``item_a < item_b`` that co-occur in at least ``min_count`` baskets.

    The result includes ``pair_count``, per-item basket counts ``count_a`` and ``count_b``, and
    ``lift``. ``df`` must contain each item at most once per basket and is scanned several times.

    Three optimisations avoid generating unnecessary pairs. Items in fewer than ``min_count``
    baskets are pruned. Identical baskets are deduplicated and weighted. Finally, a frequent pair
    must occur outside any set of ``min_count - 1`` baskets, so the largest ones, such as a heavily
    skewed placeholder key, are never exploded: they only add to the counts of pairs found in the
    other baskets.

    Any other large basket is split into chunks, and its chunk pairs are distributed across tasks.
    """
    sizes = scratch_table(df.groupBy(basket_col).count())
    largest_ids = [
        row[0] for row in sizes.orderBy(F.desc("count"), basket_col).take(min_count - 1)
    ]
    in_largest = F.col(basket_col).isin(largest_ids)

    item_counts = df.groupBy(item_col).agg(
        F.count("*").alias("count"),
        F.collect_list(F.when(in_largest, F.col(basket_col))).alias("largest"),
    )
    item_counts = scratch_table(item_counts.filter(F.col("count") >= min_count))

    num_chunks = F.ceil(F.col("count") / PIECE_ITEMS).alias("pieces")
    large_baskets = scratch_table(
        sizes.select(basket_col, num_chunks).filter("pieces > 1")
    )
    chunks = scratch_table(
        df.filter(~in_largest)
        .join(item_counts, item_col, "left_semi")
        .join(large_baskets, basket_col, "left")
        .fillna(1, ["pieces"])
        .withColumn("piece", F.pmod(F.xxhash64(item_col), "pieces"))
        .groupBy(F.col(basket_col).alias("basket"), "pieces", "piece")
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
    )
    lift = F.expr(f"double(pair_count) * {sizes.count()} / (double(count_a) * count_b)")
    return (
        _pair_counts(chunks)
        .join(item_counts.toDF("item_a", "count_a", "largest_a"), "item_a")
        .join(item_counts.toDF("item_b", "count_b", "largest_b"), "item_b")
        .withColumn(
            "pair_count",
            F.expr("baskets + size(array_intersect(largest_a, largest_b))"),
        )
        .filter(F.col("pair_count") >= min_count)
        .select(
            "item_a", "item_b", "pair_count", "count_a", "count_b", lift.alias("lift")
        )
    )


def _pair_counts(chunks: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each pair, both within and across a basket's chunks.

    Pairs are aggregated map-side as they are generated, so only partial counts are shuffled.
    """
    intra_chunk = (
        chunks.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
        .selectExpr("*", "posexplode(items) AS (place, item_a)")
        .selectExpr(
            "item_a",
            "explode(slice(items, place + 2, size(items))) AS item_b",
            "baskets",
        )
    )
    left_chunks = chunks.filter("piece < pieces - 1").selectExpr(
        "basket",
        "piece AS low",
        "explode(sequence(piece + 1, pieces - 1)) AS high",
        "items",
    )
    right_chunks = chunks.filter("piece > 0").selectExpr(
        "basket",
        "explode(sequence(0, piece - 1)) AS low",
        "piece AS high",
        "items AS others",
    )
    cross_chunk = (
        left_chunks.join(right_chunks.hint("merge"), ["basket", "low", "high"])
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other)", "greatest(one, other)", "1L")
    )
    return (
        intra_chunk.union(cross_chunk)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
