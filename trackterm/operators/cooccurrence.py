"""Count item co-occurrences within sets, for outputs that list exactly the co-occurring pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_WIDTH = 64
PAIRS_PER_TASK = 5_000_000


def explode_pairs(
    sets: DataFrame, identity: str = "items", expected_pairs: float = 0
) -> DataFrame:
    """Explode the sorted array ``items`` into pairs ``(item_a, item_b)``, keeping the other columns.

    The optional array ``reach`` must be non-decreasing. If present, each item is paired only with later items up to
    that 1-based position. Large sets are split into square tiles and repartitioned, so their pairs are never generated
    by a single task. Partitioning is deterministic in the ``identity`` column, which identifies each set, so a retried
    task sends every tile to the same partition. Aggregate the result immediately so that the exploded pairs are never
    materialized outside a task.
    """
    passthrough_columns = [
        name for name in sets.columns if name not in ("items", "reach")
    ]
    if "reach" not in sets.columns:
        sets = sets.withColumn(
            "reach", F.array_repeat(F.size("items"), F.size("items"))
        )
    # Tiles are small relative to the work they generate, so their partitions are not sized by bytes.
    shuffle_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_offset = F.col("_top")
    col_offset = F.col("_left")
    tiles = (
        sets.filter(F.size("items") > 1)
        .withColumn("_set", F.xxhash64(identity))
        .withColumn(
            "_top",
            F.explode(F.sequence(F.lit(0), F.size("items") - 1, F.lit(TILE_WIDTH))),
        )
        .withColumn("reach", F.slice("reach", row_offset + 1, TILE_WIDTH))
        .withColumn(
            "_left",
            F.explode(
                F.sequence(row_offset, F.element_at("reach", -1) - 1, F.lit(TILE_WIDTH))
            ),
        )
        .select(
            *passthrough_columns,
            "reach",
            "_left",
            F.xxhash64("_set", "_top", "_left").alias("_tile"),
            F.slice("items", row_offset + 1, TILE_WIDTH).alias("_rows"),
            F.when(
                col_offset > row_offset, F.slice("items", col_offset + 1, TILE_WIDTH)
            ).alias("_columns"),
        )
        .repartition(
            max(shuffle_partitions, math.ceil(expected_pairs / PAIRS_PER_TASK)), "_tile"
        )
    )
    tile_rows = tiles.select("*", F.posexplode("_rows").alias("_place", "item_a"))
    slice_start = F.when(F.col("_columns").isNull(), F.col("_place") + 1).otherwise(0)
    slice_length = F.greatest(
        F.least(F.get("reach", "_place") - col_offset, F.lit(TILE_WIDTH)) - slice_start,
        F.lit(0),
    )
    paired_items = F.slice(
        F.coalesce("_columns", "_rows"), slice_start + 1, slice_length
    )
    return tile_rows.select(
        *passthrough_columns, "item_a", F.explode(paired_items).alias("item_b")
    )


def sum_over_pairs(sets: DataFrame) -> DataFrame:
    """For each pair ``item_a < item_b``, sum all other columns over the sets whose sorted ``items`` contain both.

    Duplicate sets are pre-aggregated, so the cost depends on the number of distinct sets rather than the row count.
    """
    sums = [F.sum(name).alias(name) for name in sets.columns if name != "items"]
    return (
        explode_pairs(sets.groupBy("items").agg(*sums))
        .groupBy("item_a", "item_b")
        .agg(*sums)
    )


def distinct_sets(df: DataFrame, group_keys: list[str], item_col: str) -> DataFrame:
    """Return ``(items, groups)``: each distinct sorted set of ``item_col`` values and the number of groups with it.

    Intended for low-cardinality items, such as stations or categories. Groups may have any number of rows.
    """
    per_group = df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return per_group.groupBy("items").agg(F.count("*").alias("groups"))


def item_sizes(sets: DataFrame) -> DataFrame:
    """Return ``(item, size)`` from :func:`distinct_sets`: the number of groups that contain each item."""
    exploded = sets.select(F.explode("items").alias("item"), "groups")
    return exploded.groupBy("item").agg(F.sum("groups").alias("size"))


def item_overlaps(sets: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, both, size_a, size_b)`` from :func:`distinct_sets`: joint and per-item group counts."""
    pairs = (
        explode_pairs(sets)
        .groupBy("item_a", "item_b")
        .agg(F.sum("groups").alias("both"))
    )
    sizes = item_sizes(sets)
    return pairs.join(sizes.toDF("item_a", "size_a"), "item_a").join(
        sizes.toDF("item_b", "size_b"), "item_b"
    )
