"""Route queries to index shards. Each shard is identified by the ``shelf`` column and is small enough for one task."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackterm.operators.joins import Lookup
from trackterm.workspace import materialize_and_measure

# Approximate size, as doubles, of a shard's vectors and of the query vectors searched against it in one task.
SHARD_BYTES = 16 * 2**20


def rows_per_shard(dimensions: int) -> int:
    return max(1, SHARD_BYTES // (8 * dimensions))


def search_shards(
    shards: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    probes_per_bucket: int,
) -> DataFrame:
    """Cogroup ``shards`` and ``probes`` on ``shelf`` and apply ``search(shard, queries)`` to each group.

    To handle skew, a hot shard's probes are salted by ``query_id`` into buckets of about ``probes_per_bucket`` rows,
    or fewer if cores would be idle, and the shard is replicated to each bucket. Shards without probes are not shuffled.
    ``probes`` is evaluated twice, so it should be cheap to compute.
    """
    probe_counts, metrics = materialize_and_measure(
        probes.groupBy("shelf").count(), visits=F.sum("count")
    )
    total_probes = metrics["visits"] or 1
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    bucket_size = min(probes_per_bucket, math.ceil(total_probes / parallelism))
    bucket_counts = Lookup(
        probe_counts.select(
            "shelf", F.ceil(F.col("count") / bucket_size).alias("lanes")
        ),
        ["shelf"],
    )
    replicas = bucket_counts.join(shards).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted = bucket_counts.join(probes).withColumn(
        "lane", F.pmod(F.xxhash64("shelf", "query_id"), F.col("lanes"))
    )

    def search_bucket(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            search(shard, queries)
            if len(shard) and len(queries)
            else schema.empty_table()
        )

    # Search costs far more per byte than adaptive query execution assumes, so set the partition count explicitly.
    # Over-partitioning makes it unlikely that several full buckets hash to the same partition.
    num_partitions = 3 * math.ceil(total_probes / bucket_size)
    # Both sides may share lineage, so re-alias their columns with toDF to avoid ambiguous references.
    sides = (
        df.toDF(*df.columns).repartition(num_partitions, "shelf", "lane")
        for df in (replicas, salted)
    )
    left, right = (df.groupBy("shelf", "lane") for df in sides)
    return left.cogroup(right).applyInArrow(search_bucket, from_arrow_schema(schema))
