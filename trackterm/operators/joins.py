"""Union and join helpers, including lookup joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from trackterm.workspace import materialize_and_measure

BROADCAST_BYTES = 32 * 2**20
# Any key outside the HOT_KEYS most frequent ones accounts for at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 2048
MIN_HOT_ROWS = 10_000
_BYTES_PER_VALUE = 16


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other, as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _broadcasts_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _estimate_table_bytes(table: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_VALUE * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"the size of the nested column {field.name} cannot be measured"
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


class Lookup:
    """A materialized lookup table with a flat schema, whose estimated size determines the join strategy.

    Tables up to ``BROADCAST_BYTES`` are broadcast, so the other side is never shuffled. For larger tables, or when
    broadcast joins are disabled in the session, only the entries for hot keys are broadcast. The remaining rows,
    which are no longer skewed, go through a shuffle join. All joins are null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_and_measure(
            table, size=_estimate_table_bytes(table)
        )
        self.size_bytes: int = metrics["size"]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table. With a large table, ``rows`` is evaluated up to three times, so keep it cheap."""
        if self.size_bytes <= BROADCAST_BYTES and _broadcasts_enabled(
            rows.sparkSession
        ):
            return join_null_safe(rows, F.broadcast(self.table), self.keys, how)

        frequent_keys = (
            rows.groupBy(*self.keys)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") >= MIN_HOT_ROWS)
        )
        top_keys = frequent_keys.orderBy(F.desc("_rows")).limit(HOT_KEYS).drop("_rows")
        hot_keys, metrics = materialize_and_measure(top_keys, keys=F.count("*"))
        if metrics["keys"] == 0:
            return join_null_safe(rows, self.table, self.keys, how)

        hot_keys = F.broadcast(hot_keys)
        hot_lookup = Lookup(
            join_null_safe(self.table, hot_keys, self.keys, "left_semi"), self.keys
        )
        if hot_lookup.size_bytes > BROADCAST_BYTES:
            # Both sides are skewed: use a shuffle join and let adaptive query execution split the skewed partitions.
            return join_null_safe(rows, self.table, self.keys, how)
        hot_rows = join_null_safe(rows, hot_keys, self.keys, "left_semi")
        other_rows = join_null_safe(rows, hot_keys, self.keys, "left_anti")
        return join_null_safe(
            hot_rows, F.broadcast(hot_lookup.table), self.keys, how
        ).unionByName(join_null_safe(other_rows, self.table, self.keys, how))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup(table, keys).join(rows, how)
