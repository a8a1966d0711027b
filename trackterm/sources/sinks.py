"""Output writers. Each overwrites its target directory and writes part files in parallel."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Escape quotes by doubling, preserve surrounding whitespace, and write empty strings as "" to distinguish them from null.
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# No value matches this sentinel, so only unquoted empty fields are read as null.
_CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\0"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write headerless CSV and return a DataFrame that reads it back."""
    path = os.fspath(path)
    writer = df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS)
    if len(df.columns) == 1:
        # A null in single-column output would produce a blank line, which CSV readers skip.
        writer = writer.option("nullValue", '""')
    writer.csv(path)
    return df.sparkSession.read.schema(df.schema).options(**_CSV_READ_OPTIONS).csv(path)


def write_tuple_text(df: DataFrame, path: str) -> None:
    """Write one ``(a,b,c)`` line per row. Values are unquoted, and small doubles use scientific notation (``1.0E-4``)."""
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in df.columns
    )
    line = F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))
    df.select(line).write.mode("overwrite").text(os.fspath(path))


def write_table(
    df: DataFrame, path: str, by_day: bool = False, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``day`` and sorted within files, and read it back."""
    path = os.fspath(path)
    # Rebalancing keeps the file count per day low while still splitting a skewed day across many tasks.
    output_df, partition_columns = (
        (df.hint("rebalance", "day"), ["day"]) if by_day else (df, [])
    )
    writer = (
        output_df.sortWithinPartitions(*partition_columns, *order_by)
        if order_by
        else output_df
    ).write.partitionBy(*partition_columns)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
