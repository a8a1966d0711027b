"""Association scores for two sets, computed from their sizes and the size of their intersection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(intersection: Column, size_a: Column, size_b: Column) -> Column:
    """Compute intersection over union. Returns infinity if the union is 0, which can happen when counts include duplicates."""
    union = size_a + size_b - intersection
    return F.when(union == 0, math.inf).otherwise(intersection / union)


def lift(intersection: Column, size_a: Column, size_b: Column, total: Column) -> Column:
    """Compute the ratio of the observed intersection to that expected for independent sets among ``total`` items."""
    return total.cast("double") * intersection / (size_a.cast("double") * size_b)


def chi_square(
    intersection: Column, size_a: Column, size_b: Column, total: Column
) -> Column:
    """Compute Pearson's chi-square for the 2x2 table, without continuity correction; null if a marginal total is 0."""
    # The products nearly cancel for independent sets, so subtract them as exact decimals before casting to double.
    deviation = (
        total.cast("decimal(19,0)") * intersection
        - size_a.cast("decimal(19,0)") * size_b
    ).cast("double")
    marginal_product = (
        size_a.cast("double") * size_b * (total - size_a) * (total - size_b)
    )
    return F.try_divide(deviation * deviation * total, marginal_product)
