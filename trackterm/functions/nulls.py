"""Null-check predicates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*column_names: str) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))
