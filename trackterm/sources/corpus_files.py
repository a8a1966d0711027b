"""Parsers for the three text formats of a labelled corpus. Files are whitespace-delimited and have no header.

==============  ======================================
assignments     ``category doc_id ...``
term vectors    ``doc_id term_id:weight term_id:weight``
dictionary      ``stem term_id ...``
==============  ======================================

IDs are kept as strings, so ``007`` and ``7`` differ. Lines are not deduplicated. The parsers accept any DataFrame
with a ``line`` column, whether read from files, a line table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.functions.parsing import parse_decimal, split_fields
from trackterm.sources.text_files import Paths, union_shards

TRAINING_SUFFIX = "train.dat"

_ONE_FIELD_PATTERN = r"^\s*+\S++\s*+\z"
_TWO_FIELDS_PATTERN = r"^\s*+(\S++)\s++(\S++)"


def _parse_value_key_lines(
    lines_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    return lines_df.filter(F.col("line").rlike(_TWO_FIELDS_PATTERN)).select(
        F.regexp_extract("line", _TWO_FIELDS_PATTERN, 2).alias(key_col),
        F.regexp_extract("line", _TWO_FIELDS_PATTERN, 1).alias(value_col),
    )


def parse_assignments(lines_df: DataFrame) -> DataFrame:
    """Parse each line with at least two fields into ``(doc_id, category)``."""
    return _parse_value_key_lines(lines_df, "doc_id", "category")


def parse_stems(lines_df: DataFrame) -> DataFrame:
    """Parse each line with at least two fields into ``(term_id, stem)``."""
    return _parse_value_key_lines(lines_df, "term_id", "stem")


def one_field_lines(lines_df: DataFrame) -> DataFrame:
    """Return the single-field lines that the assignment and dictionary parsers reject. Blank lines are not errors."""
    return lines_df.filter(F.col("line").rlike(_ONE_FIELD_PATTERN))


def explode_postings(lines_df: DataFrame) -> DataFrame:
    """Explode vectors into ``(doc_id, term_id, weight)`` rows. All entries are kept; invalid weights become null."""
    vectors_df = lines_df.select(split_fields(F.col("line")).alias("fields"))
    entries_df = vectors_df.select(
        F.get("fields", 0).alias("doc_id"),
        F.explode(F.slice("fields", 2, F.size("fields"))).alias("entry"),
    )
    return entries_df.select(
        "doc_id",
        F.substring_index("entry", ":", 1).alias("term_id"),
        parse_decimal(F.split_part(F.col("entry"), F.lit(":"), F.lit(2))).alias(
            "weight"
        ),
    )


def vector_documents(lines_df: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values in the vector lines, including those with empty vectors."""
    nonblank_df = lines_df.filter(F.col("line").rlike(r"\S"))
    return nonblank_df.select(
        F.regexp_extract("line", r"\S+", 0).alias("doc_id")
    ).distinct()


def is_training_file() -> Column:
    """Return a predicate matching line table rows that come from a training file."""
    return F.col("src_file").endswith(TRAINING_SUFFIX)


def read_category_assignments(spark: SparkSession, paths: Paths) -> DataFrame:
    return parse_assignments(union_shards(spark, paths))


def read_term_vectors(spark: SparkSession, paths: Paths) -> DataFrame:
    return explode_postings(union_shards(spark, paths))


def read_stem_dictionary(spark: SparkSession, paths: Paths) -> DataFrame:
    return parse_stems(union_shards(spark, paths))
