"""Exact set-similarity self-join of terms, based on the documents that contain them.

Counting every term pair in every document is quadratic in document length, so the few longest documents would
dominate the cost. Three filters avoid most of that work without false negatives:

* Frequency filter: a term in fewer than ``min_docs`` documents cannot be part of a qualifying pair.
* Size filter: paired terms must have similar document frequencies, because the score is at most their ratio.
* Prefix filter: each term defers its longest documents, but fewer than the overlap any qualifying pair requires.
  Such a pair still co-occurs often enough in the remaining documents to become a candidate, and only those few
  candidates are then verified against the deferred documents.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.scores import jaccard
from trackterm.operators.cooccurrence import explode_pairs
from trackterm.operators.corpus.association import distinct_postings
from trackterm.operators.joins import Lookup, lookup_join
from trackterm.workspace import materialize, materialize_and_measure

MIN_DOCS = 5
MIN_JACCARD = Fraction(1, 5)
_LENGTH_BUCKETS_PER_DOUBLING = 4
_NO_LENGTH_CUTOFF = 2**31 - 1


def term_pair_jaccard(
    doc_terms: DataFrame, min_docs: int = MIN_DOCS, min_jaccard: Fraction = MIN_JACCARD
) -> DataFrame:
    """Return pairs ``term_a < term_b`` sharing at least ``min_docs`` documents and scoring at least ``min_jaccard``."""
    if min_docs < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "min_docs and min_jaccard must be positive, and min_jaccard at most 1"
        )
    postings, expected_pairs = _with_length_bucket(distinct_postings(doc_terms))
    profiles = Lookup(_term_profiles(postings, min_docs, min_jaccard), ["term_id"])
    enriched_postings = profiles.join(postings)
    is_deferred = F.col("length_class") >= F.col("cutoff")

    prefix_postings = enriched_postings.filter(~is_deferred)
    candidates = materialize(
        _candidates(
            prefix_postings, profiles.table, min_docs, min_jaccard, expected_pairs
        )
    )
    # Probe with the lower-cutoff term: it deferred every shared document that candidate generation skipped.
    probe_with_a = F.col("cutoff_a") <= F.col("cutoff_b")
    probes = candidates.select(
        "a",
        "b",
        F.when(probe_with_a, F.col("a")).otherwise(F.col("b")).alias("number"),
        F.when(probe_with_a, F.col("b")).otherwise(F.col("a")).alias("partner"),
    )
    deferred_overlaps = (
        lookup_join(
            enriched_postings.filter(is_deferred).select("doc_id", "number"),
            probes,
            ["number"],
        )
        .join(
            enriched_postings.select("doc_id", F.col("number").alias("partner")),
            ["doc_id", "partner"],
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("missed"))
    )

    both_docs = F.col("seen") + F.coalesce("missed", F.lit(0))
    union_docs = F.col("docs_a") + F.col("docs_b") - both_docs
    pair_counts = candidates.join(deferred_overlaps, ["a", "b"], "left")
    return pair_counts.filter(
        (both_docs >= min_docs)
        & (both_docs * min_jaccard.denominator >= union_docs * min_jaccard.numerator)
    ).select(
        F.least("term_id_a", "term_id_b").alias("term_a"),
        F.greatest("term_id_a", "term_id_b").alias("term_b"),
        both_docs.alias("both_docs"),
        jaccard(both_docs, F.col("docs_a"), F.col("docs_b")).alias("jaccard"),
    )


def _with_length_bucket(postings: DataFrame) -> tuple[DataFrame, float]:
    """Return the postings with their document's length bucket, and the estimated term pair count over all documents."""
    length_bucket = F.floor(F.log2(F.count("*")) * _LENGTH_BUCKETS_PER_DOUBLING).cast(
        "int"
    )
    bucketed = postings.join(
        postings.groupBy("doc_id").agg(length_bucket.alias("length_class")), "doc_id"
    )
    expected_pairs = F.sum(
        F.pow(2, F.col("length_class") / _LENGTH_BUCKETS_PER_DOUBLING) / 2
    )
    materialized, metrics = materialize_and_measure(bucketed, pairs=expected_pairs)
    return materialized, metrics["pairs"] or 0.0


def _size_filter_bounds(frequencies: Column, min_jaccard: Fraction) -> Column:
    """For each sorted frequency, count the frequencies that are at most ``1 / min_jaccard`` times as large.

    The limits are encoded as odd numbers and sorted together with the frequencies to avoid an all-pairs comparison.
    """
    limits = F.transform(
        frequencies, lambda freq: freq * min_jaccard.denominator * 2 + 1
    )
    merged = F.sort_array(
        F.concat(
            F.transform(frequencies, lambda freq: freq * min_jaccard.numerator * 2),
            limits,
        )
    )
    limit_positions = F.array_compact(
        F.transform(merged, lambda value, pos: F.when(value % 2 == 1, pos))
    )
    return F.transform(limit_positions, lambda pos, limits_before: pos - limits_before)


def _term_profiles(
    postings: DataFrame, min_docs: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute the prefix filter statistics for each frequent term.

    ``number`` is a surrogate key, ``docs`` the document frequency, ``cutoff`` the first deferred length bucket and
    ``aside`` the number of deferred documents.
    """
    term_window = Window.partitionBy("term_id")
    bucket_counts = postings.groupBy("term_id", "length_class").count()
    bucket_counts = bucket_counts.withColumns(
        {
            "docs": F.sum("count").over(term_window),
            "this_or_longer": F.sum("count").over(
                term_window.orderBy(F.desc("length_class"))
            ),
        }
    )
    # At Jaccard threshold j, a pair's overlap must be at least min_docs and j / (1 + j) of its summed frequencies.
    overlap_bound = F.floor(
        F.col("docs")
        * min_jaccard.numerator
        / (min_jaccard.numerator + min_jaccard.denominator)
    )
    can_defer = F.col("this_or_longer") <= F.greatest(
        overlap_bound, F.lit(min_docs - 2)
    )
    profiles = (
        bucket_counts.filter(F.col("docs") >= min_docs)
        .groupBy("term_id", "docs")
        .agg(
            F.min(
                F.when(can_defer, F.col("length_class")).otherwise(_NO_LENGTH_CUTOFF)
            ).alias("cutoff"),
            F.max(F.when(can_defer, F.col("this_or_longer")).otherwise(0)).alias(
                "aside"
            ),
        )
    )
    return profiles.withColumn("number", F.monotonically_increasing_id())


def _candidates(
    prefix_postings: DataFrame,
    profiles: DataFrame,
    min_docs: int,
    min_jaccard: Fraction,
    expected_pairs: float,
) -> DataFrame:
    """Return pairs that would qualify if they shared all deferred documents; ``seen`` is their non-deferred overlap."""
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    items = F.sort_array(F.collect_list(F.struct("docs", "number", "aside")))
    term_sets = prefix_postings.groupBy("doc_id").agg(items.alias("items"))
    term_sets = term_sets.withColumn(
        "reach", _size_filter_bounds(F.col("items.docs"), min_jaccard)
    )
    a, b = F.col("item_a"), F.col("item_b")
    min_overlap = F.greatest(
        F.ceil((a["docs"] + b["docs"]) * numerator / (numerator + denominator)),
        F.lit(min_docs),
    )
    pair_counts = (
        explode_pairs(term_sets, identity="doc_id", expected_pairs=expected_pairs)
        .groupBy(a["number"].alias("a"), b["number"].alias("b"))
        .agg(
            F.count("*").alias("seen"),
            F.max(min_overlap - F.greatest(a["aside"], b["aside"])).alias("needed"),
        )
        .filter(F.col("seen") >= F.col("needed"))
    )
    for side in ("a", "b"):
        profile = profiles.select("number", "term_id", "docs", "cutoff")
        pair_counts = pair_counts.join(
            profile.toDF(side, f"term_id_{side}", f"docs_{side}", f"cutoff_{side}"),
            side,
        )
    return pair_counts
