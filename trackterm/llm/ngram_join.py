"""Exact Jaccard similarity join of documents on their word shingle sets, using rare-first prefix filtering.

With the shingles of every set ordered by ascending frequency, two sets can only reach the threshold if their short
prefixes overlap. The join has five steps:

1. Deduplicate identical sets and prune sets with too many exclusive shingles (those found in no other set). This
   prunes about 90% of a typical corpus and works on packed hashes, without exploding to one row per shingle.
2. Collapse shingles that occur in exactly the same sets, such as those of a shared passage, into their minimum hash
   weighted by their count. This costs one shuffle of the shingles. Each set is then ordered rare-first, and each
   prefix shingle becomes a *signature*.
3. Extend skewed signatures with each shingle that could be the next common one, for as long as that is expected to
   save work, so a single boilerplate passage generates no candidates. Join the sets on their signatures, applying
   the length and positional filters.
4. Apply the suffix filter to each distinct candidate pair, then verify it once against the full sets.
5. For grouping, first compare each set with its most typical candidate. Pairs within the resulting groups are never
   generated, so the cost of a large cluster of near duplicates is roughly linear in its size.

Shingles and sets are identified by 64-bit hashes; results are exact up to hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trackterm.functions.nulls import all_not_null
from trackterm.llm.texts import (
    distinct_per_run,
    list_array,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from trackterm.llm.vectors import explode_lists, matrix_to_list_array
from trackterm.operators.graphs import connected_components, resolve_roots
from trackterm.operators.joins import Lookup, lookup_join, union_all
from trackterm.session import setting
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
    scratch_scope,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
BUCKET_SHINGLES = 1_000_000
SUFFIX_PARTS = 32
SETS_PER_LANE = 1_024
# These only control whether a signature is extended or its sets are paired directly.
_MAX_CHOICES = 16
_MIN_UNLIKENESS = 1.25
_MAX_STRAIN = 6.0
_STRAIN_PER_STEP = 1.3
_SHARED_OWNER = 0
_PACKED_SCHEMA = "bucket int, is_claim boolean, owners array<long>, numbers array<int>"
_SEGMENTS_SCHEMA = "sets array<struct<set_key: long, size: long>>, shingles array<long>"


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as one flat array, the set offsets, and a hash key per set."""
    shingles, offsets = distinct_per_run(*split_words(texts).shingles(shingle_words))
    keys = [
        xxh3_64_intdigest(shingles[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return shingles.view(np.int64), offsets, np.array(keys, np.uint64).view(np.int64)


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, each distinct shingle's start index in it, and its only owner or ``_SHARED_OWNER``."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(
        np.concatenate(([True], shingles[1:] != shingles[:-1]))[: len(shingles)]
    )
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return order, starts, np.where(min_owner == max_owner, min_owner, _SHARED_OWNER)


def _pack(
    keys: np.ndarray,
    buckets: int,
    is_claim: bool,
    owners: np.ndarray,
    numbers: np.ndarray,
) -> pa.RecordBatch:
    """Pack values into one row per key bucket. The sort is stable so runs of equal owners compress in the shuffle."""
    bucket = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_ids, starts = np.unique(bucket[order], return_index=True)
    lists = (
        list_array(values[order], np.append(starts, len(keys)))
        for values in (owners, numbers.astype(np.int32))
    )
    columns = [bucket_ids.astype(np.int32), np.full(len(bucket_ids), is_claim), *lists]
    return pa.record_batch(columns, ["bucket", "is_claim", "owners", "numbers"])


def _count_claims(owners: np.ndarray, sign: int, buckets: int) -> pa.RecordBatch:
    owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
    return _pack(owners, buckets, False, owners, sign * counts)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("owners", "numbers")
    )


def _count_exclusive_shingles(
    docs: DataFrame, shingle_words: int, threshold: float, total_shingles: int
) -> DataFrame:
    """Return ``(set_key, private)``, a lower bound on the number of shingles exclusive to each set.

    Pruning a set only takes a ``1 - threshold`` fraction of its shingles, so only a hash range twice that wide is
    sampled. Sets that cannot be pruned simply proceed to the join. Each task claims ownership of a shingle once per
    batch slice, regardless of its frequency, and uses only 32 bits because a collision merely rejects the claim. Most
    claims succeed, so only rejections are reported back.
    """
    sample_fraction = min(1.0, max(2 * (1 - threshold), 0.1))
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    buckets = 1 + int(total_shingles * sample_fraction / BUCKET_SHINGLES)

    def emit_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets, keys = _shingle_sets(batch["text"], shingle_words)
            is_sampled = shingles.view(np.uint64) <= max_hash
            shingles = shingles[is_sampled]
            order, starts, owners = _find_unique_owners(
                shingles, np.repeat(keys, np.diff(offsets))[is_sampled]
            )
            doc_order = np.argsort(order[starts])
            claimed = shingles[order[starts[doc_order]]]
            yield _pack(claimed, buckets, True, owners[doc_order], claimed >> 24)
            yield _count_claims(owners, 1, buckets)

    def resolve_claims(rows: pa.Table) -> pa.Table:
        owners, shingles = _unpack(rows.filter(rows["is_claim"]))
        order, starts, unique_owners = _find_unique_owners(shingles, owners)
        conflicts = order[
            np.repeat(
                unique_owners == _SHARED_OWNER, np.diff(starts, append=len(order))
            )
        ]
        rejected_counts = pa.table(_count_claims(owners[conflicts], -1, buckets)).cast(
            rows.schema
        )
        return pa.concat_tables(
            [rows.filter(pc.invert(rows["is_claim"])), rejected_counts]
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        owners, counts = _unpack(partial_counts)
        owners, owner_idx = np.unique(owners, return_inverse=True)
        # Duplicates of a set emit the same claims in every slice that contains one.
        exclusive_counts = np.bincount(owner_idx, counts) // np.bincount(
            owner_idx, counts > 0
        )
        return pa.table(
            {"set_key": owners, "private": exclusive_counts.astype(np.int64)}
        )

    claims = (
        docs.select("text")
        .mapInArrow(emit_claims, _PACKED_SCHEMA)
        .repartitionById(buckets, "bucket")
    )
    resolved = (
        claims.groupBy("bucket")
        .applyInArrow(resolve_claims, _PACKED_SCHEMA)
        .repartitionById(buckets, "bucket")
    )
    # This is the join's largest shuffle, and its files would otherwise remain until garbage collection on the driver.
    with setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        return materialize(
            resolved.groupBy("bucket").applyInArrow(
                sum_counts, "set_key long, private long"
            )
        )


def _lists(rows: np.ndarray, values: pa.Array) -> pa.Array:
    """Group ``values`` into a list array by their row indices."""
    return list_array(
        values.take(np.argsort(rows)), lengths_to_offsets(np.bincount(rows))
    )


def _split_into_segments(sets: pa.RecordBatch) -> pa.RecordBatch:
    """Split one slice into ``(sets, shingles)`` segments, grouping shingles that occur in exactly the same sets."""
    keys, first_idx = np.unique(sets["set_key"].to_numpy(), return_index=True)
    owner, shingle = explode_lists(sets["shingles"].take(first_idx))
    distinct, shingle_idx = np.unique(shingle, return_inverse=True)
    owner_hashes = np.zeros(len(distinct), np.int64)
    np.bitwise_xor.at(owner_hashes, shingle_idx, keys[owner])
    _, segment = np.unique(owner_hashes, return_inverse=True)
    row, set_idx = np.divmod(
        np.unique(segment[shingle_idx] * len(keys) + owner), len(keys)
    )
    meta = pa.StructArray.from_arrays([keys, np.bincount(owner)], ["set_key", "size"])
    return pa.record_batch(
        {
            "sets": _lists(row, meta.take(set_idx)),
            "shingles": _lists(segment, pa.array(distinct)),
        }
    )


def _summarize_suffix_weights(suffixes: pa.Array, weights: pa.Array) -> pa.Array:
    """Compute each suffix's remaining weight from every position and its total weight per hash partition."""
    (record, shingle), (_, weight) = explode_lists(suffixes), explode_lists(weights)
    offsets = lengths_to_offsets(suffixes.value_lengths().to_numpy())
    cum_weights = lengths_to_offsets(weight)
    remaining_weights = list_array(
        cum_weights[offsets[record + 1]] - cum_weights[:-1], offsets
    )
    part_weights = np.bincount(
        record * SUFFIX_PARTS + shingle % SUFFIX_PARTS,
        weight,
        len(suffixes) * SUFFIX_PARTS,
    )
    part_weights = matrix_to_list_array(
        part_weights.astype(np.int32).reshape(-1, SUFFIX_PARTS)
    )
    return pa.StructArray.from_arrays(
        [remaining_weights, part_weights], ["rests", "parts"]
    )


def _weighted_overlap(
    suffixes: pa.Array, weights: pa.Array, others: pa.Array
) -> pa.Array:
    """Compute each pair's weighted overlap. Hashes are offset by pair index to prevent matches across pairs."""
    (pair_idx, shingle), (other_pair_idx, other_shingle) = explode_lists(
        suffixes
    ), explode_lists(others)
    is_shared = pc.is_in(
        shingle + pair_idx, pa.array(other_shingle + other_pair_idx)
    ).to_numpy(zero_copy_only=False)
    return pa.array(
        np.bincount(
            pair_idx, explode_lists(weights)[1] * is_shared, len(suffixes)
        ).astype(np.int64)
    )


class JaccardJoin:
    """Similarity self-join of a document table. The constructor eagerly runs the steps shared by all results.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words has one
    shingle; a null or blank text has none and matches nothing. Two documents match when their Jaccard index is at
    least ``threshold``. Every row counts as a document, including duplicates and rows with a null id. Each text,
    however long, is loaded in full by a single task. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = JACCARD_THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words must be positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        docs = docs.select(F.col("doc_id").cast("long"), "text")

        def fingerprint_docs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                _, offsets, keys = _shingle_sets(batch["text"], shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "set_key": keys,
                        "n_shingles": np.diff(offsets),
                    }
                )

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, offsets, keys = _shingle_sets(batch["text"], shingle_words)
                sets = pa.record_batch(
                    {"set_key": keys, "shingles": list_array(shingles, offsets)}
                )
                yield _split_into_segments(
                    sets.filter(keys == batch["set_key"].to_numpy())
                )

        fingerprints = docs.mapInArrow(
            fingerprint_docs, "doc_id long, set_key long, n_shingles long"
        )
        self._members, metrics = materialize_and_measure(
            fingerprints, shingles=F.sum("n_shingles")
        )
        sets = self._members.filter(F.col("n_shingles") > 0).groupBy("set_key")
        self._sets = sets.agg(
            F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size")
        )

        exclusive = _count_exclusive_shingles(
            docs, shingle_words, threshold, metrics["shingles"] or 0
        )
        may_match = F.coalesce("private", F.lit(0)) < self._prefix_length(F.col("size"))
        candidate_sets = (
            self._sets.join(exclusive, "set_key", "left")
            .filter(may_match)
            .select("doc_id", "set_key")
        )
        df = lookup_join(docs, candidate_sets, ["doc_id"])
        release_materialized(exclusive)
        segments = df.mapInArrow(build_segments, _SEGMENTS_SCHEMA).withColumn(
            "piece", F.monotonically_increasing_id()
        )
        self._records = self._rare_first(materialize(segments))

    def _prefix_length(self, size: Column) -> Column:
        return (
            size
            - F.ceil(size * self._threshold.numerator / self._threshold.denominator)
            + 1
        )

    def _suffices(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for ``size_a`` and ``size_b``, using integer arithmetic."""
        union = F.col("size_a") + F.col("size_b") - overlap
        return (
            overlap.cast("long") * self._threshold.denominator
            >= union * self._threshold.numerator
        )

    def _rare_first(self, segments: DataFrame) -> DataFrame:
        """Build ``(set_key, size, suffix, weights, rests, parts, typicality, sketch)`` for sets that may have a match.

        Exclusive shingles sort first and cannot match, so only the ``suffix`` after them is stored. ``sketch`` is a
        random projection whose variance across sets approximates the fraction of one set missing from another.
        """
        # Deduplicate because duplicate rows may span several slices, each of which emits the passages of their set.
        records = (
            _find_shared_passages(segments)
            .repartition("set_key")
            .distinct()
            .groupBy("set_key", "size")
        )
        records = records.agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle", "weight"))).alias(
                "ordered"
            ),
            F.sum("weight").alias("shared"),
            F.sum(F.col("weight") * F.round(F.log2("count") * 64).cast("long")).alias(
                "popularity"
            ),
            F.sum(
                F.signum(F.hash("shingle")) * F.sqrt(F.col("weight") / F.col("size"))
            ).alias("sketch"),
        )
        records = records.filter(
            F.col("size") - F.col("shared") < self._prefix_length(F.col("size"))
        ).select(
            "set_key",
            "size",
            F.col("ordered.shingle").alias("suffix"),
            F.col("ordered.weight").alias("weights"),
            (F.col("popularity") / F.col("size")).alias("typicality"),
            "sketch",
        )
        stats = F.arrow_udf(
            _summarize_suffix_weights, "struct<rests: array<long>, parts: array<int>>"
        )("suffix", "weights")
        records = materialize(
            records.withColumn("tally", stats).select(*records.columns, "tally.*")
        )
        release_materialized(segments)
        return records

    def _extended(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Extend each ``signature`` with every shingle that could be the next one shared with a matching set.

        ``matched`` is the signature's weight, and ``rest`` is the maximum overlap with a set whose first shared
        shingles form that signature. A signature that meets the threshold alone also gets a zero-weight end sentinel.
        """

        def extend(shingle: Column, position: Column) -> Column:
            weight, remaining = (
                F.coalesce(F.get(name, position), F.lit(0))
                for name in ("weights", "rests")
            )
            return F.struct(
                F.xxhash64("signature", shingle).alias("signature"),
                position.alias("position"),
                (F.size("suffix") - position).alias("later"),
                (F.col("matched") + weight).alias("matched"),
                (F.col("matched") + remaining).alias("rest"),
                F.when(
                    F.col("position") < position - 1, F.get("suffix", position - 1)
                ).alias("skipped"),
            )

        def is_viable(extension: Column) -> Column:
            is_in_order = (extension["position"] > F.col("position")) | (
                extension["later"] == 0
            )
            return is_in_order & (
                F.col("size") - extension["rest"] < self._prefix_length(F.col("size"))
            )

        extensions = F.filter(
            F.transform(F.array_append("suffix", F.lit(0).cast("long")), extend),
            is_viable,
        )
        return rows.select(
            "set_key", "size", "sketch", *extra_cols, F.inline(extensions)
        )

    def _prefixes(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        """Generate one signature per shared shingle in each record's prefix."""
        empty_signature = {
            "signature": F.lit(0),
            "position": F.lit(-1),
            "matched": F.lit(0),
        }
        return self._extended(records.withColumns(empty_signature), *extra_cols)

    def _may_link(self) -> Column:
        """Build the length and positional filters. The latter holds for the first shingles two sets share."""
        return self._suffices(F.least("size_a", "size_b")) & self._suffices(
            F.least("rest_a", "rest_b")
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs and return ``(set_key_a, set_key_b, jaccard)`` for the matches."""

        def join_records(rows: DataFrame, *columns: str) -> DataFrame:
            for side in "ab":
                rows = rows.join(
                    _suffix_columns(self._records.select("set_key", *columns), side),
                    f"set_key_{side}",
                )
            return rows

        # Suffix filter: within each hash partition, the overlap is at most the smaller of the two weights.
        min_weights = F.zip_with("parts_a", "parts_b", lambda a, b: F.least(a, b))
        max_overlap = F.aggregate(min_weights, F.lit(0), lambda acc, x: acc + x)
        candidates = (
            join_records(pairs, "size", "parts")
            .filter(self._suffices(max_overlap))
            .drop("parts_a", "parts_b")
        )
        # Spark would evaluate a deterministic UDF twice, once for the filter and once for the projection.
        overlap = F.arrow_udf(_weighted_overlap, "long").asNondeterministic()(
            "suffix_a", "weights_a", "suffix_b"
        )
        scored = join_records(candidates, "suffix", "weights").withColumn(
            "overlap", overlap
        )
        scored = scored.filter(self._suffices(F.col("overlap")))
        jaccard = F.col("overlap") / (
            F.col("size_a") + F.col("size_b") - F.col("overlap")
        )
        return scored.select("set_key_a", "set_key_b", jaccard.alias("jaccard"))

    def _contested(self, rows: DataFrame, buckets: DataFrame) -> tuple[DataFrame, bool]:
        """Return the rows that could match the smallest set in their bucket, and whether any bucket is skewed."""
        joined = rows.join(
            buckets.select(
                "signature", "largest", "sets", "size_b", "pairs", "is_crowded"
            ),
            "signature",
        )
        viable = joined.withColumn("size_a", F.col("size")).filter(
            self._suffices(F.col("rest"))
        )
        result, metrics = materialize_and_measure(
            viable.drop("size_a", "size_b"), crowded=F.count_if("is_crowded")
        )
        release_materialized(buckets)
        return result, metrics["crowded"] > 0

    def _signatures(self, groups: DataFrame) -> DataFrame:
        """Build the signature rows used to join sets across groups. Extending a signature never changes the matches.

        Early extensions often add shingles implied by the signature and do not split the bucket yet. They may
        therefore increase the pair count temporarily, and ``strain`` tracks that growth factor.
        """
        prefixes = self._prefixes(self._records).join(groups, "set_key")
        buckets = _build_signature_buckets(prefixes, self._threshold)
        (rows, has_skew), finalized = (
            self._contested(prefixes.withColumn("strain", F.lit(1.0)), buckets),
            [],
        )
        records = self._records.drop("size", "sketch")
        extra_cols = ["parent", "strain_per_pair"]
        while has_skew:
            skewed = rows.filter("is_crowded").withColumn("parent", F.col("signature"))
            trial = skewed.withColumn(
                "strain_per_pair", _STRAIN_PER_STEP * F.col("strain") / F.col("pairs")
            )
            trial = self._extended(trial.join(records, "set_key"), "group", *extra_cols)
            buckets = _build_signature_buckets(trial, self._threshold, *extra_cols)
            growth = F.greatest(
                F.sum(F.col("pairs") * F.col("strain_per_pair")), F.lit(1.0)
            )
            growth_by_parent = materialize(
                buckets.groupBy("parent").agg(growth.alias("strain"))
            )

            scored = skewed.drop("strain").join(growth_by_parent, "parent")
            over_limit = F.col("strain") > _MAX_STRAIN
            finalized += [rows.filter(~F.col("is_crowded")), scored.filter(over_limit)]
            extended = self._extended(
                scored.filter(~over_limit).join(records, "set_key"), "group", "strain"
            )
            rows, has_skew = self._contested(extended, buckets)
        return union_all(rows, *finalized)

    def _pairs_across(self, groups: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs of sets in different groups, given ``(set_key, group)`` assignments.

        The join is salted by ``lane``. For each signature, only sets outside its largest group probe for matches, and
        they probe every salt. Two sets that just skipped the same shingle are paired on an earlier signature instead.
        """
        with scratch_scope(groups.sparkSession) as keep:
            cols = (
                "signature",
                "set_key",
                "size",
                "rest",
                "skipped",
                "group",
                "largest",
                "sets",
            )
            rows = materialize(self._signatures(groups).select(*cols))
            n_salts = F.ceil(F.col("sets") / SETS_PER_LANE)
            left = rows.filter(F.col("group") != F.col("largest"))
            left = _suffix_columns(
                left.withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1))),
                "a",
            )
            right = _suffix_columns(
                rows.withColumn("lane", F.pmod("set_key", n_salts)), "b"
            )
            same_key = (F.col("signature_a") == F.col("signature_b")) & (
                F.col("lane_a") == F.col("lane_b")
            )
            in_order = (F.col("group_b") == F.col("largest_b")) | (
                F.col("group_a") < F.col("group_b")
            )
            is_first = F.coalesce(F.col("skipped_a") != F.col("skipped_b"), F.lit(True))
            return keep(
                _canonicalize_pairs(
                    left.join(right, same_key & in_order & is_first & self._may_link())
                ).distinct()
            )

    def pairs(self) -> DataFrame:
        """Return ``(doc_id_a, doc_id_b, jaccard)`` for matches between distinct sets, using each set's smallest id."""
        singleton_groups = self._records.select(
            "set_key", F.col("set_key").alias("group")
        )
        matches = self._verify(self._pairs_across(singleton_groups))
        for side in "ab":
            matches = matches.join(
                _suffix_columns(self._sets.drop("size"), side), f"set_key_{side}"
            )
        ids = "doc_id_a", "doc_id_b"
        return matches.select(
            F.least(*ids).alias(ids[0]), F.greatest(*ids).alias(ids[1]), "jaccard"
        )

    def _leading_pairs(self) -> DataFrame:
        """Select at most one candidate per set: the most typical among the leaders of its prefix shingles."""
        prefixes = self._prefixes(self._records, "typicality")
        leader = F.max(F.struct("typicality", "set_key", "size", "rest")).alias(
            "leader"
        )
        leaders = (
            prefixes.groupBy("signature")
            .agg(leader, F.count("*").alias("sets"))
            .filter(F.col("sets") > 1)
        )
        leaders = materialize(leaders.select("signature", "leader.*"))
        join_cond = (F.col("signature_a") == F.col("signature_b")) & (
            F.col("set_key_a") != F.col("set_key_b")
        )
        candidates = _suffix_columns(prefixes, "a").join(
            _suffix_columns(leaders, "b"), join_cond & self._may_link()
        )
        best = F.max(F.struct("typicality_b", "set_key_b"))["set_key_b"]
        return materialize(candidates.groupBy("set_key_a").agg(best.alias("set_key_b")))

    def _set_groups(self) -> DataFrame:
        """Return ``(set_key, group)`` for the sets that may have a match."""
        seed_pairs = self._leading_pairs()
        parents = self._verify(seed_pairs).select(
            F.col("set_key_a").alias("node"), F.col("set_key_b").alias("parent")
        )
        forest = self._records.select(F.col("set_key").alias("node")).join(
            parents, "node", "left"
        )
        groups = resolve_roots(forest).select(
            F.col("node").alias("set_key"), F.col("root").alias("group")
        )

        pending = self._pairs_across(groups).join(
            _canonicalize_pairs(seed_pairs), ["set_key_a", "set_key_b"], "left_anti"
        )
        edges, metrics = materialize_and_measure(
            self._verify(pending), links=F.count("*")
        )
        if metrics["links"] == 0:
            return groups
        edges = edges.join(_suffix_columns(groups, "a"), "set_key_a").join(
            _suffix_columns(groups, "b"), "set_key_b"
        )
        components = connected_components(
            edges.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        )
        groups = groups.join(
            materialize(components).toDF("group", "merged"), "group", "left"
        )
        return groups.select("set_key", F.coalesce("merged", "group").alias("group"))

    def groups(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, labeling connected components by their smallest id."""
        sets = self._sets.join(self._set_groups(), "set_key", "left")
        sets = materialize(
            sets.select(
                "set_key", "doc_id", F.coalesce("group", "set_key").alias("group")
            )
        )
        component_ids = materialize(
            sets.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        )
        members = self._members.join(
            sets.drop("doc_id").join(component_ids, "group"), "set_key", "left"
        )
        return members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )


def _find_shared_passages(segments: DataFrame) -> DataFrame:
    """Return ``(set_key, size, count, shingle, weight)`` for each shared passage in each set.

    One shuffle of the shingles serves both to count them and to join them to their passages. Each carries its segment
    id instead of its sets, so even the most frequent shingle has at most one row per slice.
    """
    segments = segments.withColumn("n_sets", F.size("sets"))
    segment_keys = ["piece", "n_sets"]
    postings = segments.select(*segment_keys, F.explode("shingles").alias("shingle"))
    # Spark only reuses a shuffle for readers of the same columns and rows, and the joins require non-null keys.
    postings = postings.filter(all_not_null(*postings.columns)).repartition("shingle")
    segments_hash = F.bit_xor(F.xxhash64("piece")).alias("holders")
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum("n_sets").alias("count"), segments_hash
    )
    passages = shingle_stats.filter(F.col("count") > 1).groupBy("count", "holders")
    passages = passages.agg(
        F.min("shingle").alias("shingle"), F.count("*").cast("int").alias("weight")
    )
    joined = postings.join(passages.hint("shuffle_hash"), "shingle").join(
        segments.drop("shingles"), segment_keys
    )
    return joined.select(F.inline("sets"), "count", "shingle", "weight")


def _build_signature_buckets(
    rows: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Aggregate signatures shared by multiple groups, with the minimum size as ``size_b`` and a bound on ``pairs``.

    A bucket is skewed (``is_crowded``) if its sets have more candidates than expected extensions and are too
    dissimilar to match. Near duplicates would remain in the same bucket under every extension.
    """
    groups = rows.groupBy("signature", *extra_cols, "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.sum("later").alias("later"),
        F.avg("sketch").alias("sketch"),
    )
    n_sets = F.sum("members")
    max_members = F.max("members")
    slack = float(1 - threshold)
    max_pairs = (n_sets - max_members) * ((n_sets + max_members - 1) / 2)
    fanout = F.sum("later") * slack / n_sets
    is_cheap_to_extend = (
        (fanout > 0) & (fanout <= _MAX_CHOICES) & (2 * max_pairs / n_sets > 1 + fanout)
    )
    buckets = groups.groupBy("signature", *extra_cols).agg(
        F.max(F.struct("members", "group"))["group"].alias("largest"),
        n_sets.alias("sets"),
        F.min("size").alias("size_b"),
        max_pairs.alias("pairs"),
        (is_cheap_to_extend & (F.var_samp("sketch") > _MIN_UNLIKENESS * slack)).alias(
            "is_crowded"
        ),
    )
    return materialize(buckets.filter(F.col("pairs") > 0))


def _suffix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{side}" for name in rows.columns))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    keys = "set_key_a", "set_key_b"
    return pairs.select(F.least(*keys).alias(keys[0]), F.greatest(*keys).alias(keys[1]))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Texts without words are all kept. Rows sharing an id, including null, count as one document and only one is kept.
    """
    groups = JaccardJoin(docs, threshold, shingle_words).groups()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("stays"), F.count("*").alias("rows")
    )
    duplicates, metrics = materialize_and_measure(
        doc_status.filter(~F.col("stays") | (F.col("rows") > 1)),
        repeated=F.count_if("stays"),
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = Lookup(duplicates.select("doc_id"), ["doc_id"]).join(
        rows, "left_anti"
    )
    if metrics["repeated"]:
        duplicate_id_rows = Lookup(
            duplicates.filter("stays").select("doc_id"), ["doc_id"]
        ).join(rows, "left_semi")
        canonical_row = F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicate_id_rows.groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated.select("row.*")
