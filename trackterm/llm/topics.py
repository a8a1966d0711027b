"""Topic modelling for unlabelled corpora, trained and applied with DataFrame operations only.

Documents and words are co-clustered. A word votes for the topic whose documents use it far more often than the others,
and a document is assigned to the topic with the most votes. The two steps alternate, starting from one seed document
per topic. Words are hashed, so the model is one byte per bucket and a text is labelled in a single pass over its words.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPICS = 8
WORD_BUCKETS = 2**16
PASSES = 3
# Fallback topic for texts with no voting words.
DEFAULT_TOPIC = "general"
# A word votes for a topic whose usage rate exceeds this fraction of the word's rates summed over all topics.
_MIN_VOTING_SHARE = 0.6
_NO_VOTE = " "
# Seed candidates above this word-count quantile are penalised; otherwise they would win by mixing several topics.
_USUAL_SHARE = 0.99


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on spaces, tabs and line breaks. A null text yields an empty array."""
    for separator in "\t\r\n":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_BUCKETS))


def _plurality_vote(votes: Column, names: str) -> Column:
    """Return the letter of ``names`` most frequent in ``votes``, or null if none occurs. Later letters win ties."""

    def most_frequent(letters: Column) -> Column:
        counts = (
            F.octet_length(letters) - F.octet_length(F.replace(letters, F.lit(name)))
            for name in names
        )
        tally = (
            F.struct(count.alias("votes"), F.lit(name).alias("name"))
            for count, name in zip(counts, names)
        )
        return F.when(letters != "", F.array_max(F.array(*tally))["name"])

    # Bind the filtered votes to a lambda variable so they are evaluated once rather than once per topic.
    return F.transform(F.array(F.replace(votes, F.lit(_NO_VOTE))), most_frequent)[0]


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model. ``names`` has one letter per topic, and ``votes`` maps each hash bucket to a letter."""

    names: str
    votes: bytes

    def ballot(self, bucket: Column) -> Column:
        return F.substring(F.lit(self.votes), bucket + 1, 1).cast("string")

    def ballots(self, text: Column | str = "text") -> Column:
        """Return a vote string with one byte per word of the full text: its topic letter, or a space for no vote."""
        return F.array_join(
            F.transform(
                split_on_whitespace(text), lambda word: self.ballot(_hash_bucket(word))
            ),
            "",
        )

    def elected(self, votes: Column) -> Column:
        """Return the topic with the most votes in a vote string."""
        return F.coalesce(
            F.concat(F.lit("topic "), _plurality_vote(votes, self.names)),
            F.lit(DEFAULT_TOPIC),
        )

    def of(self, text: Column | str = "text") -> Column:
        """Predict the topic from the full text."""
        return self.elected(self.ballots(text))


def _refit(labelled: DataFrame, names: str) -> TopicModel:
    """Refit the bucket votes from ``(topic, buckets)`` rows. Collects at most one row per bucket to the driver."""
    # Compare topics before the explode: once per document rather than once per word.
    one_hot = labelled.select(
        "buckets", *((F.col("topic") == name).alias(name) for name in names)
    )
    count_exprs = [F.count_if(name) for name in names]
    # Append the sentinel bucket -1 to every document, so its row holds the document count of each topic.
    words = one_hot.select(
        *names, F.explode(F.array_append("buckets", -1)).alias("bucket")
    )
    counts = {
        bucket: doc_freqs
        for bucket, *doc_freqs in words.groupBy("bucket").agg(*count_exprs).collect()
    }
    topic_sizes = counts.pop(-1, ())
    votes = [_NO_VOTE] * WORD_BUCKETS
    for bucket, doc_freqs in counts.items():
        rates = [count / (size + 1) for count, size in zip(doc_freqs, topic_sizes)]
        if max(rates) > _MIN_VOTING_SHARE * sum(rates):
            votes[bucket] = names[rates.index(max(rates))]
    return TopicModel(names, "".join(votes).encode())


def _select_seed_documents(hashed_docs: DataFrame, count: int) -> list[set[int]]:
    """Greedily select seed documents, maximising the document frequency of the words no earlier seed covers.

    More than half of a seed's words must be new. Each pass scores every document and selects one seed, until there are
    ``count`` or no candidates remain. Ties are broken by word buckets, so ids and row order do not affect the result.
    """
    size = F.array_size("buckets")
    hashed_docs = hashed_docs.filter(size > 0)
    # Append each document's negated size as a sentinel bucket, so the same pass builds a size histogram.
    words = hashed_docs.select(
        F.explode(F.array_append("buckets", -size)).alias("bucket")
    )
    doc_freqs = dict(words.groupBy("bucket").count().collect())
    cumulative_counts = list(
        accumulate(
            doc_freqs.get(-doc_size, 0) for doc_size in range(1, WORD_BUCKETS + 1)
        )
    )
    size_cutoff = 1 + bisect_left(
        cumulative_counts, _USUAL_SHARE * cumulative_counts[-1]
    )
    discount = F.pow(F.least(size_cutoff / size, F.lit(1.0)), 2)
    # Pack two totals into one sum: the new-word count in the low bits and their document frequency in the high bits.
    radix = 2 * WORD_BUCKETS
    packed_weights = [
        doc_freqs.get(bucket, 0) * radix + 1 for bucket in range(WORD_BUCKETS)
    ]
    num_new = F.col("added") % radix
    gain = F.floor(F.col("added") / radix)
    seeds = []
    while len(seeds) < count:
        weight_lookup = F.from_json(F.lit(json.dumps(packed_weights)), "array<long>")
        added = F.aggregate(
            "buckets",
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + weight_lookup[bucket],
        )
        scored = hashed_docs.withColumn("added", added).withColumn(
            "score", F.when(2 * num_new > size, gain * discount)
        )
        best = scored.orderBy(F.desc_nulls_last("score"), "buckets").first()
        if best is None or best["score"] is None:
            break
        seeds.append(set(best["buckets"]))
        for bucket in seeds[-1]:
            packed_weights[bucket] = 0
    return seeds


def learn_topics(docs: DataFrame, topics: int = TOPICS) -> TopicModel:
    """Fit at most ``topics`` topics on the full text of all documents. Texts are tokenized once and never shuffled.

    Null and empty texts are ignored. If there are no others, the model assigns ``DEFAULT_TOPIC`` to every text.
    """
    if not 1 <= topics <= len(ascii_lowercase):
        raise ValueError(f"topics must lie between 1 and {len(ascii_lowercase)}")
    names = ascii_lowercase[:topics]
    buckets = F.array_distinct(F.transform(split_on_whitespace("text"), _hash_bucket))
    # Spark's cache returns arrays as stored, whereas Parquet would decode every element again on each pass.
    hashed_docs = docs.select(buckets.alias("buckets")).persist(StorageLevel.DISK_ONLY)
    try:
        seeds = _select_seed_documents(hashed_docs, topics)
        bucket_topics = (
            [name for name, seed in zip(names, seeds) if bucket in seed]
            for bucket in range(WORD_BUCKETS)
        )
        model = TopicModel(
            names,
            "".join(
                ids[0] if len(ids) == 1 else _NO_VOTE for ids in bucket_topics
            ).encode(),
        )
        for _ in range(PASSES):
            votes = F.array_join(F.transform("buckets", model.ballot), "")
            model = _refit(
                hashed_docs.withColumn("topic", _plurality_vote(votes, names)), names
            )
    finally:
        hashed_docs.unpersist()
    return model
