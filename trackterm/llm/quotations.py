"""Reconstruct chat conversations from email and forum messages by matching each reply to the message it quotes.

Archives often lack reply headers, but a reply still contains its parent as ``>`` lines, with the parent's own quotes
one level deeper. These levels are normalised and hashed as one *quote chain*, which is the join key to messages that
start with that chain. If a quote was trimmed or its source is missing, matching falls back to weighted sentence voting.
A reply that matches several messages is flagged as ambiguous and left unlinked, to avoid merging unrelated threads.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from trackterm.llm.texts import text_slices
from trackterm.operators.graphs import resolve_roots
from trackterm.operators.joins import lookup_join
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
    scratch_scope,
)

# Minimum fraction of a quote level's characters that must appear in earlier messages for the level to match.
MIN_EXPLAINED = 0.5
DEFAULT_ROLE = "user"

# Sentence weights sum to 1 per level, so a chain match always outweighs them.
_CHAIN_WEIGHT = 2.0
# Adjacent messages quote the same text, so cache recent levels to avoid normalising them again.
_LEVEL_CACHE_SIZE = 64
_QUOTE_MARKS = re.compile(r"(?: {0,3}>)+ ?")
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*"
)
_SENTENCE_END = re.compile(r"[.!?]\s+|\n\s*\n")
_WORD = re.compile(r"\w+")
_PASSAGES_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "key": pa.int64(), "weight": pa.float32()})
)
_PARSED_SCHEMA = "struct<text: string, passages: array<struct<level: int, key: long, weight: float>>>"


def quote_levels(text: str | None) -> dict[int, str]:
    """Split a message by quote depth, where depth 0 is the unquoted text.

    Attribution lines such as "Kim wrote:" before a deeper level are dropped. A ``>`` in fenced code is not a quote.
    """
    lines, in_code = [], False
    for line in (text or "").replace("\r\n", "\n").split("\n"):
        prefix = None if in_code else _QUOTE_MARKS.match(line)
        in_code ^= line.startswith("```")
        lines.append(
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )

    levels, next_depth = defaultdict(list), 0
    for depth, line in reversed(lines):
        if not (next_depth > depth and _ATTRIBUTION.fullmatch(line)):
            levels[depth].append(line)
        if line.strip():
            next_depth = depth
    return {
        depth: "\n".join(reversed(level_lines)).strip()
        for depth, level_lines in levels.items()
    }


def _normalise_text(text: str) -> str:
    return " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))


def _hash_key(data: bytes) -> int:
    return xxh3_64_intdigest(data) - 2**63


def _hash_level(text: str) -> tuple[bytes, dict[int, float]]:
    """Return a digest of a level's words (or raw text if it has none) and each sentence's fraction of its length."""
    sentences = [*filter(None, map(_normalise_text, _SENTENCE_END.split(text)))]
    weights = Counter()
    total_length = sum(map(len, sentences))
    for sentence in sentences:
        weights[_hash_key(sentence.encode())] += len(sentence) / total_length
    return xxh3_64_digest(" ".join(sentences or text.split()).encode()), weights


def _extract_passages(
    levels: dict[int, str], hash_level: Callable
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(level, key, weight)``: quotable passages at level 0, and quoted passages at each deeper level.

    A reply may omit the deepest quotes, so a key is emitted for every prefix of the message's chain.
    """
    texts = [levels.get(depth, "") for depth in sorted({0, *levels})]
    while texts and not texts[-1]:
        texts.pop()
    hashed_levels = list(map(hash_level, texts))
    digests = [digest for digest, _ in hashed_levels]
    for level, (_, weights) in enumerate(hashed_levels):
        yield 0, _hash_key(b"".join(digests[: level + 1])), _CHAIN_WEIGHT
        if level:
            yield level, _hash_key(b"".join(digests[level:])), _CHAIN_WEIGHT
        yield from ((level, key, weight) for key, weight in weights.items())


def _parse_messages(texts: pa.Array) -> pa.Array:
    hash_level = lru_cache(_LEVEL_CACHE_SIZE)(_hash_level)
    chunks = []
    for rows in text_slices(texts):
        parsed = list(map(quote_levels, texts[rows].to_pylist()))
        unquoted_texts = pa.array([levels.get(0, "") for levels in parsed], pa.string())
        passages = pa.array(
            [list(_extract_passages(levels, hash_level)) for levels in parsed],
            _PASSAGES_TYPE,
        )
        chunks.append(
            pa.StructArray.from_arrays([unquoted_texts, passages], ["text", "passages"])
        )
    return pa.concat_arrays(chunks)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by id, then by content, into ``(message_id, sent, last_sent, copies, role, text, passages)``.

    Quotes are hashed before any shuffle.
    """
    role = F.coalesce("role", F.lit(DEFAULT_ROLE))
    text = F.coalesce("text", F.lit(""))
    parsed = messages.filter(F.col("message_id").isNotNull()).select(
        F.struct("sent_at", "message_id").alias("sent"),
        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
        F.struct(
            role.alias("role"),
            F.arrow_udf(_parse_messages, _PARSED_SCHEMA)(text).alias("parsed"),
        ).alias("body"),
    )
    parsed = materialize(parsed)
    earliest = (
        parsed.groupBy("sent.message_id")
        .agg(F.min(F.struct("sent", "digest")).alias("row"))
        .select("row.*")
    )
    deduplicated = (
        earliest.unionByName(parsed.drop("sent"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("sent").alias("sent"),
            F.max("sent").alias("last_sent"),
            F.count("sent").alias("copies"),
            F.first("body", ignorenulls=True).alias("body"),
        )
    )
    columns = (
        "sent.message_id",
        "sent",
        "last_sent",
        "copies",
        "body.role",
        "body.parsed.*",
    )
    deduplicated = materialize(
        deduplicated.filter(F.col("copies") > 0).select(*columns)
    )
    release_materialized(parsed)
    return deduplicated


def _match_quotes_to_parents(quotes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(message_id, level, parent_id)`` for the shallowest quote level that matches earlier messages.

    Only passages with exactly one earlier source message vote, so the parent is null if all have several. Each key is
    limited to its two earliest sources before the join, regardless of how many it has.
    """
    first_two = top_per_group(
        candidates.select("key", "sent"), ["key"], ["sent"], 2
    ).groupBy("key")
    sources = first_two.agg(
        F.min("sent").alias("origin"),
        F.when(F.count("*") > 1, F.max("sent")).alias("rival"),
    )
    matches = quotes.join(materialize(sources), "key").filter(
        F.col("origin") < F.col("sent")
    )
    unique_source = (
        F.when(F.col("rival") < F.col("last_sent"), None)
        .otherwise(F.col("origin"))
        .alias("author")
    )
    votes = matches.groupBy("message_id", "level", unique_source).agg(
        F.round(F.sum("weight"), 5).alias("weight")
    )
    best_match = F.max(
        F.when(F.col("author").isNotNull(), F.struct("weight", "author"))
    ).alias("best")
    levels = votes.groupBy("message_id", "level").agg(
        best_match, F.sum("weight").alias("explained")
    )
    shallowest = levels.filter(F.col("explained") >= MIN_EXPLAINED).groupBy(
        "message_id"
    )
    shallowest = shallowest.agg(
        F.min("level").alias("level"), F.min_by("best", "level").alias("best")
    )
    parent_id = F.col("best.author.message_id").alias("parent_id")
    return materialize(shallowest.select("message_id", "level", parent_id))


def _filter_links_by_context(links: DataFrame, messages: DataFrame) -> DataFrame:
    """Drop links where the parent's own quote conflicts with the reply's next deeper quote level."""

    def keys_at_level(level: Column) -> Column:
        return F.filter("passages", lambda passage: passage["level"] == level)["key"]

    replies = links.join(messages, "message_id").select(
        *links.columns, keys_at_level(F.col("level") + 1).alias("shown")
    )
    parents = messages.select(
        F.col("message_id").alias("parent_id"),
        keys_at_level(F.lit(1)).alias("answered"),
    )
    mismatch = (
        (F.array_size("shown") > 0)
        & (F.array_size("answered") > 0)
        & ~F.arrays_overlap("shown", "answered")
    )
    return (
        replies.join(parents, "parent_id", "left")
        .filter(F.coalesce(~mismatch, F.lit(True)))
        .select(*links.columns)
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each reply in ``(message_id, sent_at, role, text)`` to the message it quotes.

    Returns ``(message_id, parent_id, role, text, copies, is_ambiguous)``, with quotes stripped from the text. A parent
    always precedes its reply by ``(sent_at, message_id)``, with null timestamps first. If the quoted message is
    missing, the next deeper level links the reply to its nearest ancestor. If several earlier messages match all the
    quoted text, the reply is ambiguous and has no parent.

    Messages with the same role and text, including quotes, are deduplicated to the earliest and counted in ``copies``.
    For duplicate ids the earliest row is kept, and null ids are dropped. Null roles default to ``DEFAULT_ROLE`` and
    null text is treated as empty. Empty messages and messages without words do not break a thread, but an entirely
    empty quote creates no link. Each text is loaded in full by one task, regardless of length. Empty input returns no
    rows.
    """
    with scratch_scope(messages.sparkSession) as keep:
        messages = _deduplicate_messages(messages)
        passages = messages.select(
            "message_id", "sent", "last_sent", F.inline("passages")
        )
        level = F.col("level")
        is_chain = F.col("weight") == _CHAIN_WEIGHT
        parents = _match_quotes_to_parents(
            passages.filter(is_chain & (level == 1)),
            passages.filter(is_chain & (level == 0)),
        )

        replies = passages.filter(is_chain & (level == 1)).select("message_id")
        unmatched, metrics = materialize_and_measure(
            replies.join(parents, "message_id", "left_anti"), n=F.count("*")
        )
        if metrics["n"]:
            quotes = materialize(
                lookup_join(passages.filter(level > 0), unmatched, ["message_id"])
            )
            candidates = lookup_join(
                passages.filter(level == 0), quotes.select("key").distinct(), ["key"]
            )
            parents = parents.unionByName(
                _filter_links_by_context(
                    _match_quotes_to_parents(quotes, candidates), messages
                )
            )

        is_ambiguous = (level.isNotNull() & F.col("parent_id").isNull()).alias(
            "is_ambiguous"
        )
        linked = messages.join(parents, "message_id", "left")
        return keep(
            linked.select(
                "message_id", "parent_id", "role", "text", "copies", is_ambiguous
            )
        )


def assign_conversations(linked: DataFrame) -> DataFrame:
    """Add ``conversation_id`` (the root message's id) and ``turn`` to each row from :func:`link_replies`.

    A conversation is a tree, and ``turn`` is the zero-based depth. No task needs to load an entire conversation.
    """
    roots = resolve_roots(
        linked.select(
            F.col("message_id").alias("node"), F.col("parent_id").alias("parent")
        )
    )
    turns = linked.join(
        roots.toDF("message_id", "conversation_id", "turn"), "message_id"
    )
    return turns.select("conversation_id", "turn", *linked.columns)


def build_transcripts(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render ChatML as ``(conversation_id, branch_id, part, follows, transcript)``, with each message exactly once.

    A branch continues with one reply, preferring those that have replies of their own and breaking ties by lowest id.
    Every other reply starts a new branch under its own id. Long branches are split into parts, and ``follows`` is the
    parent id of a part's first message.
    """
    replies = turns.select("message_id", "parent_id").dropna()
    parents = replies.select(
        F.col("parent_id").alias("message_id"), F.lit(0).alias("order")
    ).distinct()
    siblings = (
        replies.join(parents, "message_id", "left")
        .fillna(1, ["order"])
        .groupBy("parent_id")
    )
    primary_replies = siblings.agg(
        F.min(F.struct("order", "message_id"))["message_id"].alias("message_id")
    )
    forest = (
        turns.select("message_id")
        .join(primary_replies, "message_id", "left")
        .toDF("node", "parent")
    )
    branch_turns = turns.join(
        resolve_roots(forest).toDF("message_id", "branch_id", "place"), "message_id"
    )

    rendered = F.concat(
        F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", rendered.alias("rendered")))
    )
    parts = branch_turns.groupBy(
        "conversation_id",
        "branch_id",
        F.floor(F.col("place") / turns_per_part).alias("part"),
    )
    follows = F.min_by("parent_id", "turn").alias("follows")
    return parts.agg(
        follows, F.array_join(sorted_turns["rendered"], "").alias("transcript")
    )
