"""Sample a corpus to target token shares by source, language and topic at once, using only DataFrame operations.

Reweighting one dimension skews the others, because sources differ in their languages and topics. Iterative
proportional fitting (raking) resolves this by scaling the per-cell sampling rates to each dimension's targets in turn
until all are met. Fitting runs on one row per cell, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.llm.topics import learn_topics, split_on_whitespace
from trackterm.operators.joins import lookup_join
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

UNKNOWN = "unknown"
TOKEN_SHARE = 0.5
# Maximum relative error between a category's token count and its target.
TOLERANCE = 0.001
# Fitting has stalled if a sweep improves no cell by more than this fraction of the largest relative error.
_STALL_THRESHOLD = 0.01
_SWEEPS_PER_PASS = 3
_MAX_RATE = 1e100


@dataclass(frozen=True)
class Margin:
    """One dimension of the mixture: a ``category`` expression and the target token share of each category.

    ``weights`` are relative, and categories without a weight are excluded. If omitted, shares are proportional to the
    available tokens raised to ``exponent``: 1 preserves the corpus proportions, and 0 weights all categories equally.

    ``within`` names the column of an earlier margin that this one is nested in, such as topics within languages. A
    nested margin only subdivides its parent's allocation, so their targets cannot conflict.
    """

    category: Column | str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    within: str | None = None

    def key(self) -> Column:
        category = (
            F.col(self.category) if isinstance(self.category, str) else self.category
        )
        return F.coalesce(category.cast("string"), F.lit(UNKNOWN))

    def weight(self, key: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if not self.weights or min(self.weights.values()) < 0:
            raise ValueError("weights must be given and must not be negative")
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return F.coalesce(F.try_element_at(weight_map, key), F.lit(0.0))


def default_margins(docs: DataFrame) -> list[Margin]:
    """Downweight large sources strongly, large languages moderately, and large topics (learned from ``docs``) slightly."""
    return _damping_margins(learn_topics(docs).of())


def _damping_margins(topic: Column | str) -> list[Margin]:
    return [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin(topic, exponent=0.9, within="lang"),
    ]


def word_count(text: str = "text") -> Column:
    """Approximate a document's token count as its whitespace-separated words plus one end-of-document token."""
    return F.array_size(split_on_whitespace(text)).cast("long") + 1


def _category_columns(margins: Sequence[Margin]) -> dict[str, Column]:
    return {f"category_{idx}": margin.key() for idx, margin in enumerate(margins)}


def rake(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float = TOKEN_SHARE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit per-cell sampling probabilities: ``category_0, category_1, ..., tokens, probability, targets, achieved, is_met``.

    Sampling with these probabilities yields ``token_share`` of all tokens, split according to each margin. Sampling is
    without replacement, so a category with too few tokens is taken in full. ``targets`` and ``achieved`` hold the
    target and expected budget shares for each of the cell's categories, and ``is_met`` indicates whether they agree
    within ``tolerance``. Fitting stops once they agree everywhere, or no cell can grow because the targets are infeasible.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "at least one margin is needed, and token_share must lie in (0, 1]"
        )
    keys = _category_columns(margins)
    cells = docs.groupBy(*(key.alias(name) for name, key in keys.items()))
    cells = cells.agg(F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"))
    totals = {"tokens": F.sum("tokens")}
    key_by_column = {
        margin.category: name
        for name, margin in zip(keys, margins)
        if isinstance(margin.category, str)
    }
    for name, margin in zip(keys, margins):
        category_window = Window.partitionBy(name)
        weight = margin.weight(F.col(name), F.sum("tokens").over(category_window))
        if margin.within:
            parent_key = key_by_column[margin.within]
            cell_weight = F.try_divide(
                weight * F.col("tokens"), F.sum("tokens").over(category_window)
            )
            cells = cells.withColumn("part", cell_weight)
            allocation = F.try_divide(
                "part", F.sum("part").over(Window.partitionBy(parent_key))
            ) * F.col(f"{parent_key}_weight")
            cells = cells.withColumn("part", allocation)
            weight = F.sum("part").over(category_window)
        cells = cells.withColumns(
            {
                f"{name}_weight": weight,
                f"{name}_cells": F.count("*").over(category_window),
            }
        )
        totals[name] = F.sum(F.col(f"{name}_weight") / F.col(f"{name}_cells"))
    cells, totals = materialize_and_measure(cells, **totals)
    budget = token_share * (totals["tokens"] or 1)
    targets = {name: F.col(f"{name}_weight") / (totals[name] or 1.0) for name in keys}

    rate = F.col("rate")
    probability = F.least("rate", F.lit(1.0))
    shares = {
        name: F.sum(F.col("tokens") * probability).over(Window.partitionBy(name))
        / budget
        for name in keys
    }
    relative_errors = F.zip_with(
        "achieved",
        "targets",
        lambda share, target: F.abs(F.try_divide(share, target) - 1),
    )
    cell_error = F.coalesce(F.array_max(relative_errors), F.lit(0.0))
    # Rates above 1 sample no additional rows, so for saturated cells only a decrease counts as progress.
    log_growth = F.log(F.try_divide(rate, "before"))
    progress = F.when(
        F.col("tokens") > 0,
        F.when(F.col("before") >= 1, -log_growth).otherwise(log_growth),
    )
    weighted_trend = F.when(rate < 1, F.col("tokens") * rate * F.col("trend"))
    metric_exprs = {
        "miss": F.max(cell_error),
        "progress": F.max(progress),
        "fastest": F.max(F.greatest(progress, F.when(rate < 1, -log_growth))),
        "decay": F.try_divide(
            F.sum(weighted_trend * log_growth), F.sum(weighted_trend * F.col("trend"))
        ),
    }
    fitted = cells.withColumns(
        {"rate": F.lit(token_share), "before": F.lit(token_share)}
    )
    while True:
        for _ in range(_SWEEPS_PER_PASS):
            fitted = fitted.withColumns({"before": rate, "trend": log_growth})
            for name, target in targets.items():
                scaled_rate = rate * F.coalesce(
                    F.try_divide(target, shares[name]), F.lit(1.0)
                )
                fitted = fitted.withColumn(
                    "rate", F.least(scaled_rate, F.lit(_MAX_RATE))
                )
        fitted = fitted.withColumns(
            {
                "targets": F.array(*targets.values()),
                "achieved": F.array(*shares.values()),
            }
        )
        fitted, metrics = materialize_and_measure(fitted, **metric_exprs)
        release_materialized(cells)
        cells, max_error = fitted, metrics["miss"] or 0.0
        if max_error <= tolerance or (
            metrics["progress"] or 0.0
        ) <= _STALL_THRESHOLD * min(max_error, 1.0):
            is_met = (cell_error <= tolerance).alias("is_met")
            return cells.select(
                *keys,
                "tokens",
                probability.alias("probability"),
                "targets",
                "achieved",
                is_met,
            )

        # Highly correlated margins converge slowly but steadily, so extrapolate the remaining sweeps as a geometric
        # series, capping the step so that no probability changes by more than a factor of e.
        decay = min(max(metrics["decay"] or 0.0, 0.0), 1 - 1e-9)
        step_size = min(decay / (1 - decay), 1 / metrics["fastest"])
        extrapolated_rate = rate * F.exp(F.coalesce(log_growth, F.lit(0.0)) * step_size)
        fitted = fitted.withColumn("rate", F.least(extrapolated_rate, F.lit(_MAX_RATE)))


def _with_topics(docs: DataFrame, row: Column, tokens: Column | None) -> DataFrame:
    """Materialize ``(row, source, lang, topic, tokens)`` so that fitting and sampling share one scan of the texts."""
    topics = learn_topics(docs)
    ballots = F.col("ballots")
    token_cols = [] if tokens is None else [tokens.alias("tokens")]
    with_votes = docs.select(
        row.alias("row"),
        "source",
        "lang",
        topics.ballots().alias("ballots"),
        *token_cols,
    )
    if tokens is None:
        # ``ballots`` holds one topic vote per word, so this equals ``word_count`` without tokenizing again.
        with_votes = with_votes.withColumn(
            "tokens", F.octet_length(ballots).cast("long") + 1
        )
    return materialize(
        with_votes.select(
            "row", "source", "lang", topics.elected(ballots).alias("topic"), "tokens"
        )
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] | None = None,
    tokens: Column | None = None,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Sample documents, returning ``(row, categories, tokens, probability, is_met)``; ``row`` holds the input ``columns``.

    If ``margins`` is omitted, :func:`default_margins` is used, and ``columns`` are materialized once to the shared
    directory along with each document's topic. ``columns`` must include ``doc_id``.

    A document is sampled if a hash of its id and the seed is below its cell's probability. Sampling is therefore
    deterministic across runs and task retries, and rows with the same id (including null) in a cell are kept or dropped
    together. Null categories are treated as ``UNKNOWN`` and null texts as empty. Empty input returns no rows. Each text
    is loaded in full by a single task, however long it is. See :func:`rake` for ``is_met``.
    """
    row = F.struct(*columns)
    if margins is None:
        docs = _with_topics(docs, row, tokens)
        row = F.col("row")
        margins = _damping_margins("topic")
        tokens = F.col("tokens")
    tokens = word_count() if tokens is None else tokens
    keys = _category_columns(margins)
    cells = rake(docs, margins, tokens, token_share).select(
        *keys, "probability", "is_met"
    )
    categories = (key.alias(name) for name, key in keys.items())
    rows = docs.select(row.alias("row"), tokens.alias("tokens"), *categories)
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id"), F.lit(2**53)) / 2**53
    sampled = lookup_join(rows, cells, list(keys)).filter(
        uniform_hash < F.col("probability")
    )
    return sampled.select(
        "row", F.array(*keys).alias("categories"), "tokens", "probability", "is_met"
    )
