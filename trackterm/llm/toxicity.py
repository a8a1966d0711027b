"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick against normalised, deobfuscated text.

The log-odds of a text are a bias plus the length-normalised sum of its match weights. Matches inside an exception
phrase are ignored. The lexicon is seeded with abusive English terms and learns additional words and stems, in any
language, from labelled documents.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.llm.labels import sample_labelled_docs
from trackterm.llm.texts import SPLIT_ON_PUNCTUATION
from trackterm.llm.vectors import explode_lists
from trackterm.workspace import materialize, scratch_scope

# Strong terms are abusive on their own; mild terms also have benign uses. A trailing * matches any suffix.
STRONG_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "motherfuck*",
    "piece of shit",
    "scumbag*",
    "slut*",
    "whore",
)
MILD_TERMS = (
    "clown",
    "disgusting",
    "dumb",
    "freak",
    "garbage",
    "hate you",
    "jerk",
    "loser*",
    "pathetic",
    "scum",
    "shit*",
    "shut up",
    "stupid*",
    "trash",
    "ugly",
    "worthless",
)
# Allowlist of benign phrases that contain one of the terms above, matched as whole words.
EXCEPTION_PHRASES = (
    "bastard sword",
    "bastard swords",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "dumb terminals",
    "freak accident",
    "freak accidents",
    "garbage collected",
    "garbage collection",
    "garbage collector",
    "garbage collectors",
    "garbage truck",
    "garbage trucks",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bags",
    "trash bin",
    "trash bins",
    "trash can",
    "trash cans",
    "ugly duckling",
)
# Cyrillic and Greek homoglyphs of Latin letters, followed by leetspeak digits and symbols.
HOMOGLYPHS = dict(
    zip(
        "авекмнорстухіјѕԁһӏԛԝαβεικνορτυχıɡ",
        "abekmhopctyxijsdhlqwabeikvoptuxig",
        strict=True,
    )
)
# Greek capitals that resemble a Latin letter that their lowercase forms do not.
CAPITAL_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")
SUBSTITUTIONS = str.maketrans("034578@$!", "oeastbasi")
# The digit 1 can represent either of these letters, so it is only resolved at match time.
DIGIT_ONE_LETTERS = "il"

STRONG_WEIGHT = 6.0
MILD_WEIGHT = 3.0
DEFAULT_BIAS = -4.0
# Matches count in full up to about this many words, then scale with the inverse square root of the text length.
LENGTH_NORM_WORDS = 200
THRESHOLD = 0.5
TRAINING_ROWS = 20_000
STEM_LENGTHS = range(3, 9)
_WEIGHT_STEPS = (1.0, 2.0, 4.0, 8.0, -1.0, -2.0)
# Minimum log-likelihood gain per step. A single outlier document cannot add a new term. The threshold decreases as
# more toxic documents contain the term, down to the threshold for adjusting an existing term.
_ENTRY_GAIN = 10.0
_ADJUSTING_GAIN = 0.5
_VOUCHING_DOCUMENTS = 10

_WORD = re.compile(r"\w+")
_LATIN_LETTER = re.compile(r"[A-Za-z]")
# These patterns use [x][x]* instead of [x]+ so that the regex engine can skip ahead to the first character.
_SPECIAL_CHARS = re.compile(r"[^\x00-\x7fß-öø-ÿ][^\x00-\x7fß-öø-ÿ]*")
_ACCENT = re.compile(r"[\u0300-\u036f]")
_LEET_CHARS = re.compile(r"[0-9@$!][0-9@$!]*")


class _LazyTranslationTable(dict):
    """A lazy translation table that maps homoglyphs, drops invisible characters and replaces symbols with spaces."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if character.isalnum():
            self[code_point] = HOMOGLYPHS.get(character, character)
        else:
            self[code_point] = (
                "" if unicodedata.category(character) in ("Cf", "Mn") else " "
            )
        return self[code_point]


_NORMALISATION_TABLE = _LazyTranslationTable()


def _fold_capitals(word: re.Match) -> str:
    """Map capital homoglyphs only in words with a Latin letter, so Greek words normalise the same in either case."""
    return (
        word[0].translate(CAPITAL_HOMOGLYPHS)
        if _LATIN_LETTER.search(word[0])
        else word[0]
    )


def _lower_case(text: str) -> str:
    has_homoglyphs = any(chr(code_point) in text for code_point in CAPITAL_HOMOGLYPHS)
    return (_WORD.sub(_fold_capitals, text) if has_homoglyphs else text).lower()


def _fold_leetspeak(match: re.Match) -> str:
    """Decode digits next to a letter and symbols before one: ``l0ser`` and ``$cum``, but not ``455`` or ``hi!``."""
    text, (start, end) = match.string, match.span()
    if text[end : end + 1].isalpha():
        return match[0].translate(SUBSTITUTIONS)
    if start and text[start - 1].isalpha():
        return match[0].rstrip("@$!").translate(SUBSTITUTIONS) + " "
    return match[0]


def fold(text: str | None) -> str:
    """Normalise text to lowercase, unaccented, deobfuscated words, separated and surrounded by single spaces."""
    text = text or ""
    if not text.isascii():
        text = _lower_case(_ACCENT.sub("", unicodedata.normalize("NFKD", text)))
        text = (
            text
            if text.isascii()
            else _SPECIAL_CHARS.sub(
                lambda m: m[0].translate(_NORMALISATION_TABLE), text
            )
        )
    words = f" {_LEET_CHARS.sub(_fold_leetspeak, text)} ".encode().translate(
        SPLIT_ON_PUNCTUATION
    )
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return words.decode()


def _term_pattern(term: str) -> str:
    return fold(term).rstrip() if term.endswith("*") else fold(term)


def _canonical_form(folded: str) -> str:
    for letter in DIGIT_ONE_LETTERS:
        folded = folded.replace(letter, "1")
    return folded


def _matches_pattern(text: str, pattern: str) -> bool:
    return text == pattern or (
        text.islower()
        and all(char in ("1", expected) for char, expected in zip(text, pattern))
    )


class TermMatcher:
    """Matches any number of terms in a single pass over normalised text.

    The automaton treats 1, i and l as the same character, so its few candidate matches are verified afterwards.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        pattern_to_term = {_term_pattern(term): term for term in terms} | dict.fromkeys(
            map(_term_pattern, exceptions)
        )
        for pattern, term in pattern_to_term.items():
            self.automaton.add_word(
                _canonical_form(pattern),
                (*self.automaton.get(_canonical_form(pattern), ()), (pattern, term)),
            )
        self.automaton.make_automaton()

    def count(self, folded: str) -> Counter[str]:
        """Count the occurrences of each term outside exception phrases."""
        matches = [
            (end + 1 - len(pattern), end, term)
            for end, candidates in (
                self.automaton.iter(_canonical_form(folded))
                if len(self.automaton)
                else ()
            )
            for pattern, term in candidates
            if _matches_pattern(folded[end + 1 - len(pattern) : end + 1], pattern)
        ]
        excluded_positions = {
            pos
            for start, end, term in matches
            if term is None
            for pos in range(start, end)
        }
        return Counter(
            term
            for start, _, term in matches
            if term and start not in excluded_positions
        )


def _length_norm(folded: str) -> float:
    return (1 + (folded.count(" ") - 1) / LENGTH_NORM_WORDS) ** -0.5


def _seed_weights() -> dict[str, float]:
    return dict.fromkeys(STRONG_TERMS, STRONG_WEIGHT) | dict.fromkeys(
        MILD_TERMS, MILD_WEIGHT
    )


@dataclass(frozen=True)
class Lexicon:
    weights: Mapping[str, float] = field(default_factory=_seed_weights)
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    bias: float = DEFAULT_BIAS


def _candidate_terms(sample: DataFrame) -> list[str]:
    """Return words and stems used repeatedly in toxic documents and at least as often as in others, longest first."""
    words = sample.select(
        F.explode(F.array_distinct(F.split(F.trim("folded"), " "))).alias("word"),
        "label",
    )
    counts = words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    length = F.length("word")
    stems = [
        F.when(length >= size, F.concat(F.substring("word", 1, size), F.lit("*")))
        for size in STEM_LENGTHS
    ]
    variants = F.array_compact(F.array(F.when(length >= 2, F.col("word")), *stems))
    terms = counts.select(F.explode(variants).alias("term"), "toxic", "uses").groupBy(
        "term"
    )
    terms = terms.agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    candidates = terms.filter(
        (F.col("toxic") >= 3) & (2 * F.col("toxic") >= F.col("uses"))
    )
    return sorted(
        candidates.toArrow()["term"].to_pylist(),
        key=lambda term: (-len(term.rstrip("*")), term),
    )


def _fit_bias(raw_scores: np.ndarray, labels: np.ndarray) -> float:
    """Bisect, within fixed bounds, for the bias at which the expected and observed toxic document counts match."""
    low, high = DEFAULT_BIAS - 2, -1.0
    for _ in range(20):
        mid = (low + high) / 2
        low, high = (
            (low, mid)
            if _sigmoid(raw_scores + mid).sum() > labels.sum()
            else (mid, high)
        )
    return low


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_weights(matches: pa.Table, weights: np.ndarray) -> float:
    """Fit ``weights`` in place by greedy coordinate ascent on the log-likelihood, and return the bias.

    Stops when no step reaches the minimum gain. Weights can also decrease to zero, which disables seed terms that are
    benign in this corpus. A step affects the gains of few other terms, so only the top candidate is re-evaluated until
    the gains have halved.
    """
    labels, (doc_idx, term_idx) = matches["label"].to_numpy(), explode_lists(
        matches["terms"]
    )
    by_term = np.argsort(term_idx, kind="stable")
    doc_idx, term_idx, values = (
        doc_idx[by_term],
        term_idx[by_term],
        explode_lists(matches["values"])[1][by_term],
    )
    offsets = np.searchsorted(term_idx, np.arange(len(weights) + 1))
    sign = 1.0 - 2.0 * labels[doc_idx]
    steps = np.array(_WEIGHT_STEPS)
    entry_gain = _ENTRY_GAIN / (
        1 + np.bincount(term_idx, labels[doc_idx], len(weights)) / _VOUCHING_DOCUMENTS
    )
    raw_scores = np.bincount(doc_idx, weights[term_idx] * values, len(labels)).astype(
        float
    )

    def compute_gains(start: int, end: int) -> np.ndarray:
        span = slice(offsets[start], offsets[end])
        log_odds = raw_scores[doc_idx[span]] + bias
        loss = np.logaddexp(0, sign[span] * log_odds)
        deltas = (
            loss - np.logaddexp(0, sign[span] * (log_odds + step * values[span]))
            for step in steps
        )
        gains = np.column_stack(
            [
                np.bincount(term_idx[span] - start, delta, end - start)
                for delta in deltas
            ]
        ).round(6)
        min_gain = np.maximum(
            np.where(weights[start:end] > 0, 0, entry_gain[start:end]), _ADJUSTING_GAIN
        )
        return np.where(
            (gains < min_gain[:, None]) | (weights[start:end, None] + steps < 0),
            0,
            gains,
        )

    while True:
        bias = _fit_bias(raw_scores, labels)
        best_gains = compute_gains(0, len(weights)).max(axis=1)
        if not best_gains.any():
            return bias
        gain_cutoff = best_gains.max() / 2
        queue = sorted(
            (-best_gains[index], index)
            for index in np.flatnonzero(best_gains >= gain_cutoff)
        )
        while queue:
            neg_cached_gain, index = heapq.heappop(queue)
            (gains,) = compute_gains(index, index + 1)
            if gains.max() >= -neg_cached_gain:
                span, step = (
                    slice(offsets[index], offsets[index + 1]),
                    steps[gains.argmax()],
                )
                weights[index] += step
                raw_scores[doc_idx[span]] += step * values[span]
            if gains.max() >= gain_cutoff:
                heapq.heappush(queue, (-gains.max(), index))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    seed: Lexicon = Lexicon(),
    max_rows: int = TRAINING_ROWS,
) -> Lexicon:
    """Extend ``seed`` using at most ``max_rows`` labelled documents. Return it unchanged if either class is missing."""

    def normalise_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = pa.array(map(fold, batch["text"].to_pylist()), pa.string())
            yield pa.record_batch({"folded": folded, "label": batch["label"]})

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(vocab, seed.exceptions)
        for batch in batches:
            doc_matches = [
                (matcher.count(folded), _length_norm(folded))
                for folded in batch["folded"].to_pylist()
            ]
            terms = pa.array(
                [[vocab[term] for term in counts] for counts, _ in doc_matches],
                pa.list_(pa.int32()),
            )
            values = [
                [count * length_norm for count in counts.values()]
                for counts, length_norm in doc_matches
            ]
            values = pa.array(values, pa.list_(pa.float64()))
            yield pa.record_batch(
                {"label": batch["label"], "terms": terms, "values": values}
            )

    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label_col, max_rows)
        sample = materialize(
            sample.mapInArrow(normalise_texts, "folded string, label int")
        )
        vocab = {
            term: index
            for index, term in enumerate(
                dict.fromkeys([*seed.weights, *_candidate_terms(sample)])
            )
        }
        matches = sample.mapInArrow(
            match_terms, "label int, terms array<int>, values array<double>"
        ).toArrow()
    if not vocab or len(matches["label"].unique()) < 2:
        return seed
    weights = np.array([seed.weights.get(term, 0.0) for term in vocab])
    bias = _fit_weights(matches, weights)
    return Lexicon(
        {term: weight for term, weight in zip(vocab, weights.tolist()) if weight},
        seed.exceptions,
        bias,
    )


def toxicity_column(text: Column | str, lexicon: Lexicon = Lexicon()) -> Column:
    """Return a struct of the toxicity ``score`` (0 to 1) and the sorted ``terms`` matched in the full text."""

    @F.arrow_udf("struct<score: double, terms: array<string>>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        for texts in batches:
            raw_scores, terms = [], []
            for folded in (fold(text.as_py()) for text in texts):
                counts = matcher.count(folded)
                raw_scores.append(
                    sum(lexicon.weights[term] * count for term, count in counts.items())
                    * _length_norm(folded)
                )
                terms.append(sorted(counts))
            scores = pa.array(_sigmoid(np.array(raw_scores, float) + lexicon.bias))
            yield pa.StructArray.from_arrays(
                [scores, pa.array(terms, pa.list_(pa.string()))], ["score", "terms"]
            )

    return score_texts(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``(doc_id, score, terms)`` for every row, in one pass without a shuffle.

    Null and empty texts get no terms and the minimum score. Duplicate rows and null ids are scored like any other row.
    Each text is loaded in full by a single task, however long it is. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", toxicity_column("text", lexicon).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns. Null and empty texts are kept."""
    return docs.filter(toxicity_column("text", lexicon)["score"] < threshold)
