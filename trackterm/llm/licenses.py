"""Detect license notices anywhere in long texts using MinHash LSH over sliding windows.

Templates are grouped by length. Each group has its own sliding window, with a stride small enough that any notice fits
entirely inside one window. That window has a known minimum Jaccard similarity to its template, which determines the
number of bands needed for the requested miss probability. Each candidate template is then verified by its exact
containment: the fraction of its shingles found in the window. Shingles that identify the version must all be present.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.llm.license_notices import NOTICES
from trackterm.llm.texts import (
    SPLIT_ON_PUNCTUATION,
    slice_batches,
    split_words,
    utf8_bytes,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
BAND_ROWS = 2
# Inserted words, such as names and years, may make a notice longer than its template by up to this factor.
MAX_SPAN_RATIO = 1.25
_FILTER_BITS = 22
_VERSIONED_ID_PATTERN = re.compile(r".*-\d+\.\d+")

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of LSH bands that achieves ``miss_probability`` at the given Jaccard similarity."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FILTER_BITS)).astype(np.int32)


@dataclass(frozen=True)
class LicenseTemplate:
    license: str
    shingles: np.ndarray
    required: np.ndarray


class BandIndex:
    """MinHash LSH index of the templates whose notices span at most ``span`` shingles."""

    def __init__(
        self,
        templates: list[LicenseTemplate],
        span: int,
        min_containment: float,
        miss_probability: float,
    ):
        self.templates = templates
        self.step = max(1, span // 2)
        self.width = span + self.step
        min_size = min(len(template.shingles) for template in templates)
        min_overlap = min_containment * min_size
        self.bands = bands_needed(
            min_overlap / (self.width + min_size - min_overlap), miss_probability
        )
        self.multipliers = (
            np.random.default_rng(span).integers(
                2**64, size=self.bands * BAND_ROWS, dtype=np.uint64
            )
            | 1
        )
        self.by_key: dict[int, list[int]] = {}
        for idx, template in enumerate(templates):
            for key in self.band_keys(template.shingles).tolist():
                self.by_key.setdefault(key, []).append(idx)
        self.slots = np.concatenate(
            [_filter_slots(template.shingles) for template in templates]
        )

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        return (
            (shingles[:, None] * self.multipliers)
            .min(axis=0)
            .reshape(self.bands, BAND_ROWS)
            .sum(axis=1)
        )

    def windows_over(self, positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of all windows that contain any of ``positions``."""
        starts = (
            positions[:, None] // self.step
            - np.arange(math.ceil(self.width / self.step))
        ) * self.step
        return np.unique(
            starts[(starts >= 0) & (starts + self.width > positions[:, None])]
        )

    def retrieve(self, window: np.ndarray) -> list[LicenseTemplate]:
        matched_keys = self.by_key.keys() & self.band_keys(window).tolist()
        return [
            self.templates[idx]
            for idx in {idx for key in matched_keys for idx in self.by_key[key]}
        ]


class LicenseScanner:
    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        min_containment: float,
        miss_probability: float,
    ):
        self.min_containment = min_containment
        texts = pa.array([text for _, text in notices], pa.string())
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        is_number = np.isin(utf8_bytes(texts)[0][words.starts], list(b"0123456789"))
        if np.diff(words.bounds).min(initial=SHINGLE_WORDS) < SHINGLE_WORDS:
            raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
        shingles, bounds = words.shingles(SHINGLE_WORDS)
        by_span: dict[int, list[LicenseTemplate]] = {}
        for (license_id, _), start, end, word_end in zip(
            notices, bounds, bounds[1:], words.bounds[1:]
        ):
            notice_shingles, span = shingles[start:end], 2 ** math.ceil(
                math.log2(MAX_SPAN_RATIO * (end - start))
            )
            version_mask = is_number[word_end - len(notice_shingles) : word_end] & bool(
                _VERSIONED_ID_PATTERN.match(license_id)
            )
            by_span.setdefault(span, []).append(
                LicenseTemplate(
                    license_id,
                    np.unique(notice_shingles),
                    notice_shingles[version_mask],
                )
            )
        self.indexes = [
            BandIndex(group, span, min_containment, miss_probability)
            for span, group in by_span.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matches for each text. Windows with no template shingle cannot collide, so they skip MinHash."""
        data, byte_bounds = utf8_bytes(texts)
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        shingles, bounds = words.shingles(SHINGLE_WORDS)
        slots = _filter_slots(shingles)
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        for index in self.indexes:
            prefilter[index.slots] = True
        hit_positions = np.flatnonzero(prefilter[slots])

        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        rows, hit_offsets = np.unique(
            np.searchsorted(bounds, hit_positions, side="right") - 1, return_index=True
        )
        for row, row_hits in zip(rows, np.split(hit_positions, hit_offsets[1:])):
            row_matches = self._scan_text(
                shingles[bounds[row] : bounds[row + 1]],
                row_hits - bounds[row],
                slots[row_hits],
            )
            if row_matches:
                char_counts = np.cumsum(
                    data[byte_bounds[row] : byte_bounds[row + 1]] & 0xC0 != 0x80
                )
            for first, last, license_id, containment in row_matches:
                start = words.starts[words.bounds[row] + first] - byte_bounds[row]
                end = (
                    words.ends[words.bounds[row] + last + SHINGLE_WORDS - 1]
                    - byte_bounds[row]
                )
                span = {"start": char_counts[start] - 1, "end": char_counts[end - 1]}
                matches[row].append(
                    {"license": license_id, "containment": containment, **span}
                )
        return matches

    def _scan_text(
        self, shingles: np.ndarray, hit_positions: np.ndarray, slots: np.ndarray
    ) -> list[tuple]:
        verified = set()
        for index in self.indexes:
            for start in index.windows_over(
                hit_positions[np.isin(slots, index.slots)]
            ).tolist():
                window = shingles[start : start + index.width]
                for template in index.retrieve(window):
                    overlap, offsets, _ = np.intersect1d(
                        window, template.shingles, return_indices=True
                    )
                    containment = len(overlap) / len(template.shingles)
                    if (
                        containment >= self.min_containment
                        and np.isin(template.required, overlap).all()
                    ):
                        first = start + int(offsets.min())
                        last = start + int(offsets.max())
                        cost = len(template.shingles) - 2 * len(overlap)
                        verified.add(
                            (cost, last - first, first, template.license, containment)
                        )

        # Among overlapping matches, keep the one with the lowest cost (missing minus matched shingles).
        covered = np.zeros(len(shingles), bool)
        selected = []
        for _, length, first, license_id, containment in sorted(verified):
            if not covered[first : first + length + 1].any():
                covered[first : first + length + 1] = True
                selected.append((first, first + length, license_id, containment))
        return sorted(selected)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return ``(doc_id, licenses, matches)`` for every row, scanning full texts in one pass without a shuffle.

    Each match has a ``license``, a ``containment`` score and a zero-based character range ``[start, end)``. Matching
    ignores case, punctuation and line breaks. A containment below 1 means the wording differs, though the version must
    still match. Ties are broken by shortest span, then earliest position, then alphabetical order.

    Null and empty texts have no matches. Duplicate rows and null ids are scanned like any other row. Each text is
    loaded in full by a single task, however long it is. Empty input returns no rows.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment must lie in (0, 1] and miss_probability in (0, 1)"
        )
    scanner = LicenseScanner(notices, min_containment, miss_probability)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matches = pa.array(scanner.scan(batch["text"]), pa.list_(_MATCH_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_partition, f"doc_id long, matches {_MATCHES_SCHEMA}"
    )
    return scanned.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
