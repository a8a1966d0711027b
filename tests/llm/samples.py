"""Sample data and reference implementations for tests. All texts and vectors are synthetic."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackterm.llm.tokenization import DEFAULT_TOKENIZER

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score terms row tokens probability set_key category_0 count start ids matches copies rank cluster".split()
STOP_WORDS = "the of and to in is it as on by".split()


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], eos_token_id: int, name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    )
    return [
        rng.choice(STOP_WORDS) if rng.random() < 0.3 else word for word in random_words
    ]


def generate_prose(word_count: int, seed: int) -> str:
    words = generate_words(word_count, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Build a DataFrame from ``rows``, adding an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    values = list(zip(*rows)) or [[]] * len(columns)
    df = spark.createDataFrame(
        pa.table(list(map(pa.array, values, columns.values())), list(columns))
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_gaussian_vectors(rows: int, dimensions: int, seed: int = 0) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .standard_normal((rows, dimensions))
        .astype(np.float32)
    )


def exact_neighbours(
    points: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` rows per query by brute-force inner product search.

    The query vector itself is excluded. Scores use integer arithmetic for integer input and doubles otherwise.
    """
    points = points if points.dtype.kind == "i" else points.astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null and blank text, a null id, duplicates, tied lengths, unusual characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "a row without an id"),
        (4, "the same row twice"),
        (4, "the same row twice"),
        (5, "Ünïcödé × 漢字 🙂 it's\r\n\n  spaced <|endoftext|> out  "),
        (6, generate_prose(30_000, 6)),
    ]


def make_invalid_vectors(first_id: int, dimensions: int) -> list[tuple]:
    padding = [1.0] * (dimensions - 1)
    vectors = [
        None,
        [],
        [0.0] * dimensions,
        [None, *padding],
        [float("nan"), *padding],
        [float("inf"), *padding],
        padding,
    ]
    return list(enumerate(vectors, first_id))


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
