"""Tests for the corpus pipeline, where each stage reads the previous stage's output. The toxic text is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    make_edge_case_documents,
    generate_prose,
    table,
    reference_token_ids,
)
from trackterm.llm import mixing, topics
from trackterm.workspace import materialize

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def test_each_stage_drops_only_expected_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    corpus_rows = rows_of(
        spark.read.parquet(f"{data_dir}/documents.parquet").select(*COLUMNS)
    )
    clean_row = max(
        (row for row in corpus_rows if row[0] < 100 and "!" not in row[1]),
        key=lambda row: len(set(row[1].split())),
    )
    injected_rows = [
        (
            5001,
            f"{generate_prose(60, 1)} you pathetic m0r0n, you worthless idiot",
            "en",
            "web",
        ),
        (5002, "BUY!! NOW!! " * 80, "en", "web"),
        (5003, f"{clean_row[1]} the end", None, None),
    ]
    edge_case_rows = [
        (doc_id and 6000 + doc_id, text, None, "odd")
        for doc_id, text in make_edge_case_documents()
    ]
    docs = table(spark, corpus_rows + injected_rows + edge_case_rows, **COLUMNS)

    output_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        output_ids.append({doc_id for (doc_id,) in rows_of(docs.select("doc_id"))})
    assert [sorted(ids & {5001, 5002, 5003}) for ids in output_ids] == [
        [5002, 5003],
        [5003],
        [],
        [],
    ]
    assert (
        output_ids[0] > output_ids[1] > output_ids[2] > output_ids[3]
        and {None, 6001, 6002, 6004, 6006} <= output_ids[0]
    )
    labels = rows_of(spark.read.parquet(f"{data_dir}/labels.parquet"))
    assert {
        doc_id for doc_id, quality, toxic in labels if quality and not toxic
    } <= output_ids[1]

    pieces = corpus_pipeline.pack(spark, docs, data_dir)
    texts = [text for (text,) in rows_of(docs.select("text"))]
    assert sum(length for (length,) in rows_of(pieces.select("length"))) == sum(
        map(len, reference_token_ids(texts, 1))
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, data_root):
    rows = [(*row, None, None) for row in make_edge_case_documents()]
    data_dir = f"{data_root}/sf0.001"
    docs = table(spark, rows, **COLUMNS)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert (
            Counter()
            < Counter(rows_of(stage(spark, docs, data_dir)))
            <= Counter(rows_of(docs))
        )
    lengths = rows_of(
        corpus_pipeline.pack(spark, docs, data_dir)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert_rows(
        lengths,
        [
            (row[0], len(ids))
            for row, ids in zip(rows, reference_token_ids([row[1] for row in rows], 1))
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_pipeline_runs_end_to_end_on_empty_or_null_input(spark, tmp_path, rows):
    table(spark, rows, **COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(spark, [], doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids_crc32" in pieces.columns and pieces.count() <= len(rows)


def test_mixing_stage_fits_topics_on_all_documents(spark, monkeypatch):
    row_counts, refit = [], topics._refit

    def refit_spy(labelled_df, names):
        row_counts.append(labelled_df.count())
        return refit(labelled_df, names)

    monkeypatch.setattr(topics, "_refit", refit_spy)
    docs = table(
        spark,
        [(n, f"term{n % 2} word{n % 2}", "en", "web") for n in range(5000)],
        **COLUMNS,
    )
    assert 2300 < corpus_pipeline.mix_sources(spark, docs, "").count() < 2700
    assert row_counts == [5000] * topics.PASSES


def test_mixing_stage_topics_are_independent_of_doc_ids(spark, monkeypatch):
    models = []

    def learn_topics_spy(docs):
        models.append(topics.learn_topics(docs))
        return models[-1]

    monkeypatch.setattr(mixing, "learn_topics", learn_topics_spy)
    texts = [generate_prose(40, seed) for seed in range(600)]
    for first_id in (0, 10_000):
        docs = table(
            spark,
            [(first_id + n, text, "en", "web") for n, text in enumerate(texts)],
            **COLUMNS,
        )
        corpus_pipeline.mix_sources(spark, docs, "")
    assert models[0] == models[1] and len(set(models[0].votes)) > 2
