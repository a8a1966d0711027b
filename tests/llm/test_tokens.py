"""Tests that token ids, packed sequences and token files exactly match the tokenizer's output for each full text."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_documents,
    generate_prose,
    reference_token_ids,
    get_tokenizer_path,
)
from trackterm.llm import queries, tokenization
from trackterm.llm.packing import (
    attention_cost,
    assign_to_sequences,
    pack_documents,
    build_padded_sequences,
)
from trackterm.llm.token_files import (
    StorageLayout,
    read_shards,
    read_token_files,
    read_token_range,
    write_token_files,
)
from trackterm.llm.tokenization import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *"ab Z9 .,'\n\t-é×ßж漢  \u0085\x1ć",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "<|",
]
PARQUET_ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}
TEXTS = st.lists(
    st.none()
    | st.text(max_size=8)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


@cache
def encoder(name: str = DEFAULT_TOKENIZER) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text())


def encode_to_lists(texts: list, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    reference_encodings = encoder().tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert encode_to_lists(texts) == [
        [*encoding.ids, 7] for encoding in reference_encodings
    ]


def test_ids_match_reference_with_full_cache_and_other_tokenizers(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHED_PIECES", 0)
    texts = [generate_prose(50, 1), None, "Two  Spaces"]
    for name in (DEFAULT_TOKENIZER, "word_bpe_49k.json"):
        assert encode_to_lists(texts, name) == reference_token_ids(texts, 7, name)


@given(st.lists(st.integers(0, 50)), st.integers(1, 16))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    assignments = assign_to_sequences(lengths, capacity, 8)
    tokens = [
        (doc, start + i)
        for doc, start, length, _, _ in assignments
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]
    sequence_lengths = Counter()
    for _, _, length, sequence, offset in assignments:
        assert offset == sequence_lengths[sequence] and offset + length <= capacity
        sequence_lengths[sequence] += length
    assert len(sequence_lengths) == -(sum(lengths) // -capacity)


@given(st.lists(st.integers(1, 40), max_size=25), st.integers(1, 16))
def test_sequence_assignment_matches_linear_scan_reference(lengths, capacity):
    pending = [(length, document, 0) for document, length in enumerate(lengths)]
    expected = []
    used, costs = ([0] * -(sum(lengths) // -capacity) for _ in range(2))
    while pending:
        length, document, start = piece = max(
            pending, key=lambda piece: (piece[0], -piece[1])
        )
        pending.remove(piece)
        best = min(
            range(len(used)),
            key=lambda n: (max(used[n] + length, capacity), costs[n], n),
        )
        n_packed = min(length, capacity - used[best])
        expected.append((document, start, n_packed, best, used[best]))
        used[best], costs[best] = used[best] + n_packed, costs[best] + attention_cost(
            n_packed, 8
        )
        pending += [(length - n_packed, document, start + n_packed)] * (
            n_packed < length
        )
    assert assign_to_sequences(lengths, capacity, 8) == expected


def test_assignment_prefers_lowest_cost_over_fewest_tokens():
    # With sequences [6] and [4, 3], the second has more tokens but a lower attention cost.
    assert [
        sequence for *_, sequence, _ in assign_to_sequences([6, 4, 3, 2], 10, 0.1)
    ] == [0, 1, 1, 1]


def test_balances_attention_cost_better_than_sequential_packing():
    rng = random.Random(0)
    lengths = [rng.choice([32, 64, 128, 256, 512, 1024]) for _ in range(600)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for _, _, length, sequence, _ in assign_to_sequences(lengths, 2048, 1024):
        balanced_costs[sequence] += attention_cost(length, 1024)
    for length, end in zip(sorted(lengths)[::-1], accumulate(sorted(lengths)[::-1])):
        sequential_costs[(end - 1) // 2048] += attention_cost(length, 1024)
    assert np.std(list(balanced_costs.values())) < 0.3 * np.std(
        list(sequential_costs.values())
    )


def test_packing_preserves_all_token_ids_of_edge_case_documents(spark):
    rows = make_edge_case_documents() + [
        (10 + n, generate_prose(n, n)) for n in range(60)
    ]
    pieces = pack_documents(
        make_docs_df(spark, rows).repartition(3, "doc_id"),
        sequence_length=96,
        pool_tokens=500,
    )
    piece_rows = pieces.collect()
    expected = dict(
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids([text for _, text in rows], 1),
        )
    )
    covered = Counter(
        (p.doc_id, p.start + i) for p in piece_rows for i in range(p.length)
    )
    assert covered == Counter(
        (doc_id, position)
        for doc_id, _ in rows
        for position in range(len(expected[doc_id]))
    )

    sequences = defaultdict(list)
    for piece in sorted(piece_rows, key=lambda piece: piece.offset):
        ids = expected[piece.doc_id]
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids) and piece.offset == len(
            sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id] += ids[piece.start : piece.start + piece.length]
    for row in build_padded_sequences(pieces, 96, pad_id=50_256).collect():
        ids = sequences[row.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [50_256] * (96 - len(ids))
        assert (
            np.frombuffer(row.ids, "<u4").tolist() == ids + padding and len(ids) <= 96
        )


def test_power_of_two_length_sequence_is_not_padded(spark):
    (row,) = build_padded_sequences(
        pack_documents(make_docs_df(spark, [(1, "one two three")]))
    ).collect()
    assert (row.n_tokens, len(row.ids), row.borders) == (4, 16, [0])


@pytest.mark.parametrize(("encoding", "stored_as"), PARQUET_ENCODINGS.items())
def test_token_files_round_trip_with_requested_layout(
    spark, tmp_path, encoding, stored_as
):
    rows = make_edge_case_documents() + [
        (500 - n, generate_prose(200, n % 20)) for n in range(400)
    ]
    layout = StorageLayout(encoding, row_group_bytes=50_000, page_rows=16)
    write_token_files(make_docs_df(spark, rows), str(tmp_path), layout=layout)

    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    ids = reference_token_ids([text for _, text in rows], 0)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)

    files = [
        pq.ParquetFile(path).metadata
        for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    row_groups = [
        file.row_group(index) for file in files for index in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) == read_shards(spark, str(tmp_path)).count()
    assert stored_as in row_groups[-1].column(4).encodings
    assert all(
        group.column(4).has_offset_index and group.column(0).has_column_index
        for group in row_groups
    )


def test_token_files_support_range_reads_predicate_pushdown_and_column_pruning(
    spark, tmp_path
):
    rows = [(n, generate_prose(40, n)) for n in range(50)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(make_docs_df(spark, rows), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stream = [
        token
        for ids in reference_token_ids([text for _, text in rows], 0)
        for token in ids
    ]
    for start, end in (
        (0, 1),
        (700, 3000),
        (len(stream) - 5, len(stream) + 9),
        (9, 9),
        (10**9, 10**9 + 1),
    ):
        parts = sorted(rows_of(read_token_range(spark, str(tmp_path), start, end)))
        assert [token for *_, ids in parts for token in ids] == stream[start:end]

    lengths = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 7")
        .select("start", "n_tokens")
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        lengths._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(doc_id,7)" in plan and "token_ids:" not in plan


def test_empty_input_yields_no_pieces_and_empty_dataset(spark, tmp_path):
    write_token_files(make_docs_df(spark, []), str(tmp_path))
    assert (
        pack_documents(make_docs_df(spark, [])).count()
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )


def test_query_checksums_match_reference_token_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = sorted(rows_of(queries.documents(spark, data_dir).select("doc_id", "text")))
    ids = dict(
        zip(
            (doc_id for doc_id, _ in docs),
            reference_token_ids([text for _, text in docs], 0),
        )
    )
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
    assert_rows(queries.stored_token_ids(spark, data_dir), expected)

    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        p.ids_crc32 == checksum([*ids[p.doc_id][:-1], 1][p.start : p.start + p.length])
        for p in pieces
    )
    total_capacity = 2048 * len({p.sequence_id for p in pieces})
    assert (
        0.98 * total_capacity
        < sum(p.length for p in pieces)
        == sum(map(len, ids.values()))
    )
