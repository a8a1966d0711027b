"""Pack documents into training sequences of equal length and similar attention cost.

With attention masked at document boundaries, a chunk of ``n`` tokens costs ``n`` in the dense layers and a multiple of
``n * n`` in attention. Sequences of equal length can thus differ widely in cost, and a training step waits for the
most expensive one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.llm.texts import slice_batches
from trackterm.llm.tokenization import Encoder, broadcast_tokenizer

SEQUENCE_LENGTH = 2048
# The chunk length at which attention costs as much as the dense layers: about six times the model's hidden size.
BREAK_EVEN_LENGTH = 6 * 1024
POOL_TOKENS = 4_000_000
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_BATCH = 512
_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


def attention_cost(length, break_even: float = BREAK_EVEN_LENGTH):
    return length + length * length / break_even


def assign_to_sequences(
    lengths: Iterable[int], capacity: int, break_even: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the fewest sequences, returning ``(document, start, length, sequence, offset)`` tuples.

    Chunks are assigned longest first to the lowest-cost sequence with enough space. A chunk that fits nowhere, such
    as a document longer than a sequence, is split to fill the largest gap, and its remainder is requeued.
    """
    pending = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    n_sequences = -(sum(length for length, _, _ in pending) // capacity)
    cost_heap: list[tuple[float, int, int]] = []
    space_heap = [(-capacity, 0.0, sequence) for sequence in range(n_sequences)]
    assignments = []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        length = -neg_size
        # Lengths are non-increasing, so a sequence stays eligible until it is assigned a chunk.
        while space_heap and -space_heap[0][0] >= length:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_size))
        if cost_heap:
            cost, sequence, free_space = heapq.heappop(cost_heap)
        else:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_size
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        assignments.append((doc_idx, start, length, sequence, capacity - free_space))
        if free_space > length:
            heapq.heappush(
                space_heap,
                (
                    length - free_space,
                    cost + attention_cost(length, break_even),
                    sequence,
                ),
            )
    return assignments


@dataclass
class _PackingBuffer:
    """Buffer of tokenized documents awaiting packing, along with the next available sequence id."""

    next_sequence: int
    doc_ids: list[int | None] = field(default_factory=list)
    documents: list[np.ndarray] = field(default_factory=list)
    tokens: int = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids.to_pylist()
        self.documents += np.split(token_ids.astype(TOKEN_ID_DTYPE), offsets[1:-1])
        self.tokens += len(token_ids)

    def drain(self, capacity: int, break_even: float) -> Iterator[pa.RecordBatch]:
        """Flush chunks in sequence and offset order, using small batches to avoid a full copy of the token ids."""
        chunks = sorted(
            assign_to_sequences(map(len, self.documents), capacity, break_even),
            key=lambda chunk: chunk[3:],
        )
        for i in range(0, len(chunks), _CHUNKS_PER_BATCH):
            doc_indices, start, length, sequence, offset = np.array(
                chunks[i : i + _CHUNKS_PER_BATCH]
            ).T
            source_docs = [self.documents[idx] for idx in doc_indices]
            token_ids = [
                doc[begin:end].tobytes()
                for doc, begin, end in zip(source_docs, start, start + length)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [self.doc_ids[idx] for idx in doc_indices], pa.int64()
                    ),
                    "start": start,
                    "length": length,
                    "doc_tokens": list(map(len, source_docs)),
                    "sequence_id": self.next_sequence + sequence,
                    "offset": offset,
                    "cost": attention_cost(length, break_even),
                    "ids": pa.array(token_ids, pa.binary()),
                }
            )
        self.next_sequence += math.ceil(self.tokens / capacity)
        self.doc_ids, self.documents, self.tokens = [], [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    break_even: float = BREAK_EVEN_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into one row per chunk: ``doc_id, start, length, doc_tokens, sequence_id, offset, cost, ids``.

    A document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one chunk.
    ``start`` is the chunk's position in its document and ``offset`` its position in its sequence. ``ids`` holds
    little-endian 32-bit integers.

    Each task tokenizes its rows and packs them in buffers of about ``pool_tokens``, so there is no shuffle and each
    buffer needs less than one sequence of padding. Rows are sorted first so that task retries produce the same
    chunks. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``eos_id``. Every row counts as a document, including duplicates and rows
    with a null ``doc_id``. Ties in length are broken by the smaller id. Empty input returns no chunks.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        buffer = _PackingBuffer(next_sequence=TaskContext.get().partitionId() << 32)
        for batch in slice_batches(batches):
            buffer.add(batch["doc_id"], *encoder.encode(batch["text"], eos_id))
            if buffer.tokens >= pool_tokens:
                yield from buffer.drain(sequence_length, break_even)
        yield from buffer.drain(sequence_length, break_even)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _CHUNKS_SCHEMA
    )


def build_padded_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Merge :func:`pack_documents` chunks into one row per sequence: ``sequence_id, n_tokens, cost, borders, ids``.

    ``borders`` holds the chunk offsets for the attention mask. A sequence is padded to ``sequence_length`` unless its
    length is a power of two, which kernels accept without padding.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        "cost",
        F.col("pieces.offset").alias("borders"),
        F.rpad(
            token_ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )
