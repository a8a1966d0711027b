"""Tokenize full texts with a ``tokenizers`` file, several times faster than encoding each text separately.

A byte-level BPE never merges across pre-tokens. Texts are therefore split at guaranteed pre-token boundaries, each
distinct piece is encoded once per task, and the token ids are reassembled. Other tokenizers receive the unsplit texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackterm.llm.texts import binary_array, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHED_PIECES = 1_000_000
_TEXTS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Byte-level BPE maps printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u4")
# UTF-8 lead bytes whose two-byte characters are all letters: extended Latin and most of Cyrillic.
_LETTER_LEAD_BYTES = bytes([*range(0xC4, 0xCB), 0xD0, 0xD1])
# The lead byte of Latin-1 letters, and the continuation bytes of the two symbols that share it.
_LATIN_LEAD = 0xC3
_LATIN_SIGNS = bytes([0x97, 0xB7])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _supports_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(token["content"].lstrip(" ").isalpha() for token in added_tokens)
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so extra threads would only add per-thread heap and cache overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.cuts_texts = _supports_splitting(config)
        self.pieces = pa.array([], pa.large_binary())
        self.piece_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.merge = self.tokenizer.model.tokenize
        self.opens_piece = _byte_mask((string.whitespace + string.punctuation).encode())
        for token in config["added_tokens"]:
            self.opens_piece[list(token["content"].encode()[1:])] = False

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``eos_id`` after each text, and the text offsets. Nulls are treated as empty."""
        if self.cuts_texts:
            data, offsets = utf8_bytes(texts)
            splits = self._cuts(data, offsets)
            encoded = self._look_up(binary_array(data, splits))
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        else:
            encoded = self._encode_any(texts.fill_null(""))
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries, punctuation after an alphanumeric, and whitespace after either."""
        candidates = (
            np.flatnonzero(
                np.frombuffer(
                    data.tobytes().translate(self.opens_piece.tobytes()), bool
                )[2:]
            )
            + 2
        )
        prev = data[candidates - 1]
        lead = data[candidates - 2]
        after_word = (
            _byte_mask((string.ascii_letters + string.digits).encode())[prev]
            | _byte_mask(_LETTER_LEAD_BYTES)[lead]
            | (lead == _LATIN_LEAD) & ~_byte_mask(_LATIN_SIGNS)[prev]
        )
        after_punct = (
            _byte_mask(string.punctuation.encode())[prev]
            & _byte_mask(string.whitespace.encode())[data[candidates]]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates[after_word | after_punct]] = True
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.dictionary_encode()
        slots = (
            pc.index_in(pieces.dictionary, value_set=self.pieces)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_word = pc.match_substring_regex(
            pieces.dictionary.cast(pa.large_string()), _SINGLE_WORD_PATTERN
        ).to_numpy(False)
        piece_chunks = [self.pieces]
        id_chunks = [self.piece_ids]
        for is_miss, encode in ((slots < 0) & is_word, self._encode_words), (
            (slots < 0) & ~is_word,
            self._encode_any,
        ):
            slots[is_miss] = sum(map(len, piece_chunks)) + np.arange(is_miss.sum())
            piece_chunks.append(pieces.dictionary.filter(is_miss))
            id_chunks.append(encode(piece_chunks[-1].cast(pa.large_string())))
        piece_ids = pa.concat_arrays(id_chunks)
        if len(self.pieces) < CACHED_PIECES:
            self.pieces, self.piece_ids = pa.concat_arrays(piece_chunks), piece_ids
        return piece_ids.take(slots[pieces.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single pre-tokens using only the byte-to-Unicode map and BPE merges, a third of the usual work."""
        data, offsets = utf8_bytes(words)
        chars, offsets, merge = (
            _BYTE_TO_UNICODE[data].tobytes().decode("utf-32-le"),
            offsets.tolist(),
            self.merge,
        )
        return pa.array(
            ([token.id for token in merge(chars[a:b])] for a, b in pairwise(offsets)),
            _TOKEN_IDS_TYPE,
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encoding.ids for batch in batches for encoding in encode(batch)),
            _TOKEN_IDS_TYPE,
        )
