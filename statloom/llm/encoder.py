"""Batch encoding of texts into token ids with a byte-level BPE tokenizer.

The tokenizer first splits a text into pre-tokens and never merges across them. Whitespace after a
non-whitespace character always starts a pre-token, as does a period or comma after a letter. The
text between two such boundaries, a *chunk*, is usually one word with its leading space, and its
token ids don't depend on context. Most chunks repeat, so each worker caches their ids and calls the
tokenizer only on a cache miss.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from statloom.llm.batches import as_binary
from statloom.llm.words import (
    byte_lookup_table,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Per-worker cache size: 64 MiB of hash table slots, plus a buffer of this many token ids.
_SLOT_BITS = 22
_REMEMBERED_IDS = 1 << 24

_LETTERS = byte_lookup_table(string.ascii_letters)
# A run of Latin letters with an optional leading space is a single pre-token.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps printable bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]


@dataclass(frozen=True)
class EncodedBatch:
    """The chunks and token ids of a batch of texts. All offsets are relative to the whole batch."""

    data: np.ndarray
    ids: np.ndarray
    chunk_bytes: np.ndarray
    """Start offset of each chunk in ``data``, followed by the final end offset."""
    chunk_ids: np.ndarray
    """Start offset of each chunk in ``ids``, followed by the final end offset."""
    text_chunks: np.ndarray
    """Index of each text's first chunk, followed by the total number of chunks."""

    @property
    def text_ids(self) -> np.ndarray:
        """Start offset of each text in ``ids``, followed by the final end offset."""
        return self.chunk_ids[self.text_chunks]


class Encoder:
    """A bounded-memory, cached version of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.n_ids = self._tokenizer.get_vocab_size()
        tokens = map(self._tokenizer.id_to_token, range(self.n_ids))
        self._bytes_of = np.fromiter(map(len, tokens), np.int64)
        self._forget(_REMEMBERED_IDS)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts without truncation. Nulls are treated as empty strings."""
        data, text_offsets = to_utf8_buffers(texts)
        bounds = _chunk_bounds(data, text_offsets)
        if self._used + len(data) > len(self._ids):
            self._forget(max(_REMEMBERED_IDS, len(data)))

        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            new_entries = self._learn(
                as_binary(data, bounds).take(unique_misses),
                np.diff(bounds)[unique_misses],
            )
            new_entries["hash"] = hashes[unique_misses]
            self._slots[slots[unique_misses]], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )

        sizes = entries["size"].astype(np.int64)
        ids = self._ids.take(concat_ranges(entries["start"].astype(np.int64), sizes))
        return EncodedBatch(
            data,
            ids,
            bounds,
            sizes_to_offsets(sizes),
            np.searchsorted(bounds, text_offsets),
        )

    def _learn(self, chunks: pa.Array, n_bytes: np.ndarray) -> np.ndarray:
        texts = chunks.cast(pa.large_string()).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, texts)), self._ids.dtype
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._bytes_of[ids]), sizes_to_offsets(n_bytes)
        )

        entries = np.empty(len(texts), self._slots.dtype)
        entries["start"], entries["size"] = self._used + offsets[:-1], np.diff(offsets)
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _ids_of(self, chunk: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(chunk):
            pre_token = chunk.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._model.tokenize(pre_token)]
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def _forget(self, capacity: int) -> None:
        self._slots = np.zeros(
            1 << _SLOT_BITS, [("hash", "u8"), ("start", "u4"), ("size", "u4")]
        )
        self._ids, self._used = np.empty(capacity, np.min_scalar_type(self.n_ids)), 0


@dataclass(frozen=True)
class _TokenizerDefinition:
    text: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.text)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer definition, so executors don't need a local copy of the file."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, file: str | None = None) -> "SharedTokenizer":
        """Read and broadcast a ``tokenizers`` JSON file.

        Defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
        """
        return cls(
            spark.sparkContext.broadcast(
                _TokenizerDefinition(read_tokenizer_definition(file))
            )
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached until it runs a task without the broadcast."""
        return self.definition.value.encoder


def read_tokenizer_definition(file: str | None = None) -> str:
    """Read a tokenizer file and validate that it can encode chunks independently."""
    if file is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}")
    path = (
        Path(file)
        if file
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_standard_splitting = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_standard_splitting
        or config.get("normalizer")
    ):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    for token in config.get("added_tokens", []):
        is_marker = re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"], re.ASCII)
        if token["lstrip"] or token["rstrip"] or not is_marker:
            raise ValueError(
                f"The added token {token['content']!r} isn't a plain marker"
            )
    return definition


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    These are the text boundaries, spaces and newlines known to follow non-whitespace, and periods
    and commas that follow a letter.
    """
    space_offsets = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    two_back = data[np.maximum(space_offsets - 2, 0)]
    three_back = data[np.maximum(space_offsets - 3, 0)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_offsets[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_offsets[_LETTERS[data[punct_offsets - 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
