"""Test word splitting, hashing, packet serialization and tokenization without Spark."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import encoder
from statloom.llm.batches import SLICE_BYTES, iter_slices
from statloom.llm.packets import pack, unpack
from statloom.llm.words import RollingHash, Words, find_duplicate_keys
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids, words_of

TEXT_FRAGMENTS = [
    *"ab1.'s é😀\0\t\n\r\x1f\x85\xa0\u1680\u2003\u3000の",
    " ",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def fast_encoder():
    return encoder.Encoder(encoder.read_tokenizer_definition())


def ids_by_text(encoded):
    return [part.tolist() for part in np.split(encoded.ids, encoded.text_ids[1:])[:-1]]


@given(TEXTS_STRATEGY, st.integers(1, 3))
@settings(deadline=None)
def test_window_hashes_match_iff_words_are_equal(texts, width):
    texts = texts + EDGE_CASE_TEXTS
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.lengths.tolist() == [
        len(word) for doc_words in expected for word in doc_words
    ]
    windows = [
        tuple(doc_words[n : n + width])
        for doc_words in expected
        for n in range(len(doc_words) - width + 1)
    ]
    hashes = RollingHash(words.hashes).at(words.window_starts(width), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 9)))
@settings(deadline=None)
def test_distinguishes_duplicates_from_first_occurrences(keys):
    has_duplicates, seen_before = find_duplicate_keys(np.array(keys, np.uint64))
    assert has_duplicates.tolist() == [keys.count(key) > 1 for key in keys]
    assert seen_before.tolist() == [key in keys[:n] for n, key in enumerate(keys)]


@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(0, 1), st.integers(0, 2**64 - 1))
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trips_entries_and_routing_keys(rows):
    dtypes = ["i4", "i4", "u8"]
    columns = [
        np.array([row[n] for row in rows], dtype) for n, dtype in enumerate(dtypes)
    ]
    assert list(zip(*unpack(pack(*columns), np.dtype("u8")))) == rows


def test_slices_cover_all_rows_and_stay_small():
    texts = pa.array(["x" * 1000] * 3000 + ["x" * 3 * SLICE_BYTES] + [None] * 9000)
    slices = list(iter_slices(texts))
    assert [
        n for row_slice in slices for n in range(row_slice.start, row_slice.stop)
    ] == list(range(len(texts)))
    assert len(slices) >= 6


@given(texts=TEXTS_STRATEGY | st.lists(st.text(max_size=30), max_size=4))
@settings(deadline=None, max_examples=500)
def test_chunked_encoding_matches_reference_tokenizer(fast_encoder, texts):
    encoded = fast_encoder.encode(pa.array(texts, pa.string()))
    assert ids_by_text(encoded) == list(map(token_ids, texts))


def test_latin_character_encoding_matches_reference_tokenizer(fast_encoder):
    texts = [f"{char} a{char}b, {char}. x" for char in map(chr, range(0x300))]
    assert ids_by_text(fast_encoder.encode(pa.array(texts))) == list(
        map(token_ids, texts)
    )


def test_token_ids_remain_correct_on_cache_overflow(monkeypatch):
    monkeypatch.setattr(encoder, "_SLOT_BITS", 3)
    monkeypatch.setattr(encoder, "_REMEMBERED_IDS", 300)
    small_cache_encoder = encoder.Encoder(encoder.read_tokenizer_definition())
    for text in EDGE_CASE_TEXTS * 3:
        assert ids_by_text(
            small_cache_encoder.encode(pa.array([text], pa.string()))
        ) == [token_ids(text)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        encoder.read_tokenizer_definition(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
