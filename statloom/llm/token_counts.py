"""Incremental token counts, updated after edits without re-tokenizing whole documents.

Each document stores a segment tree over its pre-tokens in the ``char_sums`` and ``token_sums``
columns. A leaf covers a short run of chunks (see ``encoder``), and each node stores the character
and token counts of its subtree, so the root holds the document total. The leaves affected by an
edit are found by descending the character sums. A chunk boundary depends on the characters on both
sides, so all leaves within one character of the edit are re-encoded and their ancestors' sums are
updated. The trees can be persisted and edited any number of times.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import Columns, with_text_columns
from statloom.llm.encoder import EncodedBatch, SharedTokenizer
from statloom.llm.words import byte_to_char_offsets, sizes_to_offsets, concat_ranges

CHUNKS_PER_LEAF = 32

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


def build_token_trees(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each full ``text`` and add ``n_tokens``, ``char_sums`` and ``token_sums``.

    Existing columns with these names are overwritten. A null or empty text has no tokens. Each row
    is processed independently, regardless of its other columns.
    """
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_file)
    return with_text_columns(docs, partial(_build_trees, tokenizer), _TREE_SCHEMA)


def apply_edits(trees: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update its token count and segment tree.

    ``trees`` must come from ``build_token_trees`` or this function, using the same tokenizer. An
    edit replaces ``length`` code points at offset ``start`` of the original text with
    ``replacement``. The result drops ``edits`` and adds or overwrites the metrics ``n_edits`` and
    ``n_recoded_chars``.

    Edits are applied in ``start`` order, with ties in list order. Ranges that extend past the text
    or overlap an earlier edit are clipped. Null edits and edits with a null start are skipped. A
    null length is treated as 0 and a null replacement as empty. A null text is treated as empty,
    and stays null if it has no edits.
    """
    tokenizer = SharedTokenizer.read(trees.sparkSession, tokenizer_file)
    ddl = f"text string, {_TREE_SCHEMA}, n_edits long, n_recoded_chars long"
    input_cols = ("char_sums", "token_sums", F.col("edits").cast(EDITS_SCHEMA))
    return with_text_columns(
        trees, partial(_apply_edits_to_batch, tokenizer), ddl, *input_cols
    ).drop("edits")


@dataclass
class SegmentTree:
    """Sums in heap order: node ``n`` has children ``2n`` and ``2n + 1``; index 0 is unused."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from the given leaves, padded with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def n_leaves(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a character offset."""
        node = 1
        start = 0
        offset = max(0, min(offset, self.chars[1] - 1))
        while node < self.n_leaves:
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - self.n_leaves, start, start + self.chars[node]

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the leaves from ``first`` to ``last``, inclusive.

        If the leaf count is unchanged, only the ancestors' sums are updated. Otherwise the tree is
        rebuilt, which shifts the subsequent leaves.
        """
        low, high = self.n_leaves + first, self.n_leaves + last + 1
        if len(chars) != high - low:
            prefix = slice(self.n_leaves, low)
            used_end = (
                max(
                    (n for n in range(high, len(self.chars)) if self.chars[n]),
                    default=0,
                )
                + 1
            )
            self.chars = _build_sum_tree(
                self.chars[prefix] + chars + self.chars[high:used_end]
            )
            self.tokens = _build_sum_tree(
                self.tokens[prefix] + tokens + self.tokens[high:used_end]
            )
            return
        self.chars[low:high], self.tokens[low:high] = chars, tokens
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            for node in range(low, high):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits, covering ``start`` to ``end`` in the original text."""

    tree: SegmentTree
    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _build_trees(tokenizer: SharedTokenizer, texts: pa.Array) -> Columns:
    encoded = tokenizer.encoder().encode(texts)
    n_leaves = np.maximum(-(-np.diff(encoded.text_chunks) // CHUNKS_PER_LEAF), 1)
    return _tree_columns(
        [SegmentTree.over(*leaves) for leaves in _compute_leaf_sizes(encoded, n_leaves)]
    )


def _apply_edits_to_batch(
    tokenizer: SharedTokenizer,
    texts: pa.Array,
    chars: pa.Array,
    tokens: pa.Array,
    edits: pa.Array,
) -> Columns:
    trees = list(map(SegmentTree, _to_int_lists(chars), _to_int_lists(tokens)))
    new_texts, regions, region_texts = texts.to_pylist(), [], []
    n_edits, n_recoded = np.zeros((2, len(trees)), np.int64)
    for row, raw_edits in enumerate(edits.to_pylist()):
        text = new_texts[row] or ""
        if row_edits := list(_normalize_edits(raw_edits or [], len(text))):
            row_regions = _find_edited_regions(trees[row], row_edits)
            parts = [
                _splice_text(text, region.start, region.end, region.edits)
                for region in row_regions
            ]
            new_texts[row] = _splice_text(text, 0, len(text), row_edits)
            n_edits[row], n_recoded[row] = len(row_edits), sum(map(len, parts))
            regions += row_regions
            region_texts += parts

    encoded = tokenizer.encoder().encode(pa.array(region_texts, pa.string()))
    # A region keeps its leaf count unless its leaves would average over 2 * CHUNKS_PER_LEAF chunks.
    n_chunks = np.diff(encoded.text_chunks)
    n_old_leaves = np.array(
        [region.last - region.first + 1 for region in regions], np.int64
    )
    n_leaves = np.where(
        n_chunks > 2 * CHUNKS_PER_LEAF * n_old_leaves,
        -(-n_chunks // CHUNKS_PER_LEAF),
        n_old_leaves,
    )
    # Update right to left so that inserted leaves don't shift the remaining regions.
    for region, leaves in reversed(
        list(zip(regions, _compute_leaf_sizes(encoded, n_leaves)))
    ):
        region.tree.replace(region.first, region.last, *leaves)
    metrics = {"n_edits": n_edits, "n_recoded_chars": n_recoded}
    return {"text": new_texts, **_tree_columns(trees), **metrics}


def _normalize_edits(
    edits: list[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the edits as sorted, non-overlapping ``(start, end, replacement)`` tuples."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        yield start, end, edit["replacement"] or ""


def _find_edited_regions(
    tree: SegmentTree, edits: Sequence[tuple[int, int, str]]
) -> list[_EditRegion]:
    regions = []
    for edit in edits:
        (first, start, _), (last, _, end) = tree.leaf_at(edit[0] - 1), tree.leaf_at(
            edit[1]
        )
        if regions and first <= regions[-1].last:
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_EditRegion(tree, first, last, start, end, [edit]))
    return regions


def _splice_text(
    text: str, start: int, end: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _compute_leaf_sizes(
    encoded: EncodedBatch, n_leaves: np.ndarray
) -> Iterator[tuple[list[int], list[int]]]:
    """Split each text's chunks evenly into leaves and return their character and token counts."""
    text_idx = np.repeat(np.arange(len(n_leaves)), n_leaves)
    scaled_offsets = (
        concat_ranges(np.zeros_like(n_leaves), n_leaves)
        * np.diff(encoded.text_chunks)[text_idx]
    )
    first_chunks = encoded.text_chunks[text_idx] + scaled_offsets // n_leaves[text_idx]
    bounds = np.append(first_chunks, encoded.text_chunks[-1])
    chars = np.diff(
        byte_to_char_offsets(encoded.data, encoded.chunk_bytes[bounds])
    ).tolist()
    tokens = np.diff(encoded.chunk_ids[bounds]).tolist()
    offsets = sizes_to_offsets(n_leaves).tolist()
    return ((chars[a:b], tokens[a:b]) for a, b in zip(offsets, offsets[1:]))


def _build_sum_tree(leaves: list[int]) -> list[int]:
    level = leaves + [0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
    heap = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        heap = level + heap
    return [0, *heap]


def _to_int_lists(list_array: pa.Array) -> list[list[int]]:
    values = list_array.flatten().to_numpy().tolist()
    offsets = sizes_to_offsets(list_array.value_lengths().to_numpy()).tolist()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _tree_columns(trees: Sequence[SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
