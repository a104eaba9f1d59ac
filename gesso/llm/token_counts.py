"""Incremental token counting that handles edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and every node stores the code
point and token counts of its subtree. An edit locates the affected leaves by code point offset, re-encodes
only those, and updates their ancestors. The root holds the document's token count.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, make_valid_utf8, struct

from gesso.llm.arrays import lengths_to_offsets, text_batch_slices
from gesso.llm.columns import text_or_empty
from gesso.llm.vocabulary import Vocabulary

_TREE_SCHEMA = "doc_id long, text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>"
_LEAF_WORDS = 16
_WORD_CACHE_SIZE = 400_000


def build_token_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `text` and `n_tokens`, with its segment tree in `tree_chars` and `tree_tokens`.

    Persist the result to update it incrementally with `apply_edits`. There is one output row per input row,
    regardless of id. Null text becomes empty and has no tokens; invalid UTF-8 is replaced with U+FFFD.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = CachedTokenCounter(vocabulary)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_batch_slices(batch["text"])
        ):
            words, offsets = vocabulary.split(rows["text"])
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            char_offsets = lengths_to_offsets(
                pc.utf8_length(encoded.dictionary.cast(pa.string())).to_numpy()[
                    word_ids
                ]
            )
            token_offsets = lengths_to_offsets(
                np.array(counter.count(encoded.dictionary.to_pylist()), np.int64)[
                    word_ids
                ]
            )
            leaf_bounds = (
                np.append(np.arange(start, end, _LEAF_WORDS), end)
                for start, end in pairwise(offsets)
            )
            trees = [
                TokenTree.over(
                    np.diff(char_offsets[bounds]), np.diff(token_offsets[bounds])
                )
                for bounds in leaf_bounds
            ]
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": rows["text"], **_tree_columns(trees)}
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(build_trees, _TREE_SCHEMA)


def attach_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an `edits` column from an edit log of `doc_id`, `seq`, `start`, `length` and `replacement`.

    A document's edits are ordered by `seq`, then by the other fields. Log rows are deduplicated,
    and edits with a null or unknown id are ignored.
    """
    sorted_edits = array_sort(
        collect_set(struct("seq", "start", "length", "replacement"))
    )
    return trees.drop("edits").join(
        edit_log.groupBy("doc_id").agg(sorted_edits.alias("edits")), "doc_id", "left"
    )


def apply_edits(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's `edits` in order and return the updated text, token count and tree.

    An edit replaces `length` code points at the zero-based `start` with `replacement`. Offsets refer to the
    text after all earlier edits. `n_tokens_before` is the previous count, and `n_recounted_chars` is the
    number of code points re-encoded. Ranges are clipped to the text. Null arrays, null edits and edits with
    a null start are no-ops; a null length is treated as 0 and a null replacement as empty.
    """

    def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = CachedTokenCounter(vocabulary)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_batch_slices(batch["text"])
        ):
            sums = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("tree_chars", "tree_tokens")
            )
            trees = [
                TokenTree(chars.tolist(), tokens.tolist())
                for chars, tokens in zip(*sums)
            ]
            texts = rows["text"].to_pylist()
            recounted_chars = np.zeros(len(rows), np.int64)
            for row_idx, edits in enumerate(rows["edits"].to_pylist()):
                for edit in (
                    edit for edit in edits or () if edit and edit["start"] is not None
                ):
                    texts[row_idx], region_length = _apply_edit(
                        texts[row_idx], trees[row_idx], edit, counter
                    )
                    recounted_chars[row_idx] += region_length
            columns = {
                "doc_id": rows["doc_id"],
                "text": pa.array(texts, pa.string()),
                **_tree_columns(trees),
            }
            yield pa.record_batch(
                columns
                | {
                    "n_tokens_before": rows["n_tokens"],
                    "n_recounted_chars": recounted_chars,
                }
            )

    projected = trees.select(
        "doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", "edits"
    )
    return projected.mapInArrow(
        update_trees, f"{_TREE_SCHEMA}, n_tokens_before long, n_recounted_chars long"
    )


class CachedTokenCounter:
    """Per-word token counter with a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[bytes, int] = {}

    def words(self, text: str) -> list[bytes]:
        data = text.encode()
        starts = (
            np.flatnonzero(self._vocabulary.cuts(np.frombuffer(data, np.uint8))) + 1
        )
        return [
            data[start:end]
            for start, end in pairwise([0, *starts.tolist(), len(data)])
            if end
        ]

    def count(self, words: Sequence[bytes]) -> list[int]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        if uncached := [word for word in words if word not in self._known]:
            self._known.update(
                zip(uncached, self._vocabulary.encode(uncached)[1].tolist())
            )
        return [self._known[word] for word in words]


class TokenTree:
    """Segment tree of code point and token counts in heap layout: the root is 1, and n has children 2n and 2n + 1."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "TokenTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        width = 1 << max(len(chars) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + len(chars)] = chars, tokens
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(*sums.tolist())

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing a code point. -1 maps to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaf nodes `first` to `last` inclusive, rebuilding the tree if the number of leaves grows."""
        self.chars[first : last + 1], self.tokens[first : last + 1] = chars, tokens
        if n_added := len(chars) - (last - first + 1):
            width = (len(self.chars) - n_added) // 2
            leaves = [
                leaf for leaf in zip(self.chars[width:], self.tokens[width:]) if leaf[0]
            ]
            rebuilt = TokenTree.over(*zip(*leaves))
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _apply_edit(
    text: str, tree: TokenTree, edit: dict, counter: CachedTokenCounter
) -> tuple[str, int]:
    """Update the tree in place and return the edited text and the length of the re-encoded region.

    The region extends one code point past each side of the edit, then out to the leaf boundaries. The two
    characters around each end of the region are unchanged, so both ends remain word boundaries.
    """
    start = min(max(edit["start"], 0), len(text))
    end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
    first_leaf, region_start = tree.leaf_at(start - 1)
    last_leaf, last_leaf_start = tree.leaf_at(min(end, len(text) - 1))
    region_end = last_leaf_start + tree.chars[last_leaf]
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[end:region_end]
    )

    words = counter.words(region)
    token_counts, n_leaves = counter.count(words), last_leaf - first_leaf + 1
    if len(words) > 4 * _LEAF_WORDS * n_leaves:
        n_leaves = len(words) // _LEAF_WORDS
    chunks = [
        slice(len(words) * leaf // n_leaves, len(words) * (leaf + 1) // n_leaves)
        for leaf in range(n_leaves)
    ]
    chars = [len(b"".join(words[chunk]).decode()) for chunk in chunks]
    tree.replace(
        first_leaf, last_leaf, chars, [sum(token_counts[chunk]) for chunk in chunks]
    )
    return text[:region_start] + region + text[region_end:], len(region)


def _tree_columns(trees: Sequence[TokenTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "tree_chars": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "tree_tokens": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }
