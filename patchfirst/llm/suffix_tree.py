"""Executor-side steps of substring deduplication: suffix selection and subtree construction."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchfirst.llm.hashing import ngram_hashes, rolling_reduce, word_hashes
from patchfirst.llm.tasks import Batches, run_starts

ANCHORS_TYPE = "array<struct<path: long, position: int, start: int, end: int>>"


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme that selects which suffixes are added to the tree.

    Each window has one *anchor*: the position of its ``depth``-word n-gram with the lowest hash.
    Identical windows select the same offset, so their anchors' suffixes share a node at least
    ``depth`` deep. Adjacent windows usually share an anchor, so about a tenth of suffixes remain.
    """

    window: int

    @property
    def depth(self) -> int:
        return max(1, self.window * 3 // 7)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.depth + 1


def find_anchors(texts: pa.BinaryArray, anchoring: Anchoring) -> pa.ListArray:
    """Return each text's anchors, with their ``path`` hash and the word span of their windows."""
    hashes = [word_hashes(text) for text in texts.to_pylist()]
    text_offsets = np.cumsum([0, *map(len, hashes)])
    path_hashes = ngram_hashes(np.concatenate(hashes), anchoring.depth)
    sort_keys = path_hashes >> 32 << 32 | np.arange(len(path_hashes), dtype=np.uint64)
    positions = (
        rolling_reduce(sort_keys, anchoring.choices, np.minimum) & 0xFFFFFFFF
    ).astype(np.int64)

    text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))[: len(positions)]
    valid_windows = np.flatnonzero(
        np.arange(len(positions)) + anchoring.window <= text_ends
    )
    run_offsets = run_starts(positions[valid_windows])
    starts = valid_windows[run_offsets]
    ends = (
        starts + np.diff(run_offsets, append=len(valid_windows)) - 1 + anchoring.window
    )
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    relative_offsets = [
        (values - text_starts).astype(np.int32)
        for values in (positions[starts], starts, ends)
    ]
    anchors = pa.StructArray.from_arrays(
        [path_hashes[positions[starts]].view(np.int64), *relative_offsets],
        ["path", "position", "start", "end"],
    )
    return pa.ListArray.from_arrays(list_offsets, anchors)


class Subtree:
    """A compacted trie of word sequences, given as zero-padded rows of positive word ids.

    It is stored as the sorted leaves and their longest common prefix (LCP) array. An internal node
    of depth d is a maximal run of leaves that share a prefix of at least d words.
    """

    def __init__(self, sequences: np.ndarray):
        as_bytes = np.ascontiguousarray(sequences).view(f"S{sequences[0].nbytes}")
        self.leaves = np.argsort(as_bytes.ravel())
        sorted_rows = sequences[self.leaves]
        matches_previous = (sorted_rows[1:] == sorted_rows[:-1]) & (sorted_rows[1:] > 0)
        lcp_lengths = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        self.branch_depths = np.concatenate([[-1], lcp_lengths])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each sequence's highest ancestor that is at least ``depth`` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def find_repeats(suffixes: pa.Table, anchoring: Anchoring) -> Batches:
    """Build subtrees for complete prefix groups and yield the duplicate spans around deep leaves.

    Leaves under the same internal node share the words to the right of their anchors. A second
    trie, over the reversed words in ``before``, determines how far the match extends to the left.
    """
    forward_trie = Subtree(_encode_words(suffixes["suffix"], anchoring.window))
    deep_leaves = np.flatnonzero(_is_duplicated(forward_trie.nodes_at(anchoring.depth)))
    if not len(deep_leaves):
        return
    backward_trie = Subtree(
        _encode_words(suffixes["before"].take(deep_leaves), anchoring.choices)
    )

    def flag_duplicate_windows(lookback: int) -> np.ndarray:
        """Flag deep leaves whose window starting ``lookback`` words before the anchor repeats."""
        forward_nodes = forward_trie.nodes_at(anchoring.window - lookback)[deep_leaves]
        return _is_duplicated(forward_nodes << 32 | backward_trie.nodes_at(lookback))

    is_repeat = np.array(
        [flag_duplicate_windows(lookback) for lookback in range(anchoring.choices)]
    )
    max_lookback = anchoring.choices - 1 - is_repeat[::-1].argmax(axis=0)
    min_lookback = is_repeat.argmax(axis=0)
    positions = suffixes["position"].to_numpy()[deep_leaves]
    spans = {
        "key": suffixes["key"].take(deep_leaves),
        "start": (positions - max_lookback).astype(np.int32),
        "end": (positions - min_lookback + anchoring.window).astype(np.int32),
    }
    yield from pa.table(spans).filter(is_repeat.any(axis=0)).to_batches()


def _encode_words(texts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Dictionary-encode each space-separated text as a zero-padded row of word ids."""
    texts = texts.combine_chunks()
    words = pc.split_pattern(texts, " ")
    matrix = np.zeros((len(texts), width), np.int32)
    is_word = np.arange(width) < pc.list_value_length(words).to_numpy()[:, None]
    matrix[is_word] = words.flatten().dictionary_encode().indices.to_numpy() + 1
    matrix[pc.binary_length(texts).to_numpy() == 0] = 0
    return matrix


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
