"""Byte-pair encoding by dynamic programming over the last token of each prefix.

A piece sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning it is unchanged when encoded on its own. So exactly one of the pieces ending at a position
is compatible with the last token of the preceding prefix. An automaton lists the candidates, a
compatibility check selects one, and the token ids are recovered by backtracking through the table.
"""

from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa

from patchfirst.llm.piece_model import NO_MERGE_RANK, SPACE_MARK, PieceModel

# Segments up to this many bytes are common and batched; rare longer ones are encoded individually.
_SHORT_SEGMENT = 128
# Prime, so that pairs are distributed evenly across the compatibility cache slots.
_PAIR_CACHE_SIZE = 1_048_573


class PairCompatibilityChecker:
    """Checks whether two pieces are compatible by replaying their merge histories together."""

    def __init__(self, model: PieceModel):
        self._size = len(model.surfaces)
        self._first_step = np.zeros(self._size, np.int64)
        # Ids not produced by merging share step 0, whose edge symbols never merge.
        steps = [(model.unknown_id, model.unknown_id, NO_MERGE_RANK)]
        merges = {self._size**2: NO_MERGE_RANK}
        self.reachable: dict[bytes, int] = {}
        for surface, piece in model.ids.items():
            history = list(model.merge_steps(surface))
            if not all(character in model.ids for character in history[0][0]):
                raise ValueError(
                    f"Not every character of {surface!r} is a piece of the model"
                )
            if len(history[-1][0]) == 1:
                self.reachable[surface] = piece
                self._first_step[piece] = len(steps)
                steps += [
                    (model.ids[s[0]], model.ids[s[-1]], rank) for s, rank in history
                ]
                if len(history) > 1:
                    (left, right), rank = history[-2]
                    merges[model.ids[left] * self._size + model.ids[right]] = rank
        self._left_edge, self._right_edge, self._next_rank = np.array(steps).T.copy()
        self._merge_keys, self._merge_ranks = np.array(sorted(merges.items())).T.copy()
        self._remembered = np.full(_PAIR_CACHE_SIZE, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._size + right
        entries = self._remembered[keys % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            self._remembered[new_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge across a pair's boundary ever ranks first. The leftmost wins ties."""
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pairs):
            boundary_key = self._right_edge[left] * self._size + self._left_edge[right]
            idx = np.searchsorted(self._merge_keys, boundary_key)
            boundary_rank = np.where(
                self._merge_keys[idx] == boundary_key,
                self._merge_ranks[idx],
                NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            has_conflict = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            compatible[pairs[has_conflict]] = False
            active = ~has_conflict & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return compatible


class AhoCorasickAutomaton:
    """An array-backed Aho-Corasick automaton over bytes.

    ``step[state, byte]`` is the next state, ``longest[state]`` is the longest piece ending there,
    and ``shorter[piece]`` is the longest piece that is a proper suffix of it. -1 means no piece.
    """

    def __init__(self, pieces: dict[bytes, int], vocab_size: int):
        prefixes = sorted(
            {text[:n] for text in pieces for n in range(len(text) + 1)}, key=len
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        self.step = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.longest = np.full(len(prefixes), -1)
        self.shorter = np.full(vocab_size, -1)
        for _, level in groupby(prefixes[1:], len):
            rows = [
                (state_ids[p], state_ids[p[:-1]], p[-1], pieces.get(p, -1))
                for p in level
            ]
            states, parents, byte_values, piece_ids = np.array(rows).T
            failure_links = self.step[parents, byte_values]
            self.step[parents, byte_values] = states
            self.step[states] = self.step[failure_links]
            self.longest[states] = np.where(
                piece_ids >= 0, piece_ids, self.longest[failure_links]
            )
            self.shorter[piece_ids[piece_ids >= 0]] = self.longest[
                failure_links[piece_ids >= 0]
            ]


class Encoder:
    """A batch encoder that produces the same token ids as standard BPE merging."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._are_compatible = PairCompatibilityChecker(model)
        self._is_compatible = lru_cache(100_000)(self._stay_apart)
        self._automaton = AhoCorasickAutomaton(
            self._are_compatible.reachable, len(model.surfaces)
        )
        self._sizes = np.array([len(surface) for surface in model.surfaces])
        # No token can span a byte bigram that occurs in no piece, so it is safe to split there.
        self._is_seam = np.ones(1 << 16, bool)
        bigrams = {text[i : i + 2] for text in model.ids for i in range(len(text) - 1)}
        self._is_seam[np.frombuffer(b"".join(bigrams), np.uint16)] = False

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids, without BOS or EOS. Empty texts produce no tokens."""
        leading_space = b" " * self._model.adds_leading_space
        texts = [
            text and leading_space + text.replace(SPACE_MARK, b" ") for text in texts
        ]
        text_bounds = np.cumsum([0, *map(len, texts)])
        joined = b"".join(texts)
        is_boundary = np.ones(len(joined) + 1, bool)
        bigrams = np.ndarray(max(len(joined) - 1, 0), np.uint16, joined, strides=(1,))
        is_boundary[1:-1] = self._is_seam[bigrams]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)

        # Segments are mostly words, so deduplicate them and encode each one once.
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary).take(segments.indices)
        offsets = encoded.offsets.take(np.searchsorted(bounds, text_bounds))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def _encode_segments(self, segments: pa.BinaryArray) -> pa.ListArray:
        _, offsets, content = segments.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(segments) + 1).astype(np.int64)
        data = np.frombuffer(content, np.uint8, bounds[-1])
        # Default to byte fallback: where no piece ends, the byte is either part of an unknown
        # character or its entry is never read.
        last_tokens = self._model.byte_ids[data]
        is_token_end = np.zeros(len(data), bool)

        starts, ends = bounds[:-1], bounds[1:]
        is_short = ends - starts <= _SHORT_SEGMENT
        self._fill_together(last_tokens, data, starts[is_short], ends[is_short])
        positions = ends[is_short] - 1
        segment_starts = starts[is_short]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            active = np.flatnonzero(positions >= segment_starts)
            positions = positions[active]
            segment_starts = segment_starts[active]

        for start, end in zip(starts[~is_short].tolist(), ends[~is_short].tolist()):
            last_tokens[start:end] = self._fill_alone(data[start:end].tobytes())
            while end > start:
                is_token_end[end - 1] = True
                end -= self._sizes.item(last_tokens.item(end - 1))
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, bounds), last_tokens[token_ends]
        )

    def _fill_together(
        self,
        last_tokens: np.ndarray,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` for a batch of segments, advancing each by one byte per step."""
        automaton = self._automaton
        states = np.zeros(len(positions), np.int64)
        offset = 0
        while len(positions):
            states = automaton.step[states, data[positions]]
            pieces = automaton.longest[states]
            matched = np.flatnonzero(pieces >= 0)
            match_ends = positions[matched]
            pieces = pieces[matched]
            while len(match_ends):
                last_tokens[match_ends] = pieces
                sizes = self._sizes[pieces]
                is_whole_prefix = sizes > offset
                prev_tokens = np.where(
                    is_whole_prefix,
                    self._model.unknown_id,
                    last_tokens[match_ends - sizes],
                )
                incompatible = np.flatnonzero(
                    ~self._are_compatible(prev_tokens, pieces)
                )
                match_ends = match_ends[incompatible]
                pieces = automaton.shorter[pieces[incompatible]]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            offset += 1

    def _fill_alone(self, segment: bytes) -> list[int]:
        automaton = self._automaton
        state = 0
        last_tokens = []
        for byte in segment:
            state = automaton.step.item(state, byte)
            piece = automaton.longest.item(state)
            while piece >= 0:
                size = self._sizes.item(piece)
                if size > len(last_tokens) or self._is_compatible(
                    last_tokens[-size], piece
                ):
                    break
                piece = automaton.shorter.item(piece)
            last_tokens.append(piece if piece >= 0 else self._model.byte_ids.item(byte))
        return last_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        if not self._model.is_normal[left]:
            return True
        pair = [self._model.surfaces[left], self._model.surfaces[right]]
        *_, (symbols, _) = self._model.merge_steps(b"".join(pair))
        return symbols == pair
