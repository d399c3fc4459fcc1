"""Vectorized byte-pair encoding (BPE) merges (Sennrich et al., 2016) over a batch of words.

All words are concatenated into one linked list of tokens. An inverted index maps each adjacent
pair, keyed by the rank of the token it would form, to the positions where it occurs. Merges are
applied in rank order, and each one reindexes only the pairs next to the merged positions.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from hourcast.llm.arrays import (
    to_list_array,
    from_binary_array,
    groups,
    lengths_to_offsets,
    find_runs,
)

_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from a token pair to the rank of the token formed by concatenating them."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def replay_merges(words: pa.Array, table: MergeTable) -> pa.ListArray:
    """Tokenize each word. Equivalent to repeatedly merging its lowest-ranked, leftmost pair."""
    offsets, data = from_binary_array(words)
    # Separators before, between and after the words prevent merges across word boundaries.
    separators = offsets + np.arange(len(offsets))
    tokens = np.insert(table.byte_tokens[data], offsets, _NO_TOKEN)
    _MergeState(tokens, separators, table).run()
    is_token = tokens != _NO_TOKEN
    return to_list_array(lengths_to_offsets(is_token)[separators], tokens[is_token])


class _MergeState:
    def __init__(
        self, tokens: np.ndarray, separators: np.ndarray, table: MergeTable
    ) -> None:
        self.tokens = tokens
        self.blanks = separators
        self.table = table
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pair_ranks = np.full(len(tokens), _NO_MERGE, np.int32)
        self.postings: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        self._index(positions[:-1])

    def run(self) -> None:
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            positions = np.concatenate(self.postings.pop(rank))
            candidates = np.sort(positions[self.pair_ranks[positions] == rank])
            if len(candidates):
                self._merge(self._mergeable_now(candidates, rank), rank)

    def _index(self, positions: np.ndarray) -> None:
        ranks = self.table.rank(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pair_ranks[positions] = ranks
        positions = positions[ranks != _NO_MERGE]
        ranks = ranks[ranks != _NO_MERGE]
        for rank, indices in groups(ranks):
            if rank not in self.postings:
                heapq.heappush(self.waiting, rank)
            self.postings.setdefault(rank, []).append(positions[indices])

    def _mergeable_now(self, candidates: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions to merge, resolving overlaps (as in `aaaa`) from left to right.

        In some vocabularies a merge can create a lower-ranked pair, which must be merged first.
        Only in that case is each word limited to one merge, with its other candidates reindexed.
        """
        overlap_groups = np.cumsum(
            np.append(True, self.after[candidates[:-1]] != candidates[1:])
        )
        selected = candidates[
            (np.arange(len(candidates)) - np.repeat(*find_runs(overlap_groups))) % 2
            == 0
        ]
        merged = np.full(len(selected) + 1, rank)
        next_positions = self.after[self.after[selected]]
        left_tokens = np.concatenate([self.tokens[self.before[selected]], merged])
        right_tokens = np.concatenate([merged, self.tokens[next_positions]])
        if self.table.rank(left_tokens, right_tokens).min() > rank:
            return selected
        leftmost, _ = find_runs(self.blanks.searchsorted(candidates))
        self._index(np.delete(candidates, leftmost))
        return candidates[leftmost]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NO_TOKEN
        self.pair_ranks[right_positions] = _NO_MERGE
        self.after[positions], self.before[next_positions] = next_positions, positions
        prev_positions = self.before[positions]
        is_unmerged = np.append(True, prev_positions[1:] != positions[:-1])
        self._index(np.concatenate([prev_positions[is_unmerged], positions]))
