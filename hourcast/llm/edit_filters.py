"""Blocked Bloom filters (Putze, Sanders and Singler, 2007) for pruning candidate word edits.

There is one filter per word length, and the filters are stored contiguously as 64-bit blocks. All
bits for a word are in one block, so a probe needs one memory read. Words use a polynomial hash, so
the hash of any edit can be derived in constant time. An edited string is built only after its hash
passes the filter.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourcast.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

# Longer words have more edits, each more expensive to shuffle, so they get more filter bits.
BITS_PER_LETTER = 3
_NUM_HASHES = 7

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = np.uint64(pow(_HASH_BASE, -1, 2**64))
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Approximate number of characters per batch of edited strings.
_LETTERS_PER_BATCH = 1 << 20


class Shards(NamedTuple):
    """Sorted word `lengths` and each filter's first block. `starts` ends with the block count."""

    lengths: np.ndarray
    starts: np.ndarray

    @classmethod
    def sized(cls, counts_by_length: dict[int, int]) -> "Shards":
        lengths, counts = (
            np.array(sorted(counts_by_length.items()), np.int64).reshape(-1, 2).T
        )
        return cls(
            lengths, lengths_to_offsets(lengths * counts * BITS_PER_LETTER // 64 + 1)
        )

    def within(self, first_block: int, n_blocks: int) -> np.ndarray:
        """Return the word lengths whose filters overlap the given block range."""
        overlaps = (self.starts[1:] > first_block) & (
            self.starts[:-1] < first_block + n_blocks
        )
        return self.lengths[overlaps]

    def of(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block and size of each length's filter. Missing lengths get block -1."""
        indices = self.lengths.searchsorted(lengths).clip(max=len(self.lengths) - 1)
        exists = self.lengths[indices] == lengths
        sizes = np.where(exists, np.diff(self.starts)[indices], 1).astype(np.uint64)
        return np.where(exists, self.starts[indices], -1), sizes


class BloomFilters(NamedTuple):
    """A slice of the concatenated filter `blocks`, starting at `first_block`."""

    shards: Shards
    first_block: int
    blocks: np.ndarray

    def passing(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the indices of hashes that may be in the filter.

        Hashes whose block is in another slice are skipped here and checked by that slice.
        """
        block_ids, bit_hashes = _locate_blocks(hashes, starts - self.first_block, sizes)
        candidates = np.flatnonzero((block_ids >= 0) & (block_ids < len(self.blocks)))
        blocks = self.blocks[block_ids[candidates]]
        bit_hashes = bit_hashes[candidates]
        for i in range(_NUM_HASHES):
            hits = np.flatnonzero(
                (blocks >> _bit_index(bit_hashes, i) & 1).astype(bool)
            )
            candidates = candidates[hits]
            blocks = blocks[hits]
            bit_hashes = bit_hashes[hits]
        return candidates


class CodePointWords:
    """A batch of non-empty words stored as a flat array of code points."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.letters = np.frombuffer(
            bytes(from_binary_array(words)[1]).decode().encode("utf-32-le"), "<u4"
        )
        self._offsets = lengths_to_offsets(self.lengths)
        self._owners = np.arange(len(words)).repeat(self.lengths)
        self._places = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self._weights = np.full(self.lengths.max(), _HASH_BASE, np.uint64).cumprod()[
            self._places
        ]
        self._sums = np.append(np.uint64(0), (self.letters * self._weights).cumsum())
        self._hashes = np.diff(self._sums[self._offsets])

    def entries(self, shards: Shards) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's block index and the bitmask to set in that block."""
        block_ids, bit_hashes = _locate_blocks(self._hashes, *shards.of(self.lengths))
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << _bit_index(bit_hashes, i) for i in range(_NUM_HASHES)]
        )
        return block_ids, masks

    def likely_edits(
        self, filters: BloomFilters, alphabet: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield batches of edits that pass the filters, with the index of each edit's source word.

        Each pair of words at edit distance 1 is checked once, in one direction: a letter is deleted
        unless it repeats the previous one, or replaced by a higher code point. Insertions are
        covered by deletions from the other word.
        """
        word_ids = self._owners
        lengths = self.lengths[self._owners]
        prefix_hashes = self._sums[:-1] - self._sums[self._offsets[word_ids]]
        suffix_hashes = self._sums[self._offsets[word_ids + 1]] - self._sums[1:]
        candidates = np.flatnonzero(
            (self._places == 0) | (self.letters != np.roll(self.letters, 1))
        )
        hashes = (prefix_hashes + suffix_hashes * _INVERSE_HASH_BASE)[candidates]
        hits = filters.passing(hashes, *filters.shards.of(lengths[candidates] - 1))
        yield from self._spelled(candidates[hits], None)

        partial_hashes, (starts, sizes) = (
            prefix_hashes + suffix_hashes,
            filters.shards.of(lengths),
        )
        for letter in alphabet:
            candidates = np.flatnonzero(self.letters < letter)
            hashes = partial_hashes[candidates] + self._weights[candidates] * letter
            hits = filters.passing(hashes, starts[candidates], sizes[candidates])
            yield from self._spelled(candidates[hits], letter)

    def _spelled(
        self, edit_indices: np.ndarray, replacement: np.uint32 | None
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Build one word per edit index, substituting `replacement` there or deleting if None."""
        batch_ids = (
            self.lengths[self._owners[edit_indices]].cumsum() // _LETTERS_PER_BATCH
        )
        for batch in filter(
            len, np.split(edit_indices, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            word_ids = self._owners[batch]
            lengths = self.lengths[word_ids]
            code_points = self.letters[concat_ranges(self._offsets[word_ids], lengths)]
            positions = lengths_to_offsets(lengths)[:-1] + self._places[batch]
            if replacement is None:
                code_points = np.delete(code_points, positions)
                lengths = lengths - 1
            else:
                code_points[positions] = replacement
            yield word_ids, _code_points_to_strings(code_points, lengths)


def _locate_blocks(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a secondary hash that selects bits within the block."""
    mixed = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    return starts + (mixed % sizes).view(np.int64), mixed * _HASH_MULTIPLIER


def _bit_index(bit_hashes: np.ndarray, i: int) -> np.ndarray:
    return bit_hashes >> 58 - 6 * i & 63


def _code_points_to_strings(code_points: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return to_binary_array(char_offsets[lengths_to_offsets(lengths)], data).view(
        pa.string()
    )
