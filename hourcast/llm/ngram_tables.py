"""Array structures for an interpolated, modified Kneser-Ney model (Chen and Goodman, 1999).

A word is identified by a 64-bit hash, and a bigram by its two words. The number of words and
bigrams is unbounded: they are stored in shards of sorted arrays and looked up by binary search.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from hourcast.llm.arrays import Words, gaps, find_runs
from hourcast.llm.batches import pack, unpack

START_OF_TEXT = 0

# Fallback discounts for counts of 0, 1, 2 and 3+, used when data is too sparse to estimate them.
_DEFAULT_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per distinct word, and each word's index into those hashes."""
    hashes, codes = words.hashed()
    return (hashes[0] << 32 | hashes[1]).view(np.int64), codes


def estimate_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the count-of-counts for 1 to 4."""
    if not spectrum.all():
        return _DEFAULT_DISCOUNTS
    counts = np.arange(1, 4)
    ratio = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
    estimates = counts - (counts + 1) * ratio * spectrum[1:] / spectrum[:-1]
    return np.append(0.0, estimates) if (estimates > 0).all() else _DEFAULT_DISCOUNTS


class Pairs(NamedTuple):
    """Bigrams. Each of the `keys` encodes two indices into a sorted `vocabulary` of word ids."""

    vocabulary: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: Words, short_id_hashes: np.ndarray) -> "Pairs":
        """Build one bigram per word, with the previous word or the start of the text as context.

        A word's id is its hash, or its 1-based index in the sorted `short_id_hashes` if it appears
        there. Short ids only serve to reduce the serialized size.
        """
        hashes, codes = hash_words(words)
        short_ids = _places(short_id_hashes, hashes) + 1
        ids = np.append(np.where(short_ids > 0, short_ids, hashes), START_OF_TEXT)
        vocabulary, indices = np.unique(ids, return_inverse=True)
        contexts = np.roll(indices[codes], 1)
        contexts[words.offsets[:-1][words.counts > 0]] = indices[-1]
        return cls(vocabulary, contexts * len(vocabulary) + indices[codes])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each bigram's context and word."""
        return np.divmod(self.keys, len(self.vocabulary))

    def shards(self, n_shards: int) -> np.ndarray:
        """Return each bigram's shard: a hash of both words modulo `n_shards`."""
        contexts, words = (
            self.vocabulary.view(np.uint64)[indices] for indices in self.places()
        )
        hashes = (contexts * _HASH_MULTIPLIER + words) * _HASH_MULTIPLIER
        return (hashes ^ hashes >> 32) % n_shards

    def take(self, selection: np.ndarray) -> "Pairs":
        return Pairs(self.vocabulary, self.keys[selection])

    def keys_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Re-encode the keys for another vocabulary, with -1 where either word is missing."""
        index_map = _places(vocabulary, self.vocabulary)
        contexts, words = (index_map[indices] for indices in self.places())
        return np.where(
            (contexts < 0) | (words < 0), -1, contexts * len(vocabulary) + words
        )


def pack_bigrams(bigrams: Pairs, *columns: np.ndarray) -> bytes:
    """Serialize sorted bigrams and any extra columns, dropping unused vocabulary entries."""
    used, indices = np.unique(np.concatenate(bigrams.places()), return_inverse=True)
    contexts, words = indices.reshape(2, -1)
    return pack(
        gaps(bigrams.vocabulary[used]), gaps(contexts * len(used) + words), *columns
    )


def unpack_bigrams(payloads: Iterable[bytes]) -> tuple:
    """Deserialize and concatenate payloads: bigrams over one vocabulary, then the extra columns."""
    arrays = list(map(unpack, payloads))
    parts = [Pairs(part.pop(0).cumsum(), part.pop(0).cumsum()) for part in arrays]
    if len(parts) == 1:
        return parts[0], *arrays[0]
    vocabulary = union_vocabularies(part.vocabulary for part in parts)
    keys = np.concatenate([part.keys_in(vocabulary) for part in parts])
    return Pairs(vocabulary, keys), *map(np.concatenate, zip(*arrays))


def union_vocabularies(vocabularies: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct word ids across all vocabularies."""
    ids = np.concatenate([np.zeros(0, np.int64), *vocabularies])
    ids.sort()
    return ids[find_runs(ids)[0]]


class PairCounts(NamedTuple):
    pairs: Pairs
    counts: np.ndarray

    @classmethod
    def merged(cls, bigrams: Pairs, counts: np.ndarray) -> "PairCounts":
        order = bigrams.keys.argsort(kind="stable")
        run_starts, _ = find_runs(bigrams.keys[order])
        return cls(
            bigrams.take(order[run_starts]), np.add.reduceat(counts[order], run_starts)
        )

    def lookup(self, queries: Pairs) -> np.ndarray:
        return _lookup_or_zero(
            self.pairs.keys, self.counts, queries.keys_in(self.pairs.vocabulary)
        )

    def spectrum(self) -> list[int]:
        """Return the bigram count-of-counts for 1 to 4, additive across a language's shards."""
        return _count_of_counts(self.counts).tolist()


class WordTable(NamedTuple):
    """Per-word statistics for the sorted word `ids`. The five `columns` hold the word's count as a
    context, its number of successors seen once, twice and 3+ times, and its continuation count
    (distinct predecessors). Tables built from disjoint bigrams are additive.
    """

    ids: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, bigrams: Pairs, counts: np.ndarray) -> "WordTable":
        (contexts, words), vocab_size = bigrams.places(), len(bigrams.vocabulary)
        columns = np.zeros((5, vocab_size), np.int64)
        np.add.at(columns[0], contexts, counts)
        np.add.at(columns.ravel(), counts.clip(max=3) * vocab_size + contexts, 1)
        np.add.at(columns[4], words, 1)
        return cls(bigrams.vocabulary, columns)

    @classmethod
    def merged(cls, payloads: list[bytes]) -> "WordTable":
        ids = union_vocabularies(unpack(payload)[0].cumsum() for payload in payloads)
        columns = np.zeros((5, len(ids)), np.int64)
        for id_deltas, *partial_columns in map(unpack, payloads):
            columns[:, ids.searchsorted(id_deltas.cumsum())] += partial_columns
        return cls(ids, columns)

    def select(self, ids: np.ndarray) -> "WordTable":
        """Return a table for the given word ids only, with zeros for unseen words."""
        return WordTable(ids, _lookup_or_zero(self.ids, self.columns, ids))

    def packed(self) -> bytes:
        return pack(gaps(self.ids), *self.columns)

    def census(self) -> list[int]:
        """Return the number of distinct words, of distinct bigrams, and of words with each
        continuation count from 1 to 4. These totals are additive across a language's shards.
        """
        continuation_counts = self.columns[4]
        totals = [np.count_nonzero(continuation_counts), continuation_counts.sum()]
        return np.append(totals, _count_of_counts(continuation_counts)).tolist()


class KneserNeyEstimator:
    """Estimator of smoothed bigram and unigram probabilities.

    `table` only needs to hold the queried words, while `spectrum` and `census` must cover the
    whole language. The vocabulary consists of the observed words plus a single entry for all
    out-of-vocabulary words.
    """

    def __init__(
        self, table: WordTable, spectrum: list[int], census: list[int]
    ) -> None:
        self._table = table
        self._n_words, self._n_pairs, *word_spectrum = census
        self._pair_discounts = estimate_discounts(np.array(spectrum))
        self._word_discounts = estimate_discounts(np.array(word_spectrum))
        bucket_sizes = [*word_spectrum[:2], self._n_words - sum(word_spectrum[:2])]
        self._freed_by_words = _discount_mass(self._word_discounts, bucket_sizes)

    def probabilities(
        self, bigrams: Pairs, counts: np.ndarray, held_out: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram and unigram probabilities after subtracting `held_out` from `counts`."""
        contexts, words = bigrams.places()
        totals, *successors, continuation_counts = self._table.select(
            bigrams.vocabulary
        ).columns
        is_fully_held_out = (held_out > 0) & (held_out == counts)
        p_unigram = _interpolate_probability(
            (continuation_counts[words], self._n_pairs, self._freed_by_words),
            is_fully_held_out,
            self._word_discounts,
            1 / (self._n_words + 1),
        )
        stats = (
            counts,
            totals[contexts],
            _discount_mass(self._pair_discounts, successors)[contexts],
        )
        return (
            _interpolate_probability(stats, held_out, self._pair_discounts, p_unigram),
            p_unigram,
        )


def _places(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = sorted_keys.searchsorted(queries).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def _lookup_or_zero(
    sorted_keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros((*values.shape[:-1], len(queries)), np.int64)
    indices = _places(sorted_keys, queries)
    return np.where(indices >= 0, values[..., indices], 0)


def _discount_mass(discounts: np.ndarray, bucket_sizes: list) -> np.ndarray:
    """Return the total discount, given the number of items seen once, twice and 3+ times."""
    return sum(
        discount * n_items for discount, n_items in zip(discounts[1:], bucket_sizes)
    )


def _interpolate_probability(
    stats: tuple,
    held_out: np.ndarray,
    discounts: np.ndarray,
    p_lower: np.ndarray | float,
) -> np.ndarray:
    """Interpolate the discounted relative frequency with the lower-order probability `p_lower`."""
    raw_count, total, mass = stats
    count = raw_count - held_out
    total = total - held_out
    discount = discounts[count.clip(max=3)]
    mass = mass - discounts[raw_count.clip(max=3)] + discount
    return np.where(
        total > 0, (count - discount + mass * p_lower) / total.clip(min=1), p_lower
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts.clip(max=5), minlength=6)[1:5]
