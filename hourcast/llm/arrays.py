"""Vectorised views of a batch of texts, for use inside tasks."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_IS_SPACE, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, string.ascii_letters, ".,!?;:")
)

# The last two UTF-8 bytes of each white-space character beyond ASCII.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of `lengths[i]` integers from `starts[i]`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches over which no column changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct, non-negative label with the ascending positions that hold it."""
    order = labels.astype(np.min_scalar_type(int(labels.max(initial=0)))).argsort(
        kind="stable"
    )
    starts, lengths = find_runs(labels[order])
    found = labels[order[starts]].tolist()
    for label, start, length in zip(found, starts.tolist(), lengths.tolist()):
        yield label, order[start : start + length]


def gaps(values: np.ndarray) -> np.ndarray:
    """Differences between neighbours, which pack well and which `cumsum` undoes."""
    return np.diff(values, prepend=values.dtype.type(0))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `as_binary`, for strings or binaries without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def gather_lists(
    lists: pa.ListArray, picks: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """For each stretch of `picks` between two `offsets`, the picked lists end to end."""
    picked = lists.take(picks)
    return to_list_array(picked.offsets.to_numpy()[offsets], picked.values)


class Words(NamedTuple):
    """The words of many texts in one array; text `i` owns those from `offsets[i]` on."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        return cls(pieces.values.filter(is_word).cast(pa.binary()), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words that begin `width` consecutive words of one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Four 32-bit hashes of each distinct word, and each word's number among those."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), "<u4")
        return digests.reshape(-1, 4).T.astype(np.uint64), encoded.indices.to_numpy()


class PieceEncoder:
    """Encodes texts by encoding each distinct piece once, and remembers the first pieces it met.

    Texts are cut where a run of white space begins, and between a letter and a punctuation mark.
    That suits any tokenizer that treats the two sides of such a point independently. `fold` may
    give one spelling to pieces that the tokenizer does not tell apart.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.ListArray],
        fold: Callable[[pa.Array], pa.Array] | None = None,
        memory_bytes: int = 32 << 20,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._fold = fold
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = from_binary_array(texts)
        cuts = _find_piece_boundaries(offsets, data)
        pieces = to_binary_array(cuts, data).view(pa.string()).dictionary_encode()
        if self._fold:
            folded = self._fold(pieces.dictionary).dictionary_encode()
            tokens = self._tokens_of(folded.dictionary).take(folded.indices)
        else:
            tokens = self._tokens_of(pieces.dictionary)
        return gather_lists(tokens, pieces.indices, cuts.searchsorted(offsets))

    def _tokens_of(self, distinct: pa.Array) -> pa.ListArray:
        places = pc.index_in(self._pieces, distinct)
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(distinct)), known)
        new_pieces = distinct.take(new)
        new_tokens = self._encode_pieces(new_pieces)
        tokens = pa.concat_arrays([self._tokens.filter(places.is_valid()), new_tokens])
        if self._pieces.nbytes + self._tokens.nbytes < self._memory_bytes:
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._tokens = pa.concat_arrays([self._tokens, new_tokens])
        return tokens.take(np.concatenate([known, new]).argsort(kind="stable"))


def _find_piece_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    places = np.flatnonzero(data[1:] < ord("A")) + 1
    byte, before = data[places], data[places - 1]
    ending = data[places - 2].astype(np.uint16) << 8 | before
    follows_space = _IS_SPACE[before] | np.isin(ending, _UNICODE_SPACE_SUFFIXES)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[places] = (
        _IS_SPACE[byte] & ~follows_space | _IS_MARK[byte] & _IS_LETTER[before]
    )
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)
