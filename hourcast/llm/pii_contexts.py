"""Vectorized extraction of tokens and their surrounding lexical patterns.

A pattern such as `write to _` consists of the lowercased words next to a span on the same line.
Words containing a digit or an at sign are normalized to one placeholder. Values and patterns are
identified by 64-bit hashes derived from prefix sums, so the cost of computing them all does not
depend on the search keys.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import regex
import xxhash

from hourcast.llm.arrays import lengths_to_offsets, find_runs
from hourcast.llm.pii_rules import IDENTIFIER_HINT_PATTERN, find_spans

# Each pattern takes a slice of the two words before a span and the two after it.
_CONTEXT_WINDOWS = ((1, 2), (0, 2), (1, 3), (2, 4))
_MASK, _SHOWN_LENGTH = "<id>", 32

# A token is a run of word characters and joining punctuation. It has at least one word character
# and does not end in any of ./-
_CHAR_CLASSES = (
    r"[^\s\x1c-\x1f]",
    r"[\w@.+%/-]",
    r"\w",
    r"[\w@+%]",
    IDENTIFIER_HINT_PATTERN,
    r"\n",
)
_IN_WORD, _IN_TOKEN, _CORE, _MAY_END, _TELLTALE, _LINE_FEED, _UNMET = (
    1 << i for i in range(7)
)

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(4)], np.uint64
)

# Page size in code points, chosen so that a page's arrays fit in the CPU cache.
_PAGE_LENGTH = 1 << 17


class KeySet:
    """A set of hashes with a prefilter on their leading bits to reject most non-members quickly."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.sort(keys)
        self._shift = 64 - max(len(keys).bit_length() + 2, 12)
        self._is_led = np.zeros(1 << 64 - self._shift, bool)
        self._is_led[self._keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are in the set."""
        candidates = np.flatnonzero(self._is_led[hashes >> self._shift])
        key_indices = self._keys.searchsorted(hashes[candidates])
        return candidates[
            self._keys.take(key_indices, mode="clip") == hashes[candidates]
        ]


class _CharTables:
    """Lookup tables shared by all pages of a batch: character classes and a case-insensitive hash
    per code point, and a power of the hash base and its modular inverse per position.
    """

    def __init__(self, max_length: int) -> None:
        bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
        self.powers, self.inverse_powers = bases.repeat(max_length, axis=1).cumprod(
            axis=1
        )
        self._classes = np.full(sys.maxunicode + 1, _UNMET, np.uint8)
        self._values = np.zeros(sys.maxunicode + 1, np.uint64)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        while (classes := self._classes.take(codes)).max() == _UNMET:
            for code in np.flatnonzero(np.bincount(codes[classes == _UNMET])):
                matches = (regex.match(pattern, chr(code)) for pattern in _CHAR_CLASSES)
                self._classes[code] = sum(
                    1 << bit for bit, match in enumerate(matches) if match
                )
                self._values[code] = xxhash.xxh64_intdigest(chr(code).lower().encode())
        return classes, self._values.take(codes)


class Page:
    """Texts joined by newlines into one `text`. Spans are arrays of start and stop offsets in it."""

    def __init__(
        self, texts: Sequence[str], row_ids: Sequence[int], tables: _CharTables
    ) -> None:
        self.text = "\n".join(["", *texts, ""])
        self._numbers = np.asarray(row_ids)
        self._offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        codes = np.frombuffer(self.text.encode("utf-32-le"), "<u4").astype(np.intp)
        self._classes, terms = tables.look_up(codes)
        terms *= tables.powers[: len(codes)]
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        self._unshift = tables.inverse_powers
        terms.cumsum(out=self._sums[1:])
        self._line_feeds = self._places(_LINE_FEED)
        self._line_at = self._count_before(self._line_feeds)
        self._telltales_before = self._count_before(self._places(_TELLTALE))

    @classmethod
    def cut(cls, texts: Sequence[str], row_ids: Sequence[int]) -> Iterator["Page"]:
        """Group texts, identified by `row_ids`, into pages without splitting any text."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = [*find_runs(offsets[:-1] // _PAGE_LENGTH)[0], len(texts)]
        tables = _CharTables(np.diff(offsets[bounds]).max(initial=0) + 1)
        for start, stop in pairwise(bounds):
            yield cls(texts[start:stop], row_ids[start:stop], tables)

    def in_texts(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row id of each span's text, and the span's offsets within that text."""
        text_indices = self._offsets.searchsorted(spans[0], "right") - 1
        return self._numbers[text_indices], spans - self._offsets[text_indices]

    def tokens(self) -> np.ndarray:
        """Return the spans of all tokens that can fill a pattern's slot, regardless of format."""
        spans = self._runs(_IN_TOKEN)
        starts, stops = spans
        to_trim = np.flatnonzero(self._classes.take(stops - 1) & _CORE == 0)
        word_char_stop, trimmed_stop = (
            np.append(0, ends)[ends.searchsorted(stops[to_trim], "right")]
            for ends in map(self._run_stops, (_CORE, _MAY_END))
        )
        stops[to_trim] = np.where(word_char_stop > starts[to_trim], trimmed_stop, 0)
        return spans.compress(stops > 0, axis=1)

    def is_unclaimed(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that overlap no seed or candidate span.

        Only tokens containing a digit or an at sign can overlap one.
        """
        is_disjoint = ~self._has_telltale(tokens)
        covered = bytearray(len(self.text))
        to_check = np.flatnonzero(~is_disjoint)
        for line in np.unique(self._line_feeds.searchsorted(tokens[0, to_check])):
            line_start, line_stop = self._line_feeds[line - 1 : line + 1]
            for _, start, stop in find_spans(self.text[line_start:line_stop]):
                covered[line_start + start : line_start + stop] = b"\1" * (stop - start)
        is_disjoint[to_check] = [
            covered.find(1, *span) < 0 for span in tokens.T[to_check].tolist()
        ]
        return is_disjoint

    def hashes(self, spans: np.ndarray) -> np.ndarray:
        start_sums, stop_sums = self._sums.take(spans)
        return ((stop_sums - start_sums) * self._unshift.take(spans[0])).view(np.int64)

    def patterns(self, spans: np.ndarray) -> np.ndarray:
        """Return a pattern hash per context window and span, or 0 if the line has too few words."""
        words, exists = self._neighbours(spans)
        terms = self.hashes(words).view(np.uint64)
        terms[self._has_telltale(words)] = 1
        terms *= _POSITION_MULTIPLIERS[:, None]
        return np.array(
            [terms[a:b].sum(0) * exists[a:b].all(0) for a, b in _CONTEXT_WINDOWS]
        ).view(np.int64)

    def wordings(self, spans: np.ndarray) -> Iterator[list[str]]:
        """Yield the human-readable form of each span's patterns."""
        words, _ = self._neighbours(spans)
        for bounds, hints in zip(words.T.tolist(), self._has_telltale(words).T):
            labels = [
                self.text[start : min(stop, start + _SHOWN_LENGTH)]
                for start, stop in bounds
            ]
            labels = [
                _MASK if has_hint else word.lower()
                for word, has_hint in zip(labels, hints)
            ]
            yield [
                " ".join([*labels[a:2], "_", *labels[2:b]]) for a, b in _CONTEXT_WINDOWS
            ]

    def _neighbours(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the four context words of each span, clipped to exclude the span itself, and a
        mask of those that exist on its line.
        """
        starts, stops = word_spans = self._runs(_IN_WORD)
        before = self._count_before(starts).take(spans[0])
        after = self._count_before(stops - 1).take(spans[1])
        # Pad each end with two empty sentinel words, which belong to no text's line.
        indices = np.array([before, before + 1, after + 2, after + 3])
        words = np.pad(word_spans, ((0, 0), (2, 2))).take(indices, axis=1)
        words[1, 1], words[0, 2] = words[1, 1].clip(max=spans[0]), words[0, 2].clip(
            min=spans[1]
        )
        return words, self._line_at.take(words[1]) == self._line_at.take(spans[0])

    def _has_telltale(self, spans: np.ndarray) -> np.ndarray:
        return np.not_equal(*self._telltales_before.take(spans))

    def _places(self, char_class: int) -> np.ndarray:
        return np.flatnonzero(self._classes & char_class > 0)

    def _count_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count how many of the ascending `offsets` precede each position in the text."""
        deltas = np.diff(offsets, prepend=-1, append=len(self.text))
        return np.arange(len(deltas), dtype=np.int32).repeat(deltas)

    def _runs(self, char_class: int) -> np.ndarray:
        in_class = self._classes & char_class > 0
        return (
            (np.flatnonzero(in_class[1:] != in_class[:-1]) + 1).reshape(-1, 2).T.copy()
        )

    def _run_stops(self, char_class: int) -> np.ndarray:
        in_class = self._classes & char_class > 0
        return np.flatnonzero(in_class[:-1] > in_class[1:]) + 1
