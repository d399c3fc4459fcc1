"""Brute-force reference implementations of selected operators."""

import math
import os
import re
from collections import defaultdict
from itertools import combinations

import regex
import tiktoken
import xxhash

from hourcast.llm.bpe import SPLIT_PATTERN
from hourcast.llm.pii_rules import find_spans, is_ordinary_token
from tests.llm.corpus import split_words

SEED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_seed_matches(text):
    return [
        (kind, *match.span())
        for kind, pattern in SEED_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def extract_mentions(line):
    """Yield (kind, start, stop, value, patterns) for a line's seeds, candidates and other tokens."""
    spans = find_spans(line)
    covered_offsets = {
        offset for _, start, stop in spans for offset in range(start, stop)
    }
    for match in regex.finditer(r"[\w@.+%/-]+", line):
        start, stop = match.start(), match.start() + len(match[0].rstrip("./-"))
        if regex.search(r"\w", match[0]) and covered_offsets.isdisjoint(
            range(start, stop)
        ):
            spans.append((None, start, stop))
    for kind, start, stop in spans:
        context = [None, None, *line[:start].split()][-2:], [
            *line[stop:].split(),
            None,
            None,
        ][:2]
        left2, left1, right1, right2 = (
            w and ("0" if re.search("[0-9@]", w) else w.lower())
            for w in sum(context, [])
        )
        patterns = {
            (left1, ""),
            (left2, left1, ""),
            (left1, "", right1),
            ("", right1, right2),
        }
        yield kind, start, stop, line[start:stop].lower(), {
            p for p in patterns if None not in p
        }


def reference_pii_spans(texts, n_iterations=3):
    """Return each text's PII spans by propagating confidence over the full token-pattern graph."""
    mentions = []
    matches_by_pattern = defaultdict(set)
    texts_by_value = defaultdict(set)
    for text in set(texts):
        for line in re.finditer(".+", text):
            for kind, start, stop, value, patterns in extract_mentions(line[0]):
                mentions.append(
                    (text, kind, line.start() + start, line.start() + stop, value)
                )
                texts_by_value[value].add(text)
                for pattern in patterns:
                    matches_by_pattern[pattern].add((value, text))
    pii_scores = {value: 1 for _, kind, _, _, value in mentions if kind}
    for _ in range(n_iterations):
        candidates = defaultdict(list)
        for matches in matches_by_pattern.values():
            values, z2 = {value for value, _ in matches}, 1.96**2
            n = len(values)
            precision = sum(pii_scores.get(value, 0) for value in values) / len(values)
            margin = math.sqrt(z2 * precision * (1 - precision) / n + (z2 / n / 2) ** 2)
            confidence = (precision + z2 / n / 2 - margin) / (1 + z2 / n)
            if len(values & pii_scores.keys()) >= 5 and confidence >= 0.6:
                for value, text in matches:
                    candidates[value].append((confidence, text))
        for value in candidates.keys() - pii_scores.keys():
            confidences, matched_texts = zip(*candidates[value])
            if not is_ordinary_token(value) or 2 * len(set(matched_texts)) >= len(
                texts_by_value[value]
            ):
                pii_scores[value] = 0.9 * max(confidences)
    spans = {text: set() for text in texts}
    for text, kind, start, stop, value in mentions:
        if value in pii_scores:
            spans[text].add((kind or "identifier", start, stop))
    return spans


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_hamming_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def reference_simhash_groups(rows):
    fingerprints = [(i, to_signed_int64(reference_simhash(text))) for i, text in rows]
    hashes = {simhash for _, simhash in fingerprints}
    components = find_connected_components(hashes, find_hamming_pairs(hashes, 3))
    return [
        (
            i,
            simhash,
            min(
                (
                    j
                    for j, h in fingerprints
                    if h in components[simhash] and j is not None
                ),
                default=None,
            ),
        )
        for i, simhash in fingerprints
    ]


def build_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def is_one_edit_apart(longer, shorter):
    prefix_len = len(os.path.commonprefix([longer, shorter]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(longer) == len(shorter)) :]
    )


def reference_spelling_variants(counts, min_length=7):
    """Return (word, form, root, n, n_near, form_n) rows by comparing all pairs of words."""
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    neighbours = {word: [] for word in counts}
    for shorter, longer in combinations(sorted(counts, key=len), 2):
        if len(longer) - len(shorter) < 2 and is_one_edit_apart(longer, shorter):
            neighbours[shorter].append(longer)
            neighbours[longer].append(shorter)

    def find_correction(word):
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        return (
            most_frequent
            if most_frequent and counts[most_frequent] >= 10 * counts[word]
            else None
        )

    def find_root(word):
        return find_root(find_correction(word)) if find_correction(word) else word

    return [
        (
            word,
            find_correction(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_correction(word)),
        )
        for word, n in counts.items()
    ]
