"""All addresses, numbers and account names in these tests are synthetic."""

import random
import re
import time
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import pii
from hourcast.llm.pii import BootstrapSettings, detect_pii, redact
from hourcast.llm.pii_contexts import Page
from hourcast.llm.pii_rules import find_seed_spans, find_spans
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

_FRAGMENTS = [
    *"a_@@..-- +(1)0é\n",
    "255",
    "256",
    "x@y.z",
    "1.2.3",
    "4111 1111",
    "0000",
    "+1 234",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_patterns(text):
    assert list(find_seed_spans(text)) == plain.find_seed_matches(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*_FRAGMENTS, *"A/%🙂\u2003"])).map("".join),
        max_size=3,
    )
)
def test_tokens_and_patterns_match_line_by_line_reference(texts):
    expected = {
        (i, line.start() + start, line.start() + stop): {
            " ".join(map(normalize_context_word, p)) for p in patterns
        }
        for i, text in enumerate(texts)
        for line in re.finditer(".+", text)
        for _, start, stop, _, patterns in plain.extract_mentions(line[0])
        if (start, stop) not in [span[1:] for span in find_spans(line[0])]
    }
    actual = {}
    for page in Page.cut(texts, range(len(texts))):
        tokens = page.tokens()[:, page.is_unclaimed(page.tokens())]
        positions = map(tuple, np.vstack(page.in_texts(tokens)).T)
        for position, hashes, pattern_texts in zip(
            positions, page.patterns(tokens).T, page.wordings(tokens)
        ):
            actual[position] = set(compress(pattern_texts, hashes))
    assert actual == expected


def normalize_context_word(word):
    return {"": "_", "0": "<id>"}.get(word, word[:32])


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "7.", "a@", "a.", "+1", "+1("])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + " @")
    assert time.process_time() - start_time < 5


CONTACTS = [(-i, f"Please reach me at user{i}@example.com") for i in range(1000)]
HANDLES = [(200 + i, f"Please reach me at pager-{7000 + i}") for i in range(40)]
ACCOUNTS = [(300 + i, f"Your account: pager-{7000 + i}") for i in range(40)]
UNSEEN_IDENTIFIERS = [(400, "🙂 Your account: ZX-99812, thanks"), (401, "ZX-99812")]
NON_PII_ROWS = [(500 + i, f"Fixed in build 10.0.{1900 + i}") for i in range(40)]
OVERLAPPING = [(600, "é +378282246310005 from 10.0.0.1, not 10.0.0.256")]
ROWS = (
    CONTACTS
    + HANDLES
    + ACCOUNTS
    + UNSEEN_IDENTIFIERS
    + NON_PII_ROWS
    + OVERLAPPING * 2
    + EDGE_CASE_TEXTS
)


@pytest.fixture(scope="module")
def findings(spark):
    return detect_pii(documents(spark, ROWS))


def spans_by_id(findings):
    return {
        row.doc_id: list(map(tuple, row.spans)) for row in findings.documents.collect()
    }


def test_bootstrapped_patterns_detect_unseen_identifiers(findings):
    spans = spans_by_id(findings)
    assert to_multiset(findings.documents, "doc_id") == to_multiset(
        (i,) for i, _ in ROWS
    )
    assert spans[0] == [("email", 19, 36)]
    assert all(spans[i] == [("identifier", 19, 29)] for i, _ in HANDLES)
    assert (spans[400], spans[401]) == (
        [("identifier", 16, 24)],
        [("identifier", 0, 8)],
    )
    assert spans[600] == [("phone", 2, 18), ("card", 3, 18), ("ip", 24, 32)]
    assert not any(spans[i] for i, _ in NON_PII_ROWS + EDGE_CASE_TEXTS)
    first_generation = dict(
        findings.patterns.groupBy("pattern").min("generation").collect()
    )
    assert (first_generation["me at _"], first_generation["your account: _"]) == (1, 2)


def test_single_generation_learns_only_seed_context_patterns(spark):
    spans = spans_by_id(
        detect_pii(documents(spark, ROWS), BootstrapSettings(generations=1))
    )
    assert spans[200] and spans[300] and not spans[400]


def test_trusted_patterns_match_identifiers_of_any_format(spark):
    names = ["jdoe42", "anna_k", "AB-123", "annak", *(f"u_{i}" for i in range(40))]
    contact_rows = [
        (100 + i, f"Please reach me at {name}.") for i, name in enumerate(names)
    ]
    login_rows = [
        (200 + i, f"login:{name}") for i, name in enumerate(names[4:] + ["bo_b"])
    ]
    non_pii_rows = [
        (300, "Please reach me at home"),
        (301, "Go home"),
        (302, "A home of one's own"),
    ]
    ambiguous_rows = [(400, f"Sent to user{i}@example.com") for i in range(20)]
    ambiguous_rows += [(500 + i, f"Sent to {'x' * i}") for i in range(1, 40)]
    rows = (
        CONTACTS
        + contact_rows
        + login_rows
        + non_pii_rows
        + ambiguous_rows
        + [(600, "Ask (Anna_K) first")]
    )
    spans = spans_by_id(
        detect_pii(documents(spark, rows), BootstrapSettings(generations=2))
    )
    assert all(
        spans[i] == [("identifier", 19, len(text) - 1)] for i, text in contact_rows
    )
    assert all(spans[i] == [("identifier", 6, len(text))] for i, text in login_rows)
    assert spans[600] == [("identifier", 5, 11)]
    assert not any(spans[i] for i, _ in non_pii_rows + ambiguous_rows[20:])


def test_rejects_pattern_that_mostly_matches_non_pii_words(spark):
    rows = [(i, f"the mailbox of user{i}@example.com") for i in range(40)]
    rows += [(100 + i, f"the mailbox of {'x' * i}") for i in range(1, 201)]
    rows += [(400, "a town of 250000"), (401, "it cost 250000 in all")]
    findings = detect_pii(documents(spark, rows))
    assert {i for i, spans in spans_by_id(findings).items() if spans} == set(range(40))
    assert findings.patterns.isEmpty()


def build_chained_context_corpus():
    """Return corpus rows and injected identifiers for three contexts, each trusted only after the previous one."""
    rng = random.Random(0)
    addresses = [f"user{i}@example.com" for i in range(900)]
    counts_by_prefix = {"anna": 200, "pager-90": 50, "b": 3}
    handles, logins, badges = (
        [f"{prefix}_{i}" for i in range(n)] for prefix, n in counts_by_prefix.items()
    )
    lines = [
        f"Write to {value} today" for value in [*addresses, *handles, "de", "250000"]
    ]
    lines += [
        f"(login:{value.upper()})." for value in handles + logins + addresses[:90]
    ]
    lines += [f"Badge no. {value}" for value in logins + addresses[:70] + badges]
    lines += [f"co {value} an" for value in addresses[:50] + ["250000", "v_2"] * 5]
    texts = (
        rng.choice(" \n").join([generate_text(i, 25), line, "qua"])
        for i, line in enumerate(lines)
    )
    return [*enumerate(texts), *EDGE_CASE_TEXTS], {*handles, *logins, *badges}


def test_spans_match_full_graph_reference_without_repeated_lookups(spark, monkeypatch):
    def lookup_spy(search, keys, texts):
        lookup_counts.update((search, id(texts), key) for (key,) in keys.collect())
        return original_lookup(search, keys, texts)

    lookup_counts, original_lookup, (rows, injected) = (
        Counter(),
        pii._CachedSearch._look_for,
        build_chained_context_corpus(),
    )
    monkeypatch.setattr(pii._CachedSearch, "_look_for", lookup_spy)
    monkeypatch.setattr(pii, "MAX_KEYS_PER_SCAN", 150)
    actual = detect_pii(documents(spark, rows)).documents.collect()
    expected = plain.reference_pii_spans([text or "" for _, text in rows])
    assert to_multiset(
        (row.doc_id, frozenset(map(tuple, row.spans))) for row in actual
    ) == to_multiset((i, frozenset(expected[text or ""])) for i, text in rows)
    identifiers = {
        text[start:stop]
        for text in expected
        for kind, start, stop in expected[text]
        if kind == "identifier"
    }
    assert {value.lower() for value in identifiers} == injected
    assert set(lookup_counts.values()) == {1}


def test_redaction(spark, findings):
    redacted = dict(
        redact(documents(spark, ROWS), findings).select("doc_id", "redacted").collect()
    )
    assert redacted[400] == "🙂 Your account: <identifier>, thanks"
    assert redacted[600] == "é <phone> from <ip>, not 10.0.0.256"
    assert (redacted[9001], redacted[9004]) == ("", "one")


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).documents.collect() == []
