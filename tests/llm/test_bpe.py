import random
import struct
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hourcast.llm import bpe
from hourcast.llm.merge_replay import MergeTable, replay_merges
from hourcast.llm.queries import BYTE_VOCABULARY, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents
from tests.llm.plain import build_tiktoken_encoder

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path(BYTE_VOCABULARY))


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(1)
    alphabet = [*"aab  \n\t'stré1٣.!è…\u00a0\u2028\u3000\x85", "'ll", "<|endoftext|>"]
    rows = EDGE_CASE_TEXTS + [
        (i, "".join(rng.choices(alphabet, k=60))) for i in range(400)
    ]
    rows.append((400, " ".join(f"a{chr(code)}1" for code in range(0x800))))
    encode = build_tiktoken_encoder(ranks)
    expected = [(i, encode(text or ""), (text or "").encode()) for i, text in rows]

    actual = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks).collect()
    assert to_multiset(
        (r.doc_id, r.n_tokens, tuple(r.token_ids), bytes(r.decoded)) for r in actual
    ) == to_multiset((i, len(ids), tuple(ids), data) for i, ids, data in expected)
    packed_df = bpe.decode(
        bpe.encode(documents(spark, rows), ranks, packed=True), ranks
    )
    assert to_multiset(packed_df, "doc_id", "token_ids", "decoded") == to_multiset(
        (i, struct.pack(f"<{len(ids)}I", *ids), data) for i, ids, data in expected
    )


def test_pretokenization_matches_tiktoken_for_all_unicode_scripts(spark):
    # With this vocabulary, adjacent bytes merge if and only if pre-tokenization keeps them together.
    pairs = [bytes([first, lead]) for first in b"a1!" for lead in range(0xC2, 0xF5)]
    ranks = BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    chars = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = (
        "".join(f" a{c} 1{c} !{c}" for c in chunk) for chunk in batched(chars, 999)
    )
    rows = list(enumerate(texts))
    encode = build_tiktoken_encoder(ranks)
    encoded_df = bpe.encode(documents(spark, rows), ranks, packed=True)
    expected = ((i, np.array(encode(text), "<u4").tobytes()) for i, text in rows)
    assert to_multiset(encoded_df, "doc_id", "token_ids") == to_multiset(expected)


def reference_bpe_encode(word, ranks):
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


_TOKENS = [
    bytes(letters) for size in range(2, 6) for letters in product(b"ab", repeat=size)
]
_WORDS = st.lists(st.text("ab", max_size=30), max_size=8)


@settings(deadline=None, max_examples=150)
@given(st.permutations(_TOKENS), st.integers(0, 60), _WORDS)
def test_replay_merges_matches_reference_for_any_rank_order(tokens, n_tokens, words):
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens[:n_tokens])}
    actual = replay_merges(pa.array(words, pa.binary()), MergeTable(ranks)).to_pylist()
    assert actual == [reference_bpe_encode(word.encode(), ranks) for word in words]


def test_in_vocabulary_word_is_encoded_without_merges(spark):
    ranks = BYTE_RANKS | {b"abc": 256}
    (row,) = bpe.encode(documents(spark, [(1, "abc,abcd")]), ranks).collect()
    assert (
        row.token_ids == build_tiktoken_encoder(ranks)("abc,abcd") == [256, *b",abcd"]
    )


def test_decode_handles_null_and_rejects_unknown_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([104, 105],)], "token_ids array<int>")
    assert to_multiset(bpe.decode(ids_df, BYTE_RANKS), "decoded") == to_multiset(
        [(b"",), (b"hi",)]
    )
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(256) AS token_ids"), BYTE_RANKS).collect()


def test_encodes_empty_input_without_shuffle(spark):
    encoded_df = bpe.encode(
        spark.createDataFrame([], "doc_id long, text string"), BYTE_RANKS
    )
    assert bpe.decode(encoded_df, BYTE_RANKS).collect() == []
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()
