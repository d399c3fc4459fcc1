"""End-to-end tests of the predefined queries on the provided datasets."""

import base64
import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hourcast.llm import queries, queries_sql
from hourcast.llm.bpe import read_ranks
from tests.llm import plain
from tests.llm.corpus import to_multiset, documents, split_words
from tests.support import assert_matches_sql, temporary_conf


@pytest.fixture(autouse=True)
def several_batches_per_task(spark):
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "128k"}):
        yield


@pytest.fixture(scope="module")
def docs(small_data_dir):
    return (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_uint32_le(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_common_lines(spark, data_dir):
    assert_matches_sql(
        queries.common_lines(spark, data_dir), queries_sql.COMMON_LINES, data_dir
    )


def test_repeated_passages(spark, data_dir):
    actual = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(actual, queries_sql.REPEATED_PASSAGES, data_dir)


def test_bpe_round_trip(spark, small_data_dir, docs):
    encode = plain.build_tiktoken_encoder(
        read_ranks(queries.get_vocabulary_path(queries.BYTE_VOCABULARY))
    )
    assert to_multiset(
        queries.bpe_round_trip(spark, small_data_dir), "*"
    ) == to_multiset(
        (
            doc["doc_id"],
            len(ids),
            sha256(pack_uint32_le(ids)),
            sha256(doc["text"].encode()),
        )
        for doc in docs
        for ids in [encode(doc["text"])]
    )


def test_orc_token_files(spark, small_data_dir, docs):
    encode = Tokenizer.from_file(
        queries.get_vocabulary_path(queries.WORD_VOCABULARY)
    ).encode
    expected, offset = [], 0
    for doc in docs:
        ids = [*encode(doc["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(pack_uint32_le(ids)))
        )
        offset += len(ids)
    assert to_multiset(
        queries.orc_token_files(spark, small_data_dir), "*"
    ) == to_multiset(expected)


def test_simhash_groups(spark, small_data_dir, docs):
    groups = plain.reference_simhash_groups(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    expected = [
        (i, f"{fingerprint % 2**64:016x}", component_id)
        for i, fingerprint, component_id in groups
    ]
    assert to_multiset(
        queries.simhash_groups(spark, small_data_dir), "*"
    ) == to_multiset(expected)


def test_personal_data(spark, small_data_dir, docs):
    actual = queries.personal_data(spark, small_data_dir).orderBy("doc_id").collect()
    for row, doc in zip(actual, docs, strict=True):
        seeds = sorted(plain.find_seed_matches(doc["text"]), key=lambda span: span[1])
        serialized_spans, kind_counts = [f"{k}:{a}:{b}" for k, a, b in seeds], Counter(
            k for k, _, _ in seeds
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert all(
            row[f"n_{kind}"] == kind_counts[kind] for kind in plain.SEED_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_warc_round_trip(spark, small_data_dir):
    pages = pq.read_table(f"{small_data_dir}/pages.parquet").to_pylist()
    payloads = {page["page_id"]: page["html"].encode() for page in pages}
    actual = queries.warc_round_trip(spark, small_data_dir)
    assert to_multiset(
        actual, "page_id", "payload_bytes", "payload_digest"
    ) == to_multiset(
        (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for i, data in payloads.items()
    )


def test_source_mix(spark, small_data_dir, docs):
    actual = queries.source_mix(spark, small_data_dir).orderBy("doc_id").collect()
    sampled_words = Counter()
    for row, doc in zip(actual, docs, strict=True):
        assert row.taken <= 2 * row.size == 2 * len(split_words(doc["text"]))
        sampled_words[doc["source"], row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sampled_words.total() == pytest.approx(
        1.5 * sum(row.size for row in actual), abs=len(sampled_words)
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    confusion_matrix = to_multiset(
        predictions_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


@pytest.mark.parametrize(
    "query, column, value",
    [
        (queries.bpe_round_trip, "n_tokens", 0),
        (queries.orc_token_files, "n_tokens", 1),
        (queries.simhash_groups, "component_id", 7),
        (queries.repeated_passages, "kept_sha256", sha256(b"")),
        (queries.quality_verdicts, "kept", False),
    ],
)
def test_all_null_text_column(spark, tmp_path, query, column, value):
    documents(spark, [(7, None), (None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(query(spark, str(tmp_path)), "doc_id", column) == to_multiset(
        [(7, value), (None, value)]
    )
