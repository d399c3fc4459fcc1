"""Predefined queries over the corpus operators, each a function of `(spark, data_dir)`.

Queries read all of `documents.parquet` or `pages.parquet` and return digests instead of texts, so
runs are cheap to compare. Vocabularies are loaded from the directory set in `TOKENIZER_DIR`.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (
    bpe,
    lines,
    mixing,
    pii,
    quality,
    simhash,
    substrings,
    token_files,
    warc,
)
from hourcast.llm.batches import map_batches
from hourcast.llm.pii_rules import BASE_KINDS
from hourcast.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning digests of the ids and bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path(BYTE_VOCABULARY))
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), ranks, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through ORC and return each document's offset, length and checksum."""
    docs = read_documents(spark, data_dir)
    path = new_scratch_path(spark, "tokens")
    tokenizer_path = get_vocabulary_path(WORD_VOCABULARY)
    token_files.write_tokens(docs, path, tokenizer_path, END_OF_DOCUMENT, wordwise=True)

    def compute_checksums(batch: pa.RecordBatch) -> list:
        id_lists = batch["token_ids"]
        ids = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_numpy())
        return [
            *batch.columns[:3],
            [zlib.crc32(ids[start:stop]) for start, stop in bounds],
        ]

    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(token_files.read_tokens(spark, path), compute_checksums, ddl)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.select("doc_id", fingerprint, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    return substrings.remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII seed counts by kind and all spans, including bootstrapped ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)
        )
        return F.array_join(entries, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash the remaining text."""
    return lines.drop_common_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    path = new_scratch_path(spark, "archive")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = warc.read_records(warc.read_index(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to 150% of the corpus size with cyclic weights 3, 1, 2. Return the number of
    words taken from each document and the schedule slots where its copies start.
    """
    doc_sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    mix = mixing.mix_sources(doc_sizes, mixing.cyclic_weights(doc_sizes))
    slots = F.col("copies.slot").alias("slots")
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", slots
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity under its language's model, and filter result."""
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    score_cols = [
        "perplexity",
        "word_perplexity",
        "upper_band",
        "word_lower_band",
        "word_upper_band",
    ]
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", *score_cols)
