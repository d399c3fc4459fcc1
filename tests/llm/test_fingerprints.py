import hashlib
import struct
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hourcast.llm import fingerprints as fp
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text


def reference_fingerprint(text):
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", dim), 42)
        for dim in range(fp.NUM_DIMENSIONS)
    ]
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    hashes_by_dim = (
        [xxhash.xxh64_intdigest(digest, seed) >> 48 for digest in digests]
        for seed in seeds
    )
    return "".join(
        f"{sum((h ^ 2**15) - 2**15 for h in hashes) % 2**32:08x}"
        for hashes in hashes_by_dim
    )


def test_fingerprints_match_brute_force(spark):
    actual_df = fp.with_fingerprints(documents(spark, EDGE_CASE_TEXTS))
    assert to_multiset(
        actual_df, "doc_id", fp.to_hex(F.col("fingerprint"))
    ) == to_multiset((i, reference_fingerprint(text)) for i, text in EDGE_CASE_TEXTS)


def of(text):
    return fp.fingerprint(F.lit(text))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    near_overflow = F.array_repeat(F.lit(2**31 - 1), fp.NUM_DIMENSIONS)
    checks = [
        of("a\nb\nc") == of("c\n\na\nb"),
        of("a\nb") != of("a\nb\nb"),
        fp.insert(of("a"), F.lit("b\nc")) == of("a\nb\nc"),
        fp.delete(of("a\nb\nb"), F.lit("b")) == of("a\nb"),
        fp.delete(fp.insert(near_overflow, F.lit("a")), F.lit("a")) == near_overflow,
    ]
    assert all(spark.range(1).select(*checks).first())


def run_compare_edits(spark, rows):
    schema = "text string, n_kept int, ending string, other_text string"
    return fp.compare_edits(spark.createDataFrame(rows, schema))


def test_incremental_update_matches_full_recompute(spark):
    prefix_lengths = [None, *range(-1, 12)]
    suffixes = [None, "x", "\ny\n"]
    rows = list(product([None, "é🙂\n\nb c\nd\n"], prefix_lengths, suffixes, [None]))
    actual_df = run_compare_edits(spark, rows).withColumn(
        "hex", fp.to_hex(F.col("edited_fingerprint"))
    )
    for row in actual_df.collect():
        prefix = (row.text or "")[: max(row.n_kept or 0, 0)]
        assert row.hex == reference_fingerprint(prefix + (row.ending or ""))


def test_similarity_matches_cosine_of_reference_fingerprints(spark):
    def cosine_similarity(*texts):
        a, b = (
            np.frombuffer(bytes.fromhex(reference_fingerprint(text)), ">i4") * 1.0
            for text in texts
        )
        return (
            1
            if (a == b).all()
            else max(a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1), 0)
        )

    texts = ["", "one line", *(generate_text(i % 3, 20 * i) for i in range(1, 9))]
    rows = [
        (a, len(a) * 2 // 3, b[: len(a) // 3], b) for a, b in product(texts, repeat=2)
    ]
    for row in run_compare_edits(spark, rows).collect():
        expected = cosine_similarity(
            row.text, row.text[: row.n_kept] + row.ending
        ), cosine_similarity(row.text, row[3])
        assert (row.near_edited, row.near_other) == pytest.approx(expected)


def test_similarity_approximates_paragraph_overlap(spark):
    texts = [generate_text(i, 360) for i in range(41)]
    rows = [(a, len(a) * 2 // 3, b[: len(a) // 3], b) for a, b in zip(texts, texts[1:])]
    avg_edited, avg_other = (
        run_compare_edits(spark, rows)
        .agg(F.avg("near_edited"), F.avg("near_other"))
        .first()
    )
    assert avg_edited == pytest.approx(0.65, abs=0.05) and avg_other < 0.08
    edge_cases_df = run_compare_edits(spark, [("a", 1, "", ""), (None, 0, "a", "")])
    assert to_multiset(edge_cases_df, "near_edited", "near_other") == to_multiset(
        [(1.0, 0.0), (0.0, 1.0)]
    )


def test_group_fingerprint_matches_combined_paragraphs(spark):
    docs_df = fp.with_fingerprints(
        documents(spark, [(1, "a\nb", "en"), (2, "b", "en"), (3, None)])
    )
    assert to_multiset(
        fp.aggregate_fingerprints(docs_df, "lang"),
        "lang",
        fp.to_hex(F.col("fingerprint")),
    ) == to_multiset(
        [("en", reference_fingerprint("b\na\nb")), (None, reference_fingerprint(""))]
    )


def test_handles_empty_input(spark):
    assert run_compare_edits(spark, []).collect() == []
