import random

import pytest

from hourcast.llm import relays
from hourcast.llm.substrings import remove_repeated_passages, find_repeated_intervals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)
from tests.support import temporary_conf, get_executed_plan


def reference_substring_dedup(rows, width):
    def extract_ngrams(words):
        return [
            (pos, " ".join(words[pos : pos + width]))
            for pos in range(len(words) - width + 1)
        ]

    tokenized_docs = [(i, split_words(text)) for i, text in rows]
    min_doc_ids = {}
    for i, words in tokenized_docs:
        for _, ngram in extract_ngrams(words) if i is not None else []:
            min_doc_ids[ngram] = min(i, min_doc_ids.get(ngram, i))
    for i, words in tokenized_docs:
        duplicate_starts = [
            pos
            for pos, ngram in extract_ngrams(words)
            if i is not None and min_doc_ids[ngram] < i
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield i, len(words), len(removed_positions), deduplicated_text


@pytest.mark.parametrize("width", [1, 4, 50])
def test_removal_matches_brute_force(spark, width):
    rng = random.Random(0)
    passages = [generate_text(size, size) for size in (49, 50, 51, 120)]
    rows = EDGE_CASE_TEXTS + [
        (
            i,
            "\t".join(
                rng.choice([*passages, generate_text(f"{i} {part}", 30)])
                for part in range(3)
            ),
        )
        for i in rng.sample(range(1000), 60)
    ]
    actual = remove_repeated_passages(documents(spark, rows), width)
    columns = ("doc_id", "n_words", "n_removed", "kept_text")
    assert to_multiset(actual, *columns) == to_multiset(
        reference_substring_dedup(rows, width)
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_intervals_are_maximal_and_respect_document_boundaries(spark, partitions):
    rows = [
        (1, "a b c - d e f"),
        (2, "a b c d e f x a b c"),
        (3, "d e f"),
        (4, "q r s q r s"),
    ]
    actual = find_repeated_intervals(
        documents(spark, rows, partitions), 3, text_bytes_per_bucket=2
    )
    assert {
        row.doc_id: list(map(tuple, row.intervals)) for row in actual.collect()
    } == {
        2: [(0, 6), (7, 10)],
        3: [(0, 3)],
    }


def test_relayed_and_direct_shuffles_produce_same_intervals(spark, monkeypatch):
    overlapping_rows = [
        (
            i,
            f"{generate_text(i % 7, 30)} {generate_text(f'own {i}', 20)} {generate_text(0, 9)}",
        )
        for i in range(80)
    ]
    docs = documents(spark, EDGE_CASE_TEXTS + overlapping_rows, 4)
    direct_df = find_repeated_intervals(docs, 4)
    monkeypatch.setattr(relays, "MAX_FAN_OUT", 4)
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        relayed_df = find_repeated_intervals(docs, 4, text_bytes_per_bucket=5000)
        assert "relay" in get_executed_plan(
            relayed_df
        ) and "relay" not in get_executed_plan(direct_df)
        results = [sorted(map(str, df.collect())) for df in (direct_df, relayed_df)]
    assert results[0] == results[1] and len(results[0]) >= 79


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
