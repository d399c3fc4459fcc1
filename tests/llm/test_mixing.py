from bisect import bisect
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hourcast.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

SOURCES = ["web"] * 9 + ["Books", "Books", "", "é", "\uffff", "🙂", "🙂", None]
ROWS = [
    *(
        (i, generate_text(i, 20 + i % 50), None, SOURCES[i % len(SOURCES)])
        for i in range(250)
    ),
    *((i, text, None, "web") for i, text in EDGE_CASE_TEXTS),
    (300, "", None, "nothing but blanks"),
]
SETTINGS = mixing.MixSettings(block_words=64)


def build_mix_plan(docs):
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(sizes_df, mixing.cyclic_weights(sizes_df), SETTINGS)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


def expected_targets():
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sampled_word_counts_match_source_targets(mix):
    sizes, targets = expected_targets()
    sampled_words = Counter()
    for row in mix.documents.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert to_multiset(mix.documents, "doc_id", "size") == to_multiset(
        (i, len(split_words(t))) for i, t, *_ in ROWS
    )


def test_slots_and_word_counts_match_reference_van_der_corput_schedule(spark, mix):
    (sizes, targets), block_words = expected_targets(), SETTINGS.block_words
    sources = sorted(sizes, key=lambda source: (source is None, source))
    budgets = {source: int(targets[source] + Fraction(1, 2)) for source in sources}
    cumulative_blocks = list(
        accumulate(-(-budgets[source] // block_words) for source in sources)
    )
    bits = (cumulative_blocks[-1] - 1).bit_length()
    slots = defaultdict(list)
    for slot in range(2**bits):
        if (bit_reversed := int(f"{slot:0{bits}b}"[::-1], 2)) < cumulative_blocks[-1]:
            slots[sources[bisect(cumulative_blocks, bit_reversed)]].append(slot)

    sort_key = F.xxhash64(F.lit(0), "doc_id", "text_hash")
    offsets = Counter()
    expected = []
    for doc_id, _, source, size in (
        mixing.compute_document_sizes(documents(spark, ROWS))
        .orderBy(sort_key)
        .collect()
    ):
        starts = (offsets[source], offsets[source] + sizes[source])
        epoch_spans = [(start, min(size, budgets[source] - start)) for start in starts]
        copies = sorted(
            (slots[source][pos // block_words], pos % block_words, n)
            for pos, n in epoch_spans
            if n > 0
        )
        expected.append((doc_id, sum(n for *_, n in copies), *copies))
        offsets[source] += size
    actual = (
        (row.doc_id, row.taken, *map(tuple, row.copies))
        for row in mix.documents.collect()
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_slots_contain_fixed_size_single_source_blocks(mix):
    pieces_by_slot = defaultdict(list)
    partial_block_counts = Counter()
    for piece in mix.pieces.orderBy("place").collect():
        pieces_by_slot[piece.slot].append(piece)
    for pieces in pieces_by_slot.values():
        (source,) = {piece.source for piece in pieces}
        end_offsets = [piece.place + piece.n_words for piece in pieces]
        assert [piece.place for piece in pieces] == [0, *end_offsets[:-1]]
        partial_block_counts[source] += end_offsets[-1] != SETTINGS.block_words
    assert max(partial_block_counts.values()) <= 1


def test_every_schedule_prefix_approximates_quota_proportions(spark):
    quotas = {"a": 700, "b": 250, "c": 47, "d": 3}
    schedule_df = mixing.schedule_blocks(
        spark.createDataFrame(quotas.items(), "stream string, quota long")
    )
    block_counts = Counter()
    for n, slot in enumerate(schedule_df.orderBy("slot").collect(), 1):
        assert slot.block == block_counts[slot.stream]
        block_counts[slot.stream] += 1
        assert all(
            abs(block_counts[stream] - n * quota / 1000) < 4
            for stream, quota in quotas.items()
        )
    assert block_counts == quotas


def test_mix_is_independent_of_partitioning(spark, mix):
    repartitioned_mix = build_mix_plan(documents(spark, ROWS[::-1], partitions=5))
    assert to_multiset(repartitioned_mix.pieces, "*") == to_multiset(mix.pieces, "*")
    row_json = F.to_json(F.struct("*"))
    assert to_multiset(repartitioned_mix.documents, row_json) == to_multiset(
        mix.documents, row_json
    )


def test_repeats_full_documents_by_rounded_epoch_count(spark, mix):
    docs = documents(spark, ROWS)
    expected_counts = Counter()
    for row in mix.documents.filter("size > 0").collect():
        expected_counts[row.doc_id, row.size] += int(row.taken / row.size + 0.5)
    repeated_df = mixing.repeat_documents(docs, mix)
    assert repeated_df.columns == docs.columns
    assert (
        Counter((r.doc_id, len(split_words(r.text))) for r in repeated_df.collect())
        == +expected_counts
    )


def test_repeated_documents_are_ordered_by_slot(spark, mix):
    copies_df = mix.documents.select("*", F.inline("copies")).filter(
        "2 * n_words >= size"
    )
    repeated_df = mixing.repeat_documents(documents(spark, ROWS), mix).select("doc_id")
    assert (
        repeated_df.collect()
        == copies_df.orderBy("slot", "place").select("doc_id").collect()
    )


def test_custom_weights_can_downsample_and_exclude_sources(spark):
    rows = [(i, "w " * 10, None, "abc"[i % 3]) for i in range(60)]
    sizes_df = mixing.compute_document_sizes(documents(spark, rows))
    weights_df = spark.createDataFrame(
        [("a", 0.75), ("b", 0.25)], "source string, weight double"
    )
    mix = mixing.mix_sources(
        sizes_df, weights_df, mixing.MixSettings(share=0.5, max_epochs=1)
    )
    sampled_words = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert sampled_words == {"a": 200, "b": 100, "c": 0}


def test_empty_input(spark):
    assert build_mix_plan(documents(spark, [])).documents.collect() == []
