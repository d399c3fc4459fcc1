import random
from functools import reduce

import numpy as np
import pytest

from hourcast.llm import simhash
from hourcast.llm.components import connected_components
from hourcast.llm.gray_index import GrayForest
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text
from tests.llm.plain import (
    find_connected_components,
    find_hamming_pairs,
    to_signed_int64,
    reference_simhash_groups,
)

ROWS = EDGE_CASE_TEXTS + [
    (i, f"{generate_text(i % 6, 300)} {generate_text(i, i % 9)}") for i in range(90)
]


@pytest.fixture(scope="module")
def expected():
    groups = reference_simhash_groups(ROWS)
    assert (
        len({fingerprint for _, fingerprint, _ in groups})
        > len({component_id for _, _, component_id in groups}) + 10
    )
    return groups


def test_groups_match_brute_force(spark, expected):
    actual = simhash.find_near_duplicates(documents(spark, ROWS))
    assert to_multiset(actual, "doc_id", "fingerprint", "component_id") == to_multiset(
        expected
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, expected):
    docs = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = [
        (i, "mine") for i, _, component_id in set(expected) if i == component_id
    ]
    assert to_multiset(deduplicated_df, "doc_id", "rows") == to_multiset(expected_rows)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_splitting_dense_cluster_into_segments_preserves_connectivity(spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        )
        for centre in rng.choices(centres, [20, 1, 1, 1, 1, 1], k=700)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.find_hamming_edges(
        fingerprints_df, radius, segment_size=32
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_hamming_pairs(values, radius)
    )


def test_index_finds_all_pairs_and_prunes_most_comparisons():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 30_000, dtype=np.uint64)
    two_bit_masks = np.uint64(5) << rng.integers(0, 60, 500, np.uint64)
    values = np.append(values, values[:500] ^ two_bit_masks)
    gray_ranks = reduce(
        lambda bits, shift: bits ^ bits >> np.uint64(shift),
        (1, 2, 4, 8, 16, 32),
        values,
    )
    forest = GrayForest(values[gray_ranks.argsort()], np.zeros(len(values)))
    root = np.array([0])
    assert sum(len(left) for left, _ in forest.near_pairs(root, root, 2)) == 500
    assert forest.comparisons < 0.1 * len(values) ** 2 / 2


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(100)] + [(-1, -i) for i in range(2, 200)]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert set(labels) == set(range(-199, 101))
    assert labels[-1] != labels[0]
    assert all(label == labels[-1 if node < 0 else 0] for node, label in labels.items())


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
