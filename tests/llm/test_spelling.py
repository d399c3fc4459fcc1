import random
import re

import pytest

from hourcast.llm.spelling import (
    VariantRules,
    group_variants,
    extract_words,
    likely_edits,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_conflicting_columns,
)


def create_word_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "spelling string, n int")
    words_df = with_conflicting_columns(counts_df).drop("word")
    return words_df.selectExpr("*", "explode(array_repeat(spelling, n)) AS word")


def dense_vocabulary():
    rng = random.Random(0)
    words = {"".join(rng.choices("abé🙂", k=rng.randrange(2, 8))) for _ in range(700)}
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 20, 200, 2000]) for word in sorted(words)
    }
    long_word = "ab" * 3000
    return counts | {
        long_word: 2,
        long_word[1:]: 30,
        long_word[:-1] + "é": 2,
        "a" * 9: 2,
        "a" * 10: 20,
    }


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 800])
def test_groups_match_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    counts = dense_vocabulary()
    actual = group_variants(
        create_word_occurrences_df(spark, counts), VariantRules(3), max_broadcast_bytes
    )
    expected = plain.reference_spelling_variants(counts, min_length=3)
    assert to_multiset(actual, "*") == to_multiset(expected)
    assert any(
        root not in (word, preferred_form)
        for word, preferred_form, root, *_ in expected
    )


def test_resolves_preferred_forms_ties_and_roots(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperet": 2,
        "seperit": 20,
    }
    counts |= {"unrelated": 2, "separatte": 1, "sepera": 50, None: 5, "": 5}
    assert to_multiset(
        group_variants(create_word_occurrences_df(spark, counts)), "*"
    ) == to_multiset(
        [
            ("separate", None, "separate", 2000, 1, None),
            ("seperate", "separate", "separate", 200, 2, 2000),
            ("seperat", "seperate", "separate", 20, 3, 200),
            ("seperit", None, "seperit", 20, 2, None),
            ("seperet", "seperat", "separate", 2, 2, 20),
            ("unrelated", None, "unrelated", 2, 0, None),
        ]
    )


def test_filters_prune_most_out_of_vocabulary_edits(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)
    ]
    vocabulary_df = spark.createDataFrame(enumerate(words), "rank long, word string")
    # Each word has over 100 candidate edits before filtering.
    assert 0 < likely_edits(vocabulary_df, 1 << 20).count() < len(words) / 4


def test_extracts_words_from_edge_case_texts(spark):
    rows = [*EDGE_CASE_TEXTS, (1, "ÉCOLE×Straße2go l'Été_ĀB")]
    assert to_multiset(extract_words(documents(spark, rows), 2), "*") == to_multiset(
        (i, re.sub("[A-Z]", lambda match: match[0].lower(), word))
        for i, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]{2,}", text or "")
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "short short")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert group_variants(extract_words(documents(spark, rows))).collect() == []
