import re
from collections import defaultdict

import pytest

from hourcast.llm.lines import drop_common_lines, build_keep_bitmaps
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

BOILERPLATE_VARIANTS = [
    "All rights reserved",
    " all RIGHTS reserved\r",
    "\x0ball rights reserved\t",
]
LONG_TEXT = "\n".join(
    "all rights reserved" if i in (0, 63, 64, 999) else f"n{i}" for i in range(2000)
)
ROWS = [
    *EDGE_CASE_TEXTS,
    *(
        (
            i,
            f"{generate_text(i, 20)}\n\n{BOILERPLATE_VARIANTS[i % 3]}\n \n{'éÉ'[i % 2]}té",
        )
        for i in range(12)
    ),
    *((20 + i, "only nine\nonly nine") for i in range(9)),
    *((40 + i, f"Exactly TEN é{' ' * i}") for i in range(10)),
    *[(60, "one row many times")] * 12,
    (70, LONG_TEXT),
]


def normalize_line(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\f\r"))


@pytest.mark.parametrize("keep_first", [False, True])
def test_drop_common_lines_matches_brute_force(spark, keep_first):
    occurrences, expected = defaultdict(set), []
    for doc_id, text in ROWS:
        for line_index, line in enumerate((text or "").split("\n")):
            occurrences[normalize_line(line)].add((doc_id, text, line_index))

    def should_keep(occurrence, key):
        is_common = key and len({other[:2] for other in occurrences[key]}) >= 10
        return not is_common or keep_first and occurrence == min(occurrences[key])

    for doc_id, text in ROWS:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line_index, line in enumerate(lines)
            if should_keep((doc_id, text, line_index), normalize_line(line))
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                "\n".join(kept_lines),
                "mine",
            )
        )
    actual_df = drop_common_lines(documents(spark, ROWS), keep_first=keep_first)
    assert to_multiset(
        actual_df, "doc_id", "n_lines", "n_dropped", "kept_text", "text_hash"
    ) == to_multiset(expected)


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    bitmaps = dict(
        build_keep_bitmaps(documents(spark, ROWS))
        .select("doc_id", "keep_bitmap")
        .collect()
    )
    assert set(bitmaps) == {*range(12), *range(40, 50), 70}
    assert list(map(tuple, bitmaps[70])) == [
        (0, 2**63 - 2),
        (0, ~1),
        (13, ~(1 << 999 % 64)),
    ]


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_preserves_existing_keep_bitmap_column(spark):
    cleaned_df = drop_common_lines(
        documents(spark, [(1, "same"), (2, "same")]), min_documents=2
    )
    assert to_multiset(cleaned_df, "keep_bitmap", "n_dropped") == to_multiset(
        [("mine", 1)] * 2
    )
