"""Group rare spelling variants under frequent words at edit distance one.

A word has hundreds of possible edits, and almost none of them are in the vocabulary. Tasks probe
broadcast Bloom filters of the vocabulary with each edit, and only those that pass are shuffled. A
join with the vocabulary then removes the false positives, which makes the result exact.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import arrow_schema, map_batches, broadcast_per_worker
from hourcast.llm.distributed import (
    MAX_BROADCAST_BYTES,
    join_salted,
    stash,
    with_offsets,
)
from hourcast.llm.documents import text_or_empty
from hourcast.llm.edit_filters import BloomFilters, Shards, CodePointWords
from hourcast.session import get_task_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Filters are built in parallel, in pages of this many blocks.
_PAGE_BLOCKS = 1 << 12

_EDITS_SCHEMA = "rank long, word string"


@dataclass(frozen=True)
class VariantRules:
    """Variant thresholds. A word needs at least `min_length` code points and `min_count`
    occurrences. It is a variant of a word one edit away and at least `min_ratio` times as frequent.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: float = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "words cannot be empty, and a form must be commoner than its variants"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and an ASCII-lowercased `word` for every maximal run of at least `min_length`
    `letters`. Null or empty texts produce no rows, and duplicate rows each produce their own words.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("run"))
    # `translate` is slow, and most words have no uppercase letters.
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("run").rlike("[A-Z]"), lowercased).otherwise(F.col("run"))
    return words.select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per `word` in `occurrences` that meets the length and frequency thresholds.

    `n` counts its occurrences, and `n_near` the words that differ from it by one inserted, deleted
    or substituted code point. The canonical `form` is the most frequent of those, with ties broken
    by code point order. If it is not frequent enough, `form` and its count `form_n` are null.
    `root` is the last word in the chain of forms. Nulls are ignored; empty input returns no rows.

    Filters larger than `max_broadcast_bytes` are broadcast and probed in chunks, which does not
    change the result.
    """
    vocabulary = _build_vocabulary(occurrences, rules)
    edges = _find_one_edit_pairs(vocabulary, max_broadcast_bytes).selectExpr(
        "stack(2, rank, other, other, rank) AS (rank, other)"
    )
    neighbour_stats = edges.groupBy("rank").agg(
        F.count("*").alias("n_near"), F.min("other").alias("best")
    )
    # No hot join keys: the number of rows sharing a `best` word is bounded by its possible edits.
    forms = vocabulary.selectExpr("rank AS best", "word AS form", "n AS form_n")
    is_variant = F.col("form_n") >= rules.min_ratio * F.col("n")
    words = vocabulary.join(neighbour_stats.join(forms, "best"), "rank", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(is_variant, F.col(name)).alias(name) for name in ("form", "form_n")),
    )
    words = stash(words, "forms")
    words_with_roots = words.join(_find_roots(words), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return words_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _build_vocabulary(occurrences: DataFrame, rules: VariantRules) -> DataFrame:
    """Return each `word`, its count `n` and its `rank` by descending count, then by word."""
    words = occurrences.select(F.make_valid_utf8("word").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    meets_thresholds = (F.length("word") >= rules.min_length) & (
        F.col("n") >= rules.min_count
    )
    counts = stash(counts.filter(meets_thresholds), "word-counts").withColumn(
        "rarity", -F.col("n")
    )
    ranked = with_offsets(counts, [], ["rarity", "word"], F.lit(1), "rank")
    return stash(ranked.select("word", "n", "rank"), "vocabulary")


def _find_one_edit_pairs(vocabulary: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as `rank` and `other`."""
    edits = likely_edits(vocabulary, max_broadcast_bytes)
    return edits.join(vocabulary.selectExpr("word", "rank AS other"), "word").drop(
        "word"
    )


def likely_edits(vocabulary: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Return each edit that passes the Bloom filters as `word`, with its source word's `rank`."""
    spark = vocabulary.sparkSession
    words = vocabulary.select("rank", "word")
    # Small enough to collect: k distinct word lengths require at least k^2 / 2 letters.
    shards = Shards.sized(dict(words.groupBy(F.length("word")).count().collect()))
    if not len(shards.lengths):
        return words
    alphabet = _collect_alphabet(words)
    page_size = max(min(_PAGE_BLOCKS, max_broadcast_bytes // 8), 1)
    pages = _build_filter_pages(words, shards, page_size)
    n_blocks = int(shards.starts[-1])
    chunk_size = max(max_broadcast_bytes // 8 // page_size, 1) * page_size
    results = []
    for offset in range(0, n_blocks, chunk_size):
        blocks = np.zeros(min(chunk_size, n_blocks - offset), np.uint64)
        for start, page_data in pages.filter(
            f"start >= {offset} AND start < {offset + chunk_size}"
        ).collect():
            blocks[start - offset :][:page_size] = np.frombuffer(page_data, np.uint64)[
                : n_blocks - start
            ]
        lengths = shards.within(offset, chunk_size).tolist()
        probe_words = words.filter(
            F.length("word").between(lengths[0], lengths[-1] + 1)
        )
        get_filters = broadcast_per_worker(spark, BloomFilters(shards, offset, blocks))
        candidates = _probe_filters(
            probe_words.repartition(get_task_count(spark), "rank"),
            get_filters,
            alphabet,
        )
        # Materialize the results so each chunk finishes before the next is broadcast.
        results.append(
            candidates if n_blocks <= chunk_size else stash(candidates, "edits")
        )
    return reduce(DataFrame.union, results)


def _collect_alphabet(words: DataFrame) -> np.ndarray:
    def get_distinct_letters(batch: pa.RecordBatch) -> list:
        return [np.flatnonzero(np.bincount(CodePointWords(batch["word"]).letters))]

    letters = map_batches(words.select("word"), get_distinct_letters, "letter long")
    return np.array(sorted(letters.agg(F.collect_set("letter")).first()[0]), np.uint32)


def _build_filter_pages(words: DataFrame, shards: Shards, page_size: int) -> DataFrame:
    """Build the Bloom filters as one row per page, with its `start` block index and `blocks`."""

    def compute_entries(batch: pa.RecordBatch) -> list:
        block_ids, masks = CodePointWords(batch["word"]).entries(shards)
        return [
            block_ids - block_ids % page_size,
            block_ids % page_size,
            masks.view(np.int64),
        ]

    def build_page(group: pa.Table) -> pa.Table:
        blocks = np.zeros(page_size, np.int64)
        np.bitwise_or.at(blocks, group["place"].to_numpy(), group["mask"].to_numpy())
        return pa.table({"start": group["start"][:1], "blocks": [blocks.tobytes()]})

    entries = map_batches(
        words.select("word"), compute_entries, "start long, place long, mask long"
    )
    pages = entries.groupBy("start").applyInArrow(
        build_page, "start long, blocks binary"
    )
    return stash(pages, "filters")


def _probe_filters(
    words: DataFrame, get_filters: Callable[[], BloomFilters], alphabet: np.ndarray
) -> DataFrame:
    schema = arrow_schema(_EDITS_SCHEMA)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for word_indices, edits in CodePointWords(batch["word"]).likely_edits(
                get_filters(), alphabet
            ):
                yield pa.record_batch(
                    [batch["rank"].take(word_indices), edits], schema=schema
                )

    return words.mapInArrow(probe, _EDITS_SCHEMA)


def _find_roots(words: DataFrame) -> DataFrame:
    """Return each variant's `word` and `root` by pointer jumping. This terminates because frequency
    strictly increases along a chain of forms.
    """
    links = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = stash(join_salted(links, next_links, "root", ["word"]), "roots")
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return links
