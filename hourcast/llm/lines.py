"""Line-level deduplication across documents, using only built-in Spark functions.

Lines are shuffled only as 128-bit hashes. These are range-partitioned by hash and document, which
spreads even the most frequent line over many tasks, then sorted by position within each group. The
results are joined back to the texts as one compressed keep bitmap per affected document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.distributed import stash, materialize_lookup
from hourcast.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    join_results,
    select_keyed_text,
    let,
    text_or_empty,
)

_LINE_KEY = ("hash_high", "hash_low")
_ALL_KEPT = -1


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Drop common lines, adding `n_lines`, `n_dropped` and the newline-joined `kept_text`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A non-blank line is
    dropped everywhere if it occurs in at least `min_documents` documents; duplicate rows count as
    one document. `keep_first` retains its first occurrence by `doc_id` and position. A null or
    empty text counts as one blank line.
    """
    temp_col = "keep_bitmap".ljust(max(map(len, docs.columns)) + 1, "_")
    bitmaps = build_keep_bitmaps(docs, min_documents, keep_first)
    joined = join_results(docs, bitmaps.withColumnRenamed("keep_bitmap", temp_col))
    lines = _split_lines(text_or_empty())
    bitmap = F.coalesce(temp_col, F.array())
    n_dropped = F.aggregate(
        bitmap, F.lit(0), lambda acc, word: acc + 64 - F.bit_count(word.bits)
    )
    return joined.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": n_dropped.cast("long"),
            "kept_text": F.array_join(_select_by_bitmap(lines, bitmap), "\n"),
        }
    ).drop(temp_col)


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return the key and `keep_bitmap` of each document with at least one dropped line.

    Bit `i` of the bitmap's 64-bit word `w` is set if line `64 * w + i` is kept. Only words with a
    cleared bit are stored, each as its `bits` and the number of all-ones words `skipped` before it.
    """
    word_index = F.shiftright("position", 6).alias("word")
    drop_mask = F.expr("bit_or(shiftleft(1L, position % 64))")
    words = (
        _find_lines_to_drop(_explode_lines(docs), min_documents, keep_first)
        .groupBy(*DOCUMENT_KEY, word_index)
        .agg(F.bitwise_not(drop_mask).alias("bits"))
    )
    sorted_words = F.array_sort(F.collect_list(F.struct("word", "bits")))
    bitmap = let(sorted_words, _run_length_encode).alias("keep_bitmap")
    return materialize_lookup(words.groupBy(*DOCUMENT_KEY).agg(bitmap), "keep-bitmaps")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hash and partition id (`part`).

    `is_first` marks the first occurrence of a line within its document.
    """
    hashed = (
        select_keyed_text(docs)
        .select(
            *DOCUMENT_KEY,
            F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter("line != ''")
        .withColumn("line", _lower_ascii(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _LINE_KEY})
        .drop("line")
    )
    # Range partitioning already co-locates each window's rows, so the window streams over one sort.
    occurrence_window = Window.partitionBy(*_LINE_KEY, *DOCUMENT_KEY).orderBy(
        "position"
    )
    occurrences = (
        stash(hashed, "line-hashes")
        .repartitionByRange(*_LINE_KEY, *DOCUMENT_KEY)
        .withColumn("is_first", F.row_number().over(occurrence_window) == 1)
        .withColumn("part", F.spark_partition_id())
    )
    return stash(occurrences, "line-occurrences")


def _find_lines_to_drop(
    occurrences: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    join_keys = [*_LINE_KEY, "part"]
    location = F.struct(*DOCUMENT_KEY, "position")
    line_window = Window.partitionBy(*_LINE_KEY)
    common_lines = (
        occurrences.filter("is_first")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("documents"), F.min(location).alias("earliest"))
        .withColumn("documents", F.sum("documents").over(line_window))
        .withColumn("earliest", F.min("earliest").over(line_window))
        .filter(F.col("documents") >= min_documents)
    )
    matches = occurrences.join(common_lines, join_keys)
    return matches.filter(location != F.col("earliest")) if keep_first else matches


def _run_length_encode(words: Column) -> Column:
    def encode_word(entry: Column, i: Column) -> Column:
        skipped = entry.word - F.coalesce(F.get(words, i - 1).word + 1, F.lit(0))
        return F.struct(skipped.alias("skipped"), entry.bits.alias("bits"))

    return F.transform(words, encode_word)


def _select_by_bitmap(lines: Column, bitmap: Column) -> Column:
    all_ones = F.lit(_ALL_KEPT).cast("long")

    def decode_run(entry: Column) -> Column:
        return F.array_append(F.array_repeat(all_ones, entry.skipped), entry.bits)

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, i: Column) -> Column:
            return (
                F.bit_get(
                    F.coalesce(F.get(words, F.shiftright(i, 6)), all_ones), i % 64
                )
                == 1
            )

        return F.filter(lines, is_kept)

    return let(F.flatten(F.transform(bitmap, decode_run)), filter_lines)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _lower_ascii(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
