"""Homomorphic text fingerprints (Bellare and Micciancio, 1997), using only built-in functions.

Each paragraph (non-empty line) is hashed to a vector of `NUM_DIMENSIONS` small signed integers. A
fingerprint is the sum of those vectors modulo 2^32. It ignores paragraph order, counts duplicates,
and can be updated incrementally by adding and subtracting the paragraphs that changed. Since the
components are small, it is also a random projection, so the angle between two fingerprints
estimates the similarity of their texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.documents import text_or_empty

NUM_DIMENSIONS = 128
_VALUE_BITS = 16


def fingerprint(text: Column) -> Column:
    """Hash `text` to an array of `NUM_DIMENSIONS` integers, all zero for null or empty text."""
    return insert(F.array_repeat(F.lit(0), NUM_DIMENSIONS), text)


def insert(vector: Column, paragraphs: Column) -> Column:
    """Return the fingerprint `vector` with the paragraphs of a text added."""
    return _accumulate_paragraph_hashes(vector, paragraphs, 1)


def delete(vector: Column, paragraphs: Column) -> Column:
    """Return the fingerprint `vector` with the paragraphs of a text removed."""
    return _accumulate_paragraph_hashes(vector, paragraphs, -1)


def replace_suffix(
    vector: Column, text: Column, prefix_length: Column, suffix: Column
) -> Column:
    """Return the fingerprint of the first `prefix_length` characters of `text` plus `suffix`.

    `vector` is the fingerprint of `text`, so paragraphs before the edit are not rehashed.
    """
    partial_line = F.substring_index(F.left(text, prefix_length), "\n", -1)
    prefix_vector = delete(
        vector, F.concat(partial_line, F.substr(text, prefix_length + 1))
    )
    return insert(prefix_vector, F.concat(partial_line, suffix))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    The error is about 1 / sqrt(`NUM_DIMENSIONS`). Equal fingerprints score exactly 1, and an empty
    text scores 0 against any non-empty text. Only whole paragraphs match, so a single-paragraph
    text is no more similar to an edit of itself than to an unrelated text.
    """
    cosine = F.try_divide(
        _dot(left, right), F.sqrt(_dot(left, left) * _dot(right, right))
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(vector: Column) -> Column:
    digits = F.transform(
        vector, lambda value: F.lpad(F.hex(F.pmod(value, F.lit(2**32))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def aggregate_fingerprints(df: DataFrame, *group_by: str) -> DataFrame:
    """Combine row fingerprints into one `fingerprint` for all paragraphs in each group.

    Use this to check whether two copies of a corpus, or of one source, contain the same paragraphs.
    """
    sums = F.array(*(F.sum(F.col("fingerprint")[dim]) for dim in range(NUM_DIMENSIONS)))
    return df.groupBy(*group_by).agg(_wrap_to_int32(sums).alias("fingerprint"))


def compare_edits(edits: DataFrame) -> DataFrame:
    """Fingerprint and score edits that truncate `text` to `n_kept` characters and append `ending`.

    Adds the text's `fingerprint`, its `edited_fingerprint`, the `other_fingerprint` of
    `other_text`, and the text's similarity to those two as `near_edited` and `near_other`. Null
    text is treated as empty, and a null or negative `n_kept` as 0.
    """
    original, edited, other = map(
        F.col, ("fingerprint", "edited_fingerprint", "other_fingerprint")
    )
    prefix_length = F.greatest("n_kept", F.lit(0)).cast("int")
    suffix = text_or_empty("ending")
    return (
        with_fingerprints(edits)
        .withColumn(
            "edited_fingerprint",
            replace_suffix(original, text_or_empty(), prefix_length, suffix),
        )
        .withColumn("other_fingerprint", fingerprint(text_or_empty("other_text")))
        .withColumns(
            {
                "near_edited": cosine_similarity(original, edited),
                "near_other": cosine_similarity(original, other),
            }
        )
    )


def _accumulate_paragraph_hashes(vector: Column, text: Column, sign: int) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    digests = F.transform(
        F.array_remove(lines, ""), lambda line: F.unhex(F.sha2(line, 256))
    )

    def add_digest(sums: Column, digest: Column) -> Column:
        def update_dimension(total: Column, dim: Column) -> Column:
            value = F.shiftright(F.xxhash64(dim, digest), 64 - _VALUE_BITS)
            return total + value if sign > 0 else total - value

        return F.transform(sums, update_dimension)

    return F.aggregate(digests, vector.cast("array<long>"), add_digest, _wrap_to_int32)


def _wrap_to_int32(sums: Column) -> Column:
    return F.transform(
        sums, lambda total: F.shiftright(F.shiftleft(total, 32), 32).cast("int")
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
