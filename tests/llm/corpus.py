"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

# Column names the operators use internally. Input columns with these names must not interfere.
CONFLICTING_COLUMNS = """text_hash salt part position line word bits row rows copies size offset stream kept
    language block bucket shard fingerprint component intervals spans keep_bitmap kept_text n_words
    token_ids payload content record_id subject outcome""".split()

_SYLLABLES = "an ber co de el fi gor hu in ké lo mü nar os pi qua re st tu ver".split()


def generate_text(seed, n_words, words_per_line=12):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3], [5, 3, 2], k=n_words)
    words = ["".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "one"),
    (9005, "Two  WORDS\n"),
    (
        9006,
        "İstanbul ΟΔΟΣ ÉTÉ e\u0301 no\u00a0break\u2003\u2003 wide \x1c\x00 日本語 🙂🙂 it's we'll",
    ),
    (9007, generate_text("repeated", 70)),
    (9007, generate_text("repeated", 70)),
    (9008, generate_text("one id", 60)),
    (9008, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), generate_text("least", 55)),
    (2**63 - 1, generate_text("least", 55)),
    (9009, generate_text("long", 30_000)),
    (9010, "a" * 20_000),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs_df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long")), partitions
    )


def with_conflicting_columns(df, partitions=3):
    return df.repartition(partitions).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def to_multiset(rows, *columns):
    """Convert the given columns of a DataFrame, or an iterable of tuples, to a multiset of rows."""
    return Counter(map(tuple, rows.select(*columns).collect() if columns else rows))
