"""Text column expressions and helpers for joining results back to their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENT_KEY = ("doc_id", "text_hash")

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def null_safe_key(name: str) -> Column:
    """Return a non-null key for a nullable label column, preserving sort order with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col(name).cast("string")), F.lit("-"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` uses it inside a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text_hash`, a non-null `text` and `extra_cols`."""
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, F.xxhash64(text).alias("text_hash"), text.alias("text"), *extra_cols
    )


def select_keyed_utf8_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like `select_keyed_text`, but replace invalid UTF-8 with U+FFFD."""
    return select_keyed_text(docs, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to `results`, which must have at most one row per `DOCUMENT_KEY`."""
    return _join_on_document_key(
        docs, results, F.xxhash64(text_or_empty("subject.text")), how
    )


def join_results_by_key(
    df: DataFrame, results: DataFrame, *extra_keys: str
) -> DataFrame:
    """Like `join_results`, for rows that have `text_hash` instead of `text`."""
    return _join_on_document_key(
        df, results, F.col("subject.text_hash"), "left", *extra_keys
    )


def _join_on_document_key(
    df: DataFrame, results: DataFrame, text_hash: Column, how: str, *extra_keys: str
) -> DataFrame:
    conditions = [text_hash == F.col("outcome.text_hash")] + [
        F.col(f"subject.{name}").eqNullSafe(F.col(f"outcome.{name}"))
        for name in ("doc_id", *extra_keys)
    ]
    result_cols = (
        []
        if how in ("semi", "anti")
        else results.drop(*DOCUMENT_KEY, *extra_keys).columns
    )
    joined = (
        df.drop(*result_cols)
        .alias("subject")
        .join(results.alias("outcome"), conditions, how)
    )
    return joined.select("subject.*", *(f"outcome.{name}" for name in result_cols))
