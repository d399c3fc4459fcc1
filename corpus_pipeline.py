"""Convert raw documents into token IDs for a training data mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last return only the `documents` columns. Null text is treated as empty, a null
language or source forms its own group, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import bpe, lines, mixing, quality, simhash
from hourcast.llm.distributed import stash, with_file_row_number
from hourcast.llm.documents import DOCUMENT_COLUMNS
from hourcast.llm.queries import BYTE_VOCABULARY, read_documents, get_vocabulary_path
from hourcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Documents that become empty are retained."""
    cleaned_df = lines.drop_common_lines(docs.select(*DOCUMENT_COLUMNS))
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return cleaned_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep each cluster's lowest ID."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the corpus with cyclic source weights 3, 1, 2, using each row at most
    twice. Rows are returned in schedule order, so any contiguous range approximates those weights.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.repeat_documents(
        docs, mixing.mix_sources(sizes_df, mixing.cyclic_weights(sizes_df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids`, its `position` in the
    mixture, and the SHA-256 hash of the decoded text.
    """
    ranks = bpe.read_ranks(get_vocabulary_path(BYTE_VOCABULARY))
    indexed_df = with_file_row_number(docs.select("doc_id", "text"), "position")
    decoded_df = bpe.encode_and_decode(indexed_df, ranks, carry=("position",))
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Intermediate results are materialized
    in the shared directory; the caller writes the final output.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_documents(spark, sf_dir),
        STAGES,
    )
    for name, stage in intermediate_stages:
        docs = stash(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
