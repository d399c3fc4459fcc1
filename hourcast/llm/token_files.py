"""Read and write token ids as ORC files sorted by document id.

A dataset is a directory with `tokens`, one ORC file per id range, and `manifest`, which records
each file's offset in the global token stream. ORC run-length encodes the integers and splits
reads by stripe. Row indexes and Bloom filters on `doc_id` let readers skip to the requested
documents.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm.arrays import PieceEncoder, to_list_array
from hourcast.llm.batches import (
    arrow_schema,
    configure_batch_size,
    broadcast_per_worker,
)
from hourcast.llm.documents import DOCUMENT_KEY, select_keyed_utf8_text

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = (
    "shard int, first_id long, last_id long, shard_tokens long, shard_start long"
)

# `tokenizers.Encoding` objects are large, so limit how many are in memory at once.
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer options. Reads are parallelized by stripe and skip data by row index entry."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    wordwise: bool = False,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every row with a `tokenizers` file, append `end_id`, and write a new dataset.

    Null or empty text is stored as just `end_id`. Null ids sort last, and rows with the same id
    are ordered deterministically. `wordwise` encodes each distinct word only once; use it for
    tokenizers that pre-tokenize on whitespace and punctuation, as `PieceEncoder` does.
    """
    spark = docs.sparkSession
    schema = arrow_schema(_TOKENS_SCHEMA)
    configure_batch_size(spark)
    get_encoder = broadcast_per_worker(
        spark, _make_encoder(Tokenizer.from_file(tokenizer_file), wordwise)
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        shard_id = TaskContext.get().partitionId()
        tokens_written = np.int64(0)
        for batch in filter(len, batches):
            token_ids = _append_end_id(encode(batch["text"]), end_id)
            offsets = tokens_written + token_ids.offsets.to_numpy()
            shard_ids = np.full(len(token_ids), shard_id)
            tokens_written = offsets[-1]
            columns = [
                batch["doc_id"],
                shard_ids,
                offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    # Sort before encoding: the sort evaluates its input twice, and encoding is more expensive.
    sorted_docs = select_keyed_utf8_text(docs).orderBy(
        *map(F.asc_nulls_last, DOCUMENT_KEY)
    )
    encoded = sorted_docs.mapInArrow(encode_shard, _TOKENS_SCHEMA)
    encoded.write.options(**layout.options()).orc(f"{path}/tokens")
    _build_manifest(spark, path).write.orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the row's global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the file statistics, row indexes and Bloom filters.
    """
    shard_starts = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("shard", "shard_start")
    )
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    # Safe to broadcast: two numbers per written partition, regardless of partition size.
    joined = _read_stored_tokens(spark, path).join(F.broadcast(shard_starts), "shard")
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    shards = _read_stored_tokens(spark, path).groupBy("shard")
    shard_stats = shards.agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    return shard_stats.withColumn("shard_start", shard_start)


def _make_encoder(
    tokenizer: Tokenizer, wordwise: bool
) -> Callable[[pa.Array], pa.ListArray]:
    if not wordwise:
        return partial(_encode_texts, tokenizer)
    if _normalizes_to_bare_words(tokenizer):
        return PieceEncoder(
            partial(_encode_bare_words, tokenizer), _as_bare_words
        ).encode
    return PieceEncoder(partial(_encode_texts, tokenizer)).encode


def _normalizes_to_bare_words(tokenizer: Tokenizer) -> bool:
    """Check whether ASCII-letter words reach the model lowercased and stripped of whitespace."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
        map(str.isalpha, added_tokens)
    ):
        return False
    normalized = tokenizer.normalizer.normalize_str(
        string.whitespace + string.ascii_letters
    )
    words = [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
    return words == [string.ascii_letters.lower()]


def _as_bare_words(pieces: pa.Array) -> pa.Array:
    trimmed = pc.ascii_ltrim_whitespace(pieces)
    return pc.if_else(pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed)


def _encode_bare_words(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    """Encode pieces, passing ASCII-letter words directly to `tokenizer.model` for a 3x speedup."""
    is_alpha = pc.ascii_is_alpha(pieces)
    tokenize = tokenizer.model.tokenize
    words = pieces.filter(is_alpha).to_numpy(zero_copy_only=False)
    word_token_ids = pa.array(
        [[token.id for token in tokenize(word)] for word in words], _TOKEN_IDS_TYPE
    )
    other_token_ids = _encode_texts(tokenizer, pieces.filter(pc.invert(is_alpha)))
    return pa.concat_arrays([other_token_ids, word_token_ids]).take(
        pc.sort_indices(pc.sort_indices(is_alpha))
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Spark already runs a task on every core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_ids = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        chunk = (
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids += [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        ]
    return pa.array(token_ids, _TOKEN_IDS_TYPE)


def _append_end_id(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    values = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
    return to_list_array(offsets + np.arange(len(offsets)), values)
