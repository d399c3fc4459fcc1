"""Byte-level BPE encoding and decoding with a vocabulary of ranks in tiktoken's file format.

Each task deduplicates the words in its partition and applies the merges to all of them at once, so
the cost of a word does not depend on its frequency. No shuffle is required.
"""

import base64
from collections.abc import Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from hourcast.llm.arrays import (
    PieceEncoder,
    to_binary_array,
    to_list_array,
    from_binary_array,
    gather_lists,
    lengths_to_offsets,
)
from hourcast.llm.batches import configure_batch_size, map_batches, broadcast_per_worker
from hourcast.llm.documents import select_keyed_utf8_text
from hourcast.llm.merge_replay import MergeTable, replay_merges

# Splits text into contractions, words, numbers, punctuation and whitespace. No token spans a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Re-encoding a rare word is cheap, so the per-worker cache is kept small.
_MAX_CACHE_BYTES = 8 << 20

type Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a local file with one base64 token and its rank per line. The rank is the token id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(docs: DataFrame, ranks: Ranks, packed: bool = False) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each row. Special tokens are not recognised.

    The ids are an array or, if `packed`, little-endian unsigned 32-bit integers in one binary
    value. Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD.
    """
    return _encode_documents(docs, ranks, packed, and_back=False)


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids`, in either array or packed format, into a new binary column `decoded`.

    Null decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    configure_batch_size(df.sparkSession)
    get_decode_table = broadcast_per_worker(df.sparkSession, _build_decode_table(ranks))

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _spelled(ids, get_decode_table())

    return df.withColumn("decoded", decode_ids("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, packed: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Run `encode` and then `decode` with one Python worker per task instead of two. The columns
    in `carry` are passed through unchanged.
    """
    return _encode_documents(docs, ranks, packed, and_back=True, carry=carry)


def _encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    packed: bool,
    and_back: bool,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    decode_table = _build_decode_table(ranks)
    encode_pieces = partial(_encode_pieces, decode_table, MergeTable(ranks))
    encoder = PieceEncoder(encode_pieces, memory_bytes=_MAX_CACHE_BYTES)
    get_worker_state = broadcast_per_worker(docs.sparkSession, (encoder, decode_table))

    def encode_batch(batch: pa.RecordBatch) -> list:
        worker_encoder, worker_decode_table = get_worker_state()
        token_lists = worker_encoder.encode(batch["text"])
        ids = _pack_token_ids(token_lists) if packed else token_lists
        columns = [batch["doc_id"], token_lists.value_lengths(), ids]
        columns += [_spelled(ids, worker_decode_table)] if and_back else []
        return columns + batch.select(carry).columns

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    schema += ", decoded binary" if and_back else ""
    schema += "".join(f", {name} {dtype}" for name, dtype in docs.select(*carry).dtypes)
    return map_batches(
        select_keyed_utf8_text(docs, *carry).drop("text_hash"), encode_batch, schema
    )


def _spelled(ids: pa.Array, spellings: pa.Array) -> pa.Array:
    ids = ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids.fill_null(b""))
    tokens = spellings.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("token_ids holds an id that the vocabulary lacks")
    token_offsets, data = from_binary_array(tokens)
    return to_binary_array(
        token_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))], data
    )


def _build_decode_table(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _pretokenize(pieces: pa.Array) -> list[list[str]]:
    """Split each piece into words using `SPLIT_PATTERN`.

    `regex` is faster, but uses a newer Unicode version than the tokenizer libraries and classifies
    more characters as letters and digits, so it is used only for ASCII input.
    """
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    return [
        (
            split_ascii(piece)
            if piece.isascii()
            else [match for match, _ in split_unicode(piece)]
        )
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


def _encode_pieces(
    spellings: pa.Array, table: MergeTable, pieces: pa.Array
) -> pa.ListArray:
    matches = _pretokenize(pieces)
    words = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
    # A word in the vocabulary encodes as a single token, even if no merge sequence produces it.
    word_ranks = pc.index_in(words.dictionary, spellings)
    singletons = to_list_array(np.arange(len(word_ranks) + 1), word_ranks.fill_null(0))
    tokens = pc.if_else(
        word_ranks.is_valid(), singletons, replay_merges(words.dictionary, table)
    )
    return gather_lists(
        tokens, words.indices, lengths_to_offsets(list(map(len, matches)))
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(
        4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    )


def _unpack_token_ids(ids: pa.Array) -> pa.ListArray:
    offsets, data = from_binary_array(ids)
    return to_list_array(offsets // 4, data.view("<u4"))
