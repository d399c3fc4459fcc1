"""Substring deduplication: remove long passages found in an earlier document (Lee et al., 2022).

Every window of words gets a 96-bit Rabin-Karp hash. Each block of documents is first deduplicated
locally, so a very common passage is sent only once per block. Spark then shuffles the hashes into
buckets of bounded size, which count them and reply to each block with the windows that occur in an
earlier document. The block merges those into maximal intervals. With many buckets, `relays` add an
intermediate shuffle stage, in which each relay deduplicates across its own blocks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm import relays
from hourcast.llm.arrays import (
    Words,
    to_list_array,
    gaps,
    groups,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from hourcast.llm.batches import (
    configure_batch_size,
    map_batches,
    map_blocks,
    pack,
    pack_manifest,
    unpack,
    unpack_manifest,
    attach_manifest,
)
from hourcast.llm.distributed import materialize_lookup
from hourcast.llm.documents import DOCUMENT_KEY, join_results_by_key, select_keyed_text
from hourcast.session import get_task_count

# Three rolling hashes: the largest primes below 2^32 as moduli, each with an arbitrary base.
_MODULI = (4_294_967_291, 4_294_967_279, 4_294_967_231)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_BATCHES_PER_BUCKET = 2
_REPLY_SCHEMA = "block long, roster binary, hits binary"
_INTERVALS_SCHEMA = (
    "doc_id long, text_hash long, intervals array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed `intervals` and `kept_text` per row.

    `kept_text` is the remaining words joined by single spaces. See `find_repeated_intervals`.
    """
    joined = join_results_by_key(
        select_keyed_text(docs),
        materialize_lookup(find_repeated_intervals(docs, window), "intervals"),
    )
    joined = joined.select(
        "doc_id", "text", F.coalesce("intervals", F.array()).alias("intervals")
    )
    schema = (
        "doc_id long, n_words long, n_removed long,"
        " intervals array<struct<start: long, stop: long>>, kept_text binary"
    )
    return map_batches(joined, _remove_intervals, schema).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def find_repeated_intervals(
    docs: DataFrame, window: int = 50, text_bytes_per_bucket: int | None = None
) -> DataFrame:
    """Return the key and the word `intervals` to remove for each document that has any.

    A word is removed if it is part of `window` consecutive words that also occur in a document with
    a smaller id. Repeats within a document or between rows with the same id are therefore kept, and
    rows with a null id are ignored. Intervals are zero-based word positions with `stop` exclusive.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = select_keyed_text(docs).filter("doc_id IS NOT NULL")
    n_tasks = get_task_count(docs.sparkSession)
    text_bytes = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bytes = text_bytes_per_bucket or _BATCHES_PER_BUCKET * configure_batch_size(
        docs.sparkSession
    )
    n_buckets = relays.round_bucket_count(
        max(n_tasks, math.ceil(text_bytes / bucket_bytes))
    )
    build_messages = partial(_build_messages, window, relays.fan_out(n_buckets))
    messages = map_blocks(
        keyed_docs,
        DOCUMENT_KEY,
        build_messages,
        "bucket int, windows binary, roster binary",
    )
    replies_by_block = (
        _compute_replies(messages, n_buckets)
        .repartition(n_tasks, "block")
        .groupBy("block")
    )
    return replies_by_block.applyInArrow(
        lambda replies: _merge(replies, window), _INTERVALS_SCHEMA
    ).distinct()


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, window: int, hash_index: int
) -> np.ndarray:
    """Return the sum of `symbols[start + j] * base^j` over each window, modulo a prime."""
    base = _BASES[hash_index]
    modulus = _MODULI[hash_index]
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * _modular_powers(base, modulus, len(symbols)) % modulus,
        out=prefix_sums[1:],
    )
    window_sums = (prefix_sums[starts + window] - prefix_sums[starts]) % modulus
    return (
        window_sums
        * _modular_powers(pow(base, -1, modulus), modulus, len(symbols))[starts]
        % modulus
    )


def _modular_powers(base: int, modulus: int, count: int) -> np.ndarray:
    stride = math.isqrt(count) + 1
    low_powers, high_powers = (
        np.array([pow(step, i, modulus) for i in range(stride)], np.uint64)
        for step in (base, pow(base, stride, modulus))
    )
    return np.outer(high_powers, low_powers).ravel()[:count] % modulus


def _compute_replies(parcels: DataFrame, n_buckets: int) -> DataFrame:
    """Return the `hits` for each message: its windows that also occur in an earlier document."""
    n_tasks = get_task_count(parcels.sparkSession)
    n_relays = n_buckets // relays.fan_out(n_buckets)
    if n_relays == 1:
        return _find_repeats_by_bucket(parcels, n_buckets)
    forwarded = relays.forward_via_relays(
        parcels, ["bucket"], n_relays, partial(_forward_messages, n_buckets)
    )
    replies = _find_repeats_by_bucket(forwarded, max(n_tasks, n_relays)).repartition(
        n_tasks, "block"
    )
    return replies.groupBy("block").applyInArrow(_relay_replies, _REPLY_SCHEMA)


def _find_repeats_by_bucket(parcels: DataFrame, n_partitions: int) -> DataFrame:
    return (
        parcels.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_bucket_repeats, _REPLY_SCHEMA)
    )


def _build_messages(window: int, n_buckets: int, batch: pa.RecordBatch) -> list[dict]:
    words = Words.split(batch["text"])
    starts, (symbols, codes) = words.window_starts(window), words.hashed()
    hash_a, hash_b, hash_low = (
        rolling_hashes(symbols[i][codes], starts, window, i) for i in range(3)
    )
    hash_high = hash_a << 32 | hash_b
    doc_ids = batch["doc_id"].to_numpy()[words.owners()[starts]]
    is_repeat = _seen_earlier(hash_high, hash_low, doc_ids)
    manifest = pack_manifest(batch, words.counts, gaps(starts[is_repeat]))
    return attach_manifest(
        _partition_windows(
            (hash_high, hash_low, doc_ids, starts), is_repeat, n_buckets
        ),
        manifest,
    )


def _partition_windows(
    windows: tuple, is_repeat: np.ndarray, n_buckets: int
) -> Iterator[dict]:
    """Hash-partition the windows not yet marked as repeats into one message per bucket."""
    hash_high, hash_low, doc_ids, positions = windows
    candidates = np.flatnonzero(~is_repeat)
    for bucket, members in groups(hash_high[candidates] % n_buckets):
        indices = candidates[members]
        packed = pack(
            hash_high[indices],
            hash_low[indices],
            gaps(doc_ids[indices]),
            gaps(positions[indices]),
        )
        yield {"bucket": bucket, "windows": packed}


def _seen_earlier(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs with a smaller document id."""
    order = hash_high.argsort()
    _, counts = find_runs(hash_high[order])
    candidates = order[np.repeat(counts > 1, counts)]
    candidates = candidates[np.lexsort((hash_low[candidates], hash_high[candidates]))]
    run_starts, counts = find_runs(hash_high[candidates], hash_low[candidates])
    is_repeat = np.zeros(len(doc_ids), bool)
    is_repeat[candidates] = doc_ids[candidates] > np.minimum.reduceat(
        doc_ids[candidates], run_starts
    ).repeat(counts)
    return is_repeat


def _unpack_messages(
    parcels: pa.Table,
) -> tuple[list[np.ndarray], Sequence[np.ndarray]]:
    """Return the concatenated window hashes and ids, and each message's delta-encoded positions."""
    hash_highs, hash_lows, id_deltas, position_deltas = zip(
        *(unpack(packed.as_py()) for packed in parcels["windows"])
    )
    doc_ids = [deltas.cumsum() for deltas in id_deltas]
    return [
        np.concatenate(column) for column in (hash_highs, hash_lows, doc_ids)
    ], position_deltas


def _build_reply_table(
    senders: pa.Table, position_deltas: Sequence, is_repeat: np.ndarray
) -> pa.Table:
    repeat_masks = np.split(
        is_repeat, lengths_to_offsets(list(map(len, position_deltas)))[1:-1]
    )
    hits = [
        pack(gaps(deltas.cumsum()[mask]))
        for deltas, mask in zip(position_deltas, repeat_masks)
    ]
    return senders.select(["block", "roster"]).append_column(
        "hits", pa.array(hits, pa.binary())
    )


def _merge_hits(replies: pa.Table, local_hits: np.ndarray) -> np.ndarray:
    hits = [local_hits, *(unpack(reply.as_py())[0] for reply in replies["hits"])]
    return np.concatenate([deltas.cumsum() for deltas in hits])


def _find_bucket_repeats(parcels: pa.Table) -> pa.Table:
    windows, position_deltas = _unpack_messages(parcels)
    return _build_reply_table(parcels, position_deltas, _seen_earlier(*windows))


def _forward_messages(n_buckets: int, parcels: pa.Table) -> list[dict]:
    windows, position_deltas = _unpack_messages(parcels)
    is_repeat = _seen_earlier(*windows)
    sizes = list(map(len, position_deltas))
    local_hits = gaps(np.flatnonzero(is_repeat))
    manifest = relays.pack_senders(
        parcels, sizes, np.concatenate(position_deltas), local_hits
    )
    indexed_windows = (*windows, np.arange(len(is_repeat)))
    return attach_manifest(
        _partition_windows(indexed_windows, is_repeat, n_buckets), manifest
    )


def _relay_replies(replies: pa.Table) -> pa.Table:
    senders, (sizes, position_deltas, local_hits) = relays.unpack_senders(replies)
    is_repeat = np.zeros(len(position_deltas), bool)
    is_repeat[_merge_hits(replies, local_hits)] = True
    return _build_reply_table(
        senders, np.split(position_deltas, sizes.cumsum()[:-1]), is_repeat
    )


def _merge(replies: pa.Table, window: int) -> pa.Table:
    documents, (n_words, local_hits) = unpack_manifest(replies)
    starts = np.sort(_merge_hits(replies, local_hits))
    offsets = lengths_to_offsets(n_words)
    doc_indices = offsets.searchsorted(starts, side="right") - 1
    run_starts, run_lengths = find_runs(doc_indices, np.cumsum(gaps(starts) > window))
    starts = starts - offsets[doc_indices]
    bounds = [starts[run_starts], starts[run_starts + run_lengths - 1] + window]
    first_intervals, n_intervals = find_runs(doc_indices[run_starts])
    merged = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    intervals = to_list_array(lengths_to_offsets(n_intervals), merged)
    return documents.take(doc_indices[run_starts[first_intervals]]).append_column(
        "intervals", intervals
    )


def _remove_intervals(batch: pa.RecordBatch) -> list:
    words = Words.split(batch["text"])
    intervals = batch["intervals"]
    starts, stops = (bound.to_numpy() for bound in intervals.flatten().flatten())
    doc_offsets = words.offsets[pc.list_parent_indices(intervals).to_numpy()]
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[concat_ranges(doc_offsets + starts, stops - starts)] = False
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    kept_text = pc.binary_join(
        to_list_array(offsets, words.values.filter(keep_mask)), b" "
    )
    return [
        batch["doc_id"],
        words.counts,
        words.counts - np.diff(offsets),
        intervals,
        kept_text,
    ]
