"""Distributed training and scoring of a modified Kneser-Ney bigram model per language.

The model covers every word and bigram in the corpus. It is stored as shards of sorted arrays, with
the shard count scaled to the data size, and is never collected on one node. For scoring, each block
of documents sends its bigrams to the shards, which fetch the statistics of the words involved and
return one partial sum per document. The texts are not shuffled. When there are many shards, every
exchange goes through `relays`, including those between bigram shards and word shards. Relays
pre-aggregate their senders' counts and deduplicate requests.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hourcast.llm import relays
from hourcast.llm.arrays import (
    Words,
    gaps,
    groups,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from hourcast.llm.batches import (
    arrow_schema,
    configure_batch_size,
    map_batches,
    map_blocks,
    pack,
    pack_manifest,
    broadcast_per_worker,
    unpack,
    unpack_manifest,
    attach_manifest,
)
from hourcast.llm.distributed import stash, with_offsets
from hourcast.llm.documents import DOCUMENT_KEY, null_safe_key, select_keyed_text
from hourcast.llm.ngram_tables import (
    KneserNeyEstimator,
    PairCounts,
    Pairs,
    WordTable,
    pack_bigrams,
    union_vocabularies,
    unpack_bigrams,
    hash_words,
)
from hourcast.session import get_task_count

# Words in a text sample of about this size get short ids, which pack more compactly.
# The sample size does not affect counts or scores.
VOCAB_SAMPLE_BYTES = 32 << 20

_BATCHES_PER_SHARD = 6

# Surprisals are summed as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_NAT = 256

_BY_SHARD = ("language", "shard")
_BY_SENDER = ("block", "language")
_SHARD_SCHEMA = "language string, shard long, n_shards long"
_WORDS_SCHEMA = "language string, shard long, words binary"
_WORD_REPLY_SCHEMA = "block long, language string, roster binary, words binary"
_REPLY_SCHEMA = "block long, language string, roster binary, sums binary"
_SUMS_SCHEMA = (
    "doc_id long, text_hash long, language string, n_words long, full long, lower long"
)


class LanguageModel(NamedTuple):
    """A bigram model stored as three DataFrames that can be saved as ordinary tables.

    `shards` holds the singleton (`once`) and `repeated` bigrams, their `vocabulary`, their counts
    of counts (`spectrum`), and the number of replicas (`lanes`) used to spread requests to a shard
    with very frequent bigrams. `words` has the same number of shards per language, each a
    `WordTable` with its summary statistics (`census`). `shorthand` holds the hashes of the words
    that have a short id.
    """

    shards: DataFrame
    words: DataFrame
    shorthand: DataFrame


def train_bigram_model(
    docs: DataFrame, text_bytes_per_shard: int | None = None
) -> LanguageModel:
    """Train a model per `lang` on all bigrams of all rows. Null counts as a separate language."""
    rows = _with_language(docs)
    bytes_per_shard = text_bytes_per_shard or _BATCHES_PER_SHARD * configure_batch_size(
        docs.sparkSession
    )
    size = F.sum(F.octet_length("text")).alias("size")
    languages = stash(
        rows.groupBy("language").agg(_shard_count(bytes_per_shard), size), "languages"
    )
    sampled_vocab = stash(
        _sample_vocabulary(rows, languages.agg(F.sum("size")).first()[0]),
        "model-shorthand",
    )
    rows = rows.join(languages.drop("size"), "language")
    max_shards = _max_shard_count(languages)
    merged = _build_bigram_shards(
        rows, max_shards, _broadcast_vocabulary(sampled_vocab)
    )
    # A word takes at least two bytes, so a shard with an average load needs only one replica.
    n_replicas = F.ceil(2 * F.col("load") / bytes_per_shard)
    shards = stash(merged.withColumn("lanes", n_replicas).drop("load"), "model-shards")

    word_messages = map_blocks(
        shards, _BY_SHARD, _build_word_messages, f"{_SHARD_SCHEMA}, words binary"
    )
    word_messages = _repartition_and_group(
        _relay_messages(word_messages, max_shards, _forward_tables),
        max_shards,
        *_BY_SHARD,
    )
    words = word_messages.applyInArrow(
        _merge_tables, f"{_WORDS_SCHEMA}, census array<long>"
    )
    return LanguageModel(shards, stash(words, "model-words"), sampled_vocab)


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, counted: bool
) -> DataFrame:
    """Return the key, `language`, `perplexity` and `word_perplexity` of each distinct document.

    `word_perplexity` uses only the lower-order model, which counts distinct contexts, so duplicate
    texts do not lower it. Set `counted` if the model was trained on these documents. Each bigram is
    then scored without the document's own occurrences (leave-one-out); otherwise even gibberish
    would get a low perplexity. Texts without words and languages not in the model produce no row.
    """
    languages = stash(_aggregate_language_stats(model), "languages")
    get_sampled_vocab = _broadcast_vocabulary(model.shorthand)
    replicas = stash(_assign_shard_replicas(model, languages), "lanes")
    max_shards = _max_shard_count(languages)
    rows = _with_language(docs).join(
        languages.select("language", "n_shards"), "language"
    )
    score_pass = partial(
        _compute_surprisals,
        rows,
        model,
        replicas,
        max_shards,
        get_sampled_vocab,
        counted,
    )
    # Score in two passes so that only half of the requests are on disk at a time.
    sums = (
        stash(score_pass(0), "surprisals").union(score_pass(1))
        if max_shards > 1
        else score_pass(0)
    )
    scores = (
        F.exp(F.sum(surprisal_col) / _UNITS_PER_NAT / F.max("n_words")).alias(name)
        for name, surprisal_col in {
            "perplexity": "full",
            "word_perplexity": "lower",
        }.items()
    )
    return sums.groupBy(*DOCUMENT_KEY, "language").agg(*scores)


def _compute_surprisals(
    rows: DataFrame,
    model: LanguageModel,
    lanes: DataFrame,
    most: int,
    shorthand: Callable[[], np.ndarray],
    counted: bool,
    turn: int,
) -> DataFrame:
    """Sum the bigram surprisals of each distinct document for one scoring pass.

    `turn` selects the pass: 0 covers even-numbered messages and 1 covers odd-numbered messages.
    """
    build_requests = partial(_build_postings, shorthand, turn)
    ddl = f"{_SHARD_SCHEMA}, postings binary, roster binary"
    requests = map_blocks(rows, ["language", *DOCUMENT_KEY], build_requests, ddl)
    requests = _relay_messages(requests, most, _forward_postings)
    replica_id = F.expr("int(first_lane + pmod(xxhash64(block), lanes))")
    replica_ranges = lanes.select("language", "shard", "first_lane", "lanes")
    requests = requests.join(replica_ranges, ["language", "shard"]).withColumn(
        "lane", replica_id
    )

    def score_requests(request_group: pa.Table, lookup_group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_score_postings(request_group, lookup_group, counted)), reply_schema
        )

    reply_schema = arrow_schema(_REPLY_SCHEMA)
    in_pass = _message_index() % 2 == turn
    model = model._replace(shards=model.shards.filter(in_pass))
    requesting_shards = (
        model.shards
        if counted
        else _build_bigram_shards(rows, most, shorthand).filter(in_pass)
    )
    lookups = _build_shard_lookups(
        model, _fetch_word_tables(model, requesting_shards, most), lanes, counted
    )
    # Shard replicas are the heaviest groups in the job, so each gets its own task.
    n_tasks = lanes.filter(in_pass).agg(F.sum("lanes")).first()[0] or 1
    sides = requests.drop("first_lane"), lookups
    request_side, lookup_side = (
        side.repartitionById(n_tasks, "lane") for side in sides
    )
    replies = (
        request_side.groupBy("lane")
        .cogroup(lookup_side.groupBy("lane"))
        .applyInArrow(score_requests, _REPLY_SCHEMA)
    )
    if _relay_count(most) > 1:
        replies = _repartition_and_group(replies, most, *_BY_SENDER).applyInArrow(
            _forward_score_replies, _REPLY_SCHEMA
        )
    return (
        _repartition_and_group(replies, most, *_BY_SENDER)
        .applyInArrow(_aggregate_document_scores, _SUMS_SCHEMA)
        .distinct()
    )


def _relay_count(most: int) -> int:
    return most // relays.fan_out(most)


def _relay_messages(parcels: DataFrame, most: int, forward: Callable) -> DataFrame:
    if _relay_count(most) == 1:
        return parcels
    return relays.forward_via_relays(
        parcels, _BY_SHARD, _relay_count(most), forward, min_tasks=most
    )


def _repartition_and_group(rows: DataFrame, most: int, *keys: str) -> GroupedData:
    """Group by `keys`, using at least one partition per shard of the largest language."""
    return rows.repartition(
        max(get_task_count(rows.sparkSession), most), *keys
    ).groupBy(*keys)


def _with_language(docs: DataFrame) -> DataFrame:
    return select_keyed_text(docs, null_safe_key("lang").alias("language"))


def _shard_count(bytes_per_shard: int) -> Column:
    """Return an odd shard count, rounded for relay routing (see `relays.round_bucket_count`)."""
    min_shards = F.expr(f"sum(octet_length(text)) div {bytes_per_shard} | 1")
    root = F.ceil(F.sqrt(min_shards)).bitwiseOR(1)
    return (
        F.when(min_shards <= relays.MAX_FAN_OUT, min_shards)
        .otherwise(root * root)
        .alias("n_shards")
    )


def _message_index() -> Column:
    """Return the index of the block message routed to each shard: `shard` mod `relays.fan_out`."""
    n_shards = F.col("n_shards")
    root = F.floor(F.sqrt("n_shards"))
    is_relayed = (n_shards > relays.MAX_FAN_OUT) & (root * root == n_shards)
    return F.col("shard") % F.when(is_relayed, root).otherwise(n_shards)


def _max_shard_count(languages: DataFrame) -> int:
    return languages.agg(F.max("n_shards")).first()[0] or 1


def _sample_vocabulary(rows: DataFrame, text_bytes: int | None) -> DataFrame:
    def pack_distinct_hashes(batch: pa.RecordBatch) -> list:
        hashes, _ = hash_words(Words.split(batch["text"]))
        return [[pack(gaps(np.sort(hashes)))]]

    fraction = min(VOCAB_SAMPLE_BYTES / (text_bytes or 1), 1.0)
    return map_batches(
        rows.select("text").sample(fraction, seed=0),
        pack_distinct_hashes,
        "hashes binary",
    )


def _broadcast_vocabulary(shorthand: DataFrame) -> Callable[[], np.ndarray]:
    hashes = union_vocabularies(
        _unpack_sorted_ids(row.hashes) for row in shorthand.collect()
    )
    return broadcast_per_worker(shorthand.sparkSession, hashes)


def _unpack_sorted_ids(packed: bytes) -> np.ndarray:
    return unpack(packed)[0].cumsum()


def _build_bigram_shards(
    rows: DataFrame, most: int, shorthand: Callable[[], np.ndarray]
) -> DataFrame:
    count_bigrams = partial(_count_bigrams, shorthand)
    messages = map_blocks(
        rows, ["language"], count_bigrams, f"{_SHARD_SCHEMA}, pairs binary"
    )
    payload_ddl = "load long, spectrum array<long>, vocabulary binary, once binary, repeated binary"
    grouped = _repartition_and_group(
        _relay_messages(messages, most, _forward_counts), most, *_BY_SHARD
    )
    return grouped.applyInArrow(_merge_counts, f"{_SHARD_SCHEMA}, {payload_ddl}")


def _aggregate_language_stats(model: LanguageModel) -> DataFrame:
    def sum_elementwise(name: str, length: int) -> Column:
        return F.array(*(F.sum(F.col(name)[i]) for i in range(length))).alias(name)

    bigram_stats = model.shards.groupBy("language", "n_shards").agg(
        sum_elementwise("spectrum", 4)
    )
    return bigram_stats.join(
        model.words.groupBy("language").agg(sum_elementwise("census", 6)), "language"
    )


def _assign_shard_replicas(model: LanguageModel, languages: DataFrame) -> DataFrame:
    """Return each shard's replica count (`lanes`) and first replica id (`first_lane`).

    Replica ids are numbered separately within each scoring pass.
    """
    all_shards = languages.withColumn(
        "shard", F.expr("explode(sequence(0, n_shards - 1))")
    )
    nonempty_shards = model.shards.select("language", "shard", "lanes")
    replica_counts = all_shards.join(
        nonempty_shards, ["language", "shard"], "left"
    ).fillna(1, "lanes")
    replica_counts = replica_counts.withColumn("turn", _message_index() % 2)
    return with_offsets(
        replica_counts, ["turn"], _BY_SHARD, F.col("lanes"), "first_lane"
    ).drop("turn")


def _fetch_word_tables(
    model: LanguageModel, requesting_shards: DataFrame, most: int
) -> DataFrame:
    """Fetch the `WordTable` slices that cover each requesting bigram shard's `vocabulary`."""

    def look_up_words(request_group: pa.Table, lookup_group: pa.Table) -> pa.Table:
        table = WordTable.merged(lookup_group["words"].to_pylist())
        return _build_word_replies(request_group, table, request_group["ids"])

    vocabularies = requesting_shards.select(*_BY_SHARD, "n_shards", "vocabulary")
    ddl = f"{_SHARD_SCHEMA}, asker long, ids binary, roster binary"
    requests = map_blocks(vocabularies, _BY_SHARD, _build_word_requests, ddl)
    requests = requests.withColumn("block", F.col("asker")).drop("asker")
    sides = _relay_messages(requests, most, _forward_requests), model.words
    request_side, lookup_side = (
        _repartition_and_group(side, most, *_BY_SHARD) for side in sides
    )
    replies = request_side.cogroup(lookup_side).applyInArrow(
        look_up_words, _WORD_REPLY_SCHEMA
    )
    if _relay_count(most) > 1:
        replies = _repartition_and_group(replies, most, *_BY_SENDER).applyInArrow(
            _forward_word_replies, _WORD_REPLY_SCHEMA
        )
    return replies.selectExpr("language", "block AS shard", "words")


def _build_shard_lookups(
    model: LanguageModel, tables: DataFrame, lanes: DataFrame, counted: bool
) -> DataFrame:
    """Copy each shard's bigram row and word table rows to every replica of that shard."""
    tables = tables.join(lanes, ["language", "shard"])
    # A training document's bigram that is not in `repeated` must have a count of one.
    bigrams = model.shards.drop("once") if counted else model.shards
    bigrams = bigrams.drop("spectrum").join(
        lanes.select(*_BY_SHARD, "first_lane"), [*_BY_SHARD]
    )
    lookups = bigrams.unionByName(tables, allowMissingColumns=True)
    replica_ids = F.expr("sequence(int(first_lane), int(first_lane + lanes - 1))")
    return lookups.withColumn("lane", F.explode(replica_ids))


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for start, length in zip(
        *find_runs(batch["language"].dictionary_encode().indices.to_numpy())
    ):
        language_batch = batch.slice(start, length)
        yield _first_row_values(language_batch, "language", "n_shards"), language_batch


def _first_row_values(rows: pa.Table | pa.RecordBatch, *names: str) -> dict:
    return {name: rows[name][0].as_py() for name in names}


def _count_bigrams(
    shorthand: Callable[[], np.ndarray], batch: pa.RecordBatch
) -> Iterator[dict]:
    for header, language_batch in _split_by_language(batch):
        vocabulary, keys = Pairs.of(Words.split(language_batch["text"]), shorthand())
        keys, counts = np.unique(keys, return_counts=True)
        n_messages = relays.fan_out(header["n_shards"])
        yield from _build_bigram_messages(
            header, n_messages, Pairs(vocabulary, keys), counts
        )


def _build_bigram_messages(
    header: dict, n_messages: int, bigrams: Pairs, counts: np.ndarray
) -> Iterator[dict]:
    for shard, indices in groups(bigrams.shards(n_messages)):
        yield {
            **header,
            "shard": shard,
            "pairs": pack_bigrams(bigrams.take(indices), counts[indices]),
        }


def _forward_counts(parcels: pa.Table) -> Iterator[dict]:
    header = _first_row_values(parcels, "language", "n_shards")
    merged = PairCounts.merged(
        *unpack_bigrams(payload.as_py() for payload in parcels["pairs"])
    )
    return _build_bigram_messages(header, header["n_shards"], *merged)


def _merge_counts(parcels: pa.Table) -> pa.Table:
    merged = PairCounts.merged(
        *unpack_bigrams(payload.as_py() for payload in parcels["pairs"])
    )
    (vocabulary, keys), counts = merged
    row = _first_row_values(parcels, "language", "shard", "n_shards") | {
        "load": int(counts.sum())
    }
    row |= {"spectrum": merged.spectrum(), "vocabulary": pack(gaps(vocabulary))}
    for name, mask in {"once": counts == 1, "repeated": counts > 1}.items():
        row[name] = pack(gaps(keys[mask]), counts[mask])
    return pa.Table.from_pylist([row])


def _load_bigram_counts(rows: pa.Table | pa.RecordBatch) -> PairCounts:
    """Decode the bigram counts stored in one shard's rows. The result may be empty."""
    vocabulary = union_vocabularies(
        map(_unpack_sorted_ids, rows["vocabulary"].drop_null().to_pylist())
    )
    count_cols = {"once", "repeated"}.intersection(rows.column_names)
    unpacked = (
        unpack(payload.as_py())
        for name in count_cols
        for payload in rows[name].drop_null()
    )
    parts = [
        np.zeros((2, 0), np.int64),
        *((deltas.cumsum(), counts) for deltas, counts in unpacked),
    ]
    keys, counts = map(np.concatenate, zip(*parts))
    return PairCounts.merged(Pairs(vocabulary, keys), counts)


def _build_word_messages(shards: pa.RecordBatch) -> Iterator[dict]:
    for row in (shards.slice(i, 1) for i in range(len(shards))):
        header = _first_row_values(row, "language", "n_shards")
        table = WordTable.of(*_load_bigram_counts(row))
        yield from _build_table_messages(
            header, relays.fan_out(header["n_shards"]), table
        )


def _forward_tables(parcels: pa.Table) -> Iterator[dict]:
    header = _first_row_values(parcels, "language", "n_shards")
    packed_tables = parcels["words"].to_pylist()
    return _build_table_messages(
        header, header["n_shards"], WordTable.merged(packed_tables)
    )


def _build_table_messages(
    header: dict, n_messages: int, table: WordTable
) -> Iterator[dict]:
    for shard, indices in groups(table.ids % n_messages):
        words = WordTable(table.ids[indices], table.columns[:, indices]).packed()
        yield {**header, "shard": shard, "words": words}


def _build_word_requests(shards: pa.RecordBatch) -> Iterator[dict]:
    for row in shards.to_pylist():
        ids = _unpack_sorted_ids(row.pop("vocabulary"))
        n_messages = relays.fan_out(row["n_shards"])
        yield from _build_request_messages(
            row | {"asker": row["shard"]}, n_messages, ids
        )


def _forward_requests(parcels: pa.Table) -> list[dict]:
    """Deduplicate and forward word requests, recording each sender's word ids in the manifest."""
    header = _first_row_values(parcels, "language", "n_shards")
    requested_ids = parcels["ids"]
    ids = union_vocabularies(map(_unpack_sorted_ids, requested_ids.to_pylist()))
    manifest = relays.pack_senders(
        pa.table({"block": parcels["block"], "roster": requested_ids})
    )
    return attach_manifest(
        _build_request_messages(header, header["n_shards"], ids), manifest
    )


def _build_request_messages(
    header: dict, n_messages: int, ids: np.ndarray
) -> Iterator[dict]:
    for shard, indices in groups(ids % n_messages):
        yield {**header, "shard": shard, "ids": pack(gaps(ids[indices]))}


def _forward_word_replies(replies: pa.Table) -> pa.Table:
    senders, _ = relays.unpack_senders(replies)
    header_cols = pa.repeat(replies["language"][0], len(senders)), pa.nulls(
        len(senders), pa.binary()
    )
    requests = pa.table([senders["block"], *header_cols], [*_BY_SENDER, "roster"])
    return _build_word_replies(
        requests, WordTable.merged(replies["words"].to_pylist()), senders["roster"]
    )


def _build_word_replies(
    requests: pa.Table, table: WordTable, requested_ids: pa.ChunkedArray
) -> pa.Table:
    packed_tables = [
        table.select(_unpack_sorted_ids(ids.as_py())).packed() for ids in requested_ids
    ]
    headers = requests.select([*_BY_SENDER, "roster"])
    return headers.append_column("words", pa.array(packed_tables, pa.binary()))


def _merge_tables(tables: pa.Table) -> pa.Table:
    merged = WordTable.merged(tables["words"].to_pylist())
    shard_key = _first_row_values(tables, "language", "shard")
    return pa.Table.from_pylist(
        [shard_key | {"words": merged.packed(), "census": merged.census()}]
    )


def _build_postings(
    shorthand: Callable[[], np.ndarray], turn: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    for header, language_batch in _split_by_language(batch):
        words = Words.split(language_batch["text"])
        bigrams = Pairs.of(words, shorthand())
        n_messages = relays.fan_out(header["n_shards"])
        pass_indices = np.flatnonzero(bigrams.shards(n_messages) % 2 == turn)
        keys, key_indices = np.unique(bigrams.keys[pass_indices], return_inverse=True)
        posting_keys, term_freqs = np.unique(
            key_indices * len(language_batch) + words.owners()[pass_indices],
            return_counts=True,
        )
        key_indices, doc_indices = np.divmod(posting_keys, len(language_batch))
        posting_bigrams = Pairs(bigrams.vocabulary, keys[key_indices])
        messages = _build_posting_messages(
            header, n_messages, posting_bigrams, doc_indices, term_freqs
        )
        yield from attach_manifest(
            messages, pack_manifest(language_batch, words.counts)
        )


def _build_posting_messages(
    header: dict,
    n_messages: int,
    bigrams: Pairs,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> Iterator[dict]:
    """Yield a message per shard with each distinct bigram's documents and term frequencies."""
    run_starts, doc_freqs = find_runs(bigrams.keys)
    distinct = bigrams.take(run_starts)
    for shard, indices in groups(distinct.shards(n_messages)):
        posting_indices = concat_ranges(run_starts[indices], doc_freqs[indices])
        postings = pack_bigrams(
            distinct.take(indices),
            doc_freqs[indices],
            doc_indices[posting_indices],
            term_freqs[posting_indices],
        )
        yield {**header, "shard": shard, "postings": postings}


def _forward_postings(parcels: pa.Table) -> list[dict]:
    """Deduplicate postings by bigram and term frequency, forwarding each group under one id."""
    header = _first_row_values(parcels, "language", "n_shards")
    packed = parcels["postings"]
    distinct, doc_freqs, doc_indices, term_freqs = unpack_bigrams(
        postings.as_py() for postings in packed
    )
    sizes = [len(unpack(postings.as_py())[-1]) for postings in packed]
    bigrams = Pairs(distinct.vocabulary, distinct.keys.repeat(doc_freqs))
    order = np.lexsort((term_freqs, bigrams.keys, bigrams.shards(header["n_shards"])))
    run_starts, run_lengths = find_runs(bigrams.keys[order], term_freqs[order])
    unique_indices = order[run_starts]
    group_ids = np.arange(len(run_starts))
    posting_to_group = np.empty_like(order)
    posting_to_group[order] = group_ids.repeat(run_lengths)
    manifest = relays.pack_senders(parcels, sizes, doc_indices, posting_to_group)
    messages = _build_posting_messages(
        header,
        header["n_shards"],
        bigrams.take(unique_indices),
        group_ids,
        term_freqs[unique_indices],
    )
    return attach_manifest(messages, manifest)


def _score_postings(
    requests: pa.Table, lookups: pa.Table, counted: bool
) -> Iterator[dict]:
    if not len(requests):
        return
    language_stats = (
        lookups[name].drop_null()[0].as_py() for name in ("spectrum", "census")
    )
    estimator = KneserNeyEstimator(
        WordTable.merged(lookups["words"].drop_null().to_pylist()), *language_stats
    )
    shard_counts = _load_bigram_counts(lookups)
    for i in range(len(requests)):
        message = _first_row_values(
            requests.slice(i, 1), "block", "language", "roster", "postings"
        )
        distinct, doc_freqs, doc_indices, term_freqs = unpack_bigrams(
            [message.pop("postings")]
        )
        counts = shard_counts.lookup(distinct).clip(min=int(counted)).repeat(doc_freqs)
        bigrams = Pairs(distinct.vocabulary, distinct.keys.repeat(doc_freqs))
        probabilities = estimator.probabilities(bigrams, counts, term_freqs * counted)
        surprisals = [
            term_freqs * np.rint(-_UNITS_PER_NAT * np.log(p)) for p in probabilities
        ]
        yield message | {"sums": _pack_surprisal_sums(doc_indices, surprisals)}


def _pack_surprisal_sums(
    doc_indices: np.ndarray, surprisals: Sequence[np.ndarray]
) -> bytes:
    min_index = doc_indices.min()
    bins = doc_indices - min_index
    nonempty_bins = np.flatnonzero(np.bincount(bins))
    return pack(
        gaps(nonempty_bins + min_index),
        *(np.bincount(bins, weights)[nonempty_bins] for weights in surprisals),
    )


def _sum_replies(replies: pa.Table, n_indices: int) -> np.ndarray:
    totals = np.zeros((2, n_indices), np.int64)
    for reply in replies["sums"]:
        deltas, *sums = unpack(reply.as_py())
        totals[:, deltas.cumsum()] += sums
    return totals


def _forward_score_replies(replies: pa.Table) -> pa.Table:
    senders, (sizes, doc_indices, posting_to_group) = relays.unpack_senders(replies)
    totals = _sum_replies(replies, posting_to_group.max() + 1)
    sums = [
        _pack_surprisal_sums(
            doc_indices[start:stop], totals[:, posting_to_group[start:stop]]
        )
        for start, stop in pairwise(lengths_to_offsets(sizes))
    ]
    headers = senders.add_column(
        1, "language", pa.repeat(replies["language"][0], len(sums))
    )
    return headers.append_column("sums", pa.array(sums, pa.binary()))


def _aggregate_document_scores(replies: pa.Table) -> pa.Table:
    documents, (n_words,) = unpack_manifest(replies)
    bigram_sums, unigram_sums = _sum_replies(replies, len(n_words))
    return (
        documents.append_column(
            "language", pa.repeat(replies["language"][0], len(n_words))
        )
        .append_column("n_words", pa.array(n_words))
        .append_column("full", pa.array(bigram_sums))
        .append_column("lower", pa.array(unigram_sums))
        .filter(n_words > 0)
    )
