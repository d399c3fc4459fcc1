"""PII detection by bootstrapping from seeds (Brin, 1998; Agichtein and Gravano, 2000).

Seeds are addresses and numbers in known formats. Their surrounding words form patterns, which are
linked in a graph to every instance that fills their slots anywhere in the corpus. A pattern is
trusted if most of its instances are known PII. Its other instances, in any format, then become
known with a lower confidence, which they propagate to further patterns.

The full graph would be as large as the corpus, so only the part that can affect the result is
built. Every unknown slot filler lowers a pattern's confidence, so a pattern that fails on a subset
of the texts also fails on the full corpus and can be pruned early.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import configure_batch_size, map_batches, broadcast_per_worker
from hourcast.llm.distributed import join_salted, stash
from hourcast.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_utf8_text,
    join_results_by_key,
    text_or_empty,
)
from hourcast.llm.pii_contexts import KeySet, Page
from hourcast.llm.pii_rules import (
    BASE_KINDS,
    IDENTIFIER_HINT_PATTERN,
    find_spans,
    is_ordinary_token,
)

DISCOVERED_KIND = "identifier"

# This many hashes take about 48 MB per worker. Larger key sets are split across several scans.
MAX_KEYS_PER_SCAN = 4_000_000

# A 1-in-N sample of the texts is scanned first, to prune patterns that precede almost any word.
_TRIAL_SHARE = 256

_MENTIONS_SCHEMA = """doc_id long, text_hash long, mentions array<struct<
    kind: string, start: int, stop: int, instance: long, is_ordinary: boolean,
    patterns: array<struct<pattern: long, wording: string>>>>"""
_SLOT_FILLERS_SCHEMA = (
    "text_hash long, instance long, is_ordinary boolean, pattern long"
)

# Confidences are exact decimals so that their sums do not depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"
_Z_SCORE = 1.96


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for bootstrapping.

    A pattern needs at least `min_support` known instances and a confidence of `min_confidence`,
    measured as the lower 95% Wilson bound on its share of PII instances. An instance inherits
    `decay` times the confidence of its best pattern. The decay and the cap on `generations` limit
    semantic drift.
    """

    min_support: int = 5
    min_confidence: float = 0.6
    decay: float = 0.9
    generations: int = 3


class PiiFindings(NamedTuple):
    """The result of PII detection.

    `documents` holds the key and `spans` of every input row. Each span has a `kind`, and `start`
    and `stop` offsets in code points; spans are ordered by start and kind. `patterns` holds the
    trusted patterns of each `generation`.
    """

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PiiFindings:
    """Find all seeds, plus every mention of a discovered instance under the kind `identifier`.

    Null and empty texts have no spans. Evidence counts distinct values, so duplicates add none. A
    value that looks like an ordinary word or number must fill trusted slots in at least half of
    the distinct texts containing it; otherwise a single `reach me at home` would flag every `home`.
    """
    texts = select_keyed_utf8_text(docs)
    scanned = stash(
        map_batches(texts, _extract_rule_mentions, _MENTIONS_SCHEMA), "mentions"
    )
    mentions, known, patterns = _bootstrap(texts, scanned, settings)

    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "stop")
    discovered = (
        join_salted(
            mentions.filter("kind IS NULL"), known, "instance", DOCUMENT_KEY, "inner"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(span).alias("discovered"))
    )
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: mention.dropFields("instance", "is_ordinary", "patterns"),
    )
    spans = _sort_spans(F.concat(seeds, F.coalesce("discovered", F.array())))
    documents = join_results_by_key(scanned, discovered).select(
        *DOCUMENT_KEY, spans.alias("spans")
    )
    return PiiFindings(documents, patterns)


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Add `spans` and a `redacted` text with each group of overlapping spans masked as `<kind>`."""
    configure_batch_size(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    annotated = join_results(
        docs, findings.documents.filter("size(spans) > 0").distinct()
    )
    annotated = annotated.withColumn("spans", F.coalesce("spans", F.array()))
    return annotated.withColumn(
        "redacted", redact_udf(F.make_valid_utf8(text_or_empty()), "spans")
    )


class _CachedSearch:
    """A key search that caches its matches in `found`. No text is scanned twice for one key."""

    def __init__(
        self, splits: Sequence[DataFrame], key: str, scan: Callable, ddl: str
    ) -> None:
        spark = splits[0].sparkSession
        self._parts = splits
        self._key = key
        self._scan = scan
        self._ddl = ddl
        self._sought = [spark.range(0).toDF(key)] * len(splits)
        self.found = spark.createDataFrame([], ddl).limit(0)

    def survivors(self, filter_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the keys that pass `filter_keys` given the matches from all texts.

        The filter must be monotonic: additional matches must never let additional keys pass.
        """
        remaining = stash(filter_keys(self.found), "standing")
        for i, split in enumerate(self._parts):
            keys = remaining.select(self._key)
            if self._look_for(keys.join(self._sought[i], self._key, "anti"), split):
                self._sought[i] = self._sought[i].union(keys)
                remaining = stash(filter_keys(self.found), "standing")
        return remaining

    def _look_for(self, keys: DataFrame, texts: DataFrame) -> bool:
        n_scans = math.ceil(keys.count() / MAX_KEYS_PER_SCAN)
        for i in range(n_scans):
            (scan_keys,) = (
                keys.filter(F.pmod(F.xxhash64(self._key), n_scans) == i)
                .toArrow()
                .columns
            )
            scan = partial(
                self._scan,
                broadcast_per_worker(texts.sparkSession, KeySet(scan_keys.to_numpy())),
            )
            self.found = self.found.union(
                stash(map_batches(texts, scan, self._ddl), "found")
            )
        return n_scans > 0


def _bootstrap(
    texts: DataFrame, scanned: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the bootstrapping loop. Return all mentions, including newly found ones, every known
    `instance` with its `confidence`, and the trusted patterns.
    """
    if settings.generations < 1:
        raise ValueError("bootstrapping takes at least one generation")
    is_sampled = F.pmod("text_hash", _TRIAL_SHARE) == 0
    splits = stash(texts.filter(is_sampled), "trial-texts"), texts.filter(~is_sampled)
    slot_search = _CachedSearch(
        splits, "pattern", _extract_slot_fillers, _SLOT_FILLERS_SCHEMA
    )
    token_search = _CachedSearch(
        splits, "instance", _extract_token_mentions, _MENTIONS_SCHEMA
    )
    mentions = _explode_mentions(scanned)
    history = None
    seeds = mentions.filter("kind IS NOT NULL").select("instance").distinct()
    known = seeds.withColumn("confidence", F.lit(1).cast(_CONFIDENCE_TYPE))
    for generation in range(1, settings.generations + 1):
        edges = mentions.select(
            "text_hash", "instance", "is_ordinary", F.inline("patterns")
        )
        edges = edges.drop("wording")
        supported = stash(
            _filter_patterns_by_support(edges, known, settings), "supported"
        )
        trusted = slot_search.survivors(
            partial(_filter_patterns_by_confidence, supported, settings, edges)
        )
        generation_patterns = trusted.withColumn("generation", F.lit(generation))
        history = (
            generation_patterns
            if history is None
            else history.union(generation_patterns)
        )
        if trusted.isEmpty():
            break
        candidates = stash(
            _find_candidate_instances(edges.union(slot_search.found), trusted, known),
            "vouched",
        )
        accepted = token_search.survivors(
            partial(_filter_candidate_instances, candidates, scanned)
        )
        if accepted.isEmpty():
            break
        decayed_confidence = (settings.decay * F.col("confidence")).cast(
            _CONFIDENCE_TYPE
        )
        known = known.union(accepted.select("instance", decayed_confidence))
        mentions = _explode_mentions(scanned.union(token_search.found))
    by_pattern = mentions.select(F.inline("patterns")).groupBy("pattern")
    labeled = by_pattern.agg(F.min("wording").alias("wording")).join(history, "pattern")
    return (
        mentions,
        known,
        labeled.drop("pattern").withColumnRenamed("wording", "pattern"),
    )


def _filter_patterns_by_support(
    edges: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return patterns with enough known instances, and the summed confidence of those instances."""
    return (
        join_salted(
            edges.select("pattern", "instance"), known, "instance", ["pattern"], "inner"
        )
        .distinct()
        .groupBy("pattern")
        .agg(
            F.count("*").alias("support"),
            F.sum("confidence").cast("double").alias("evidence"),
        )
        .filter(F.col("support") >= settings.min_support)
    )


def _filter_patterns_by_confidence(
    supported: DataFrame,
    settings: BootstrapSettings,
    edges: DataFrame,
    fillers: DataFrame,
) -> DataFrame:
    n = F.col("instances")
    share = F.col("evidence") / F.col("instances")
    z2 = _Z_SCORE**2
    margin = F.sqrt(z2 * (share * (1 - share) + z2 / (4 * n)) / n)
    return (
        edges.union(fillers)
        .groupBy("pattern")
        .agg(F.count_distinct("instance").alias("instances"))
        .join(supported, "pattern")
        .withColumn("confidence", (share + z2 / (2 * n) - margin) / (1 + z2 / n))
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _find_candidate_instances(
    edges: DataFrame, trusted: DataFrame, known: DataFrame
) -> DataFrame:
    """Return unknown instances in trusted slots, with the number of texts where they fill one."""
    max_exprs = (F.max(name).alias(name) for name in ("confidence", "is_ordinary"))
    return (
        join_salted(edges.distinct(), trusted, "pattern", ["text_hash"], "inner")
        .groupBy("instance")
        .agg(*max_exprs, F.count_distinct("text_hash").alias("in_slots"))
        .join(known, "instance", "anti")
    )


def _filter_candidate_instances(
    vouched: DataFrame, scanned: DataFrame, tokens: DataFrame
) -> DataFrame:
    by_instance = _explode_mentions(scanned.union(tokens)).groupBy("instance")
    doc_frequencies = by_instance.agg(F.count_distinct("text_hash").alias("anywhere"))
    candidates = vouched.join(doc_frequencies, "instance", "left")
    return candidates.filter("NOT is_ordinary OR 2 * in_slots >= nvl(anywhere, 0)")


def _explode_mentions(scanned: DataFrame) -> DataFrame:
    return scanned.select(*DOCUMENT_KEY, F.inline("mentions"))


def _extract_rule_mentions(batch: pa.RecordBatch) -> list:
    """Extract the seeds and identifier-like candidates from every text."""
    mentions = [[] for _ in range(len(batch))]
    hint_rows = pc.indices_nonzero(
        pc.match_substring_regex(batch["text"], IDENTIFIER_HINT_PATTERN)
    )
    for page in Page.cut(
        batch["text"].take(hint_rows).to_pylist(), hint_rows.to_pylist()
    ):
        if spans := find_spans(page.text):
            kinds, *bounds = zip(*spans)
            _append_mentions(mentions, page, np.array(bounds), kinds)
    return [batch["doc_id"], batch["text_hash"], mentions]


def _extract_token_mentions(
    instances: Callable[[], KeySet], batch: pa.RecordBatch
) -> list:
    """Extract plain-token mentions of the `instances`, omitting texts that have none."""
    mentions = [[] for _ in range(len(batch))]
    for page in _iter_pages(batch):
        tokens = page.tokens()
        tokens = tokens[:, instances().find(page.hashes(tokens))]
        tokens = tokens[:, page.is_unclaimed(tokens)]
        _append_mentions(mentions, page, tokens, [None] * tokens.shape[1])
    matched_rows = batch.filter(list(map(bool, mentions)))
    return [
        matched_rows["doc_id"],
        matched_rows["text_hash"],
        list(filter(None, mentions)),
    ]


def _extract_slot_fillers(
    patterns: Callable[[], KeySet], batch: pa.RecordBatch
) -> list:
    """Extract the plain tokens that fill the slots of the `patterns`."""
    fillers = []
    for page in _iter_pages(batch):
        tokens = page.tokens()
        pattern_ids = page.patterns(tokens).ravel()
        hits = patterns().find(pattern_ids)
        hits = hits[page.is_unclaimed(tokens.take(hits, axis=1, mode="wrap"))]
        spans = tokens.take(hits, axis=1, mode="wrap")
        row_ids, _ = page.in_texts(spans)
        fillers.append(
            (row_ids, page.hashes(spans), _is_ordinary(page, spans), pattern_ids[hits])
        )
    row_ids, *columns = map(np.concatenate, zip(*fillers))
    return [batch["text_hash"].take(row_ids), *columns]


def _iter_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return Page.cut(batch["text"].to_pylist(), range(len(batch)))


def _is_ordinary(page: Page, spans: np.ndarray) -> np.ndarray:
    values = (page.text[start:stop] for start, stop in spans.T.tolist())
    return np.fromiter(map(is_ordinary_token, values), bool)


def _append_mentions(
    mentions: list[list], page: Page, spans: np.ndarray, kinds: Sequence
) -> None:
    row_ids, local_spans = page.in_texts(spans)
    contexts = zip(page.patterns(spans).T.tolist(), page.wordings(spans))
    patterns = [
        [pattern for pattern in zip(*context) if pattern[0]] for context in contexts
    ]
    values = page.hashes(spans).tolist(), _is_ordinary(page, spans).tolist()
    for row_id, mention in zip(
        row_ids, zip(kinds, *local_spans.tolist(), *values, patterns)
    ):
        mentions[row_id].append(mention)


def _sort_spans(spans: Column) -> Column:
    kinds = F.lit([*BASE_KINDS, DISCOVERED_KIND])

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, F.array_position(kinds, span.kind), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind']}>"]
        position = max(position, span["stop"])
    return "".join([*parts, text[position:]])
