"""Near-duplicate detection with SimHash (Charikar, 2002), exact for the given Hamming distance.

Fingerprints within k bits agree on one of k + 1 bit blocks (Manku et al., 2007). Each block in turn
is rotated to the front, and the distinct fingerprints are grouped by its value, sorted by Gray rank
and split into *segments* of bounded size. Spark holds the index above the segments and prunes
segment pairs. Tasks search the candidate pairs through the lower index levels and return spanning
trees, so neither exact duplicates nor large near-duplicate clusters are ever expanded into pairs.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from hourcast.llm.batches import map_batches
from hourcast.llm.components import connected_components, find_local_roots
from hourcast.llm.distributed import (
    join_salted,
    stash,
    materialize_lookup,
    with_offsets,
)
from hourcast.llm.documents import DOCUMENT_KEY, join_results_by_key, select_keyed_text
from hourcast.llm.gray_index import GrayForest
from hourcast.session import get_task_count

SHINGLE_SEED = 42
SEGMENT_SIZE = 1 << 16

_SEGMENT_FAN_OUT = 8
_SHINGLES_PER_STEP = 1 << 16


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the document key, `fingerprint` and `component_id` of every row.

    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the
    minimum `doc_id` in the connected component, and is null only if all of its ids are null. A text
    without words has fingerprint zero and is linked like any other.
    """
    labelled = _label_components(docs, shingle_size, max_distance)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_salted(labelled, component_ids, "component", DOCUMENT_KEY).drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: one with the minimum `doc_id`."""
    labelled = _label_components(docs, shingle_size, max_distance)
    key_counts = labelled.groupBy("component", *DOCUMENT_KEY).agg(
        F.count("*").alias("rows")
    )
    min_key = F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY, "rows")).alias("first")
    representatives = key_counts.groupBy("component").agg(min_key).select("first.*")
    retained_keys = representatives.select(*DOCUMENT_KEY, "rows")
    keyed_rows = select_keyed_text(docs, F.struct("*").alias("row")).drop("text")
    joined = join_results_by_key(
        keyed_rows, materialize_lookup(retained_keys, "keepers")
    )
    # Only rows with duplicate keys need grouping, so the rest skip this shuffle.
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = joined.filter("rows > 1").groupBy(*DOCUMENT_KEY).agg(selected_row)
    return joined.filter("rows = 1").select("row.*").union(deduplicated.select("row.*"))


def compute_simhashes(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return the document key and 64-bit `fingerprint` of every row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. A text with fewer than `shingle_size` words is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = Words.split(pc.ascii_lower(batch["text"]))
        return [
            batch["doc_id"],
            batch["text_hash"],
            _compute_fingerprints(words, shingle_size),
        ]

    return map_batches(
        select_keyed_text(docs),
        fingerprint_batch,
        "doc_id long, text_hash long, fingerprint long",
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Return edges `a`, `b` giving the same components as all pairs within `max_distance` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    entries = _rank_by_gray_code(
        fingerprints.select("fingerprint").distinct(), max(max_distance + 1, 2)
    )
    ranked = with_offsets(entries, ["branch"], ["gray_rank"], F.lit(1), "position")
    leaves = stash(
        ranked.withColumn("segment", F.expr(f"position div {segment_size}")), "leaves"
    )
    pairs = stash(_find_candidate_segment_pairs(leaves, max_distance), "segment-pairs")

    total_load = pairs.agg(F.sum("load")).first()[0] or 0
    n_tasks = max(
        get_task_count(fingerprints.sparkSession),
        math.ceil(total_load / segment_size / 4),
    )
    pair_segments = pairs.withColumn(
        "segment", F.expr("explode(array_distinct(array(low, high)))")
    )
    candidates = pair_segments.join(leaves, ["branch", "segment"]).drop(
        "load", "position"
    )
    candidates = candidates.withColumn(
        "task", F.pmod(F.xxhash64("branch", "low", "high"), n_tasks)
    )
    grouped = candidates.repartition(
        get_task_count(fingerprints.sparkSession), "task"
    ).groupBy("task")
    edges = grouped.applyInArrow(
        lambda rows: _search_edges(rows, max_distance), "a long, b long"
    )
    return edges.distinct()


def _label_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    fingerprints = stash(compute_simhashes(docs, shingle_size), "simhashes")
    components = connected_components(find_hamming_edges(fingerprints, max_distance))
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    joined = join_salted(fingerprints, component_lookup, "fingerprint", DOCUMENT_KEY)
    return stash(
        joined.withColumn("component", F.coalesce("component", "fingerprint")),
        "labelled",
    )


def _compute_fingerprints(words: Words, shingle_size: int) -> np.ndarray:
    n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    doc_indices = np.repeat(np.arange(len(n_shingles)), n_shingles)
    widths = np.minimum(words.counts, shingle_size)
    bit_counts = np.zeros((len(n_shingles), 64), np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        hashes = _hash_shingles(words, starts[chunk], widths[doc_indices[chunk]])
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts, _ = find_runs(doc_indices[chunk])
        for doc_index, doc_bits in zip(
            doc_indices[chunk][run_starts], np.split(bits, run_starts[1:])
        ):
            bit_counts[doc_index] += doc_bits.sum(axis=0, dtype=np.int32)
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _hash_shingles(words: Words, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    shingle_words = to_list_array(
        lengths_to_offsets(widths), words.values.take(concat_ranges(starts, widths))
    )
    shingles = pc.binary_join(shingle_words, b" ").to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )


def _rank_by_gray_code(distinct_fingerprints: DataFrame, n_blocks: int) -> DataFrame:
    """Rank each fingerprint once per block, encoding the block's number and value as `branch`."""
    width = 64 // n_blocks
    rotation = f"block * {width}"
    rotated = f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation})"
    entries = (
        distinct_fingerprints.withColumn(
            "block", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        )
        .withColumn("gray_rank", F.expr(rotated))
        .withColumn("value", F.shiftrightunsigned("gray_rank", 64 - width))
        .selectExpr(f"value * {n_blocks} + block AS branch", "gray_rank", "fingerprint")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("gray_rank").bitwiseXOR(
            F.shiftrightunsigned("gray_rank", shift)
        )
        entries = entries.withColumn("gray_rank", prefix_xor)
    return entries


def _find_candidate_segment_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Find segment pairs `low <= high` in each branch whose shared bits do not rule out a match.

    This traverses the upper index levels. Only the children of candidate pairs are paired, so even
    a skewed branch holding most of the fingerprints is pruned top-down and in parallel.
    """
    nodes = leaves.selectExpr(
        "branch",
        "segment AS parent",
        "fingerprint AS ones",
        "~fingerprint AS zeros",
        "1L AS size",
    )
    levels = [_build_parent_level(nodes)]
    max_node_id = leaves.agg(F.max("segment")).first()[0]
    while max_node_id:
        levels[-1] = stash(levels[-1], "index-level")
        levels.append(_build_parent_level(levels[-1]))
        max_node_id //= _SEGMENT_FAN_OUT

    roots = levels.pop().filter("size > 1")
    pairs = roots.selectExpr(
        "branch", "node AS low", "node AS high", "2 * size AS load"
    )
    for level in reversed(levels):
        children = level.select(
            "branch", "parent", F.struct("node", "ones", "zeros", "size")
        )
        pairs = (
            pairs.join(children.toDF("branch", "low", "a"), ["branch", "low"])
            .join(children.toDF("branch", "high", "b"), ["branch", "high"])
            .filter("a.node <= b.node")
            .filter(
                f"bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
            )
            .selectExpr(
                "branch", "a.node AS low", "b.node AS high", "a.size + b.size AS load"
            )
        )
    return pairs


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    """Build the parent level, with `ones` and `zeros` masks of the bits shared by all children."""
    shared_masks = (F.bit_and(name).alias(name) for name in ("ones", "zeros"))
    return (
        nodes.groupBy("branch", F.col("parent").alias("node"))
        .agg(*shared_masks, F.sum("size").alias("size"))
        .withColumn("parent", F.expr(f"node div {_SEGMENT_FAN_OUT}"))
    )


def _search_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    pair_cols = ["branch", "low", "high"]
    rows = rows.sort_by(
        [(name, "ascending") for name in (*pair_cols, "segment", "gray_rank")]
    )
    pair_keys = [rows[name].to_numpy() for name in pair_cols]
    tree_starts, tree_sizes = find_runs(*pair_keys, rows["segment"].to_numpy())
    first_trees, n_trees = find_runs(*(key[tree_starts] for key in pair_keys))

    fingerprints = rows["fingerprint"].to_numpy()
    forest = GrayForest(
        fingerprints.view(np.uint64), np.repeat(tree_starts, tree_sizes)
    )
    matches = forest.near_pairs(first_trees, first_trees + n_trees - 1, max_distance)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = nodes[
        find_local_roots(
            len(nodes), ((node_indices[a], node_indices[b]) for a, b in matches)
        )
    ]
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
