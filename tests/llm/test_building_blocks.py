from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.llm import relays
from hourcast.llm.batches import BATCH_BYTES, map_batches, pack, unpack, attach_manifest
from hourcast.llm.distributed import partition_by_range, join_salted, with_offsets
from tests.llm.corpus import to_multiset
from tests.support import temporary_conf


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=4))
def test_packing_round_trip(columns):
    packed = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(packed)] == columns


def test_batches_respect_byte_limit(spark):
    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = map_batches(texts_df, lambda batch: [[batch.nbytes]], "size long").collect()
    assert len(sizes) > 3 and max(sizes).size < BATCH_BYTES + 200_000


def test_manifests_are_balanced_across_buckets():
    blocks = (
        attach_manifest(({"bucket": b} for b in range(20)), pack([i]))
        for i in range(2000)
    )
    manifest_counts = Counter(
        record["bucket"] for block in blocks for record in block if "roster" in record
    )
    assert manifest_counts.total() == 2000 and max(manifest_counts.values()) < 150


@given(st.integers(1, 4095**2))
def test_both_shuffle_stages_respect_max_fan_out(min_buckets):
    n_buckets = relays.round_bucket_count(min_buckets)
    second_fan_out, remainder = divmod(
        n_buckets, first_fan_out := relays.fan_out(n_buckets)
    )
    assert min_buckets <= n_buckets <= 1.1 * min_buckets and remainder == 0
    assert max(first_fan_out, second_fan_out) <= relays.MAX_FAN_OUT


def test_skewed_key_offsets_accumulate_across_range_partitions(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id < 800, 'hot', 'cold') AS key", "id % 7 AS n"
    )
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            len(
                to_multiset(
                    partition_by_range(df, "key", "id").filter("key = 'hot'"), "part"
                )
            )
            > 1
        )
        actual = (
            with_offsets(df, ["key"], ["id"], F.col("n"), "offset")
            .orderBy("id")
            .collect()
        )
    expected = [
        [0, *accumulate(i % 7 for i in ids)][:-1]
        for ids in (range(800), range(800, 900))
    ]
    assert [row.offset for row in actual] == sum(expected, [])


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(300).selectExpr("id", "nullif(greatest(id, 290), 295) AS key")
    lookup_df = spark.range(285, 297).selectExpr("id AS key", "-id AS value")
    columns = ("id", "key", "value")
    for how in ("left", "inner"):
        salted_df = join_salted(df, lookup_df, "key", ["id"], how)
        assert to_multiset(salted_df, *columns) == to_multiset(
            df.join(lookup_df, "key", how), *columns
        )
