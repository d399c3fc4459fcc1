"""Two-stage shuffle that keeps messages large regardless of the bucket count.

A block writing to millions of buckets would send one record per message, so it addresses only
sqrt(n) groups of the n buckets. A *relay* collects one group's messages from a subset of the
blocks, combines their shared entries, and writes to the group's sqrt(n) buckets as a block would.
Replies take the reverse route. A relay holds as much data as a bucket and does not affect results.
"""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hourcast.llm.arrays import to_binary_array, from_binary_array
from hourcast.llm.batches import pack, unpack
from hourcast.session import get_task_count

# Maximum buckets a block addresses directly. At this limit messages still hold hundreds of records.
MAX_FAN_OUT = 4096


def round_bucket_count(n_buckets: int) -> int:
    """Return `n_buckets`, rounded up to an odd square if it exceeds `MAX_FAN_OUT`."""
    return (
        n_buckets
        if n_buckets <= MAX_FAN_OUT
        else (math.isqrt(n_buckets - 1) + 1 | 1) ** 2
    )


def fan_out(n_buckets: int) -> int:
    """Return the number of messages per block. A bucket's group is its id modulo this number."""
    root = math.isqrt(n_buckets)
    return root if n_buckets > MAX_FAN_OUT and root**2 == n_buckets else n_buckets


def forward_via_relays(
    messages: DataFrame,
    group_cols: Sequence[str],
    n_relays: int,
    build_messages: Callable[[pa.Table], Iterable[dict]],
    min_tasks: int = 1,
) -> DataFrame:
    """Hash-partition each group's messages over `n_relays`, setting output `block` to the relay id.

    The last of `group_cols` is the group number. Relays process messages in a deterministic order.
    """
    schema = to_arrow_schema(messages.schema)
    partition_cols = [*group_cols[:-1], "relay"]

    def run_relay(incoming: pa.Table) -> pa.Table:
        sender = {"block": incoming["relay"][0].as_py()}
        outgoing = build_messages(incoming.sort_by("block"))
        return pa.Table.from_pylist([message | sender for message in outgoing], schema)

    relay_id = F.col(group_cols[-1]).cast("long") * n_relays + F.pmod(
        F.xxhash64("block"), n_relays
    )
    n_tasks = max(get_task_count(messages.sparkSession), min_tasks)
    partitioned = messages.withColumn("relay", relay_id).repartition(
        n_tasks, *partition_cols
    )
    return partitioned.groupBy(*partition_cols).applyInArrow(run_relay, messages.schema)


def pack_senders(messages: pa.Table, *extra: np.ndarray) -> bytes:
    """Serialize a relay's sender list: the blocks awaiting a reply, and any nested sender lists."""
    sender_lists = messages["roster"].combine_chunks().fill_null(b"")
    return pack(messages["block"].to_numpy(), *from_binary_array(sender_lists), *extra)


def unpack_senders(replies: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the `block` and `roster` of each message a relay received, plus the extra arrays."""
    blocks, offsets, data, *extra = unpack(replies["roster"].drop_null()[0].as_py())
    sender_lists = pc.if_else(
        np.diff(offsets) > 0, to_binary_array(offsets, data.astype(np.uint8)), None
    )
    return pa.table({"block": blocks, "roster": sender_lists}), extra
