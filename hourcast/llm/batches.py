"""Size-bounded Arrow batches and packed arrays for shuffling data between tasks.

A corpus contains a word every few bytes, so one Spark row per word would inflate it many times
over. Operators that need to shuffle words split each partition into *blocks* of documents instead.
Each block sends one packed *message* to every hash bucket, and each bucket returns one reply.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def configure_batch_size(spark: SparkSession) -> int:
    """Return the session's Arrow batch size in bytes, setting it to `BATCH_BYTES` if unset.

    A Python worker needs about 50 times the batch size in memory. Bucket size scales with batch
    size, so larger batches allow a larger corpus to be processed without `relays`.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    batch_size = spark.conf.get(conf_key, None) or str(BATCH_BYTES)
    spark.conf.set(conf_key, batch_size)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        batch_size
    )


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small object. Each Python worker loads it once and caches it across tasks."""
    # A plain broadcast pickles classes by name, and executors may not have this package installed.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def load() -> T:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["loaded"]

    return load


def map_batches(
    df: DataFrame, build_columns: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Map each Arrow batch of `df` to columns matching the `ddl` schema."""
    configure_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(list(build_columns(batch)), schema=schema)
            _release_memory()

    return df.mapInArrow(process_partition, ddl)


def map_blocks(
    df: DataFrame,
    sort_columns: Sequence[str],
    build_messages: Callable[[pa.RecordBatch], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Map each Arrow batch to messages tagged with a unique `block` id.

    Partitions are first sorted by `sort_columns` so that a retried task produces the same blocks.
    """
    configure_batch_size(df.sparkSession)
    ddl = f"block long, {ddl}"
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(filter(len, batches), first_block_id):
            messages = [
                {"block": block_id, **message} for message in build_messages(batch)
            ]
            yield pa.RecordBatch.from_pylist(messages, schema)
            _release_memory()

    return df.sortWithinPartitions(*sort_columns).mapInArrow(process_partition, ddl)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, so small values take little space."""
    widened = [np.ascontiguousarray(array).astype("<u8") for array in arrays]
    shapes = [
        (len(array), (int(array.max(initial=0)).bit_length() + 7) // 8)
        for array in widened
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        stream.compress(bytes([len(widened)]) + np.array(shapes, "<u4").tobytes())
    ]
    for array, (_, width) in zip(widened, shapes):
        for plane in array.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack` into signed 64-bit integer arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    offset, arrays = 1 + 8 * data[0], []
    for length, width in np.frombuffer(data[1:offset], "<u4").reshape(-1, 2).tolist():
        buffer = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            buffer[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(buffer.view("<i8").ravel())
    return arrays


def pack_manifest(batch: pa.RecordBatch, *extra: np.ndarray) -> bytes:
    """Pack a block's document keys, which are used to reassemble its replies."""
    ids = batch["doc_id"]
    is_null_id = ids.is_null().to_numpy(zero_copy_only=False)
    return pack(
        ids.fill_null(0).to_numpy(), is_null_id, batch["text_hash"].to_numpy(), *extra
    )


def attach_manifest(messages: Iterable[dict], manifest: bytes) -> list[dict]:
    """Attach the manifest to one message, selected by hash to avoid skew across buckets."""
    messages = list(messages)
    if messages:
        messages[xxhash.xxh3_64_intdigest(manifest) % len(messages)][
            "roster"
        ] = manifest
    return messages


def unpack_manifest(replies: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return a block's document keys and extra arrays from the reply with a non-null `roster`."""
    ids, is_null_id, hashes, *extra = unpack(replies["roster"].drop_null()[0].as_py())
    return (
        pa.table({"doc_id": pa.array(ids, mask=is_null_id > 0), "text_hash": hashes}),
        extra,
    )


def _release_memory() -> None:
    """Release unused memory from the Arrow pool.

    The pool retains freed memory that NumPy cannot use, and Python workers outlive their tasks.
    """
    pa.default_memory_pool().release_unused()
