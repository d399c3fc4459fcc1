"""Read and write WARC archives, using an index to fetch only the requested records.

An archive is a directory with `records/*.warc.gz` and a Parquet `index` of each record's file,
offset, length, URL and digest. Tasks write the record files directly, with unique file names per
attempt. Spark commits the index, so it only references files from successful attempts.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.batches import BATCH_BYTES, arrow_schema, configure_batch_size
from hourcast.llm.distributed import join_salted, stash, materialize_lookup
from hourcast.llm.documents import text_or_empty
from hourcast.llm.warc_records import Record, digest, format_record, parse_record
from hourcast.session import get_task_count

_METADATA_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload_bytes long,"
    " payload_digest string, refers_to long, refers_to_record string"
)
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset long, length long"
_RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

_INDEX_ROWS_PER_BATCH = 4096
_READ_RANGE_BYTES = 16 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new Arrow-accessible directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is a `response`
    and the rest are `revisit` records. Rows tied for highest are all responses; null ids rank
    lowest. Null HTML becomes an empty payload. Files roll over once they reach `file_bytes`.
    """
    configure_batch_size(pages.sparkSession)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = _with_record_metadata(pages)
    revisits = materialize_lookup(
        _find_revisits(records, min_revisit_bytes), "revisits"
    )
    write_partition = partial(
        _write_files, f"{path}/records", date, file_bytes, arrow_schema(_INDEX_SCHEMA)
    )
    joined = records.drop("content").join(revisits, "record_id", "left")
    joined.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, one row per record. Filter or join it, then pass it to `read_records`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    index_rows: DataFrame, path: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Read and verify the records referenced by `index_rows`, returning one result per row.

    Records at most `max_gap` bytes apart are fetched in one read. A revisit's `payload` is null.
    """
    range_id = F.expr(f"offset div {_READ_RANGE_BYTES}")
    sorted_locations = (
        index_rows.select("file", "offset", "length")
        .repartition(get_task_count(index_rows.sparkSession), "file", range_id)
        .sortWithinPartitions("file", "offset")
    )
    read_partition = partial(
        _read_files, f"{path}/records", max_gap, arrow_schema(_RECORDS_SCHEMA)
    )
    return sorted_locations.mapInArrow(read_partition, _RECORDS_SCHEMA)


def read_pages(index_rows: DataFrame, path: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for `index_rows`, reading each needed response once."""
    response_id = F.coalesce("refers_to_record", "record_id").alias("record_id")
    requested_pages = index_rows.select("page_id", "url", response_id)
    responses = read_index(index_rows.sparkSession, path).join(
        requested_pages, "record_id", "semi"
    )
    payloads = read_records(responses.dropDuplicates(["record_id"]), path)
    html = payloads.select("record_id", F.col("payload").cast("string").alias("html"))
    return join_salted(requested_pages, html, "record_id", ["page_id", "url"]).drop(
        "record_id"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int = BATCH_BYTES // 4
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn(
        "record_id", _name_based_uuid(F.to_json(F.struct("page_id", "url", "content")))
    )


def _name_based_uuid(name: Column) -> Column:
    pattern = "(.{8})(.{4}).(...).(...)(.+)"
    return F.regexp_replace(F.md5(name), pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    candidates = records.filter(F.length("payload") >= min_bytes)
    digests = stash(
        candidates.select("content", "page_id", "record_id"), "payload-digests"
    )
    responses = (
        digests.groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.expr("max((page_id, record_id)) AS response"),
        )
        .filter("copies > 1")
    )
    return (
        join_salted(digests, responses, "content", ["record_id"], "inner")
        .filter("NOT page_id <=> response.page_id")
        .selectExpr(
            "record_id",
            "response.page_id AS refers_to",
            "response.record_id AS refers_to_record",
        )
        .distinct()
    )


def _write_files(
    folder: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (_build_record(**page) for batch in batches for page in batch.to_pylist())
    for entries in batched(
        _append_records(folder, date, file_bytes, records), _INDEX_ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(entries), schema)


def _build_record(payload: bytes, **metadata: object) -> Record:
    is_revisit = metadata["refers_to_record"] is not None
    return Record(
        record_type="revisit" if is_revisit else "response",
        payload_bytes=len(payload),
        payload_digest=digest(payload),
        payload=None if is_revisit else payload,
        **metadata,
    )


def _append_records(
    folder: str, date: str, file_bytes: int, records: Iterator[Record]
) -> Iterator[dict]:
    """Write records, rolling over to a new file at `file_bytes`, and yield their index entries."""
    fs, root = FileSystem.from_uri(folder)
    for first_record in records:
        fs.create_dir(root)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{root}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                length = stream.write(format_record(record, date))
                location = {"file": file_name, "offset": offset, "length": length}
                yield record._replace(payload=None)._asdict() | location
                offset += length
                if offset >= file_bytes:
                    break


def _read_files(
    folder: str, max_gap: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in file_entries
        )
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for group in coalesce_ranges(ranges, max_gap):
                base_offset = group[0][0]
                data = file.read_at(group[-1][1] - base_offset, base_offset)
                records = [
                    parse_record(data[start - base_offset : end - base_offset])
                    for start, end in group
                ]
                yield pa.RecordBatch.from_pylist(
                    [record._asdict() for record in records], schema
                )
