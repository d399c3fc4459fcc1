import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from hourcast.llm import warc
from hourcast.llm.warc_records import parse_record
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

# Synthetic pages. Page 7 embeds WARC syntax in its URL and body, which must not break parsing.
PAGES = [
    *(
        (100 + i, f"http://example.com/{i}", f"<p>{generate_text(i % 20, 40)}</p>")
        for i in range(50)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a%20b c/é", "tiny"),
    (0, "http://example.com/zero", "tiny"),
    (None, "http://example.com/no-id", "tiny"),
    (None, None, "only without an id"),
    *[(5, "http://example.com/tie", "tied payload")] * 2,
    (4, "http://example.com/lower", "tied payload"),
    (
        7,
        "http://example.com/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (8, "http://example.com/long", generate_text("long", 400_000)),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    warc.write_archive(create_pages_df(spark, PAGES), path, file_bytes=4000)
    return path


def expected_records(min_revisit_bytes):
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        same_payload_ids = [
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        ]
        response_id = (
            max(same_payload_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, url, len(payload), digest, *type_and_ref


METADATA_COLUMNS = (
    "page_id",
    "url",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def test_index_and_records_contain_metadata_for_every_page(spark, archive):
    index_df = warc.read_index(spark, archive)
    assert to_multiset(index_df, *METADATA_COLUMNS) == to_multiset(expected_records(0))
    assert to_multiset(
        warc.read_records(index_df, archive), *METADATA_COLUMNS
    ) == to_multiset(expected_records(0))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    warc.write_archive(
        create_pages_df(spark, PAGES), tmp_path.as_uri(), min_revisit_bytes=5
    )
    records_df = warc.read_records(
        warc.read_index(spark, tmp_path.as_uri()), tmp_path.as_uri()
    )
    assert to_multiset(records_df, *METADATA_COLUMNS) == to_multiset(
        expected_records(5)
    )


def test_selected_pages_round_trip_including_revisits(spark, archive):
    filtered_index_df = warc.read_index(spark, archive).filter("page_id < 110")
    assert to_multiset(
        warc.read_pages(filtered_index_df, archive), "page_id", "url", "html"
    ) == to_multiset(
        (i, url, html or "") for i, url, html in PAGES if i is not None and i < 110
    )


def test_files_contain_well_formed_warc_records(spark, archive):
    files = list(Path(archive).glob("records/*.warc.gz"))
    n_records = 0
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.split(b": ", 1) for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers[b"Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1")
                assert stream.read(4) == b"\r\n\r\n"
                assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(headers)
                n_records += 1
    assert n_records == len(PAGES) and len(files) > 3


def test_corrupted_payload_fails_digest_validation(spark, archive):
    entry = warc.read_index(spark, archive).filter("page_id = 3").first()
    gzip_member = Path(archive, "records", entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    assert parse_record(gzip_member).payload == b"tiny"
    # Deliberately corrupt the payload so it no longer matches its digest.
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            gzip.compress(gzip.decompress(gzip_member).replace(b"tiny", b"tint"))
        )


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (12, 20), (20, 31), (40, 45), (40, 45), (45, 200)]
    assert list(warc.coalesce_ranges(ranges, max_gap=2, max_bytes=30)) == [
        ranges[:2],
        ranges[2:3],
        ranges[3:5],
        ranges[5:],
    ]


def test_empty_input(spark, tmp_path):
    warc.write_archive(create_pages_df(spark, []), str(tmp_path))
    assert (
        warc.read_records(
            warc.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
