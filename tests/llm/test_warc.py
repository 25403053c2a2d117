from __future__ import annotations

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from panelhouse.llm.warc import index_pages, read_archives, write_archives
from panelhouse.llm.warc_format import (
    InvalidArchive,
    format_record,
    parse_record,
    read_frames,
    write_frames,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text

PAGES_DDL = "page_id long, url string, html string"
# These records and pages are synthetic test data; some are intentionally corrupted.
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.com/",
}
RECORD = format_record(HEADERS, b"hello")
RECORDS = [format_record(HEADERS, generate_text(i, 60).encode()) for i in range(200)]


def make_skippable_frame(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


def digest(html: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_loads_raw_or_compressed_dictionary_and_skips_extension_frames(store):
    dictionary = zstandard.train_dictionary(4096, RECORDS)
    frames = map(zstandard.ZstdCompressor(dict_data=dictionary).compress, RECORDS)
    body = make_skippable_frame(0x184D2A50, b"extension").join(frames)
    archive = make_skippable_frame(0x184D2A5D, store(dictionary.as_bytes())) + body
    assert [frame.content for frame in read_frames(io.BytesIO(archive))] == RECORDS
    assert next(read_frames(io.BytesIO(body))).error


def test_written_records_decompress_independently_given_offset_and_dictionary():
    stream = io.BytesIO()
    assert write_frames(stream, iter(RECORDS), 1 << 30) == len(RECORDS)
    archive = stream.getvalue()
    magic, size = struct.unpack("<II", archive[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompress = zstandard.ZstdDecompressor(dict_data=dictionary).decompress
    frames = read_frames(io.BytesIO(archive))
    assert magic == 0x184D2A5D
    assert [
        decompress(archive[f.offset : f.offset + f.size]) for f in frames
    ] == RECORDS


@pytest.mark.parametrize(
    ("record", "message"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "content-length does not match"),
        (RECORD.replace(b"Length: 5", b"Length: -5"), "not a number"),
        (RECORD + RECORD, "content-length does not match"),
        (RECORD.replace(b"WARC-Date:", b"WARC Date"), "named field"),
        (RECORD.replace(b"WARC-Record-ID", b"Other"), "warc-record-id is missing"),
        (RECORD.replace(b"WARC-Target-URI", b"WARC-Type"), "warc-type is repeated"),
        (RECORD.replace(b"05Z", b"05"), "warc-date"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": digest("other")}, b"hello"),
            "digest",
        ),
    ],
)
def test_rejects_invalid_records(record, message):
    with pytest.raises(InvalidArchive, match=message):
        parse_record(record)


def test_corrupt_archive_raises_or_returns_error_rows(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    corrupt_frame = zstandard.compress(RECORD[:-1])
    (tmp_path / "cut.warc.zst").write_bytes(
        valid_frame + corrupt_frame + valid_frame + valid_frame[:-3]
    )
    (tmp_path / "empty.warc.zst").touch()
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path), False), "frame_offset", "payload", "error"
    )
    assert [row[1:] for row in actual] == [
        (b"hello", None),
        (None, "content-length does not match the frame"),
        (b"hello", None),
        (None, "the archive ends inside a frame"),
    ]
    with pytest.raises(Exception, match=f"cut.warc.zst, byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    long_html = generate_text("long", 900_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [
        (1, "http://example.com/a b\r\nWARC-Type: x", warc_like_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://example.com/4", long_html),
        (9, "http://example.com/9", "same"),
        (10, "http://example.com/10", "same"),
        (10, "http://example.com/10", "same"),
        (None, "http://example.com/none", "same"),
    ]
    archive_dir = str(tmp_path / "web archives")
    conflicting_cols_df = make_df(spark, PAGES_DDL, pages).selectExpr(
        "*", "1 AS digest", "2 AS text", "3 AS id"
    )
    assert write_archives(conflicting_cols_df, archive_dir) == len(pages)
    records = read_archives(spark, archive_dir)
    columns = [
        "int(page_id)",
        "record_type",
        "int(refers_to)",
        "payload_bytes",
        "payload_digest",
    ]
    original_ids = {2: 3, 9: 10, None: 10}
    assert collect_sorted_rows(index_pages(records), *columns) == [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            len((html or "").encode()),
            digest(html or ""),
        )
        for page_id, _, html in pages
    ]
    payloads = dict(collect_sorted_rows(records, "target_uri", "string(payload)"))
    assert payloads["http://example.com/a%20b%0D%0AWARC-Type:%20x"] == warc_like_html
    assert (payloads["http://example.com/4"], payloads["http://example.com/9"]) == (
        long_html,
        "",
    )
    assert records.select("record_id").distinct().count() == len(pages)
    with pytest.raises(FileExistsError):
        write_archives(conflicting_cols_df, archive_dir)


def test_archives_roll_over_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    htmls = [
        *(generate_text(i, 500) for i in range(400)),
        *[generate_text("hot", 50)] * 600,
        "tiny",
        "tiny",
    ]
    pages = make_df(
        spark,
        PAGES_DDL,
        [(i, "http://example.com/", html) for i, html in enumerate(htmls)],
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=10, archive_bytes=1)
    index = index_pages(read_archives(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("pages-*-0001.warc.zst"))) > 0
    assert collect_sorted_rows(index.groupBy("refers_to").count()) == [
        ("999", 599),
        (None, 403),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_DDL, []), str(tmp_path / "none")) == 0
    assert index_pages(read_archives(spark, str(tmp_path / "none"))).isEmpty()
