"""Read and write Zstandard-compressed WARC files on the executors, streaming one file at a time.

Files are opened with ``pyarrow.fs``, so they must be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    sha1,
    spark_partition_id,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelhouse.llm.batches import Batches, map_partitions, slice_batches, sanitize_text
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join
from panelhouse.llm.warc_format import (
    Frame,
    InvalidArchive,
    format_record,
    parse_record,
    read_frames,
    write_frames,
)
from panelhouse.runtime import materialize
from panelhouse.sources.files import StorageDirectory

PAGE_ID_FIELD = "warc-page-id"
"""The WARC extension header that stores the page ID in each written record."""

_RECORD_SCHEMA = (
    "archive string, frame_offset long, frame_bytes long, record_id string, record_type string,"
    " target_uri string, payload_digest string, refers_to_record string,"
    " headers map<string, string>, payload binary, error string"
)
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
# The WARC 1.1 profile for revisit records whose payload duplicates another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.zst`` files in a directory, returning one row per record.

    Each row contains the record's frame location, its main fields, all ``headers`` keyed by
    lowercase name, and the ``payload`` without HTTP headers. The version, mandatory fields,
    ``Content-Length`` and digests are validated. In ``strict`` mode, an invalid record fails the
    job. Otherwise it produces a row with ``error`` set, and reading continues unless the frame
    itself is corrupt. Empty files and directories produce no rows. Each record is loaded fully
    into memory, regardless of size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive_uri in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, path = _resolve_uri(archive_uri)
            with fs.open_input_stream(path, None, _BUFFER_BYTES) as stream:
                for frame in read_frames(stream):
                    rows.append(row := _frame_to_row(archive_uri, frame))
                    if strict and row["error"]:
                        raise InvalidArchive(
                            f"{archive_uri}, byte {frame.offset}: {row['error']}"
                        )
                    if (
                        buffered_bytes := buffered_bytes + len(frame.content or b"")
                    ) >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.zst"
    ).select("path")
    return map_partitions(paths_df, read_partition, _RECORD_SCHEMA)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one WARC record per page to a new or empty directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ID is written as a response, and the others as revisits that reference it. Rows tied
    for the largest ID are all responses, and null IDs rank lowest. Null HTML becomes an empty
    payload, a null or empty URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Other columns are ignored. Empty input produces an empty directory.

    Each file is written atomically, and a retried task rewrites the same files.
    """
    output_dir = StorageDirectory(pages_df.sparkSession, output_dir).uri
    fs, path = _resolve_uri(output_dir)
    fs.create_dir(path)
    if fs.get_file_info(FileSelector(path)):
        raise FileExistsError(f"{output_dir} is not empty")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for partition_id, partition_rows in itertools.groupby(
            rows, lambda row: row["task"]
        ):
            records = _generate_page_records(partition_rows, warc_date)
            for file_index, first_record in enumerate(records):
                archive_uri = (
                    f"{output_dir}/pages-{partition_id:06d}-{file_index:04d}.warc.zst"
                )
                count = _write_archive(
                    archive_uri, itertools.chain([first_record], records), archive_bytes
                )
                yield pa.record_batch({"n_records": [count]})

    hashed_df = pages_df.select(
        col(id_col).alias("id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).alias("text"),
    ).withColumn("digest", unhex(sha1("text")))
    with ScratchDir(pages_df.sparkSession, "warc") as scratch:
        duplicates_df = hashed_df.where(
            octet_length("text") >= min_revisit_bytes
        ).groupBy("digest")
        duplicates_df = duplicates_df.agg(
            F.max("id").alias("largest"), F.count("*").alias("n_rows")
        )
        duplicates_df = scratch.save(duplicates_df.where("n_rows > 1"))
        output_df = salted_join(
            hashed_df, duplicates_df, ["digest"], "id", "left"
        ).selectExpr(
            "digest",
            "CAST(id AS string)",
            "url",
            "CAST(nullif(largest, id) AS string) AS original",
            "text",
        )
        output_df = output_df.sortWithinPartitions("digest", "id", "url")
        output_df = output_df.withColumn("task", spark_partition_id())
        return (
            map_partitions(output_df, write_partition, "n_records long")
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )


def index_pages(records_df: DataFrame) -> DataFrame:
    """Build an index of responses and revisits with their full payload sizes, omitting payloads.

    ``page_id`` is the value of the ``PAGE_ID_FIELD`` header. For a revisit, ``refers_to`` is the
    page ID of the referenced response. If that response is missing from the input, the size and
    reference are null. Other record types are filtered out.
    """
    index_df = materialize(
        records_df.where("record_type IN ('response', 'revisit')").select(
            col("headers")[PAGE_ID_FIELD].alias("page_id"),
            octet_length("payload").cast("long").alias("own_bytes"),
            *_FIELD_COLUMNS,
        )
    )
    responses_df = index_df.where("record_type = 'response'")
    revisits_df = index_df.where("record_type = 'revisit'")
    # Avoid skew on null join keys by falling back to the revisit's own ID, which matches no response.
    revisits_df = revisits_df.withColumn(
        "target", coalesce("refers_to_record", "record_id")
    )
    originals_df = responses_df.groupBy(col("record_id").alias("target")).agg(
        F.max("own_bytes").alias("payload_bytes"), F.max("page_id").alias("refers_to")
    )
    key_counts_df = revisits_df.groupBy("target").agg(F.count("*").alias("n_rows"))
    resolved_df = salted_join(
        revisits_df, originals_df, ["target"], "record_id", "left", key_counts_df
    )
    responses_df = responses_df.withColumn("payload_bytes", col("own_bytes"))
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "target", "own_bytes"
    )


def _frame_to_row(archive_uri: str, frame: Frame) -> dict:
    row = {
        "archive": archive_uri,
        "frame_offset": frame.offset,
        "frame_bytes": frame.size,
    }
    if frame.error:
        return row | {"error": frame.error}
    try:
        headers, payload = parse_record(frame.content)
    except InvalidArchive as exc:
        return row | {"error": str(exc)}
    fields = {column: headers.get(field) for column, field in _FIELD_COLUMNS.items()}
    return row | fields | {"headers": headers, "payload": payload, "error": None}


def _generate_page_records(rows: Iterator[dict], warc_date: str) -> Iterator[bytes]:
    for (digest, page_id), page_rows in itertools.groupby(
        rows, lambda row: (row["digest"], row["id"])
    ):
        for occurrence, row in enumerate(page_rows):
            payload = row["text"].encode()
            original_id = row["original"]
            headers = {
                "WARC-Type": "response" if original_id is None else "revisit",
                "WARC-Record-ID": _make_record_id(digest, page_id, occurrence),
                "WARC-Date": warc_date,
                "WARC-Target-URI": quote(row["url"], _URI_CHARACTERS) or "about:blank",
                "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
                "Content-Type": "application/http; msgtype=response",
            }
            if page_id is not None:
                headers[PAGE_ID_FIELD] = quote(page_id, _URI_CHARACTERS)
            block = _HTTP_HEAD % len(payload)
            if original_id is None:
                block += payload
            else:
                headers["WARC-Profile"] = _REVISIT_PROFILE
                headers["WARC-Refers-To"] = _make_record_id(digest, original_id, 0)
            yield format_record(headers, block)


def _make_record_id(digest: bytes, page: str | None, occurrence: int) -> str:
    """Build a deterministic record ID that revisits in other tasks can derive without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr((digest.hex(), page, occurrence))).urn}>"


def _write_archive(archive_uri: str, records: Iterator[bytes], max_bytes: int) -> int:
    fs, path = _resolve_uri(archive_uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        count = write_frames(stream, records, max_bytes)
    fs.move(temp_path, path)
    return count


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), "/:@"))
