"""Write web pages to ``.warc.zst`` archives, and read such archives with per-record validation.

Tasks stream files through Arrow's file systems, so memory use depends on the largest record, not on the archive
size. The folder must therefore be accessible to both Arrow and Spark: a shared mount, HDFS, S3 or GCS.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, pairwise
from math import ceil
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.llm import warc_format
from gleanery.llm.frames import fingerprint, join_lookup
from gleanery.llm.tasks import CHUNK_SIZE, chunk_slices, to_utf8
from gleanery.operators.joins import repartition_by
from gleanery.storage.folders import Folder
from gleanery.storage.scratch import stage

# WARC extension fields for a record's page id and the id of the page that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_DICTIONARY_BYTES = 2**15
_MIN_SAMPLES = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return ``n_records`` per ``archive``.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the lowest id is written as a response and the rest as revisits with no payload. Archives roll over on reaching
    ``archive_bytes``. Files get their final names only at the end of the task, so task retries create no duplicates.

    Null html is treated as empty, and long html is never truncated. A null or empty url becomes ``about:blank``, and
    characters invalid in a URI are percent-encoded. Duplicate rows produce identical records, and a row with a null
    id is never the target of a revisit. Empty input produces no archives. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = target.locate()
    folder_uri = file_system.makeQualified(path).toUri().toString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in chunk_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for archive, n_records in _write_partition(
            (_page_to_record(row, date) for row in rows), folder_uri, archive_bytes
        ):
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    keyed = pages.select(
        "page_id",
        "url",
        to_utf8("html").alias("payload"),
        fingerprint("html").alias("key"),
    )
    by_payload = keyed.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = by_payload.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with_original_id = join_lookup(
        keyed, stage(duplicates.drop("copies")), ["key"], "left"
    ).drop("key")
    return stage(
        with_original_id.mapInArrow(write_batches, "archive string, n_records bigint")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 2**28,
    piece_bytes: int = 2**30,
) -> DataFrame:
    """Read the ``.warc.zst`` files in a folder, returning one ``RECORD_SCHEMA`` row per frame.

    ``fields`` holds the WARC headers keyed by lowercase name. ``payload`` is the block without its HTTP header. Revisits
    have no payload; their ``payload_bytes`` and ``payload_digest`` (unprefixed Base32 SHA-1) come from their headers.

    A frame that can't be decoded, exceeds ``max_record_bytes``, or has an invalid header, length or digest produces
    a row with only ``archive``, ``offset`` and ``error`` set. Reading resumes at the next frame. Empty files and an
    empty or missing folder produce no rows.

    Archives larger than twice ``piece_bytes`` are divided at frame boundaries into splits of about ``piece_bytes``,
    which are decoded and validated by separate tasks.
    """
    if piece_bytes < 1:
        raise ValueError("a piece must hold at least one byte")

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            archive, bounds = file["archive"], [0, file["length"]]
            if file["length"] > 2 * piece_bytes:
                with _open_archive(archive, max_record_bytes) as reader:
                    bounds = [0, *reader.cuts(piece_bytes), file["length"]]
            yield pa.RecordBatch.from_pylist(
                [
                    {"archive": archive, "start": a, "stop": b}
                    for a, b in pairwise(bounds)
                ]
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_archive(archive := split["archive"], max_record_bytes) as reader:
                frames = reader.between(split["start"], split["stop"])
                yield from _batch_rows(
                    {"archive": archive, "offset": pos, **_record_to_row(content)}
                    for pos, content in frames
                )

    if not Folder(spark, folder).has(""):
        return spark.createDataFrame(RECORD_SCHEMA.empty_table())
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    archives = files.select(F.col("_metadata.file_path").alias("archive"), "length")
    splits = archives.mapInArrow(
        plan_splits, "archive string, start bigint, stop bigint"
    )
    return repartition_by(splits, "archive", "start").mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


@contextmanager
def _open_archive(
    archive: str, max_record_bytes: int
) -> Iterator[warc_format.FrameReader]:
    file_system, path = _resolve_uri(archive)
    with file_system.open_input_file(path) as file:
        yield warc_format.FrameReader(file, max_record_bytes)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(uri, safe=_URL_PUNCTUATION).replace("s3a://", "s3://", 1)
    )


def _page_to_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"

    payload = page["payload"]
    digest = warc_format.sha1_base32(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])
    http_header = _HTTP_HEADER % len(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if not is_revisit:
        return warc_format.format_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return warc_format.format_record(
        fields | {REFERS_TO_PAGE_ID: page["original"]}, http_header
    )


def _write_partition(
    records: Iterator[bytes], folder: str, archive_bytes: int
) -> Iterator[tuple[str, int]]:
    """Write a partition's records, compressed with a Zstandard dictionary trained on its first records."""
    training_records = _take_records(records, CHUNK_SIZE)
    if not training_records:
        return
    samples = [record[:_DICTIONARY_BYTES] for record in training_records] * ceil(
        _MIN_SAMPLES / len(training_records)
    )
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=256, d=8, f=16
    )
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(training_records, records),
    )

    (file_system, path), task, n_records = (
        _resolve_uri(folder),
        TaskContext.get(),
        Counter(),
    )
    file_system.create_dir(path)
    for first_frame in frames:
        name = f"part-{task.partitionId():05d}-{len(n_records):05d}.warc.zst"
        with file_system.open_output_stream(
            f"{path}/.{name}.{task.taskAttemptId()}"
        ) as temp_file:
            temp_file.write(warc_format.dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                temp_file.write(frame)
                n_records[name] += 1
                if temp_file.tell() >= archive_bytes:
                    break
    for name in n_records:
        file_system.move(f"{path}/.{name}.{task.taskAttemptId()}", f"{path}/{name}")
        yield f"{folder}/{name}", n_records[name]


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    buffer = []
    while byte_budget > 0 and (record := next(records, None)):
        buffer.append(record)
        byte_budget -= len(record)
    return buffer


def _record_to_row(content: bytes | warc_format.CorruptRecordError) -> dict:
    try:
        if isinstance(content, warc_format.CorruptRecordError):
            raise content
        fields, payload = warc_format.parse_record(content)
        http_fields = {}
        if payload and fields.get("content-type", "").startswith("application/http"):
            _, http_fields, payload = warc_format.split_message(payload)
        row = {
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "fields": list(fields.items()),
        }
        if fields["warc-type"] == "revisit":
            length, digest = http_fields.get("content-length", ""), fields.get(
                "warc-payload-digest", ""
            )
            declared_bytes = (
                int(length) if length.isdecimal() and len(length) < 19 else None
            )
            return row | {
                "payload_bytes": declared_bytes,
                "payload_digest": digest.removeprefix("sha1:") or None,
            }
        warc_format.check_digest(fields, "warc-payload-digest", payload)
        digest = warc_format.sha1_base32(payload)
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    except warc_format.CorruptRecordError as error:
        return {"error": str(error)}


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get("payload", b""))
        if buffered_bytes >= CHUNK_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
