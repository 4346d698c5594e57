"""Tests for WARC reading and writing: lossless round trips, hand-built archives and deliberate corruption."""

import base64
import hashlib
from datetime import UTC, datetime
from io import BytesIO
from itertools import accumulate, pairwise
from random import Random
from types import SimpleNamespace

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from gleanery.llm import frames, warc, warc_format
from gleanery.llm.warc import read_archives, write_archives
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import frame, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic record that mimics the output of a third-party WARC writer.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-03-03T00:00:00Z\r\n"
    b"WARC-Target-URI: http://a.example/\r\nNote: folded\r\n over lines\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read(spark, archive_dir) -> list[dict]:
    return collect_rows(
        read_archives(spark, str(archive_dir)).orderBy("archive", "offset")
    )


@pytest.mark.parametrize("min_revisit_bytes, broadcast_cells", [(0, 10**6), (5, 0)])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_cells
):
    monkeypatch.setattr(frames, "BROADCAST_CELLS", broadcast_cells)
    rng = Random(7)
    archive_dir = tmp_path / "crawl é 100%"
    texts = [
        *(generate_text(rng, 200) for _ in range(200)),
        *EDGE_CASE_TEXTS * 3,
        RECORD.decode(),
        generate_text(rng, 500_000),
    ]
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://a.example/{page_id}", text)
            for page_id, text in enumerate(texts)
        ],
    )
    input_df = with_extra_columns(pages_df, "payload", "key", "original").repartition(2)
    archives = write_archives(
        input_df,
        str(archive_dir),
        min_revisit_bytes=min_revisit_bytes,
        archive_bytes=50_000,
    ).collect()
    assert len(archives) == len(list(archive_dir.iterdir())) > 2 and sum(
        row.n_records for row in archives
    ) == len(texts)

    records = {
        int(dict(row["fields"])["page-id"]): row for row in read(spark, archive_dir)
    }
    payloads = [(text or "").encode() for text in texts]
    assert len(records) == len(payloads)
    for page_id, payload in enumerate(payloads):
        record = records[page_id]
        original_id = payloads.index(payload)
        assert record["url"] == f"http://a.example/{page_id}" and record[
            "payload_bytes"
        ] == len(payload)
        assert (
            record["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if original_id < page_id and len(payload) >= min_revisit_bytes:
            assert (record["record_type"], record["payload"]) == ("revisit", None)
            assert (
                dict(record["fields"])["warc-refers-to"]
                == dict(records[original_id]["fields"])["warc-record-id"]
            )
        else:
            assert (record["record_type"], record["payload"]) == ("response", payload)


def test_archive_has_dictionary_followed_by_one_frame_per_record(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, "http://a.example/é \r\nWARC-Type: x", "a"),
        (2, "", "b"),
        (2, "", "b"),
    ]
    write_archives(
        frame(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path),
        datetime(2025, 3, 3, tzinfo=UTC),
    )
    (data,) = (file.read_bytes() for file in tmp_path.iterdir())
    assert int.from_bytes(data[:4], "little") == 0x184D2A5D
    dict_end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8:dict_end]), zstandard.DICT_TYPE_FULLDICT
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)

    records = read(spark, tmp_path)
    assert [(row["record_type"], row["url"]) for row in records] == [
        ("revisit", "about:blank"),
        ("response", "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x"),
        *[("response", "about:blank")] * 2,
    ]
    for row in records:
        record = decompressor.decompress(data[row["offset"] :])
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2025-03-03T00:00:00Z\r\n" in record
        )
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, PAGES_SCHEMA, rows), str(tmp_path))


def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch):
    def run_task(attempt: int, records) -> None:
        task_context = SimpleNamespace(
            partitionId=lambda: 0, taskAttemptId=lambda: attempt
        )
        with monkeypatch.context() as patch:
            patch.setattr(TaskContext, "get", lambda: task_context)
            list(
                warc._write_partition(
                    iter(records), tmp_path.as_uri(), archive_bytes=50_000
                )
            )

    def yield_records_then_fail():
        yield from [RECORD] * 9000
        raise OSError("lost for the test")

    with pytest.raises(OSError):
        run_task(1, yield_records_then_fail())
    assert read(spark, tmp_path) == []
    for attempt in (2, 3):
        run_task(attempt, [RECORD] * 10_000)
    assert read_archives(spark, str(tmp_path)).groupBy("error").count().collect() == [
        (None, 10_000)
    ]


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(RECORD)
    corrupt_frames = {
        "unknown version": compress(RECORD.replace(b"1.0", b"9.9")),
        "malformed warc-date": compress(RECORD.replace(b"2025-03", b"March")),
        "malformed warc-record-id": compress(
            RECORD.replace(b"WARC-Record-ID", b"Other")
        ),
        "missing warc-target-uri": compress(
            RECORD.replace(b"WARC-Target-URI", b"Other")
        ),
        "malformed content-length": compress(
            RECORD.replace(b"Note:", b"Content-Length:")
        ),
        "does not match the block": compress(
            RECORD.replace(b"Length: 5", b"Length: 4")
        ),
        "content-length does not match": compress(RECORD * 2),
        "warc-block-digest": compress(
            RECORD.replace(b"Note:", b"WARC-Block-Digest: sha1:AAAA\r\nNote:")
        ),
        "warc-payload-digest": compress(
            RECORD.replace(b"Note:", b"WARC-Payload-Digest: sha256:00\r\nNote:")
        ),
        "header does not end": compress(b"WARC/1.1\r\n"),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "frame descriptor": b"no frame at all",
    }
    skippable_frame = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(
            corrupt_frame + valid_frame + skippable_frame
            for corrupt_frame in corrupt_frames.values()
        )
        + valid_frame[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()

    *records, truncated_row = read(spark, tmp_path)
    assert truncated_row["error"] == "frame is cut off" and len(records) == 2 * len(
        corrupt_frames
    )
    for expected_error, corrupt_row, valid_row in zip(
        corrupt_frames, records[::2], records[1::2]
    ):
        assert expected_error in corrupt_row["error"] and corrupt_row["payload"] is None
        assert (
            valid_row["error"],
            valid_row["payload"],
            dict(valid_row["fields"])["note"],
        ) == (None, b"hello", "folded over lines")


def test_loads_uncompressed_dictionary_and_enforces_max_record_bytes(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + generate_text(Random(seed), 20).encode() for seed in range(200)]
    )
    dict_frame = (
        b"\x5d\x2a\x4d\x18"
        + len(dictionary.as_bytes()).to_bytes(4, "little")
        + dictionary.as_bytes()
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dict_frame + zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    )
    assert [row["payload"] for row in read(spark, tmp_path)] == [b"hello"]
    assert (
        read_archives(spark, str(tmp_path), max_record_bytes=100).first().error
        == "dictionary is too large"
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "none")).collect()
        == []
    )
    assert read(spark, tmp_path / "none") == read(spark, tmp_path) == []


def generate_archive(rng: Random) -> tuple[bytes, list[int]]:
    """Return an archive and its record offsets. The payloads cover a nested archive and every zstd block type."""

    def build_record(payload: bytes) -> bytes:
        return RECORD.replace(b"Length: 5", b"Length: %d" % len(payload)).replace(
            b"hello", payload
        )

    nested_archive = b"".join(
        rng.randbytes(3000) + zstandard.compress(build_record(rng.randbytes(9)))
        for _ in range(3)
    )
    payloads = [
        *(generate_text(rng, 100).encode() for _ in range(30)),
        nested_archive,
        b"a" * 400_000,
        rng.randbytes(4000),
        b"",
    ]
    dictionary = zstandard.ZstdCompressionDict(
        RECORD + generate_text(rng, 100).encode()
    )
    zstd_frames = [warc_format.dictionary_frame(dictionary)]
    for i, payload in enumerate(rng.sample(payloads, len(payloads))):
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=i % 2 == 0
        )
        zstd_frames.append(compressor.compress(build_record(payload)))
    return b"".join(zstd_frames), list(accumulate(map(len, zstd_frames[:-1])))


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    data, offsets = generate_archive(Random(21))
    assert data.count(zstandard.FRAME_HEADER) > len(offsets) + 1
    assert list(warc_format.FrameReader(BytesIO(data), 10**6).cuts(1)) == offsets

    (tmp_path / "large.warc.zst").write_bytes(data)
    split_read_df = read_archives(spark, str(tmp_path), piece_bytes=1000).withColumn(
        "task", F.spark_partition_id()
    )
    rows = sorted(collect_rows(split_read_df), key=lambda row: row["offset"])
    assert len({row.pop("task") for row in rows}) > 2
    assert [(row["offset"], row["error"]) for row in rows] == [
        (offset, None) for offset in offsets
    ]
    assert rows == read(spark, tmp_path)


def test_split_reads_of_corrupt_archive_match_full_read():
    def read_splits(reader: warc_format.FrameReader, bounds: list[int]) -> list[tuple]:
        splits = (reader.between(start, stop) for start, stop in pairwise(bounds))
        return [
            (offset, getattr(content, "args", content))
            for split in splits
            for offset, content in split
        ]

    rng = Random(22)
    valid_archive, offsets = generate_archive(rng)
    for pos in (
        offset + delta for offset in [0, *offsets] for delta in (0, 4, 7, 8, 9, 30)
    ):
        # Simulate corruption by overwriting one byte or truncating the archive.
        for data in (
            valid_archive[:pos] + rng.randbytes(1) + valid_archive[pos + 1 :],
            valid_archive[:pos],
        ):
            reader = warc_format.FrameReader(BytesIO(data), 10**6)
            assert read_splits(
                reader, [0, *reader.cuts(500), len(data)]
            ) == read_splits(reader, [0, len(data)])
