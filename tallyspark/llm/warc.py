"""Read and write web pages as dictionary-compressed WARC archives.

Files follow WARC 1.1 and the IIPC's "Zstandard Compression for WARC Files". Each starts with a
skippable frame containing a dictionary trained on the file's records. Each record is compressed
as a separate frame to allow random access by offset, while the dictionary captures the markup
that pages have in common.

Tasks write through PyArrow, so the directory must be on a file system accessible to both PyArrow
and Spark, such as HDFS, S3, Google Cloud Storage or a shared mount.

    python -m tallyspark.llm.warc write PAGES ARCHIVE_DIR
    python -m tallyspark.llm.warc read ARCHIVE_DIR OUTPUT
"""

import argparse
import base64
import hashlib
import itertools
import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyspark.operators.skew import salted_join
from tallyspark.workspace import ensure_checkpoint_dir, new_work_dir_path

# Roll over to a new file after the record that brings the uncompressed size to this threshold.
ARCHIVE_BYTES = 64 << 20
READ_BATCH_BYTES = 4 << 20
MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_ROW = 128
# Standard WARC profile for a revisit record that omits a payload stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_INFO = b"software: tallyspark\r\nformat: WARC File Format 1.1\r\n"

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 1 << 20
TRAINING_BYTES_PER_RECORD = 16 << 10
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
SKIPPABLE_HEADER = "<II"

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID that is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is ``None``."""
    fields = fields | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def iter_page_records(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield an index entry and WARC record for each of the ``n_copies`` of each distinct page."""
    for batch in batches:
        pages = zip(batch.drop_columns("payload").to_pylist(), batch["payload"])
        copies = (
            (page, html, n) for page, html in pages for n in range(page["n_copies"])
        )
        for page, html, copy_index in copies:
            payload = html.as_py()
            key_parts = (date, page["digest"], page["page_id"], page["url"])
            original = page["original"] or page
            current_id = record_id(*key_parts, copy_index)
            original_id = record_id(
                date, page["digest"], original["page_id"], original["url"], 0
            )
            is_revisit = page["original"] is not None and current_id != original_id
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": current_id,
                "WARC-Date": date,
                "WARC-Target-URI": quote(page["url"], safe=punctuation),
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": format_sha1_digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            if is_revisit:
                fields |= {
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original_id,
                    "WARC-Refers-To-Target-URI": quote(
                        original["url"], safe=punctuation
                    ),
                    "WARC-Refers-To-Date": date,
                }
            http_head = (
                "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n"
            ).encode()
            entry = {"page_id": page["page_id"], "record_type": fields["WARC-Type"]}
            yield entry, format_record(
                fields, http_head if is_revisit else http_head + payload
            )


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on an evenly spaced sample of about ``TRAINING_BYTES`` of the records."""
    n_bytes = sum(min(len(record), TRAINING_BYTES_PER_RECORD) for record in records)
    step = math.ceil(n_bytes / TRAINING_BYTES)
    samples = [record[:TRAINING_BYTES_PER_RECORD] for record in records[::step]]
    # Training fails with too few samples, so repeat them for very small files.
    samples *= math.ceil(16 / len(samples))
    dict_size = min(DICTIONARY_BYTES, max(n_bytes // 50, 1024))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=COMPRESSION_LEVEL
    )


def write_archive(folder: str, name: str, records: list[bytes]) -> list[int]:
    """Write one archive and return each record's start offset, followed by the final end offset.

    Data is written to a temporary file and renamed on completion. A leading dot hides partial files
    of failed tasks from readers. Retries are idempotent: they write the same bytes and file name.
    """
    dictionary = train_dictionary(records)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )

    # Hadoop and PyArrow use different URI schemes for S3.
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
    )
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            struct.pack(SKIPPABLE_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        )
        file.write(compressed_dict)
        offsets = [file.tell()]
        for record in records:
            file.write(compressor.compress(record))
            offsets.append(file.tell())
    filesystem.move(temp_path, f"{path}/{name}")
    return offsets


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    ``folder`` is a URI or an absolute path. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID is the ``response``, and the others are ``revisit``
    records that refer to it. Returns an index of each record's ``page_id``, ``record_type``,
    ``file``, ``offset`` and ``length``, also saved to ``folder/index`` once all archives are done.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null or empty URL becomes
    ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded. Null IDs
    sort first, ties are broken by URL, and only one of a set of duplicate rows is the response.
    Other columns are ignored. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_records = iter_page_records(batches, date)
        for file_index in itertools.count():
            name = (
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.zst"
            )
            info_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": record_id(date, folder, name),
                "WARC-Date": date,
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            entries = []
            records = [format_record(info_fields, ARCHIVE_INFO)]
            n_bytes = 0
            for entry, record in page_records:
                entries.append(entry)
                records.append(record)
                n_bytes += len(record)
                if n_bytes >= ARCHIVE_BYTES:
                    break
            if not entries:
                return
            byte_ranges = itertools.pairwise(write_archive(folder, name, records)[1:])
            for entry, (start, end) in zip(entries, byte_ranges):
                entry.update(file=name, offset=start, length=end - start)
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.when(F.col("url") != "", F.col("url")).otherwise("about:blank").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    is_large = F.length("payload") >= min_revisit_bytes
    metrics = Observation()
    row_bytes = F.zeroifnull(F.octet_length("original.url")) + BYTES_PER_ROW
    duplicates = (
        normalized.select(
            "digest", F.when(is_large, F.struct("page_id", "url")).alias("page")
        )
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .observe(metrics, F.zeroifnull(F.sum(row_bytes)).alias("bytes"))
        .checkpoint()
    )
    # Deduplicate rows first, so that a single task numbers all copies of a row.
    deduped = normalized.groupBy("page_id", "url", "digest").agg(
        F.first("payload").alias("payload"), F.count("*").alias("n_copies")
    )
    originals = duplicates.drop("n_rows")
    if metrics.get["bytes"] <= MAX_BROADCAST_BYTES:
        joined = deduped.join(F.broadcast(originals), "digest", "left")
    else:
        salt_by = ["page_id", "url"]
        joined = salted_join(
            deduped, originals, ["digest"], duplicates, "left", salt_by=salt_by
        )
    (
        joined.sortWithinPartitions("page_id", "url", "digest")
        .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )
    return spark.read.parquet(f"{folder}/index")


def decompress_frames(archive: memoryview) -> Iterator[bytes]:
    """Yield each decompressed frame of an archive, using its dictionary if present."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, archive, offset)
        if magic in SKIPPABLE_FRAME_MAGICS:
            offset += struct.calcsize(SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_FRAME_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue

        # Frames do not store their compressed size, so decompress in chunks until the frame ends.
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = archive[offset : offset + (16 << 10)]
            if not len(chunk):
                raise ValueError("the archive ends in the middle of a record")
            parts.append(frame.decompress(chunk))
            offset += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse response and revisit records from the archives in the ``content`` column."""
    records, n_bytes = [], 0
    for content in itertools.chain.from_iterable(batch["content"] for batch in batches):
        for record in decompress_frames(memoryview(content.as_buffer())):
            header, _, body = record.partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
            fields = {name.lower(): value.strip() for name, _, value in lines}
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            _, _, payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")
            records.append(
                {
                    "record_id": fields["warc-record-id"],
                    "record_type": fields["warc-type"],
                    "refers_to_record": fields.get("warc-refers-to"),
                    "page_id": (
                        int(fields["warc-page-id"])
                        if "warc-page-id" in fields
                        else None
                    ),
                    "url": fields["warc-target-uri"],
                    "payload": payload if fields["warc-type"] == "response" else None,
                }
            )
            n_bytes += len(record)
            if n_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response and revisit records of the ``.warc.zst`` files in ``folder``.

    Each record has a ``record_id``, ``record_type``, ``page_id`` and ``url``. Responses include the
    ``payload``, and revisits reference their response through ``refers_to_record``. A corrupt file
    fails the job.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
        .select("content")
        .mapInArrow(parse_archives, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding its ``payload`` and page ID (as ``refers_to``).

    Callers may first replace the payload with a derived value to reduce checkpoint and shuffle
    size. Both columns are null for a revisit with no matching response in ``records``.
    """
    ensure_checkpoint_dir(records.sparkSession)
    records = records.checkpoint()
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload",
    )
    key_counts = revisits.groupBy("refers_to_record").agg(F.count("*").alias("n_rows"))
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], key_counts, "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest."""
    folder = new_work_dir_path(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = read_warc(spark, folder).drop("url").withColumn("payload", summary)
    return resolve_revisits(records).select(
        "page_id", "payload.*", "record_type", "refers_to"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Convert between pages and WARC archives."
    )
    parser.add_argument("job", choices=["write", "read"])
    parser.add_argument(
        "source", help="Parquet table of page_id, url, html, or folder of archives"
    )
    parser.add_argument(
        "output", help="new folder for the result, as a URI or an absolute path"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"{args.job} WARC").getOrCreate()
    if args.job == "write":
        write_warc(spark.read.parquet(args.source), args.output)
    else:
        records = resolve_revisits(read_warc(spark, args.source))
        html = F.col("payload").cast("string").alias("html")
        records.select("page_id", "url", html).write.parquet(args.output)


if __name__ == "__main__":
    main()
