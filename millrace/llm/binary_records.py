"""Token ids as files of length-delimited binary records, with an offset index.

One record frames one document::

    length   u32   bytes of the payload
    check    u32   masked CRC-32 of the length
    payload        doc_id i64, flags u8 (1: doc_id is null), bytes per id u8, ids
    check    u32   masked CRC-32 of the payload
    end      u8    a line feed

All numbers are little-endian. The files are written through Spark's own
writer and its commit protocol, so a lost task leaves no half file behind and
any store that Spark writes to will do. A masked checksum is the CRC rotated
right by 15 bits plus a constant: a checksum of data that holds checksums
stays telling.

The index is a separate Parquet table with a row per record; a reader that
visits records in shuffled order seeks with it and never scans a file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.staging import new_folder
from millrace.llm.token_ids import token_ids

HEAD = struct.Struct("<II")
DOCUMENT = struct.Struct("<qBB")
CHECK = struct.Struct("<I")
MASK = 0xA282EAD8
RECORD_SCHEMA = "offset long, length long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"


@dataclass
class RecordFiles:
    """Where the record files and their index lie."""

    records: str
    index: str


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """The record of one document; ``ids`` has unsigned integers of 2 or 4 bytes."""
    payload = DOCUMENT.pack(doc_id or 0, doc_id is None, ids.itemsize) + ids.tobytes()
    length = CHECK.pack(len(payload))
    return length + CHECK.pack(masked_crc(length)) + payload + CHECK.pack(masked_crc(payload)) + b"\n"


def read_record(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, ids and end of the record at ``offset``; ValueError if a checksum is wrong."""
    length, check = HEAD.unpack_from(data, offset)
    start = offset + HEAD.size
    payload = bytes(data[start : start + length])
    if check != masked_crc(CHECK.pack(length)) or CHECK.unpack_from(data, start + length)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, missing, width = DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=DOCUMENT.size)
    return None if missing else doc_id, ids, start + length + CHECK.size + 1


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int = 0, file_bytes: int = 32 << 20) -> RecordFiles:
    """Tokenize ``docs`` (doc_id, text) and write the records in ascending doc_id order.

    ``end_id`` closes each document. A null or empty text gives a record with
    the end id alone; a null doc_id is kept and sorts first; rows that repeat
    a doc_id give a record each, ordered by their text. Other columns are
    ignored. A file holds about ``file_bytes`` bytes of text.
    """
    spark = docs.sparkSession
    files = RecordFiles(new_folder(spark, "token-records"), new_folder(spark, "token-index"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in _blocks(batch):
                rows = zip(part["doc_id"].to_pylist(), encoder.encode_all(part["text"].to_pylist()), strict=True)
                records = [frame(doc, np.frombuffer(ids + end, "<u4").astype(f"<u{encoder.bytes_per_id}")) for doc, ids in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text's hash deals out and orders the rows of a doc_id that repeats.
    ordered = docs.withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(int(size // file_bytes) + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    records = ordered.select("doc_id", "text").mapInArrow(frames, "record binary")
    # The text writer puts the bytes of each value as they are. Its line end is the last byte of the frame.
    (
        records.select(F.expr("cast(substring(record, 1, length(record) - 1) as string)").alias("value"))
        .write.option("lineSep", "\n").option("compression", "none").text(files.records)
    )
    _index(spark, files.records).write.parquet(files.index)
    return files


def read_index(spark: SparkSession, files: RecordFiles) -> DataFrame:
    """A row per record: file, offset and length in bytes, doc_id, start (ids of all records before), n_tokens and ids_crc32."""
    return spark.read.parquet(files.index)


def _blocks(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _index(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back, check it, and number the ids through all files in order."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                data, rows, offset, start = memoryview(content.as_buffer()), [], 0, 0
                while offset < len(data):
                    doc_id, ids, end = read_record(data, offset)
                    rows.append((offset, end - offset, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, start = end, start + len(ids)
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                name = pa.array([file.as_py()] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([name, *columns], ["file", *(x.split()[0] for x in RECORD_SCHEMA.split(", "))])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    records = files.select(F.col("path").alias("file"), "content").mapInArrow(entries, f"file string, {RECORD_SCHEMA}")
    # One row per file meets in a single window.
    order = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return records.join(starts, "file").select(
        "file", "offset", "length", "doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
