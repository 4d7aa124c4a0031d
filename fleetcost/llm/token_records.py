"""Token ids in length-delimited binary records, with a separate offset index.

A record is framed so that a torn or damaged file is noticed at the record it concerns:

    payload length   unsigned 64-bit
    masked checksum  unsigned 32-bit, of the 8 length bytes
    payload          key (signed 64-bit), flags (8-bit), token ids (unsigned 16- or 32-bit)
    masked checksum  unsigned 32-bit, of the payload

All numbers are little-endian. Checksums are CRC-32, rotated and offset by a constant, because a
checksum stored beside data that itself holds checksums is weak when left plain. The index, a
Parquet dataset, holds one row per record with its file and position, so that a reader can fetch
records in any order without scanning the files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.llm.tokens import END_ID, default_tokenizer, encode_documents

MASK_DELTA = 0xA282EAD8
NO_KEY, WIDE_IDS = 1, 2  # flags of a payload
_HEAD, _KEY = struct.Struct("<QI"), struct.Struct("<qB")

INDEX_SCHEMA = "key long, part int, file string, position long, n_bytes long, n_tokens long, start_in_part long"
ROWS_AT_ONCE = 256


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """One record holding ``ids`` under ``key``."""
    flags = (NO_KEY if key is None else 0) | (WIDE_IDS if ids.dtype.itemsize == 4 else 0)
    payload = _KEY.pack(key or 0, flags) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Key and ids (unsigned 32-bit) of one record; raises ValueError if it is damaged."""
    length, length_sum = _HEAD.unpack_from(record)
    payload = record[_HEAD.size:-4]
    if masked_checksum(record[:8]) != length_sum or len(payload) != length:
        raise ValueError("damaged record: its length does not match")
    if masked_checksum(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record: its payload does not match its checksum")
    key, flags = _KEY.unpack_from(payload)
    ids = np.frombuffer(payload, "<u4" if flags & WIDE_IDS else "<u2", offset=_KEY.size)
    return None if flags & NO_KEY else key, ids.astype("<u4")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_records(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                        tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize every text and write its ids to record files in ``folder``, in ascending key order.

    Documents are range-partitioned by key; each task writes one file under a name of its own and
    reports its records to the index. A task that is run again writes a new file, and the index,
    which only holds what finished tasks reported, never names the abandoned one.

    A null text is stored as an empty document, a null key comes first and stays null, documents
    with equal keys are all kept. Columns other than the two named are ignored.
    """
    path = tokenizer or default_tokenizer()
    records = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filesystem, stream = TaskContext.get().partitionId(), None, None
        name, position, start = f"{part:06d}-{uuid.uuid4().hex}.rec", 0, 0
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                    keys, texts = (c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)
                    rows = []
                    for k, ids in zip(keys, encode_documents(texts, path, end_id)):
                        if stream is None:
                            filesystem, base = _open_folder(records)
                            filesystem.create_dir(base, recursive=True)
                            stream = filesystem.open_output_stream(f"{base}/{name}")
                        record = frame(k, ids)
                        stream.write(record)
                        rows.append((k, part, name, position, len(record), len(ids), start))
                        position, start = position + len(record), start + len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_TYPES)], names=_INDEX_NAMES)
        finally:
            if stream is not None:
                stream.close()

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


_INDEX_NAMES = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
_INDEX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]]
                for c in INDEX_SCHEMA.split(", ")]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index, each record with ``start``: the ids of all records before it."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file: its total is known from its last record.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = files.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_token_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Read the records back as rows of key, start (long) and ids (binary, unsigned 32-bit).

    With ``shuffle_seed`` the rows come in a random order that depends on the seed alone: the
    index is sorted by a hash, and each record is fetched from its place.
    """
    index = read_index(spark, folder).select("file", "position", "n_bytes", "start")
    if shuffle_seed is not None:
        index = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "file", "position"))
    records = f"{folder}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_folder(records)
        name, stream = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                keys, ids = [], []
                for file, position, n_bytes in zip(*(c.to_pylist() for c in rows.columns[:3])):
                    if file != name:
                        if stream is not None:
                            stream.close()
                        name, stream = file, filesystem.open_input_file(f"{base}/{file}")
                    stream.seek(position)
                    k, tokens = unframe(stream.read(n_bytes))
                    keys.append(k)
                    ids.append(tokens.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), rows.column(3), pa.array(ids, pa.binary())],
                                                 names=["key", "start", "ids"])

    return index.mapInArrow(read, "key long, start long, ids binary")
