"""Token sequences as length-delimited binary records with a separate offset index.

A record file holds, for each document in ascending id order::

    length    8 bytes, little-endian
    check     4 bytes: masked CRC-32 of the length bytes
    payload   8 bytes document id, then its token ids, 2 or 4 bytes each
    check     4 bytes: masked CRC-32 of the payload

A mask keeps a checksum from being valid for data that holds checksums.  The
index, a Parquet table beside the files, has one row per record with its file
and offset, so records can be read in any order.  Each attempt of a task writes
a file of its own name, and the index names only those of attempts that
succeeded, so lost executors leave no double or torn records.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.common import SLICE_ROWS
from sanitas.llm.remembered import Remembered
from sanitas.session import work_dir

INDEX = "id long, shard int, file string, at long, length long, first_token long, n_tokens long"
NO_ID = -(1 << 63)  # stands for a null id
READ_BYTES = 1 << 22


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; fails if a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if check != masked_crc(record[:8]) or length != len(payload) \
            or struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> tuple[Remembered, np.dtype]:
    """Token id bytes of white-space separated words, and the type of the ids."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(words: list[str]) -> list[bytes]:
        return [array(kind.char, e.ids).tobytes()
                for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return Remembered(encode), kind


def encode_texts(texts: list[str | None], tokenizer_file: str, end_id: int) -> list[bytes]:
    """Token ids of each text, then ``end_id``, as bytes.

    For tokenizers that drop white space: then a text's tokens are those of its words.
    """
    known, kind = _encoder(tokenizer_file)
    split = [(t or "").replace("\n", " ").split(" ") for t in texts]
    known.learn({w for words in split for w in words})
    end = np.array([end_id], kind).tobytes()
    return [b"".join(map(known.__getitem__, words)) + end for words in split]


def write_records(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the record files and their index below ``folder``; returns the index.

    Files follow one another in ascending id order, as do the records in each.
    A null text is an empty one (only ``end_id``); a null id comes first; rows
    that repeat are records of their own; an empty table gives an empty index.
    """
    wide = _ids_width(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.rec"
        at = first = 0
        with target.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for begin in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(begin, SLICE_ROWS)
                    ids, rows = part.column(0).to_pylist(), []
                    for doc, tokens in zip(ids, encode_texts(part.column(1).to_pylist(), tokenizer_file, end_id)):
                        record = frame(struct.pack("<q", NO_ID if doc is None else doc) + tokens)
                        out.write(record)
                        rows.append((doc, shard, name, at, len(record), first, len(tokens) // wide))
                        at, first = at + len(record), first + len(tokens) // wide
                    yield _batch(rows, INDEX)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
                  .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _ids_width(tokenizer_file: str) -> int:
    return _encoder(tokenizer_file)[1].itemsize


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)],
                                      names=[n for n, _ in fields])


def read_records(index: DataFrame, folder: str, wide: int) -> DataFrame:
    """Read the records that the rows of ``index`` name, in their order within each partition.

    Columns: id, shard, first_token (tokens before it in its file), n_tokens and
    ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    Neighbouring records are read together.  A damaged record fails the job.
    """
    schema = "id long, shard int, first_token long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for shard, name, at, length, first in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if name != opened:
                    if file:
                        file.close()
                    opened, file, held, held_at = name, source.open_input_file(f"{root}/{name}"), b"", 0
                if not held_at <= at <= at + length <= held_at + len(held):
                    file.seek(at)
                    held, held_at = file.read(max(length, READ_BYTES)), at
                payload = unframe(held[at - held_at:at - held_at + length])
                tokens = np.frombuffer(payload, f"<u{wide}", offset=8)
                doc = struct.unpack_from("<q", payload)[0]
                rows.append((None if doc == NO_ID else doc, shard, first, len(tokens),
                             zlib.crc32(tokens.astype("<u4").tobytes())))
            yield _batch(rows, schema)
        if file:
            file.close()

    return index.select("shard", "file", "at", "length", "first_token").mapInArrow(read, schema)


def encoded_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the record files, read them back, and say where each document's ids stand among all.

    Columns: id, start (ids of all documents before it), n_tokens and ids_crc32.
    """
    folder = work_dir(spark, "records")
    index = write_records(spark, docs, folder, tokenizer_file, end_id, id_col, text_col)
    in_order = index.repartition("file").sortWithinPartitions("file", "at")
    records = read_records(in_order, folder, _ids_width(tokenizer_file))
    # One row per file: the tokens of all files before it.
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    return records.join(F.broadcast(before), "shard").select(
        "id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
