"""Encode texts by encoding every distinct word once, and decode them by joining ids to pieces.

For tokenizers that drop white space, a text's ids are those of its words.  The
corpus is cut into blocks of documents.  A block keeps, for each document, which
of the block's distinct words stand where; only the distinct words travel.  They
are partitioned by word, so that each is encoded in one place however many blocks
hold it, and their ids return to the block, which puts them where the words stood.
A frequent word is one row per block, so it makes no task larger than others.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.common import SLICE_ROWS, map_rows
from sanitas.llm.packing import COMPRESSION, packed, unpacked

BLOCK_BYTES = 1 << 25  # of text; a longer text is a block of its own
BLOCKS = "block long, doc_ids array<long>, ends array<long>, places binary, n_words int, words_bytes int, words binary"
# A letter or digit never shares a piece with the punctuation after it.
PUNCTUATED = re.compile(rb"([A-Za-z0-9])([.,;:!?])")


def split_words(text: bytes | None) -> list[bytes]:
    """Parts of a UTF-8 text that can be encoded one by one; empty ones have no ids.

    A-Z are lower-cased where that cannot change the ids, so that fewer words
    differ: not where letters still combine with marks, nor beside the marker
    tokens, whose strings count only as they are written.
    """
    text = (text or b"").replace(b"\n", b" ")
    if b"<|" not in text:
        lowered = text.lower()
        if text.isascii() or all(unicodedata.is_normalized("NFC", t.decode("utf-8", "replace")) for t in (text, lowered)):
            text = lowered
    return PUNCTUATED.sub(rb"\1 \2", text).split(b" ")


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _block(ids: list, ends: list[int], places: array, words: _Places) -> pa.RecordBatch:
    joined = b" ".join(words)
    # Named by its words, so that a block computed again meets the ids of the first attempt.
    name = xxhash.xxh3_64_intdigest(joined) - (1 << 63)
    columns = [pa.array([name]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
               pa.array([packed(np.frombuffer(places, "u4"))], pa.binary()), pa.array([len(words)], pa.int32()),
               pa.array([len(joined)], pa.int32()), pa.array([COMPRESSION.compress(joined, asbytes=True)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "ends", "places", "n_words", "words_bytes", "words"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, ends, places, words, held = [], [], array("I"), _Places(), 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if ids and held + len(text or b"") > BLOCK_BYTES:
                yield _block(ids, ends, places, words)
                ids, ends, places, words, held = [], [], array("I"), _Places(), 0
            places.extend(map(words.__getitem__, split_words(text)))
            held += len(text or b"")
            ids.append(doc)
            ends.append(len(places))
    if ids:
        yield _block(ids, ends, places, words)


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct word of a block, with its place among them."""
    for batch in batches:
        for block, size, data in zip(*(batch.column(i).to_pylist() for i in (0, 5, 6))):
            words = COMPRESSION.decompress(data, size, asbytes=True).split(b" ")
            for at in range(0, len(words), 100_000):
                some = words[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.binary()), pa.array(np.full(len(some), block)),
                     pa.array(np.arange(at, at + len(some), dtype="i4"))], names=["word", "block", "place"])


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(tokenizer_file: str) -> pa.Array:
    """The piece of every id; the vocabulary bounds it."""
    tokenizer = _tokenizer(tokenizer_file)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def _texts(ids: pa.BinaryArray, tokenizer_file: str) -> pa.Array:
    """The pieces of each row of ids with spaces between them."""
    ends = np.cumsum([0, *pc.binary_length(ids).to_numpy() // 4], dtype="i4")
    pieces = _pieces(tokenizer_file).take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces), " ")


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Token ids of every text: id, ids (32-bit little-endian unsigned integers one after the other).

    One row per input row, also where ids are null or repeat.  A null text has no
    ids, like an empty one; an empty table gives no rows.  With ``decoded`` the
    column text holds what ``decode`` makes of the ids, without another pass.
    """
    kind = np.dtype("<u2" if _tokenizer(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4")  # while ids travel
    result = "id long, ids binary" + (", text string" if decoded else "")
    columns = pa.schema([("id", pa.int64()), ("ids", pa.binary()), *([("text", pa.string())] if decoded else [])])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None, b""  # equal words follow one another, also from one batch to the next
        for batch in batches:
            column = batch.column(0).dictionary_encode()
            words = column.dictionary.to_pylist()
            new = words[1:] if words[:1] == [last[0]] else words
            texts = [w.decode("utf-8", "replace") for w in new]
            found = [array(kind.char, e.ids).tobytes()
                     for e in _tokenizer(tokenizer_file).encode_batch_fast(texts, add_special_tokens=False)]
            found = [last[1]] * (len(words) - len(new)) + found
            if words:
                last = words[-1], found[-1]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(found, pa.binary()).take(column.indices)],
                                             names=["block", "place", "ids"])

    def put_back(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        places, first = np.unique(answers["place"].to_numpy(), return_index=True)
        known = answers["ids"].combine_chunks().take(pa.array(first))
        done = []
        for doc_ids, ends, data, n_words in zip(*(c.to_pylist() for c in blocks.columns[1:5])):
            if len(places) != n_words:
                raise RuntimeError("ids of a block's words are missing")
            stand = unpacked(data, ends[-1])
            # A few documents at a time, so that a block never has all its ids and pieces in memory.
            for at in range(0, len(ends), SLICE_ROWS):
                bounds = np.array([ends[at - 1] if at else 0, *ends[at:at + SLICE_ROWS]])
                found = known.take(pa.array(stand[bounds[0]:bounds[-1]]))
                bounds = np.frombuffer(found.buffers()[1], "i4")[bounds - bounds[0]] // kind.itemsize
                ids = np.frombuffer(found.buffers()[2] or b"", kind, bounds[-1]).astype("<u4")
                ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
                some = [pa.array(doc_ids[at:at + SLICE_ROWS], pa.int64()), ids]
                done.append(pa.RecordBatch.from_arrays([*some, *([_texts(ids, tokenizer_file)] if decoded else [])], schema=columns))
        return pa.Table.from_batches(done, columns)

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    # Both uses below read this one shuffle.
    blocks = texts.mapInArrow(_blocks, BLOCKS).repartition("block")
    wanted = blocks.mapInArrow(_wanted, "word binary, block long, place int")
    answers = wanted.repartition("word").sortWithinPartitions("word").mapInArrow(encode_words, "block long, place int, ids binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(put_back, result)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """Join the ids that ``encode`` gave to their pieces: id, ids, text (the pieces with spaces between them).

    The vocabulary bounds the table of pieces, so every task holds it and no row
    moves.  Null ids give an empty text.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(1).fill_null(b"")
        return pa.RecordBatch.from_arrays([batch.column(0), ids, _texts(ids, tokenizer_file)], names=["id", "ids", "text"])

    return map_rows(encoded.select(F.col(id_col).cast("long"), ids_col), run, "id long, ids binary, text string")
