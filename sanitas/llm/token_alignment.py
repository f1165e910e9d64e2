"""Align the tokens that two tokenizers cut a text into, and count which tokens go together.

Both cut the same bytes, so their tokens fall into the smallest groups that begin
and end together.  In long stretches both have the same number of tokens, and
equal ends stand a fixed number of places apart: such runs are skipped by
comparing ever longer stretches.  Where the ends differ, both sides advance to
the next common end, which gives the number of places for the next run.

Two tokens are linked where they share a group.  How many documents link a pair is
counted over the corpus: tasks add up their own documents, and the counts return
to the blocks of documents that hold the pair.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import stored
from sanitas.llm.packing import packed, unpacked
from sanitas.llm.remembered import Remembered

SLICE_CHARS = 1 << 20  # aligned at once
MOST_LINKS = 1 << 21  # listed at once
BLOCK_CHARS = 1 << 24  # a longer text is a block of its own
WIDE_GROUP = 64  # links from which a group's equal tokens are counted before they are paired
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "digests array<string>, ends array<long>, places binary, links binary, n_pairs int, pairs binary, documents binary")

# Neither tokenizer has a token that goes on over a space or line break after another character.
PARTS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# Other white space stays with the space or line break beside it.
OTHER_SPACE = re.compile(r"[^\S \n\x1c-\x1f]")
BEFORE_SPACE = re.compile(r"(?<=[\S\x1c-\x1f])(?=[ \n])")


class TokenizerPair:
    """Token ids of parts of texts under a byte-level and a piece tokenizer, and the bytes of each token."""

    def __init__(self, bytes_file: str, pieces_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.first = Tokenizer.from_file(bytes_file)
        self.first.encode_special_tokens = True  # their strings are ordinary text
        self.second = SentencePieceProcessor(model_file=pieces_file)
        # A byte-level piece has one character for each of its bytes.
        self.first_sizes = np.array([len(self.first.id_to_token(i)) for i in range(self.first.get_vocab_size())])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i in range(self.second.get_piece_size()) for p in [self.second.id_to_piece(i)]]
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.known = Remembered(self._encode, most=600_000)
        numbers = range(max(len(self.first_sizes), len(self.second_sizes)))
        self.names = pa.array([f"{i}{end}" for i in numbers for end in ",|;"], pa.binary())

    def _encode(self, parts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Both token sequences of each part, two bytes a token; None where the second one changes the text."""
        if not parts:
            return []
        found = []
        # After a line break the model adds no space; the two tokens of the break's line are dropped.
        for part, a, b in zip(parts, self.first.encode_batch_fast(parts, add_special_tokens=False),
                              self.second.encode(["\n" + p for p in parts], num_threads=1)):
            same = b"".join(map(self.second_bytes.__getitem__, b[2:])) == part.encode("utf-8", "replace")
            found.append((array("H", a.ids).tobytes(), array("H", b[2:]).tobytes()) if same else None)
        return found

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both token sequences of a space and each text; none for empty texts and those that a tokenizer changes."""
        split = [[] if not t else BEFORE_SPACE.split(" " + t) if OTHER_SPACE.search(t) else PARTS.findall(" " + t) for t in texts]
        self.known.learn({p for parts in split for p in parts})
        found = []
        for parts in split:
            tokens = list(map(self.known.__getitem__, parts))
            if None in tokens:
                tokens = []
            found.append(tuple(np.frombuffer(b"".join(side), "<u2") for side in (zip(*tokens) if tokens else ((), ()))))
        return found


def group_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end with each group; ``a`` and ``b`` hold the ends of the tokens in bytes.

    Both must end at the same byte.
    """
    i, shift, n = 0, 0, len(a)
    begins, stops, shifts = [0], [], [0]
    while i < n:
        # Skip a run of equal ends: longer and longer stretches, then shorter ones up to its last token.
        step = 1
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < n:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        i = min(i, n)
        stops.append(i)
        if i == n:
            break
        j = i + shift
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        shift = j - i
        begins.append(i)
        shifts.append(shift)
        i += 1
    begins, stops = np.array(begins), np.array(stops + [n] * (len(begins) - len(stops)))
    sizes = stops - begins
    first = np.arange(1, sizes.sum() + 1) + np.repeat(begins - np.cumsum([0, *sizes[:-1]]), sizes)
    return first, first + np.repeat(shifts, sizes)


def _summed(codes: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of each one's amounts."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    return codes[first], np.add.reduceat(amounts[order], first) if len(first) else amounts


def linked_pairs(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
                 docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the linked pairs of each document, in order, and how many links each has.

    A code holds the number of the group's document (``docs``), the first id and
    the second id, in 31, 17 and 16 bits.
    """
    a_first, b_first = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
    n_b = b_ends - b_first
    links = (a_ends - a_first) * n_b
    code = lambda doc, x, y: doc.astype("i8") << 33 | x.astype("i8") << 16 | y
    codes, amounts = [], []
    for g in np.flatnonzero(links > WIDE_GROUP).tolist():
        # Equal tokens of a long group are paired once.
        x, many_x = np.unique(a[a_first[g]:a_ends[g]], return_counts=True)
        y, many_y = np.unique(b[b_first[g]:b_ends[g]], return_counts=True)
        codes.append(code(docs[g], np.repeat(x, len(y)), np.tile(y, len(x))))
        amounts.append(np.outer(many_x, many_y).ravel())
    narrow = np.flatnonzero(links <= WIDE_GROUP)
    for some in np.split(narrow, np.flatnonzero(np.diff(np.cumsum(links[narrow]) // MOST_LINKS)) + 1):
        n = links[some]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat(n_b[some], n)
        x = a[np.repeat(a_first[some], n) + within // width]
        y = b[np.repeat(b_first[some], n) + within % width]
        found = _summed(code(np.repeat(docs[some], n), x, y), np.ones(len(within), "i8"))
        codes.append(found[0])
        amounts.append(found[1])
    return _summed(np.concatenate(codes), np.concatenate(amounts))


def _digests(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
             stops: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as 'a1,a2|b1;a3|b2,b3'; ``stops`` are its last tokens on both sides."""
    text = np.empty(len(a) + len(b), "i8")
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    a_codes, b_codes = a.astype("i8") * 3, b.astype("i8") * 3
    a_codes[a_ends - 1] += 1
    b_codes[b_ends - 1] += 2
    text[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_codes
    text[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_codes
    written = pair.names.take(pa.array(text))
    bounds = np.frombuffer(written.buffers()[1], "i4")[np.r_[0, stops]].tolist()
    data = memoryview(written.buffers()[2] or b"")
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if x < y else "" for x, y in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _pair(bytes_file: str, pieces_file: str) -> TokenizerPair:
    return TokenizerPair(bytes_file, pieces_file)


class _Block:
    """Aligned documents, with the pairs that each one links."""

    def __init__(self):
        self.rows, self.codes, self.links, self.chars = [], [], [], 0

    def add(self, pair: TokenizerPair, ids: list[int | None], texts: list[str | None]) -> None:
        tokens = pair.encode(texts)
        a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
        a_stops, b_stops = (np.cumsum([len(t[k]) for t in tokens]) for k in (0, 1))
        a_ends, b_ends = group_ends(np.cumsum(pair.first_sizes[a]).tolist(), np.cumsum(pair.second_sizes[b]).tolist())
        docs = np.searchsorted(a_stops, a_ends)
        codes, links = linked_pairs(a, b, a_ends, b_ends, docs)
        groups = np.bincount(docs, minlength=len(ids))
        n_links = np.diff(np.r_[0, np.cumsum(links)][np.searchsorted(codes >> 33, np.arange(len(ids) + 1))])
        n_pairs = np.diff(np.searchsorted(codes >> 33, np.arange(len(ids) + 1)))
        self.rows += zip(ids, *(np.diff(x, prepend=0).tolist() for x in (a_stops, b_stops)), groups.tolist(), n_links.tolist(),
                         _digests(pair, a, b, a_ends, b_ends, a_stops + b_stops), n_pairs.tolist())
        self.codes.append((codes & (1 << 33) - 1).astype("i8"))
        self.links.append(links.astype("u4"))
        self.chars += sum(len(t or "") for t in texts)

    def batch(self, number: int) -> pa.RecordBatch:
        doc_ids, *counts, digests, n_pairs = zip(*self.rows)
        pairs, places, documents = np.unique(np.concatenate(self.codes), return_inverse=True, return_counts=True)
        longs = pa.list_(pa.int64())
        columns = [pa.array([number]), *(pa.array([c], longs) for c in (doc_ids, *counts)), pa.array([digests], pa.list_(pa.string())),
                   pa.array([np.cumsum(n_pairs)], longs), pa.array([packed(places)]), pa.array([packed(np.concatenate(self.links))]),
                   pa.array([len(pairs)], pa.int32()), pa.array([pairs.astype("<i8").tobytes()]), pa.array([packed(documents)])]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in BLOCKS.split(", ")])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of a block: where it stands in the block's list, and how many of its documents hold it."""
    for batch in batches:
        for block, n, pairs, documents in zip(*(c.to_pylist() for c in batch.columns)):
            columns = [pa.array(np.full(n, block)), pa.array(np.arange(n, dtype="i4")), pa.array(np.frombuffer(pairs, "<i8")),
                       pa.array(unpacked(documents, n).astype("i8"))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "place", "pair", "documents"])


RESULT = ("id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _counted(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    order = np.argsort(answers["place"].to_numpy())
    counts, best = (answers[c].to_numpy()[order].astype("i8") for c in ("count", "best"))
    done = []
    for row in blocks.to_pylist():
        ends = np.array([0, *row["ends"]])
        places, links = (unpacked(row[c], ends[-1]).astype("i8") for c in ("places", "links"))
        sums = [np.diff(np.r_[0, np.cumsum(x[places] * links)][ends]) for x in (best, counts)]
        done.append(pa.table([pa.array(row["doc_ids"], pa.int64()), *(pa.array(row[c], pa.int64()) for c in COUNTS),
                              *map(pa.array, sums), pa.array(row["digests"], pa.string())],
                             names=[c.split()[0] for c in RESULT.split(", ")]))
    return pa.concat_tables(done)


def align(spark: SparkSession, docs: DataFrame, bytes_file: str, pieces_file: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers go together in every text; one row per input row.

    Columns: id, n_a and n_b (tokens of the byte-level and of the piece tokenizer),
    n_groups, n_links (pairs of tokens within a group), n_best (links to a token
    that no other of the second tokenizer beats in how many documents link it to the
    first), count_sum (those numbers of documents, summed over the links) and
    groups_sha256 (of the groups' ids).  Null and empty texts, and texts that a
    tokenizer does not keep as they are, have no tokens: zeros and ''.  Rows that
    repeat count as documents of their own; an empty table gives no rows.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block, number = _pair(bytes_file, pieces_file), _Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, chars = batch.column(0).to_pylist(), pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(np.cumsum(chars) // SLICE_CHARS)) + 1):
                if not len(rows):
                    continue
                if block.rows and block.chars + chars[rows].sum() > BLOCK_CHARS:
                    yield block.batch(number)
                    block, number = _Block(), number + 1
                block.add(pair, ids[rows[0]:rows[-1] + 1], batch.column(1).slice(rows[0], len(rows)).to_pylist())
        if block.rows:
            yield block.batch(number)

    aligned = stored(spark, docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(blocks, BLOCKS), "aligned-blocks")
    listed = aligned.select("block", "n_pairs", "pairs", "documents").mapInArrow(_listed, "block long, place int, pair long, documents long")
    counts = stored(spark, listed.groupBy("pair").agg(F.sum("documents").alias("count")), "pair-counts")
    first = F.shiftright("pair", 16).alias("first")
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("first", first).join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = listed.drop("documents").join(judged, "pair").select("block", "place", "count", "best")
    return aligned.drop("n_pairs", "pairs", "documents").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_counted, RESULT)
