"""Count greedy longest-match pieces in one pass over a text, without building them.

The vocabulary is a trie.  A node that is left without a matching branch pops
the longest pieces its characters begin with; how many these are, and the node
that holds the characters left over, are known beforehand.  So every character
is looked at once, however long the words.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sanitas.llm.common import map_rows
from sanitas.llm.remembered import Remembered

END = "Ā"  # ends a word; no byte is written so
WORD_END = "</w>"
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class PieceCounter:
    """Trie of ``pieces`` with failure links and counts of popped pieces.

    The last piece of a word may lack the word-end mark: a mark left over counts
    nothing.  A word with a character that no piece covers counts as one unknown
    piece.
    """

    def __init__(self, pieces):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in (*pieces, END):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][c]
            whole[node] = node > 0
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        mark = self.next[0][END]
        level = [(0, c, child) for c, child in self.next[0].items()]
        while level:
            below = []
            for parent, c, node in level:
                if whole[node]:
                    self.link[node], self.popped[node] = 0, int(node != mark)
                else:
                    left, popped = self.link[parent], self.popped[parent]
                    while left >= 0 and c not in self.next[left]:
                        left, popped = self.link[left], popped + self.popped[left]
                    if left >= 0:
                        self.link[node], self.popped[node] = self.next[left][c], popped
                below += [(node, x, child) for x, child in self.next[node].items()]
            level = below

    def count(self, word: str) -> int:
        node = pieces = 0
        for c in word:
            while (child := self.next[node].get(c)) is None:
                if self.link[node] < 0:
                    return 1
                pieces += self.popped[node]
                node = self.link[node]
            node = child
        while node:
            if self.link[node] < 0:
                return 1
            pieces += self.popped[node]
            node = self.link[node]
        return pieces


def byte_names() -> dict[str, str]:
    """How vocabulary files of byte-level tokenizers write the 256 bytes, each as a printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


def read_pieces(vocabulary_file: str) -> list[str]:
    """The pieces of a byte-level vocabulary with word ends, bytes written as the characters 0 to 255."""
    with open(vocabulary_file, encoding="utf-8") as f:
        content = json.load(f)
    special = {x["content"] for x in content.get("added_tokens", [])}
    names = byte_names()
    return ["".join(names[c] for c in piece.removesuffix(WORD_END)) + END * piece.endswith(WORD_END)
            for piece in content["model"]["vocab"] if piece not in special]


@lru_cache(maxsize=2)
def _counter(vocabulary_file: str) -> Remembered:
    counter = PieceCounter(read_pieces(vocabulary_file))

    def count(words: list[str]) -> list[int]:
        return [sum(counter.count(part.encode("utf-8", "replace").decode("latin-1") + END)
                    for part in PARTS.findall(unicodedata.normalize("NFC", w).lower())) for w in words]

    return Remembered(count)


def count_pieces(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of greedy word pieces of every text: id, n_pieces; one row per input row.

    Texts are lower-cased and split into letters, digits and other characters as
    the vocabulary expects.  A null or empty text has 0 pieces.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = _counter(vocabulary_file)
        split = [(t or "").replace("\n", " ").split(" ") for t in batch.column(1).to_pylist()]
        known.learn({w for words in split for w in words})
        counts = pa.array([sum(map(known.__getitem__, words)) for words in split], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), counts], names=["id", "n_pieces"])

    return map_rows(docs.select(id_col, text_col), count, "id long, n_pieces long")
