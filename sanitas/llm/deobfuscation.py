"""Undo disguises of words: look-alike symbols, spaced letters and repetition.

A disguised word passes through a noisy channel: letters became symbols, were
repeated or set apart.  Each symbol of the disguise stands for a few possible
letters or for nothing; the Viterbi algorithm picks the reading that costs the
least under a character trigram model of the corpus and the channel's costs.
Words without a sign of disguise have one reading and stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.common import map_rows

# The model's characters: 0 is anything but a letter, the last one any letter not listed.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SIZE = 64

# Symbols and the letters they are used for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "i", "|": "il", "+": "t"}

# Costs of the channel, in nats.
AS_LETTER, AS_SYMBOL, DROP_SYMBOL, DROP_REPEAT, DROP_SPACE, KEEP_SPACE = 1.0, 5.0, 8.0, 1.0, 0.5, 4.0

LONGEST = 40  # characters; longer strings are several words joined by punctuation, or hardly repeat
PART = re.compile(r"[\w@$!|+]+")
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:([ .*_-])[^\W_])(?:\1[^\W_]){2,}(?![^\W_])")
DECORATION = re.compile(r"([^\w\s])\1{2,}")
DISGUISED = re.compile(r"[^\W\d_][0-9@$|+!]+[^\W\d_]|^[0-9@$|+!]+[^\W\d_]|[^\W\d_][0-9@$|+]+$|([^\W\d_])\1\1")


def _classes() -> np.ndarray:
    table = np.array([SIZE - 1 if chr(c).isalpha() else 0 for c in range(1 << 16)], "i8")
    table[[ord(c) for c in LETTERS]] = np.arange(1, len(LETTERS) + 1)
    return table


def trigram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each three characters follow one another in all texts: trigram (a number), n.

    Has at most SIZE^3 rows, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts = _classes(), np.zeros(SIZE ** 3, "i8")
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                code = np.frombuffer(f" {text.as_py() or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
                c = classes[np.minimum(code, (1 << 16) - 1)]
                waiting.append((c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:])
                size += len(code)
                if size > 1_000_000:  # a count for each text would go through all trigrams each time
                    counts += np.bincount(np.concatenate(waiting), minlength=SIZE ** 3)
                    waiting, size = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=SIZE ** 3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])

    return docs.select(text_col).mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))


class Restorer:
    """Reads disguised words with the trigram model that ``counts`` (trigram, n) gives."""

    def __init__(self, counts: list[tuple[int, int]]):
        n = np.zeros(SIZE ** 3)
        for trigram, times in counts:
            n[trigram] = times
        n = n.reshape(SIZE, SIZE, SIZE)
        single = (n.sum((0, 1)) + 1) / (n.sum() + SIZE)
        pairs = (n.sum(0) + 10 * single) / (n.sum((0, 2))[:, None] + 10)
        self.cost = -np.log((n + 10 * pairs) / (n.sum(2, keepdims=True) + 10)).astype("f4")
        self.index = {c: i for i, c in enumerate(LETTERS, 1)}
        self.read = lru_cache(maxsize=50_000)(self._read)

    def __getstate__(self) -> dict:
        return {"cost": self.cost, "index": self.index}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.read = lru_cache(maxsize=50_000)(self._read)

    def _readings(self, span: str) -> Iterator[list[tuple[str, float]]]:
        """For each symbol of ``span``: what it may stand for and at what cost."""
        run, last = 0, ""
        spaced = bool(SPACED.fullmatch(span))
        for i, c in enumerate(span):
            run, last = (run + 1 if c == last else 1), c
            if c.isalpha():
                repeated = run > 1 and (span[i + 1:i + 2] == c or run > 2)
                yield [("", DROP_REPEAT)] if run > 2 else [(c, 0.0), ("", DROP_REPEAT)] if repeated else [(c, 0.0)]
            elif spaced and i % 2:
                yield [("", DROP_SPACE), (" ", KEEP_SPACE)]
            else:
                yield [(c, AS_SYMBOL), ("", DROP_SYMBOL), *((x, AS_LETTER) for x in LOOK_ALIKES.get(c, ""))]

    def _read(self, span: str) -> str:
        paths, steps = {(0, 0): (0.0, None)}, self.cost
        for readings in self._readings(span):
            longer: dict = {}
            for (a, b), (cost, path) in paths.items():
                for text, price in readings:
                    c = self.index.get(text, SIZE - 1 if text.isalpha() else 0) if text else b
                    state = (b, c) if text else (a, b)
                    total = cost + price + (float(steps[a, b, c]) if text else 0.0)
                    if state not in longer or total < longer[state][0]:
                        longer[state] = total, (path, text) if text else path
            paths = longer
        _, path = min(((cost + float(steps[a, b, 0]), path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, text = path
            letters.append(text)
        return "".join(reversed(letters))

    def join_spaced(self, text: str) -> str:
        """Join letters that stand apart, where they read as a word; expects lower case."""
        return SPACED.sub(lambda m: self.read(m[0]) if len(set(m[0])) > 2 else m[0], text)

    def restore_word(self, word: str) -> str:
        """A lower-case word without decoration (a symbol three times or more) and disguise."""
        if not word.isalpha():
            word = DECORATION.sub("", word)
        if len(word) > LONGEST:
            return PART.sub(lambda m: self._restore_part(m[0]), word)
        return self._restore_part(word)

    def _restore_part(self, part: str) -> str:
        if not DISGUISED.search(part):
            return part
        return self.read(part) if len(part) <= LONGEST else self._read(part)


def restore(docs: DataFrame, restorer: Restorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text in lower case, its disguised words restored and white space as it was: id, text; null stays null."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [None if t is None else re.sub(r"\S+", lambda m: restorer.restore_word(m[0]),
                                               restorer.join_spaced(t.lower())) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(texts, pa.string())],
                                          names=["id", "text"])

    return map_rows(docs.select(id_col, text_col), run, "id long, text string")
