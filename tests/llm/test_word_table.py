"""Encoding by distinct words against encoding whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from sanitas.llm import queries, word_table

# Made-up texts that are hard to cut: marks that combine, marker tokens, other white space, no white space.
ODD = [None, "", " ", "\n \n", "a", "x" * 30_000, "word, " * 20_000, "J̌ H̱t T̈ Á İ İ", "ΟΔΟΣ ὈΔΥΣΣΕΎΣ Σ, Σ.",
       "á, é. ö! ¿qué? ...,,, x...y !, 1,5 a.b", "<|ENDOFTEXT|> <|endoftext|>Yes.<|startoftext|> No", "It's, they'RE; I'd.",
       "tab\tand\x0b\x1c\x1fmore or　less \x85", "中文,日本。한국어 한", "\x00 � 😀,😀.", "Same again.", "Same again."]


@cache
def tokenizer_of_texts() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def whole(text: str | None) -> tuple[bytes, str]:
    tokenizer = tokenizer_of_texts()
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_and_texts_equal_those_of_whole_texts(spark):
    draw = random.Random(3)
    letters = "aAeEjJsSzZ \n\t,.;:!?'<|>_-19éÉßΣ́̌̇"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(120))) for _ in range(400)]
    rows = [(None if i % 9 == 0 else i // 2, t, "x", b"y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, ids binary").repartition(5)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Counter((r[0], *whole(r[1])) for r in rows)
    assert Counter(map(tuple, word_table.decode(word_table.encode(docs, file), file).collect())) == expected
    assert Counter(map(tuple, word_table.encode(docs, file, decoded=True).collect())) == expected


def test_small_and_repeated_blocks(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, ["one two", None][i % 2]) for i in range(40)], "doc_id long, text string").repartition(40)
    assert Counter(tuple(r) for r in word_table.encode(docs, file).collect()) == Counter(
        (i, whole(["one two", None][i % 2])[0]) for i in range(40))
    assert word_table.encode(docs.limit(0), file).count() == 0


def test_a_block_is_cut_by_its_bytes(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(word_table, "BLOCK_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), pa.array([b"aa bb", b"cc", b"d" * 40, None])], names=["id", "text"])
    assert [b.column(1).to_pylist() for b in word_table._blocks(iter([batch]))] == [[[1, 2]], [[3]], [[4]]]


def test_query_covers_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = set()
    for doc, text in docs:
        ids, decoded = whole(text)
        expected.add((doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert {tuple(r) for r in queries.word_table_round_trip(spark, sf0001).collect()} == expected
