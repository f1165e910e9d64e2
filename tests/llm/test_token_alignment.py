"""Token alignment against comparing the ends of whole texts' tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sanitas.llm import queries, token_alignment

# Made-up texts that are hard to cut: long runs, other white space, marker tokens, marks that a tokenizer changes.
ODD = [None, "", " ", "\n", "a ", " a", "\n\n a\n\n", "x" * 3000, "word, " * 5000, "tab\t\n\tand\x0b\x1c x\r\n\r\ny  z 　",
       "<s> <|endoftext|> </s>", "a ▁ b", "中文，日本。한국어 한 😀", "\x00 ﬁ ①", "if (a) {\r\n    return;\r\n}", "Same.", "Same."]


@cache
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    first, second = tokenizers()
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False)
    a_sizes = [len(t) for t in a.tokens]
    b = second.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = np.cumsum(a_sizes).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a.ids[i:k], b[j:m]))
        i, j = k, m
    return groups


def brute_force(docs: list[tuple]) -> Counter:
    aligned = [(i, groups_of(text)) for i, text in docs]
    linked = [Counter(p for a, b in groups for p in product(a, b)) for _, groups in aligned]
    counts = Counter(p for pairs in linked for p in pairs)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    found = Counter()
    for (doc, groups), pairs in zip(aligned, linked):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        found[doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(pairs.values()),
              sum(n for p, n in pairs.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in pairs.items()),
              hashlib.sha256(written.encode()).hexdigest() if groups else ""] += 1
    return found


def align(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(spark, docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return Counter(map(tuple, aligned.collect()))


def test_alignment_equals_comparing_whole_texts(spark):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices("aeinorst  \n\t.,'é中<|>_-19{}\r", k=draw.randrange(200))) for _ in range(300)]
    rows = [(None if i % 9 == 0 else i // 2, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, n_a int").repartition(4)
    assert align(spark, docs) == brute_force([r[:2] for r in rows])
    assert align(spark, docs.limit(0)) == Counter()


def test_runs_and_irregular_groups_in_any_order():
    draw = random.Random(6)
    for _ in range(500):
        a, b = (sorted({*draw.sample(range(1, 60), draw.randrange(50)), 60}) for _ in "ab")
        ends = token_alignment.group_ends(a, b)
        common = sorted(set(a) & set(b))
        assert [a[i - 1] for i in ends[0]] == common == [b[i - 1] for i in ends[1]]
    assert [len(x) for x in token_alignment.group_ends([], [])] == [0, 0]


def test_long_groups_are_counted_like_short_ones(monkeypatch):
    a, b = np.array([5, 5, 6, 7, 5]), np.array([1, 2, 2, 9])
    args = a, b, np.array([4, 5]), np.array([3, 4]), np.array([0, 1])
    expected = [x.tolist() for x in token_alignment.linked_pairs(*args)]
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 2)
    monkeypatch.setattr(token_alignment, "MOST_LINKS", 3)
    assert [x.tolist() for x in token_alignment.linked_pairs(*args)] == expected
    assert sum(expected[1]) == 13


def test_query_covers_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, queries.token_alignment_counts(spark, sf0001).collect())) == brute_force([tuple(r) for r in docs])
