"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sanitas.llm import (deobfuscation, hosts, licenses, merge_dropout, merkle, mixture, near_duplicates, records, topk,
                         toxicity, wordpiece)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, size string, words int"
ODD = [None, "", " ", "\n\n", "a", "x" * 30_000, "word " * 20_000, "Same text here.", "Same text here.",
       "İΣσς é ́a　b ▁c\x00 <|endoftext|> don't", "All rights reserved. CC BY-NC, general public license"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Rows with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, None, [None, "a", "b"][i % 3], None, -1, "x", 7) for i, t in enumerate(texts)],
                                 DOCS).repartition(3)


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r["id"]: r for r in rows}


def test_mixture_meets_its_targets(spark):
    draw = random.Random(1)
    texts = ODD + ["w " * draw.randrange(300) for _ in range(400)]
    docs = documents(spark, texts)
    pieces, mixed = mixture.mix(spark, docs, block_words=64)
    rows = by_id(mixed)
    assert len(rows) == len(texts)
    assert all(rows[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows.values())
    for source in range(3):
        own = [r for i, r in rows.items() if i % 3 == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert rows == by_id(mixture.mix(spark, docs, block_words=64)[1])
    positions = pieces.select("position").distinct().count()
    assert positions > 100 and pieces.agg(F.sum("words")).first()[0] == sum(r["taken"] for r in rows.values())


def test_mix_is_written_in_its_order(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 700, "abc"[i % 3]) for i in range(90)], "doc_id long, text string, source string")
    pieces, mixed = mixture.mix(spark, docs)
    first = {r["id"]: r["first"] for r in pieces.groupBy("id").agg(F.min("position").alias("first")).collect()}
    assert {r["id"]: r["position"] for r in mixed.collect() if r["taken"]} == first
    rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert [r[corpus_pipeline.POSITION] for r in rows] == sorted(r[corpus_pipeline.POSITION] for r in rows)
    # Sources alternate, and repeats of a document stand apart.
    assert all(len({r["source"] for r in rows[i:i + 20]}) > 1 for i in range(0, len(rows) - 20, 20))
    assert len({(r["doc_id"], r[corpus_pipeline.COPY]) for r in rows}) == len(rows) > len({r[corpus_pipeline.POSITION] for r in rows}) / 2
    encoded = corpus_pipeline.encode_pieces(spark, spark.createDataFrame(rows), "").collect()
    assert sorted(r["position"] for r in encoded) == [r[corpus_pipeline.POSITION] for r in rows]


def test_stages_keep_rows_with_missing_or_repeated_ids(spark):
    texts = [f"text {i} " + " ".join(f"w{i}x{j}" for j in range(50)) for i in range(30)]
    docs = spark.createDataFrame([(None if i < 10 else 1 if i < 20 else i, t, "a") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs.unionAll(docs), "").count() == 30
    copies = [r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert sorted(copies) == sorted(texts)


def test_stages_allow_columns_of_any_name(spark, tmp_path):
    names = ("repeat", "position", "copy", "taken_id", "row_key", "id", "size", "words", "component")
    texts = [None, "", "x"] + [f"t{i // 2} " + " ".join(f"w{i // 2}x{j}" for j in range(40)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], *range(7, 16)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for count in (len(texts), 0):
        folder = str(tmp_path / str(count))
        docs.limit(count).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        encoded = corpus_pipeline.run(spark, folder).collect()
        taken = {r["doc_id"] for r in encoded}
        assert all(r["decodes"] for r in encoded) and taken <= {2, *range(3, 43, 2)}
        assert len(taken) > 10 if count else not taken


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 400), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert found["a"] == 30 and found[None] == 0
    assert found["b"] == pytest.approx(1380 * 2 / 3) and found["c"] == pytest.approx(1380 / 3)


def test_license_places(spark):
    texts = ODD + ["cc by cc by general general public license", "Released under the MIT License.",
                   "Licensed under the Apache License, Version 2.0."]
    rows = by_id(licenses.scan(spark, documents(spark, texts)))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        row = rows[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places)), text
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert rows[len(texts) - 2]["labels"] == "mit" and rows[len(texts) - 1]["labels"] == "apache-2.0"


def test_license_scan_takes_any_number_of_labels(spark):
    phrases = [(f"label-{i:03d}", f"phrase w{i}") for i in range(100)]
    texts = [" ".join(f"phrase w{i}" for i in range(100)), "phrase w7 and phrase w99", "phrase", None, "w7", "w7 w7"]
    rows = by_id(licenses.scan(spark, documents(spark, texts), phrases=phrases, notices=()))
    assert [rows[i]["labels"] for i in range(6)] == [",".join(p[0] for p in phrases), "label-007,label-099", "", "", "", ""]


def test_license_rarity_counts_rows(spark):
    words = spark.createDataFrame([(["a", "b", "a"],), (["a"],), (["c"],), ([],)], "words array<string>")
    assert licenses.rarity(words, ["a", "b", "x"]) == {"a": math.log(5 / 3), "b": math.log(5 / 2), "x": math.log(5)}


def test_license_notice_cut_off_by_the_start_of_the_text(spark):
    notice = "Apache License Version 2.0, January 2004"
    rows = by_id(licenses.scan(spark, documents(spark, [notice, f"See this: {notice}"] + ["licensed under the usual terms"] * 20)))
    assert rows[0]["labels"] == rows[1]["labels"] == "apache-2.0" and rows[0]["n_base"] == 0 and rows[2]["labels"] == ""


def test_page_verdicts(spark):
    urls = [None, "", "no address", "http://A.Example.NET/en/x?q", "https://b.net", "http://b.net/x#y", "ftp://x.org/fr/",
            *["http://bad.example.com/p"] * 60, *["http://good.example.com/p"] * 60]
    pages = spark.createDataFrame([(i, u, i >= 67 if i >= 7 else None) for i, u in enumerate(urls)],
                                  "page_id long, url string, good boolean")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/")]
    rows = by_id(hosts.judge(spark, pages, rules))
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"),
        ("b.net", "", None), ("b.net", "/x", "net/"), ("x.org", "/fr/", "org/fr/")]
    assert rows[5]["verdict"] == "block" and rows[10]["verdict"] == "block" and rows[80]["verdict"] == "allow"
    assert rows[10]["rate"] < 0.1 < 0.9 < rows[80]["rate"]


def test_domains_stand_below_public_suffixes(spark):
    expected = {"a.b.com.cn": ("com.cn", "b.com.cn"), "x.gov.uk": ("gov.uk", "x.gov.uk"), "a.b.org": ("org", "b.org"),
                "a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"), "com.mx": ("com.mx", "com.mx"),
                "a.b.unlisted": ("unlisted", "b.unlisted"), "": ("", "")}
    found = hosts.with_domains(spark.createDataFrame([(h,) for h in expected], "host string"), hosts.public_suffixes(spark))
    assert {r["host"]: (r["suffix"], r["domain"]) for r in found.collect()} == expected
    urls = ["http://a.bad.com.cn/"] * 60 + ["http://a.good.com.cn/"] * 60 + ["http://new.bad.com.cn/", "http://new.good.com.cn/"]
    pages = spark.createDataFrame([(i, u, i >= 60 if i < 120 else None) for i, u in enumerate(urls)],
                                  "page_id long, url string, good boolean")
    rows = by_id(hosts.judge(spark, pages, []))
    assert rows[120]["rate"] < 0.2 < 0.8 < rows[121]["rate"]


def test_repeated_queries_get_all_their_matches(spark):
    vectors = spark.createDataFrame([(i, [float(i)]) for i in range(40)], "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([(100, [1.0]), (100, [1.0]), (100, [-1.0])], vectors.schema)
    found = topk.best_matches(spark, queries, vectors, k=20, query_block=2).collect()
    assert sorted(r["vec_id"] for r in found) == sorted([*range(20, 40)] * 2 + [*range(20)])
    assert sorted(r["rank"] for r in found) == sorted([*range(1, 21)] * 3)


def test_best_matches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [None, [], [1.0, None], [float("nan")], [float("inf")], *[[0.5, 0.25, 1.0]] * 60,
               *draw.normal(size=(200, 3)).round(1).tolist()]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(4)
    found = topk.best_matches(spark, table.where("vec_id % 20 = 0"), table, k=5, query_block=4, candidate_block=32)
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors)
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = draw.choices(words, k=120)

    def edited(share):
        return " ".join(draw.choice(words) if draw.random() < share else w for w in base)

    texts = ODD + [edited(draw.choice([0.0, 0.01, 0.03, 0.06])) for _ in range(150)] \
        + [" ".join(base[:n]) for n in range(80, 120, 3)] + [" ".join(draw.choices(words, k=60)) for _ in range(50)]
    rows = by_id(near_duplicates.group(spark, documents(spark, texts), words=3, percent=85))
    sets = [set(near_duplicates.shingles(t, 3).tolist()) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert [(rows[i]["n_shingles"], rows[i]["component"]) for i in range(len(texts))] == \
        [(len(s), c) for s, c in zip(sets, component)]


def test_members_of_overlapping_buckets_are_compared_once(spark, monkeypatch):
    compare, compared = near_duplicates._pairs_around_centres, []

    def recorded(spark, members, *args):
        compared.append((members.count(), members.select("id").distinct().count()))
        return compare(spark, members, *args)

    monkeypatch.setattr(near_duplicates, "_pairs_around_centres", recorded)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base = draw.choices(words, k=120)
    texts = []
    for _ in range(400):
        edited = list(base)
        for i in draw.sample(range(120), 4):
            edited[i] = draw.choice(words)
        texts.append(" ".join(edited))
    near_duplicates.group(spark, documents(spark, texts), words=3, percent=85)
    (rows, ids), = compared
    assert ids > 100 and rows < 1.5 * ids


def test_members_that_share_a_common_change_are_not_all_paired(spark):
    draw = random.Random(7)
    base = [f"w{i}" for i in range(150)]

    def edited(words, places):
        return [f"new{draw.random()}" if i in places else w for i, w in enumerate(words)]

    def places(n):
        return draw.sample(range(draw.randrange(5, 12), 145, 7), n)

    # All lack the centre's first word.  Three more edits leave a text similar to the centre, four do not.
    close = [edited(base, places(3)) for _ in range(100)]
    apart = [edited(base, places(4)) for _ in range(100)]
    further = [edited(words, [147]) for words in apart[::10]]
    texts = [" ".join(words) for words in [["first", *base[1:]], *close, *apart, *further]]
    members = spark.createDataFrame([(i, i if i > 100 else 0, 0) for i in range(len(texts))], "id long, component long, centre long")
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pairs = near_duplicates._pairs_around_centres(spark, members, rows, 3, 85).collect()
    found = {(r["a"], r["b"]) for r in pairs}
    assert len(pairs) < 5 * len(texts)
    sets = [set(near_duplicates.shingles(t, 3).tolist()) for t in texts]
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 85 * len(a | b)}
    assert {(0, i) for i in range(1, 101)} | {(101 + 10 * i, 201 + i) for i in range(10)} <= similar
    assert all((a, b) in found or {(0, a), (0, b)} <= found for a, b in similar if a)


def test_records_give_back_the_tokens(spark):
    from tokenizers import Tokenizer
    file = vocabulary("word_bpe_49k.json")
    rows = by_id(records.encoded_documents(spark, documents(spark, ODD), file))
    start = 0
    for i, encoding in enumerate(Tokenizer.from_file(file).encode_batch([t or "" for t in ODD], add_special_tokens=False)):
        ids = [*encoding.ids, 2]
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), ODD[i]
        start += len(ids)
    damaged = bytearray(records.frame(b"some payload"))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(damaged))


def test_piece_counts_are_greedy(spark):
    pieces = ["a", "b", "abc", "ab", "bcd", "cde", "d"]
    counter = wordpiece.PieceCounter(pieces)

    def greedy(word):
        at = n = 0
        while at < len(word):
            longest = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
            if not longest:
                return 1
            at, n = at + longest, n + 1
        return n

    draw = random.Random(4)
    words = ["".join(draw.choices("abcde", k=draw.randrange(1, 9))) for _ in range(3000)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]
    rows = by_id(wordpiece.count_pieces(documents(spark, ODD), vocabulary("word_bpe_49k.json")))
    assert rows[0]["n_pieces"] == rows[1]["n_pieces"] == 0 and rows[6]["n_pieces"] == 20_000


def test_last_piece_may_lack_the_word_end():
    pieces = wordpiece.read_pieces(vocabulary("word_bpe_49k.json"))
    counter, known = wordpiece.PieceCounter(pieces), set(pieces)
    for word in ("teteber", "shou", "the", "q" * 500):
        left, n = word + wordpiece.END, 0
        while left not in ("", wordpiece.END):
            left, n = left[max(k for k in range(1, len(left) + 1) if left[:k] in known):], n + 1
        assert counter.count(word + wordpiece.END) == n
    assert counter.count("teteber" + wordpiece.END) > 1


def test_dropout_pieces_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    file = vocabulary("piece_bpe_32k.model")
    docs = documents(spark, ODD)
    results = []
    for dropout, seed in ((0.0, 0), (0.3, 1), (0.3, 2)):
        encoded = merge_dropout.encode(docs, file, dropout, seed)
        texts = by_id(merge_dropout.decode(encoded, file))
        assert [texts[i]["text"] for i in range(len(ODD))] == [t or "" for t in ODD]
        results.append(by_id(encoded))
    plain = SentencePieceProcessor(model_file=file)
    assert all(results[0][i]["piece_ids"] == plain.encode(t or "") for i, t in enumerate(ODD) if "▁" not in (t or ""))
    assert results[1] != results[2]
    assert all(r["decodes"] for rows in results for r in rows.values())


def test_short_and_long_parts_merge_alike():
    model, draw = merge_dropout.PieceModel(vocabulary("piece_bpe_32k.model")), random.Random(3)
    for _ in range(2000):
        part = draw.choice(["", " "]) + "".join(draw.choices(["a", "e", "in", "ter", "s", "é", "th", "\U0001F600"], k=draw.randrange(9)))
        skipped = sorted(draw.sample(range(9), draw.randrange(4)))
        found = model._merge_short(part, skipped, bytearray())
        assert found == model._merge_long(part, skipped)
        places = bytearray()
        model._merge_short(part, (), places)
        if skipped:  # going on from the merges before the first skipped one
            assert found == model._merge_short(part, skipped, places[:skipped[0]])


def test_parts_merged_together_split_as_alone_and_are_not_kept():
    model, draw = merge_dropout.PieceModel(vocabulary("piece_bpe_32k.model")), random.Random(4)
    symbols = ["a", "e", "in", "ter", "s", "é", "th", "\U0001F600", "▁", "\ud800"]
    parts = [draw.choice(["", " ", "\n"]) + "".join(draw.choices(symbols, k=draw.randrange(1, 14))) for _ in range(20_000)]
    keys = np.random.default_rng(7).integers(0, 1 << 63, len(parts)).astype("u8")
    splitter = merge_dropout.Splitter(model, 0.2)
    splitter.split(parts[:10], keys[:10])
    tracemalloc.start()
    try:
        found = splitter.split(parts, keys)
        checked = [(i, found[i]) for i in range(0, len(parts), 20)]
        del found
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()
    for i, pieces in checked:
        skipped = np.cumsum([int(splitter._done(keys[i:i + 1], n)[0]) + 1 for n in range(100)]) - 1
        assert pieces == model.encode_part(parts[i], set(skipped.tolist()))[0]


def test_dropout_varies_with_document_repeat_and_place(spark):
    file = vocabulary("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, n, "international " * 300) for i in (1, 2, None) for n in (1, 2)],
                                 "doc_id long, copy int, text string")
    rows = merge_dropout.encode(docs, file, repeat_col="copy").collect()
    assert len({tuple(r["piece_ids"]) for r in rows}) == 6 and all(r["decodes"] for r in rows)
    again = merge_dropout.encode(docs.repartition(4), file, repeat_col="copy").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))

    # The share of words that keep all their merges is that of independent skips.
    model = merge_dropout.PieceModel(file)
    plain, merges = model.encode_part(" international")
    keys = np.random.default_rng(6).integers(0, 1 << 63, 20_000).astype("u8")
    found = merge_dropout.Splitter(model, 0.1).split([" international"] * len(keys), keys)
    assert len(set(found)) > 20 and found.count(plain) / len(keys) >= 0.9 ** merges - 0.02
    # Forgetting changes no result.
    small = merge_dropout.Splitter(model, 0.1, most=10)
    assert [x for k in range(0, 2000, 50) for x in small.split([" international"] * 50, keys[k:k + 50])] == found[:2000]


def test_fingerprints_show_edits(spark):
    text = "One two three. Four five six.\nA second paragraph stands here.\n\nAnd a section of its own."
    changed = text.replace("second", "third")
    a, b = merkle.fingerprint(text), merkle.fingerprint(changed)
    assert merkle.likeness(a, a) == 1 and 0.5 < merkle.likeness(a, b) < 1
    assert merkle.changed_paragraphs(a, b) == [(0, 1)]
    rows = by_id(merkle.fingerprints(documents(spark, ODD)))
    equal = {(i, j) for i in rows for j in rows if i < j and rows[i]["fingerprint"] == rows[j]["fingerprint"]}
    assert equal == {(0, 1), (7, 8)}


def test_neighbours_follow_descending_ids(spark):
    import pyarrow as pa
    names = ["id", "text", "next_id", "next_text"]
    run = lambda pairs: pa.RecordBatch.from_pylist([dict(zip(names, p)) for p in pairs])
    rows = by_id(merkle.map_neighbours(spark, documents(spark, [f"t{i}" for i in range(100)]), run,
                                       "id long, text string, next_id long, next_text string"))
    assert all(rows[i]["next_id"] == (i - 1) % 100 and rows[i]["next_text"] == f"t{(i - 1) % 100}" for i in range(100))


def test_toxicity_of_held_out_and_disguised_texts(spark):
    # Made-up texts: mild insults stand for toxic language.
    draw = random.Random(5)
    plain = ["the", "weather", "report", "says", "rain", "will", "fall", "over", "hills", "and", "towns", "today", "maybe"]
    insults = ["idiot", "stupid", "moron", "worthless"]

    def text(toxic):
        return " ".join(draw.choice(insults) if toxic and draw.random() < 0.2 else draw.choice(plain) for _ in range(40))

    toxic = [i % 4 == 0 for i in range(600)]
    texts = [text(t) for t in toxic] + [None, "", "you st00pid w0rthless m0r0n, what an 1d10t and i d i o t he is"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    classifier = toxicity.fit(spark, docs, labels)
    rows = by_id(toxicity.score(docs, classifier))
    held_out = [i for i in range(600) if i % 3 == 0]
    assert sum((rows[i]["score"] >= 0.7) == toxic[i] for i in held_out) >= 0.98 * len(held_out)
    assert rows[600]["score"] == rows[601]["score"] < 0.5 and rows[602]["score"] >= 0.7
    assert classifier.restorer.restore_word("w0rthless###") == "worthless"
    assert classifier.restorer.restore_word(",".join(["w0rthless"] * 9)) == ",".join(["worthless"] * 9)
    assert classifier.restorer.restore_word("worthles" + "s" * 90) in ("worthles", "worthless")
    unlabelled = toxicity.fit(spark, docs, labels.where("false"))
    assert {r["score"] for r in toxicity.score(docs, unlabelled).collect()} == {0.0}


def test_sequences_of_many_words_are_looked_up_together():
    draw = random.Random(4)
    restorer = deobfuscation.Restorer([])
    word = lambda: "".join(draw.choices("abcé𝔘", k=draw.randint(1, 9)))
    words = [word() + draw.choice(["", ".", "-" + word()]) for _ in range(12_000)] + ["", "--", "a" * 3]
    sequences = lambda part: {part[i:i + n] for n in range(3, 7) for i in range(len(part) - n + 1)}
    parts = [[f"^{p}$" for p in toxicity.WORDS.findall(restorer.restore_word(w))] for w in words]
    weights = {s: draw.uniform(1, 5) for ended in parts[:300] for p in ended for s in sequences(p) if draw.random() < 0.1}
    expected = [max((weights.get(s, 0.0) for p in ended for s in sequences(p)), default=0.0) for ended in parts]
    assert 0 < expected.count(0.0) < len(words) and list(toxicity._Marks(restorer, weights)(words)) == expected
    assert not any(toxicity._Marks(restorer, {})(words))


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, good boolean")
    for result in (mixture.mix(spark, docs)[1], licenses.scan(spark, docs), near_duplicates.group(spark, docs),
                   records.encoded_documents(spark, docs, vocabulary("word_bpe_49k.json")),
                   wordpiece.count_pieces(docs, vocabulary("word_bpe_49k.json")), hosts.judge(spark, pages, []),
                   merge_dropout.encode(docs, vocabulary("piece_bpe_32k.model")), merkle.fingerprints(docs),
                   topk.best_matches(spark, vectors, vectors), deobfuscation.trigram_counts(docs),
                   merkle.map_neighbours(spark, docs, lambda pairs: None, "id long")):
        assert result.collect() == []
