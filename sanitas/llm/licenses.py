"""Find licence phrases and notices with a positional index of rare words.

A notice is looked up by its rarest words: their places in a text, each moved
back by the word's place in the notice, must agree on where the notice starts;
then the notice's key phrase must stand at its place, word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that must stand whole: (label, words).
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Notices that may differ in a few words: (label, words, key phrase that must be there).
NOTICES = (
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    ("gpl-notice", "this work is licensed under the gnu general public license", "gnu general public license"),
    ("gpl-notice", "redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def _words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and words (lower-cased A-Z; an empty or null text has none), with a number for each row."""
    text = F.coalesce(ascii_lower(F.col(text_col)), F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.array_remove(F.split(text, SEPARATORS), "").alias("words"))


def rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all rows of ``words``."""
    known = F.array(*map(F.lit, vocabulary))
    # One count per vocabulary word reaches the driver, whatever the corpus.  The empty word stands for the row itself.
    found = dict(words.select(F.explode(F.array_append(F.array_intersect("words", known), F.lit(""))).alias("word"))
                 .groupBy("word").count().collect())
    rows = found.get("", 0)
    return {w: math.log((1 + rows) / (1 + found.get(w, 0))) for w in vocabulary}


def _index(idf: dict[str, float], phrases, notices, anchors: int) -> list[tuple]:
    """Postings (word, template, base, label, offset, anchors, key offset, key words) of the rarest words."""
    rows = []
    for n, (label, text, *key) in enumerate((*phrases, *notices)):
        words = text.split()
        key_words = (key[0] if key else text).split()
        key_at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
        rarest = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:anchors if key else 1]
        places = [(i, words[i], idf[words[i]]) for i in rarest]
        rows += [(words[i], n, not key, label, i, places, key_at, key_words) for i in rarest]
    return rows


def scan(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         phrases=PHRASES, notices=NOTICES, anchors: int = 4, least_share: float = 0.5) -> DataFrame:
    """Licence phrases and notices of every text; one row per input row.

    Columns: id, n_words, n_base (places of ``phrases``), first_word and
    last_word (the smallest and largest start of those, null without any),
    base_labels, labels (sorted, comma-joined, empty without any) and score,
    the share of a notice's rare words, weighted by rarity, that stood where
    the notice has them (1 for a phrase, 0 without a find).  A notice counts if
    that share reaches ``least_share`` and its key phrase is there, also if the
    text begins in the middle of the notice.  A null text is an empty one.
    """
    words = _words(docs, id_col, text_col)
    vocabulary = sorted({w for _, text, *_ in (*phrases, *notices) for w in text.split()})
    index = spark.createDataFrame(
        _index(rarity(words, vocabulary), phrases, notices, anchors),
        "anchor string, template int, base boolean, label string, offset int, "
        "places array<struct<offset:int,word:string,idf:double>>, key_at int, key array<string>")
    # The index has a few rows for each notice given as an argument: it is small whatever the corpus.
    places = (words.select("row", "id", "words", F.posexplode_outer("words").alias("pos", "word"))
              .join(F.broadcast(index), F.col("word") == F.col("anchor"), "left")
              .where("anchor is not null or coalesce(pos, 0) = 0"))
    start = F.col("pos") - F.col("offset")
    agreeing = F.filter("places", lambda p: F.get("words", start + p["offset"]) == p["word"])
    weight = lambda places: F.aggregate(places, F.lit(0.0), lambda total, p: total + p["idf"] + 1e-9)
    key_start = start + F.col("key_at")
    has_key = F.when(key_start >= 0, F.slice("words", F.greatest(key_start + 1, F.lit(1)), F.size("key")) == F.col("key"))
    found = (places.withColumn("start", start.cast("long")).withColumn("agreeing", agreeing)
             .withColumn("share", weight(F.col("agreeing")) / weight(F.col("places")))
             # Several rare words find the same place; it counts for the rarest of them.
             .withColumn("hit", F.coalesce(has_key & (F.col("share") >= least_share)
                                           & (F.get("agreeing", F.lit(0))["offset"] == F.col("offset")), F.lit(False))))
    base = F.col("hit") & F.col("base")
    named = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (found.groupBy("row", "id").agg(
        F.max(F.size("words")).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        named(base).alias("base_labels"), named(F.col("hit")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("hit"), F.least("share", F.lit(1.0)))), F.lit(0.0)).alias("score"))
        .drop("row"))
