"""Score texts for toxicity by letter sequences that are typical of toxic texts.

Texts are first freed of disguises (see ``deobfuscation``).  From labelled texts
it learns which sequences of 3 to 6 characters, word ends included, occur far
more often in toxic ones, and then how many such words make a text toxic, given
its length.  The second step sees each text with weights learned without it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import map_rows, stored
from sanitas.llm.deobfuscation import Restorer, trigram_counts
from sanitas.llm.remembered import Remembered

MOST_LABELLED = 20_000  # labelled texts that the classifier is fitted on
MOST_SEQUENCES = 20_000  # letter sequences that it keeps
FOLDS = 5
SHORTEST, LARGEST = 3, 6
WORDS = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None, restorer: Restorer) -> set[str]:
    """White-space separated words of a text, in lower case, with spaced letters joined."""
    return set(restorer.join_spaced((text or "").lower()).split())


class _Marks:
    """The largest weight of any sequence in each word, 0 without one.

    All words are looked up together, by 64-bit hashes of their sequences.
    """

    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, restorer: Restorer, weights: dict[str, float]):
        self.restorer, self.known = restorer, {}
        for n in range(SHORTEST, LARGEST + 1):
            of_length = [s for s in weights if len(s) == n]
            hashes = self._hashes(self._codes("".join(of_length)), n)[::n]
            order, possible = np.argsort(hashes), np.zeros(1 << 16, bool)
            possible[hashes >> np.uint64(48)] = True
            self.known[n] = possible, hashes[order], np.array([weights[s] for s in of_length], float)[order]

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")

    def _hashes(self, codes: np.ndarray, n: int) -> np.ndarray:
        """One hash for each ``n`` characters that follow one another."""
        count = max(0, len(codes) - n + 1)
        hashes = np.zeros(count, "u8")
        for i in range(n):
            hashes = (hashes + codes[i:i + count]) * self.FACTOR
        return hashes

    def __call__(self, words: list[str]) -> Iterator[float]:
        for at in range(0, len(words), 10_000):
            # No sequence holds "$^", so none reaches from one part or word into the next.
            ended = [f"^{'$^'.join(WORDS.findall(self.restorer.restore_word(w)))}$" for w in words[at:at + 10_000]]
            codes = self._codes("".join(ended))
            largest = np.zeros(len(codes))
            for n, (possible, hashes, weights) in self.known.items():
                found = self._hashes(codes, n)
                places = np.flatnonzero(possible[found >> np.uint64(48)])
                nearest = np.minimum(np.searchsorted(hashes, found[places]), len(hashes) - 1)
                same = hashes[nearest] == found[places]
                places = places[same]
                largest[places] = np.maximum(largest[places], weights[nearest[same]])
            yield from np.maximum.reduceat(largest, np.cumsum([0, *map(len, ended[:-1])])).tolist()


class Classifier:
    """Weights of letter sequences, and the logistic model of a text's marked words."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], model: list[float] | None = None):
        self.restorer, self.weights, self.model = restorer, weights, model
        # Does not refer back to the classifier, so the words are freed with it when a task ends.
        self.known = Remembered(_Marks(restorer, weights), most=250_000)

    def __getstate__(self) -> tuple:
        return self.restorer, self.weights, self.model

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def features(self, words: set[str]) -> list[float]:
        marks = sorted(filter(None, map(self.known.__getitem__, words)), reverse=True)
        total, size = sum(marks), math.log1p(len(words))
        first, second, third = (marks + [0.0] * 3)[:3]
        return [1.0, math.log1p(len(marks)), size, math.log1p(total), first, second, third, min(total, 25.0),
                math.log((total + 1) / (len(words) + 50)), min(total, 25.0) * size / 10]

    def scores(self, texts: list[str | None]) -> list[float]:
        split = [distinct_words(t, self.restorer) for t in texts]
        self.known.learn(set().union(*split))
        sums = np.array([self.features(words) for words in split]) @ np.array(self.model)
        return (1 / (1 + np.exp(-np.clip(sums, -30, 30)))).tolist()


def _fit(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Logistic regression with a small penalty, on standardized features; returns weights for the raw ones."""
    mean, spread = features.mean(0), features.std(0) + 1e-9
    mean[0], spread[0] = 0.0, 1.0
    x, weights = (features - mean) / spread, np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (labels - p) - 0.5 * weights)
    raw = weights / spread
    raw[0] -= (raw * mean)[1:].sum()
    return raw.tolist()


def _weights(counts: list, totals: np.ndarray, without: int | None) -> dict[str, float]:
    """Log ratio of each sequence's share among words of toxic and other texts, leaving out one fold."""
    folds = [f for f in range(FOLDS) if f != without]
    toxic_words, other_words = totals[:, folds].sum(1) + 1
    weights = {}
    for sequence, toxic, other in counts:
        in_toxic, in_other = sum(toxic[f] for f in folds), sum(other[f] for f in folds)
        weight = math.log((in_toxic + 0.5) / toxic_words) - math.log((in_other + 1) / other_words)
        if in_toxic >= 3 and weight >= 1.5:
            weights[sequence] = weight
    return weights


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Classifier:
    """Learn from all texts (characters) and from at most MOST_LABELLED labelled ones, chosen by a hash of their id.

    ``labels`` has one row per id; null labels are ignored.  Without labels of
    both kinds every score is 0.
    """
    # The character model has a fixed number of entries.
    restorer = Restorer([tuple(r) for r in trigram_counts(docs, text_col).collect()])
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("labelled"), (F.col(label_col) == 1).alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(MOST_LABELLED))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [sorted({part for w in distinct_words(t, restorer) for part in WORDS.findall(restorer.restore_word(w))})
                 for t in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.list_(pa.string()))],
                                          names=["fold", "toxic", "words"])

    labelled = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))
    # Copies of a text would make its accidental words look typical.
    texts = stored(spark, map_rows(labelled.select(F.pmod(F.hash(text_col), F.lit(FOLDS)).alias("fold"), "toxic", text_col),
                                   split, "fold int, toxic boolean, words array<string>").dropDuplicates(["words"]),
                   "labelled-words")
    per_fold = lambda toxic: [F.count_if((F.col("toxic") == toxic) & (F.col("fold") == f)) for f in range(FOLDS)]
    names = [f"{kind}{f}" for kind in ("toxic", "other") for f in range(FOLDS)]
    by_word = texts.select("fold", "toxic", F.explode("words").alias("word")).groupBy("word").agg(
        *(c.alias(n) for c, n in zip(per_fold(True) + per_fold(False), names)))
    by_word = stored(spark, by_word, "labelled-word-counts")
    totals = np.array([x or 0 for x in by_word.agg(*(F.sum(n) for n in names)).first()], float).reshape(2, FOLDS)
    if not totals.sum(1).all():
        return Classifier(restorer, {}, None)

    ended = F.concat(F.lit("^"), "word", F.lit("$"))
    parts = F.array_distinct(F.flatten(F.transform(
        F.filter(F.array(*map(F.lit, range(SHORTEST, LARGEST + 1))), lambda n: n <= F.length(ended)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(ended) - n + 1), lambda i: F.substring(ended, i, n)))))
    in_toxic, in_other = (sum(F.col(f"{kind}{f}") for f in range(FOLDS)) for kind in ("toxic", "other"))
    weight = F.log((in_toxic + 0.5) / float(totals[0].sum())) - F.log((in_other + 0.5) / float(totals[1].sum()))
    found = (by_word.select(F.explode(parts).alias("sequence"), *names).groupBy("sequence")
             .agg(*(F.sum(n).alias(n) for n in names)).where((in_toxic >= 4) & (weight >= 2))
             .orderBy(F.desc(in_toxic * weight), "sequence").limit(MOST_SEQUENCES))
    counts = [(r[0], r[1:FOLDS + 1], r[FOLDS + 1:]) for r in found.collect()]
    by_fold = [Classifier(restorer, _weights(counts, totals, f)) for f in range(FOLDS)]

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [by_fold[fold].features(set(words)) for fold, words in zip(*(batch.column(i).to_pylist() for i in (0, 2)))]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)],
                                          names=["features", "toxic"])

    described = map_rows(texts, describe, "features array<double>, toxic boolean").collect()
    model = _fit(np.array([r["features"] for r in described]), np.array([r["toxic"] for r in described], float))
    return Classifier(restorer, _weights(counts, totals, None), model)


def score(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every text from 0 to 1: id, score; a null text counts as an empty one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        values = classifier.scores(texts) if classifier.model else [0.0] * len(texts)
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(values, pa.float64())],
                                          names=["id", "score"])

    return map_rows(docs.select(id_col, text_col), run, "id long, score double")


def keep_clean(docs: DataFrame, classifier: Classifier, toxic_from: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``toxic_from``."""
    place = docs.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not classifier.model:
            return batch
        scores = classifier.scores(batch.column(place).to_pylist())
        return batch.filter(pa.array([s < toxic_from for s in scores], pa.bool_()))

    return map_rows(docs, run, docs.schema)
