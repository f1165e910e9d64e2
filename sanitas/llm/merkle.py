"""Fingerprint documents as a Merkle tree: sections, their paragraphs, and runs of words as leaves.

A fingerprint is the root's digest, a colon, and the leaf digests in order, six
hex digits each, ``;`` between paragraphs and ``/`` between sections.  Equal
roots mean equal texts.  Otherwise comparing sections first, then the
paragraphs of differing sections, then their leaves, finds where two texts
differ without the texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import SLICE_ROWS, map_rows

SECTION = regex.compile(r"\n\s*\n")
# Up to six words of one sentence, with what stands around them; a very long word is cut.
LEAF = regex.compile(r"(?:[^\s.!?]{1,200}+\s*+){1,6}+[\s.!?]*+|[\s.!?]++")
WIDTH = 6


def _node(kind: bytes, children: list[bytes]) -> bytes:
    return hashlib.blake2b(kind + b"".join(children), digest_size=16).digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty."""
    sections, shown = [], []
    for section in SECTION.split(text or ""):
        paragraphs, shown_paragraphs = [], []
        for paragraph in section.split("\n"):
            leaves = [xxhash.xxh3_128_digest(leaf.encode("utf-8", "surrogatepass")) for leaf in LEAF.findall(paragraph)]
            paragraphs.append(_node(b"p", leaves))
            shown_paragraphs.append("".join([leaf.hex()[:WIDTH] for leaf in leaves]))
        sections.append(_node(b"s", paragraphs))
        shown.append(";".join(shown_paragraphs))
    # Blank lines between sections may differ in length; the root must tell them apart.
    blanks = [m.encode() for m in SECTION.findall(text or "")]
    return f"{_node(b'r', sections + blanks).hex()}:{'/'.join(shown)}"


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i:i + WIDTH] for i in range(0, len(paragraph), WIDTH)]


def _rest(ours: Counter, theirs: Counter) -> tuple[Counter, Counter, Counter]:
    common = ours & theirs
    return common, ours - common, theirs - common


def likeness(a: str, b: str) -> float:
    """Share of the leaves that two fingerprints have in common, 0 to 1; 1 only for equal roots."""
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition(":"), b.partition(":")
    if root_a == root_b:
        return 1.0
    both, rest_a, rest_b = _rest(*(Counter(t.replace("/", ";").split(";")) for t in (tree_a, tree_b)))
    same = sum(len(p) * n for p, n in both.items()) // WIDTH
    left = [Counter(leaf for p, n in rest.items() for _ in range(n) for leaf in _leaves(p)) for rest in (rest_a, rest_b)]
    total = 2 * same + left[0].total() + left[1].total()
    return min(2 * (same + (left[0] & left[1]).total()) / total, 1 - 1e-9) if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of ``a``, from 0, that ``b`` does not have at the same place."""
    ours, theirs = (f.partition(":")[2].split("/") for f in (a, b))
    changes = []
    for i, section in enumerate(ours):
        other = theirs[i] if i < len(theirs) else None
        if section != other:
            others = other.split(";") if other is not None else []
            changes += [(i, j) for j, p in enumerate(section.split(";")) if j >= len(others) or p != others[j]]
    return changes


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and fingerprint of every row; a null text counts as an empty one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array([fingerprint(t) for t in batch.column(1).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), values], names=["id", "fingerprint"])

    return map_rows(docs.select(id_col, text_col), run, "id long, fingerprint string")


def map_neighbours(spark: SparkSession, docs: DataFrame, fn: Callable[[list[tuple]], pa.RecordBatch], schema: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``fn`` to lists of (id, text, next id, next text), in descending id order; the last is followed by the first.

    Texts move once: they are dealt into ranges of ids, and each range also gets
    the first document of the next one.  Null ids are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    # The bounds are distinct, also where all rows share an id or there are none.
    bounds = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranges = Bucketizer(splits=bounds, inputCol="value", outputCol="range")
    ranged = ranges.transform(rows.withColumn("value", F.col("id").cast("double"))).drop("value")
    # One id per range reaches the driver.
    firsts = sorted(ranged.groupBy("range").agg(F.max("id").alias("first")).collect())
    follows = [(firsts[i - 1]["first"], float(r["range"])) for i, r in enumerate(firsts)]
    heads = spark.createDataFrame(follows, "head long, also double")
    dealt = (ranged.join(F.broadcast(heads), F.col("id") == F.col("head"), "left")
             .select("id", "text", F.explode(F.array_compact(F.array(
                 F.struct(F.col("range"), F.lit(False).alias("ahead")),
                 F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("range"), F.lit(True).alias("ahead"))))))
                     .alias("to")).select("to.*", "id", "text")
             .repartition(parts, "range").sortWithinPartitions("range", "ahead", F.desc("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ready = None, []
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                for row in zip(*(c.to_pylist() for c in batch.slice(begin, SLICE_ROWS).columns)):
                    if last and last[0] == row[0] and not last[1]:
                        ready.append((*last[2:], *row[2:]))
                    last = row
                if ready:
                    yield fn(ready)
                    ready = []

    return dealt.mapInArrow(run, schema)
