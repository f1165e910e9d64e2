"""Named queries: each applies one corpus operator to a whole stored table."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm import (filter_audit, hosts, licenses, merge_dropout, merkle, mixture, near_duplicates, records,
                         token_alignment, topk, toxicity, word_table, wordpiece)
from sanitas.llm.common import table

# Sites to keep out or to keep, whatever their reputation: (verdict, host/path).
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan(spark, table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, with its source's target."""
    _, documents = mixture.mix(spark, table(spark, data_dir, "documents"))
    return documents.withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by site rules, else by its host's reputation.

    The quality label that shares a page's id is the outcome of reviewing it.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    reviewed = pages.join(labels, F.col("page_id") == F.col("doc_id"), "left")
    return hosts.judge(spark, reviewed, SITE_RULES).withColumnRenamed("id", "page_id")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    counts = wordpiece.count_pieces(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumnRenamed("id", "doc_id")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's token ids stand in the binary record files, with their checksum."""
    encoded = records.encoded_documents(spark, table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.withColumnRenamed("id", "doc_id")


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under merge dropout, and whether they decode to its text."""
    encoded = merge_dropout.encode(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(F.col("id").alias("doc_id"), F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half is taken from the next document.

    They show how the likeness of fingerprints follows the texts: near_edited
    compares a document with its edited version, near_next with the next one.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(pairs: list[tuple]) -> pa.RecordBatch:
        rows, held = [], (None, None)
        for doc, text, _, next_text in pairs:
            text, next_text = text or "", next_text or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + next_text[:half]
            own = held[1] if held[0] is text else merkle.fingerprint(text)
            held = next_text, merkle.fingerprint(next_text)
            changed = merkle.fingerprint(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
            rows.append((doc, len(text), digest, own, changed, merkle.likeness(own, changed),
                         merkle.likeness(own, held[1])))
        return pa.RecordBatch.from_pylist([dict(zip(types.names, r)) for r in rows], types)

    types = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind])
                       for name, kind in map(str.split, schema.split(", "))])
    return merkle.map_neighbours(spark, table(spark, data_dir, "documents"), run, schema)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return topk.best_matches(spark, vectors.where("vec_id % 20 = 0"), vectors)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each is kept."""
    grouped = near_duplicates.group(spark, table(spark, data_dir, "documents"), words=3, percent=85)
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                          (F.col("id") == F.col("component")).alias("kept"))


TOXIC_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by their id, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Classifier:
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(spark, docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score(docs, toxicity_classifier(spark, docs, data_dir))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can be applied."""
    labels = table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"),
                                                     (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(spark, filter_audit.corpus_failures(table(spark, data_dir, "documents"), labels))


def word_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and checksums of every document's token ids, and of the text that they decode to."""
    decoded = word_table.encode(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), decoded=True)
    return decoded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def token_alignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in every document."""
    aligned = token_alignment.align(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("id", "doc_id")
