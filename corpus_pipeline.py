"""Turn raw documents into encoded training text.

Four stages, each over all that the one before kept: toxic documents go, of
near duplicates one stays, sources are mixed to target weights, and the texts
are encoded as pieces.  Each stage's result is written and read again, so a
lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm import merge_dropout, mixture, near_duplicates, toxicity
from sanitas.llm.common import stored
from sanitas.llm.queries import TOXIC_FROM, tokenizer_file, toxicity_classifier


# Columns that the stages add; no column of the documents should have one of these names.
ROW, COPY, POSITION = "_pipeline_row", "_pipeline_copy", "_pipeline_position"


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number of its own for every row, as ids may be missing or repeat."""
    if ROW in docs.columns:
        return docs
    return stored(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic, with a row key that is stored with them.

    Null and empty texts are scored like others; without labels all documents stay.
    """
    clean = toxicity.keep_clean(docs, toxicity_classifier(spark, docs, data_dir), TOXIC_FROM)
    return clean.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first row of each group of documents that share 80 % of their five-word shingles.

    Documents without words are no one's duplicates and stay.
    """
    docs = with_row_key(spark, docs)
    grouped = near_duplicates.group(spark, docs, ROW)
    repeats = stored(spark, grouped.where("id != component").select(F.col("id").alias(ROW)), "repeats")
    return docs.join(repeats, ROW, "anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, 0 to 3 times, in the order of the mix.

    The last one taken of a source is rounded.  Each copy has its number and its
    position.  Documents without words have nothing to take and go.
    """
    docs = with_row_key(spark, docs)
    pieces, _ = mixture.mix(spark, docs, ROW)
    copies = pieces.groupBy(F.col("id").alias(ROW), "size", F.col("repeat").alias(COPY)) \
                   .agg(F.sum("words").alias("words"), F.min("position").alias(POSITION)) \
                   .where("2 * words >= size").select(ROW, COPY, POSITION)
    return docs.join(stored(spark, copies, "copies"), ROW).select(*docs.columns, COPY, POSITION).orderBy(POSITION, ROW)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, with merge dropout that differs between the copies of a document, and their positions."""
    encoded = merge_dropout.encode(docs, tokenizer_file("piece_bpe_32k.model"), repeat_col=COPY, kept=(POSITION,))
    return encoded.withColumnsRenamed({"id": "doc_id", POSITION: "position"})


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"stage-{name}")
    return docs
