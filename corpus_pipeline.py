"""Turn a table of documents into training data, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)``: it works on all documents that its
predecessor kept, and returns those that stay with all their columns; the last one returns
the encoded texts. ``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
Every row is a document of its own, also where its ``doc_id`` is null or stands in other rows too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.llm import decontamination, exact_dedup, near_dedup, piece_bpe, quality
from pitchtables.llm.queries import KEEP_QUALITY, piece_model
from pitchtables.session import stored


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], best: Column) -> DataFrame:
    """One row of each group of alike texts, all columns kept.

    ``groups`` takes rows with unique ``doc_id`` and returns ``doc_id, same``, where ``same`` is
    equal within a group; the row with the largest ``best`` stays. Ids of documents may be null
    or repeated, so rows are told apart by a number of their own.
    """
    number = "row"
    while number in map(str.lower, docs.columns):   # the documents' own columns stay as they are
        number += "_"
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    found = stored(groups(rows.select(F.col(number).alias("doc_id"), "text"))
                   .select(F.col("doc_id").alias(number), "same"), "document-groups")
    stay = (found.join(rows.select(number, best.alias("best")), number)
            .groupBy("same").agg(F.max(F.struct("best", number)).alias("top")).select(f"top.{number}"))
    gone = stored(found.select(number).join(stay, number, "left_anti"), "dropped-documents")
    return rows.join(gone, number, "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.scorer(docs, model) >= KEEP_QUALITY)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return _one_of_each(docs, lambda rows: exact_dedup.exact_duplicates(rows).withColumnRenamed("keep_id", "same"),
                        best=F.col("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 80 % common five-word shingles."""
    return _one_of_each(docs, lambda rows: near_dedup.near_duplicates(rows, words=5, similarity=0.8)
                        .withColumnRenamed("component_id", "same"), best=F.bitwise_not("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every remaining text: ``doc_id, n_tokens, ids``."""
    coded = piece_bpe.encode_decode(docs, piece_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
