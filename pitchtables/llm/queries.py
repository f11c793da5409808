"""Ready-made corpus queries: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)`` and reads the Parquet tables there.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtables.llm import (decontamination, exact_dedup, language_model, near_dedup, packing,
                             personal_data, piece_bpe, quality, ranked_search, repeated_passages, toxicity,
                             vector_codes)
from pitchtables.llm.common import training_row
from pitchtables.session import checkpoint_root

#: Quality score from which a document is kept.
KEEP_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.scorer(docs, model).alias("score"))
    return scored.select("doc_id", (~training_row()).alias("held_out"), "score",
                         (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    groups = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    coded = piece_bpe.encode_decode(_table(spark, data_dir, "documents"), piece_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with its nearest labelled examples."""
    docs = _table(spark, data_dir, "documents")
    index = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return toxicity.toxicity(docs, index).select(
        "doc_id", (~training_row()).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2, similarity=0.8)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(places(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        places(F.concat("base", "added")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' piece ids, packed into rows of equal length."""
    return packing.packed_rows(_table(spark, data_dir, "documents"), piece_model())


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, next to a plain word-share score."""
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), training_row(fold=1))
    return scored.select("doc_id", (~training_row(fold=1)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, with the error summed over its label."""
    coded, codebooks = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=10)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that stand earlier already."""
    kept = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
