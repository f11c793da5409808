"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

A text's terms are its trigrams of character classes (how words, capitals, digits and
punctuation follow each other) and how much its words repeat; they tell prose from debris in
any language. TF-IDF weights and a truncated singular value decomposition, fitted on
labelled texts, turn the terms into short vectors. The labelled vectors are broadcast, every
document is compared with all of them in blocks of matrix products, and its nearest
neighbours vote by similarity.

The model comes from at most ``max_labelled`` labelled rows, so what is collected and
broadcast is bounded; every document is scored in the scan's own tasks, without a shuffle.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.common import training_row

#: Labelled rows that the model is fitted on, at most (the lowest by a hash of the id).
MAX_LABELLED = 4096
DIMENSIONS = 24
NEIGHBOURS = 15
#: Votes weigh similarity to this power, so that near neighbours outvote far ones.
SHARPNESS = 16
#: Documents scored in one matrix product.
BLOCK = 512

#: Characters that tell kinds of text apart; letters by case, digits, other bytes of UTF-8.
CLASSES = {" \t": 0, "\n\r": 1, "abcdefghijklmnopqrstuvwxyz": 2, "ABCDEFGHIJKLMNOPQRSTUVWXYZ": 3,
           "0123456789": 4, ".": 5, ",;:": 6, "!?": 7, "|": 8, "#": 9, "$%&*": 10, "\"'()[]{}": 11,
           "-_/\\": 12, "<>=+": 13, "@^~`": 14}
CLASS_OF = bytes(next((k for chars, k in CLASSES.items() if chr(b) in chars), 15) for b in range(256))
TRIGRAMS = 16 ** 3
#: Further terms: words that repeat the one before, and words already seen in the text, by tenths.
REPEATS = 22
TERMS = TRIGRAMS + REPEATS


def term_counts(text: str) -> np.ndarray:
    """Counts of a text's terms."""
    raw = np.frombuffer(text.encode().translate(CLASS_OF), np.uint8).astype(np.int16)
    counts = np.zeros(TERMS, np.float32)
    if len(raw) > 2:
        counts[:TRIGRAMS] = np.bincount(raw[:-2] * 256 + raw[1:-1] * 16 + raw[2:], minlength=TRIGRAMS)
    words = text.split()
    if len(words) > 1:
        again = sum(map(eq, words, words[1:])) / (len(words) - 1)
        known = 1 - len(set(words)) / len(words)
        # Weighted like a common trigram, so that a text's repetition matters at any length.
        counts[TRIGRAMS + round(10 * again)] = len(words)
        counts[TRIGRAMS + 11 + round(10 * known)] = len(words)
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(texts: list[str], labels: np.ndarray, dimensions: int = DIMENSIONS) -> dict:
    """Fit the projection on labelled texts and keep their vectors."""
    counts = np.stack([term_counts(t) for t in texts]) if len(texts) else np.zeros((1, TERMS), np.float32)
    labels = np.asarray(labels, np.float32) if len(texts) else np.zeros(1, np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weights = _unit(np.log1p(counts) * idf)
    # Truncated SVD by subspace iteration: the terms' leading right singular vectors.
    basis = np.random.default_rng(7).standard_normal((TERMS, min(dimensions, len(counts)))).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(weights.T @ (weights @ basis))
    return {"project": (idf[:, None], basis.astype(np.float32)), "labels": labels,
            "vectors": _unit(weights @ basis).astype(np.float32)}


def score(model: dict, texts: list[str], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of the votes for label 1, from 0 to 1; a text without terms gets the labels' mean."""
    idf, basis = model["project"]
    out, k = [], min(neighbours, len(model["labels"]))
    for i in range(0, len(texts), BLOCK):
        counts = np.stack([term_counts(t) for t in texts[i:i + BLOCK]])
        near = _unit(_unit(np.log1p(counts) * idf[:, 0]) @ basis) @ model["vectors"].T
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(near, top, 1), 1e-3, None).astype(np.float64) ** SHARPNESS
        shares = (votes * model["labels"][top]).sum(1) / votes.sum(1)
        out.append(np.where(counts.any(1), shares, model["labels"].mean()))
    return np.concatenate(out) if out else np.empty(0)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> dict:
    """Fit on labelled documents outside the held-out fold.

    ``docs`` has ``doc_id, text`` and ``labels`` ``doc_id, quality``; rows without a label are
    left out, and when there is none at all every score is 0. Only the texts of the chosen
    rows are collected, at most ``max_labelled``.
    """
    chosen = (labels.filter(F.col("quality").isNotNull() & training_row())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return fit(rows["text"].tolist(), rows["quality"].to_numpy())


def scorer(docs: DataFrame, model: dict) -> Column:
    """The score of the ``text`` column under a model of :func:`train`; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(text: pd.Series) -> pd.Series:
        return pd.Series(score(shared.value, text.tolist())).astype("float64")

    return quality.asNondeterministic()(F.coalesce("text", F.lit("")))
