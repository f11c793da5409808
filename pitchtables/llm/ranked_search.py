"""Ranked search: the best documents for each item of a query set, by exact integer scores.

The items' terms are dealt to a few owners, rare terms first. A bundle of items visits one owner
after the other and carries its documents' scores so far; each owner adds what its terms
contribute. Once a document can't reach the best ones any more, whatever later owners add, it is
left behind, so that the bundle stays small when the common terms come.

Scale: documents lie in chunks, and a bundle travels for each chunk apart, so the postings of a
word that stands in every document are spread over all tasks. Only the items' terms are indexed.
Chunks hand on their best documents, never all scores.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtables.llm.byte_words import ALPHANUMERIC, LOWER, WordHasher, slices
from pitchtables.llm.common import text_bytes
from pitchtables.session import stored

#: Length normalisation in per cent, and eight thousandths of it in a term's saturation.
LENGTH_SHARE, SATURATION = 75, 8
#: No term adds more than this times its weight.
MOST = 1_000_000
OWNERS = 4
#: Items in one bundle, and documents in one chunk; they bound a task's scores to 32 MB.
BUNDLE_ITEMS, CHUNK_DOCS = 1024, 4096
#: Marks the row of a chunk that lists its documents instead of a term's.
ALL = -1
#: Stands for a null doc_id inside the index.
NO_ID = -(1 << 63)

INDEX = "chunk bigint, term int, n bigint, total bigint, docs array<bigint>, counts array<bigint>"
SCORES = "chunk bigint, ids array<bigint>, lengths array<bigint>, item array<int>, doc array<int>, score array<bigint>"


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _chunk(number: int, ids: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row with all documents, and one for each term; ``pairs`` are term * CHUNK_DOCS + document."""
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    terms, starts = np.unique(pairs // CHUNK_DOCS, return_index=True)
    bounds = np.concatenate([[0, len(ids)], len(ids) + np.append(starts[1:], len(pairs))[:len(terms)]])
    every = np.concatenate([lengths, counts])
    totals = np.add.reduceat(every, bounds[:-1]) if len(every) else np.zeros(len(bounds) - 1, np.int64)
    sizes = np.diff(bounds)
    sizes[0] = np.count_nonzero(lengths)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(sizes), number)), pa.array(np.append(ALL, terms), pa.int32()), pa.array(sizes), pa.array(totals),
         _lists(np.concatenate([ids, pairs % CHUNK_DOCS]), bounds), _lists(every, bounds)],
        names=["chunk", "term", "n", "total", "docs", "counts"])


def _index(vocabulary: np.ndarray):
    """Index the documents' terms that are in the sorted ``vocabulary`` of hashes, chunk by chunk."""
    def run(batches):
        hasher, task, made = WordHasher(ALPHANUMERIC, LOWER), TaskContext.get().partitionId(), 0
        parts, held = [], 0
        for batch in batches:
            for a, b in slices(batch.column(1)):
                for start in range(a, b, CHUNK_DOCS):
                    part = batch.slice(start, min(b - start, CHUNK_DOCS))
                    if held + part.num_rows > CHUNK_DOCS:
                        yield _chunk((task << 32) + made, *map(np.concatenate, zip(*parts)))
                        parts, held, made = [], 0, made + 1
                    words, bounds = hasher.words(part.column(1))
                    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                    own = np.flatnonzero(vocabulary[place] == words)
                    doc = np.searchsorted(bounds, own, "right") - 1 + held
                    pairs, counts = np.unique(place[own] * CHUNK_DOCS + doc, return_counts=True)
                    parts.append((np.asarray(part.column(0)), np.diff(bounds), pairs, counts))
                    held += part.num_rows
        if held:
            yield _chunk((task << 32) + made, *map(np.concatenate, zip(*parts)))
    return run


def contributions(weight: int, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to documents that hold it ``counts`` times."""
    return weight * ((1_000_000_000 * counts) // (1000 * counts + SATURATION * norms))


class Bundle:
    """Adds one owner's terms to the scores that a bundle of items carries through a chunk."""

    def __init__(self, wanted: dict[int, list[tuple[int, int]]], weights: np.ndarray, rest: np.ndarray,
                 items: int, top: int, documents: int, terms: int):
        self.wanted = wanted            # term -> items that hold it, and how often
        self.weights = weights
        self.rest = rest                # most that later owners can add to each item
        self.items, self.top = items, top
        self.documents, self.terms = documents, terms

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * self.documents) // self.terms

    def visit(self, carried: pa.Table, own: pa.Table) -> pa.Table:
        ids = carried.column("ids").combine_chunks().flatten()
        lengths = np.asarray(carried.column("lengths").combine_chunks().flatten())
        item, doc, score = (np.asarray(carried.column(c).combine_chunks().flatten()) for c in ("item", "doc", "score"))
        scores = np.zeros((self.items, len(lengths)), np.int64)
        scores[item, doc] = score
        norms = self.norms(lengths)
        docs, counts = own.column("docs").combine_chunks(), own.column("counts").combine_chunks()
        for i, term in enumerate(own.column("term").to_pylist()):
            holders = np.asarray(docs[i].values)
            added = contributions(int(self.weights[term]), np.asarray(counts[i].values), norms[holders])
            for owner, times in self.wanted[term]:
                scores[owner, holders] += times * added
        # A document stays while it may still be among the best of this chunk.
        bar = np.zeros(self.items, np.int64)
        if len(lengths) > self.top:
            bar = np.partition(scores, -self.top, axis=1)[:, -self.top]
        item, doc = np.nonzero((scores > 0) & (scores + self.rest[:, None] >= bar[:, None]))
        return pa.table({"chunk": carried.column("chunk"), "ids": _lists(ids, [0, len(ids)]),
                         "lengths": _lists(lengths, [0, len(lengths)]),
                         "item": pa.array([item], pa.list_(pa.int32())), "doc": pa.array([doc], pa.list_(pa.int32())),
                         "score": pa.array([scores[item, doc]], pa.list_(pa.int64()))})


def _visitor(bundle: Bundle):
    return lambda carried, own: bundle.visit(carried, own)


def _bundle_scores(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``item, doc_id, score``: at least the best documents of each text, numbered as in the list."""
    hasher = WordHasher(ALPHANUMERIC, LOWER)
    words, bounds = hasher.words(pa.array([t.encode() for t in texts], pa.binary()))
    vocabulary, term = np.unique(words, return_inverse=True)
    empty = docs.sparkSession.createDataFrame([], "item int, doc_id bigint, score bigint")
    if not len(vocabulary):
        return empty
    index = stored(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), text_bytes().alias("text"))
                   .mapInArrow(_index(vocabulary), INDEX), "search-index")
    # One row for each of the items' terms.
    totals = {r.term: (r.n, r.total) for r in
              index.groupBy("term").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()}
    documents, terms = totals.pop(ALL, (0, 0))
    if not totals:
        return empty
    held = np.array([totals.get(t, (0, 0))[0] for t in range(len(vocabulary))])
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    item = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, times = np.unique(term.ravel() * len(texts) + item, return_counts=True)

    # Rare terms go to the first owner; all owners hold about equally many postings.
    order = np.argsort(held, kind="stable")
    owner = np.empty(len(held), np.int64)
    owner[order] = np.minimum(np.cumsum(held[order]) * OWNERS // max(1, held.sum()), OWNERS - 1)
    bundle = index.where(F.col("term") == ALL).select(
        "chunk", F.col("docs").alias("ids"), F.col("counts").alias("lengths"),
        *(F.array().cast(f"array<{t}>").alias(c) for c, t in (("item", "int"), ("doc", "int"), ("score", "bigint"))))
    for stage in range(OWNERS):
        wanted: dict[int, list[tuple[int, int]]] = {}
        rest = np.zeros(len(texts), np.int64)
        for pair, n in zip(pairs.tolist(), times.tolist()):
            t, i = divmod(pair, len(texts))
            if owner[t] == stage:
                wanted.setdefault(t, []).append((i, n))
            elif owner[t] > stage:
                rest[i] += n * weights[t] * MOST
        visit = _visitor(Bundle(wanted, weights, rest, len(texts), top, documents, terms))
        own = index.where(F.col("term").isin(list(wanted))) if wanted else index.where(F.lit(False))
        bundle = bundle.groupBy("chunk").cogroup(own.groupBy("chunk")).applyInArrow(visit, SCORES)
    found = F.arrays_zip("item", "doc", "score")
    return (bundle.select("ids", F.explode(found).alias("f"))
            .select("f.item", F.get("ids", F.col("f.doc")).alias("doc_id"), "f.score"))


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    Takes documents as ``doc_id, text`` and the query set as ``item_id, text``; other columns are
    ignored. Terms are runs of ASCII letters, digits and all other characters beyond ASCII, with
    A-Z lower-cased. A null text has no terms and finds nothing or isn't found. Documents with a
    score of 0 are left out; equal scores go by ascending doc_id, a null one first. Repeated
    documents rank as often as they occur. Repeated items count once, and different texts under
    one item_id are items of their own. An empty table on either side gives no rows.
    """
    queries = items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    found = None
    while bundle := list(islice(queries, BUNDLE_ITEMS)):    # the query set passes in blocks
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(bundle)], "item int, item_id bigint")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        scores = (_bundle_scores(docs, [r.text or "" for r in bundle], top)
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                  .join(F.broadcast(names), "item")
                  .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
        found = scores if found is None else found.union(scores)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return found
