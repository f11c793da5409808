"""Near duplicates: circulant MinHash, banding and exact Jaccard verification.

One permutation places a text's shingles on a ring, a second one numbers the ring's places;
signature coordinate ``k`` is the lowest number among the shingles' places moved on by
``k``. So two permutations give all coordinates, and a shingle's share of the signature is
one contiguous slice.

Texts with equal shingle sets are one node. Nodes that agree in a band of the signature
meet in a bucket, but never as all pairs. Each bucket's most central member is compared with
the others first, which connects a text with all its copies; both sides of a link take the
label of the more central one. Then some further leaders of each bucket, and last all its
members, are compared with those of other labels. Equal labels are connected already, so that
finds every link that matters to the groups.

Many texts with a long passage in common meet in buckets without being alike. Parity bits of
the shingle sets tell them apart: two sets differ in at least as many shingles as their bits
do, so pairs whose bits differ too much are left out inside the join, without loss.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.byte_words import LOWER, NOT_SPACE, WordHasher, slices
from pitchtables.llm.common import few_rows, mix64, text_bytes
from pitchtables.operators.graph import components
from pitchtables.session import stored

#: At a similarity of 0.8 a pair shares none of the 32 bands less than once in ten million.
BANDS, ROWS = 32, 4
RING_BITS = 20
#: About how many members of a bucket lead it in the second pass.
LEADERS = 64
#: 64-bit words of parity bits for each shingle set.
PARITY = [f"p{i}" for i in range(16)]
#: Shingles whose slices are gathered at a time.
CHUNK = 8192


class Shingler:
    """Hashed shingle sets of texts."""

    def __init__(self, words: int):
        self.words, self.hasher = words, WordHasher(NOT_SPACE, LOWER)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Sorted distinct 64-bit shingle hashes of each text of a binary column."""
        hashes, bounds = self.hasher.words(texts)
        return [self._set(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _set(self, words: np.ndarray) -> np.ndarray:
        size = min(self.words, len(words))
        if not size:
            return words
        value = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            value = mix64(value + words[i:len(words) - size + 1 + i])
        return np.unique(value)


def ring(bits: int = RING_BITS) -> np.ndarray:
    """The second permutation, continued past its end, as overlapping slices."""
    numbers = np.argsort(mix64(np.arange(1 << bits) + (1 << 40))).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.append(numbers, numbers[:BANDS * ROWS]), BANDS * ROWS)


def signature(shingles: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """All coordinates of a set's signature."""
    places = (mix64(shingles ^ np.uint64(0x5DEECE66D)) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    return np.min([slices[places[i:i + CHUNK]].min(axis=0) for i in range(0, len(places), CHUNK)], axis=0)


def bands(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band; equal for two texts if they agree in all its rows."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    value = np.tile(mix64(np.arange(BANDS) + 1), (len(signatures), 1))
    for row in range(ROWS):
        value = mix64(value + parts[:, :, row])
    return value.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of the set's shingles falls on it."""
    size = 64 * len(PARITY)
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=12).digest() if len(shingles) else b""


def _marks(words: int):
    def run(batches):
        shingler, numbers = Shingler(words), ring()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                sets = shingler.sets(part.column(1))
                found = np.zeros((len(sets), BANDS * ROWS), np.int32)
                for k, s in enumerate(sets):
                    if len(s):
                        found[k] = signature(s, numbers)
                keys = bands(found).ravel()
                odd = np.array([parity(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_node(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys),
                     *(pa.array(column) for column in odd.T)],
                    names=["doc_id", "n_shingles", "node", "bands", *PARITY])
    return run


def _contents(words: int):
    def run(batches):
        shingler = Shingler(words)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                sets = shingler.sets(batch.column(0).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "content"])
    return run


def _verify(similarity: float):
    def alike(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return shared >= similarity * (len(both) - shared) - 1e-9

    def run(batches):
        for batch in batches:
            keep = [alike(a.as_py(), b.as_py()) for a, b in zip(batch.column("ca"), batch.column("cb"))]
            yield batch.drop_columns(["ca", "cb"]).filter(pa.array(keep, pa.bool_()))
    return run


def _alike(heads: DataFrame, members: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of alike nodes with other labels in one bucket, one of them in ``heads``."""
    apart = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY), F.lit(0))
    most = (1 - similarity) / (1 + similarity) * (F.col("a.n") + F.col("b.n")) + 1e-9
    first, second = (F.struct(F.col(f"{x}.node").alias("node"), F.col(f"{x}.label").alias("label")) for x in "ab")
    pairs = (heads.alias("a")
             .join(members.alias("b"), (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.label") != F.col("b.label")) & (apart <= most)
                   & (F.least("a.n", "b.n") >= similarity * F.greatest("a.n", "b.n") - 1e-9))
             .select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y"))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                     F.col("x.label").alias("la"), F.col("y.label").alias("lb")).distinct())
    return stored(pairs.join(contents.select(F.col("node").alias("a"), F.col("content").alias("ca")), "a")
                  .join(contents.select(F.col("node").alias("b"), F.col("content").alias("cb")), "b")
                  .select("a", "b", "la", "lb", "ca", "cb")
                  .mapInArrow(_verify(similarity), "a binary, b binary, la binary, lb binary"), "near-links")


def _links(members: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Connect the members of all buckets: ``node, component`` of every node that has a link."""
    # The more and the larger a node's buckets, the more central it is, and the higher its label.
    label = F.concat(F.unhex(F.lpad(F.hex(F.sum("size")), 16, "0")), "node")
    members = members.join(members.groupBy("node").agg(label.alias("label")), "node")
    members = stored(members.join(members.groupBy("bucket").agg(F.max("label").alias("lead")), "bucket"), "near-buckets")
    # The hash is the same in all buckets, so that a large group has the same few leaders everywhere.
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30)
    links = None
    for leads in (F.col("lead").endswith(F.col("node")), share * F.col("size") < LEADERS):
        found = _alike(members.where(leads), members, contents, similarity)
        links = found if links is None else links.union(found)
        higher = (found.select(F.col("a").alias("node"), F.col("lb").alias("other"))
                  .union(found.select("b", "la")).groupBy("node").agg(F.max("other").alias("other")))
        rest = members.join(higher, "node", "left").withColumn("label", F.greatest("label", "other")).drop("other")
        # Buckets that hold a single label are done.
        open_ = (rest.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                 .where("low <> high").select("bucket"))
        members = stored(rest.join(open_, "bucket"), "near-buckets")
    return components(links.union(_alike(members, members, contents, similarity)))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of texts linked by shingle sets of at least the given Jaccard similarity.

    Takes ``doc_id, text`` (other columns are ignored). Words are what stands between ASCII
    white space, A-Z lower-cased; a text with fewer than ``words`` words is one shingle, a text
    without words (null or empty) has none and is linked with nothing.

    Returns ``doc_id, n_shingles, component_id`` (the smallest doc_id that links lead to) and
    ``kept`` (that doc_id itself) for every input row. Repeated rows are equal texts. An empty
    table gives an empty result.
    """
    marks = stored(docs.select("doc_id", text_bytes().alias("text"))
                   .mapInArrow(_marks(words), "doc_id bigint, n_shingles bigint, node binary, bands array<bigint>, "
                               + ", ".join(f"{p} bigint" for p in PARITY)),
                   "near-marks")
    nodes = (marks.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
                  *(F.first(p).alias(p) for p in PARITY)))
    nodes = stored(nodes, "near-nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "near-members")
    wanted = stored(nodes.drop("bands").join(members.select("node").distinct(), "node", "left_semi"), "near-wanted")
    texts = few_rows(docs, wanted.select(F.col("first").alias("doc_id")))
    contents = stored(texts.select(text_bytes().alias("text")).mapInArrow(_contents(words), "node binary, content binary")
                      .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "near-contents")
    groups = _links(members.join(wanted.drop("first"), "node"), contents, similarity)
    labels = (nodes.select("node", "first").join(groups, "node", "left")
              .select("node", "first", F.coalesce("component", "node").alias("component")))
    lowest = labels.groupBy("component").agg(F.min("first").alias("lowest"))
    named = labels.join(lowest, "component").select("node", "lowest")
    return (marks.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
