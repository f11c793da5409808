"""Exact duplicates by an exchange of compressed fingerprints.

Each partition hashes its texts and sends every owner (an equal slice of the
fingerprint range) its distinct 48-bit fingerprints, sorted and Golomb-coded.
The owners answer with one bit per fingerprint: seen in another block or not.
Only documents with a repeated fingerprint are suspects, and only the suspects'
texts are shuffled, to be grouped by their bytes.

Scale: the exchange costs about four bytes a document. A text that fills a third
of the table is one fingerprint per block at the owner and one partly aggregated
row per task in the byte comparison, so no task receives its copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.common import few_rows, shuffle_partitions, text_bytes
from pitchtables.session import stored

FINGERPRINT_BITS = 48
#: Documents in one block of the exchange; bounds a task's memory to a few MB.
BLOCK_ROWS = 65_536

BLOCK_SCHEMA = ("block string, owner int, n int, codes binary, "
                "doc_ids array<bigint>, digests array<binary>")


def golomb_encode(values: np.ndarray) -> bytes:
    """Rice-code a sorted array of distinct integers: gaps as unary quotients, then remainders."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    shift = max(0, int(np.log2(max(1.0, gaps[1:].mean() if len(gaps) > 1 else 1.0))))
    quotients = gaps >> shift
    quotients[0], first = 0, gaps[0]  # the first value is written whole
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift)) & 1
    return (int(first).to_bytes(8, "little") + bytes([shift]) + len(unary).to_bytes(4, "little")
            + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes())


def golomb_decode(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`golomb_encode` wrote."""
    first, shift, bits = int.from_bytes(data[:8], "little"), data[8], int.from_bytes(data[9:13], "little")
    raw = np.frombuffer(data, np.uint8, offset=13)
    cut = (bits + 7) // 8
    quotients = np.diff(np.flatnonzero(np.unpackbits(raw[:cut], count=bits)), prepend=-1) - 1
    rest = np.unpackbits(raw[cut:], count=n * shift).reshape(n, shift).astype(np.int64)
    gaps = (quotients << shift) + rest @ (1 << np.arange(shift, dtype=np.int64))
    gaps[0] = first
    return np.cumsum(gaps)


def fingerprints(digests: list[bytes]) -> np.ndarray:
    """The leading 48 bits of each digest."""
    raw = np.frombuffer(b"".join(digests), np.uint8).reshape(len(digests), -1)[:, :6]
    return raw.astype(np.int64) @ (1 << np.arange(40, -1, -8, dtype=np.int64))


def _blocks(owners: int):
    schema = pa.schema([("block", pa.string()), ("owner", pa.int32()), ("n", pa.int32()),
                        ("codes", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("digests", pa.list_(pa.binary()))])
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def block(name: str, ids: list, digests: list[bytes]) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=digests.__getitem__)
        ids, digests = [ids[i] for i in order], [digests[i] for i in order]
        marks = fingerprints(digests)
        owner = marks // width
        cuts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist() + [len(ids)]
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            own = np.unique(marks[a:b])
            rows.append((name, int(owner[a]), len(own), golomb_encode(own), ids[a:b], digests[a:b]))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches):
        task, count, ids, digests = TaskContext.get().partitionId(), 0, [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests += [hashlib.sha256(t.as_py().lower()).digest() for t in batch.column(1)]
            if len(ids) >= BLOCK_ROWS:
                yield block(f"{task}-{count}", ids, digests)
                count, ids, digests = count + 1, [], []
        if ids:
            yield block(f"{task}-{count}", ids, digests)
    return run


def _answer(table: pa.Table) -> pa.Table:
    """An owner's answer to every block: the fingerprints that other blocks sent as well."""
    counts = table.column("n").to_pylist()
    values = np.concatenate([golomb_decode(c.as_py(), n) for c, n in zip(table.column("codes"), counts)])
    _, inverse, seen = np.unique(values, return_inverse=True, return_counts=True)
    repeated = seen[inverse] > 1
    cuts = np.cumsum(counts)[:-1]
    return pa.table({"block": table.column("block"), "owner": table.column("owner"),
                     "bitmap": pa.array([np.packbits(x).tobytes() for x in np.split(repeated, cuts)],
                                        pa.binary())})


def _unpack(batches):
    """One row per document: its digest and whether its fingerprint repeats anywhere."""
    for batch in batches:
        for n, bitmap, ids, digests in zip(*(batch.column(i).to_pylist() for i in range(4))):
            _, inverse, here = np.unique(fingerprints(digests), return_inverse=True, return_counts=True)
            repeated = (np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n) > 0) | (here > 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(repeated[inverse])],
                names=["doc_id", "digest", "suspect"])


def _lower(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([t.as_py().lower() for t in batch.column(1)], pa.binary())],
            names=["doc_id", "body"])


def duplicate_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, suspect`` for every row: the SHA-256 of its text without ASCII case,
    and whether another row has the same fingerprint."""
    owners = shuffle_partitions(docs)
    blocks = stored(docs.select("doc_id", text_bytes().alias("text"))
                    .mapInArrow(_blocks(owners), BLOCK_SCHEMA), "fingerprint-blocks")
    bitmaps = (blocks.select("block", "owner", "n", "codes").groupBy("owner")
               .applyInArrow(_answer, "block string, owner int, bitmap binary"))
    return stored(blocks.join(bitmaps, ["block", "owner"])
                  .select("n", "bitmap", "doc_ids", "digests")
                  .mapInArrow(_unpack, "doc_id bigint, digest binary, suspect boolean"),
                  "fingerprint-suspects")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts, one row per input row.

    Takes ``doc_id, text`` (other columns are ignored). Texts are equal when identical after
    lower-casing A-Z; a null text is an empty one, and empty texts form a group like any other.

    Returns ``doc_id, digest`` (SHA-256 of the lower-cased text), ``keep_id`` (the largest
    doc_id of the group, null only if all are), ``group_size`` (rows) and ``kept``. Rows
    repeated with the same id and text count towards the size and are kept or dropped alike.
    An empty table gives an empty result.
    """
    marks = duplicate_fingerprints(docs)
    suspects = few_rows(docs, marks.filter("suspect")).select("doc_id", text_bytes().alias("text"))
    groups = (suspects.mapInArrow(_lower, "doc_id bigint, body binary")
              .groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size"))
    alone = F.col("group_size").isNull()
    return (marks.join(groups, "digest", "left")
            .select("doc_id", "digest",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
