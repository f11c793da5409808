"""Pack encoded texts into rows of equal length for training.

Texts longer than a row are split without loss; the pieces are placed from the longest
down, each into the row with the least room that still fits it, which a segment tree over
the rows' free capacities finds in a few steps. Every task packs its own documents in
blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.llm.piece_bpe import BATCH_BYTES, Encoder, load_model

ROW_IDS = 2048
#: Ids packed at a time; bounds a task's memory.
BLOCK_IDS = 4_000_000


class Capacities:
    """Open rows by free capacity, in a segment tree of counts."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least capacity of at least ``need``, and that capacity."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def pack(lengths: list[int], row: int = ROW_IDS) -> list[list[tuple[int, int, int]]]:
    """Rows of ``(text, start, length)`` pieces that hold every id of every text once."""
    pieces = sorted(((min(row, n - a), i, a) for i, n in enumerate(lengths) for a in range(0, n, row)),
                    key=lambda p: (-p[0], p[1], p[2]))
    free, rows = Capacities(row), []
    for size, text, start in pieces:
        at, room = free.take(size) or (len(rows), row)
        if at == len(rows):
            rows.append([])
        rows[at].append((text, start, size))
        if room > size:
            free.put(at, room - size)
    return rows


def _packed(model: dict, row: int):
    def block(name: str, doc_ids: list, ids: np.ndarray, lengths: list[int]) -> pa.RecordBatch:
        first = np.cumsum(lengths) - lengths
        rows, out = pack(lengths, row), []
        for pieces in rows:
            line = np.zeros(row, np.uint16)
            ends = np.cumsum([p[2] for p in pieces])
            line[:ends[-1]] = np.concatenate([ids[first[t] + a:first[t] + a + n] for t, a, n in pieces])
            out.append((line.tobytes(), [0, *ends.tolist()], [doc_ids[t] for t, _, _ in pieces],
                        [a for _, a, _ in pieces]))
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{name}-{i}" for i in range(len(rows))], pa.string()), pa.array(columns[0], pa.binary()),
             pa.array(columns[1], pa.list_(pa.int32())), pa.array(columns[2], pa.list_(pa.int64())),
             pa.array(columns[3], pa.list_(pa.int32()))],
            names=["row_id", "ids", "cu_seqlens", "doc_ids", "starts"])

    def run(batches):
        encoder, task, count = Encoder(model), TaskContext.get().partitionId(), 0
        doc_ids, parts, lengths, held, waiting, size = [], [], [], 0, [], 0

        def encode():
            nonlocal held, waiting, size
            ids, counts = encoder.encode(waiting)
            parts.append(ids.astype(np.uint16))
            lengths.extend(counts.tolist())
            held, waiting, size = held + len(ids), [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                waiting.append(text)
                size += len(text)
                if size >= BATCH_BYTES:
                    encode()
                    if held >= BLOCK_IDS:
                        yield block(f"{task}-{count}", doc_ids, np.concatenate(parts), lengths)
                        count, doc_ids, parts, lengths, held = count + 1, [], [], [], 0
        if doc_ids:
            encode()
            yield block(f"{task}-{count}", doc_ids, np.concatenate(parts), lengths)
    return run


def packed_rows(docs: DataFrame, model_file: str, row: int = ROW_IDS) -> DataFrame:
    """Rows of ``row`` piece ids each, with what an attention mask needs.

    ``ids``         little-endian 16-bit ids, padded with 0 at the end: stacked, an id matrix;
    ``cu_seqlens``  where segments begin and the last one ends; positions restart at each;
    ``doc_ids``, ``starts``  each segment's document and its first id's place in that document.

    Empty and null texts have no ids and so no segment. An empty table gives no rows.
    """
    model = load_model(model_file)
    if model["pieces"] > 1 << 16:
        raise ValueError("ids of this model don't fit into 16 bits")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(_packed(model, row), "row_id string, ids binary, cu_seqlens array<int>, "
                                             "doc_ids array<bigint>, starts array<int>"))
