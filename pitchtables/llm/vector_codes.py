"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts, and each part position learns a
codebook in a few rounds of assigning and averaging, so all results are exact integers that
don't depend on how rows are dealt out.

The nearest entry is found through memoised grid cells. A part falls into a box of a regular
grid. An entry whose least distance to the box exceeds another entry's greatest one can't be
nearest anywhere in the box, so each task remembers the other entries of every box it has met
and measures only those.

Scale: tasks hand on one sum per codebook entry, never vectors; the codebooks have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtables.session import stored

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Side of a grid box, in scaled units.
CELL = 32
#: Boxes that a task remembers for each part position; it starts anew when they are full.
MEMO = 50_000
#: Larger scaled components would not leave room for exact sums of squares.
LARGEST = 1 << 24
#: Vectors looked at together.
SLICE = 512


class Cells:
    """Finds the nearest entries of one codebook, with the lower index on ties."""

    def __init__(self, entries: np.ndarray, width: int = CELL):
        self.entries, self.width = entries, width
        self.places: dict[bytes, int] = {}
        self.masks = np.empty((0, len(entries)), bool)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each box, which entries may be nearest to a point inside."""
        near = np.zeros((len(cells), len(self.entries)), np.int64)
        far = np.zeros_like(near)
        for i in range(cells.shape[1]):
            sides, side = np.unique(cells[:, i], return_inverse=True)   # few, so squares are shared
            below = self.entries[:, i] - sides[:, None] * self.width
            above = self.width - 1 - below      # negative for an entry beyond the upper side
            near += (np.minimum(np.minimum(below, above), 0) ** 2)[side]
            far += (np.maximum(below, above) ** 2)[side]
        return near <= far.min(axis=1, keepdims=True)

    def masks_of(self, parts: np.ndarray) -> np.ndarray:
        cells, inverse = np.unique(parts // self.width, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        if len(self.places) + len(keys) > MEMO:
            self.places, self.masks = {}, self.masks[:0]
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if new:
            self.places.update((keys[i], len(self.masks) + n) for n, i in enumerate(new))
            self.masks = np.concatenate([self.masks, self.candidates(cells[new])])
        return self.masks[[self.places[key] for key in keys]][inverse.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each part."""
        row, entry = np.nonzero(self.masks_of(parts))
        apart = parts[row] - self.entries[entry]
        # Distance and index in one number, so that the least one settles ties as well.
        best = np.minimum.reduceat(np.einsum("ij,ij->i", apart, apart) * ENTRIES + entry,
                                   np.searchsorted(row, np.arange(len(parts))))
        return best % ENTRIES, best // ENTRIES


def _parts(column: pa.Array) -> np.ndarray:
    """The scaled vectors as an array of (vector, part, component)."""
    flat = np.asarray(column.flatten(), np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), PARTS, -1)


def _sums(codebooks: np.ndarray):
    """For each part position and entry, the number and sum of the parts nearest to it."""
    def run(batches):
        finders = [Cells(book) for book in codebooks]
        counts = np.zeros(codebooks.shape[:2], np.int64)
        sums = np.zeros_like(codebooks)
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE):
                vectors = _parts(batch.column(0).slice(i, SLICE))
                for p, finder in enumerate(finders):
                    entry, _ = finder.nearest(vectors[:, p])
                    np.add.at(sums[p], entry, vectors[:, p])
                    counts[p] += np.bincount(entry, minlength=len(counts[p]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches):
        finders = [Cells(book) for book in codebooks]
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE):
                part = batch.slice(i, SLICE)
                vectors = _parts(part.column(2))
                found = [finder.nearest(vectors[:, p]) for p, finder in enumerate(finders)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(sum(distance for _, distance in found), pa.int64())],
                    names=["vec_id", "label", "code", "error"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """The rows that get a code, as ``vec_id, label, embedding``.

    Left out are null vectors and those with a null or non-finite component, with components
    from 16,384 up, or with another length than most vectors.
    """
    good = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") % PARTS == 0) & (F.size("embedding") > 0)
                         & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) * SCALE < LARGEST)))
    size = good.select(F.mode(F.size("embedding"), True)).first()[0]
    return good.where(F.size("embedding") == (size or 0)).select("vec_id", "label", "embedding")


def train(vectors: DataFrame) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), from rows that :func:`usable` returned."""
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(ENTRIES).toArrow()
    column = first.column(0).combine_chunks()
    if not len(column):
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.ascontiguousarray(_parts(column).transpose(1, 0, 2))
    size = books.shape[2]
    for _ in range(ROUNDS):
        found = (vectors.select("embedding").mapInArrow(_sums(books), "part int, entry int, n bigint, total array<bigint>")
                 .groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total")))
        for part, entry, n, total in found.collect():   # one row for each entry
            books[part, entry] = np.array(total) // n
    return books


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every usable row: one byte for each part, and the sum of
    the squared distances between the scaled parts and their entries."""
    schema = "vec_id bigint, label {}, code binary, error bigint".format(vectors.schema["label"].dataType.simpleString())
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(_codes(codebooks), schema)


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode them: (rows as from :func:`encode`, codebooks).

    Takes ``vec_id, embedding, label``; other columns are ignored. Repeated rows count as often as
    they occur and each get a code. Fewer vectors than entries give shorter codebooks, and an empty
    table gives no rows and empty codebooks.
    """
    rows = usable(vectors)
    codebooks = train(rows)
    return stored(encode(rows, codebooks), "vector-codes"), codebooks
