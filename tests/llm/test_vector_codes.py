import math

import numpy as np
import pytest

from pitchtables.llm import queries, vector_codes


def nearest(parts, entries):
    """Every distance measured; the lower index wins a tie."""
    apart = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    return apart.argmin(1), apart.min(1)


@pytest.mark.parametrize("width", [1, 7, 32, 500])
def test_boxes_never_lose_the_nearest_entry(width):
    rng = np.random.default_rng(width)
    entries, parts = rng.integers(-300, 300, (50, 6)), rng.integers(-400, 400, (700, 6))
    entries[7] = entries[3]
    parts[:50] = entries
    finder = vector_codes.Cells(entries, width)
    for _ in range(2):      # the second time from memory
        for found, expected in zip(finder.nearest(parts), nearest(parts, entries)):
            assert (found == expected).all()


def test_codes_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (700, 16)).astype(np.float32)
    vectors[500:] = vectors[40]
    rows = [(i, [float(x) for x in v], "other column", i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(900, None, "", 1), (901, [math.nan] * 16, "", 1), (902, [math.inf] + [0.0] * 15, "", 1),
           (903, [None] + [0.0] * 15, "", 1), (904, [], "", 1), (905, [0.5] * 8, "", 1), (906, [1e30] * 16, "", 1)]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id bigint, embedding array<float>, code string, label int")
    coded, books = vector_codes.compress(table)

    scaled = np.floor(vectors.astype(float) * 1024).astype(int).reshape(700, 4, 4)
    plain = scaled[:256].transpose(1, 0, 2).copy()
    for _ in range(4):
        for p in range(4):
            entry, _ = nearest(scaled[:, p], plain[p])
            for e in set(entry.tolist()):
                own = scaled[entry == e, p]
                plain[p, e] = own.sum(0) // len(own)
    assert (books == plain).all()
    found = [nearest(scaled[:, p], plain[p]) for p in range(4)]
    expected = {i: (bytes(int(f[0][i]) for f in found), sum(int(f[1][i]) for f in found)) for i in range(700)}
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5, -0.5, 0.25, 1.0], None), (1, [0.5, -0.5, 0.25, 1.0], None)]])
def test_small_tables(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    usable = [r for r in rows if r[1]]
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in found] == [(1, "00000000", 0, 0)] * len(usable)
