import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchtables.llm import ranked_search
from pitchtables.llm.byte_words import ALPHANUMERIC, LOWER, NOT_SPACE, WordHasher, slices

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top=10):
    """Every document scored for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(b.values()) for _, b in bags]
    number, total = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(w for _, b in bags for w in b)
    rows = []
    for item, text in items:
        scores = []
        for (doc, bag), n in zip(bags, lengths):
            if n:
                m = 25 + (75 * n * number) // total
                score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[w] + 1)))
                            * ((1_000_000_000 * bag[w]) // (1000 * bag[w] + 8 * m)) for w in terms(text) if bag[w])
                if score:
                    scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_best_documents_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 7)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Été", "çà", "A1", "naïve"]
    shares = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, shares, k=rng.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(1000 + i, "w3 w4, W4 été!") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?! \x7f"), (2003, "w79 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(18)] + [(50, None), (51, "nowhere"), (52, "w3 w3 w3, été")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, score int").repartition(5),
        spark.createDataFrame(items + items[:2], "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([(1, "b")], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    assert not ranked_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                    spark.createDataFrame(items, "item_id bigint, text string")).count()


def test_word_hashes_follow_the_words():
    texts = ["one two  one", "", "ONE\ttwo", "é\x00 \x00 \x00\x00", " ", "x" * 3000, "two", "one"]
    column = pa.array([t.encode() for t in texts], pa.binary()).slice(1)
    for inside, fold, split in ((NOT_SPACE, np.arange(256), str.split), (ALPHANUMERIC, LOWER, terms)):
        hashes, bounds = WordHasher(inside, fold).words(column)
        expected = [w for t in texts[1:] for w in split(t)]
        assert np.diff(bounds).tolist() == [len(split(t)) for t in texts[1:]]
        assert len(set(zip(hashes.tolist(), expected))) == len(set(expected)) == len(set(hashes.tolist()))
    assert list(slices(column, 10)) == [(0, 2), (2, 4), (4, 5), (5, 7)]
