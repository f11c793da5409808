import random

import pytest

from pitchtables.llm import repeated_passages


def plain_removal(rows, window):
    """Remember every window's first place; rows are (doc_id, text), any number of them alike."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((str(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def found(spark, rows, window):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, words string, doc int").repartition(3)
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(table, window).collect())


@pytest.mark.parametrize("frequent, held, odd", [(1000, 60_000, False), (3, 50, False), (3, 60_000, True)])
def test_removal_equals_a_plain_search(spark, monkeypatch, frequent, held, odd):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "HELD", held)
    monkeypatch.setattr(repeated_passages, "SHARD", 40)
    rng = random.Random(frequent + held)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "\x1c", "é e"]
    passages = [rng.choices(words, k=n) for n in (19, 20, 21, 45, 300)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choices(words, k=rng.randint(0, 30)) + rng.choice(passages)
        rows.append((i * 3, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(i, rows[i][1]) for i in range(1, 60, 7)] if odd else []
    rows += [(1000, "same " * 400), (1001, "a b " * 90), (1002, None), (1003, ""), (1004, " ".join(passages[0]))]
    rows += [(None, None), (None, rows[7][1]), (1000, "same " * 400)] if odd else []
    assert found(spark, rows, 20) == plain_removal(rows, 20)


def test_short_windows_and_an_empty_table(spark):
    rows = [(1, "a b c a b"), (2, "c a b x"), (3, "b")]
    assert found(spark, rows, 2) == plain_removal(rows, 2)
    assert found(spark, rows, 1) == plain_removal(rows, 1)
    assert found(spark, [], 20) == []


def test_windows_that_repeat_within_a_few_words_of_one_document(spark):
    rows = [(1, "same " * 21), (2, "x y z " * 10), (3, "a b c d e f g h " * 4), (4, " ".join(f"w{i}" for i in range(90))),
            (5, "u v " * 30 + "end")]
    assert found(spark, rows, 20) == plain_removal(rows, 20)
