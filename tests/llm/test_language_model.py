"""Plain word-share scores against their formula, and what the mixing of the model is learned from."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchtables.llm import language_model


@pytest.mark.parametrize("text, frequent", [("one two three", 65_535), ("one one one two two two", 1)])
def test_the_end_counts_as_often_as_it_occurs(spark, monkeypatch, text, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = spark.createDataFrame([(1, text), (2, "one new")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in language_model.score_texts(rows, F.col("doc_id") == 1).collect()}
    counts = Counter([*text.split(), ""])
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for doc_id, words in ((1, [*text.split(), ""]), (2, ["one", "new", ""])):
        assert got[doc_id].n_known == sum(w in counts for w in words)
        assert np.isclose(got[doc_id].base_score, sum(np.log10((counts[w] + 0.5) / scale) for w in words))


def test_mixing_is_learned_from_every_row(spark):
    words = [str(i).encode() for i in range(3000)]
    model = language_model.BitModel(len(language_model.ORDERS), language_model.LETTER_SLOTS)
    for contexts, node, bit, _ in language_model.letter_bits(words):
        model.count(contexts, node, bit)
    expected = model.learner()
    for i in range(0, len(words), 1024):
        for contexts, node, bit, _ in language_model.letter_bits(words[i:i + 1024]):
            expected.learn(contexts, node, bit)
    assert expected.met[0].sum() == 8 * sum(len(w) + 1 for w in words)
    rows = spark.createDataFrame([(w,) for w in words], "word binary")
    got = language_model._learned(rows, language_model.letter_bits, model, expected=1)
    assert np.allclose(got.weights, expected.weights, atol=1e-5) and np.allclose(got.worth, expected.worth, atol=1e-5)


def test_a_few_levels_of_the_tree_are_counted_side_by_side():
    tree = language_model.Tree(50, {str(i).encode(): 2 + i * i for i in range(300)}, 40)
    model, context = language_model.BitModel(1, language_model.WORD_SLOTS), np.uint64(12345)
    assert len(np.unique(tree.node)) == len(tree.n) - 1     # one number for each inner node
    for start, length in zip(tree.start, tree.length):
        slots = model.slots(context, tree.node[start:start + length])
        for i in range(0, length, language_model.LEVELS):
            beside = (slots[i:i + language_model.LEVELS] - slots[i]) % (1 << language_model.WORD_SLOTS)
            assert all((1 << k) - 1 <= b < (2 << k) - 1 for k, b in enumerate(beside))
