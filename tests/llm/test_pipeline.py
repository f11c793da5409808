"""Stages of the corpus pipeline on rows whose ids are missing or repeated; all texts are made up."""

import corpus_pipeline

DOCS = "doc_id bigint, text string, source string"


def text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def left(stage, spark, rows):
    out = stage(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert out.columns == ["doc_id", "text", "source"]
    return sorted(map(tuple, out.collect()), key=str)


def test_exact_dedup_drops_only_copies(spark):
    stay = [(None, text("a"), "s"), (None, text("b"), "s"), (7, text("c"), "s"), (7, text("d"), "s"),
            (9, text("e"), "new"), (3, text("f"), "s"), (None, text("g"), "s")]
    copies = [(None, text("e"), "old"), (7, text("e").upper(), "old"), (3, text("f"), "s"), (None, text("g"), "s")]
    assert left(corpus_pipeline.drop_exact_duplicates, spark, stay + copies) == sorted(stay, key=str)


def test_near_dedup_drops_only_near_copies(spark):
    stay = [(None, text("a"), "s"), (None, text("b"), "s"), (7, text("c"), "s"), (7, text("d"), "s"),
            (2, text("e"), "s"), (None, "", "s"), (None, None, "s")]
    copies = [(None, text("e") + " more", "s"), (7, text("e") + " other", "s")]
    assert left(corpus_pipeline.drop_near_duplicates, spark, stay + copies) == sorted(stay, key=str)
