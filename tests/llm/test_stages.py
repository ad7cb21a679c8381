"""The stages of the corpus pipeline keep clean documents and drop the others. All texts are made up."""

import random

import pytest

import corpus_pipeline
from cardwatch.llm import language_id, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_only_the_near_copy_goes_when_ids_repeat(spark):
    text = sentence(1)
    rows = [(1, text), (2, text + " more"), (2, sentence(2)), (None, sentence(3) + " x"), (3, sentence(3)),
            (None, sentence(4)), (5, sentence(5)), (5, sentence(5)), (6, ""), (7, None)]
    kept = shingle_join.first_of_groups(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, text), (2, sentence(2)), (3, sentence(3)), (None, sentence(4)), (5, sentence(5)), (6, ""), (7, None)], key=str)


def test_texts_that_occur_only_without_an_id_are_linked(spark):
    found = shingle_join.linked_groups(table(spark, [(None, sentence(1)), (4, sentence(1) + " more")]))
    assert sorted((r.component_id for r in found.collect())) == [4, 4]


def test_a_letterless_text_takes_no_other_with_it(spark):
    rows = [(7, "12 !"), (7, sentence(1)), (None, "..."), (None, sentence(2))] + [(i, sentence(i)) for i in range(10, 40)]
    kept = language_id.with_known_language(table(spark, rows))
    assert kept.count() == len(rows) - 2 and kept.where("text in ('12 !', '...')").count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [(i, sentence(i)) for i in range(40)]
    passage = sentence(100, 30)
    bad = [(50, clean[3][1]), (51, clean[4][1] + " more"), (52, "123 456"), (53, None), (54, passage + " " + sentence(101, 20))]
    table(spark, clean + bad).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    texts = sorted(r.text for r in docs.collect())
    assert texts == sorted(t for _, t in clean)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} <= set(range(55)) - {52, 53, 54}
