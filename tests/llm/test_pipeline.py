"""Stages of the corpus pipeline on repeated rows and null ids. The texts and
labels are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from retail_mart.llm.toxicity import Model

SCHEMA = "doc_id long, text string, source string, n_chars int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(words))


def run(spark, stage, rows):
    """(doc_id, text) of what a stage leaves, with counts."""
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], SCHEMA).repartition(3)
    left = stage(spark, docs, "").collect()
    assert all(r.n_chars == len(r.text) for r in left)
    return Counter((r.doc_id, r.text) for r in left)


GOOD, OTHER, THIRD = prose(1), prose(2), prose(3)
ROWS = [(1, GOOD), (1, GOOD), (1, GOOD), (2, OTHER), (2, "bad"), (None, THIRD), (None, THIRD), (None, "bad")]


def test_toxicity_judges_rows(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(pipeline, "train", lambda docs, labels: Model(b"", b"", [0.0] * 6, [0.0] * 5, [1.0] * 5))
    monkeypatch.setattr(pipeline, "score_toxicity", lambda docs, model: docs.selectExpr("doc_id", "if(text = 'bad', 0.9, 0.1) AS score"))
    stage = lambda s, docs, _: pipeline.drop_toxic(s, docs, str(tmp_path))
    assert run(spark, stage, ROWS) == Counter(r for r in ROWS if r[1] != "bad")


def test_quality_judges_rows(spark):
    assert run(spark, pipeline.drop_poor, ROWS) == Counter(r for r in ROWS if r[1] != "bad")


def test_one_row_of_near_copies_stays(spark):
    rows = [(7, GOOD), (7, GOOD), (3, GOOD), (3, GOOD), (None, GOOD), (3, OTHER), (None, THIRD), (None, THIRD)]
    assert run(spark, pipeline.drop_near_copies, rows) == Counter([(3, GOOD), (3, OTHER), (None, THIRD)])


@pytest.mark.parametrize("late", [5, None])
def test_repeats_are_cut_from_later_rows(spark, late):
    rows = [(late, GOOD), (late, GOOD), (late, GOOD), (1, OTHER), (late, THIRD)]
    assert run(spark, pipeline.cut_repeats, rows) == Counter([(late, GOOD), (late, ""), (late, ""), (1, OTHER), (late, THIRD)])


def test_packed_sequences_decode_to_the_texts(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pipeline.tokenizer_path())
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in ROWS], SCHEMA)
    packed = pipeline.pack(spark, docs, "").collect()
    assert Counter((r.doc_id, model.decode(r.ids)) for r in packed) == Counter(ROWS)


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == [], name
