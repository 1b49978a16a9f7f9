"""Operators that look at one text at a time, against the plain rules and the
tokenizer's own library. The texts are made up for the test."""

import hashlib
import os
import re
from collections import Counter

import pytest

from retail_mart.llm import licences, pieces, quality, toxicity

SCHEMA = "doc_id long, text string, score string, n_tokens int"  # the last two clash with result names
ODD = [None, "", " ", "\n\n", "a", "a  b", " a ", "\n a\n\n b", "▁ a▁b", "a\0b  ", "é 漢字   x", "a" + " " * 40 + "b ", "<s> </s> <unk>", "\r\n\t ",
       "word " * 30_000, "same line\nsame line\n\nsame line\n", "x" * 3000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)] + [(0, t, None, None) for t in texts[:1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def prose(spark, tables):
    return [r.text for r in spark.read.parquet(f"{tables}/sf0.001/documents.parquet").select("text").collect()]


def test_pieces_equal_the_library(spark, prose):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + prose
    got = pieces.encode_and_decode(docs(spark, texts), path, keep_ids=True).distinct().collect()
    assert len(got) == len(texts)
    for r in got:
        ids = model.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), ",".join(map(str, ids)), model.decode(ids))
        assert r.ids_sha256 == hashlib.sha256(r.ids.encode()).hexdigest() and r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert pieces.encode_and_decode(docs(spark, []), path).collect() == []


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark, prose):
    clean = " ".join(f"Word{i} of{i % 7}" if i % 9 else f"sentence{i}." for i in range(80))
    texts = ODD + prose + [clean, clean.replace(" of", " ### $$ of"), clean.upper()]
    got = {r.doc_id: r for r in quality.apply_quality_rules(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)
    assert [got[len(texts) - k].kept for k in (3, 2, 1)] == [True, False, False]
    assert quality.apply_quality_rules(docs(spark, [])).collect() == []


def test_order_of_rules_does_not_change_the_verdict(spark, prose):
    assert set(quality.order_rules([t.encode() for t in prose])) == set(quality.RULES) == set(quality.order_rules([]))


def test_licences(spark, prose):
    texts = ODD + prose + [
        "Released under the MIT License. And MIT-license", "This work is licensed under the GNU General Public License, version 3.",
        "see: Licensed under CC BY-NC 4.0.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "permission granted to any person; charge the software", "mit licensed"]
    got = {r.doc_id: r for r in licences.scan_licences(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [got[len(texts) - k].labels for k in (6, 5, 4, 3, 2, 1)] == ["mit", "gpl", "cc-by-nc", "mit", "", ""]
    assert licences.scan_licences(docs(spark, [])).collect() == []


def test_common_notices_and_a_long_text_of_them(spark):
    texts = ["Licensed under CC BY 3.0", "Creative Commons Attribution 4.0 International License", "BSD 3-Clause License",
             "a creative commons attribution for 4 people", "under the MIT License " * 100_000]
    got = {r.doc_id: r for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert [got[i].labels for i in range(5)] == ["cc-by", "cc-by", "bsd", "", "mit"]
    assert (got[4].n_base, got[4].first_word, got[4].last_word) == (100_000, 2, 399_998)


def test_toxicity_on_held_out_documents(spark, tables):
    folder = f"{tables}/sf0.1"
    scored = toxicity.score_corpus(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    # This table has 500 toxic documents to learn from, spread over four languages.
    assert counts[1, 1] > 0.5 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_toxicity_of_odd_texts_and_missing_labels(spark):
    model = toxicity.fit([b"one two"], [])
    got = toxicity.score_toxicity(docs(spark, ODD), model).collect()
    assert len(got) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_toxicity(docs(spark, []), model).collect() == []
