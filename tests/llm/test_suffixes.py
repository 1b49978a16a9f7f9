"""Removal of repeated passages against a direct search over all strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from retail_mart.llm import suffixes

SCHEMA = "doc_id long, text string, score int"


def expected(rows):
    """doc_id -> (bytes, removed, spans, digest), from a table of every string's smallest id."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (8, 12, 20, 60)] + ["x" * 70, "ab" * 40, "y" * 49, "z" * 50]
    rows = []
    for i in range(120):
        parts = [prose(rng.randint(0, 25)) if rng.random() < 0.6 else rng.choice(passages)[rng.randint(0, 6):] for _ in range(rng.randint(0, 6))]
        rows.append((i * 3, " ".join(parts)))
    rows += [(1, rows[5][1]), (400, rows[5][1]), (401, rows[7][1][:-3]), (402, None), (403, ""), (404, "short"), (405, "short"), (406, prose(9000))]
    rows += [(407, rows[-1][1][2000:2900] + "!"), (408, "x" * 500)]
    rng.shuffle(rows)
    return rows


def test_equals_a_search_over_all_strings(spark, monkeypatch):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA).repartition(5)
    want = expected(rows)
    assert sum(r[2] > 0 for r in want) > 30
    assert sorted(map(tuple, suffixes.remove_repeats(docs).collect())) == want
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 3000)  # many blocks and parts
    assert sorted(map(tuple, suffixes.remove_repeats(docs).collect())) == want


def test_text_left_has_whole_characters(spark):
    shared = "é" * 40
    rows = [(1, "a" + shared), (2, "b" + shared[:39] + "è and more text of its own"), (3, "keep me"), (None, "a" + shared)]
    left = {r.doc_id: r.text for r in suffixes.remove_repeats(spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA), keep_text=True).collect()}
    assert left == {1: "a" + shared, 2: "b and more text of its own", 3: "keep me", None: ""}


def test_empty_table(spark):
    assert suffixes.remove_repeats(spark.createDataFrame([], SCHEMA), keep_text=True).collect() == []


def test_merge_equals_sorting():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choice(b"ab") for _ in range(9)).ljust(suffixes.WIDTH, b"\0") for _ in range(n)}) for n in (40, 1, 17, 0, 90)]
    coded = []
    for run in runs:
        prefixes, tails, last = [], b"", None
        for s in run:
            p = 0 if last is None else next(k for k in range(len(s)) if s[k] != last[k])
            prefixes.append(p)
            tails, last = tails + s[p:], s
        coded.append(suffixes.suffixes_of(bytes(prefixes), tails))
    order, prefixes, different = suffixes.merge_runs(coded)
    assert different == sorted(set().union(*runs))
    assert len(order) == sum(map(len, runs)) and [order.count(i) for i in range(5)] == [len(r) for r in runs]


def test_suffixes_are_compared_some_groups_at_a_time(spark, monkeypatch):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    sizes = []
    texts = pa.Table.from_batches(list(suffixes.deal_texts(1)(docs.select(docs.doc_id.alias("id"), "text").toArrow().to_batches())))
    marked = pa.Table.from_batches(list(suffixes.mark_anchors(1)(docs.select("text").toArrow().to_batches())))
    runs = suffixes.send_runs(1)(texts, suffixes.shared_marks(marked))
    whole = suffixes.answer_runs(runs)
    compare = suffixes.reach_of_matches
    monkeypatch.setattr(suffixes, "COMPARED", 20, raising=False)
    monkeypatch.setattr(suffixes, "reach_of_matches", lambda own, ids: sizes.append(len(own)) or compare(own, ids))
    assert suffixes.answer_runs(runs).equals(whole)
    assert len(sizes) > 5
