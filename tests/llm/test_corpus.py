"""Operators over a whole corpus, against brute force on small rows. The texts
are made up for the test."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from retail_mart.llm import components, embeddings, language_model, packing, shards, simhash

SCHEMA = "doc_id long, text string, source string, shard string, node int"  # the last two clash with inner names


def table(spark, texts, copies=0):
    rows = [(i, t, f"s{i % 7 if i % 3 else 0}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:copies], SCHEMA).repartition(4)


def prose(n, seed=3, words=400):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary[:50] + vocabulary, k=rng.randint(1, 120))) for _ in range(n)]


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(300, 380)] + [(0, i) for i in range(1, 90)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(250, 250)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(16)).collect()}
    want = smallest_reachable({n for l in links for n in l}, links)
    assert got == {n: c for n, c in want.items() if n != 250}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_components_leave_earlier_python_steps_alone(spark, monkeypatch):
    plans = []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long").mapInArrow(lambda batches: batches, "a long, b long")
    assert {r.component for r in components.connected_components(links).collect()} == {1}
    assert max(p.count("MapInArrow") for p in plans) == 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    texts = prose(150)
    rng = random.Random(4)
    for _ in range(150):  # near copies of all degrees, some of them chained
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n", texts[0], texts[0].upper(), "one two"]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(table(spark, texts, 5)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    low = smallest_reachable(range(len(texts)), links)
    assert got == {i: (f"{prints[i]:016x}", low[i]) for i in range(len(texts))}
    assert simhash.group_near_copies(table(spark, [])).collect() == []


@pytest.mark.parametrize("n", [10, 10 ** 9])
def test_every_close_pair_shares_a_cell(n):
    rng = random.Random(n)
    masks = [int(m) for m in simhash.grids(n, 4)]
    count = lambda x: (x & 0x5555555555555555) + (x >> 1 & 0x5555555555555555)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(count(a) & m == count(b) & m for m in masks)


def test_crowded_cells(spark):
    rng = np.random.default_rng(0)
    bits = np.unique(np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64) | np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    a, b = simhash.cell_links(bits, np.arange(len(bits)), 4)
    assert set(components.local_components(np.concatenate(a), np.concatenate(b))[1]) == {0}


@pytest.mark.parametrize("shard_rows", [8192, 90])
def test_vectors(spark, shard_rows):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(260, 16))
    close = np.repeat(base[:60], 4, 0) + rng.normal(size=(240, 16)) * rng.choice([0.05, 0.25, 0.4], 240)[:, None]
    vectors = [v.tolist() for v in np.r_[base, close, base[:9], 3 * base[:5]]]
    labels = [i % 2 for i in range(260)] + [(i // 4) % 2 for i in range(240)] + [i % 2 for i in range(9)] + [i % 2 for i in range(5)]
    rows = [(i, v, l, 1) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, vectors[0][:8]]
    rows += [(1000 + i, v, 0, 1) for i, v in enumerate(odd)] + [(1100, vectors[0], None, 1)]
    got = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int"), shard_rows=shard_rows).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hit = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    links = [(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(hit))) if i != j]
    want = Counter(i for i, _ in links)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert len(got) == len(rows) and 0.97 * len(links) <= found <= len(links)
    assert all(got[i].n_links <= want[i] for i in range(len(vectors)))
    low = smallest_reachable(range(len(vectors)), links)
    assert np.mean([got[i].component_id == low[i] for i in low]) > 0.97
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for i, r in got.items() if i >= 1000)


def test_a_crowd_of_close_vectors():
    """All of a full shard's vectors link to each other: 33 million pairs, counted in bounded memory."""
    import tracemalloc

    rng = np.random.default_rng(5)
    n = 8192
    vectors = rng.normal(size=64) + 0.05 * rng.normal(size=(n, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = np.arange(n), np.ones(n, np.int64)
    tracemalloc.start()
    rows = embeddings.Shard(ids, copies, vectors, 0.93).links(ids, copies, vectors, own=True).to_pandas()
    assert tracemalloc.get_traced_memory()[1] < 1e9
    tracemalloc.stop()
    counts = rows[rows.b.isna()]
    assert len(counts) == n and (counts.n == n - 1).all() and len(rows) - n == n - 1


def test_vectors_without_ids_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    got = sorted(tuple(r) for r in embeddings.link_vectors(spark.createDataFrame(rows, schema)).fillna(-1, ["vec_id", "component_id"]).collect())
    assert got == [(-1, 0, -1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert embeddings.link_vectors(spark.createDataFrame([], schema)).collect() == []


def test_shards(spark, monkeypatch):
    texts = prose(900) + ["hot text " * 9] * 300 + [None, "", "x" * 20_000]
    for chunk_rows, items in ((50_000, 16_384), (20, 300)):  # each group alone, and in bundles
        monkeypatch.setattr(shards, "CHUNK_ROWS", chunk_rows)
        monkeypatch.setattr(shards, "ITEMS", items)
        got = shards.assign_shards(table(spark, texts), 6).collect()
        assert len(got) == len(texts)
        slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
        for r in got:
            raw = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 16, zlib.crc32(raw), "bytes", None)
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r.size
            homes[raw].add(r.shard)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
        assert max(sizes.values()) - min(sizes.values()) <= 0.001 * max(sizes.values())
    assert shards.assign_shards(table(spark, []), 6).collect() == []


def test_packing(spark, monkeypatch):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=packing.tokenizer_path())
    texts = prose(700) + ["same text again"] * 150 + ["Same  text again"] * 20 + [None, "", "w " * 1000]
    for part_rows in (20_000, 100):
        monkeypatch.setattr(packing, "PART_ROWS", part_rows)
        got = packing.pack_documents(table(spark, texts, 3).withColumn("source", F.when(F.col("source") != "s1", F.col("source"))), packing.tokenizer_path(), 256).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in got:
            assert r.n_tokens == len(r.ids)
            pieces[r.doc_id].append((r.start, r.ids))
            sequences[r.sequence_id].append(r)
        for i, text in enumerate(texts):
            ids = model.encode(text or "") + [model.eos_id()]
            copies = 1 + (i < 3)
            assert sorted(pieces[i]) == sorted([(k, ids[k:k + 256]) for k in range(0, len(ids), 256)] * copies)
            if copies == 1:
                assert model.decode([x for _, own in sorted(pieces[i]) for x in own]) == model.decode(model.encode(text or ""))
        for rows in sequences.values():
            end = 0
            for r in sorted(rows, key=lambda r: r.offset):
                assert r.offset == end
                end += r.n_tokens
            assert end <= 256 and len({r.source for r in rows}) == len({r.cluster for r in rows}) == len(rows)
    assert packing.pack_documents(table(spark, []), packing.tokenizer_path(), 256).collect() == []


def test_best_fit_takes_the_fullest_compatible_sequence():
    rng = random.Random(9)
    open_, plain = packing.OpenSequences(50), {}
    for i in range(3000):
        size, source, group = rng.randint(1, 30), 1 << rng.choice([0, 0, 0, 1, 2, 3, 4]), rng.choice([0, 0, 32, 64, 128])
        if i == 2000:
            open_.close(32)
        group = 0 if i >= 2000 and group == 32 else group
        found = open_.take(size, source, group)
        fits = [room for room, marks in plain.values() if room >= size and not marks & (source | group)]
        assert (found[1] if found else None) == min(fits, default=None)
        number, room, marks = found or (i + 10_000, 50, 0)
        plain[number] = (room - size, marks | source | group)
        open_.put(number, room - size, marks | source | group)


class Automaton:
    """A backoff automaton in plain dictionaries, to compare with; built from counts.

    ``logs`` holds log10(count + 1) of the words, ``log_all`` the
    logarithm of the smoothed total; other words are given to :meth:`score`.
    """

    def __init__(self, words: dict[bytes, int], ngrams: dict[tuple[bytes, ...], int], log_all: float):
        self.log_all = log_all
        count = {(w,): n for w, n in words.items()} | ngrams
        children: dict[tuple, list[bytes]] = defaultdict(list)
        for gram in ngrams:
            children[gram[:-1]].append(gram[-1])
        prob: dict[tuple, float] = {(w,): (n + 1) / 10 ** log_all for w, n in words.items()}
        back: dict[tuple, float] = {}

        def lower(history: tuple, word: bytes) -> float:
            weight = 1.0
            while history:
                if history + (word,) in prob:
                    return weight * prob[history + (word,)]
                weight *= back.get(history, 1.0)
                history = history[1:]
            return weight * prob[(word,)]

        for history in sorted(children, key=len):
            own = {w: (count[history + (w,)] - language_model.DISCOUNT) / count[history] for w in children[history]}
            rest = 1 - sum(lower(history[1:], w) for w in own)
            back[history] = max(1 - sum(own.values()), 1e-12) / max(rest, 1e-12)
            prob.update({history + (w,): p for w, p in own.items()})

        number = {history: i for i, history in enumerate(sorted(children, key=len), 1)}

        def state(history: tuple) -> int:
            while history and history not in number:
                history = history[1:]
            return number.get(history, 0)

        self.start = {w: number[(w,)] for w in words if (w,) in number}
        self.arcs: list[dict[bytes, tuple[float, int]]] = [{}]
        self.failure = [(0.0, 0)]
        for history in number:
            self.arcs.append({w: (math.log10(prob[history + (w,)]), state(history + (w,))) for w in children[history]})
            self.failure.append((math.log10(back[history]), state(history[1:])))

    def score(self, words: list[bytes], logs: list[float]) -> float:
        """log10 probability of the words; ``logs`` has log10(count + 1) of each."""
        arcs, failure, start, log_all = self.arcs, self.failure, self.start, self.log_all
        total, at = 0.0, 0
        for word, log in zip(words, logs):
            while at:
                arc = arcs[at].get(word)
                if arc:
                    total += arc[0]
                    at = arc[1]
                    break
                weight, at = failure[at]
                total += weight
            else:
                total += log - log_all
                at = start.get(word, 0)
        return total


def test_language_model(spark, monkeypatch):
    texts = prose(400, words=60) + [None, "", "never seen words", "the same " * 2000]
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    got = {r.doc_id: r for r in language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(count.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, -base)
    assert language_model.score_texts(table(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("filler", [0, 600_000])
def test_every_repeated_ngram_counts(spark, monkeypatch, filler):
    """However large the corpus, an n-gram seen twice is in the model."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    texts = prose(300, words=60) + [None, "never seen words", "filler " * filler]
    got = {r.doc_id: r.score for r in language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    learnt = [t for i, t in enumerate(tokens) if i % 5]
    words = Counter(w for t in learnt for w in t)
    ngrams = Counter(g for t in learnt for n in (2, 3) for g in zip(*(t[i:] for i in range(n))))
    model = Automaton(words, {g: n for g, n in ngrams.items() if n > 1}, math.log10(sum(words.values()) + len(words) + 1))
    for i, t in enumerate(tokens):
        want = model.score(t, [math.log10(words[w] + 1) for w in t])
        assert abs(got[i] - want) < 1e-6 * max(1, -want)


def test_places_of_close_keys_are_sorted():
    keys = np.random.default_rng(4).permutation(1000).astype(np.uint64)
    for k in (keys, keys << np.uint64(50), keys[:0], np.r_[keys, keys]):
        assert (k[language_model.sorted_places(k)] == np.sort(k)).all()


def test_a_text_read_in_pieces_scores_like_the_whole(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = np.array([1, 2, 500, 3, 70])
    texts = [np.append(np.minimum(rng.geometric(0.2, n - 1), 20), 0) for n in sizes]  # 0 is the end
    one = lambda values: pa.array([values.tolist()])
    row = pa.table({"block": [0], "learn": one(np.ones(len(sizes), bool)), "sizes": one(sizes),
                    "words": [language_model.pack(np.arange(21, dtype=np.uint64) * 2**40 + 1)],
                    "tokens": [language_model.pack(np.concatenate(texts).astype(np.uint32))]})
    counted = language_model.load_block(row, 3)
    answers = language_model.add_counts(language_model.by_part(0, 1, counted.keys, n=counted.n))
    block = language_model.load_model(row, answers, 3)
    back = np.where(language_model.missed(block), -rng.random(len(block.n)), 0)
    model = language_model.Automaton(block, np.log10(language_model.probabilities(block, 600)), back)
    scores = []
    for piece in (1000, 64, 7, 1):
        monkeypatch.setattr(language_model, "PIECE", piece)
        scores.append(model.score(block.token, block.starts))
    assert np.isfinite(scores).all() and np.allclose(scores, scores[0], rtol=1e-12)


def test_a_block_keeps_only_ngrams_of_the_model():
    one = lambda values: pa.array([values])
    row = pa.table({"block": [0], "learn": one([True]), "sizes": one([8]), "words": [language_model.pack(np.arange(5, dtype=np.uint64) * 2**40 + 1)],
                    "tokens": [language_model.pack(np.array([1, 2, 3, 1, 2, 4, 3, 0], np.uint32))]})
    counted = language_model.load_block(row, 3)
    answers = language_model.add_counts(language_model.by_part(0, 1, counted.keys, n=counted.n))
    block = language_model.load_model(row, answers, 3)
    assert sorted(block.n.tolist()) == [1, 1, 2, 2, 2, 2]  # five words, and the only pair that comes twice
    assert (block.entry[1] >= 0).tolist() == [False, True, False, False, True, False, False, False]


def test_automaton_is_a_distribution():
    rng = random.Random(1)
    text = [rng.choice([b"a", b"b", b"c", b"d"]) if rng.random() < 0.6 else b"a" for _ in range(3000)] + [b""]
    words = Counter(text)
    ngrams = Counter(zip(text, text[1:])) + Counter(zip(text, text[1:], text[2:]))
    ngrams = {g: n for g, n in ngrams.items() if n > 40 and (len(g) == 2 or ngrams[g[:2]] > 40)}
    log_all = math.log10(sum(words.values()) + len(words) + 1)
    model = Automaton(dict(words), ngrams, log_all)
    log = lambda w: math.log10(words[w] + 1)
    for history in ([], [b"a"], [b"b", b"a"], [b"c", b"d", b"a"]):
        before = model.score(history, list(map(log, history)))
        after = [10 ** (model.score([*history, w], [*map(log, history), log(w)]) - before) for w in [*words, b"unseen"]]
        assert abs(sum(after) - 1) < 1e-6
