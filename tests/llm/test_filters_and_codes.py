"""The filter audit, vector codes and URL filters against plain Python versions.
All texts, vectors and addresses are made up for the test."""

import hashlib
import math
import re
from collections import Counter
from itertools import permutations

import pytest

from retail_mart.llm import filter_audit, url_filters, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------ filter audit

VARIED = " ".join(f"word{i}" for i in range(250))
AUDIT_TEXTS = [None, "", " \t\n", "short", VARIED, VARIED + " $", VARIED.upper(), "same " * 250, "a|b " * 250, VARIED + " é" * 9, "é" * 3000,
               "漢字 " * 150 + VARIED, "AB" + "x" * 98, "ABC" + "x" * 97, " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200))]


def plain_audit(docs, labels):
    """(doc_id, text, source) rows and doc_id -> (quality, toxic); every order is run in full."""
    lowest = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            lowest[text or ""] = min(doc_id, lowest.get(text or "", doc_id))
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        failed.append((source or "", doc_id, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and lowest[text] < doc_id}))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = list(range(len(failed)))
        for k, name in enumerate(order, 1):
            counts = {part: Counter() for part, _, _ in failed}
            for i, (part, doc_id, own) in enumerate(failed):
                gone = i not in left
                removed = own[name] and not gone
                quality, toxic = labels.get(doc_id, (None, None))
                counts[part].update(kept=not gone and not own[name], removed=removed, redundant=own[name] and gone,
                                    unique_fails=own[name] and sum(own.values()) == 1, good_lost=removed and quality == 1, toxic_lost=removed and toxic == 1)
                shapley[part, name] += removed
            left = [i for i in left if not failed[i][2][name]]
            out |= {(part, order, k): c for part, c in counts.items()}
    return {(part, order, k, *(int(c[x]) for x in filter_audit.FIGURES[:-1]), shapley[part, order[k - 1]]) for (part, order, k), c in out.items()}


def write_files(spark, folder, parts, schema):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    return f"{folder}/documents.parquet"


def test_audit_equals_running_every_order(spark, tmp_path):
    rows = [(100 - i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(AUDIT_TEXTS)]
    # Smaller ids arrive in later files; one row is repeated, and some have no id.
    later = [(50 - i, t, "b") for i, t in enumerate(AUDIT_TEXTS)] + [(1, VARIED, "a"), (1, VARIED, "a"), (1, VARIED, "c"), (None, VARIED, "c"), (None, None, "")]
    last = [(1, VARIED, "b"), (0, VARIED, "a"), (300, VARIED, "a"), (7, "alone", "d")]
    labels = {100: (1, 0), 96: (1, None), 46: (0, 1), 1: (1, 1), 45: (None, 1)}
    path = write_files(spark, tmp_path, [rows, later, last], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(100, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for batches in (1, 3):
        got = filter_audit.audit_filters(spark, path, marks, batches).collect()
        assert {tuple(r) for r in got} == plain_audit(rows + later + last, labels) and len(got) == 600 * 5


def test_audit_of_an_empty_table(spark, tmp_path):
    path = write_files(spark, tmp_path, [[]], "doc_id long, text string, source string, part string, first int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, path, labels).collect() == []


# ------------------------------------------------------------ vector codes


def plain_codes(vectors, parts, entries, rounds):
    """(vec_id, label, vector) rows with unique ids, one part and entry at a time."""
    kept = {i: [math.floor(256 * x) for x in v] for i, _, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                if own := [cut[i][p] for i in cut if near[i][p][1] == k]:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    errors = {i: sum(d for d, _ in v) for i, v in near.items()}
    by_label = Counter()
    for i, label, _ in vectors:
        by_label[label] += errors.get(i, 0)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in near[i]), errors[i], by_label[label], digest) for i, label, _ in vectors if i in near}


@pytest.mark.parametrize("n, parts, entries", [(300, 4, 16), (5, 2, 64), (700, 8, 200)])
def test_codes_equal_plain_clustering(spark, n, parts, entries):
    import random

    draw = random.Random(n)
    vectors = [(3 * i, draw.choice([None, 1, 2]), [draw.choice([draw.gauss(0, 0.3), 0.0, -0.5, 0.25]) for _ in range(16)]) for i in range(n)]
    vectors += [(1, 1, None), (4, 1, []), (7, 2, [None] * 16), (10, None, [float("nan")] * 16), (13, None, [0.0] * 15 + [float("-inf")])]
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, label int, embedding array<double>, code string").repartition(5)
    got = vector_codes.encode_vectors(table, parts, entries)
    assert {tuple(r) for r in got.collect()} == plain_codes(vectors, parts, entries, vector_codes.ROUNDS) and got.count() == n


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, 1, None)], schema)).collect() == []
    rows = [(None, None, [1.0] * 16), (5, 1, [0.5] * 16), (5, 1, [0.5] * 16), (5, 2, [2.0] * 16), (6, 2, [3e38] * 16)]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, schema)).collect()
    # Components 128, 256 and 512: the entries end at 170 (of 128, 128 and 256) and 512, and the cut-off one keeps its own.
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 16 * 86 ** 2), (5, 0), (5, 16 * 42 ** 2), (5, 16 * 42 ** 2), (6, 0)]
    with pytest.raises(Exception, match="length"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, 1, [1.0] * 16), (2, 1, [1.0] * 32)], schema)).collect()


# ------------------------------------------------------------- URL filters


def plain_verdict(url):
    url = url or ""
    host, path = "", ""
    if "://" in url:
        rest = url.split("://", 1)[1]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest)[0][len(host):]
    fits = [(len(rule), rule, verdict) for verdict, rule in url_filters.RULES
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    low = re.sub("[A-Z]", lambda m: m[0].lower(), url)
    holds = lambda terms: sum(bool(re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", low)) for t in terms)
    return host, path, None, "block" if holds(url_filters.STRICT_TERMS) or holds(url_filters.SOFT_TERMS) >= url_filters.SOFT_LIMIT else "allow"


def test_url_verdicts(spark, tables):
    urls = [None, "", "no address", "://", "http://", "HTTP://A.Example.NET/EN/x", "http://a.example.net/en/x?y://z/q", "http://example.net/en", "http://net/",
            "http://planet/", "http://net", "http://x.net?/", "http://b.example.com/de/#t", "http://example.com/DE/", "http://org/fr/1", "http://a.org/fr",
            "http://free.example.com/free", "http://free-bets.example.com", "http://freebets.example.com/windows", "http://a.com/?q=PORN", "http://a.com/popcorn_xxx_1",
            "http://a.com/éxxx", "http://user@a.net:80/x", "http://" + "a." * 5000 + "com/" + "win-" * 9000, "http://ÀÉ.example.com/ß", "http://a.com/payday-loan", "free win"]
    urls += [r.url for r in spark.read.parquet(f"{tables}/sf0.01/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[-1], None)], "page_id long, url string, host string").repartition(3)
    got = {r.page_id: r for r in url_filters.filter_urls(pages).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == plain_verdict(url), url
    assert url_filters.filter_urls(pages.limit(0)).collect() == []


def test_longer_rules_win(spark):
    pages = spark.createDataFrame([(1, "http://a.b.com/x/y"), (2, "http://b.com/x/z"), (3, "http://c.com/")], "page_id int, url string")
    rules = [("block", "com"), ("allow", "b.com/x/"), ("block", "a.b.com/x/y")]
    assert [tuple(r)[3:5] for r in url_filters.filter_urls(pages, rules).orderBy("page_id").collect()] == [
        ("a.b.com/x/y", "block"), ("b.com/x/", "allow"), ("com", "block")]
