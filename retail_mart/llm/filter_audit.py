"""What each quality filter removes, in every order the filters may run in.

Five filters look at a document: four at its text alone, the fifth at whether a
document with a smaller id has the same text. A stream reads the documents file by
file, and keyed state remembers for each text the smallest id met so far. When a
smaller one arrives, the document that was thought to be the first is taken
back from the counters of its part and counted again as a copy. So
the counters are right after every micro-batch, whatever order the files come in.

A document's fate under any order follows from the set of filters it fails, of
which there are 32. The counters of these sets are all that the report needs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from retail_mart.llm.tasks import map_texts
from retail_mart.session import materialize, new_work_dir, ship_package
from retail_mart.streaming.exports import ANY_AGE

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")  # the filter of repeated texts
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that go on with a character of UTF-8
SYMBOLS = b"#$%&*|"
BATCHES = 4  # micro-batches that the files are dealt to, where there are enough
TEXTS_PER_STATE = 256  # kept together on average, because opening a state costs far more than a look-up in it

COUNTERS = "part string, fails int, good boolean, toxic boolean, n long"
KEYS = ["part", "fails", "good", "toxic"]
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, one bit each: A (under 200
    words), B (under half of the words are different), C (over 2% of the characters
    are capitals A-Z), D (holds one of ``#$%&*|``)."""
    words = text.split()
    characters = len(text) - (0 if text.isascii() else len(text) - len(text.translate(None, CONTINUED)))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 2 * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def measure(texts: list[bytes]) -> dict[str, list]:
    return {"text_key": [hashlib.blake2b(t, digest_size=16).digest() for t in texts], "fails": [failed_filters(t) for t in texts]}


def count_batch(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Count the documents of each Arrow batch, and name the first one of each text.

    Within a batch, all copies but those of the smallest id are counted as
    copies at once. What is left per text is one row with a ``text_key``, so a text that a
    third of all documents have reaches its state as a row per batch. The counters
    travel with any group of the batch.
    """
    group = lambda key: int.from_bytes(key[:8], "big") % groups
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("text_key", "doc_id", *KEYS))))
        lowest: dict[bytes, int] = {}
        for key, doc_id, *_ in rows:
            if doc_id is not None and doc_id <= lowest.get(key, doc_id):
                lowest[key] = doc_id
        firsts, counts = Counter(), Counter()
        for key, doc_id, part, fails, good, toxic in rows:
            first = doc_id is None or doc_id == lowest[key]
            counts[part, fails if first else fails | COPY, good, toxic] += 1
            if first and doc_id is not None:
                firsts[key, doc_id, part, fails, good, toxic] += 1
        out = [(group(row[0]), *row, n) for row, n in firsts.items()] + [(group(rows[0][0]), b"", 0, *row, n) for row, n in counts.items()]
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*out)) or [()] * 8, kinds)],
                                         names=["texts", "text_key", "doc_id", *KEYS, "n"])


def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass counters on, and correct them where a text has an earlier document
    than was thought. The state holds the smallest id of each text and where it is counted."""
    changes: Counter = Counter()
    held: dict[bytes, tuple[int, list[tuple]]] = {}
    for text, doc_id, *where in zip(*state.get) if state.exists else ():
        held.setdefault(text, (doc_id, []))[1].append(tuple(where))
    for frame in frames:
        for text, doc_id, *where, n in zip(*(frame[c].tolist() for c in ("text_key", "doc_id", *KEYS, "n"))):
            if not text:
                changes[tuple(where)] += n
                continue
            lowest, late = held.get(text, (doc_id, []))
            if doc_id <= lowest:
                held[text] = doc_id, [*(late if doc_id == lowest else []), (*where, n)]
            if doc_id >= lowest:
                late = [(*where, n)] if doc_id > lowest else []
            for part, fails, good, toxic, m in late:
                changes[part, fails, good, toxic] -= m
                changes[part, fails | COPY, good, toxic] += m
    if held:
        state.update(tuple(map(list, zip(*((text, doc_id, *where) for text, (doc_id, own) in held.items() for where in own)))))
    if changes:
        yield pd.DataFrame([(*where, n) for where, n in changes.items() if n], columns=[*KEYS, "n"])


STATE = "text_key array<binary>, doc_id array<long>, part array<string>, fails array<int>, good array<boolean>, toxic array<boolean>, n array<long>"


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Stream the documents of ``path`` and return how many of each part fail
    which filters: ``part``, ``fails`` (a bit per filter), ``good``, ``toxic`` and ``n``.

    The states lie where the session's state store keeps them: on the executors' heap
    (some 60 bytes a text), or in RocksDB if the session names it.
    """
    table = spark.read.parquet(path)
    files = len(table.inputFiles())
    groups = table.count() // TEXTS_PER_STATE + 1
    work = new_work_dir(spark, "filter_audit")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(mark) for c, mark in (("quality", "good"), ("toxic", "toxic"))])
    marks = materialize(marks, "marks")
    docs = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", -(-files // batches) or 1).option("maxFileAge", ANY_AGE)
            .parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, since a stream takes a plain path for a folder
            .select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text"))
    seen = map_texts(docs, measure, "text_key binary, fails int", columns=("doc_id", "part")).join(marks, "doc_id", "left")
    ship_package(spark)
    seen = seen.select("text_key", F.col("doc_id").cast("long"), "part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counted = seen.mapInArrow(lambda batches: count_batch(batches, groups), f"texts long, text_key binary, doc_id long, {COUNTERS}")
    changes = counted.groupBy("texts").applyInPandasWithState(settle, COUNTERS, STATE, "append", GroupStateTimeout.NoTimeout)

    query = (changes.writeStream.format("parquet").option("path", f"{work}/changes").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(COUNTERS).parquet(f"{work}/changes").groupBy(*KEYS).agg(F.sum("n").alias("n")).where("n > 0")


def step_table() -> tuple[list[tuple[str, int]], np.ndarray]:
    """All orders and steps, and for each figure and step the weight of every
    counter: each figure of the report is a sum of counters. The axes are figure, step and
    counter; a counter's place is 4 * failed filters + 2 * good + toxic."""
    place = np.arange(4 << len(FILTERS))
    fails, good, toxic = place >> 2, place >> 1 & 1, place & 1
    steps, rows = [], []
    for order in map("".join, permutations(FILTERS)):
        gone = np.zeros(len(place), bool)
        for k, name in enumerate(order, 1):
            own = (fails >> FILTERS.index(name) & 1).astype(bool)
            removed = own & ~gone
            rows.append([~gone & ~own, removed, own & gone, fails == 1 << FILTERS.index(name), removed & (good == 1), removed & (toxic == 1)])
            steps.append((order, k))
            gone |= own
    weights = np.array(rows, np.int64).transpose(1, 0, 2)
    names = np.array([order[k - 1] for order, k in steps])
    summed = {name: weights[FIGURES.index("removed"), names == name].sum(axis=0) for name in FILTERS}
    return steps, np.concatenate([weights, [[summed[name] for name in names]]])


def report_orders(counts: DataFrame) -> DataFrame:
    """The figures of every part, order and step from its counters (at most 128 a part)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, weights = step_table()
        orders, numbers = zip(*steps)
        for row in (row for batch in batches for row in batch.to_pylist()):
            counters = np.zeros(weights.shape[2], np.int64)
            for own in row["counters"]:
                counters[4 * own["fails"] + 2 * own["good"] + own["toxic"]] = own["n"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(steps), pa.string()), pa.array(orders), pa.array(numbers, pa.int32()), *map(pa.array, weights @ counters)],
                names=["part", "filter_order", "step", *FIGURES])

    grouped = counts.groupBy("part").agg(F.collect_list(F.struct(*KEYS[1:], "n")).alias("counters"))
    return grouped.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in FIGURES))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Audit all orders of the five filters over the documents stored at ``path``.

    Returns a row per ``part`` (each ``source``; null: empty), ``filter_order`` and
    ``step`` with the number of documents that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (it would remove them, but an earlier step did), ``unique_fails`` (they
    fail this filter only), ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``:
    what the filter removes, summed over all orders.

    A null text counts as empty, and all empty texts are equal. Documents that share their
    id and text are no copies of each other, and one without an id is never a copy and has none. A document labelled more than once is good
    or toxic if one label says so. Other columns are ignored; an empty table gives no rows.
    """
    return report_orders(count_failures(spark, path, labels, batches))


def audit_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of the ``documents`` table."""
    folder = folder.rstrip("/")
    return audit_filters(spark, f"{folder}/documents.parquet", spark.read.parquet(f"{folder}/labels.parquet"))
