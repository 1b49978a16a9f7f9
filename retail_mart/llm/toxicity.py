"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
texts. A window of text that compresses better with the toxic dictionary than
with the ordinary one reads like toxic text. Both dictionaries are reduced to
the parts of words that set their class apart, since what both classes say often would
only add noise to the difference. How far the windows' differences make a
document toxic is calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.tasks import as_bytes, in_share, map_texts, read_documents

# Labelled documents of each class used for training, at most; texts beyond them add little.
TRAIN_DOCS = 2000
DICTIONARY_BYTES = 4 << 10
# Ends both dictionaries and every window. zstandard stores a short text as it is unless it saves
# several bytes; with this tail it always compresses, so each match with a dictionary counts.
TAIL = b"0123456789abcdefghijklmnopqrstuvwxyz/ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_BYTES = 48
# Length of the strings by which the classes are told apart, and how much more frequent one must be.
GRAM, LEAST_RATIO = 5, 30
WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW = re.compile(rb"(?s).{1,%d}(?:[\x00-\x20]|$)|.{%d}" % (WINDOW_BYTES, WINDOW_BYTES))
PARTS, HELD_OUT = 5, 0


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: list[float]
    mean: list[float]
    spread: list[float]


def without_near_copies(texts: list[bytes]) -> list[bytes]:
    """Keep one of texts that share the smallest hash of their three-word
    windows; many copies of one text would pass its words off as typical."""
    import xxhash

    seen: set[int] = set()
    out = []
    for text in texts:
        words = WORD.findall(text)
        windows = {b" ".join(w) for w in zip(words, words[1:], words[2:])} or {text}
        least = {min(xxhash.xxh64_intdigest(w, seed) for w in windows) for seed in range(4)}
        if not least & seen:
            out.append(text)
        seen |= least
    return out


def grams(text: bytes) -> set[bytes]:
    """The :data:`GRAM`-byte strings inside the words of a text and the spaces around them."""
    return {w[i:i + GRAM] for w in {b" " + w + b" " for w in WORD.findall(text)} for i in range(len(w) - GRAM + 1)}


def telling_grams(own: Counter, n_own: int, other: Counter, n_other: int) -> set[bytes]:
    """Strings that are many times as frequent in one class as in the other, by documents."""
    least = max(3, n_own // 50)
    return {g for g, n in own.items() if n >= least and (n + 1) * (n_other + 2) > LEAST_RATIO * (other[g] + 1) * (n_own + 2)}


def dictionary(texts: list[bytes], telling: set[bytes]) -> bytes:
    """A zstandard dictionary trained on what is telling in ``texts``. Training
    leaves out some of it, such as the words of a less common language; as far as
    there is room, they are put in front."""
    samples, seen = [], Counter()
    for text in texts:
        parts = set()
        for word in set(WORD.findall(text)):
            word = b" " + word + b" "
            hits = [i for i in range(len(word) - GRAM + 1) if word[i:i + GRAM] in telling]
            if hits:
                parts.add(word[hits[0]:hits[-1] + GRAM])
        seen.update(parts)
        samples.append(b"\0".join(sorted(parts)))
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [x for x in samples if len(x) >= 8], k=16, d=6, f=20).as_bytes()
    except zstandard.ZstdError:  # too little to train on
        trained = b""
    left_out = b"\0".join(sorted((x for x in seen if x not in trained), key=lambda x: (seen[x], x)))
    return (left_out + trained)[-DICTIONARY_BYTES:]


class Scorer:
    """Compresses windows with both dictionaries and weighs the differences."""

    def __init__(self, model: Model):
        self.model = model
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=WINDOW_BYTES, dict_size=DICTIONARY_BYTES + len(TAIL), min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0)

        def compressor(content: bytes):
            words = zstandard.ZstdCompressionDict(content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=params)
            compress = zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress
            return lambda window: len(compress(window + TAIL))

        self.toxic, self.ordinary = compressor(model.toxic), compressor(model.ordinary)

    def features(self, text: bytes) -> list[float]:
        """The largest differences in bytes, and how many stand out, alone and per window."""
        toxic, ordinary = self.toxic, self.ordinary
        gains = sorted([ordinary(w) - toxic(w) for w in WINDOW.findall(text.lower())], reverse=True)
        top = (gains + [0, 0, 0])[:3]
        out = sum(g >= 3 for g in gains)
        return [*top, np.log1p(out), out / max(len(gains), 1)]

    def score(self, text: bytes) -> float:
        m = self.model
        z = m.weights[0] + sum(w * (x - a) / s for w, x, a, s in zip(m.weights[1:], self.features(text), m.mean, m.spread))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> Model:
    """A model with both dictionaries and without weights."""
    sides = [(texts, Counter(g for t in texts for g in grams(t)), len(texts)) for texts in (toxic, ordinary)]
    return Model(*(dictionary(own[0], telling_grams(*own[1:], *other[1:])) for own, other in (sides, sides[::-1])), [], [], [])


def fit(toxic: list[bytes], ordinary: list[bytes], toxic_share: float = 0.5) -> Model:
    """Train both dictionaries on half of the texts and calibrate on the other.

    ``toxic_share`` is how common toxic texts are where the model will be used.
    With either class missing, every text scores the share of the class seen
    (one half if there is none).
    """
    toxic, ordinary = (without_near_copies([t.lower() for t in texts if t.strip()]) for texts in (toxic, ordinary))
    if len(toxic) < 4 or len(ordinary) < 4:
        share = (len(toxic) + 0.5) / (len(toxic) + len(ordinary) + 1)
        return Model(b"", b"", [float(np.log(share / (1 - share))), *[0.0] * 5], [0.0] * 5, [1.0] * 5)
    # Texts that a dictionary was trained on would look too typical to calibrate on.
    plain = dictionaries(toxic[::2], ordinary[::2])
    scorer = Scorer(plain)
    x = np.array([scorer.features(t) for t in toxic[1::2] + ordinary[1::2]], float)
    y = np.r_[np.ones(len(toxic[1::2])), np.zeros(len(ordinary[1::2]))]
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x = np.c_[np.ones(len(x)), (x - mean) / spread]
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge-regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (y - p) - w)
    w[0] += np.log(toxic_share / (1 - toxic_share) * (y == 0).sum() / (y == 1).sum())
    return plain._replace(weights=w.tolist(), mean=mean.tolist(), spread=spread.tolist())


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Fit on up to ``train_docs`` labelled documents of each class, picked by
    a hash of their id and never from the held-out share."""
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").where(~in_share("doc_id", PARTS, HELD_OUT)) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    order = F.xxhash64("doc_id")
    # Bounded by twice train_docs, so it may be broadcast.
    picked = chosen.where("toxic = 1").orderBy(order).limit(train_docs).unionAll(chosen.where("toxic = 0").orderBy(order).limit(train_docs))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = as_bytes(rows["text"].combine_chunks())
    return fit(*([t for t, y in zip(texts, rows["toxic"].to_pylist()) if y == c] for c in (1, 0)), share)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` between 0 and 1 (higher: likelier toxic) of
    every whole text. Null and empty texts score like a text without any
    telling window. Other columns are ignored; repeated rows each get a row."""
    state: list[Scorer] = []

    def measure(texts: list[bytes]) -> dict[str, list]:
        if not state:
            state.append(Scorer(model))
        return {"score": [state[0].score(t) for t in texts]}

    return map_texts(docs, measure, "score double")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the share of
    documents that training never saw marked."""
    docs = read_documents(spark, folder)
    model = train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", in_share("doc_id", PARTS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
