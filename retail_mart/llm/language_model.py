"""Language-model scores from a weighted backoff automaton.

Word counts of the whole corpus give every token a smoothed probability.
N-grams that training texts hold twice or more are the automaton's states and
arcs: an arc reads the next word with its discounted probability, and a failure
arc drops the oldest word of the history at the price of its backoff weight.

The model grows with the corpus, so no task holds all of it. Texts are numbered
word by word once and stored in blocks; n-grams belong, by their hash, to parts.

1. Blocks send their n-grams, as short fingerprints, with their counts. Parts
   add them up and answer with the total of each.
2. Backoff weights also depend on words that follow a history in other blocks.
   Of all blocks that have an n-gram, the part names one to report it, and each
   block gets the weights of its own histories back.
3. Each block builds the automaton of its own n-grams and walks its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.tasks import as_bytes, in_share, read_documents, text_slices
from retail_mart.session import materialize, new_work_dir, ship_package

BLOCK_BYTES = 4 << 20  # text of one block; one part is for as much text
MOST_BUCKETS = 50_000
FINGERPRINT_BITS = 40  # of an n-gram, beyond those that tell its part
LEAST = 2  # occurrences in training texts that bring an n-gram into the model
DISCOUNT = 0.5
ORDER = 3
PIECE = 64  # tokens of a text that are read one after another
END = b""  # no word is empty
PARTS, HELD_OUT = 7, 2


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space, then the end token."""
    words = text.lower().split()
    words.append(END)
    return words


@cache
def codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """One of each for a whole worker: making them takes longer than most of what they are used for."""
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with the first bytes of all of them first."""
    return codec()[0].compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T))


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(codec()[1].decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.empty(planes.shape[::-1], np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = plane
    return values.view(kind).ravel()


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(docs: DataFrame) -> DataFrame:
    """One row for each block of texts: ids, training flags and token counts of
    the texts, hashes of the block's different words, and every token's number
    among them."""
    limit = BLOCK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(text_slices(batches, limit=limit)):
            number = Numbers()
            each = []
            for text in as_bytes(part["text"]):
                words = tokens(text)
                each.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
            hashes = np.array([xxhash.xxh3_64_intdigest(w) | 1 for w in number], np.uint64)
            whole = lambda values: pa.ListArray.from_arrays([0, part.num_rows], values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + i]), whole(part["doc_id"]), whole(part["learn"]), whole(pa.array([len(x) for x in each], pa.int64())),
                 pa.array([sum(map(len, each))], pa.int64()), pa.array([pack(hashes)]), pa.array([pack(np.concatenate(each))])],
                names=["block", "doc_id", "learn", "sizes", "n_tokens", "words", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"block long, doc_id array<{kind}>, learn array<boolean>, sizes array<long>, n_tokens long, words binary, tokens binary")


class Block(NamedTuple):
    """The tokens of some texts, one after another, and their n-grams."""

    starts: np.ndarray  # of each text
    token: np.ndarray  # number of each token's word
    keys: np.ndarray  # sorted hashes of the different n-grams; those of words are odd
    n: np.ndarray  # how often the block's training texts have each
    entry: np.ndarray  # (order, tokens): the n-gram that ends at a token, among the keys; -1 near the start of a text


def sorted_places(keys: np.ndarray) -> np.ndarray:
    """The places of the keys in sorted order. Numbers sort much faster than places do,
    so each place is first sorted in the last bits of its key; what these bits decide comes after."""
    bits = np.uint64(len(keys).bit_length())
    if len(keys) and int(keys.max()).bit_length() + int(bits) <= 64:  # there is room for both
        return (np.sort(keys << bits | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    both = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    place = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[place]
    return place if (found[1:] >= found[:-1]).all() else place[np.argsort(found, kind="stable")]


def load_block(row: pa.Table, order: int, count: bool = True) -> Block:
    """The same row always gives the same keys. Without ``count``, ``n`` stays empty."""
    sizes = row["sizes"].combine_chunks().flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    learn = count and np.repeat(row["learn"].combine_chunks().flatten().to_numpy(zero_copy_only=False), sizes)
    words, token = unpack(row["words"][0].as_py(), np.uint64), unpack(row["tokens"][0].as_py(), np.uint32)
    word = words[token]
    gram, grams, short = word, [words], []
    for k in range(1, order):
        h = gram.copy()
        h[1:] = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        gram = h & ~np.uint64(1)
        short.append(np.concatenate([starts[sizes > i] + i for i in range(k)]))  # no n-gram ends so near the start of a text
        grams.append(gram.copy())
        grams[-1][short[-1]] = words[0]
    every = np.concatenate(grams)  # one sort for n-grams of all lengths
    sort = sorted_places(every)
    found = every[sort]
    new = np.r_[True, found[1:] != found[:-1]]
    own = np.empty(len(every), np.int32)
    own[sort] = np.cumsum(new, dtype=np.int32) - 1
    entry = np.concatenate([own[:len(words)][token], own[len(words):]]).reshape(order, -1)
    for k, at in enumerate(short, 1):
        entry[k, at] = -1
    keys = found[new]
    n = np.bincount(entry[:, learn].ravel() + 1, minlength=len(keys) + 1)[1:] if count else np.empty(0, np.int64)
    return Block(starts, token, keys, n, entry)


def is_word(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(1) == 1


def by_part(block: int, parts: int, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row for each part that has some of the sorted keys. Words keep whole
    keys. Those of longer n-grams are cut to fingerprints which, at any size of
    the corpus, about one in a million n-grams shares with another."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    split = lambda x: np.split(x, cuts[1:]) if len(cuts) else []
    cut = np.uint64(max(1, 64 - FINGERPRINT_BITS - parts.bit_length()))
    short = np.where(is_word(keys), keys, keys >> cut << cut)
    return pa.table({"part": pa.array(part[cuts], pa.int64()), "block": pa.array([block] * len(cuts), pa.int64()),
                     "keys": pa.array([pack(np.diff(k, prepend=np.uint64(0))) for k in split(short)], pa.binary()),
                     **{name: pa.array([pack(x) for x in split(v)], pa.binary()) for name, v in values.items()}})


def joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """What the parts answered, in the order of the keys asked for."""
    found = sorted((p, x) for p, x in zip(rows["part"].to_pylist(), rows[column].to_pylist()) if x is not None)
    return np.concatenate([np.empty(0, kind), *(unpack(x, kind) for _, x in found)])


def summed(rows: pa.Table, kind: type, *columns: str) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Of one part: different keys, for each row the places of its own among them, and sums by key."""
    each = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    every = np.concatenate(each)
    sort = sorted_places(every)
    found = every[sort]
    new = np.r_[True, found[1:] != found[:-1]]
    entry = np.empty(len(every), np.int64)
    entry[sort] = np.cumsum(new) - 1
    keys = found[new]
    sums = [np.bincount(entry, np.concatenate([unpack(x, kind) for x in rows[column].to_pylist()]), len(keys)).astype(kind) for column in columns]
    return keys, np.split(entry, np.cumsum([len(k) for k in each])[:-1]), sums


def ask_counts(parts: int, order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A block's n-grams and how often its training texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                block = load_block(row, order)
                yield from by_part(row["block"][0].as_py(), parts, block.keys, n=block.n).to_batches()

    return run


def add_counts(rows: pa.Table) -> pa.Table:
    """Counts over all blocks, zero for n-grams outside the model, and, for words and the
    n-grams in it, whether the block is the one to report them. The first row also tells how many
    training tokens and different ones the part has."""
    keys, entries, (n,) = summed(rows, np.int64, "n")
    word = is_word(keys)
    n[~word & (n < LEAST)] = 0
    kept = word | (n > 0)
    reporter = np.zeros(len(keys), np.int64)
    for i, entry in enumerate(entries):
        reporter[entry] = i
    rest = [0] * (rows.num_rows - 1)
    return pa.table({"block": rows["block"], "part": rows["part"], "n": pa.array([pack(n[e]) for e in entries], pa.binary()),
                     "report": pa.array([pack(((reporter[e] == i) & (n[e] > 0)).view(np.uint8)) for i, e in enumerate(e[kept[e]] for e in entries)], pa.binary()),
                     "total": pa.array([int(n[word].sum()), *rest], pa.int64()), "kinds": pa.array([int((n[word] > 0).sum()), *rest], pa.int64())})


def load_model(row: pa.Table, answers: pa.Table, order: int) -> Block:
    """A block with counts of the whole corpus, of words and of the n-grams in the model; all others have no entry.

    No n-gram counts more often than the shorter ones in it, which also settles
    most cases of two with the same fingerprint."""
    block = load_block(row, order, count=False)
    n = joined(answers, "n", np.int64)
    kept = (n > 0) | is_word(block.keys)
    number = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1).astype(np.int32)  # the last one is for no n-gram
    n, entry = np.append(n[kept], 0), number[block.entry]
    for k in range(1, order):
        at = np.flatnonzero(entry[k] >= 0)
        gram = entry[k, at]
        n[gram] = np.minimum(n[gram], np.minimum(n[entry[k - 1, at - 1]], n[entry[k - 1, at]]))
        n[gram[n[gram] < LEAST]] = 0
        entry[k, at[n[gram] == 0]] = -1
    return block._replace(keys=block.keys[kept], n=n[:-1], entry=entry)


def probabilities(block: Block, size: int) -> np.ndarray:
    """Probability of each n-gram's last word after the others. ``size`` is the smoothed total."""
    p = (block.n + 1) / size
    for k in range(1, len(block.entry)):
        at = np.flatnonzero(block.entry[k] >= 0)
        p[block.entry[k, at]] = (block.n[block.entry[k, at]] - DISCOUNT) / block.n[block.entry[k - 1, at - 1]]
    return p


def missed(block: Block) -> np.ndarray:
    """Which n-grams are left by a failure arc somewhere in the block."""
    found = np.zeros(len(block.n), bool)
    follows = np.ones(block.token.shape, bool)
    follows[block.starts] = False
    for k in range(1, len(block.entry)):
        at = np.flatnonzero(follows & (block.entry[k] < 0))
        history = block.entry[k - 1, at - 1]
        found[history[history >= 0]] = True
    return found & (block.n >= LEAST)


def ask_weights(parts: int, order: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Histories whose weights a block needs, and what the followers that it reports add up to."""

    def run(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = load_model(row, answers, order)
        p, report = probabilities(block, size), joined(answers, "report", np.uint8) > 0
        own, lower = np.zeros(len(p)), np.zeros(len(p))
        for k in range(1, order):
            last = np.full(len(p), -1)  # a place of each n-gram
            at = np.flatnonzero(block.entry[k] >= 0)
            last[block.entry[k, at]] = at
            at = last[report & (last >= 0)]
            history = block.entry[k - 1, at - 1]
            own += np.bincount(history, p[block.entry[k, at]], len(p))
            lower += np.bincount(history, p[block.entry[k - 1, at]], len(p))
        left = missed(block)
        asked = left | (own > 0)
        return by_part(row["block"][0].as_py(), parts, block.keys[asked], own=own[asked], lower=lower[asked], asked=left[asked].view(np.uint8))

    return run


def add_weights(rows: pa.Table) -> pa.Table:
    """log10 of the backoff weight of each history asked for; zero without followers."""
    _, entries, (own, lower) = summed(rows, np.float64, "own", "lower")
    back = np.log10(np.maximum(1 - own, 1e-12) / np.maximum(1 - lower, 1e-12)).astype(np.float32)
    asked = [unpack(x, np.uint8) > 0 for x in rows["asked"].to_pylist()]
    return pa.table({"block": rows["block"], "part": rows["part"], "back": pa.array([pack(back[e[a]]) for e, a in zip(entries, asked)], pa.binary())})


class Automaton:
    """States are histories: 0 is the empty one, any other the place of its n-gram in the model plus 1.

    An arc leads from a state by a word to the longest history that the model
    has for what was read. Where a state has no arc for a word, its failure arc
    leads to the history without its oldest word.
    """

    def __init__(self, block: Block, log: np.ndarray, back: np.ndarray):
        order, m = len(block.entry), len(block.n)
        source, target = np.zeros(m, np.int64), np.zeros(m, np.int64)
        word = np.full(m, -1)
        fail = np.zeros(m + 1, np.int64)
        for k, entry in enumerate(block.entry):
            at = np.flatnonzero(entry >= 0)
            gram = entry[at]
            word[gram] = block.token[at]
            if k:
                source[gram] = block.entry[k - 1, at - 1] + 1
                fail[gram + 1] = block.entry[k - 1, at] + 1
            target[gram] = gram + 1 if k < order - 1 else fail[gram + 1]
        arcs = np.flatnonzero(word >= 0)
        target[block.n < LEAST] = 0  # nothing in the model follows a word seen once
        target[word == block.token[-1]] = 0  # nor the end of a text
        source, word, target, log, back = source[arcs], word[arcs], target[arcs], log[arcs], np.append(0.0, back)
        left = np.zeros(m + 1, bool)
        left[source] = True
        for _ in range(1, order):  # what leads to a history without arcs here goes on by its failure arc at once
            on = np.flatnonzero(~left[target])
            log[on] += back[target[on]]
            target[on] = fail[target[on]]
        self.kinds, self.memory = int(word.max()) + 1, order - 1
        key = source * self.kinds + word
        sort = sorted_places(key.astype(np.uint64))
        self.keys, self.log, self.target = np.append(key[sort], -1), log[sort], target[sort]  # the last one is no arc
        self.back, self.fail = back, fail

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: its log10 probability and the state that follows."""
        log, state = np.zeros(len(state)), state.copy()
        on = np.arange(len(state))
        while len(on):  # the empty history has an arc for every word
            key = state[on] * self.kinds + word[on]
            arc = key.copy()  # the arcs of the empty history come first, one for each word
            longer = np.flatnonzero(key >= self.kinds)
            arc[longer] = np.searchsorted(self.keys[:-1], key[longer])
            found = self.keys[arc] == key
            at, arc = on[found], arc[found]
            log[at] += self.log[arc]
            state[at] = self.target[arc]
            on = on[~found]
            log[on] += self.back[state[on]]
            state[on] = self.fail[state[on]]
        return log, state

    def score(self, token: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each text.

        Texts are read in pieces, side by side. No state remembers more than a few
        words, so reading those before a piece leads to the state it begins in.
        """
        ends = np.append(starts[1:], len(token))
        pieces = -(-(ends - starts) // PIECE)
        text = np.repeat(np.arange(len(starts)), pieces)
        begin = starts[text] + PIECE * (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text])
        log, state = np.zeros(len(token)), np.zeros(len(text), np.int64)
        for step in range(-self.memory, PIECE):
            place = begin + step
            on = np.flatnonzero((place >= starts[text]) & (place < ends[text]))
            found, state[on] = self.read(state[on], token[place[on]])
            if step >= 0:
                log[place[on]] = found
        return np.add.reduceat(log, starts)


def score_block(order: int, size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a block's automaton and walk its texts."""

    def run(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = load_model(row, answers, order)
        log = np.log10(probabilities(block, size))
        back = np.zeros(len(log))
        back[missed(block)] = joined(answers, "back", np.float32)
        automaton = Automaton(block, log, back)
        ends = np.append(block.starts[1:], len(block.token))
        add = lambda x: np.add.reduceat(x, block.starts)
        return pa.table({"doc_id": row["doc_id"].combine_chunks().flatten(), "n_tokens": ends - block.starts,
                         "n_known": add((block.n[block.entry[0]] > 0).astype(np.int64)), "base_score": add(log[block.entry[0]]),
                         "score": automaton.score(block.token, block.starts)})

    return run


def in_buckets(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Write the rows once, in buckets of ``column``, so that grouping by it needs no shuffle."""
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered_words")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files stay, as those of other intermediate tables
    return written


def score_texts(docs: DataFrame, learn, order: int = ORDER) -> DataFrame:
    """Score every whole text by a model learnt from the rows where the column
    expression ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (single words, add-one
    smoothed) and ``score`` (the automaton), both as log10 probabilities. Null
    and empty texts hold just the end token. Without any training row all
    tokens are unknown. Other columns are ignored; repeated rows each get a row.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    blocks = in_buckets(number_words(docs), "block", min(parts, MOST_BUCKETS))
    texts = blocks.groupBy("block")

    asked = blocks.mapInArrow(ask_counts(parts, order), "part long, block long, keys binary, n binary")
    counts = materialize(asked.groupBy("part").applyInArrow(add_counts, "block long, part long, n binary, report binary, total long, kinds long"), "ngram_counts")
    total, kinds = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    size = total + kinds + 1
    counts = counts.select("block", "part", "n", "report")
    asked = texts.cogroup(counts.groupBy("block")).applyInArrow(ask_weights(parts, order, size), "part long, block long, keys binary, own binary, lower binary, asked binary")
    weights = asked.groupBy("part").applyInArrow(add_weights, "block long, part long, back binary")
    answers = counts.drop("report").unionByName(weights, allowMissingColumns=True)
    scored = texts.cogroup(answers.groupBy("block")).applyInArrow(
        score_block(order, size), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from all but the held-out share."""
    held_out = in_share("doc_id", PARTS, HELD_OUT)
    scored = score_texts(read_documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
