"""Removal of passages that an earlier document already has.

Every 50-byte string that also starts in a document with a smaller id goes.
Sorting all suffixes of a corpus would show those strings side by side, but
most suffixes are unique. Three steps leave the unique ones out:

1. Anchors. In every 50-byte string the 16-byte string with the smallest hash
   is its anchor, so equal strings have equal anchors. About one suffix in 17
   starts at an anchor.
2. Fingerprints. Anchors are first compared by hashed fingerprints; only
   suffixes whose anchor occurs in two documents are exchanged.
3. Merge sort. Each block of documents sorts its suffixes and sends them as
   front-coded runs: of each only what follows the prefix it shares with the one
   before. The receiver merges the runs with a loser tree that remembers those
   prefixes and never compares them again.

A suffix carries the bytes before its anchor as well, in reverse, so that one
sort tells how far a match reaches to either side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.tasks import as_bytes, map_texts, read_documents, text_slices
from retail_mart.session import materialize, ship_package

LENGTH = 50
ANCHOR = 16
LEFT = LENGTH - ANCHOR  # bytes before an anchor that one string can hold
WIDTH = LENGTH + LEFT + 2  # of a sorted suffix: after the anchor's start, before it reversed, and both lengths
BLOCK_BYTES = 12 << 20
CHUNK = 1 << 17  # positions hashed at once, to stay in the processor's cache
COMPARED = 1 << 14  # suffixes compared at once, or one group of them
LAST_ID = (1 << 63) - 1  # stands for a null id


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of all strings in ``text``, and their hashes."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    low = np.uint64(CHUNK * 2 - 1)
    for start in range(0, len(text) - LENGTH + 1, CHUNK):
        h = text[start:start + CHUNK + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        step, factor = 1, 0x9E3779B97F4A7C15
        while step < ANCHOR:  # hash of twice as many bytes
            h = h[:-step] * np.uint64(factor) + h[step:]
            step, factor = 2 * step, factor * factor % (1 << 64)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        least = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # the leftmost of equal hashes
        span = 1
        while 2 * span <= LEFT + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span <= LEFT:
            rest = LEFT + 1 - span
            least = np.minimum(least[:-rest], least[rest:])
        at = (least & low).astype(np.int64)
        at = np.unique(at[np.r_[True, at[1:] != at[:-1]]])
        places.append(at + start)
        hashes.append(h[at])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(hashes)[first]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array, their ends, and the anchors inside: place, hash, text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    at, hashes = anchors(data)
    text = np.searchsorted(ends, at, "right")
    inside = at + ANCHOR <= ends[text] if len(at) else np.empty(0, bool)
    return data, ends, at[inside], hashes[inside], text[inside]


def marks(hashes: np.ndarray, parts: int) -> np.ndarray:
    """(part, fingerprint) of anchors as one number each."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def mark_anchors(parts: int):
    """Rows (part, block, marks): the fingerprints that a block's texts have,
    twice where two texts of a batch have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=BLOCK_BYTES):
            texts = {xxhash.xxh3_128_digest(t): t for t in as_bytes(batch["text"]) if len(t) >= LENGTH}
            _, _, _, hashes, text = joined(list(texts.values()))
            block = np.array([block_of(d, parts) for d in texts], np.int64)[text] if texts else text
            mark = marks(hashes, parts)
            order = np.lexsort((text, mark, block))
            block, mark, text = block[order], mark[order], text[order]
            same = (block[1:] == block[:-1]) & (mark[1:] == mark[:-1])
            first = np.r_[True, ~same][:len(mark)]
            several = np.bincount(np.cumsum(first) - 1, np.r_[False, same & (text[1:] != text[:-1])][:len(mark)])
            pick = np.repeat(np.flatnonzero(first), 1 + (several > 0))
            block, mark = block[pick], mark[pick]
            part = (mark >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])][:len(mark)])
            short = (mark & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(block[cuts]),
                                              pa.array([x.tobytes() for x in np.split(short, cuts[1:])] if len(cuts) else [], pa.binary())], names=["part", "block", "marks"])

    return run


def shared_marks(rows: pa.Table) -> pa.Table:
    """Of one part: the fingerprints of each block that two texts have."""
    each = [np.frombuffer(x, np.uint32) for x in rows["marks"].to_pylist()]
    values, counts = np.unique(np.concatenate(each), return_counts=True)
    often = values[counts > 1]
    by_block: dict[int, list[np.ndarray]] = {}
    for block, own in zip(rows["block"].to_pylist(), each):
        at = np.searchsorted(often, own)
        by_block.setdefault(block, []).append(own[often[np.minimum(at, len(often) - 1)] == own] if len(often) else own[:0])
    part = rows["part"][0].as_py()
    return pa.table([pa.array(list(by_block), pa.int64()), pa.array([part] * len(by_block), pa.int64()),
                     pa.array([np.unique(np.concatenate(x)).tobytes() for x in by_block.values()], pa.binary())], names=["block", "part", "marks"])


def block_of(digest: bytes, blocks: int) -> int:
    return int.from_bytes(digest[:7], "little") % blocks


def deal_texts(blocks: int):
    """Rows (block, id, digest, text): different texts, compressed, with the
    smallest id of a batch; copies of a text meet in one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in text_slices(batches):
            least: dict[bytes, list] = {}
            for text, doc_id in zip(as_bytes(batch["text"]), batch["id"].to_pylist()):
                row = least.setdefault(xxhash.xxh3_128_digest(text), [doc_id, text])
                row[0] = min(row[0], doc_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block_of(d, blocks) for d in least], pa.int64()), pa.array([r[0] for r in least.values()], pa.int64()),
                 pa.array(list(least), pa.binary()), pa.array([squeeze(r[1]) for r in least.values()], pa.binary())], names=["block", "id", "digest", "text"])

    return run


class Block(NamedTuple):
    """Different texts and the sorted suffixes of their shared anchors."""

    digests: list[bytes]
    ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray
    at: np.ndarray  # place of each suffix's anchor
    text: np.ndarray
    entry: np.ndarray  # of each anchor: its suffix among the different ones
    suffixes: np.ndarray  # (n, WIDTH) bytes, sorted within each part
    part: np.ndarray


def load_block(rows: pa.Table, shared: np.ndarray, parts: int) -> Block:
    """The same rows give the same block, in any order."""
    least: dict[bytes, list] = {}
    for digest, doc_id, text in zip(*(rows[c].to_pylist() for c in ("digest", "id", "text"))):
        row = least.setdefault(digest, [doc_id, text])
        row[0] = min(row[0], doc_id)
    digests = sorted(least)
    expand = zstandard.ZstdDecompressor().decompress
    data, ends, at, hashes, text = joined([expand(least[d][1]) for d in digests])
    mark = marks(hashes, parts)
    found = np.searchsorted(shared, mark)
    known = shared[np.minimum(found, len(shared) - 1)] == mark if len(shared) else np.zeros(len(mark), bool)
    at, text, part = at[known], text[known], (mark[known] >> np.uint64(32)).astype(np.int64)
    before = np.minimum(LEFT, at - np.r_[0, ends][text])
    after = np.minimum(LENGTH, ends[text] - at) if len(at) else at
    padded = np.r_[np.zeros(LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)]
    rows_ = np.zeros((len(at), WIDTH + 4), np.uint8)
    rows_[:, :4] = part.astype(">u4").view(np.uint8).reshape(-1, 4)
    reach = np.arange(LENGTH)
    for i in range(0, len(at), 1 << 16):
        some = slice(i, i + (1 << 16))
        rows_[some, 4:4 + LENGTH] = padded[at[some, None] + LEFT + reach] * (reach < after[some, None])
        back = reach[:LEFT]
        rows_[some, 4 + LENGTH:-2] = padded[at[some, None] + LEFT - 1 - back] * (back < before[some, None])
    rows_[:, -2], rows_[:, -1] = before, after
    order = np.argsort(rows_.view(f"S{WIDTH + 4}").ravel(), kind="stable")
    rows_ = rows_[order]
    whole = rows_.view(f"S{WIDTH + 4}").ravel()  # the last byte is never zero
    new = np.r_[True, whole[1:] != whole[:-1]][:len(rows_)]
    entry = np.empty(len(at), np.int64)
    entry[order] = np.cumsum(new) - 1
    return Block(digests, np.array([least[d][0] for d in digests], np.int64), data, ends, at, text, entry, rows_[new, 4:], part[order][new])


def shared_of(rows: pa.Table) -> np.ndarray:
    """The shared fingerprints sent to a block, as :func:`marks` writes them."""
    each = [(p << 32) | np.frombuffer(m, np.uint32).astype(np.uint64) for p, m in zip(rows["part"].to_pylist(), rows["marks"].to_pylist()) if m is not None]
    return np.sort(np.concatenate(each)) if each else np.empty(0, np.uint64)


def send_runs(parts: int):
    """A block's suffixes as one front-coded run for each part."""

    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        block = load_block(texts, shared_of(shared), parts)
        suffixes = block.suffixes
        ids = np.full(len(suffixes), LAST_ID)
        np.minimum.at(ids, block.entry, block.ids[block.text])
        cuts = np.flatnonzero(np.r_[True, block.part[1:] != block.part[:-1]][:len(suffixes)])
        prefix = np.zeros(len(suffixes), np.uint8)
        prefix[1:] = (suffixes[1:] != suffixes[:-1]).argmax(1)
        prefix[cuts] = 0
        rest = np.arange(WIDTH) >= prefix[:, None]
        out = []
        for start, end in zip(cuts, np.append(cuts[1:], len(suffixes))):
            out.append((int(block.part[start]), prefix[start:end].tobytes(), suffixes[start:end][rest[start:end]].tobytes(), ids[start:end].tobytes()))
        number = (texts if texts.num_rows else shared)["block"][0].as_py()
        part, prefixes, tails, docs = zip(*out) if out else ((), (), (), ())
        return pa.table([pa.array(part, pa.int64()), pa.array([number] * len(out), pa.int64()), pa.array(prefixes, pa.binary()), pa.array(tails, pa.binary()), pa.array(docs, pa.binary())],
                        names=["part", "block", "prefixes", "tails", "ids"])

    return run


def suffixes_of(prefixes: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """(shared prefix with the one before, suffix) of a front-coded run."""
    suffix, at = b"", 0
    for prefix in prefixes:
        end = at + WIDTH - prefix
        suffix = suffix[:prefix] + tails[at:end]
        at = end
        yield prefix, suffix


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> tuple[list[int], list[int], list[bytes]]:
    """Merge sorted runs with a loser tree.

    Returns, for each suffix in order, its run and the prefix it shares with
    the one before, and the different suffixes. Each contender in the tree knows the
    prefix it shares with the last one put out. The longer prefix wins without
    looking at a byte; only at equal length are the bytes behind it compared.
    """
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    heads: list[bytes] = [b""] * leaves
    runs = runs + [iter(())] * (leaves - len(runs))
    ended = (-1, b"")

    def meet(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """(winner, loser) of two (prefix, run); the loser's prefix is then the one it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        prefix = a[0]
        if prefix < 0:
            return a, b
        x, y = heads[a[1]], heads[b[1]]
        if x == y:
            return a, (WIDTH, b[1])
        shared = WIDTH - ((int.from_bytes(x[prefix:], "big") ^ int.from_bytes(y[prefix:], "big")).bit_length() + 7) // 8
        return (a, (shared, b[1])) if x < y else (b, (shared, a[1]))

    tree: list[tuple[int, int]] = [(-1, 0)] * leaves
    level = []
    for r, run in enumerate(runs):
        prefix, heads[r] = next(run, ended)
        level.append((prefix, r))
    node = leaves
    while len(level) > 1:
        node //= 2
        pairs = [meet(a, b) for a, b in zip(level[::2], level[1::2])]
        tree[node:node + len(pairs)] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    best = level[0]
    order, prefixes, different = [], [], []
    while best[0] >= 0:
        prefix, r = best
        order.append(r)
        prefixes.append(prefix)
        if prefix < WIDTH:
            different.append(heads[r])
        prefix, heads[r] = next(runs[r], ended)
        best, node = (prefix, r), (r + leaves) // 2
        while node:
            other = tree[node]
            if other[0] > best[0]:
                best, tree[node] = other, best
            elif other[0] == best[0]:
                best, tree[node] = meet(best, other)
            node //= 2
    return order, prefixes, different


def reach_of_matches(suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For different suffixes with a common anchor: bit p is set if the string
    that starts p bytes before the anchor is in a document with a smaller id."""
    out = np.zeros(len(suffixes), np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    right, left = np.zeros((LENGTH + 1, len(suffixes)), np.uint64), np.zeros((LEFT + 1, len(suffixes)), np.uint64)
    for hashes, own in ((right, suffixes[:, :LENGTH]), (left, suffixes[:, LENGTH:-2])):
        for i in range(own.shape[1]):
            hashes[i + 1] = (hashes[i] + own[:, i] + np.uint64(1)) * factor
            hashes[i + 1] ^= hashes[i + 1] >> np.uint64(29)
    for p in range(LEFT + 1):
        has = np.flatnonzero((suffixes[:, -2] >= p) & (suffixes[:, -1] >= LENGTH - p))
        key = right[LENGTH - p, has] * factor + left[p, has]
        order = np.argsort(key, kind="stable")
        key, has = key[order], has[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        if len(first):
            least = np.repeat(np.minimum.reduceat(ids[has], first), np.diff(np.append(first, len(key))))
            out[has[least < ids[has]]] |= np.uint64(1 << p)
    return out


def answer_runs(rows: pa.Table) -> pa.Table:
    """Merge one part's runs and tell each block, for each of its suffixes,
    the smallest id that has it and the matches of that document itself."""
    rows = rows.sort_by("block")
    order, prefixes, different = merge_runs([suffixes_of(p, t) for p, t in zip(rows["prefixes"].to_pylist(), rows["tails"].to_pylist())])
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"].to_pylist()])
    place = np.argsort(np.array(order), kind="stable")  # where each run's suffixes went
    merged = np.empty(len(ids), np.int64)
    merged[place] = ids
    prefix = np.array(prefixes)
    first = np.flatnonzero(prefix < WIDTH)
    least = np.minimum.reduceat(merged, first)
    group = np.cumsum(prefix[first] < ANCHOR)
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    reach = np.zeros(len(first), np.uint64)
    if len(several):
        # Some groups at a time: comparing takes many times the memory of the suffixes.
        ends = np.flatnonzero(np.diff(group[several], append=-1)) + 1
        for some in np.split(several, np.unique(ends[np.minimum(np.searchsorted(ends, np.arange(COMPARED, len(several), COMPARED)), len(ends) - 1)])):
            own = np.frombuffer(b"".join([different[i] for i in some]), np.uint8).reshape(-1, WIDTH)
            reach[some] = reach_of_matches(own, least[some])
    kind = (np.cumsum(prefix < WIDTH) - 1)[place]
    cuts = np.cumsum([len(x) // 8 for x in rows["ids"].to_pylist()])[:-1]
    return pa.table([rows["block"].combine_chunks(), rows["part"].combine_chunks(), pa.nulls(rows.num_rows, pa.binary()),
                     pa.array([x.tobytes() for x in np.split(least[kind], cuts)], pa.binary()), pa.array([x.tobytes() for x in np.split(reach[kind], cuts)], pa.binary())],
                    names=["block", "part", "marks", "least", "reach"])


def cut_texts(parts: int, keep_text: bool):
    """Remove what the answers show and describe what is left of each text."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = load_block(texts, shared_of(answers), parts) if texts.num_rows else None
        if block is None:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.binary())], names=["id", "digest", "n_removed", "n_spans", "kept_sha256", "kept"])
        rows = sorted((p, a, b) for p, a, b in zip(answers["part"].to_pylist(), answers["least"].to_pylist(), answers["reach"].to_pylist()) if a is not None)
        least = np.frombuffer(b"".join([r[1] for r in rows]), np.int64)[block.entry]
        reach = np.frombuffer(b"".join([r[2] for r in rows]), np.uint64)[block.entry]
        before, after = block.suffixes[block.entry, -2].astype(np.int64), block.suffixes[block.entry, -1].astype(np.int64)
        # A later document has all strings of the suffix from the first one.
        whole = (block.ids[block.text] > least) & (before + after >= LENGTH)
        far = np.where(whole, before, np.frexp(reach.astype(float))[1] - 1)
        near = np.where(whole, LENGTH - after, np.frexp((reach & (~reach + np.uint64(1))).astype(float))[1] - 1)
        hit = whole | ((block.ids[block.text] == least) & (reach > 0))
        first, last = block.at[hit] - far[hit], block.at[hit] - np.maximum(near[hit], 0) + LENGTH
        of_text = np.searchsorted(block.text[hit], np.arange(len(block.ends) + 1)).tolist()
        out = []
        for i, (digest, doc_id, start, end) in enumerate(zip(block.digests, block.ids.tolist(), np.r_[0, block.ends[:-1]].tolist(), block.ends.tolist())):
            hits = slice(of_text[i], of_text[i + 1])
            edge = np.zeros(end - start + 1, np.int32)
            np.add.at(edge, first[hits] - start, 1)
            np.add.at(edge, last[hits] - start, -1)
            own = np.cumsum(edge[:-1]) > 0
            kept = block.data[start:end][~own].tobytes()
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((doc_id, digest, end - start - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                        whole_characters(block.data[start:end], own) if keep_text else None))
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["id", "digest", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def whole_characters(text: np.ndarray, gone: np.ndarray) -> bytes:
    """What is left of a UTF-8 text when a character goes with any of its bytes."""
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    if not gone.any() or not len(starts):
        return text.tobytes()
    lost = np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(text))))
    return text[starts[0]:][~lost].tobytes()


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a
    document with a smaller id, judged on the texts as given.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` (of the bytes left); with ``keep_text`` also ``text``,
    what is left without broken characters. Null texts are empty and texts under 50 bytes
    stay whole. A null id counts as the largest; rows with one id never remove
    from each other. Other columns are ignored; repeated rows each get a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), text.alias("text"))
    parts = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)

    marked = docs.select("text").mapInArrow(mark_anchors(parts), "part long, block long, marks binary")
    shared = materialize(marked.groupBy("part").applyInArrow(shared_marks, "block long, part long, marks binary"), "shared_anchors")
    texts = docs.select("id", "text").mapInArrow(deal_texts(parts), "block long, id long, digest binary, text binary")
    runs = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_runs(parts), "part long, block long, prefixes binary, tails binary, ids binary")
    answers = runs.groupBy("part").applyInArrow(answer_runs, "block long, part long, marks binary, least binary, reach binary")
    answers = answers.unionByName(shared, allowMissingColumns=True)
    cut = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut_texts(parts, keep_text), "id long, digest binary, n_removed long, n_spans long, kept_sha256 string, kept binary")

    def describe(texts: list[bytes]) -> dict[str, list]:
        return {"n_bytes": [len(t) for t in texts], "digest": [xxhash.xxh3_128_digest(t) for t in texts],
                "short": [t.decode() if len(t) < LENGTH else None for t in texts]}

    # The first copy of a text has a row in `cut`; later ones go whole unless they are short.
    rows = map_texts(docs, describe, "n_bytes long, digest binary, short string", ("doc_id", "id"))
    found = rows.join(cut, ["id", "digest"], "left")
    short = F.col("short").isNotNull()
    left = [F.when(F.col("n_removed").isNotNull(), F.col(c)).when(short, a).otherwise(b).alias(c) for c, a, b in (
        ("n_removed", F.lit(0), F.col("n_bytes")), ("n_spans", F.lit(0), F.lit(1)), ("kept_sha256", F.sha2(F.col("short").cast("binary"), 256), F.sha2(F.lit(b""), 256)))]
    kept = F.coalesce(F.col("kept").cast("string"), F.col("short"), F.lit("")).alias("text")
    return found.select("doc_id", "n_bytes", *left, *[kept] * keep_text)


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats of earlier documents take from every document."""
    return remove_repeats(read_documents(spark, folder))
