"""Near-duplicate documents by SimHash.

Fingerprints are compared through the bit counts of their 32 two-bit segments.
Two fingerprints that differ in d bits have counts at a Manhattan distance of
at most d. Cut into blocks, the counts of such a pair agree fully in all but d
blocks, so each fingerprint is filed in a grid cell for every choice of blocks
that could be the equal ones, and only cell mates are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.components import connected_components, forest
from retail_mart.llm.tasks import map_texts, read_documents
from retail_mart.session import materialize, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = 32
PAIRS_BIT = np.uint64(0x5555555555555555)
SMALL_CELL = 64  # members compared by shifting; larger cells are searched breadth first


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    line = b" ".join(text.lower().split())
    if not line:
        return 0
    starts = np.flatnonzero(np.frombuffer(b" " + line, np.uint8) == 32)
    ends = np.append(starts[1:] - 1, len(line))[words - 1:].tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def grids(n: int, max_bits: int) -> list[np.uint64]:
    """Bit masks over the counts, one per choice of blocks that may be equal.
    More fingerprints get more and finer grids; the pairs found are the same."""
    blocks = max_bits + 2
    while blocks < SEGMENTS and comb(blocks, max_bits) < 500 and n / 2 ** (1.5 * SEGMENTS * (blocks - max_bits) / blocks) > 1000:
        blocks += 1
    edges = np.linspace(0, SEGMENTS, blocks + 1).astype(int)
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [np.uint64(sum(chosen)) for chosen in combinations(masks, blocks - max_bits)]


def file_in_cells(masks: list[np.uint64]):
    """Rows (cell, fingerprint, node) for each fingerprint and grid."""
    salts = np.random.default_rng(0).integers(1, 1 << 63, len(masks), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["fingerprint"].to_numpy().view(np.uint64)
            counts = (bits & PAIRS_BIT) + ((bits >> np.uint64(1)) & PAIRS_BIT)
            for mask, salt in zip(masks, salts):
                # A clash of two cells only adds comparisons.
                cell = ((counts & mask) ^ salt) * np.uint64(0x9E3779B97F4A7C15)
                cell = (cell ^ (cell >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch["fingerprint"], batch["node"]], names=["cell", "fingerprint", "node"])

    return run


def cell_links(bits: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect one cell's close fingerprints. Found members leave
    the search, so a crowd of near copies costs little more than its size."""
    a, b, left = [], [], np.arange(len(bits))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                a.append(node[found])
                b.append(np.full(len(found), node[at]))
                queue.extend(found.tolist())
    return a, b


def link_cell_mates(max_bits: int):
    """Compare the members of each cell; rows come sorted by cell."""

    def links(cell: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sizes = np.diff(np.append(starts, len(cell)))
        a, b = [], []
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            more = cell_links(bits[start:start + size], node[start:start + size], max_bits)
            a, b = a + more[0], b + more[1]
        rest = np.repeat(sizes <= SMALL_CELL, sizes)
        cell, bits, node = cell[rest], bits[rest], node[rest]
        at = np.arange(len(cell))
        for shift in range(1, SMALL_CELL):
            at = at[at + shift < len(cell)]
            at = at[cell[at] == cell[at + shift]]
            if not len(at):
                break
            near = at[np.bitwise_count(bits[at] ^ bits[at + shift]) <= max_bits]
            a.append(node[near])
            b.append(node[near + shift])
        a, b = forest(np.concatenate(a), np.concatenate(b)) if a else (node[:0], node[:0])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(batch[c].to_numpy() for c in ("cell", "fingerprint", "node"))
            whole = int(np.searchsorted(rows[0], rows[0][-1]))  # the last cell may go on in the next batch
            if whole:
                yield links(*_bits(held + [tuple(c[:whole] for c in rows)]))
                held = []
            held.append(tuple(c[whole:] for c in rows))
        if held:
            yield links(*_bits(held))

    return run


def _bits(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    cell, bits, node = (np.concatenate(c) for c in zip(*parts))
    return cell, bits.view(np.uint64), node


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer
    differing bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in the group. Texts shorter than a shingle are one shingle;
    null texts and texts without words have fingerprint zero, which links like
    any other. Rows with a null id are grouped but never name a group that has
    another id. Other columns are ignored; repeated rows each get a row.
    """
    ship_package(docs.sparkSession)
    if shingle_words < 1 or not 0 <= max_bits < SEGMENTS - 2:
        raise ValueError("shingles take one word or more; the bit distance lies below 30")

    def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
        return {"fingerprint": np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)}

    marked = materialize(map_texts(docs, measure, "fingerprint long"), "fingerprints")
    # One row per different fingerprint, however many copies it has.
    kinds = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")).where("node is not null"), "fingerprint_kinds")
    n = kinds.count()
    cells = kinds.mapInArrow(file_in_cells(grids(n, max_bits)), "cell long, fingerprint long, node long")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_cell_mates(max_bits), "a long, b long")
    groups = connected_components(links)
    kinds = kinds.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(kinds, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_copies(read_documents(spark, folder))
