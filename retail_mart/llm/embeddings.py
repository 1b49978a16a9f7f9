"""Near-duplicate vectors through navigable small-world graphs.

Vectors are compared within their label. A label's vectors are dealt into
shards; each shard builds a hierarchical small-world graph and answers for the
vectors of the other shards too, so every pair of shards meets once. Searches
follow the graph with a beam. Part of them is checked against all vectors of
the shard, and the beam is widened until the recall is right. Every link is
verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.components import connected_components, local_components
from retail_mart.session import materialize, ship_package

LEAST_COSINE = 0.93
SHARD_ROWS = 8192
NEIGHBOURS = 12
BEAM = 32
LEAST_RECALL = 0.98
AUDITED = 128  # searches checked per round
BATCH = 256


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    Rows are put into random order; the first sixteenth of each layer makes up
    the layer above it, so a layer is a prefix of the rows.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = vectors[self.order].astype(np.float32)  # exact enough to find the way
        sizes = [len(vectors)]
        while sizes[-1] > 16 * NEIGHBOURS:
            sizes.append(-(-sizes[-1] // 16))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(np.full((size, 2 * NEIGHBOURS), -1, np.int64))
            self._fill(size)

    def _fill(self, size: int) -> None:
        links, done = self.layers[-1], 0
        while done < size:
            new = np.arange(done, min(size, done + min(BATCH, max(done, 2 * NEIGHBOURS))))
            own = self.vectors[new]
            near = own @ own.T
            np.fill_diagonal(near, -2)
            ids, sims = np.tile(new, (len(new), 1)), near
            if done:
                found, cosine = self._beam(own, self._enter(own, len(self.layers) - 1, done), 2 * BEAM, len(self.layers) - 1)
                ids, sims = np.c_[ids, found], np.c_[sims, cosine]
            best = np.argsort(-sims, axis=1, kind="stable")[:, :3 * NEIGHBOURS]
            ids, sims = np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1)
            chosen = self._spread(ids, sims)
            links[new, :NEIGHBOURS] = chosen
            self._link_back(links, np.repeat(new, NEIGHBOURS), chosen.ravel())
            done = int(new[-1]) + 1

    def _link_back(self, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        """Links lead both ways. A node that gets more than it can hold keeps
        the most different close ones."""
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        ids = np.full((len(rows), links.shape[1] + count.max(initial=0)), -1)
        ids[:, :links.shape[1]] = links[rows]
        ids[np.repeat(np.arange(len(rows)), count), links.shape[1] + np.arange(len(target)) - np.repeat(first, count)] = source
        ids.sort(axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        ids = -np.sort(-ids, axis=1)  # links first
        full = (ids >= 0).sum(1) > links.shape[1]
        links[rows[~full]] = ids[~full, :links.shape[1]]
        if full.any():
            ids, own = ids[full], self.vectors[rows[full]]
            sims = np.where(ids >= 0, np.matmul(self.vectors[ids], own[:, :, None])[..., 0], -2)
            best = np.argsort(-sims, axis=1, kind="stable")[:, :3 * NEIGHBOURS]
            kept = self._spread(np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1))
            links[rows[full]] = np.pad(kept, ((0, 0), (0, links.shape[1] - kept.shape[1])), constant_values=-1)

    def _spread(self, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Pick neighbours, nearest first, that are closer to the node than to
        any picked before; fill up with the nearest left over."""
        n, k = ids.shape
        between = self.vectors[ids] @ self.vectors[ids].transpose(0, 2, 1)
        picked = np.zeros((n, k), bool)
        for j in range(k):
            covered = (picked & (between[:, j] > sims[:, j, None])).any(1)
            picked[:, j] = ~covered & (sims[:, j] > -2) & (picked.sum(1) < NEIGHBOURS)
        rank = np.argsort(~picked * 2 + (sims <= -2), axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.where(np.take_along_axis(sims, rank, 1) > -2, np.take_along_axis(ids, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)

    def _enter(self, queries: np.ndarray, layer: int, filled: int | None = None) -> np.ndarray:
        """Where searches enter a layer: the nearest row found in the layers above it."""
        top = len(self.layers[0]) if layer else filled or len(self.layers[0])
        at = (queries @ self.vectors[:min(top, filled or top)].T).argmax(1)
        for above in range(1, layer):
            at = self._beam(queries, at, 4, above)[0][:, 0]
        return at

    def _beam(self, queries: np.ndarray, start: np.ndarray, width: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest rows reached from ``start``, nearest first."""
        links, n = self.layers[layer], len(queries)
        width = min(width, len(links))
        ids = np.full((n, width), -1)
        sims = np.full((n, width), -2.0)
        ids[:, 0], sims[:, 0] = start, np.einsum("nd,nd->n", queries, self.vectors[start])
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no link
        seen[:, -1] = True
        seen[np.arange(n), start] = True
        opened = ids < 0
        live = np.arange(n)
        while len(live):
            step = min(4, width)
            first = np.argsort(opened[live], axis=1, kind="stable")[:, :step]
            fresh = ~np.take_along_axis(opened[live], first, 1)
            at = np.where(fresh, np.take_along_axis(ids[live], first, 1), -1)
            np.put_along_axis(opened_live := opened[live], first, True, 1)
            opened[live] = opened_live
            near = np.where(at[..., None] >= 0, links[at], -1).reshape(len(live), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near = np.where(seen[live[:, None], near], -1, near)
            seen[live[:, None], near] = True
            cosine = np.where(near >= 0, np.matmul(self.vectors[near], queries[live][:, :, None])[..., 0], -2.0)
            all_ids, all_sims = np.c_[ids[live], near], np.c_[sims[live], cosine]
            all_open = np.c_[opened[live], near < 0]
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            ids[live], sims[live] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            opened[live] = np.take_along_axis(all_open, best, 1)
            live = live[~opened[live].all(1)]
        return ids, sims

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) found with a cosine of about ``least`` or more. A beam
        that holds nothing else is widened, so no crowd of near copies is cut."""
        pairs, queries, least = [], queries.astype(np.float32), least - 1e-5
        for start in range(0, len(queries), BATCH):
            left, beam = np.arange(start, min(start + BATCH, len(queries))), width
            while len(left):
                if beam > width and 8 * beam > len(self.vectors):  # such a beam would visit most rows one by one
                    q, r = np.nonzero(queries[left] @ self.vectors.T >= least)
                    pairs.append((left[q], self.order[r]))
                    break
                ids, sims = self._beam(queries[left], self._enter(queries[left], len(self.layers) - 1), beam, len(self.layers) - 1)
                full = (sims[:, -1] >= least) & (beam < len(self.vectors))
                hit = (sims >= least) & ~full[:, None]
                pairs.append((np.repeat(left, hit.sum(1)), self.order[ids[hit]]))
                left, beam = left[full], 16 * beam
        return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.empty(0, int), np.empty(0, int))


class Shard:
    """Answers which of its vectors are close to given ones."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float):
        self.ids, self.copies, self.vectors, self.least = ids, copies, vectors, least
        self.graph = Graph(vectors)
        self.width = BEAM

    def links(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, own: bool) -> pa.RecordBatch:
        """Rows (a, b, n): links that connect what is close, and with b null
        how many vectors a is linked to."""
        self._widen(vectors, own)
        found = np.zeros((len(ids), len(self.ids)), bool)  # a byte for each pair that may be close, whatever the number of links
        for start in range(0, len(ids), BATCH):
            q, r = self.graph.within(vectors[start:start + BATCH], self.least, self.width)
            found[start + q, r] = True
        if own:  # found from either end
            found |= found.T
            np.fill_diagonal(found, False)
        nodes, base = (ids, 0) if own else (np.r_[ids, self.ids], len(ids))
        counts, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(ids), BATCH):
            near = found[start:start + BATCH]
            self._verify(vectors[start:start + BATCH], near)
            weight = near.astype(float)
            counts[start:start + len(near)] += (weight @ self.copies).astype(np.int64)
            if not own:
                counts[base:] += (copies[start:start + BATCH] @ weight).astype(np.int64)
            q, r = np.nonzero(near)
            a, b = group[start + q], group[base + r]
            joined, low = local_components(a[a != b], b[a != b])  # what is connected already needs no more links
            to = np.arange(len(nodes))
            to[joined] = low
            group = to[group]
        apart = group != np.arange(len(nodes))
        a, b = nodes[apart], nodes[group[apart]]
        nodes, counts = nodes[counts > 0], counts[counts > 0]
        return pa.RecordBatch.from_arrays([pa.array(np.r_[nodes, a], pa.int64()), pa.array([*[None] * len(nodes), *b.tolist()], pa.int64()),
                                           pa.array(np.r_[counts, np.zeros(len(a), np.int64)], pa.int64())], names=["a", "b", "n"])

    def _verify(self, vectors: np.ndarray, near: np.ndarray) -> None:
        """Keep the pairs whose cosine in double precision is high enough."""
        q, r = np.nonzero(near)
        if 8 * len(q) > near.size:  # for a crowd, one product of matrices is faster than a product for each pair
            near &= vectors @ self.vectors.T >= self.least
            return
        for i in range(0, len(q), 65536):
            own, other = q[i:i + 65536], r[i:i + 65536]
            near[own, other] = np.einsum("nd,nd->n", vectors[own], self.vectors[other]) >= self.least

    def _widen(self, vectors: np.ndarray, own: bool) -> None:
        """Compare searches with all close pairs of some vectors, and widen the
        beam until enough are found. Matches of vectors with themselves don't count, and
        where links are rare more vectors are looked at."""
        order = np.random.default_rng(1).permutation(len(vectors))
        for end in range(AUDITED, 8 * AUDITED + 1, AUDITED):
            audit = order[:end]
            exact = vectors[audit] @ self.vectors.T >= self.least
            if own:
                exact[np.arange(len(audit)), audit] = False
            if exact.sum() >= AUDITED or end >= len(order):
                break
        while exact.any() and self.width < len(self.vectors):
            missed = exact.copy()
            for start in range(0, len(audit), BATCH):
                q, r = self.graph.within(vectors[audit[start:start + BATCH]], self.least, self.width)
                missed[start + q, r] = False
            if missed.sum() <= (1 - LEAST_RECALL) * exact.sum():
                break
            self.width *= 2


def search_shards(least: float):
    """Build each shard from its own rows, which come first, and let the rows
    of other shards pass by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, members, shard = None, [], None

        def build() -> Iterator[pa.RecordBatch]:
            nonlocal shard, members
            if members:
                rows = [np.concatenate(c) for c in zip(*members)]
                shard, members = Shard(*rows, least), []
                yield shard.links(*rows, own=True)

        for batch in batches:
            keys = batch["shard"].to_pylist()
            guest = batch["guest"].to_pylist()
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1] or guest[i] != guest[i - 1]), len(keys)]
            for start, end in zip(cuts, cuts[1:]) if keys else ():
                part = batch.slice(start, end - start)
                vectors = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(end - start, -1)
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of huge or tiny numbers finite
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                rows = part["node"].to_numpy(), part["copies"].to_numpy(), vectors
                if keys[start] != name:
                    yield from build()
                    name, shard = keys[start], None
                if guest[start]:
                    yield from build()
                    if shard:
                        yield shard.links(*rows, own=False)
                else:
                    members.append(rows)
        yield from build()

    return run


def link_vectors(rows: DataFrame, least: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors of equal label with a cosine of ``least`` or more.

    ``rows`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.
    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable)
    and ``kept`` (it is that smallest one). Rows with a null id or label, and vectors
    that are null, empty, zero or hold a null or non-finite number, link with
    nothing; vectors of different length neither. Equal vectors are searched
    once. Other columns are ignored; repeated rows count as vectors of their own.
    """
    ship_package(rows.sparkSession)
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = rows.select("vec_id", "embedding", "label", F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite, F.lit(False)).alias("valid"))
    kinds = materialize(rows.where("valid").groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")), "vectors")
    sized = kinds.withColumn("size", F.size("embedding"))
    shards = sized.groupBy("label", "size").agg((1 + F.floor(F.count("*") / shard_rows)).alias("shards"))
    dealt = sized.join(shards, ["label", "size"]).withColumn("home", F.pmod(F.xxhash64("node"), F.col("shards")))
    # Of two shards one visits the other; which one alternates, so all get as many guests.
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda s: (s == F.col("home")) | ((F.col("home") < s) == ((F.col("home") + s) % 2 == 0)) & (s != F.col("home")))
    met = dealt.select("label", "size", "home", "node", "copies", "embedding", F.explode(met).alias("at"))
    met = met.select(F.concat_ws("/", F.col("label").cast("string"), "size", "at").alias("shard"), (F.col("at") != F.col("home")).alias("guest"), "node", "copies", "embedding")
    found = materialize(met.repartition("shard").sortWithinPartitions("shard", "guest").mapInArrow(search_shards(least), "a long, b long, n long"), "vector_links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    kinds = kinds.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", F.lit(True).alias("valid"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(kinds, ["label", "embedding", "valid"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of the ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
