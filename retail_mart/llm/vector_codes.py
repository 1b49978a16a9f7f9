"""Short codes for vectors: product quantization over dictionaries of integers.

Components become integers. Vectors are stored in blocks; a block holds, per
dimension, its distinct integers once and for each vector the place of its
integer among them. To compare a block with a codebook, the squared difference
of every distinct integer to every entry is tabulated once. A vector's distance
to an entry is then a few table look-ups and additions, however many vectors
share the integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.session import materialize, ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger integers are cut to this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 4096

BLOCK = "rows array<struct<vec_id: {id}, label: {label}>>, sizes array<int>, integers array<bigint>, codes binary"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def to_integers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def write_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """The vectors as blocks with a dictionary of integers per dimension."""
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, BLOCK_ROWS) for b in batches for k in range(0, b.num_rows, BLOCK_ROWS)):
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            if len(values) != dims * batch.num_rows or set(np.diff(batch.column("embedding").offsets)) != {dims}:
                raise ValueError(f"vectors differ in length from the first one, which has {dims} components")
            found = [np.unique(column, return_inverse=True) for column in to_integers(values).reshape(-1, dims).T]
            rows = pa.StructArray.from_arrays([batch.column("vec_id"), batch.column("label")], names=["vec_id", "label"])
            one = lambda x, kind: pa.array([x], kind)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays([0, batch.num_rows], rows),
                one([len(own) for own, _ in found], pa.list_(pa.int32())),
                one(np.concatenate([own for own, _ in found]), pa.list_(pa.int64())),
                one(np.stack([at for _, at in found]).astype(np.uint16).tobytes(), pa.binary()),
            ], names=["rows", "sizes", "integers", "codes"])

    return materialize(vectors.mapInArrow(encode, BLOCK.format(id=kinds["vec_id"], label=kinds["label"])), "vector_blocks")


def nearest(block: dict, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector and part the nearest entry (of equally near ones the first) and
    its squared distance; and the vectors' integers, by dimension.

    ``books`` has the axes part, entry and place within the part.
    """
    parts, entries, width = books.shape
    integers = np.split(np.asarray(block["integers"], np.int64), np.cumsum(block["sizes"])[:-1])
    codes = np.frombuffer(block["codes"], np.uint16).reshape(parts * width, -1)
    chosen, error = np.empty((2, codes.shape[1], parts), np.int64)
    for p in range(parts):
        distance = np.zeros((codes.shape[1], entries), np.int64)
        for k in range(width):
            table = (integers[p * width + k][:, None] - books[p, :, k]) ** 2
            distance += table[codes[p * width + k]]
        chosen[:, p] = distance.argmin(axis=1)
        error[:, p] = distance.min(axis=1)
    return chosen, error, np.stack([own[at] for own, at in zip(integers, codes)])


def improve(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean (rounded down) of the parts nearest to
    it. Tasks send one row per entry in use, so the driver sees at most the
    size of the codebooks."""
    parts, entries, width = books.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for block in (row for batch in batches for row in batch.to_pylist()):
            chosen, _, vectors = nearest(block, books)
            for p in range(parts):
                order = np.argsort(chosen[:, p], kind="stable")
                used, starts, n = np.unique(chosen[order, p], return_index=True, return_counts=True)
                counts[p, used] += n
                sums[p, used] += np.add.reduceat(vectors[p * width:(p + 1) * width, order], starts, axis=1).T
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(counts[p, e], pa.int64()),
                                          pa.array(list(sums[p, e]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    found = blocks.select("sizes", "integers", "codes").mapInArrow(gather, "part int, entry int, n long, sums array<long>")
    total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width)])
    new = books.copy()
    for r in total.collect():
        new[r["part"], r["entry"]] = [int(r[f"s{k}"]) // r["n"] for k in range(width)]
    return new


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the vectors with the lowest ids, one vector per id."""
    lowest = vectors.select(F.col("vec_id").alias("id")).distinct().orderBy(F.col("id").asc_nulls_last()).limit(entries)
    first = vectors.join(F.broadcast(lowest), F.col("vec_id").eqNullSafe(F.col("id"))).groupBy("id").agg(F.min("embedding").alias("embedding"))
    rows = first.orderBy(F.col("id").asc_nulls_last()).collect()
    if not rows:
        return None
    if {len(r["embedding"]) for r in rows} != {len(rows[0]["embedding"])} or len(rows[0]["embedding"]) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    return to_integers(np.array([r["embedding"] for r in rows])).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by the nearest entry of each part's codebook.

    Components become ``floor(256 * x)``. The codebooks start from the vectors
    with the lowest ids and are improved ``rounds`` times over all vectors.
    Returns ``vec_id``, ``code`` (two hexadecimal digits per part), ``error``
    (squared distance to the coded entries), ``label_error`` (summed over the
    vectors of an equal label; null labels together) and ``codebooks_sha256``.

    Left out are vectors that are null, empty, or hold null or non-finite
    components. Repeated rows each give a row. Of rows that share an id, the smallest vector
    is the one a codebook may start from; a null id counts as the highest. With fewer ids than
    entries the codebooks are smaller, and an empty table gives an empty result.
    Components beyond 2^27 after scaling are cut to that, sums end at the largest long, and vectors of
    different lengths raise ValueError. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256, as a code has two hexadecimal digits per part")
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding")))
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    books = first_codebooks(vectors, parts, entries)
    if books is None:
        empty = f"vec_id {kinds['vec_id']}, code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], empty)
    blocks = write_blocks(vectors, parts * books.shape[2])
    for _ in range(rounds):
        books = improve(blocks, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.select(["sizes", "integers", "codes"]).to_pylist()):
                chosen, error, _ = nearest(block, books)
                text = chosen.astype(np.uint8).tobytes().hex()
                rows = batch.column("rows").slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays([
                    rows.field("vec_id"), rows.field("label"), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()),
                    pa.array(error.sum(axis=1), pa.int64())], names=["vec_id", "label", "code", "error"])

    coded = materialize(blocks.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit((1 << 63) - 1)).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return encode_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
