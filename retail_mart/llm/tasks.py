"""Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_mart.session import ship_package

# Texts of one Python step are held as Python objects; this many bytes at a time.
SLICE_BYTES = 8 << 20


def read_documents(spark, folder: str) -> DataFrame:
    """The ``documents`` table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``limit`` bytes of
    ``column``; a longer single text is a slice of its own."""
    for batch in batches:
        rows = max(1, batch.num_rows)
        size = batch.column(batch.schema.get_field_index(column)).nbytes
        step = max(1, min(rows, rows * limit // max(1, size)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, measure: Callable[[list[bytes]], dict[str, Sequence]], schema: str,
              columns: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Run ``measure`` over the texts and return ``columns`` of the documents
    beside what it returns: one list per further column of ``schema``.

    Nothing is shuffled, and a task holds one slice of texts at a time.
    """
    ship_package(docs.sparkSession)
    columns = list(columns)
    kinds = {f.name: f.type for f in to_arrow_schema(StructType.fromDDL(schema))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = measure(as_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), *(pa.array(found[name], kind) for name, kind in kinds.items())],
                names=[*columns, *kinds])

    kept = docs.select(*columns, F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, ", ".join([*(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in columns), schema]))


def in_share(column: str, parts: int, share: int):
    """Whether a row falls into share ``share`` of ``parts``, by the CRC-32 of
    the decimal id: the same rows in every run and on every cluster."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == share, F.lit(False))
