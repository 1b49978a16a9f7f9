"""Incremental intake of store CSV export files.

Files landing in a folder are picked up by a file stream, which records
every consumed file in its checkpoint, so each file is parsed once, also
across restarts. Each micro-batch numbers the lines of its files, parses
them like ``read_csv_typed`` and appends them, accepted or rejected, to one
table under its batch id, so a replayed batch overwrites what it wrote. A
file arriving again under a name already consumed is skipped: consumed
names are kept in a small table, one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.session import local_path, path_exists
from retail_mart.sources.csv import decode_path, number_lines, parse_lines, split_parsed


# By default a file stream ignores files a week older than the newest it has seen.
ANY_AGE = "36500d"

# What one batch takes in, so that many small files share the fixed cost of a
# batch and its memory doesn't grow with what has landed.
BATCH_BYTES = 256 << 20


def batch_limit(files_per_batch: int | None) -> dict[str, str]:
    """The option that limits a batch of a file stream: to a number of files if
    one is given, else to :data:`BATCH_BYTES`."""
    return {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {"maxBytesPerTrigger": str(BATCH_BYTES)}


class ExportSink:
    """``foreachBatch`` writer of parsed export lines under ``out``."""

    def __init__(self, landing: str, out: str):
        self.landing = landing.rstrip("/")
        self.out = out.rstrip("/")

    def _done_files(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, f"{self.out}/done_files"):
            return None
        done = spark.read.schema("file_name string, batch_id bigint").parquet(f"{self.out}/done_files")
        return done.where(F.col("batch_id") < batch_id).select("file_name")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path, root = decode_path(F.col("path")), local_path(self.landing).split("://", 1)[-1].lstrip("/") + "/"
        rel = path.substr(F.locate(root, path) + F.lit(len(root)), F.length(path))
        raw = batch.select(rel.alias("file_name"), "block", F.monotonically_increasing_id().alias("mid"), "line")
        done = self._done_files(spark, batch_id)
        if done is not None:
            raw = raw.join(done, on="file_name", how="left_anti")
        raw = raw.persist()
        try:
            parse_lines(number_lines(raw)).write.mode("overwrite").parquet(f"{self.out}/lines/batch_id={batch_id}")
            raw.select("file_name").distinct().write.mode("overwrite").parquet(
                f"{self.out}/done_files/batch_id={batch_id}")
        finally:
            raw.unpersist()


def start_export_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Start consuming CSV files from ``landing`` (any depth) into ``out``, in
    batches of ``files_per_batch`` files or else of up to :data:`BATCH_BYTES`."""
    stream = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .options(**batch_limit(files_per_batch))
        .option("maxFileAge", ANY_AGE)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                F.col("value").alias("line"))
    )
    writer = stream.writeStream.foreachBatch(ExportSink(landing, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_streamed_staging(spark: SparkSession, out: str) -> DataFrame:
    """Staging rows appended so far, with file name and line number."""
    return split_parsed(spark.read.parquet(f"{out}/lines"))[0]


def read_streamed_rejects(spark: SparkSession, out: str) -> DataFrame:
    return split_parsed(spark.read.parquet(f"{out}/lines"))[1]
