"""Spark session settings and shared folders for the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, UTC dates, adaptive query
# execution (partition coalescing and skew-join splitting), and Arrow for
# the few Python steps.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "retail_mart", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`JOB_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables: the cluster's
    ``spark.checkpoint.dir``, which is also where ``DataFrame.checkpoint``
    writes.

    Only a local-mode session without the setting gets a fresh private
    folder (and the setting is filled in); on a cluster a machine-local
    folder would be lost with its executor, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="retail_mart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and
    continue from the written copy.

    This cuts the lineage: later passes read the copy (only the columns
    they use) instead of recomputing the plan, and a lost executor costs a
    re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Bytes of a stored table for each shuffle partition. Lines take some fifteen times as much in memory.
SHUFFLE_BYTES = 8 << 20
# Most shuffled bytes that are merged for one task. Sorted lines take some three times as much in memory.
MERGED_BYTES = 16 << 20


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Raise the session's number of shuffle partitions to one for every
    :data:`SHUFFLE_BYTES` of the files under ``path``; it is never lowered.

    What a task sorts or joins then stays about the same size however large the
    table is. Adaptive execution merges partitions that turn out small, from now
    on up to :data:`MERGED_BYTES`, or less if the session says so.
    """
    fs, p = _fs(spark, path)
    wanted = -(-fs.getContentSummary(p).getLength() // SHUFFLE_BYTES) if fs.exists(p) else 0
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(merged)) > MERGED_BYTES:
        spark.conf.set(merged, str(MERGED_BYTES))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Use ``path`` as the checkpoint folder unless the session already names one."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", path)
    work_root(spark)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path



_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session:
    zip it once per Spark context and add the zip to the context, as
    ``--py-files`` would. Cluster deployments install the package with the
    job (``--py-files`` or the executor image) instead."""
    import zipfile
    from pathlib import Path

    ctx = spark.sparkContext
    if id(ctx) in _SHIPPED or not ctx.master.startswith("local"):
        return
    pkg = Path(__file__).resolve().parent
    target = os.path.join(tempfile.mkdtemp(prefix="retail_mart-pkg-"), "retail_mart.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*")):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                zf.write(path, os.path.join("retail_mart", str(path.relative_to(pkg))))
    ctx.addPyFile(target)
    _SHIPPED.add(id(ctx))


# ------------------------------------------------------------ file system
# Folder checks go through Hadoop's FileSystem, so they work for local
# folders and for cluster storage (HDFS, object stores) alike.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def list_folders(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, modification time) of the sub-folders of ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        out.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
    return sorted(out)
