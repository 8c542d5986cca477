"""File-system helpers over Hadoop's FileSystem API, so paths on HDFS, object
stores and local disks behave the same, plus the job's working folder.

Working folder: jobs keep staging copies, targets and stream checkpoints under
the shared folder named by ``spark.checkpoint.dir``. It is read from the
session; only a local-mode session without one gets a fresh temporary folder.
A cluster session without it is an error, because executors on other machines
could not see a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def newest(spark: SparkSession, pattern: str) -> str | None:
    """The matching path that was written last, or None."""
    fs, p = _fs_and_path(spark, pattern)
    found = [(s.getModificationTime(), str(s.getPath().toString())) for s in (fs.globStatus(p) or [])]
    return max(found)[1] if found else None


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many partition folders in a few tasks, unless it has a number of its own.

    Spark's default starts one task for each folder, which takes longer than reading them.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller created in this same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (fails if it already exists)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = _jvm(spark)
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tablehaul-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the working folder."""
    return f"{work_root(spark)}/tablehaul/{job}/{new_run_id()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    spark = df.sparkSession
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
