"""Session-level helpers: shared work folders and feed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkDirUnset(RuntimeError):
    """Raised when a job needs a shared work folder but none is configured."""


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must write intermediate tables, checkpoints or models put them
    under this folder, which every executor can reach; nothing goes to a
    machine-local temporary folder. Only when the session names no
    checkpoint folder is one set, under the session's warehouse location. On
    a cluster that location must not be a local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise WorkDirUnset("set spark.checkpoint.dir to a shared folder")
            if warehouse.startswith("file:") and spark.sparkContext.master.split("[")[0] != "local":
                raise WorkDirUnset("the warehouse is a local folder; set spark.checkpoint.dir to a shared one")
            found = f"{warehouse.rstrip('/')}/_loanlens_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    return work_root(spark)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work root."""
    return f"{work_root(spark)}/loanlens-{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Spark's Hadoop file layer."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through Spark's Hadoop file layer."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds at least one non-hidden file."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize to the shared checkpoint folder and cut the lineage.

    Used where a result is read more than once or must not be recomputed
    (a sort whose partition numbering matters, a table about to be
    overwritten). Survives executor loss, unlike a local checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting), through Spark's Hadoop file layer."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
