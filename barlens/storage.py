"""Where jobs keep the tables, checkpoints and stream state they write.

Every write goes to a folder the library names under one work root; no job
writes to, or replaces, a path handed in by a caller.

The root is the session's ``spark.checkpoint.dir``, which on a cluster names a
shared folder every executor can reach. A local session without that setting
gets a fresh folder of its own, so single-machine runs and tests work
unchanged; a cluster session without it is refused rather than silently
writing to one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and stream state."""
    sc = spark.sparkContext
    # The configured folder is stable across sessions (stream state must survive a restart); the
    # context's own folder adds a fresh subfolder per session and is only the fallback.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    root = tempfile.mkdtemp(prefix="barlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system it lies on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = file_system(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file, or the newest one in the folder, was last written, in milliseconds."""
    hadoop_path, fs = file_system(spark, path)
    return max([f.getModificationTime() for f in fs.listStatus(hadoop_path)], default=0)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, in order; none if it doesn't exist."""
    hadoop_path, fs = file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hadoop_path) if f.isDirectory()) if fs.exists(hadoop_path) else []


def input_tag(data_dir: str) -> str:
    """A folder name for outputs derived from ``data_dir``: its base name plus a hash of the
    full path, so two inputs with the same base name never share written state."""
    path = data_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{path.rsplit('/', 1)[-1]}-{digest}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage with a reliable checkpoint.

    For inputs read by several passes: the plan that produced them runs once,
    and a lost executor re-reads the checkpoint files instead of recomputing.
    """
    work_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def write_and_read(frame: DataFrame, *parts: str) -> DataFrame:
    """Write ``frame`` as Parquet to the work folder ``parts`` and return the written table.

    Writes go only to folders this library names under the work root, and a
    rerun replaces its own table instead of appending to it.
    """
    path = work_path(frame.sparkSession, *parts)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)
