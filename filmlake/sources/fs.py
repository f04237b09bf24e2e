"""Small file-system helpers that go through Hadoop's ``FileSystem`` so the same
code works on local disks, HDFS and object stores."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a path pattern."""
    fs, p = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(p))


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files at some paths, which
    changes when one of them does."""
    found = []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a name, in place of an earlier file of that name. Readers see
    one or the other, wherever the file system renames in one step."""
    jvm = spark.sparkContext._jvm
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    _, to = _fs_and_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(to.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(_fs_and_path(spark, source)[1], to, overwrite)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder."""
    fs, p = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made for itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def lasting_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session,
    for tables that are to be found again. Without that setting, as
    ``shared_dir``."""
    return (configured_dir(spark) or shared_dir(spark)).rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. Only a local-mode session without one gets a fresh
    temporary folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = configured_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )
