"""Session-level helpers: where jobs keep their working files.

Jobs that write (lakes, quarantines, progress tables, staging) place their files
under the shared folder named by ``spark.checkpoint.dir``, so that every executor
and a restarted driver see the same files. On a cluster that setting must point
at shared storage; only a local-mode session without it gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new folder, which is then
    also made its checkpoint directory. A cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="changelake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (not created yet)."""
    return f"{checkpoint_root(spark)}/changelake/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one non-hidden file, at any depth."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none when it does not exist."""
    fs, p = hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the folder ``source`` to ``target``, or its files into ``target`` where that exists already."""
    fs, old = hadoop_path(spark, source)
    _, new = hadoop_path(spark, target)
    if not fs.exists(new):
        fs.mkdirs(new.getParent())
        moves = [(old, new)]
    else:
        moves = [(f.getPath(), hadoop_path(spark, f"{target}/{f.getPath().getName()}")[1]) for f in fs.listStatus(old)]
    for a, b in moves:
        if not fs.rename(a, b):
            raise OSError(f"could not move {a.toString()} to {b.toString()}")


def place_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the folder ``source`` to the new folder ``target``, which stays empty when there is none."""
    fs, old = hadoop_path(spark, source)
    if fs.exists(old):
        move_folder(spark, source, target)
    else:
        fs.mkdirs(hadoop_path(spark, target)[1])


def place_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the files under ``source``, if there are any, to the same sub-folders of ``target``; their names there start with ``prefix``."""
    fs, top = hadoop_path(spark, source)
    folders = [(top, hadoop_path(spark, target)[1])] if fs.exists(top) else []
    for old, new in folders:  # grows by the sub-folders found
        fs.mkdirs(new)
        for f in fs.listStatus(old):
            path = f.getPath()
            name = path.getName()
            if f.isDirectory():
                folders.append((path, new.suffix(f"/{name}")))
            elif not fs.rename(path, new.suffix(f"/{prefix}-{name}")):
                raise OSError(f"could not move {name} to {target}")
