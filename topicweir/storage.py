"""Shared storage for job checkpoints and outputs, and file system access for any URI scheme."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def numbers(self, label: str) -> list[int]:
        """Return the numbers of direct children named ``<label>=<number>``, in ascending order."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # A long-running stream creates thousands of entries, so fetch them in a single Py4J call.
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(label)}=(-?\d+)[,}}]", listing))
        )

    def rename(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def delete(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    if not (configured_dir or sc.getCheckpointDir()):
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicweir-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def new_folder(spark: SparkSession) -> Folder:
    """Return a unique path in shared storage."""
    return get_shared_folder(spark) / f"topicweir-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output directory: ``path`` if given, or a new path in shared storage."""
    return Folder(spark, str(path)) if path else new_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_folder(df.sparkSession)
    if not (sc.getCheckpointDir() or "").startswith(shared_dir.uri()):
        sc.setCheckpointDir(shared_dir.path)
    return df.checkpoint()


class ScratchSpace:
    """A temporary directory in shared storage for intermediate tables, deleted on context exit.

    Results needed after the ``with`` block must be saved by :func:`checkpoint` or to an output table.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_folder(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.delete()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table and read it back. Use this in loops.

        A checkpoint inherits its plan's size estimate, which every join multiplies. After about
        twenty iterations the estimate has millions of digits and query planning stalls. Reading
        from a table resets the estimate to the actual size.
        """
        path = (self._folder / uuid.uuid4().hex).path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
