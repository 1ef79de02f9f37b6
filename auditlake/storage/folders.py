"""Helpers for Hadoop file system folders and intermediate tables in the shared checkpoint folder."""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from auditlake.functions.json_parsing import identifier
from auditlake.session import is_local

# Intermediate tables are read back immediately, so use small row groups for more read parallelism.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 * 1024 * 1024)}

# Writer options for tables of JSON payloads and ids, which are much larger with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


class Folder:
    """A path on the cluster's shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = _hadoop_path(spark, self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, for non-Spark readers."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_directory(self) -> bool:
        return self.file_system.getFileStatus(self.hadoop_path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def has_subfolders(self) -> bool:
        """Return whether the folder has any subfolders. The path may be a glob pattern."""
        matches = self.file_system.globStatus(self.hadoop_path) or []
        summaries = (
            self.file_system.getContentSummary(match.getPath()) for match in matches
        )
        return any(summary.getDirectoryCount() > 1 for summary in summaries)

    def modified(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def create(self) -> "Folder":
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def children(self) -> list[str]:
        """Return the names of non-hidden direct children, or `[]` if the folder does not exist."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths, relative to this folder, that match a glob such as `day=*/part*`."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return bool(self.file_system.globStatus((self / pattern).hadoop_path))

    def last_number(self, column: str, start: int = 0) -> int:
        """Return the last `n` of consecutive subfolders `{column}={start}` to `{column}={n}`.

        Returns `start - 1` if there are none. Binary search avoids listing years of five-minute runs.
        """

        def is_missing(offset: int) -> bool:
            return not (self / f"{column}={start + offset}").exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            start
            + bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(_hadoop_path(self.spark, f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self.file_system.create(
            _hadoop_path(self.spark, f"{self.path}/{name}"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder, and rename it to the subfolder `name` on success.

        Spark skips folders whose names start with an underscore, so readers never see a partial
        write, provided the file system renames folders atomically.
        """
        staging = (self / f"_staging/{uuid.uuid4().hex}").create()
        yield staging
        staging.move_to(self / name)

    def abandoned(self, commit_file: str) -> list[str]:
        """List staging folders left by writes that failed before `commit_file` was written."""
        names = (f"_staging/{name}" for name in (self / "_staging").children())
        return [
            name
            for name in names
            if (self / name).modified() < (self / commit_file).modified()
        ]


class OwnFolder(Folder):
    """A new temporary folder under the checkpoint folder. The library never deletes anywhere else.

    When used as a context manager, it is deleted recursively on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_temp_path(spark, label))

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_) -> None:
        self.file_system.delete(self.hadoop_path, True)

    def remove(self, paths: Iterable[str]) -> None:
        for path in paths:
            if not path.startswith(f"{self.path}/") or ".." in path.split("/"):
                raise ValueError(f"{path} does not lie in {self.path}")
            self.file_system.delete(_hadoop_path(self.spark, path), True)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_checkpoint_folder()


@cache
def _local_checkpoint_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='auditlake-')}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(
    frame: DataFrame,
    path: str,
    *partition_by: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    writer = rebalance_by(frame, *partition_by).write.options(**options or {})
    writer.partitionBy(*partition_by).parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return table.select(*map(identifier, frame.columns))


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of `frame` by writing it to a table in the checkpoint folder.

    The table survives executor loss and is deleted when the application exits.
    """
    temp_folder = OwnFolder(frame.sparkSession, "step")
    table = write_table(frame, temp_folder.path, options=SMALL_ROW_GROUPS)
    temp_folder.file_system.deleteOnExit(temp_folder.hadoop_path)
    return table


@contextmanager
def temporary(
    frame: DataFrame, options: dict[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but accept extra writer `options` and delete the table on block exit."""
    with OwnFolder(frame.sparkSession, "step") as temp_folder:
        yield write_table(
            frame, temp_folder.path, options=SMALL_ROW_GROUPS | (options or {})
        )


def rebalance_by(frame: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by partition columns to write fewer, larger files. Skewed partitions are split."""
    return frame.hint("rebalance", *columns) if columns else frame


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a materialized table, based on its file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
