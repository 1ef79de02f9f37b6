"""Read lines from all text files in a folder, including hidden files that Spark skips."""

import io
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import Folder, estimate_size_bytes, materialize

_LINES_PER_BATCH = 1000

# Spark assigns only a few files to each task, however small they are, so size tasks by bytes.
_BYTES_PER_TASK = 16 * 1024 * 1024


def read_numbered_lines(spark: SparkSession, folder: str, hidden: str) -> DataFrame:
    """Return `read_text_lines` as `path, line_no, line`, numbered from 1. Each file is read once.

    Row ids are consecutive within a split, so one offset per split converts them to line numbers.
    """
    lines = materialize(read_text_lines(spark, folder, hidden))
    splits = lines.groupBy("path", "split").agg(
        F.max("row").alias("last"), F.count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    offsets = splits.select(
        "path", "split", (cumulative_count - F.col("last")).alias("offset")
    )
    line_no = (F.col("row") + F.col("offset")).alias("line_no")
    return lookup_join(lines, offsets, ["path", "split"]).select(
        "path", line_no, "line"
    )


def read_text_lines(spark: SparkSession, folder: str, hidden: str) -> DataFrame:
    """Read each `line` with its file `path`, plus `split` and `row` for ordering within the file.

    Files starting with an underscore or a dot are included if the rest of the name matches the
    `hidden` glob. Subfolders with those prefixes hold uncommitted writer output and are skipped.
    """
    text = spark.read.text(folder, recursiveFileLookup=True)
    num_partitions = max(
        estimate_size_bytes(text) // _BYTES_PER_TASK,
        2 * spark.sparkContext.defaultParallelism,
    )
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    ).coalesce(num_partitions)
    if not (uris := list(_list_hidden_files(Folder(spark, folder), hidden))):
        return lines
    hidden_files = spark.createDataFrame(pa.table({"path": uris}))
    partitioned_files = hidden_files.repartition(spark.sparkContext.defaultParallelism)
    # Spark does read underscore-prefixed names containing `=`; exclude them to avoid duplicates.
    visible_lines = lines.filter(~F.col("path").rlike(r"/_[^/]*\z"))
    return visible_lines.union(partitioned_files.mapInArrow(_read_lines, lines.schema))


def _list_hidden_files(folder: Folder, pattern: str) -> Iterator[str]:
    """Yield hidden file URIs. Nested globs stat every file, so only descend if subfolders exist."""
    for depth in count() if folder.has_subfolders() else [0]:
        prefix = "[!_.]*/" * depth
        if depth and not folder.has(f"{prefix}*"):
            return
        yield from (
            (folder / name).uri for name in folder.glob(f"{prefix}[_.]{pattern}")
        )


def _read_lines(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for chunk in chunks for uri in chunk["path"].to_pylist()):
        file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            for batch in batched(enumerate(stream), _LINES_PER_BATCH):
                rows = [
                    (uri, 0, index, line.removesuffix("\n")) for index, line in batch
                ]
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.record_batch(columns, ["path", "split", "row", "line"])
