"""Input file logs that let a job detect new files regardless of their rows' timestamps.

A file is identified by its path, size and modification time, so a rewritten file counts as new.
A table's file listing is compared with the log in Spark. Only new files are collected to the
driver, which needs them to plan the scan.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.storage.folders import Folder

FILE_SCHEMA = "uri string, size bigint, modified bigint"


class InputFile(NamedTuple):
    uri: str
    size: int
    modified: int


def file_metadata_columns() -> list[Column]:
    """Return the `InputFile` columns for each row's source file."""
    return [
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    ]


def list_current_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's current files without opening them."""
    return spark.read.format("binaryFile").load(path).select(*file_metadata_columns())


def list_new_files(
    current_files: DataFrame, known_files: DataFrame | None
) -> list[InputFile]:
    if known_files is not None:
        current_files = current_files.join(
            known_files, list(InputFile._fields), "left_anti"
        )
    return sorted(InputFile(*file) for file in current_files.collect())


def to_reader_paths(files: Iterable[InputFile]) -> list[str]:
    return [escape_glob(unquote(file.uri)) for file in files]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def write_file_log(folder: Folder, files: Iterable[InputFile]) -> None:
    lines = "".join(f"{json.dumps(file._asdict())}\n" for file in files)
    folder.write_text(f"{uuid.uuid4().hex}.json", lines)


def read_file_log(spark: SparkSession, folders: Sequence[str]) -> DataFrame | None:
    return spark.read.schema(FILE_SCHEMA).json(list(folders)) if folders else None
