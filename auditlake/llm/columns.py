"""Column expressions shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key for a row's text, even if its id is null or not unique. Duplicate rows share a key.
TEXT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id, text_hash, text` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def normalized_words(text: Column) -> Column:
    """Extract lowercased alphanumeric tokens for punctuation-insensitive matching."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small constant DataFrame that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(large_literal(list(rows), f"array<struct<{schema}>>"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
