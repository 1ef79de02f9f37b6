"""Select rows from a stored table without shuffling their payloads (late materialization).

The selection reads only the columns it needs and each row's position in its file. The selected
positions are encoded as a bitmap, which then filters a second scan of the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import MAX_BROADCAST_BYTES
from auditlake.storage.folders import materialize

ROW_POSITION_COLUMNS = ("_place_file", "_place_row")

# Size of one bitmap word (covering 64 rows) in a broadcast table.
_WORD_BYTES = 96


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS` to a single Parquet table, which may be filtered and projected."""
    position_cols = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return df.select(
        "*",
        *(
            col.alias(name)
            for col, name in zip(position_cols, ROW_POSITION_COLUMNS, strict=True)
        )
    )


def filter_by_positions(
    indexed_df: DataFrame,
    positions: DataFrame,
    how: str = "left_semi",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Keep the rows of a `with_row_positions` table at `positions`, or drop them with `left_anti`.

    `positions` is evaluated eagerly, once. Bitmaps larger than `max_bytes` use a shuffle join.
    """
    file_hash, row_index = map(F.col, ROW_POSITION_COLUMNS)
    word_index = F.shiftright(row_index, 6)
    bit_index = (row_index % 64).cast("int")
    bitmap = materialize(
        positions.groupBy(
            file_hash.alias("_marked_file"), word_index.alias("_word")
        ).agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            ).alias("_marks")
        )
    )
    if bitmap.count() * _WORD_BYTES <= max_bytes:
        bitmap = F.broadcast(bitmap)
    same_word = (file_hash == F.col("_marked_file")) & (word_index == F.col("_word"))
    return indexed_df.join(
        bitmap, same_word & (F.getbit("_marks", bit_index) == 1), how
    )


def select_rows(df: DataFrame, selector: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Filter a single Parquet table with `selector`, which must pass extra columns through."""
    indexed_df = with_row_positions(df)
    return filter_by_positions(indexed_df, selector(indexed_df)).drop(
        *ROW_POSITION_COLUMNS
    )
