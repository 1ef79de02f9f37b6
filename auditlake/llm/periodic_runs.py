"""Detect and collapse periodic repetition, which is common in spam and degenerate model output.

A run is a maximal span of words that repeats with some smallest period: words one period apart are
identical, and no adjacent word extends it. Texts are processed independently, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from auditlake.llm.arrays import lengths_to_offsets
from auditlake.llm.columns import unique_column_name
from auditlake.llm.diagonals import RunThresholds, find_periodic_runs
from auditlake.llm.words import Utf8, chunk_slices

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start:bigint, length:bigint, period:bigint>>, shortened string"
)

# Small enough for a chunk's word dictionary to fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds | None = None, runs: str = "runs"
) -> DataFrame:
    """Collapse each run in `text` to its first period and list the runs in a new column.

    Each entry has `start`, `length` and `period` in words, sorted by start and then period. Runs
    may overlap or nest. A word and its preceding whitespace are removed if it falls after the first
    period of any run containing it. Words are compared exactly, and all other text is preserved.

    Null and empty texts have no runs and are unchanged. Ids are ignored, duplicate rows get the
    same result, and empty input gives empty output. Other columns pass through; if the column named
    by `runs` already exists, underscores are appended to the new name. Texts of any length are
    processed whole, in near-linear time, using about 40 times their size in memory.
    """
    runs = unique_column_name(docs, runs)
    result = F.col(runs)
    return docs.withColumn(
        runs, _collapse_runs_expr(F.col("text"), thresholds or RunThresholds())
    ).withColumns(
        {"text": F.coalesce(result["shortened"], "text"), runs: result["runs"]}
    )


def _collapse_runs_expr(text: Column, thresholds: RunThresholds) -> Column:
    """Return a struct of `runs` and the `shortened` text, which is null if there are no runs."""
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _collapse_runs_batch(texts[chunk], thresholds)
            for chunk in chunk_slices(texts, _CHUNK_BYTES)
        )
        typed_batches = [batch.cast(arrow_type) for batch in batches]
        return pa.chunked_array(typed_batches, arrow_type).combine_chunks()

    return collapse_runs_udf(text)


def _collapse_runs_batch(texts: pa.Array, thresholds: RunThresholds) -> pa.StructArray:
    utf8 = Utf8.of(texts)
    bounds = utf8.word_bounds()
    start, length, period = find_periodic_runs(
        _dictionary_encode_words(utf8), bounds, thresholds
    ).T
    run_bounds = np.searchsorted(start, bounds)
    run_counts = np.diff(run_bounds)
    start_in_text = start - np.repeat(bounds[:-1], run_counts)
    runs = pa.StructArray.from_arrays([start_in_text, length, period], _RUN_FIELDS)

    shortened = _remove_word_ranges(utf8, start + period, start + length)
    changed_indices = pa.array(np.arange(len(texts)), mask=run_counts == 0)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(run_bounds.astype(np.int32), runs),
            shortened.take(changed_indices),
        ],
        ["runs", "shortened"],
    )


def _remove_word_ranges(utf8: Utf8, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges and their preceding whitespace. Ranges may overlap."""
    depth_deltas = np.zeros(len(utf8.data), np.int32)
    np.add.at(depth_deltas, utf8.word_ends[starts - 1], 1)
    np.add.at(depth_deltas, utf8.word_ends[ends - 1], -1)
    keep_mask = depth_deltas.cumsum(dtype=np.int32) == 0
    keep_mask[utf8.text_bounds[1:] - 1] = False
    sizes = np.add.reduceat(keep_mask, utf8.text_bounds[:-1], dtype=np.int32)
    return _to_binary_array(utf8.data[keep_mask], lengths_to_offsets(sizes))


def _dictionary_encode_words(utf8: Utf8) -> np.ndarray:
    """Dictionary-encode words by their bytes, so distinct words never collide."""
    offsets = np.append(
        np.column_stack((utf8.word_starts, utf8.word_ends)), len(utf8.data)
    )
    words_and_gaps = _to_binary_array(utf8.data, offsets)
    words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
