"""Minimizer sampling of suffixes for a sparse suffix array that never misses a long repeat.

A full suffix array is several times the size of its text. Instead, each window of `min_bytes`
selects one suffix, its minimizer: the one whose leading bytes have the smallest hash among those
starting at least `depth` bytes before the window ends (Grabowski and Raniszewski, "Sampled suffix
array with minimizers"). The choice depends only on the window's content, so identical windows
select suffixes with the same `depth`-byte prefix, which are adjacent in the array. Consecutive
windows usually select the same suffix, and together form its *passage*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auditlake.llm.arrays import lengths_to_offsets, run_start_mask
from auditlake.llm.columns import TEXT_KEY, select_keyed_texts

# A passage covers bytes `[start, end)` of its text, and its suffix starts at `position`.
# If the passage repeats back to back, as in a line of dashes, the repeats end at `reach`.
PASSAGE_COLUMNS = ("position", "start", "end", "reach")

_SCHEMA = (
    "prefix binary, doc_id bigint, text_hash bigint, "
    + " int, ".join(PASSAGE_COLUMNS)
    + " int"
)

# Number of windows processed per chunk, regardless of text length.
_STRIDE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sample_suffixes(docs: DataFrame, min_bytes: int, depth: int) -> DataFrame:
    """Return the `depth`-byte `prefix`, text key and passage of each sampled suffix."""
    if not 8 <= depth <= min_bytes <= _STRIDE:
        raise ValueError(f"it must hold that 8 <= depth <= min_bytes <= {_STRIDE}")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if parts := list(_sample_batch(batch, min_bytes, depth)):
                yield pa.concat_batches(parts)

    return select_keyed_texts(docs).mapInArrow(sample_partition, _SCHEMA)


def _sample_batch(
    docs: pa.RecordBatch, min_bytes: int, depth: int
) -> Iterator[pa.RecordBatch]:
    texts = docs["text"].cast(pa.large_binary())
    n_candidates = min_bytes - depth + 1
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    max_passage_bytes = min_bytes + n_candidates - 1
    data = b"".join([*texts.to_pylist(), bytes(max_passage_bytes)])

    def sliding_view(dtype: str) -> np.ndarray:
        return np.ndarray(
            len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
        )

    for chunk_start in range(0, offsets[-1], _STRIDE):
        stop = min(chunk_start + _STRIDE, offsets[-1])
        minimizers = chunk_start + _minimizers(
            sliding_view("<u8")[chunk_start : stop + n_candidates - 1], n_candidates
        )
        start, end, text_idx = _passages(minimizers, chunk_start, offsets, min_bytes)
        if not len(start):
            continue
        is_new = run_start_mask(text_idx) | run_start_mask(end - start)
        is_new |= run_start_mask(sliding_view(f"V{max_passage_bytes}")[start])
        repeat_end = end[np.append(is_new[1:], True)]
        start = start[is_new]
        end = end[is_new]
        text_idx = text_idx[is_new]
        position = minimizers[start - chunk_start]

        prefix_buffers = [
            None,
            pa.py_buffer(sliding_view(f"V{depth}")[position].tobytes()),
        ]
        prefix = pa.Array.from_buffers(pa.binary(depth), len(position), prefix_buffers)
        locations = (
            np.stack((position, start, end, repeat_end)) - offsets[text_idx]
        ).astype(np.int32)
        yield pa.record_batch(
            [
                prefix.cast(pa.binary()),
                *docs.select(TEXT_KEY).take(text_idx).columns,
                *locations,
            ],
            ["prefix", *TEXT_KEY, *PASSAGE_COLUMNS],
        )


def _minimizers(prefixes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of `window_size` prefixes."""
    minima = prefixes * _ODD_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(prefixes), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _passages(
    minimizers: np.ndarray, chunk_start: int, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and text index of each run of windows sharing a text and minimizer."""
    is_run_start = run_start_mask(minimizers)
    in_chunk = slice(
        *np.searchsorted(offsets, (chunk_start, chunk_start + len(minimizers)))
    )
    is_run_start[offsets[in_chunk] - chunk_start] = True
    start = chunk_start + np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    last_window = np.append(start[1:], chunk_start + len(minimizers)) - 1
    end = np.minimum(last_window + min_bytes, offsets[text_idx + 1])
    has_full_window = end - start >= min_bytes
    return start[has_full_window], end[has_full_window], text_idx[has_full_window]
