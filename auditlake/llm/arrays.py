"""NumPy helpers for vectorized operations on variable-length rows."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    return np.unique(values, return_inverse=True)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` at `offsets` into Spark bigint arrays. Unsigned hashes keep their bits."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int64, copy=False)
    )


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column into values and offsets; the inverse of `to_list_array`."""
    combined = column.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )
