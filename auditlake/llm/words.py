"""Vectorised tokenisation of text batches into 64-bit word hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditlake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    mix64,
)

# Sentinel token appended after the last word of each text.
END_TOKEN = np.uint64(0)

# Bytes of text a task processes at a time. The intermediate arrays need about 30x as much memory.
CHUNK_BYTES = 4 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into similarly sized row slices, each at most `max_bytes` plus one text."""
    if len(texts) == 0:
        return
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    n_chunks = -(-offsets[-1] // max_bytes)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] * n_chunks // offsets[-1]))
    yield from (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Utf8:
    """A contiguous buffer of newline-terminated texts, with text and word byte offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        binary = pa.large_binary()
        terminated = pc.binary_join_element_wise(
            texts.cast(binary).fill_null(b""),
            pa.scalar(b"", binary),
            pa.scalar(b"\n", binary),
        )
        text_bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, text_bounds[-1])
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        return cls(data, text_bounds, boundaries[0::2].copy(), boundaries[1::2].copy())

    def word_bounds(self) -> np.ndarray:
        """Return word offsets such that text `i` spans words `offsets[i]:offsets[i + 1]`."""
        return np.searchsorted(self.word_starts, self.text_bounds)

    def word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, mixing in the remaining length to encode position."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.word_ends - self.word_starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        remaining_bytes = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
        excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(
            remaining_bytes, np.uint64(8)
        )
        chunks = (
            uint64_view[np.repeat(self.word_starts, n_chunks) + chunk_offsets]
            << excess_bits
        )
        chunk_hashes = mix64(mix64(chunks) + remaining_bytes * _ODD_MULTIPLIER)
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])

    def words(self) -> "Words":
        bounds = self.word_bounds()
        tokens = np.insert(self.word_hashes(), bounds[1:], END_TOKEN)
        return Words(tokens, bounds + np.arange(len(bounds)))


@dataclass(frozen=True)
class Words:
    """A token stream. Text `i` is `tokens[bounds[i]:bounds[i + 1]]`, ending in `END_TOKEN`."""

    tokens: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index of each token."""
        return self.per_token(np.arange(len(self.bounds) - 1))

    def per_token(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, np.diff(self.bounds))

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, self.bounds[:-1])

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        return np.arange(len(self.tokens)) - self.per_token(self.bounds[:-1])

    def words_left(self) -> np.ndarray:
        """Return the number of words from each token (inclusive) to the end of its text."""
        return self.per_token(self.bounds[1:] - 1) - np.arange(len(self.tokens))

    def grams(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of `length` tokens at each start, wrapping at the end of the stream."""
        hashes = np.full(len(starts), length, np.uint64)
        for offset in range(length):
            hashes *= _ODD_MULTIPLIER
            hashes += self.tokens.take(starts + offset, mode="wrap")
        return mix64(hashes)
