"""Language-agnostic, document-level features for text quality models."""

import string

import numpy as np
import pyarrow as pa

from auditlake.llm.arrays import run_start_mask
from auditlake.llm.words import Utf8, chunk_slices

FEATURES = (
    "n_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "non_ascii_share",
    "closed_line_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
)

_SENTENCE_ENDS = ".!?"
_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_SHORT_WORD_BYTES = 3
_CHUNK_BYTES = 1024 * 1024
_TEXT_INDEX_BITS = np.uint64(20)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, including empty texts, whose ratios are 0."""
    batches = [
        _compute_features(texts[chunk]) for chunk in chunk_slices(texts, _CHUNK_BYTES)
    ]
    return np.concatenate(batches) if batches else np.empty((0, len(FEATURES)))


def _compute_features(texts: pa.Array) -> np.ndarray:
    utf8 = Utf8.of(texts)
    features = _byte_features(utf8) | _word_features(utf8)
    features["words_per_line"] = _safe_ratio(features["n_words"], features["n_lines"])
    return np.column_stack([features[name] for name in FEATURES])


def _byte_features(utf8: Utf8) -> dict[str, np.ndarray]:
    data = utf8.data

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), utf8.text_bounds))

    n_bytes = np.diff(utf8.text_bounds) - 1
    prev_byte = np.roll(data, 1)
    is_line_end = (data == ord("\n")) & (prev_byte != ord("\n"))
    n_lines = count(is_line_end)
    return {
        "n_lines": n_lines,
        "upper_case_share": _safe_ratio(
            count(_char_mask(data, string.ascii_uppercase)), n_bytes
        ),
        "digit_share": _safe_ratio(count(_char_mask(data, string.digits)), n_bytes),
        "punctuation_share": _safe_ratio(
            count(_char_mask(data, _PUNCTUATION)), n_bytes
        ),
        "symbol_share": _safe_ratio(count(_char_mask(data, _SYMBOLS)), n_bytes),
        "non_ascii_share": _safe_ratio(count(data > 0x7F), n_bytes),
        "closed_line_share": _safe_ratio(
            count(is_line_end & _char_mask(prev_byte, _SENTENCE_ENDS)), n_lines
        ),
    }


def _word_features(utf8: Utf8) -> dict[str, np.ndarray]:
    words = utf8.words()
    text_indices = words.owners()
    remaining_words = words.words_left()
    is_word = remaining_words > 0
    n_words = np.diff(words.bounds) - 1

    lengths = np.zeros(len(is_word), np.int64)
    lengths[is_word] = utf8.word_ends - utf8.word_starts
    is_letter = _char_mask(utf8.data, string.ascii_letters) | (utf8.data > 0x7F)
    has_letter = np.zeros_like(is_word)
    has_letter[is_word] = np.logical_or.reduceat(is_letter, utf8.word_starts)
    is_short = has_letter & (lengths <= _SHORT_WORD_BYTES)
    repeats_previous = is_word & (words.tokens == np.roll(words.tokens, 1))

    starts = np.flatnonzero(remaining_words >= 3)
    distinct_words, top_word_counts = _repetition_stats(
        words.tokens[is_word], text_indices[is_word], len(n_words)
    )
    distinct_trigrams, _ = _repetition_stats(
        words.grams(starts, 3), text_indices[starts], len(n_words)
    )
    return {
        "n_words": n_words,
        "mean_word_bytes": _safe_ratio(words.sums(lengths), n_words),
        "longest_word_bytes": np.maximum.reduceat(lengths, words.bounds[:-1]),
        "short_word_share": _safe_ratio(words.sums(is_short), n_words),
        "letterless_word_share": _safe_ratio(
            words.sums(is_word & ~has_letter), n_words
        ),
        "stutter_share": _safe_ratio(words.sums(repeats_previous), n_words),
        "distinct_word_share": _safe_ratio(distinct_words, n_words),
        "top_word_share": _safe_ratio(top_word_counts, n_words),
        "distinct_trigram_share": _safe_ratio(distinct_trigrams, n_words - 2),
    }


def _repetition_stats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    hash_bits = np.uint64(64) - _TEXT_INDEX_BITS
    keys = np.sort(
        text_indices.view(np.uint64) << hash_bits | hashes >> _TEXT_INDEX_BITS
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_text_indices = (keys[run_starts] >> hash_bits).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(run_text_indices, minlength=n_texts), max_counts


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
