"""Deduplicate passages that appear in an earlier document, using seed-and-extend matching.

Seed. In each window of the minimum length, the short n-gram with the lowest hash is the anchor
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows select identical anchors, and
adjacent windows usually share one, so only about a fifth of all positions are indexed.

Join. Each occurrence of an anchor is paired only with its occurrence in the earliest document, so
the number of pairs is linear rather than quadratic in the number of documents sharing a passage.

Extend. Each pair is compared word by word in both directions. Matches that reach the minimum length
are chained into maximal repeats.

A window may share its anchor with the earliest document but fully match only a different one.
Windows that no extension covers are therefore reseeded with the whole window as the anchor. In that
pass the earliest occurrence always matches, so no repeat is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flat,
    to_list_array,
    factorize,
    concat_ranges,
    mix64,
)
from auditlake.llm.blocks import Block, Corpus, tokenised
from auditlake.llm.columns import TEXT_KEY, select_keyed_texts, unique_column_name
from auditlake.llm.exchange import KeyAggregator, Values, replies
from auditlake.llm.steps import join_annotations, stored, stored_meanwhile
from auditlake.llm.words import END_TOKEN, CHUNK_BYTES, Utf8, chunk_slices
from auditlake.operators.joins import lookup_join

_SOURCE_COLUMNS = ("source_id", "source_block", "source_offset")
_OWN_BLOCK = -1

# Blocks fetch the context around each anchor's earliest occurrence in tiles of this many tokens.
_TILE_SIZE = 32

# Each row is either a match (`source_id` set) or an uncovered window (`anchor` and `window` set).
_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint,"
    " source_id bigint, anchor bigint, window bigint"
)


def find_repeats(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find maximal word spans that duplicate text from documents with a smaller `doc_id`.

    A word is a repeat if it is part of `min_words` consecutive words that also occur in an earlier
    document. Words are compared by 64-bit hash, without normalization. The result has `doc_id,
    text_hash`, the word range `[start, end)`, and the earliest matched document in `source_id`.

    Repetition within a document is ignored. Rows with the same id do not match each other, and
    duplicate rows are reported once. Rows with a null id, or whose text is null or too short, are
    excluded from matching. Empty input gives empty output, and other columns are ignored. Texts are
    never split: one longer than `block_bytes` enlarges its block, and its task's memory usage grows
    accordingly.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    winnowing = _Winnowing(min_words, anchor_words)
    texts = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())
    with tokenised(texts, lower_case=False, block_bytes=block_bytes) as corpus:
        aggregator = KeyAggregator(
            _SOURCE_COLUMNS, _SOURCE_COLUMNS, _earliest_source, _mask_local_sources
        )
        aggregated = corpus.pool(partial(_emit_anchor_sources, winnowing), aggregator)
        with (
            stored_meanwhile(aggregated) as sources,
            stored_meanwhile(_source_tiles(corpus, sources, winnowing)) as tiles,
        ):
            messages = sources.unionByName(tiles, allowMissingColumns=True)
            matches = stored(
                corpus.receive(
                    messages, partial(_extend_seeds, winnowing), _MATCH_SCHEMA
                )
            )
    is_match = F.col("source_id").isNotNull()
    reseeded = _match_full_windows(matches.where(~is_match).drop("source_id"))
    return _merge_matches(matches.where(is_match).unionByName(reseeded))


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove each span in `repeats`, along with its trailing whitespace, from `text`.

    All rows are kept, the remaining text keeps its formatting, and null text stays null.
    `n_removed` is the number of words removed; underscores are appended to the name if it already
    exists. Other columns pass through.
    """
    spans = repeats.groupBy(*TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_words"),
    )
    joined, annotation_col = join_annotations(docs, stored(spans), "left")
    annotation = F.col(annotation_col)

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk]) for chunk in chunk_slices(texts)]
        )

    count_column = {
        unique_column_name(docs, "n_removed"): F.coalesce(
            annotation["n_words"], F.lit(0)
        )
    }
    return joined.withColumns(
        {"text": remove_spans_udf("text", annotation["spans"])} | count_column
    ).drop(annotation_col)


@dataclass(frozen=True)
class _Seeds:
    """Anchor occurrences in a block and the windows that selected them."""

    anchors: np.ndarray
    anchor_numbers: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    windows: np.ndarray
    window_seeds: np.ndarray


@dataclass(frozen=True)
class _Winnowing:
    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.min_words - self.anchor_words

    def seeds(self, block: Block) -> _Seeds:
        words = block.words
        hashes = words.grams(
            np.arange(len(words.tokens) + self.reach), self.anchor_words
        )
        windows = np.flatnonzero(words.words_left() >= self.min_words)
        anchor_offsets = (
            windows
            + sliding_window_view(hashes, self.reach + 1).argmin(axis=1)[windows]
        )
        is_new_seed = run_start_mask(anchor_offsets)
        offsets = anchor_offsets[is_new_seed]
        # Rehash to avoid skew: these hashes are minima and would cluster in the first shards.
        anchors, anchor_numbers = factorize(mix64(hashes[offsets]))
        doc_ids = block.column("doc_id")[words.owners()[offsets]]
        return _Seeds(
            anchors,
            anchor_numbers,
            offsets,
            doc_ids,
            windows,
            np.cumsum(is_new_seed) - 1,
        )


def _first_index_per_key(key_numbers: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first entry when ordered by `sort_keys`."""
    sorted_indices = np.lexsort((*reversed(sort_keys), key_numbers))
    return sorted_indices[run_start_mask(key_numbers[sorted_indices])]


def _emit_anchor_sources(
    winnowing: _Winnowing, block: Block
) -> tuple[np.ndarray, Values]:
    seeds = winnowing.seeds(block)
    first = _first_index_per_key(seeds.anchor_numbers, seeds.doc_ids)
    source = (
        seeds.doc_ids[first],
        np.full_like(first, block.number),
        seeds.offsets[first],
    )
    return seeds.anchors, dict(zip(_SOURCE_COLUMNS, source, strict=True))


def _earliest_source(key_numbers: np.ndarray, offers: Values) -> Values:
    first = _first_index_per_key(
        key_numbers, offers["source_id"], offers["source_block"]
    )
    return {name: offers[name][first] for name in _SOURCE_COLUMNS}


def _mask_local_sources(own: Values, earliest: Values) -> Values:
    """Return each anchor's earliest occurrence, or `_OWN_BLOCK` if it is in the same block."""
    is_local = own["source_block"] == earliest["source_block"]
    return {
        name: np.where(is_local, _OWN_BLOCK, earliest[name]) for name in _SOURCE_COLUMNS
    }


def _source_tiles(
    corpus: Corpus, sources: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Fetch the `tokens` of every remote tile (`tile_block, tile`) that each `block` compares with.

    Each tile is extracted only once, then joined to all the blocks that request it.
    """
    offset = F.col("source_offset")
    first = offset - winnowing.reach
    last = offset + winnowing.min_words - 1
    required_tiles = stored(
        sources.select("block", F.inline(F.arrays_zip("source_block", "source_offset")))
        .where(F.col("source_block") != _OWN_BLOCK)
        .select(
            "block",
            F.col("source_block").alias("tile_block"),
            F.explode(
                F.sequence(F.floor(first / _TILE_SIZE), F.floor(last / _TILE_SIZE))
            ).alias("tile"),
        )
        .distinct()
    )

    def extract_tiles(block: Block, requests: pa.Table) -> pa.Table:
        starts = requests["tile"].to_numpy() * _TILE_SIZE
        lengths = np.full_like(starts, _TILE_SIZE)
        tokens = block.words.tokens.take(concat_ranges(starts, lengths), mode="wrap")
        columns = [
            requests["block"],
            requests["tile"],
            to_list_array(tokens, lengths_to_offsets(lengths)),
        ]
        return pa.table(columns, names=["tile_block", "tile", "tokens"])

    requests = required_tiles.select(
        F.col("tile_block").alias("block"), "tile"
    ).distinct()
    tiles = corpus.receive(
        requests, extract_tiles, "tile_block bigint, tile bigint, tokens array<bigint>"
    )
    return required_tiles.join(tiles, ["tile_block", "tile"])


def _align_sources(
    block: Block, seeds: _Seeds, received: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return a stream of local and fetched tokens, plus each seed's source position and id."""
    tiles = received.select(["tile_block", "tile", "tokens"]).drop_null()
    tiles = tiles.sort_by([("tile_block", "ascending"), ("tile", "ascending")])
    fetched_tokens = flat(tiles["tokens"])[0].view(np.uint64)
    stream = np.concatenate((block.words.tokens, fetched_tokens, [END_TOKEN]))

    first = _first_index_per_key(seeds.anchor_numbers, seeds.doc_ids)[
        seeds.anchor_numbers
    ]
    source_positions = seeds.offsets[first]
    source_ids = seeds.doc_ids[first]
    remote_sources = (
        replies(received, name)[seeds.anchor_numbers] for name in _SOURCE_COLUMNS
    )
    remote_id, remote_block, remote_offset = remote_sources
    is_remote = remote_block != _OWN_BLOCK
    tile, offset_in_tile = np.divmod(remote_offset[is_remote], _TILE_SIZE)
    tile_index = pd.MultiIndex.from_arrays(
        [tiles["tile_block"].to_numpy(), tiles["tile"].to_numpy()]
    )
    tile_row = tile_index.get_indexer(
        pd.MultiIndex.from_arrays([remote_block[is_remote], tile])
    )
    source_positions[is_remote] = (
        len(block.words.tokens) + tile_row * _TILE_SIZE + offset_in_tile
    )
    source_ids[is_remote] = remote_id[is_remote]
    return stream, source_positions, source_ids


def _match_lengths(
    stream: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    steps: range,
) -> np.ndarray:
    """Count consecutive matching tokens along `steps`, starting from each pair of positions."""
    is_matching = np.ones(len(positions), bool)
    lengths = np.zeros(len(positions), np.int64)
    for step in steps:
        token = stream.take(positions + step, mode="wrap")
        is_matching &= (token == stream.take(source_positions + step, mode="wrap")) & (
            token != END_TOKEN
        )
        lengths += is_matching
    return lengths


def _extend_seeds(winnowing: _Winnowing, block: Block, received: pa.Table) -> pa.Table:
    """Extend each seed up to the bounds of its windows. Longer matches continue at the next seed."""
    seeds = winnowing.seeds(block)
    stream, source_positions, source_ids = _align_sources(block, seeds, received)
    positions = seeds.offsets
    starts = positions - _match_lengths(
        stream, positions, source_positions, range(-1, -winnowing.reach - 1, -1)
    )
    ends = positions + _match_lengths(
        stream, positions, source_positions, range(winnowing.min_words)
    )

    windows = seeds.windows
    seed_indices = seeds.window_seeds
    is_uncovered = (windows < starts[seed_indices]) | (
        windows + winnowing.min_words > ends[seed_indices]
    )
    windows = windows[is_uncovered]
    seed_indices = seed_indices[is_uncovered]
    uncovered_windows = _build_match_table(
        block,
        windows,
        windows + winnowing.min_words,
        anchor=seeds.anchors[seeds.anchor_numbers[seed_indices]],
        window=block.words.grams(windows, winnowing.min_words),
    )

    is_match = (ends - starts >= winnowing.min_words) & (source_ids < seeds.doc_ids)
    starts = starts[is_match]
    ends = ends[is_match]
    source_ids = source_ids[is_match]
    is_chain_start = run_start_mask((source_positions - positions)[is_match]) | (
        starts > np.roll(ends, 1)
    )
    is_chain_end = np.roll(is_chain_start, -1)
    chained = _build_match_table(
        block,
        starts[is_chain_start],
        ends[is_chain_end],
        source_id=source_ids[is_chain_start],
    )
    return pa.concat_tables([chained, uncovered_windows])


def _build_match_table(
    block: Block, starts: np.ndarray, ends: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    """Build a `_MATCH_SCHEMA` table from token ranges in a block."""
    doc_indices = np.searchsorted(block.words.bounds, starts, side="right") - 1
    doc_starts = block.words.bounds[doc_indices]
    columns = {name: block.column(name)[doc_indices] for name in TEXT_KEY}
    columns |= {"start": starts - doc_starts, "end": ends - doc_starts}
    columns |= dict.fromkeys(
        ("source_id", "anchor", "window"), pa.nulls(len(starts), pa.int64())
    )
    return pa.table(
        columns
        | {name: values.view(np.int64) for name, values in extra_columns.items()}
    )


def _match_full_windows(windows: DataFrame) -> DataFrame:
    """Return uncovered windows that occur in an earlier document, with its id as `source_id`."""
    earliest = (
        windows.groupBy("anchor", "window")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .where("source_id < last_id")
        .drop("last_id")
    )
    return lookup_join(windows, earliest, ["anchor", "window"]).where(
        "source_id < doc_id"
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each text."""
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.when(F.col("start") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("stretch", F.sum("opens").over(text_window))
        .groupBy(*TEXT_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("stretch")
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    utf8 = Utf8.of(texts)
    text_ends = utf8.text_bounds[1:] - 1
    text_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    first_words = utf8.word_bounds()[text_indices]
    word_starts = np.append(utf8.word_starts, len(utf8.data))
    starts, ends = (
        np.minimum(
            word_starts[first_words + position.to_numpy()], text_ends[text_indices]
        )
        for position in spans.flatten().flatten()
    )
    keep_mask = np.ones(len(utf8.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = keep_mask[text_ends] = False
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, utf8.text_bounds[:-1]))
    buffers = (
        pa.py_buffer(offsets),
        pa.py_buffer(utf8.data[keep_mask]),
        texts.is_valid().buffers()[1],
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)
