"""Exact substring deduplication: remove all occurrences of long byte strings repeated in a corpus.

A `SuffixIndex` finds the suffixes with a long match. This module determines exactly which windows
of their passages are duplicated. Each passage is split into a *core*, shared by all its windows,
and its left and right context. Identical passages are duplicates in full, and a passage with a
unique core contains no duplicates. The few remaining passages, at the edges of repeats, are split
into passages with fewer windows and longer cores and checked again, down to single windows. Each
step only counts occurrences, so no pairs are generated and very frequent passages are partially
aggregated before the shuffle.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.columns import TEXT_KEY, unique_column_name, text_or_empty
from auditlake.llm.steps import join_annotations, stored, stored_meanwhile
from auditlake.llm.suffix_index import IndexSettings, SuffixIndex
from auditlake.llm.suffix_sampling import PASSAGE_COLUMNS
from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import OwnFolder

# Bytes of text per bucket when building an index for a single corpus.
_BUCKET_BYTES = 4 * 1024 * 1024

_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_DIGEST_COLUMNS = ("first_half", "second_half")


def find_duplicates(
    docs: DataFrame,
    min_bytes: int = 200,
    depth: int = IndexSettings.depth,
    batches: int = 4,
) -> DataFrame:
    """Return the `duplicated_spans` of a corpus, using a temporary index built in `batches` parts."""
    spark, (total_bytes,) = (
        docs.sparkSession,
        docs.agg(F.sum(F.octet_length("text"))).first(),
    )
    buckets = max(
        math.ceil((total_bytes or 0) / _BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    with OwnFolder(spark, "suffix-index") as folder:
        index = SuffixIndex(folder, IndexSettings(buckets, min_bytes, depth))
        index.add(docs, batches)
        passages = _matched_passages(docs, index)
    return _find_duplicate_spans(passages, index.settings)


def duplicated_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Find the byte ranges of indexed `docs` covered by a repeated substring of `min_bytes` bytes.

    Return a materialized table of `doc_id, text_hash` and the maximal `[start, end)` `spans` for
    each text that has any. Texts are compared as UTF-8 bytes, and substrings never cross text
    boundaries. Occurrences may be in the same text and may overlap. All occurrences count,
    including the first, so no tie-breaking is needed. IDs may be null or non-unique, and repeated
    rows are duplicates of each other. Null texts, short texts and empty tables produce no rows, and
    other columns are ignored. Each text is processed whole, whatever its length, and needs about
    ten times its size in memory.
    """
    return _find_duplicate_spans(_matched_passages(docs, index), index.settings)


def remove_duplicates(
    docs: DataFrame, spans: DataFrame, report: str = "removal"
) -> DataFrame:
    """Remove `duplicated_spans` from the texts and add a `report` column describing the changes.

    The report holds the removed `spans` and the `kept` bytes. If a span splits a character, the
    whole character is dropped from `text` to keep it valid UTF-8. No rows are dropped, and null
    texts stay null. Other columns pass through; if `report` collides with one of them, underscores
    are appended to the new column's name.
    """
    report = unique_column_name(docs, report)
    joined, annotation_col = join_annotations(
        docs.withColumn(report, F.lit(None)), spans, "left"
    )
    doc_spans = F.coalesce(F.col(annotation_col)["spans"], F.array())
    starts = F.array_prepend(doc_spans["end"], 0)
    ends = F.array_append(doc_spans["start"], F.octet_length(text_or_empty()))

    def concat_gaps(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
        def slice_gaps(data: Column) -> Column:
            return F.zip_with(
                starts,
                ends,
                lambda start, end: slice_fn(data, start, end).cast("string"),
            )

        return F.array_join(_with_text_bytes(slice_gaps), "")

    report_struct = F.struct(
        doc_spans.alias("spans"), concat_gaps(_slice_bytes).cast("binary").alias("kept")
    )
    text = F.when(
        F.col(annotation_col).isNotNull(), concat_gaps(_slice_at_char_boundaries)
    ).otherwise(F.col("text"))
    return (
        joined.withColumn(report, report_struct)
        .withColumn("text", text)
        .drop(annotation_col)
    )


def _find_duplicate_spans(passages: DataFrame, settings: IndexSettings) -> DataFrame:
    spans, min_bytes = [], settings.min_bytes
    with ExitStack() as previous_step:
        for max_windows in (math.isqrt(min_bytes - settings.depth) + 1, 1, None):
            with stored_meanwhile(
                passages.withColumn("key", _key()), _NO_DICTIONARY_OPTIONS
            ) as table:
                previous_step.close()
                variants = stored_meanwhile(
                    _count_variants(table), _NO_DICTIONARY_OPTIONS
                )
                variants = previous_step.enter_context(variants)
                spans.append(stored(_duplicate_passages(table, variants)))
            if max_windows:
                passages = _split_passages(
                    _unresolved_variants(variants), max_windows, min_bytes
                )
    return stored(_merge_spans(reduce(DataFrame.union, spans)))


def _matched_passages(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Extract the passages of matched suffixes. Each window has `spare` bytes outside the core."""
    min_bytes = index.settings.min_bytes
    depth = index.settings.depth
    matched = (
        index.matches()
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set(F.struct(*PASSAGE_COLUMNS)).alias("at"))
    )
    texts, annotation_col = join_annotations(
        docs.select("doc_id", "text"), stored(matched), "inner"
    )

    def extract_passages(data: Column) -> Column:
        return F.transform(
            F.col(annotation_col)["at"],
            lambda passage: passage.withField(
                "bytes", _slice_bytes(data, passage["start"], passage["end"])
            ),
        )

    core_offset = F.col("position") - F.col("start")
    keys = (F.col(annotation_col)[name].alias(name) for name in TEXT_KEY)
    return texts.select(*keys, F.inline(_with_text_bytes(extract_passages))).select(
        *(*TEXT_KEY, "start", "reach"),
        F.when(F.col("reach") > F.col("end"), 2).otherwise(1).alias("copies"),
        F.lit(min_bytes - depth).alias("spare"),
        _digest(F.substr("bytes", core_offset + 1, F.lit(depth))).alias("core"),
        F.substr("bytes", F.lit(1), core_offset).alias("left"),
        F.substr("bytes", core_offset + depth + 1).alias("right"),
    )


def _count_variants(passages: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct passage, keeping its location only if it occurs once."""
    copies = F.sum("copies")
    location = (
        F.when(copies == 1, F.min(name)).alias(name) for name in (*TEXT_KEY, "start")
    )
    by_content = passages.groupBy("key", "core", "spare", "left", "right")
    return by_content.agg(copies.alias("copies"), *location)


def _duplicate_passages(passages: DataFrame, variants: DataFrame) -> DataFrame:
    locations = passages.filter(F.col("start").isNotNull()).select(
        "key.*", *TEXT_KEY, "start", "reach"
    )
    duplicate_keys = variants.filter(F.col("copies") > 1).select("key.*")
    return locations.join(duplicate_keys, list(_DIGEST_COLUMNS), "left_semi").drop(
        *_DIGEST_COLUMNS
    )


def _unresolved_variants(variants: DataFrame) -> DataFrame:
    """Return variants that share a core, unless all variants of that core are known duplicates."""
    is_unresolved = (F.count("*") > 1) & (F.min("copies") == 1)
    variants = variants.select("*", "core.*")
    cores = (
        variants.groupBy(*_DIGEST_COLUMNS)
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    return lookup_join(variants, cores, _DIGEST_COLUMNS, "left_semi")


def _split_passages(variants: DataFrame, max_windows: int, min_bytes: int) -> DataFrame:
    """Split passages into smaller ones of at most `max_windows` windows.

    Windows are grouped by their byte count left of the core, so identical windows stay together.
    """
    spare = F.col("spare")
    left_len = F.octet_length("left")
    right_len = F.octet_length("right")
    min_left = spare - right_len
    parts = variants.withColumn(
        "low",
        F.explode(
            F.sequence(min_left - min_left % max_windows, left_len, F.lit(max_windows))
        ),
    )
    low = F.col("low")
    high = F.least(low + max_windows - 1, spare)
    left_start = F.greatest(left_len - high, F.lit(0))
    right_end = F.least(right_len, spare - low)
    core = _key(
        F.substr("left", left_len - low + 1), F.substr("right", F.lit(1), spare - high)
    )
    return parts.select(
        *TEXT_KEY,
        (F.col("start") + left_start).alias("start"),
        (F.col("start") + left_len + min_bytes - spare + right_end).alias("reach"),
        F.lit(1).alias("copies"),
        (high - low).alias("spare"),
        core.alias("core"),
        _slice_bytes(F.col("left"), left_start, left_len - low).alias("left"),
        _slice_bytes(F.col("right"), spare - high, right_end).alias("right"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans within each text."""
    window_spec = Window.partitionBy(*TEXT_KEY).orderBy("start", "reach")
    prev_max_end = F.max("reach").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*TEXT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("reach").alias("end"))
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _with_text_bytes(fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to the text's bytes, via a one-element array so the text is encoded only once."""
    return F.transform(F.array(text_or_empty().cast("binary")), fn)[0]


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substr(data, start + 1, end - start)


def _slice_at_char_boundaries(data: Column, start: Column, end: Column) -> Column:
    def is_char_boundary(offset: Column) -> Column:
        return ~F.substr(data, offset + 1, F.lit(1)).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    aligned_start = F.filter(F.sequence(start, start + 3), is_char_boundary)[0]
    return _slice_bytes(
        data, aligned_start, F.filter(F.sequence(end, end - 3), is_char_boundary)[0]
    )


def _key(left: Column | str = "left", right: Column | str = "right") -> Column:
    """Hash the `core` column together with its left and right context bytes."""
    return _digest("core", F.octet_length(left), left, right)


def _digest(*parts: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible even at petabyte scale."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *parts).alias(half) for half in _DIGEST_COLUMNS)
    )
