"""Detect benchmark items in documents to keep evaluation data out of the training set.

Documents are fingerprinted with SimHash over windows of roughly the same sizes as the items. A
Hamming index finds every window whose fingerprint is close to one of an item's. Each candidate
passage is trimmed or extended to its overlap with the item, then verified exactly against the whole
item. Documents are fingerprinted once regardless of benchmark size, and scanned once more to
extract the passages.

Fingerprints use word bigrams as features. With unigrams, any two windows that contain "the" a few
times would look similar.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.columns import (
    TEXT_KEY,
    indices,
    select_keyed_texts,
    normalized_words,
    array_sum,
    text_or_empty,
)
from auditlake.llm.simhash import find_near_windows, window_fingerprints, window_shapes
from auditlake.llm.steps import broadcast_if_small, join_annotations, stored


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_index_rows: int = 4_000_000,
) -> DataFrame:
    """Return one row per text and `benchmark` item (`item_id, text`) found in that text.

    The output columns are `doc_id, text_hash, item_id, similarity`, plus the word offsets `start`
    and `end` (exclusive) of the best passage. Ties go to the earliest passage. Words are
    case-insensitive runs of letters and digits. `similarity` is the Jaccard similarity of the
    distinct shingles of the passage and the item, weighted by shingle length. An item shorter than
    `shingle_words` counts as a single shingle.

    Verbatim matches are always found. An item with substituted, inserted or deleted words is found
    if one of its windows stays within Hamming distance `radius` and the passage, which may be
    shorter or longer than the item, reaches `min_similarity`.

    At most `max_index_rows` fingerprints are broadcast, enough for about 35,000 items by default;
    the limit does not affect the result. Single-word items require a separate pass. Texts and items
    that are null or have no words never match, and empty input returns no rows. Null ids are
    reported like any other id, duplicate rows are reported once, and other columns are ignored.
    Texts are never split, so all of a text's words and their hashes are in memory at once.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items = stored(
        benchmark.select(
            "item_id", normalized_words(text_or_empty()).alias("item_words")
        )
        .distinct()
        .withColumns(
            {"item": F.monotonically_increasing_id(), "length": F.size("item_words")}
        )
        .filter("length > 0")
        .withColumn("item_shingles", _shingles(F.col("item_words"), shingle_words))
    )
    texts = select_keyed_texts(docs)
    ngram_size = F.least("length", F.lit(2))
    candidate_dfs = (
        _find_candidates(
            texts, items.filter(ngram_size == n), n, radius, max_index_rows
        )
        for n in items.agg(F.collect_set(ngram_size)).first()[0] or [1]
    )
    candidates = reduce(DataFrame.union, candidate_dfs).groupBy(*TEXT_KEY)
    candidates = candidates.agg(
        F.collect_set(F.struct("item", "start", "end")).alias("places")
    )
    candidate_texts, annotation_col = join_annotations(
        texts, stored(candidates), "inner"
    )

    def add_context(candidate: Column) -> Column:
        padding = F.ceil(
            (candidate["end"] - candidate["start"]) * (1 / min_similarity - 1)
        ).cast("int")
        context_start = F.greatest(candidate["start"] - padding, F.lit(0))
        context_words = F.slice(
            "words", context_start + 1, candidate["end"] + padding - context_start
        )
        return candidate.withField("first", context_start).withField(
            "around", context_words
        )

    start, end = F.col("start"), F.col("end")
    spans = F.array(
        F.struct(start, end), _best_matching_span(shingle_words, min_similarity)
    )
    passage = F.slice("around", start - F.col("first") + 1, end - start)
    similarity = _weighted_jaccard(
        _shingles(F.col("passage"), shingle_words), F.col("item_shingles")
    )
    best_match = F.max_by(
        F.struct("similarity", start, end), F.struct("similarity", -start, -end)
    )
    return (
        candidate_texts.withColumn("words", normalized_words(F.col("text")))
        .select(
            *TEXT_KEY,
            F.inline(F.transform(F.col(annotation_col)["places"], add_context)),
        )
        .join(broadcast_if_small(items), "item")
        .select(
            *TEXT_KEY, "item_id", "item_shingles", "first", "around", F.inline(spans)
        )
        .withColumn("passage", passage)
        .withColumns({"end": start + F.size("passage"), "similarity": similarity})
        .groupBy(*TEXT_KEY, "item_id")
        .agg(best_match.alias("best"))
        .select(*TEXT_KEY, "item_id", "best.*")
        .filter(F.col("similarity") >= min_similarity)
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `leaks`."""
    return join_annotations(docs, stored(leaks.select(*TEXT_KEY)), "left_anti")[0]


def _find_candidates(
    texts: DataFrame,
    items: DataFrame,
    ngram_size: int,
    radius: int,
    max_index_rows: int,
) -> DataFrame:
    """Return candidate spans per text and `item` by aligning windows with similar fingerprints."""

    def hash_ngrams(words_col: str) -> Column:
        ngram_count = F.greatest(F.size(words_col) - ngram_size + 1, F.lit(0))
        boundary_words = (
            F.slice(words_col, start, ngram_count) for start in (1, ngram_size)
        )
        return F.zip_with(
            *boundary_words, lambda first, last: F.xxhash64(first, last)
        ).alias("hashes")

    stride, tiles, fewer_tiles = window_shapes(F.col("length") - ngram_size + 1)
    used_shapes = (
        items.select(stride, F.explode(F.array(tiles, fewer_tiles)))
        .distinct()
        .collect()
    )
    used_shapes = used_shapes or [(1, 3)]
    shapes = [sorted(set(values)) for values in zip(*used_shapes, strict=True)]

    # Text windows start only at multiples of the stride, so items need a window at every offset.
    sizes = F.array(stride * tiles, stride * fewer_tiles).alias("sizes")
    shifted_items = (
        items.select("*", sizes, F.explode(indices(stride)).alias("shift"))
        .withColumn("words", F.slice("item_words", F.col("shift") + 1, F.col("length")))
        .select("item", "length", "sizes", "shift", hash_ngrams("words"))
    )
    item_windows = stored(
        window_fingerprints(shifted_items, *shapes)
        .filter(F.array_contains("sizes", F.col("size")))
        .selectExpr("item", "length", "shift + start AS offset", "size", "fingerprint")
        .distinct()
    )

    words = texts.select(*TEXT_KEY, normalized_words(F.col("text")).alias("words"))
    text_windows = window_fingerprints(
        words.select(*TEXT_KEY, hash_ngrams("words")), *shapes
    )
    is_indexed = F.col("size").isin(
        sorted({step * n_tiles for step, n_tiles in used_shapes})
    )
    item_lookup = broadcast_if_small(item_windows).withColumnRenamed(
        "fingerprint", "near"
    )
    item_start = F.col("start") - F.col("offset")
    return (
        find_near_windows(
            text_windows.filter(is_indexed), item_windows, radius, max_index_rows
        )
        .join(item_lookup, ["size", "near"])
        .select(
            *TEXT_KEY,
            "item",
            F.greatest(item_start, F.lit(0)).alias("start"),
            (item_start + F.col("length")).alias("end"),
        )
    )


def _best_matching_span(shingle_words: int, min_similarity: float) -> Column:
    """Return the `start` and `end` of the span within `around` that best matches the item.

    A passage meets the threshold if its shared shingle weight, minus `min_similarity` times its
    unmatched weight, reaches that fraction of the item's weight. This is a maximum subarray
    problem, solved in one pass with Kadane's algorithm. A shared shingle outside the candidate span
    scores zero if the candidate already contains it.
    """
    candidate_offset = F.col("start") - F.col("first")
    length = F.col("end") - F.col("start")
    n_candidate_shingles = F.greatest(length - shingle_words + 1, F.lit(1))

    def score_shingles(shingles: Column) -> Column:
        def score_shingle(shingle: Column, index: Column) -> Column:
            in_candidate = index.between(
                candidate_offset, candidate_offset + n_candidate_shingles - 1
            )
            candidate_shingles = F.slice(
                shingles, candidate_offset + 1, n_candidate_shingles
            )
            is_counted = in_candidate | ~F.array_contains(candidate_shingles, shingle)
            is_shared = F.array_contains("item_shingles", shingle)
            factor = F.when(is_shared, is_counted.cast("double")).otherwise(
                -min_similarity
            )
            return factor * F.length(shingle)

        return F.transform(shingles, score_shingle)

    def make_span(score: Column, start: Column, end: Column) -> Column:
        return F.struct(score.alias("gain"), start.alias("first"), end.alias("end"))

    def update_state(state: Column, score: Column) -> Column:
        current, best = state["last"], state["best"]
        extended = make_span(
            current["gain"] + score, current["first"], current["end"] + 1
        )
        restarted = make_span(score, current["end"], current["end"] + 1)
        current = F.when(current["gain"] > 0, extended).otherwise(restarted)
        best = F.when(current["gain"] > best["gain"], current).otherwise(best)
        return F.struct(current.alias("last"), best.alias("best"))

    def to_word_span(state: Column) -> Column:
        start, end = (
            F.col("first") + state["best"][field] for field in ("first", "end")
        )
        return F.struct(start.alias("start"), (end + shingle_words - 1).alias("end"))

    empty_span = make_span(F.lit(0.0), F.lit(0), F.lit(0))
    scores = F.transform(
        F.array(_shingles(F.col("around"), shingle_words)), score_shingles
    )[0]
    return F.aggregate(
        scores,
        F.struct(empty_span.alias("last"), empty_span.alias("best")),
        update_state,
        to_word_span,
    )


def _shingles(words: Column, shingle_words: int) -> Column:
    starts = indices(F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
    return F.transform(
        starts,
        lambda start: F.array_join(F.slice(words, start + 1, shingle_words), " "),
    )


def _weighted_jaccard(*shingle_arrays: Column) -> Column:
    def sum_weights(shingles: Column) -> Column:
        return array_sum(F.transform(shingles, lambda shingle: F.length(shingle)))

    return sum_weights(F.array_intersect(*shingle_arrays)) / sum_weights(
        F.array_union(*shingle_arrays)
    )
