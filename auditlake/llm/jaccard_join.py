"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Order shingles by document frequency. Shingles unique to one document can never match, so they
   are only counted, and documents with too many of them are pruned.
2. Collapse documents with the same size and shared shingles into one set, as they match identically.
3. Partition the sets into cells by locality hash (`family`), splitting large families across cells.
4. Aggregate the posting lists of the sets' prefixes per cell. Two cells form a candidate pair only
   if their best positions in some list allow a link; otherwise the whole pair is pruned.
5. Process each candidate pair with one call to `set_skipping`. This counts the links and returns
   their spanning forest, so document pairs are never materialized as rows.

The cost is linear in the corpus size, except for the links themselves: counting them is quadratic
in the number of distinct, mutually similar texts, and the number of tasks grows to match.
Deduplication does not need the counts, so it first connects each large family along a chain of its
cells and skips further comparisons between the sets connected that way.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flat,
    to_list_array,
    factorize,
    mix64,
)
from auditlake.llm.blocks import Block, tokenised
from auditlake.llm.columns import TEXT_KEY, select_keyed_texts
from auditlake.llm.exchange import KeyAggregator, Values, replies
from auditlake.llm.set_skipping import SetCollection, find_similar_sets
from auditlake.llm.steps import (
    broadcast_if_small,
    join_annotations,
    stored,
    stored_meanwhile,
)
from auditlake.llm.words import CHUNK_BYTES, Words
from auditlake.operators.graph import connected_components
from auditlake.operators.joins import lookup_join

_SET_KEY = ("n_shingles", "family", "digest")
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint,"
    " family bigint, digest bigint, shared array<bigint>"
)

# Fixed cell capacity used by each set. Bounds the comparisons per cell pair when texts are short.
_SET_OVERHEAD_SHINGLES = 256

# Up to this many cells per family, comparing all cell pairs is cheaper than chaining them first.
_SMALL_CELL_COUNT = 16


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    cell_shingles: int = 400_000,
    block_bytes: int = CHUNK_BYTES // 2,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A document's set holds the 64-bit hashes of its distinct `shingle_words`-word shingles, with
    ASCII letters lowercased. A shorter text is a single shingle. Empty or null texts have no
    shingles and no links.

    Returns `doc_id, text_hash, n_shingles, is_linked` for every input row, plus `component_id`, the
    smallest id in the row's connected component, including its own. `count_links` adds the link
    count `n_links` without affecting the other columns. Duplicate rows are linked like any other
    copies. Rows with a null id are also linked, but never supply a component's id. Empty input
    returns no rows, and other columns are ignored. Texts are never split: one longer than
    `block_bytes` enlarges its block, and the task's memory use grows accordingly.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with tokenised(
        select_keyed_texts(docs), lower_case=True, block_bytes=block_bytes
    ) as corpus:
        emit_frequencies = partial(_emit_document_frequencies, shingle_words)
        aggregated = corpus.pool(
            emit_frequencies, KeyAggregator(["holders"], ["holders"])
        )
        with stored_meanwhile(aggregated) as doc_frequencies:
            build_doc_sets = partial(_describe, shingle_words, ratio)
            doc_sets = stored(
                corpus.receive(doc_frequencies, build_doc_sets, _SHINGLE_SET_SCHEMA)
            )
    sets = stored(_assign_sets_to_cells(doc_sets, cell_shingles))
    if count_links or sets.filter(F.col("cells") > _SMALL_CELL_COUNT).isEmpty():
        forest = stored(
            _join_cells(sets, _find_candidate_cell_pairs(sets, ratio), ratio)
        )
    else:
        forest = _build_spanning_forest(sets, ratio, cell_shingles)

    has_set = F.col("family").isNotNull()
    rows = doc_sets.drop("shared")
    annotated = lookup_join(
        rows.filter(has_set),
        _summarize_linked_sets(sets, forest, ratio),
        _SET_KEY,
        "left",
    )
    clusters = annotated.unionByName(
        rows.filter(~has_set), allowMissingColumns=True
    ).select(
        *TEXT_KEY,
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("n_links").isNotNull().alias("is_linked"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id per component of `clusters`.

    Unlinked rows are all kept. If every id in a component is null, one row per text is kept. Among
    rows with the same id and text, the one whose other columns sort first as JSON is kept.
    """
    linked = clusters.filter("is_linked").groupBy(*TEXT_KEY, "component_id").count()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicates = stored(linked.filter(~is_canonical | (F.col("count") > 1)))
    unaffected_docs, _ = join_annotations(docs, duplicates, "left_anti")
    if duplicates.filter(is_canonical).isEmpty():
        return unaffected_docs
    canonical_copies, annotation_col = join_annotations(
        docs, duplicates.filter(is_canonical), "inner"
    )
    row = F.struct("*").dropFields(annotation_col).alias("row")
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    return unaffected_docs.union(
        canonical_copies.select(annotation_col, row)
        .groupBy(annotation_col)
        .agg(first_row)
        .select("row.*")
    )


def _extract_shingles(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its distinct (text index, shingle id) pairs."""
    text_starts = words.bounds[:-1]
    n_words = np.diff(words.bounds) - 1
    starts = {size: text_starts[n_words == size] for size in range(1, length)}
    starts[length] = np.flatnonzero(words.words_left() >= length)
    keys, shingle_ids = factorize(
        np.concatenate([words.grams(positions, n) for n, positions in starts.items()])
    )
    pairs = np.sort(
        words.owners()[np.concatenate(list(starts.values()))] << 32 | shingle_ids
    )
    pairs = pairs[run_start_mask(pairs)]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _emit_document_frequencies(length: int, block: Block) -> tuple[np.ndarray, Values]:
    keys, _, shingle_ids = _extract_shingles(block.words, length)
    return keys, {"holders": np.bincount(shingle_ids, minlength=len(keys))}


def _describe(
    length: int, ratio: Fraction, block: Block, received: pa.Table
) -> pa.Table:
    """Return each document's set size and, if linkable, its `shared` shingles, rarest first."""
    keys, doc_indices, shingle_ids = _extract_shingles(block.words, length)
    doc_frequencies = (np.bincount(shingle_ids) + replies(received, "holders"))[
        shingle_ids
    ]
    sizes = np.bincount(doc_indices, minlength=len(block.rows))
    n_shared = np.bincount(doc_indices[doc_frequencies > 1], minlength=len(block.rows))
    is_linkable = (sizes > 0) & (
        n_shared * ratio.denominator >= sizes * ratio.numerator
    )

    selected = np.flatnonzero((doc_frequencies > 1) & is_linkable[doc_indices])
    selected = selected[np.lexsort((doc_frequencies[selected], doc_indices[selected]))]
    shared = keys[shingle_ids[selected]]
    lengths = n_shared[is_linkable]

    def align_to_documents(values: np.ndarray) -> pa.Array:
        indices = pa.array(np.cumsum(is_linkable) - 1, mask=~is_linkable)
        return pa.array(values.view(np.int64)).take(indices)

    return block.with_columns(
        n_shingles=sizes,
        family=align_to_documents(
            _compute_locality_hashes(shared, doc_frequencies[selected], lengths)
        ),
        digest=align_to_documents(
            np.add.reduceat(mix64(shared), lengths_to_offsets(lengths)[:-1])
        ),
        shared=to_list_array(shared, lengths_to_offsets(n_shared * is_linkable)),
    )


def _compute_locality_hashes(
    shingles: np.ndarray, holders: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a locality-sensitive hash per set. It affects only partitioning, never the links.

    The hash is the minimum over the shingles whose document frequency (`holders`) is close to the
    set's median. This excludes rare edits specific to one copy and boilerplate that also appears in
    unrelated texts.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    median = np.repeat(holders[starts + lengths // 2], lengths)
    is_near_median = (2 * holders >= median) & (holders <= 2 * median)
    return np.minimum.reduceat(
        np.where(is_near_median, shingles, np.iinfo(np.uint64).max), starts
    )


def _assign_sets_to_cells(doc_sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Return one row per distinct set, with its `copies`, `first_id`, `set_id` and `cell`.

    `cells` is the number of cells in the set's family, or null if the family fits in one cell.
    """
    linkable = doc_sets.filter(F.col("family").isNotNull())
    large_families = _count_required_cells(
        linkable.select(*_SET_KEY).distinct(), "family", cell_shingles
    )
    sets = linkable.groupBy(*_SET_KEY).agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.first("shared").alias("shared"),
    )
    return lookup_join(sets, large_families, ["family"], "left").select(
        *sets.columns,
        F.size("shared").alias("n_shared"),
        F.monotonically_increasing_id().alias("set_id"),
        _cell_id("family").alias("cell"),
        "cells",
    )


def _count_required_cells(
    sets: DataFrame, group_col: str, cell_shingles: int
) -> DataFrame:
    """Return the number of `cells` needed by each group that does not fit in a single cell."""
    n_cells = F.ceil(
        F.sum(F.col("n_shingles") + _SET_OVERHEAD_SHINGLES) / cell_shingles
    )
    return sets.groupBy(group_col).agg(n_cells.alias("cells")).filter("cells > 1")


def _cell_id(group_col: str) -> Column:
    return F.xxhash64(group_col, F.pmod("digest", "cells"))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, ratio: Fraction
) -> Column:
    factor = ratio.numerator + ratio.denominator
    return overlap.cast("long") * factor >= total_size * ratio.numerator


def _prefix_shingles(ratio: Fraction) -> Column:
    """Return enough of a set's rarest shingles that prefixes of linked sets always intersect."""
    min_overlap = F.ceil(F.col("n_shingles") * ratio.numerator / ratio.denominator)
    return F.slice("shared", 1, (F.col("n_shared") - min_overlap + 1).cast("int"))


def _find_candidate_cell_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the cell pairs `left <= right` that may contain a link, using prefix filtering."""
    postings = F.posexplode(_prefix_shingles(ratio)).alias("at", "shingle")
    posting_stats = stored(
        sets.select("cell", "n_shingles", "n_shared", postings)
        .groupBy("shingle", "cell")
        .agg(
            F.max(F.col("n_shared") - F.col("at")).alias("rest"),
            F.min("n_shingles").alias("size"),
            F.count("*").alias("sets"),
        )
    )
    is_pair = F.expr("a.cell < b.cell OR (a.cell = b.cell AND a.sets > 1)")
    can_match = _meets_jaccard_threshold(
        F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size"), ratio
    )
    return (
        posting_stats.alias("a")
        .join(
            posting_stats.alias("b"),
            F.expr("a.shingle = b.shingle") & is_pair & can_match,
        )
        .select(F.col("a.cell").alias("left"), F.col("b.cell").alias("right"))
        .distinct()
    )


def _join_cells(sets: DataFrame, meetings: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the linked document count and local `root` set for each cell pair and linked set."""

    def join_cell_pair(pair_sets: pa.Table) -> pa.Table:
        pair_sets = pair_sets.sort_by(
            [("cell", "ascending"), ("n_shared", "descending")]
        )
        shingles, offsets = flat(pair_sets["shared"])
        set_ids, copies, cells, sizes = (
            pair_sets[name].to_numpy()
            for name in ("set_id", "copies", "cell", "n_shingles")
        )
        collection = SetCollection(factorize(shingles)[1], offsets, sizes)
        roots = np.arange(len(collection))
        link_counts = np.zeros(len(collection), np.int64)
        for set_index, matches in find_similar_sets(
            collection, ratio, np.searchsorted(cells, cells[-1])
        ):
            link_counts[set_index] += copies[matches].sum()
            link_counts[matches] += copies[set_index]
            roots[np.bincount(roots[matches], minlength=len(roots))[roots] > 0] = roots[
                set_index
            ]
        is_linked = link_counts > 0
        columns = [
            set_ids[is_linked],
            set_ids[roots[is_linked]],
            link_counts[is_linked],
        ]
        return pa.table(columns, names=["set_id", "root", "links"])

    return (
        meetings.withColumn(
            "cell", F.explode(F.array_distinct(F.array("left", "right")))
        )
        .join(
            sets.select("cell", "set_id", "copies", "n_shingles", "n_shared", "shared"),
            "cell",
        )
        .groupBy("left", "right")
        .applyInArrow(join_cell_pair, "set_id bigint, root bigint, links bigint")
    )


def _build_spanning_forest(
    sets: DataFrame, ratio: Fraction, cell_shingles: int
) -> DataFrame:
    """Build a forest with the same components as joining all candidate pairs, using fewer links.

    The cells of a component found by the chaining pass form one cell group (`party`). Pairs of
    groups go through the same prefix filter as pairs of cells, so only links within such a
    component are skipped.
    """
    chain_forest = stored(_join_cells(sets, _find_chain_cell_pairs(sets, ratio), ratio))
    assignments = _reassign_cells_by_component(
        sets, _find_components(chain_forest), cell_shingles
    )
    reassigned_sets = sets.drop("cell").join(broadcast_if_small(assignments), "set_id")
    group_cells = assignments.select("party", "cell").distinct()
    cell_pairs = (
        _find_candidate_cell_pairs(
            reassigned_sets.withColumn("cell", F.col("party")), ratio
        )
        .join(group_cells.withColumnRenamed("party", "left"), "left")
        .filter((F.col("left") != F.col("right")) | (F.col("cell") == F.col("left")))
        .select(F.col("cell").alias("left"), "right")
        .join(group_cells.withColumnRenamed("party", "right"), "right")
        .select("left", F.col("cell").alias("right"))
    )
    return chain_forest.union(stored(_join_cells(reassigned_sets, cell_pairs, ratio)))


def _find_chain_cell_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each cell with its most frequent well-filled predecessor in the posting lists, if any.

    Cells with few sets are attached only as leaves, since they could otherwise break the chain.
    """
    postings = sets.select(
        "cell", "cells", F.explode(_prefix_shingles(ratio)).alias("shingle")
    ).distinct()
    shingle_window = Window.partitionBy("shingle").orderBy("cell")
    filled_cell = F.when(F.col("cells") > 1, F.col("cell"))
    predecessor = F.max(filled_cell).over(
        shingle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        postings.select(predecessor.alias("left"), F.col("cell").alias("right"))
        .dropna()
        .groupBy("right")
        .agg(F.mode("left", deterministic=True).alias("left"))
    )


def _reassign_cells_by_component(
    sets: DataFrame, components: DataFrame, cell_shingles: int
) -> DataFrame:
    """Assign each `set_id` a new `cell` and a cell group (`party`).

    A component that needs several cells gets dedicated ones. The remaining sets are repartitioned
    by family, and each of their cells forms its own group, with the cell id as the group id.
    """
    members = sets.select("set_id", *_SET_KEY).join(components, "set_id", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "set_id")))
    large_components = _count_required_cells(members, "component", cell_shingles)
    with_cell_counts = lookup_join(members, large_components, ["component"], "left")
    large_assignments = with_cell_counts.filter(F.col("cells").isNotNull()).select(
        "set_id",
        _cell_id("component").alias("cell"),
        F.xxhash64("component").alias("party"),
    )
    remaining = with_cell_counts.filter(F.col("cells").isNull()).drop("cells")
    remaining = lookup_join(
        remaining,
        _count_required_cells(remaining, "family", cell_shingles),
        ["family"],
        "left",
    )
    return stored(
        large_assignments.union(
            remaining.select("set_id", _cell_id("family"), _cell_id("family"))
        )
    )


def _find_components(forest: DataFrame) -> DataFrame:
    edges = forest.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _summarize_linked_sets(
    sets: DataFrame, forest: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return `component_id` and `n_links` for each set whose documents have at least one link.

    Documents in the same set can differ in their unique shingles, so they are not necessarily
    linked to each other. A link to another set, however, connects them all.
    """
    external_links = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
    copies_match = _meets_jaccard_threshold(
        F.col("n_shared"), 2 * F.col("n_shingles"), ratio
    )
    internal_links = F.when(copies_match, F.col("copies") - 1).otherwise(0)
    linked = stored(
        sets.join(
            external_links.join(_find_components(forest), "set_id"), "set_id", "left"
        )
        .select(
            *_SET_KEY,
            "first_id",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + internal_links).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked, component_ids, ["component"]).select(
        *_SET_KEY, "component_id", "n_links"
    )
