"""Mix data sources to target weights using deterministic hash-based sampling.

If a source's target is 1.4 times its size, every document is emitted once, and documents whose hash
is below a threshold are emitted a second time. Thresholds come from histograms of word counts per
hash bucket, refining only the bucket that contains the threshold. Documents are not sorted or
shuffled, and because the hash is stable, a smaller budget's mix is a subset of a larger one's.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.columns import indices, unique_column_name, text_or_empty, word_count
from auditlake.llm.steps import broadcast_if_small, stored

# Adds a `weight` column to a DataFrame with one `source, source_size` row per source.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_GROUP_COLUMNS = ("budget", "source")


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
    return lambda sources: sources.withColumn("weight", weight)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id, source, row_hash, size` (in words) so the texts are read only once."""
    size = word_count(text_or_empty()).alias("size")
    return stored(docs.select("doc_id", "source", _row_hash().alias("row_hash"), size))


def plan_mix(
    sizes: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Materialize a plan for `apply_mix` and `count_copies`, one row per `budget` and `source`.

    A budget is a multiple of the corpus size, split across sources by weight. Each `target` is
    capped at `max_epochs` times its `source_size`. The excess is redistributed to other sources, or
    left unused if all are capped. The sampled word count is within half a document of the target.

    Null is treated as a regular source, and sources with no words contribute nothing. Rows are
    sampled by a hash of their id (which may be null or non-unique) and text, so rows that match on
    both are included or excluded together.
    """
    sizes = sizes.select(
        "source", "size", _sampling_hash(F.lit(seed), F.col("row_hash")).alias("draw")
    )
    sources = weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = stored(
        _allocate_targets(sources, budgets, max_epochs).select(
            "*",
            F.lit(seed).alias("seed"),
            epochs.alias("epochs"),
            F.lit(0).cast("long").alias("threshold"),
            (F.col("target") - epochs * F.col("source_size")).alias("missing"),
        )
    )
    for unresolved_bits in range(_HASH_BITS, 0, -bucket_bits):
        if plan.filter("missing > 0").isEmpty():
            break
        plan = stored(
            _refine_thresholds(
                plan, sizes, unresolved_bits, max(unresolved_bits - bucket_bits, 0)
            )
        )
    return plan.drop("missing")


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return `copies` per document and budget, with the source's `source_size` and `target`."""
    joined, plan_col = _join_plan(sizes, broadcast_if_small(plan))
    plan_fields = [
        F.col(plan_col)[name].alias(name)
        for name in ("budget", "source_size", "target")
    ]
    copies = _copies(plan_col, F.col("row_hash")).alias("copies")
    return joined.select("doc_id", "source", "size", *plan_fields, copies)


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Sample `docs` for one of the planned budgets, returning one row per document copy.

    `epoch` is the zero-based copy index; underscores are appended to the name if it already exists.
    Other columns pass through, and empty input gives empty output. Texts of any length are only
    counted and hashed, without being shuffled.
    """
    joined, plan_col = _join_plan(
        docs, broadcast_if_small(plan).filter(F.col("budget") == budget)
    )
    copies = _copies(plan_col, _row_hash()).cast("int")
    return joined.withColumn(
        unique_column_name(docs, "epoch"), F.explode(indices(copies))
    ).drop(plan_col)


def _row_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _sampling_hash(seed: Column, row_hash: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, row_hash), 64 - _HASH_BITS)


def _join_plan(df: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    plan_col = unique_column_name(df, "plan")
    entries = plan.select(F.struct("*").alias(plan_col))
    return (
        df.join(entries, F.col("source").eqNullSafe(F.col(plan_col)["source"])),
        plan_col,
    )


def _copies(plan_col: str, row_hash: Column) -> Column:
    entry = F.col(plan_col)
    return entry["epochs"] + (
        _sampling_hash(entry["seed"], row_hash) < entry["threshold"]
    ).cast("long")


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget by water-filling to a common level of words per unit of weight.

    Each source gives a candidate level, assuming that the sources which saturate before it are at
    capacity and the others split the remainder. No candidate exceeds the true level and one equals
    it, so the true level is their maximum.
    """
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(F.try_divide(capacity, weight), "source")
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    budget_words = F.col("budget") * F.sum("source_size").over(budget_window)
    candidate_level = F.try_divide(
        budget_words - F.coalesce(F.sum(capacity).over(preceding_rows), F.lit(0.0)),
        F.sum(weight).over(budget_window)
        - F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0.0)),
    )
    target = F.least(capacity, weight * F.max("guess").over(budget_window))
    return (
        sources.withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
        .withColumn("guess", candidate_level)
        .select(*_GROUP_COLUMNS, "source_size", target.alias("target"))
    )


def _refine_thresholds(
    plan: DataFrame, sizes: DataFrame, unresolved_bits: int, shift_bits: int
) -> DataFrame:
    """Resolve the next bits of each threshold from a histogram of its remaining hash range.

    Documents below `threshold` are already selected, and `missing` more words are needed from the
    next `2 ** unresolved_bits` hash values. A boundary bucket with a single distinct hash is
    included or excluded as a whole, whichever is closer to the target.
    """
    joined, plan_col = _join_plan(sizes, broadcast_if_small(plan).filter("missing > 0"))
    entry = F.col(plan_col)
    histogram = (
        joined.filter(
            (F.col("draw") - entry["threshold"]).between(0, 2**unresolved_bits - 1)
        )
        .groupBy(entry, F.shiftright("draw", shift_bits).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            (F.min("draw") == F.max("draw")).alias("is_single"),
        )
    )
    cumulative_words = F.sum("words").over(Window.partitionBy(entry).orderBy("bucket"))
    words_needed = F.col("wanted")
    is_single_hash = F.col("is_single")
    is_included = is_single_hash & (2 * words_needed >= F.col("words"))
    boundaries = (
        histogram.withColumn(
            "wanted", entry["missing"] - (cumulative_words - F.col("words"))
        )
        .filter((words_needed > 0) & (words_needed <= F.col("words")))
        .select(
            entry.withField(
                "threshold",
                (F.col("bucket") + is_included.cast("long")) * 2**shift_bits,
            )
            .withField("missing", F.when(is_single_hash, 0.0).otherwise(words_needed))
            .alias(plan_col)
        )
    )
    return plan.filter("missing <= 0").unionByName(boundaries.select(f"{plan_col}.*"))
