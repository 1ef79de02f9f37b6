"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the directory containing the auxiliary tables
`labels` and `benchmark`. Its output is materialized as Parquet in the shared directory before the
next stage starts, so losing an executor requires recomputing at most one stage. Stages preserve
extra columns and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.decontamination import drop_contaminated, find_leaks
from auditlake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from auditlake.llm.jobs import MIX_BUDGET, training_mix_plan
from auditlake.llm.mixing import apply_mix, compute_document_sizes
from auditlake.llm.quality import drop_low_quality, train_classifier
from auditlake.llm.randomness import train_corpus_randomness_model
from auditlake.llm.secret_scan import find_secrets, mask_secrets
from auditlake.llm.steps import stored
from auditlake.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of `docs`.

    Rows are scored on text only, treating null as empty. If `docs` has no labels, all are kept.
    """
    return drop_low_quality(
        docs, train_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    For rows with the same id and text, the other columns act as a deterministic tiebreaker.
    Documents with null text or no words never match and are always kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    return drop_near_duplicates(docs, clusters)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item, including rows with a null id."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`. No rows are dropped, and null text remains null."""
    secrets_df = find_secrets(docs, train_corpus_randomness_model(docs))
    return mask_secrets(docs, secrets_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per document copy, numbered by `epoch`.

    Null is treated as its own source, and rows with the same id and text are sampled together. If
    an `epoch` column already exists, it is preserved and the new one gets a trailing underscore.
    """
    return apply_mix(docs, training_mix_plan(compute_document_sizes(docs)), MIX_BUDGET)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents", keep_others=True)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
