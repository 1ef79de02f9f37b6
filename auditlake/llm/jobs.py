"""Jobs that run each operator on its full table with production settings and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import mixing
from auditlake.llm.columns import TEXT_KEY, WORD_PATTERN, in_fold, text_or_empty
from auditlake.llm.decontamination import find_leaks
from auditlake.llm.jaccard_join import cluster_near_duplicates
from auditlake.llm.language_model import score_texts
from auditlake.llm.licence_model import train_licence_model
from auditlake.llm.licence_scan import assign_document_licences, find_notices
from auditlake.llm.perspectives import render_perspectives
from auditlake.llm.quality import MIN_SCORE, quality_score, train_classifier
from auditlake.llm.randomness import train_corpus_randomness_model
from auditlake.llm.repeats import find_repeats, remove_repeats
from auditlake.llm.secret_scan import KNOWN_SHAPES, RANDOM, find_secrets
from auditlake.llm.steps import join_annotations, stored
from auditlake.llm.suffix_dedup import find_duplicates, remove_duplicates
from auditlake.llm.tables import read_table
from auditlake.llm.top_k import quantise, top_k

# The training mix is 1.5 times the corpus size and includes each document at most twice.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with its loss mask."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus.

    `token_score` is the mean score per token, which is comparable across text lengths.
    """
    scores = score_texts(read_table(spark, data_dir, "documents"), train=~in_fold(2, 7))
    held_out = (~F.col("trained")).alias("held_out")
    token_score = (F.col("score") / F.col("n_tokens")).alias("token_score")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        token_score,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(docs, find_repeats(docs, min_words=13))
    return deduplicated.withColumn(
        "kept", F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licence family that each document declares, if any."""
    docs = read_table(spark, data_dir, "documents")
    return assign_document_licences(docs, find_notices(docs, train_licence_model(docs)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that each document contributes to the training mix, including repeats."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = mixing.count_copies(sizes, training_mix_plan(sizes))
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, with the matching benchmark items and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks_by_doc = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy(
        *TEXT_KEY
    )
    leak = F.struct("item_id", "similarity", "start", "end")
    joined, annotation_col = join_annotations(
        docs, stored(leaks_by_doc.agg(F.collect_list(leak).alias("leaks"))), "left"
    )
    leaks = F.sort_array(F.coalesce(F.col(annotation_col)["leaks"], F.array()))
    return joined.select(
        "doc_id",
        F.col(annotation_col).isNotNull().alias("contaminated"),
        F.size(leaks).alias("n_items"),
        leaks.alias("leaks"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts by kind and a hash of known-pattern spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets = find_secrets(docs, train_corpus_randomness_model(docs))
    joined, annotation_col = join_annotations(docs, stored(secrets), "left")
    spans = F.coalesce(F.col(annotation_col)["spans"], F.array())

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    known_spans = F.filter(spans, lambda span: span["kind"] != RANDOM)
    return joined.select(
        "doc_id",
        *map(count_spans, KNOWN_SHAPES),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(RANDOM),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85).drop(
        "text_hash", "is_linked"
    )


def duplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate substrings of 200 or more bytes, and hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicates(docs, find_duplicates(docs, min_bytes=200))
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "spans", zero, lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select("doc_id", "removal.*").select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_mix_plan(sizes: DataFrame) -> DataFrame:
    weighting = mixing.round_robin_weights(MIX_WEIGHTS)
    return mixing.plan_mix(sizes, weighting, [MIX_BUDGET], MIX_MAX_EPOCHS)
