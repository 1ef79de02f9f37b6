from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditlake.llm import mixing
from auditlake.llm.jobs import source_mix
from auditlake.llm.tables import read_table
from tests.comparing import assert_rows, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_runs_in_the_jvm,
    make_df,
    with_conflicting_columns,
    split_words,
)


def make_corpus(spark, docs):
    return with_conflicting_columns(
        make_df(spark, docs, "doc_id bigint, source string, text string")
    )


def brute_force_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * w / (sum(uncapped.values()) or 1)
            for source, w in uncapped.items()
        }
        over_cap = [
            source for source in shares if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def assert_near_targets(copy_counts, weights, budget, max_epochs):
    """Assert that (source, size, target, copies) rows approximately meet each source's expected target."""
    sizes = Counter()
    sampled = Counter()
    max_sizes = Counter()
    for source, size, _, copies in copy_counts:
        sizes[source] += size
        sampled[source] += size * copies
        max_sizes[source] = max(max_sizes[source], size)
        assert 0 <= copies <= max_epochs
    targets = brute_force_targets(sizes, weights, budget, max_epochs)
    assert {source: target for source, _, target, _ in copy_counts} == pytest.approx(
        targets
    )
    assert all(
        abs(sampled[name] - targets[name]) <= max_sizes[name] / 2 + 1e-6
        for name in targets
    )


def test_mixes_meet_budgets_and_are_nested(spark):
    sources = ["hot"] * 6 + ["b", "b", "c", None, "unwanted"]
    docs = [(i, sources[i % 11], "w " * (1 + i * i % 17)) for i in range(900)] + [
        (-1, "bare", "")
    ]
    weights = {"hot": 1, "b": 2, "c": 5, None: 0.5, "bare": 1}
    budgets = [0.0, 0.2, 0.9, 5.0]
    sizes = mixing.compute_document_sizes(make_corpus(spark, docs))
    plan = mixing.plan_mix(
        sizes, mixing.weights_by_name(weights), budgets, 3, bucket_bits=4
    )
    copy_counts = mixing.count_copies(sizes, plan).orderBy("doc_id")
    assert_runs_in_the_jvm(copy_counts)
    actual = rows(copy_counts, "budget", "source", "size", "target", "copies")
    previous_copies = [0] * len(docs)
    for budget in budgets:
        budget_rows = [row[1:] for row in actual if row[0] == budget]
        assert_near_targets(budget_rows, weights | {"unwanted": 0}, budget, 3)
        assert all(
            previous <= row[3]
            for previous, row in zip(previous_copies, budget_rows, strict=True)
        )
        previous_copies = [row[3] for row in budget_rows]


def test_histogram_sampling_matches_sorted_cumulative_sum(spark):
    docs = [(i, "aab"[i % 3], "w " * (1 + i * i % 23)) for i in range(500)]
    sizes = mixing.compute_document_sizes(make_corpus(spark, docs))
    plan = mixing.plan_mix(
        sizes, mixing.round_robin_weights([3, 4]), [0.93], seed=5, bucket_bits=6
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(5), "row_hash"), 1)
    sorted_rows = sorted(rows(sizes.select(sort_key, "doc_id", "source", "size")))
    expected = []
    for name, source_size, target in rows(plan, "source", "source_size", "target"):
        epochs, remaining = divmod(target, source_size)
        for _, doc_id, _, size in (row for row in sorted_rows if row[2] == name):
            expected.append((doc_id, int(epochs) + (remaining >= size / 2)))
            remaining -= size
    assert_rows(mixing.count_copies(sizes, plan).select("doc_id", "copies"), expected)


def test_meets_targets_with_mostly_duplicate_or_null_ids(spark):
    texts = [f"text{i} " * (1 + i % 7) for i in range(600)]
    docs = make_corpus(
        spark,
        [((None, 5, i)[i % 3], "ab"[i % 2], text) for i, text in enumerate(texts)],
    )
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.round_robin_weights([3, 1]))
    copy_counts = rows(
        mixing.count_copies(sizes, plan), "source", "size", "target", "copies"
    )
    assert_near_targets(copy_counts, {"a": 3, "b": 1}, 1.0, 2)
    sampled = rows(mixing.apply_mix(docs, plan, 1.0), "source", "text")
    expected = [
        (source, size) for source, size, _, copies in copy_counts for _ in range(copies)
    ]
    assert_rows(
        [(source, len(split_words(text))) for source, text in sampled], expected
    )


def test_mix_repeats_rows_and_preserves_columns(spark):
    edge_cases = [
        (1, "a", "w " * 200_000),
        *[(2, "a", "w")] * 2,
        (None, None, "w w"),
        (3, "a", None),
    ]
    docs = make_corpus(spark, [*edge_cases, (4, "wordless", " ")])
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), mixing.round_robin_weights([1]), [2.0], 2
    )
    mix = mixing.apply_mix(docs, plan, 2.0)
    assert mix.columns == [*docs.columns, "epoch"]
    assert_rows(
        mix.select("doc_id", "epoch"),
        [(row[0], n) for row in edge_cases for n in (0, 1)],
    )
    assert_conflicting_columns_preserved(mix)
    with_epoch_conflict = mixing.apply_mix(
        docs.withColumn("epoch", F.lit("mine")), plan, 2.0
    )
    assert_rows(
        with_epoch_conflict.select("epoch", "epoch_").distinct(),
        [("mine", 0), ("mine", 1)],
    )


def test_empty_corpus_returns_empty_mix(spark):
    docs = make_corpus(spark, [])
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), mixing.round_robin_weights([1])
    )
    assert mixing.apply_mix(docs, plan, 1.0).isEmpty()


def test_job_meets_targets_and_is_deterministic(spark, data_dir):
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "source", "text")
    sources = sorted(
        {source for _, source, _ in docs}, key=lambda name: (name is None, name)
    )
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sources)}
    mix = source_mix(spark, data_dir)
    assert_rows(
        mix.select("doc_id", "size"),
        [(i, len(split_words(text))) for i, _, text in docs],
    )
    assert_near_targets(
        rows(mix, "source", "size", "target", "copies"), weights, 1.5, 2
    )
    assert_rows(source_mix(spark, data_dir), rows(mix))
