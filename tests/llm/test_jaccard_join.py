import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm import blocks, jaccard_join, sql
from auditlake.llm.arrays import lengths_to_offsets
from auditlake.llm.columns import select_keyed_texts
from auditlake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from auditlake.llm.jobs import near_duplicate_classes
from auditlake.llm.set_skipping import (
    IncrementalOverlaps,
    SetCollection,
    SkipIndex,
    find_similar_sets,
)
from auditlake.llm.steps import stored
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_df,
    prose,
    split_words,
)


def as_sets(sets: list[set[int]]) -> SetCollection:
    sizes = np.array([len(members) for members in sets])
    return SetCollection(
        np.concatenate(list(map(sorted, sets))), lengths_to_offsets(sizes), sizes
    )


def brute_force_links(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force_clusters(
    texts: list[str], length: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, bool(words)))
        }
        for words in (split_words(text, lower_case=True) for text in texts)
    ]
    links, labels = brute_force_links(shingle_sets, threshold), list(
        range(len(shingle_sets))
    )
    for i, j in links:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    degrees = Counter(node for link in links for node in link)
    return [
        (i, len(shingles), labels[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("split", [0, 70])
def test_find_similar_sets_matches_brute_force(threshold, split):
    rng = random.Random(0)
    bases = [set(rng.sample(range(60), size)) for size in (1, 2, 5, 20, 22, 40)]
    sets = [
        base ^ set(rng.sample(range(60), i % 5)) or base
        for base in bases
        for i in range(25)
    ]
    actual = find_similar_sets(as_sets(sets), threshold, split)
    expected = brute_force_links(sets, threshold)
    assert [(i, j) for i, matches in actual for j in matches] == [
        (i, j) for i, j in expected if not split or i < split <= j
    ]


def test_skip_index_prunes_candidates_by_token_position():
    index = SkipIndex(
        as_sets([set(range(start, start + 10)) for start in (2, 1, 0)]), Fraction(4, 5)
    )
    assert index.candidates(0).tolist() == [0, 1]


def test_incremental_overlaps_look_up_only_the_set_difference(monkeypatch):
    sets = as_sets([set(range(100)), set(range(1, 101)), set(range(5, 105))])
    index = SkipIndex(sets, Fraction(4, 5))
    lookup_counts = []

    def overlaps_spy(members, candidates):
        lookup_counts.append(len(members) * len(candidates))
        return SkipIndex.overlaps(index, members, candidates)

    monkeypatch.setattr(index, "overlaps", overlaps_spy)
    overlaps = IncrementalOverlaps(index)
    assert [overlaps(sets[i], np.array([2])).item() for i in (0, 1)] == [95, 96]
    assert sum(lookup_counts) == 100 + 2


@pytest.mark.parametrize(
    ("length", "threshold", "fan_out"), [(4, 0.85, 4), (1, 0.6, 1024)]
)
def test_clusters_and_link_counts_match_brute_force_across_blocks_and_cells(
    spark, monkeypatch, length, threshold, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    texts = [apply_random_edits(prose(0, 90), i, i % 5) for i in range(70)]
    texts += [prose(i, i % 9, VOCABULARY[:3]) for i in range(40)]
    texts += [f"{prose(1, 30)} own{i} {'extra ' * (i % 6)}" for i in range(20)]
    texts += [
        " ".join(prose(2, 200).split()[start : start + 70])
        for start in range(0, 100, 4)
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, enumerate(texts))
    clusters = cluster_near_duplicates(
        docs,
        length,
        threshold,
        count_links=True,
        cell_shingles=5_000,
        block_bytes=8_000,
    )
    expected = brute_force_clusters(texts, length, Fraction(str(threshold)))
    assert_rows(clusters.drop("text_hash", "is_linked"), expected)


def test_large_cluster_is_exact_without_joining_all_cell_pairs(spark, monkeypatch):
    texts = [apply_random_edits(prose(0, 200), i, 2) for i in range(300)]
    texts += [apply_random_edits(prose(0, 200), i, 5) for i in range(12)]
    texts += [
        " ".join(prose(0, 500).split()[start : start + 200])
        for start in range(0, 300, 15)
    ]
    texts += [apply_random_edits(prose(i // 3, 60), i, 1) for i in range(3, 30)] + [
        None,
        "",
        *texts[:5],
    ]
    random.Random(0).shuffle(texts)
    join_cells, calls = jaccard_join._join_cells, []

    def join_cells_spy(sets, cell_pairs, ratio):
        calls.append((sets, stored(cell_pairs)))
        return join_cells(*calls[-1], ratio)

    monkeypatch.setattr(jaccard_join, "_join_cells", join_cells_spy)
    docs = documents(spark, enumerate(texts))
    clusters = cluster_near_duplicates(docs, count_links=False, cell_shingles=3_000)
    expected = brute_force_clusters(texts, 5, Fraction(4, 5))
    assert_rows(
        clusters.drop("text_hash"), [(*row[:3], row[3] > 0) for row in expected]
    )
    num_cells = calls[0][0].filter("cells > 1").select("cell").distinct().count()
    assert (
        num_cells > 40
        and sum(cell_pairs.count() for _, cell_pairs in calls) < 8 * num_cells
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 120_000)
    short_text = prose(2, 20)
    cases = [
        (1, "Ba\tNE", 1, 1, True),
        (2, " ba ne\n", 1, 1, False),
        (3, "É", 3, 0, True),
        (4, "é", 4, 0, True),
        *[(5, None, 5, 0, True), (6, "", 6, 0, True)] * 2,
        (7, short_text, 7, 3, True),
        (7, short_text, 7, 3, False),
        (None, short_text, 7, 3, False),
        (8, f"{short_text} exactly four fifths alike", 7, 3, False),
        (None, "alone", None, 0, True),
        (9, long_text, 9, 1, True),
        (10, apply_random_edits(long_text, 0, 500), 9, 1, False),
        (11, f"{long_text[: len(long_text) * 3 // 4]}{prose(3, 30_000)}", 11, 0, True),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    clusters = cluster_near_duplicates(docs, count_links=True)
    actual = clusters.select("doc_id", "component_id", "n_links")
    assert_rows(actual, [(case[0], *case[2:4]) for case in cases])
    deduplicated = drop_near_duplicates(docs, clusters)
    assert_rows(
        deduplicated.select("doc_id", "text"), [case[:2] for case in cases if case[4]]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_deduplicating_rows_with_same_id_and_text_is_order_independent(spark):
    duplicates = [(1, "ba ne", source, {"from": source}) for source in "cab"]
    schema = "doc_id bigint, text string, source string, row map<string,string>"
    for input_rows in (duplicates, duplicates[::-1]):
        docs = make_df(spark, input_rows, schema)
        cluster_columns = {"component_id": F.col("doc_id"), "is_linked": F.lit(True)}
        deduplicated = drop_near_duplicates(
            docs, select_keyed_texts(docs).withColumns(cluster_columns)
        )
        assert [tuple(row) for row in deduplicated.collect()] == [duplicates[1]]


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    query = sql.load_sql("near_duplicate_classes")
    assert_matches_sql(near_duplicate_classes(spark, data_dir), data_dir, query)
