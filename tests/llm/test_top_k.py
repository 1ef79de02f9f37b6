import math

import numpy as np
import pytest

from auditlake.llm import sql
from auditlake.llm import top_k as searching
from auditlake.llm.jobs import nearest_vectors
from auditlake.llm.top_k import BLOCK_ROWS, SortedLists, grid_shape, quantise, top_k
from tests.comparing import assert_matches_sql, assert_rows, rows
from tests.llm.corpora import make_df, with_conflicting_columns


def table(spark, vectors):
    return with_conflicting_columns(
        make_df(spark, vectors, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(query_id, query, vectors, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
        for vec_id, vector in vectors
        if vec_id != query_id
    ]
    return [
        (query_id, rank, i, -score)
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
    ]


@pytest.mark.parametrize(("width", "spread"), [(1, 2), (3, 1), (4, 50), (40, 500)])
def test_sorted_lists_match_brute_force_with_ties(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(400)
    vectors = rng.integers(-spread, spread + 1, (400, width))
    index = SortedLists(ids, vectors)
    pairs = list(zip(ids, vectors.tolist(), strict=True))
    for query_id, query in pairs[:40]:
        top_ids, scores, _ = index.best(np.array(query), 7, query_id)
        expected = brute_force_top_k(query_id, query, pairs, 7)
        assert list(zip(top_ids, scores, strict=True)) == [row[2:] for row in expected]


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    *_, n_scored = SortedLists(np.arange(20_000), vectors).best(
        np.array([5, -2, 1]), 10, -1
    )
    assert n_scored < 4_000


def test_block_partitioned_search_matches_brute_force(spark):
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, (150, 4)).tolist())
    )
    vectors += [(i, [3, 3, 3, 3]) for i in range(150, 225)]
    actual = top_k(table(spark, vectors[::9]), table(spark, vectors), 5, 40, 6)
    expected = [
        row for query in vectors[::9] for row in brute_force_top_k(*query, vectors, 5)
    ]
    assert_rows(actual, expected)


def test_large_search_balances_query_and_vector_replication():
    n_queries, n_vectors = 10**7, 10**9
    query_blocks, vector_blocks = grid_shape(n_queries, n_vectors, cores=4_000)
    assert max(n_queries / query_blocks, n_vectors / vector_blocks) <= BLOCK_ROWS
    assert n_vectors * query_blocks == pytest.approx(
        n_queries * vector_blocks, rel=0.01
    )


@pytest.mark.parametrize(
    ("n_queries", "n_vectors", "shape"),
    [(0, 0, (1, 1)), (3, 100, (3, 1)), (500, 20_000, (4, 2))],
)
def test_small_search_uses_as_many_cores_as_possible(n_queries, n_vectors, shape):
    assert grid_shape(n_queries, n_vectors, cores=8) == shape


def test_skewed_ids_do_not_create_oversized_blocks(spark, monkeypatch):
    random_vectors = np.random.default_rng(3).integers(-9, 10, (400, 3)).tolist()
    vectors = [
        *enumerate(random_vectors[:200]),
        *((500, vector) for vector in random_vectors[200:]),
    ]
    vectors += [(600, [9, 9, 9])] * 200
    original_search = searching._search

    def size_limited_search(k, queries, block):
        if len(block) > 100:
            raise MemoryError(f"a block of {len(block)} vectors")
        return original_search(k, queries, block)

    monkeypatch.setattr(searching, "_search", size_limited_search)
    actual = top_k(
        table(spark, vectors[:20]), table(spark, vectors), 5, block_vectors=50
    )
    expected = [
        row for query in vectors[:20] for row in brute_force_top_k(*query, vectors, 5)
    ]
    assert_rows(actual, expected)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, [5]),
        (4, []),
        *[(5, [1, 1, 9])] * 2,
        (6, [-(2**40)]),
    ]
    vectors = table(spark, [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])])
    queries = dict(valid_rows).items()
    expected = [
        row for query in queries for row in brute_force_top_k(*query, valid_rows, 10)
    ]
    assert_rows(top_k(vectors, vectors), expected)


def test_scores_saturate_on_bigint_overflow(spark):
    vectors = table(spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [1])])
    actual = top_k(vectors.filter("vec_id = 1"), vectors)
    assert_rows(actual, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**40), (1, 3, 3, -(2**63))])


def test_empty_queries_or_vectors_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k(non_empty_df, empty_df).isEmpty()
        and top_k(empty_df, non_empty_df).isEmpty()
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, zip(embeddings, strict=True), "embedding array<float>")
    actual = rows(df.select(quantise(df["embedding"], 1024)))
    assert actual == [([512, -1],), ([],), *[(None,)] * 4]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        nearest_vectors(spark, data_dir), data_dir, sql.load_sql("nearest_vectors")
    )
