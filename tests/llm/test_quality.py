import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm.additive_model import BoostingParams, fit
from auditlake.llm.jobs import quality_scores
from auditlake.llm.quality import drop_low_quality, quality_score, train_classifier
from auditlake.llm.tables import read_table
from auditlake.llm.text_features import FEATURES, text_features
from tests.comparing import rows, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, n_words: int) -> str:
    # Deliberately corrupted synthetic text.
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, (prose if i % 4 else junk)(i, 20 + i)) for i in range(200)] + [
        (200, None)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(201)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    return train_classifier(
        documents(spark, docs), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["", "Go go go go.\n\n42 | é", None]))
    assert dict(zip(FEATURES, features[1], strict=True)) == pytest.approx(
        {
            "n_words": 7,
            "mean_word_bytes": 2,
            "longest_word_bytes": 3,
            "words_per_line": 3.5,
            "upper_case_share": 1 / 21,
            "digit_share": 2 / 21,
            "punctuation_share": 1 / 21,
            "symbol_share": 1 / 21,
            "non_ascii_share": 2 / 21,
            "closed_line_share": 1 / 2,
            "short_word_share": 5 / 7,
            "letterless_word_share": 2 / 7,
            "stutter_share": 1 / 7,
            "distinct_word_share": 6 / 7,
            "top_word_share": 2 / 7,
            "distinct_trigram_share": 1,
        }
    )
    assert not features[[0, 2]].any()


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:])

    pairwise_model = fit(features[:2000], labels[:2000], BoostingParams(pairs=1))
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.93
    assert (
        held_out_accuracy(fit(features[:2000], labels[:2000], BoostingParams(pairs=0)))
        < 0.6
    )


def test_fit_matches_boosted_stumps_with_exhaustive_split_search():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 5, (300, 3)).astype(float)
    labels = (features @ (1, -1, 0.5) + rng.normal(size=300) > 1).astype(float)
    log_odds = np.full(300, math.log((labels.sum() + 1) / (301 - labels.sum())))
    for column in [*features.T] * 4:
        predicted = 1 / (1 + np.exp(-log_odds))
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        stumps = (
            sum(
                mask * residual[mask].sum() / (hessian[mask].sum() + 1)
                for mask in (left_mask, ~left_mask)
            )
            for left_mask in (column <= threshold for threshold in range(4))
        )
        log_odds += 0.1 * max(stumps, key=residual.dot)
    fitted = fit(features, labels, BoostingParams(rounds=4, depth=1, pairs=0))
    assert fitted.probability(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_match_row_by_row_table_lookups(spark, model):
    def score(text):
        (features,), log_odds = text_features(pa.array([text])), model.intercept
        for term in model.terms:
            axes = zip(term.features, term.edges, strict=True)
            log_odds += term.table[
                tuple(sum(edges < features[index]) for index, edges in axes)
            ]
        return 1 / (1 + math.exp(-log_odds))

    texts = [f"{prose(i, 3 * i)} {junk(i, i % 7 * 9)}" for i in range(60)]
    scores = documents(spark, enumerate(texts)).select("doc_id", quality_score(model))
    assert dict(rows(scores)) == pytest.approx(dict(enumerate(map(score, texts))))


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    texts = {
        1: prose(1, 200_000),
        2: f"{prose(2, 2_000)} {junk(2, 200_000)}",
        3: "",
        4: None,
    }
    docs = documents(spark, [*texts.items(), (None, texts[1])])
    scores = dict(rows(docs.select("doc_id", quality_score(model))))
    assert scores[None] == scores[1] > 0.9 and scores[2] < 0.3
    assert 0 <= scores[3] == scores[4] <= 1


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    high_quality_rows = [
        (1, prose(501, 80)),
        (1, prose(501, 80)),
        (None, prose(502, 90)),
    ]
    filtered = drop_low_quality(
        documents(spark, [*high_quality_rows, (2, junk(503, 80))]), model
    )
    assert values(filtered, "doc_id") == [None, 1, 1]
    assert_conflicting_columns_preserved(filtered)


def test_model_trained_without_labels_rejects_nothing(spark):
    model = train_classifier(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert rows(documents(spark, [(1, junk(1, 9))]).select(quality_score(model))) == [
        (0.5,)
    ]
    assert drop_low_quality(documents(spark, []), model).isEmpty()


def test_job_classifies_held_out_documents_accurately(spark, data_dir):
    labels = dict(rows(read_table(spark, data_dir, "labels"), "doc_id", "quality"))
    scored = rows(quality_scores(spark, data_dir))
    assert len(scored) == read_table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        row[3] == labels[row[0]]
        for row in scored
        if row[1] and labels.get(row[0]) in (0, 1)
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97
