import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditlake.llm import blocks
from auditlake.llm.jobs import language_model_scores
from auditlake.llm.language_model import Smoothing, score_texts
from auditlake.llm.tables import read_table
from tests.comparing import assert_rows, rows
from tests.llm.corpora import VOCABULARY, documents, prose, split_words

BOUNDARY_TOKEN = " "


class InterpolatedModel:
    """Reference n-gram model that computes interpolated probabilities recursively, without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[-length:]
            for text in texts
            for ngram in self.grams(text)
            for length in range(1, len(ngram) + 1)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)

    def grams(self, text):
        tokens = (BOUNDARY_TOKEN, *split_words(text, lower_case=True), BOUNDARY_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        prior = Smoothing.scale * max(context_count, 1) ** Smoothing.exponent
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def report(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


CORPUS = [
    *((i, prose(i, 3 * i, VOCABULARY[:12])) for i in range(40)),
    *[(41, "BA ba É é\tne\n")] * 2,
    (42, "words nobody trained on"),
    (43, None),
    (44, prose(44, 30_000)),
    (None, "ba ne"),
]


@pytest.mark.parametrize(("order", "fan_out"), [(2, 1024), (4, 1024), (3, 8)])
def test_automaton_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 3 > 0

    model = InterpolatedModel(
        [text for doc_id, text in CORPUS if is_training_doc(doc_id)], order
    )
    scores = score_texts(
        documents(spark, CORPUS), F.col("doc_id") % 3 > 0, order, block_bytes=4000
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert_rows(
        scores.select("doc_id", "trained", *metric_columns),
        [
            (doc_id, is_training_doc(doc_id), *model.report(text))
            for doc_id, text in CORPUS
        ],
    )


@pytest.mark.parametrize(
    "history",
    [(BOUNDARY_TOKEN,), (BOUNDARY_TOKEN, "ba"), ("ba", "ne"), ("never", "seen")],
)
def test_next_word_probabilities_sum_to_one(history):
    model = InterpolatedModel([text for _, text in CORPUS], 3)
    probabilities = [
        model.probability((*history, word)) for word in [*model.words, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = score_texts(documents(spark, [(1, "ba ne"), (2, "")]), F.lit(False))
    assert_rows(
        untrained, [(1, False, 3, 0, 0.0, 0.0, 0), (2, False, 1, 0, 0.0, 0.0, 0)]
    )
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()


def test_job_matches_reference_model_and_beats_unigram_baseline_on_held_out_text(
    spark, data_dir
):
    texts = dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    model = InterpolatedModel([texts[doc_id] for doc_id in texts.keys() - held_out], 3)
    actual = rows(language_model_scores(spark, data_dir))
    assert all(
        per_token == score / n_tokens for _, _, n_tokens, *_, score, per_token in actual
    )
    scores = [row[:-1] for row in actual]
    assert_rows(
        scores, [(i, i in held_out, *model.report(text)) for i, text in texts.items()]
    )
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score in scores
            if is_held_out
        )
        > 0
    )
