import random

import pytest
from pyspark.sql import functions as F

from auditlake.llm import blocks, sql
from auditlake.llm.jobs import repeated_passages
from auditlake.llm.repeats import find_repeats, remove_repeats
from tests.comparing import assert_matches_sql, assert_rows, rows
from tests.llm.corpora import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    split_words,
)


def brute_force_trim(corpus, min_words):
    def ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[i:] for i in range(min_words)), strict=False))

    first_doc_ids = {}
    for doc_id, text in sorted(corpus, key=lambda row: row[0], reverse=True):
        first_doc_ids |= {ngram: doc_id for _, ngram in ngrams(text)}
    for doc_id, text in corpus:
        starts = [
            start for start, ngram in ngrams(text) if first_doc_ids[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(min_words)}
        kept_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        yield doc_id, " ".join(kept_words), len(removed)


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "n_distinct", "fan_out"),
    [(13, 5, 2, 1024), (5, 1, 4, 1024), (50, 3, 30, 1024), (13, 5, 3, 3)],
)
def test_repeat_removal_matches_brute_force(
    spark, monkeypatch, min_words, anchor_words, n_distinct, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    # With such a small vocabulary, most anchors match by chance and do not extend to a repeat.
    texts = [prose(i, 7 * i, VOCABULARY[:n_distinct]) for i in range(30)]
    texts += [apply_random_edits(texts[i], i, i % 4) for i in range(10, 30)] + [
        "ba " * 90
    ] * 3
    random.Random(0).shuffle(texts)
    corpus = list(
        zip(random.Random(1).sample(range(-30, 99), len(texts)), texts, strict=True)
    )
    docs = documents(spark, corpus)
    trimmed = remove_repeats(
        docs, find_repeats(docs, min_words, anchor_words, block_bytes=2500)
    )
    actual = rows(trimmed, "doc_id", "text", "n_removed")
    assert_rows(
        [
            (doc_id, " ".join(split_words(text)), n_removed)
            for doc_id, text, n_removed in actual
        ],
        brute_force_trim(corpus, min_words),
    )


def test_handles_edge_cases_and_preserves_remaining_whitespace(spark):
    passage = prose(1, 13)
    other_passage = prose(2, 20)
    long_passage = prose(3, 150_000)
    cases = [
        (1, f"{passage} x {passage}", None),
        (2, f"é\n\n{passage.replace(' ', '\t ')}\n end\n", "é\n\nend\n"),
        *[(3, passage, "")] * 2,
        (4, passage.upper(), None),
        (5, passage.partition(" ")[2], None),
        (6, f"one {other_passage}", None),
        (6, f"two {other_passage}", None),
        (None, passage, None),
        (7, None, None),
        (8, " ", None),
        (9, long_passage, None),
        (10, f"before {long_passage} after", "before after"),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    repeats = find_repeats(docs)
    assert_rows(
        repeats.drop("text_hash"), [(2, 1, 14, 1), (3, 0, 13, 1), (10, 1, 150_001, 9)]
    )
    trimmed = remove_repeats(docs.withColumn("n_removed", F.lit("mine")), repeats)
    assert rows(trimmed.filter("doc_id = 2"), "n_removed", "n_removed_") == [
        ("mine", 13)
    ]
    expected = [
        (doc_id, text if cleaned is None else cleaned)
        for doc_id, text, cleaned in cases
    ]
    assert_rows(trimmed.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(trimmed)


def test_empty_corpus_has_no_repeats(spark):
    docs = documents(spark, [])
    assert remove_repeats(docs, find_repeats(docs)).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    query = sql.load_sql("repeated_passages")
    assert_matches_sql(repeated_passages(spark, data_dir), data_dir, query)
