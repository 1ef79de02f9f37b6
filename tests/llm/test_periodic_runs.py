import random

import numpy as np
import pytest

from auditlake.llm import diagonals
from auditlake.llm.arrays import lengths_to_offsets
from auditlake.llm.diagonals import RunThresholds
from auditlake.llm.periodic_runs import collapse_runs
from tests.comparing import assert_rows, rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    split_words,
)


def brute_force_runs(words, min_words=24, min_repeats=3) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by comparing the text with itself at every shift, smallest first."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long].tolist(), lengths[is_long].tolist(), strict=True
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def remove_repeated_words(words: list[str], runs) -> list[str]:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def make_repetitive_sequence(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-word vocabulary, truncating some of them."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(0, 4))
    repeated = make_repetitive_sequence(rng, depth - 1) * rng.randint(1, 6)
    return repeated[: len(repeated) - rng.randint(0, 2)] + make_repetitive_sequence(
        rng, depth - 1
    )


def run_collapse(spark, texts, **options) -> list[tuple]:
    result = collapse_runs(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    result_rows = rows(result, "text", "runs")
    return [(text, [tuple(run.values()) for run in runs]) for text, runs in result_rows]


@pytest.mark.parametrize(
    "rule", [RunThresholds(), RunThresholds(1, 3), RunThresholds(6, 4)]
)
@pytest.mark.parametrize(
    ("strip_cells", "dense"), [(2**16, 999), (40, 999), (40, 0), (99, 9)]
)
def test_runs_match_brute_force_across_strip_sizes_and_density_limits(
    monkeypatch, rule, strip_cells, dense
):
    monkeypatch.setattr(diagonals, "STRIP_CELLS", strip_cells)
    monkeypatch.setattr(diagonals, "DENSE_CELLS_PER_WORD", dense)
    rng = random.Random(strip_cells)
    texts = [make_repetitive_sequence(rng, rng.randint(0, 3)) for _ in range(150)]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        [offset + start, length, period]
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in brute_force_runs(
            text, rule.min_words, rule.min_repeats
        )
    ]
    symbols = np.array([word for text in texts for word in text])
    assert (
        diagonals.find_periodic_runs(symbols, offsets, rule).tolist() == expected != []
    )


def test_collapse_keeps_first_period_and_surrounding_whitespace(spark):
    texts = [
        "Title\n\n" + "buy  now " * 12 + "buy\tlater\n",
        "ha " * 23,
        "a b c d e f g h i " * 2,
    ]
    assert run_collapse(spark, texts) == [
        ("Title\n\nbuy  now\tlater\n", [(1, 25, 2)]),
        (texts[1], []),
        (texts[2], []),
    ]


def test_collapsed_texts_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["é", "É", "a b"]
    texts = [
        "".join(
            vocabulary[word_id] + rng.choice(" \t\n\v\f\r")
            for word_id in make_repetitive_sequence(rng, 4)
        )
        for _ in range(60)
    ]
    for text, (collapsed, runs) in zip(texts, run_collapse(spark, texts), strict=True):
        assert runs == brute_force_runs(split_words(text))
        assert split_words(collapsed) == remove_repeated_words(split_words(text), runs)


def test_collapses_very_long_texts_in_subquadratic_time(spark):
    passage = prose(1, 40_000)
    block = "0 " * 5000 + "1 "
    texts = ["na " * 300_000, " ".join([passage] * 3), block * 20, "x" * 2_000_000]
    zero_runs = [(5001 * i, 5000, 1) for i in range(20)]
    assert run_collapse(spark, texts) == [
        ("na ", [(0, 300_000, 1)]),
        (passage, [(0, 120_000, 40_000)]),
        ("0 1 ", [zero_runs[0], (0, 100_020, 5001), *zero_runs[1:]]),
        (texts[3], []),
    ]


def test_handles_edge_case_rows(spark):
    repeated = "la " * 30
    runs = [{"start": 0, "length": 30, "period": 1}]
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, repeated),
            (4, repeated),
            (4, repeated),
        ],
    )
    result = collapse_runs(docs, runs="spans")
    assert_rows(
        result.select("doc_id", "text", "spans_"),
        [
            (1, None, []),
            (2, "", []),
            (3, " \n", []),
            (None, "la ", runs),
            *[(4, "la ", runs)] * 2,
        ],
    )
    assert_conflicting_columns_preserved(result)
    assert run_collapse(spark, []) == [] and run_collapse(spark, [None]) == [(None, [])]


def test_plan_has_no_shuffle_and_evaluates_udf_once(spark):
    plan = (
        collapse_runs(documents(spark, [(1, "a")]))._jdf.queryExecution().executedPlan()
    )
    assert "Exchange" not in plan.toString() and plan.toString().count("examine(") == 1


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunThresholds(min_repeats=2)
