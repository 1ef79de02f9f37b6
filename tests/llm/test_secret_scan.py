"""All keys, tokens and passwords in this module are fake test values."""

import hashlib
import math
import random
import re
import string
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql
import pytest
from pyspark.sql import functions as F

from auditlake.llm.jobs import secret_spans
from auditlake.llm.randomness import (
    ALPHABET,
    calibrate_threshold,
    train_corpus_randomness_model,
    train_randomness_model,
)
from auditlake.llm.tables import read_table
from tests.comparing import assert_rows, rows
from tests.llm.corpora import (
    documents,
    make_df,
    prose,
)

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_log_ratio(model, text: str) -> float:
    states = [0, *(ALPHABET.find(char) + 1 for char in text)]
    return sum(
        model.log_ratios[a * (len(ALPHABET) + 1) + b] for a, b in pairwise(states)
    )


def spans_by_id(secrets_df) -> dict:
    return {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in spans]
        for doc_id, spans in rows(secrets_df, "doc_id", "spans")
    }


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(None, None), *((i, prose(i, 400)) for i in range(60))])
    return train_corpus_randomness_model(docs)


def test_log_ratio_matches_hand_computed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("", True),
        ("zz", None),
    ]
    model = train_randomness_model(
        make_df(spark, samples, "text string, is_random boolean")
    )
    smoothing = 0.5 * (len(ALPHABET) + 1)
    expected = math.log(
        (2.5 / (2 + smoothing)) ** 2 / (1.5 / (1 + smoothing) * 0.5 / (1 + smoothing))
    )
    ((actual,),) = rows(spark.range(1).select(model.log_ratio(F.lit("ab"))))
    assert actual == pytest.approx(expected, abs=0.002)


def test_calibration_raises_threshold_to_negative_sample_score(spark, model):
    serial = "Zq8Xk2Vw9Jf4Qp7Yh3Gd"
    held_out = make_df(
        spark, [(serial, False), (serial * 2, True)], "text string, is_random boolean"
    )
    assert model.threshold < reference_log_ratio(model, serial)
    assert calibrate_threshold(model, held_out).threshold == pytest.approx(
        reference_log_ratio(model, serial)
    )


def test_log_ratio_matches_reference_for_long_string(spark, model):
    text = "".join(random.Random(4).choices(ALPHABET, k=10_000))
    ((actual,),) = rows(spark.range(1).select(model.log_ratio(F.lit(text))))
    assert actual == pytest.approx(reference_log_ratio(model, text), abs=1e-4)


def test_job_reports_known_patterns_without_flagging_prose(spark, data_dir):
    def expected_report(text):
        spans = expected_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in RULES)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized, 0

    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert_rows(
        secret_spans(spark, data_dir),
        [(doc_id, *expected_report(text)) for doc_id, text in texts],
    )
