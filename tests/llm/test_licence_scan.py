import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from auditlake.llm.jobs import licence_families
from auditlake.llm.licence_model import train_licence_model
from auditlake.llm.licence_scan import assign_document_licences, find_notices
from auditlake.llm.tables import read_table
from tests.comparing import assert_rows, rows
from tests.llm.corpora import assert_runs_in_the_jvm, documents, prose

# Synthetic notices whose wording differs from every template.
UNSEEN_NOTICES = {
    "This project is released under the MIT license; see the accompanying file.": "mit",
    "# (c) 2031 Ann. All rights reserved.\n# Licensed under the Apache\n# License 2.0": "apache",
    "Our course is licensed under the GNU General Public License v3 or any later version.": "gpl",
    "The library is distributed under the terms of the GNU Lesser General Public Licence.": "lgpl",
    "Server code licensed under the GNU Affero General Public License (version 3).": "agpl",
    "Photos are licensed under CC BY-NC 3.0": "cc-by-nc",
    "Text is available under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "THE DATASET IS RELEASED UNDER CC-BY-4.0!": "cc-by",
    "// spdx-license-identifier: BSD-3-Clause": "bsd",
    "(c) Example Press, all rights reserved worldwide.": "proprietary",
    "Her licence to practise was released by the general council.": "unknown",
    "The article compares the MIT License with its alternatives.": "unknown",
    "A free public library opened under the terms of the will.": "unknown",
    "Version 2.0 is available.": "unknown",
    "This program is made available under the terms of the Eclipse Public License 2.0.": "unknown",
    "Licensed under the Business Source License 1.1.": "unknown",
    "This project is not licensed under the MIT License.": "unknown",
    "The manual is released under the GNU Free Documentation License.": "gfdl",
}
MIT = "Released under the MIT License."
APACHE = "Licensed under Apache-2.0."
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        ".\n".join(prose(10 * i + line, 12) for line in range(5)) for i in range(80)
    ]
    return train_licence_model(documents(spark, enumerate([*texts, None, *[MIT] * 30])))


def test_classifies_unseen_notices_by_family(spark, model):
    texts = [
        f"{prose(i, 30)}.\n{text}\n\n{prose(-i, 30)}"
        for i, text in enumerate(UNSEEN_NOTICES)
    ]
    docs = documents(spark, enumerate(texts))
    actual = dict(
        rows(
            assign_document_licences(docs, find_notices(docs, model)),
            "doc_id",
            "licence",
        )
    )
    assert {text: actual[i] for i, text in enumerate(UNSEEN_NOTICES)} == UNSEEN_NOTICES


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system ships no licence texts"
)
def test_classifies_full_licence_texts_by_family(spark, model):
    family_overrides = {"artistic": "unknown", "cc0": "public-domain"}
    files = sorted(SYSTEM_LICENCES.iterdir())
    docs = documents(spark, enumerate(file.read_text() for file in files))
    actual = dict(
        rows(
            assign_document_licences(docs, find_notices(docs, model)),
            "doc_id",
            "licence",
        )
    )
    stems = {file.name: file.name.partition("-")[0].lower() for file in files}
    expected = {name: family_overrides.get(stem, stem) for name, stem in stems.items()}
    assert {file.name: actual[i] for i, file in enumerate(files)} == expected


def test_scores_and_coverage_match_python_reference(spark, model):
    expected = []
    for doc_id, text in enumerate(UNSEEN_NOTICES):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))}
        features = {
            index for index, ngram in enumerate(model.vocabulary) if ngram in ngrams
        }
        logits = np.array(model.weights)[sorted(features)].sum(0) + model.intercepts
        logits /= model.temperature
        logits[0] += model.unknown_bias
        if label := logits.argmax():
            set_pairs = (
                [{*template}, {*template} & {*model.distinctive}]
                for template in model.templates[label]
            )
            coverage = max(
                min(len(features & ids) / len(ids) for ids in pair if ids)
                for pair in set_pairs
            )
            probability = float(1 / np.exp(logits - logits[label]).sum())
            expected.append((doc_id, model.families[label], probability, coverage))
    docs = documents(
        spark, enumerate(text.replace("\n", " ") for text in UNSEEN_NOTICES)
    )
    actual = find_notices(docs, model).select(
        "doc_id", "family", "probability", "coverage"
    )
    assert_rows(actual, expected)


def test_notice_with_low_template_coverage_is_not_confirmed(spark, model):
    notices = find_notices(
        documents(spark, [(1, "GNU Lesser General Public LGPL")]), model, 0.8
    )
    assert_rows(notices.select("family", "confirmed"), [("lgpl", False)])
    assert_runs_in_the_jvm(notices)


def test_probabilities_sum_to_one_and_favour_unknown_without_features(spark, model):
    features = spark.sql("SELECT explode(array(array(), array(0, 5, 9))) AS features")
    (empty_probs,), (nonempty_probs,) = rows(
        features.select(model.probabilities(features["features"]))
    )
    assert sum(empty_probs) == pytest.approx(1) and sum(
        nonempty_probs
    ) == pytest.approx(1)
    assert empty_probs[0] > 0.9


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, "unknown", [], 0),
        (2, "", "unknown", [], 0),
        (None, MIT, "mit", ["mit"], 1),
        *[(3, APACHE, "apache", ["apache"], 1)] * 2,
        (3, prose(3, 9), "unknown", [], 0),
        (4, f"{MIT}\r\n{MIT}", "mit", ["mit"], 2),
        (5, f"{prose(5, 200_000)} {MIT}", "mit", ["mit"], 1),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    actual = assign_document_licences(docs, find_notices(docs, model))
    assert_rows(actual.drop("probability"), [(case[0], *case[2:]) for case in cases])


def test_trains_on_custom_notices_with_empty_corpus(spark):
    empty_docs = documents(spark, [])
    model = train_licence_model(
        empty_docs, {"house": ["Shared under the Example House Rules."]}
    )
    notices = find_notices(
        documents(spark, [(1, "shared under example house rules")]), model
    )
    assert_rows(notices.select("family", "confirmed"), [("house", True)])
    assert assign_document_licences(
        empty_docs, find_notices(empty_docs, model)
    ).isEmpty()


def test_job_detects_sample_notices_without_false_positives(spark, data_dir):
    keywords = {
        "apache": "apache",
        "cc-by-nc": "by-nc",
        "gpl": "gnu general",
        "mit": "mit license",
        "proprietary": "rights reserved",
    }
    texts = rows(read_table(spark, data_dir, "documents").fillna(""), "doc_id", "text")
    expected = [
        (i, [family for family in keywords if keywords[family] in text.lower()])
        for i, text in texts
    ]
    assert_rows(
        licence_families(spark, data_dir).select("doc_id", "families"), expected
    )
