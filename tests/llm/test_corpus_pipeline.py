import pytest

import corpus_pipeline
from auditlake.llm.steps import stored
from auditlake.llm.tables import SCHEMAS
from tests.comparing import rows, values
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    make_df,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(-1, 30)

# The low-quality text and the password are synthetic test data.
LOW_QUALITY_DOCS = {
    i: prose(i, 60 + i).upper().replace(" ", "!!! ") for i in range(100, 130)
}
CLEAN_DOCS = {i: prose(i, 60 + 5 * i) for i in range(2, 60)} | {60: prose(60, 100_000)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[50], 201: apply_random_edits(CLEAN_DOCS[51], 0, 2)}
CONTAMINATED_DOCS = {300: f"{prose(300, 90)} {BENCHMARK_ITEM}"}
DOCS_WITH_SECRETS = {400: f"{prose(400, 400)} password=correct-horse"}


@pytest.fixture
def folder(spark, tmp_path):
    def write_table(name, records):
        make_df(spark, records, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    with_conflicting_columns(make_df(spark, [], SCHEMAS["documents"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_table(
        "labels",
        [
            (i, int(i not in LOW_QUALITY_DOCS), 0)
            for i in [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *range(500, 510)]
        ],
    )
    write_table("benchmark", [(1, BENCHMARK_ITEM)])
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    texts = list(
        (
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items()
    )
    texts += [(7, CLEAN_DOCS[7]), (None, prose(0, 99))]
    texts += [(i, None if i % 2 else "") for i in range(500, 510)]
    records = [
        (i, text, None, (None, "a", "b")[(i or 0) % 3], None) for i, text in texts
    ]
    docs_df = with_conflicting_columns(make_df(spark, records, SCHEMAS["documents"]))
    expected_ids = values(docs_df, "doc_id")

    removed_by_stage = [LOW_QUALITY_DOCS, [*DUPLICATE_DOCS, 7], CONTAMINATED_DOCS, []]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=False
    ):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = stored(result_df)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert values(docs_df, "doc_id") == expected_ids

    masked_text = DOCS_WITH_SECRETS[400].replace("correct-horse", "[SECRET]")
    assert rows(docs_df.filter("doc_id = 400"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    assert set(values(mix_df, "epoch")) == {0, 1}
    assert_conflicting_columns_preserved(mix_df)


def test_pipeline_handles_empty_corpus(spark, folder):
    mix_df = corpus_pipeline.run(spark, folder)
    assert mix_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "epoch",
    ]
    assert mix_df.isEmpty()
