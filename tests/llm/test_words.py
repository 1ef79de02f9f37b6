import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm.blocks import tokenised
from auditlake.llm.exchange import KeyAggregator, replies
from auditlake.llm.steps import bounded_sample, broadcast_if_small, stored
from auditlake.llm.words import END_TOKEN, Utf8, chunk_slices
from tests.comparing import rows, values
from tests.llm.corpora import documents, prose, split_words

texts = st.lists(
    st.none() | st.text("ab\0é \t\n\x0b\x0c\r\x1c\xa0😀", max_size=40), min_size=1
)


@settings(max_examples=200)
@given(texts)
def test_tokens_map_one_to_one_to_words(texts):
    words = Utf8.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in [*split_words(text), None]]
    pairs = set(zip(expected, words.tokens.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.tokens.tolist()))
    assert (
        np.flatnonzero(words.tokens == END_TOKEN).tolist()
        == (words.bounds[1:] - 1).tolist()
    )


def test_words_with_reordered_chunks_get_distinct_tokens():
    words = Utf8.of(pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])).words()
    assert len(set(words.tokens.tolist())) == 3


@given(texts)
def test_chunk_slices_cover_every_row_once(texts):
    slices = chunk_slices(pa.array(texts, pa.string()), max_bytes=50)
    assert [text for chunk in slices for text in texts[chunk]] == texts


def test_blocks_receive_global_totals_for_their_keys(spark):
    docs = documents(spark, [(i, f"common common {prose(i, 5)}") for i in range(40)])

    def count_tokens(block):
        keys, counts = np.unique(block.words.tokens, return_counts=True)
        return keys, {"count": counts}

    def get_max_total(block, received):
        totals = count_tokens(block)[1]["count"] + replies(received, "count")
        return pa.table({"count": [totals.max()]})

    with tokenised(docs.select("text"), lower_case=False, block_bytes=400) as corpus:
        totals = corpus.pool(count_tokens, KeyAggregator(["count"], ["count"]))
        max_totals = values(
            corpus.receive(totals, get_max_total, "count bigint"), "count"
        )
    assert (
        corpus.exchange.fan_out > 1 and len(max_totals) > 3 and set(max_totals) == {80}
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(500).withColumnRenamed("id", "doc_id")
    assert len(rows(bounded_sample(ids, 20))) == 20
    assert rows(bounded_sample(ids, 20)) == rows(bounded_sample(ids.repartition(3), 20))
    assert bounded_sample(ids, 600).count() == 500


def test_only_small_tables_are_broadcast(spark):
    small_df = stored(spark.range(10))
    large_df = stored(spark.range(700_000).selectExpr("xxhash64(id) AS id"))
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
