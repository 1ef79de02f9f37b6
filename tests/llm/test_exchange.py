from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from auditlake.llm.arrays import mix64
from auditlake.llm.exchange import Exchange, KeyAggregator, message_schema, replies

COUNTS = KeyAggregator(["count"], ["count"])


def make_block_keys(block: int) -> np.ndarray:
    """Return a block's hashed keys: one common to all blocks, plus a range overlapping nearby blocks."""
    return np.unique(
        mix64(np.array([1, *range(40 * block, 40 * block + 99)], np.uint64))
    )


def make_requests(spark, exchange: Exchange, num_blocks: int):
    batches = (
        exchange.ask(
            block,
            make_block_keys(block),
            {"count": np.full(len(make_block_keys(block)), block)},
        )
        for block in range(num_blocks)
    )
    table = pa.Table.from_batches(batches).combine_chunks()
    return spark.createDataFrame(table, message_schema("key", "count"))


@pytest.mark.parametrize(
    ("shards", "shape"),
    [(1, (1, 1)), (1024, (1024, 1)), (1025, (33, 2)), (30_000_000, (311, 3))],
)
def test_adds_levels_to_keep_fan_out_within_limit(shards, shape):
    assert Exchange.over(shards, 1024) == Exchange(*shape)


def test_three_level_exchange_returns_sum_of_other_blocks(spark):
    exchange, totals = Exchange(3, 3), Counter()
    for block in range(27):
        totals.update(dict.fromkeys(make_block_keys(block).tolist(), block))
    responses = exchange.answer(make_requests(spark, exchange, 27), COUNTS).toArrow()
    for block in range(27):
        counts = replies(responses.filter(pc.field("block") == block), "count")
        assert counts.tolist() == [
            totals[key] - block for key in make_block_keys(block).tolist()
        ]


@pytest.mark.parametrize("blocks", [64, 512])
def test_message_count_scales_linearly_and_is_bounded_per_shard(spark, blocks):
    exchange = Exchange.over(blocks, 8)
    requests = make_requests(spark, exchange, blocks)
    for level in range(1, exchange.levels + 1):
        shard_counts = requests.groupBy("shard").count()
        total_messages, max_per_shard = shard_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_messages <= 8 * blocks and max_per_shard <= 3 * 8
        requests = exchange.passed_on(requests, COUNTS, level)
