"""Store a tokenised corpus in blocks of a few megabytes and aggregate n-grams across them."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.exchange import Exchange, KeyAggregator, Values, message_schema
from auditlake.llm.steps import stored_meanwhile
from auditlake.llm.words import CHUNK_BYTES, Utf8, Words, chunk_slices

# Maximum number of messages a block's keys are split into, keeping each a few kilobytes in size.
MAX_FAN_OUT = 1024

# Bytes per key, used to size shards so that a shard's keys are about as large as a block's text.
_KEY_BYTES = 8

# Blocks are already compressed, and by default Parquet buffers 100 rows before flushing a page.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of tokenised documents. `rows` holds every column except the text."""

    number: int
    rows: pa.Table
    words: Words

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def with_columns(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        return pa.table(
            dict(zip(self.rows.column_names, self.rows.columns, strict=True)) | columns
        )


@dataclass(frozen=True)
class Corpus:
    """A tokenised corpus, materialized as a table with one row per block."""

    blocks: DataFrame
    exchange: Exchange

    def pool(
        self,
        map_block: Callable[[Block], tuple[np.ndarray, Values]],
        aggregator: KeyAggregator,
    ) -> DataFrame:
        """Aggregate values by key across all blocks, returning rows for `exchange.replies` to read.

        `map_block` must return a block's distinct hashes in ascending order, with their values.
        """
        exchange = self.exchange

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    block = _decode_block(batch, row_index)
                    yield exchange.ask(block.number, *map_block(block))

        requests = self.blocks.mapInArrow(
            build_requests, message_schema("key", *aggregator.offered)
        )
        return exchange.answer(requests, aggregator)

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with `messages` on the `block` column and apply `handler` to each group."""

        def apply_handler(blocks: pa.Table, block_messages: pa.Table) -> pa.Table:
            return handler(_decode_block(blocks, 0), block_messages)

        cogrouped = self.blocks.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(apply_handler, schema)


@contextmanager
def tokenised(
    docs: DataFrame, lower_case: bool, block_bytes: int = CHUNK_BYTES
) -> Iterator[Corpus]:
    """Yield a temporary `Corpus` holding the hashed words of `text` and all other columns.

    `lower_case` affects only ASCII letters. Blocks are built within existing partitions, without a
    shuffle. They are materialized so every later step sees the same blocks, even after task retries.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], block_bytes):
                yield _encode_block(batch[chunk], lower_case)

    blocks = docs.mapInArrow(encode, "n_tokens bigint, content binary")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with stored_meanwhile(blocks, _LARGE_ROW_WRITE_OPTIONS) as table:
        n_tokens = table.agg(F.sum("n_tokens")).first()[0] or 1
        n_shards = math.ceil(n_tokens * _KEY_BYTES / block_bytes)
        yield Corpus(table.drop("n_tokens"), Exchange.over(n_shards, MAX_FAN_OUT))


def _encode_block(docs: pa.RecordBatch, lower_case: bool) -> pa.RecordBatch:
    words = Utf8.of(
        pc.ascii_lower(docs["text"]) if lower_case else docs["text"]
    ).words()
    tokens = pa.LargeListArray.from_arrays(
        words.bounds, pa.array(words.tokens).dictionary_encode()
    )
    batch = docs.drop_columns("text").append_column("text", tokens)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch(
        {"n_tokens": [len(words.tokens)], "content": [sink.getvalue().to_pybytes()]}
    )


def _decode_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    docs = pa.ipc.open_stream(blocks["content"][row_index].as_py()).read_all()
    tokens = docs["text"].chunk(0)
    words = Words(
        tokens.values.dictionary_decode().to_numpy(), tokens.offsets.to_numpy()
    )
    return Block(blocks["block"][row_index].as_py(), docs.drop_columns("text"), words)
