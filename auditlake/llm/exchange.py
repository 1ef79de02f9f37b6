"""Aggregate by key across all blocks of a corpus and return the totals to each block with the key.

A corpus has about as many distinct n-grams as words, so an n-gram table is too large to broadcast,
and shuffling one row per n-gram would cost ten times as much as shuffling the text. Instead, each
block hash-partitions its distinct keys into a few requests, one per target shard. A shard
aggregates the values it receives and responds to each sender in request order, so responses do not
need to include the keys.

If every block wrote to every shard, the message count would be quadratic in the corpus size. Large
corpora therefore use tree aggregation, in which a shard only serves one *sender group*. It reduces
the group's entries to one per key and forwards them to the next level, which has larger groups and
narrower key ranges, until a single group remains. Each sender writes to at most `fan_out` shards
and each shard has about as many senders, so even a hot key present in every block costs a shard no
more than that many entries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditlake.llm.arrays import run_start_mask, flat, to_list_array, factorize, mix64

# Named integer arrays of equal length.
Values = dict[str, np.ndarray]


def summed(key_numbers: np.ndarray, values: Values) -> Values:
    return {
        name: np.bincount(key_numbers, column).astype(np.int64)
        for name, column in values.items()
    }


def beyond_own(own: Values, totals: Values) -> Values:
    """Subtract the sender's contribution from the totals. Most results are 0 and cheap to send."""
    return {name: totals[name] - own[name] for name in own}


@dataclass(frozen=True)
class KeyAggregator:
    """Per-key aggregation and its message fields. Defaults to the sum over all other blocks.

    `reduce` takes zero-based key ids and their entries, and returns one total per key with the same
    fields as an entry. It must be commutative and associative. `answer` takes entries and the
    totals for their keys, and returns the `answered` fields for each entry.
    """

    offered: Sequence[str]
    answered: Sequence[str]
    reduce: Callable[[np.ndarray, Values], Values] = summed
    answer: Callable[[Values, Values], Values] = beyond_own


@dataclass(frozen=True)
class Exchange:
    """Aggregation tree with `fan_out ** levels` shards per level. A message's sender is `block`."""

    fan_out: int
    levels: int

    @classmethod
    def over(cls, min_shards: int, max_fan_out: int) -> "Exchange":
        """Build an exchange with at least `min_shards` shards, minimizing levels, then fan-out."""
        levels = next(n for n in count(1) if max_fan_out**n >= min_shards)
        return cls(next(n for n in count(1) if n**levels >= min_shards), levels)

    def ask(self, block_id: int, keys: np.ndarray, values: Values) -> pa.RecordBatch:
        """Build a block's requests. `keys` must be distinct hashes in ascending order."""
        sender_group = int(
            mix64(np.array([block_id], np.uint64))[0]
        ) % self.fan_out ** (self.levels - 1)
        return self._messages(block_id, sender_group, 1, keys, values)

    def answer(
        self, requests: DataFrame, aggregator: KeyAggregator, level: int = 1
    ) -> DataFrame:
        """Return one response per request at `level`. `requests` must be the same on every read."""
        schema = message_schema(*aggregator.answered)
        requests_by_shard = requests.groupBy("shard")

        def respond(received: pa.Table) -> pa.Table:
            shard_requests = _ShardRequests(received, aggregator)
            return shard_requests.replies(shard_requests.totals)

        def merge_and_respond(received: pa.Table, responses: pa.Table) -> pa.Table:
            shard_requests = _ShardRequests(received, aggregator)
            totals = {
                name: subtotal + replies(responses, name)
                for name, subtotal in shard_requests.totals.items()
            }
            return shard_requests.replies(totals)

        if level == self.levels:
            return requests_by_shard.applyInArrow(respond, schema)
        delta_aggregator = replace(
            aggregator, answered=aggregator.offered, answer=beyond_own
        )
        parent_responses = self.answer(
            self.passed_on(requests, aggregator, level), delta_aggregator, level + 1
        )
        return requests_by_shard.cogroup(
            parent_responses.groupBy("block")
        ).applyInArrow(merge_and_respond, schema)

    def passed_on(
        self, requests: DataFrame, aggregator: KeyAggregator, level: int
    ) -> DataFrame:
        """Aggregate each shard's requests at `level` into requests for the next level."""

        def forward_totals(received: pa.Table) -> pa.Table:
            shard_requests = _ShardRequests(received, aggregator)
            shard = received["shard"][0].as_py()
            sender_group = shard // self.fan_out ** (level + 1)
            return pa.table(
                self._messages(
                    shard,
                    sender_group,
                    level + 1,
                    shard_requests.keys,
                    shard_requests.totals,
                )
            )

        return requests.groupBy("shard").applyInArrow(
            forward_totals, message_schema("key", *aggregator.offered)
        )

    def _messages(
        self,
        sender: int,
        sender_group: int,
        level: int,
        keys: np.ndarray,
        values: Values,
    ) -> pa.RecordBatch:
        n_ranges = self.fan_out**level
        key_range = (
            (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        ).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(key_range)), len(keys))
        shards = sender_group * n_ranges + key_range[offsets[:-1]]
        return pa.record_batch(
            {
                "block": np.full_like(shards, sender),
                "shard": shards,
                "key": to_list_array(keys, offsets),
            }
            | {name: to_list_array(column, offsets) for name, column in values.items()}
        )


class _ShardRequests:
    """The requests received by one shard, with their distinct `keys` and per-key `totals`."""

    def __init__(self, received: pa.Table, aggregator: KeyAggregator):
        keys, self._bounds = flat(received["key"])
        self._received = received
        self._answer = aggregator.answer
        self._offers = {name: flat(received[name])[0] for name in aggregator.offered}
        self.keys, self._numbers = factorize(keys.view(np.uint64))
        self.totals = aggregator.reduce(self._numbers, self._offers)

    def replies(self, totals: Values) -> pa.Table:
        responses = self._answer(
            self._offers, {name: totals[name][self._numbers] for name in totals}
        )
        return pa.table(
            {"block": self._received["block"], "shard": self._received["shard"]}
            | {
                name: to_list_array(values, self._bounds)
                for name, values in responses.items()
            }
        )


def replies(received: pa.Table, name: str) -> np.ndarray:
    """Return response field `name` for each key a sender requested, in the sender's key order."""
    return flat(received.select(["shard", name]).drop_null().sort_by("shard")[name])[0]


def message_schema(*names: str) -> str:
    return ", ".join(
        ["block bigint", "shard bigint", *(f"{name} array<bigint>" for name in names)]
    )
