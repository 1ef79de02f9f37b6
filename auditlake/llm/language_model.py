"""Score texts with an n-gram language model compiled to a weighted backoff automaton.

Each history seen in training is a state, and each n-gram is an outgoing arc. A word with no
matching arc follows the state's failure arc to the next shorter history, weighted by the
probability mass reserved by smoothing (Allauzen, Mohri and Roark, "Generalized algorithms for
constructing statistical language models", 2003).

The model is not pruned, so the full automaton is as large as the corpus and is never materialised
in one place. Each block of texts receives the corpus-wide counts of its own n-grams and builds only
the states and arcs that its texts can reach.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.arrays import factorize
from auditlake.llm.blocks import Block, Corpus, tokenised
from auditlake.llm.exchange import KeyAggregator, Values, replies, summed
from auditlake.llm.steps import stored
from auditlake.llm.words import CHUNK_BYTES

_SCORES_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint,"
    " base_score double, score double"
)

# The token stream is split into lanes of this length for vectorised traversal.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """P(word | history) = (count + prior * P(word | shorter history)) / (history's count + prior).

    Witten-Bell smoothing uses the number of distinct words seen after the history as the prior.
    Here it is estimated with Heaps' law, as `scale * count ** exponent`, so blocks only need to
    exchange raw counts. Unigrams use add-one smoothing, with one extra slot shared by all
    out-of-vocabulary words.
    """

    scale: float = 8.0
    exponent: float = 0.8

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(history_counts, 1) ** self.exponent


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: Smoothing | None = None,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where `train` is true, then score every row.

    Each text is tokenised into words (ASCII lower-cased) followed by an end token, so an empty or
    null text has one token. Tokens are identified by 64-bit hashes. Returns one row per input row,
    including duplicates and rows with a null id:

    - `doc_id`, and `trained`, which is false where `train` is null;
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (corpus-wide total);
    - `score`, the log10 probability of the text, and `base_score`, its unigram log10 probability.

    With no training data, every token is out of vocabulary and all scores are 0. Empty input
    returns no rows, and other columns are ignored. Texts are never split or truncated: one larger
    than `block_bytes` increases its block's size and its task's memory usage accordingly.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train, F.lit(False)).alias("trained"),
        "text",
    )
    with tokenised(texts, lower_case=True, block_bytes=block_bytes) as corpus:
        # The longest n-grams need the most space, so count them first, while storage use is lowest.
        counts = [
            stored(_aggregate_ngram_counts(corpus, length))
            for length in range(order, 0, -1)
        ]
        word_counts = (
            counts[-1].select(F.explode("credited").alias("count")).where("count > 0")
        )
        train_tokens, vocab_size = word_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        messages = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts
        )
        score_fn = partial(
            _score_block, order, smoothing or Smoothing(), train_tokens + vocab_size + 1
        )
        scores = stored(
            corpus.receive(messages.drop("credited"), score_fn, _SCORES_SCHEMA)
        )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


@dataclass(frozen=True)
class _Ngrams:
    """A block's distinct n-grams of one length.

    `numbers[i]` is the index in `keys` of the n-gram that ends at token position `ends[i]`.
    """

    keys: np.ndarray
    training_counts: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, block: Block, length: int) -> "_Ngrams":
        """Extract a block's n-grams, using the previous text's end token as the start token."""
        ends = np.flatnonzero(block.words.positions() >= length - 2)
        keys, ngram_ids = factorize(block.words.grams(ends - length + 1, length))
        is_training = block.words.per_token(block.column("trained"))[ends]
        return cls(
            keys,
            np.bincount(ngram_ids[is_training], minlength=len(keys)),
            ends,
            ngram_ids,
        )


def _aggregate_ngram_counts(corpus: Corpus, length: int) -> DataFrame:
    """Count each block's n-grams of the given length in the other blocks' training texts."""
    count_col = f"count_{length}"

    def emit_local_counts(block: Block) -> tuple[np.ndarray, Values]:
        ngrams = _Ngrams.of(block, length)
        block_ids = (
            {"holder": np.full(len(ngrams.keys), block.number)} if length == 1 else {}
        )
        return ngrams.keys, {count_col: ngrams.training_counts} | block_ids

    def sum_and_assign_owner(key_ids: np.ndarray, local: Values) -> Values:
        max_block_ids = np.zeros(key_ids.max() + 1, np.int64)
        np.maximum.at(max_block_ids, key_ids, local["holder"])
        return summed(key_ids, {count_col: local[count_col]}) | {
            "holder": max_block_ids
        }

    def build_reply(local: Values, totals: Values) -> Values:
        """Return remote counts, crediting each word's total to one block to avoid double counts."""
        credit = np.where(local["holder"] == totals["holder"], totals[count_col], 0)
        return {count_col: totals[count_col] - local[count_col], "credited": credit}

    unigram_agg = KeyAggregator(
        [count_col, "holder"],
        [count_col, "credited"],
        sum_and_assign_owner,
        build_reply,
    )
    return corpus.pool(
        emit_local_counts,
        unigram_agg if length == 1 else KeyAggregator([count_col], [count_col]),
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with states and arcs indexed by n-gram: unigrams first, empty history last."""

    n_labels: int
    arcs: pd.Index
    is_seen: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and transition weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            has_arc = (arcs >= 0) & self.is_seen[arcs]
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of each label in a stream, read from left to right.

        A state depends on at most `context_size` labels. Each lane therefore starts that many
        labels early from the empty history and reaches the correct state by its first label.
        """
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), len(self.arcs))
        step_weights = []
        for offset in range(-context_size, min(_LANE_TOKENS, len(labels))):
            states, weights = self.step(
                states, labels.take(lane_starts + offset, mode="wrap")
            )
            step_weights.append(weights)
        return np.column_stack(step_weights[context_size:]).ravel()[: len(labels)]


def _compile_automaton(
    block: Block, remote_counts: list[np.ndarray], smoothing: Smoothing, word_slots: int
) -> tuple[BackoffAutomaton, np.ndarray, np.ndarray]:
    """Return a block's automaton, its tokens as labels, and the corpus-wide count of each arc.

    `remote_counts` holds the other blocks' counts of this block's n-grams, one array per length.
    """
    counts = np.concatenate(remote_counts)
    empty_state = len(counts)
    n_labels = len(remote_counts[0])
    arcs = np.empty_like(counts)
    probability = np.empty(len(counts))
    suffix = np.empty(len(counts), np.int32)

    order_slice = slice(0, 0)
    lower_order_ids = np.full(len(block.words.tokens), empty_state)
    for length in range(1, len(remote_counts) + 1):
        ngrams = _Ngrams.of(block, length)
        order_slice = slice(order_slice.stop, order_slice.stop + len(ngrams.keys))
        counts[order_slice] += ngrams.training_counts
        sample_ends = np.empty(len(ngrams.keys), np.int64)
        sample_ends[ngrams.numbers] = ngrams.ends
        history, suffix[order_slice] = (
            lower_order_ids[sample_ends - 1],
            lower_order_ids[sample_ends],
        )
        if length == 1:
            labels = ngrams.numbers
            probability[order_slice] = (counts[order_slice] + 1) / word_slots
        else:
            prior = smoothing.prior(counts[history])
            probability[order_slice] = (
                counts[order_slice] + prior * probability[suffix[order_slice]]
            )
            probability[order_slice] /= counts[history] + prior
        arcs[order_slice] = history * n_labels + labels[sample_ends]
        lower_order_ids[ngrams.ends] = order_slice.start + ngrams.numbers
        del ngrams, sample_ends, history

    # Highest-order n-grams are not states, and an end token resets to the start-of-text state.
    target = np.arange(len(counts), dtype=np.int32)
    states = slice(order_slice.start)
    target[order_slice] = suffix[order_slice]
    target[arcs % n_labels == labels[-1]] = labels[-1]
    is_seen = counts > 0
    prior = smoothing.prior(counts[states])
    is_seen[:n_labels] = True
    automaton = BackoffAutomaton(
        n_labels=n_labels,
        arcs=pd.Index(arcs, copy=False),
        is_seen=is_seen,
        arc_weight=np.log10(probability, out=probability),
        arc_target=target,
        failure_weight=np.log10(prior / (counts[states] + prior)),
        failure_target=suffix[states],
    )
    return automaton, labels, counts


def _score_block(
    order: int, smoothing: Smoothing, word_slots: int, block: Block, received: pa.Table
) -> pa.Table:
    words = block.words
    remote_counts = [
        replies(received, f"count_{length}") for length in range(1, order + 1)
    ]
    automaton, labels, counts = _compile_automaton(
        block, remote_counts, smoothing, word_slots
    )
    return block.with_columns(
        n_tokens=np.diff(words.bounds),
        n_known=words.sums(counts[labels] > 0),
        base_score=words.sums(automaton.arc_weight[labels]),
        score=words.sums(automaton.traverse(labels, order - 1)),
    )
