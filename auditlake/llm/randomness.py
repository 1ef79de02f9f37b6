"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

import math
import string
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.code_words import build_code_vocabulary
from auditlake.llm.columns import large_literal, array_sum, text_or_empty
from auditlake.llm.steps import bounded_sample, stored

# Characters used in keys, tokens and identifiers. Any other maps to state 0, also the start state.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

_STATES = len(ALPHABET) + 1
_PSEUDO_COUNT = 0.5
_THREE_WORD_PATTERN = r"(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"

# Score strings in chunks so that a large blob is never expanded into a single character array.
_CHUNK_PATTERN = r"(?s).{1,4096}"


@dataclass(frozen=True)
class RandomnessModel:
    """Holds ln P(next | previous, random) - ln P(next | previous, ordinary) for each transition.

    A string is classified as random if the sum over its transitions reaches `threshold`. The
    default corresponds to prior odds of about 3,000 ordinary strings to one secret.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 8.0

    def log_ratio(self, text: Column) -> Column:
        """Return the natural log of a string's likelihood ratio, random versus ordinary."""
        lookup = large_literal(list(self.log_ratios), "array<double>")

        def make_accumulator(ratio: Column, state: Column) -> Column:
            return F.struct(ratio.alias("ratio"), state.alias("state"))

        def accumulate_chunk(acc: Column, chunk: Column) -> Column:
            ratios = F.transform(
                _transitions(chunk, acc["state"]), lambda transition: lookup[transition]
            )
            return make_accumulator(
                acc["ratio"] + array_sum(ratios), _char_state(F.right(chunk, F.lit(1)))
            )

        chunks = F.regexp_extract_all(text, F.lit(_CHUNK_PATTERN), 0)
        return F.aggregate(
            chunks, make_accumulator(F.lit(0.0), F.lit(0)), accumulate_chunk
        )["ratio"]


def train_corpus_randomness_model(docs: DataFrame) -> RandomnessModel:
    """Train on 80% of `build_labelled_samples(docs)` and calibrate the threshold on the rest."""
    samples = stored(build_labelled_samples(docs))
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = train_randomness_model(samples.filter(~is_held_out))
    return calibrate_threshold(model, samples.filter(is_held_out))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on all `samples` (`text, is_random`), collecting only transition counts.

    Rows with a null in either column are ignored, and a chain without samples is uniform.
    """
    transitions = F.explode(_transitions(F.col("text"), F.lit(0))).alias("transition")
    transitions_df = samples.select("is_random", transitions)
    counts = {label: [_PSEUDO_COUNT] * _STATES**2 for label in (True, False)}
    for label, transition, count in (
        transitions_df.dropna().groupBy(*transitions_df.columns).count().collect()
    ):
        counts[label][transition] += count

    def log_probabilities(chain_counts: list[float]) -> list[float]:
        row_sums = [
            sum(chain_counts[start : start + _STATES])
            for start in range(0, len(chain_counts), _STATES)
        ]
        return [
            math.log(count / row_sums[i // _STATES])
            for i, count in enumerate(chain_counts)
        ]

    pairs = zip(
        log_probabilities(counts[True]), log_probabilities(counts[False]), strict=True
    )
    return RandomnessModel(
        tuple(round(random - ordinary, 3) for random, ordinary in pairs)
    )


def calibrate_threshold(
    model: RandomnessModel, held_out: DataFrame, false_positive_rate: float = 0.001
) -> RandomnessModel:
    """Raise the threshold if needed so at most `false_positive_rate` of negatives exceed it."""
    quantile = F.percentile_approx(
        model.log_ratio(F.col("text")), 1 - false_positive_rate, 100_000
    )
    (cutoff,) = held_out.filter(~F.col("is_random")).agg(quantile).first()
    return (
        model
        if cutoff is None
        else replace(model, threshold=max(model.threshold, cutoff))
    )


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 1_000, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic `text, is_random` samples for a corpus with no labelled secrets.

    Random samples are `max_phrases` digests in common key encodings. Ordinary samples are
    three-word phrases in common naming styles: `max_phrases` generated from the code vocabulary,
    and up to as many extracted from at most `max_documents` documents, so the model also learns the
    corpus's languages. An empty or non-Latin corpus therefore still yields both classes.
    """
    texts = bounded_sample(docs.select("doc_id", "text"), max_documents)
    corpus_phrases = F.regexp_extract_all(
        text_or_empty(), F.lit(_THREE_WORD_PATTERN), 0
    )
    corpus_phrases = stored(texts.select(F.explode(corpus_phrases).alias("phrase")))

    ids = docs.sparkSession.range(max_phrases)
    vocabulary = build_code_vocabulary()
    word_indices = (
        F.pmod(F.hash("id", F.lit(position)), F.lit(len(vocabulary)))
        for position in range(3)
    )
    synthetic_phrase = F.concat_ws(
        " ", *(large_literal(vocabulary, "array<string>")[i] for i in word_indices)
    )
    phrases = bounded_sample(corpus_phrases, max_phrases, "phrase").union(
        ids.select(synthetic_phrase)
    )

    phrase = F.col("phrase")
    seed = F.col("id").cast("string")
    ordinary_samples = phrases.select(
        _choose_by_hash(_identifier_variants(phrase), phrase), F.lit(False)
    )
    random_samples = ids.select(_choose_by_hash(_keys(seed), seed), F.lit(True))
    return ordinary_samples.union(random_samples).toDF("text", "is_random")


def _char_state(char: Column) -> Column:
    return F.position(char, F.lit(ALPHABET))


def _transitions(text: Column, initial_state: Column) -> Column:
    states = F.transform(F.split(text, ""), _char_state)
    previous = F.slice(F.array_prepend(states, initial_state), 1, F.length(text))
    return F.array_compact(F.zip_with(previous, states, lambda a, b: a * _STATES + b))


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return F.array(*choices)[F.pmod(F.hash(seed), F.lit(len(choices)))]


def _identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    lower, checksum = F.lower(phrase), F.crc32(phrase)
    date = F.date_from_unix_date((checksum % 20_000).cast("int"))
    return [
        join_words(lower, ""),
        join_words(lower, "_"),
        join_words(lower, "/"),
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), ""),
        join_words(F.upper(phrase), "_"),
        F.concat(F.initcap(join_words(lower, "")), checksum % 100),
        F.concat_ws("-", join_words(lower, "-"), date, checksum),
    ]


def _keys(seed: Column) -> list[Column]:
    digest = F.sha2(seed, 256).substr(1, 48)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    return [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
