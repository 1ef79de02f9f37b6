"""Classify paragraphs by licence family using sparse logistic regression on word n-grams."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm import licence_notices
from auditlake.llm.columns import (
    indices,
    large_literal,
    literal_table,
    normalized_words,
    array_sum,
    text_or_empty,
)
from auditlake.llm.steps import bounded_sample, stored

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at a line that ends a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"

_VARIANTS_PER_CLASS = 300
_DROPPED_WORD_PERCENT = 8
_CALIBRATION_FOLDS = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def split_paragraphs(text: Column) -> Column:
    return F.split(text, _PARAGRAPH_BREAK)


def explode_word_ngrams(texts: DataFrame) -> DataFrame:
    """Explode `text` into one `ngram` row per unigram and bigram, keeping the other columns."""
    other_cols = [name for name in texts.columns if name != "text"]
    words = F.col("words")
    pairs = F.arrays_zip(
        words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
    )
    ngrams = F.array("word", F.concat("word", F.lit(" "), "next"))
    return (
        texts.select(*other_cols, normalized_words(F.col("text")).alias("words"))
        .select(*other_cols, F.inline(pairs))
        .select(*other_cols, F.explode(ngrams).alias("ngram"))
        .filter(F.col("ngram").isNotNull())
    )


@dataclass(frozen=True)
class LicenceModel:
    """A licence family classifier.

    Features are indices into `vocabulary`, and labels are indices into `families`, with unknown at
    0. `weights` has one row per feature, and `templates` holds the features of each class's
    notices. `distinctive` lists the features not shared with another family or an unlisted licence.
    """

    families: list[str]
    vocabulary: list[str]
    templates: list[list[list[int]]]
    distinctive: list[int]
    intercepts: list[float]
    weights: list[list[float]]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def features(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with its distinct `features`, dropping rows that have none."""
        other_cols = [name for name in texts.columns if name != "text"]
        rows = [
            {"ngram": ngram, "feature": index}
            for index, ngram in enumerate(self.vocabulary)
        ]
        vocabulary = literal_table(
            texts.sparkSession, rows, "ngram string, feature int"
        )
        matched = explode_word_ngrams(texts).join(F.broadcast(vocabulary), "ngram")
        return matched.groupBy(*other_cols).agg(
            F.sort_array(F.collect_set("feature")).alias("features")
        )

    def logits(self, features: Column) -> Column:
        weights = large_literal(self.weights, "array<array<double>>")
        return F.aggregate(
            features,
            large_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
        )

    def probabilities(self, features: Column) -> Column:
        """Return the calibrated probability of each class."""
        return _softmax(
            self.logits(features), F.lit(self.temperature), F.lit(self.unknown_bias)
        )

    def coverage(self, features: Column, label: Column) -> Column:
        """Return a text's coverage of the best-matching template of a class.

        Coverage is the lower of two overlap ratios: one over all of the template's features and one
        over its distinctive features. Generic licence boilerplate alone cannot confirm a match.
        """

        def overlap_ratio(expected: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(expected, features)), F.size(expected)
            )

        distinctive = set(self.distinctive)
        feature_sets = [
            [[ids, sorted(distinctive & {*ids})] for ids in templates]
            for templates in self.templates
        ]
        class_sets = large_literal(feature_sets, "array<array<array<array<int>>>>")[
            label
        ]
        return F.array_max(
            F.transform(
                class_sets, lambda pair: F.array_min(F.transform(pair, overlap_ratio))
            )
        )


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_documents: int = 500,
    max_paragraphs: int = 2_000,
) -> LicenceModel:
    """Train a classifier for the families in `notices`, sampling negative examples from `docs`.

    `notices` defaults to the common public licences, and `docs` may be empty. Features are the
    notices' n-grams, excluding those made up only of stop words, so the notices bound the model
    size. Each family is trained on noisy copies of its notices combined with corpus text. The
    `unknown` class is trained on grants of unlisted licences, denials, non-granting mentions, and
    up to `max_paragraphs` paragraphs from up to `max_documents` documents, excluding paragraphs
    that contain a notice.

    Probabilities are then calibrated with a temperature and an `unknown` bias, using a 25% holdout
    set and, for the default notices, phrasings not seen in training.
    """
    spark = docs.sparkSession
    texts_by_family = {
        UNKNOWN: licence_notices.negative_examples(),
        **(notices or licence_notices.notice_templates()),
    }
    rows = [
        {
            "label": label,
            "text": text,
            "variants": -(-_VARIANTS_PER_CLASS // len(texts)),
        }
        for label, texts in enumerate(texts_by_family.values())
        for text in texts
    ]
    seed_examples = literal_table(spark, rows, "label int, text string, variants int")
    initial_model = _init_model(spark, list(texts_by_family), seed_examples)
    negatives = stored(
        _sample_negative_paragraphs(docs, initial_model, max_documents, max_paragraphs)
    )
    texts = _augment_examples(seed_examples, negatives).unionByName(
        negatives.select(F.lit(0).alias("label"), "text")
    )
    unseen = [
        {
            "label": initial_model.families.index(family or UNKNOWN),
            "text": text,
            "is_unseen": True,
        }
        for family, text in (() if notices else licence_notices.calibration_examples())
    ]
    unseen = literal_table(spark, unseen, "label int, text string, is_unseen boolean")
    texts = texts.withColumn("is_unseen", F.lit(False)).unionByName(unseen)
    texts = stored(texts.withColumn("example", F.xxhash64("label", "text")).distinct())
    examples = stored(
        texts.drop("text")
        .join(
            initial_model.features(texts.select("example", "text")), "example", "left"
        )
        .withColumn("features", F.coalesce("features", F.array().cast("array<int>")))
        .repartition(1)
        .sortWithinPartitions("example")
    )
    is_holdout = F.col("is_unseen") | (
        F.pmod("example", F.lit(_CALIBRATION_FOLDS)) == 0
    )
    return _calibrate_model(
        _fit_model(initial_model, examples.filter(~is_holdout)),
        examples.filter(is_holdout),
    )


def _init_model(
    spark: SparkSession, families: list[str], seed_examples: DataFrame
) -> LicenceModel:
    """Build an untrained model with the vocabulary and templates of the seed examples."""
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    sentence_ngrams = explode_word_ngrams(
        seed_examples.select("label", F.col("text").alias("sentence"), "text")
    )
    rows = (
        sentence_ngrams.groupBy("label", "sentence")
        .agg(F.collect_set("ngram"))
        .collect()
    )
    filtered_rows = [
        (
            label,
            sentence,
            [ngram for ngram in ngrams if not stop_words.issuperset(ngram.split())],
        )
        for label, sentence, ngrams in sorted(rows)
    ]
    vocabulary = sorted({ngram for *_, ngrams in filtered_rows for ngram in ngrams})
    feature_ids = {ngram: index for index, ngram in enumerate(vocabulary)}
    templates = [[] for _ in families]
    labels_by_feature = defaultdict(set)
    unlisted = set(licence_notices.unlisted_grants())
    for label, sentence, ngrams in filtered_rows:
        if label and ngrams:
            templates[label].append(sorted(feature_ids[ngram] for ngram in ngrams))
        for ngram in ngrams if label or sentence in unlisted else ():
            labels_by_feature[feature_ids[ngram]].add(label)
    distinctive = sorted(
        feature for feature, labels in labels_by_feature.items() if len(labels) == 1
    )
    return LicenceModel(
        families, vocabulary, templates, distinctive, intercepts=[], weights=[]
    )


def _sample_negative_paragraphs(
    docs: DataFrame, model: LicenceModel, max_documents: int, limit: int
) -> DataFrame:
    """Sample up to `limit` paragraphs that match no notice, as `text` with a 0-based `number`."""
    sample = stored(
        bounded_sample(docs.select("doc_id", "text"), max_documents)
        .select(F.explode(split_paragraphs(text_or_empty())).alias("text"))
        .withColumn("draw", F.xxhash64("text"))
        .orderBy("draw")
        .limit(limit)
    )
    labels = F.sequence(F.lit(1), F.lit(len(model.families) - 1))
    matches_notice = F.exists(
        labels, lambda label: model.coverage(F.col("features"), label) >= 0.5
    )
    negatives = sample.join(
        model.features(sample).filter(matches_notice), "draw", "left_anti"
    )
    return negatives.select(
        "text", (F.row_number().over(Window.orderBy("draw")) - 1).alias("number")
    )


def _augment_examples(seed_examples: DataFrame, negatives: DataFrame) -> DataFrame:
    """Generate sentence variants by dropping words or prepending copyright lines or corpus text."""

    def hash_bucket(n_buckets: int, *salt: Column) -> Column:
        return F.pmod(
            F.xxhash64("text", "variant", F.lit(n_buckets), *salt), F.lit(n_buckets)
        )

    retained_words = F.filter(
        F.split("text", " "),
        lambda _, index: (F.col("variant") == 0)
        | (hash_bucket(100, index) >= _DROPPED_WORD_PERCENT),
    )
    copyright_lines = F.lit(list(licence_notices.COPYRIGHT_LINES))
    header = F.when(
        F.col("label") > 0, F.get(copyright_lines, hash_bucket(4).cast("int"))
    )
    context = negatives.select("number", F.col("text").alias("context"))
    return (
        seed_examples.withColumn("variant", F.explode(indices(F.col("variants"))))
        .withColumn("number", hash_bucket(2 * negatives.count() + 1))
        .join(context, "number", "left")
        .select(
            "label", F.concat_ws(" ", "context", header, retained_words).alias("text")
        )
    )


def _fit_model(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    feature_names = [str(index) for index in range(len(model.vocabulary))]
    encoder = CountVectorizerModel.from_vocabulary(feature_names, "names", "vector")
    encoder_input = examples.withColumn(
        "names", F.col("features").cast("array<string>")
    )
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    ).fit(encoder.transform(encoder_input))
    return replace(
        model,
        intercepts=regression.interceptVector.toArray().round(3).tolist(),
        weights=regression.coefficientMatrix.toArray().T.round(3).tolist(),
    )


def _calibrate_model(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Return `model` with the grid's best temperature and bias by holdout log-likelihood."""
    grid = [
        {"temperature": t, "bias": b} for t in _TEMPERATURES for b in _UNKNOWN_BIASES
    ]
    grid_literal = large_literal(grid, "array<struct<temperature:double,bias:double>>")
    probabilities = _softmax(F.col("logits"), F.col("temperature"), F.col("bias"))
    best_params = (
        holdout.select("label", model.logits(F.col("features")).alias("logits"))
        .select("*", F.inline(grid_literal))
        .groupBy("temperature", "bias")
        .agg(
            F.round(F.sum(F.log(probabilities[F.col("label")])), 6).alias("likelihood")
        )
        .orderBy(F.desc("likelihood"), "temperature", "bias")
        .first()
    )
    return replace(
        model, temperature=best_params["temperature"], unknown_bias=best_params["bias"]
    )


def _softmax(logits: Column, temperature: Column, unknown_bias: Column) -> Column:
    def calibrate_logit(logit: Column, label: Column) -> Column:
        return logit / temperature + F.when(label == 0, unknown_bias).otherwise(0.0)

    def normalise(values: Column) -> Column:
        def to_probability(logit: Column) -> Column:
            return 1 / array_sum(
                F.transform(values, lambda value: F.exp(value - logit))
            )

        return F.transform(values, to_probability)

    # Wrap the calibrated logits in an array so they are evaluated once rather than once per class.
    return F.transform(F.array(F.transform(logits, calibrate_logit)), normalise)[0]
