"""Document-level quality classification using an interpretable additive model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.additive_model import AdditiveModel, BoostingParams, fit
from auditlake.llm.arrays import flat
from auditlake.llm.steps import bounded_sample
from auditlake.llm.text_features import FEATURES, text_features

# Dropping good text costs more than keeping some low-quality text, so the threshold is below 0.5.
MIN_SCORE = 0.3


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams | None = None,
) -> AdditiveModel:
    """Train a classifier to predict `labels.quality` (0 or 1) from document text alone.

    The model is fitted in memory on at most `max_examples` labelled rows, sampled by id hash, which
    also bounds the broadcast size. Labels with a null id, no matching document or a value other
    than 0 or 1 are ignored. Labels are not deduplicated. With no labels, every text scores 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", "quality"), max_examples
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = pa.FixedSizeListArray.from_arrays(
            text_features(texts).ravel(), len(FEATURES)
        )
        return vectors.cast(pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .orderBy(F.xxhash64("doc_id"), "features", "quality")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = flat(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit(
        feature_matrix,
        examples["quality"].to_numpy().astype(np.float64),
        params or BoostingParams(),
    )


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string.

    Rows are scored independently, without a shuffle, so identical texts get identical scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts)))

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least `min_score`, including those with a null id."""
    return docs.filter(quality_score(model) >= min_score)
