"""Detect licence notices in paragraphs and assign a licence to each document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.columns import TEXT_KEY, select_keyed_texts
from auditlake.llm.licence_model import UNKNOWN, LicenceModel, split_paragraphs
from auditlake.llm.licence_notices import PROPRIETARY
from auditlake.llm.steps import join_annotations, stored


def find_notices(
    docs: DataFrame, model: LicenceModel, min_coverage: float = 0.6
) -> DataFrame:
    """Return one row per paragraph classified as a licence family rather than `unknown`.

    The output has `doc_id`, `text_hash`, the 0-based `paragraph` index, the predicted `family`, its
    calibrated `probability`, the `coverage` of its best-matching template, and `confirmed` (whether
    coverage is at least `min_coverage`). Ties go to the lowest label, and `unknown` is label 0.

    All paragraphs are scanned, but only those containing a vocabulary term are shuffled, as arrays
    of feature ids; the rest are treated as unknown. Null and empty texts produce no rows, null ids
    are kept, and duplicate rows are reported once.
    """
    paragraphs = F.posexplode(split_paragraphs(F.col("text"))).alias(
        "paragraph", "text"
    )
    features = F.col("features")
    label = F.col("label")
    probs = F.col("chances")
    return (
        stored(model.features(select_keyed_texts(docs).select(*TEXT_KEY, paragraphs)))
        .withColumn("chances", F.explode(F.array(model.probabilities(features))))
        .withColumn(
            "label", F.array_position(probs, F.array_max(probs)).cast("int") - 1
        )
        .filter(label > 0)
        .select(
            *TEXT_KEY,
            "paragraph",
            F.lit(model.families)[label].alias("family"),
            probs[label].alias("probability"),
            model.coverage(features, label).alias("coverage"),
        )
        .withColumn("confirmed", F.col("coverage") >= min_coverage)
    )


def assign_document_licences(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Assign a licence to each row of `docs` based on its confirmed notices.

    Licence texts can mention other licences, so `licence` is the family with the highest sum of
    probability times coverage, with ties broken by earliest paragraph. A proprietary notice such as
    "All rights reserved" never overrides a grant. `probability` is the maximum over the chosen
    family's notices. Documents with no confirmed notice get `unknown` and a null probability.

    `families` lists all confirmed families alphabetically, and `n_notices` counts the confirmed
    notices. Other columns are ignored, and empty input returns no rows.
    """
    score = F.round(F.sum(F.col("probability") * F.col("coverage")), 9)
    by_family = (
        notices.filter("confirmed")
        .groupBy(*TEXT_KEY, "family")
        .agg(
            F.struct(F.col("family") != PROPRIETARY, score, -F.min("paragraph")).alias(
                "evidence"
            ),
            F.max("probability").alias("probability"),
            F.count("*").alias("n_notices"),
        )
    )
    summaries = by_family.groupBy(*TEXT_KEY).agg(
        F.max_by("family", "evidence").alias("licence"),
        F.max_by("probability", "evidence").alias("probability"),
        F.sort_array(F.collect_list("family")).alias("families"),
        F.sum("n_notices").alias("n_notices"),
    )
    joined, annotation_col = join_annotations(
        docs.select("doc_id", "text"), stored(summaries), "left"
    )
    annotation = F.col(annotation_col)
    return joined.select(
        "doc_id",
        F.coalesce(annotation["licence"], F.lit(UNKNOWN)).alias("licence"),
        annotation["probability"].alias("probability"),
        F.coalesce(annotation["families"], F.array()).alias("families"),
        F.coalesce(annotation["n_notices"], F.lit(0)).alias("n_notices"),
    )
