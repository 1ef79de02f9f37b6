"""Input tables for the training-data jobs, each stored at `{folder}/{name}.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlake.llm.steps import SMALL_BATCH_SETTINGS
from auditlake.session import configure, set_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(
    spark: SparkSession, folder: str, name: str, keep_others: bool = False
) -> DataFrame:
    """Read a table with its declared schema, optionally keeping extra columns.

    Numeric columns of any width are cast to the declared type.
    """
    set_defaults(configure(spark), SMALL_BATCH_SETTINGS)
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = [
        field for field in table.schema if field.name.lower() not in schema.names
    ]
    return table.to(StructType([*schema, *extra_fields]) if keep_others else schema)
