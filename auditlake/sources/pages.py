"""Parse landed responses from paginated endpoints, each `{data, has_more, first_id, last_id}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.json_text import array_elements
from auditlake.sources.units import sortable_number, not_object_reason


def pages_to_records(pages: DataFrame, *vendors: str) -> DataFrame:
    """Explode the pages of `vendors` into one raw record per `data` element or malformed page."""
    validated = _validate_pages(pages.filter(F.col("vendor").isin(*vendors)))
    is_valid = F.col("reason").isNull()
    elements = F.when(is_valid, array_elements("body", "data")).otherwise(
        F.array("body")
    )
    return validated.select("*", F.posexplode(elements).alias("index", "raw")).select(
        "vendor",
        "raw",
        F.col("fetched_at").alias("ingest_time"),
        F.concat(sortable_number("page_id"), sortable_number("index")).alias(
            "sequence"
        ),
        F.when(is_valid, "element").otherwise("page").alias("source"),
        F.col("page_id").cast("string").alias("source_id"),
        F.when(is_valid, F.col("index") + 1)
        .otherwise(0)
        .cast("long")
        .alias("position"),
        F.coalesce("reason", not_object_reason("raw")).alias("reason"),
    )


def get_malformed_pages(pages: DataFrame) -> DataFrame:
    """Return one raw record for each page whose body is not a JSON object."""
    malformed_pages = _validate_pages(pages).filter(F.col("reason").isNotNull())
    return malformed_pages.select(
        "vendor",
        F.col("body").alias("raw"),
        F.col("fetched_at").alias("ingest_time"),
        sortable_number("page_id").alias("sequence"),
        F.lit("page").alias("source"),
        F.col("page_id").cast("string").alias("source_id"),
        F.lit(0).cast("long").alias("position"),
        "reason",
    )


def parse_page_entries(
    pages: DataFrame, vendor: str, fields: dict[str, J.Field]
) -> DataFrame:
    """Return the JSON objects in a listing feed's pages as raw records with `fields` added."""
    return J.with_fields(
        pages_to_records(pages, vendor).filter(F.col("reason").isNull()), "raw", fields
    )


def _validate_pages(pages: DataFrame) -> DataFrame:
    return J.with_fields(pages, "body", {"reason": J.parse_error_reason()})
