"""Content hashes of JSON records, independent of key order, whitespace and escaping."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(record: Column) -> Column:
    """Return the first 32 hex digits of the SHA-256 of a record's canonical JSON; null if null.

    Canonical JSON is compact, sorts keys recursively, escapes everything outside printable ASCII
    and writes floats in their shortest round-trip form. Spark serializes numbers and non-ASCII
    text differently, so canonicalization runs in Python as an Arrow UDF.
    """
    canonicalize_udf = F.arrow_udf(_canonicalize_records, "string")
    return F.substring(F.sha2(canonicalize_udf(record), 256), 1, 32)


def _canonicalize_records(records: pa.Array) -> pa.Array:
    encode = json.JSONEncoder(sort_keys=True, separators=(",", ":")).encode
    canonical_records = [
        record and encode(json.loads(record)) for record in records.to_pylist()
    ]
    return pa.array(canonical_records, pa.string())
