"""Helpers to materialize intermediate tables between steps and join them back to documents."""

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.columns import text_hash, unique_column_name
from auditlake.storage.folders import estimate_size_bytes, materialize, temporary

# Broadcast threshold for materialized tables, measured by compressed file size.
MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024

# Texts are processed a few megabytes at a time, so larger batches would only waste memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

# Clean up shuffle files when a step ends instead of waiting for JVM garbage collection.
_STEP_SETTINGS = SMALL_BATCH_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Per session: the number of running steps, and the settings to restore afterwards.
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
_settings_lock = Lock()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a step's output to shared storage so that it survives executor loss."""
    with step_settings(frame.sparkSession):
        return materialize(frame)


@contextmanager
def stored_meanwhile(
    frame: DataFrame, options: dict | None = None
) -> Iterator[DataFrame]:
    """Like `stored`, but for a large temporary table only needed inside the `with` block."""
    with ExitStack() as stack:
        with step_settings(frame.sparkSession):
            table = stack.enter_context(temporary(frame, options))
        yield table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small enough."""
    return (
        F.broadcast(table)
        if estimate_size_bytes(table) <= MAX_BROADCAST_FILE_BYTES
        else table
    )


def bounded_sample(frame: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Deterministically sample at most `max_rows` rows for model fitting, by hashing `key`.

    Rows are filtered within their partitions first, so no task receives more than about twice that.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(max(frame.count(), 1)))
    return (
        frame.filter(bucket < 2 * max_rows)
        .orderBy(bucket, *frame.columns)
        .limit(max_rows)
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join documents to a materialized annotation table on `doc_id` and `text_hash`.

    Return the joined DataFrame and the unique name of the struct column holding the annotation.
    """
    name = unique_column_name(docs, "note")
    annotation = F.col(name)
    condition = F.col("doc_id").eqNullSafe(annotation["doc_id"]) & (
        text_hash() == annotation["text_hash"]
    )
    return (
        docs.join(
            broadcast_if_small(annotations).select(F.struct("*").alias(name)),
            condition,
            how,
        ),
        name,
    )


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the step settings for one write, restoring the originals once no step is running."""
    with _settings_lock:
        if spark not in _running_steps:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in _STEP_SETTINGS
            }
            _apply_settings(spark, _STEP_SETTINGS)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
