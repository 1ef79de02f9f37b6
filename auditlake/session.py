"""SparkSession configuration and helpers for running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and capacity, so existing session values take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide projections run faster without
    # whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A row sent to Python can hold a whole batch of events, so a row limit does not bound memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Local mode has less data, so smaller partitions keep the cores busy, and listing directories
# does not need a Spark job.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# These can only be set when a session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job builds hundreds of expressions, and recording each one's call site is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive ticks and micro-batches generate the same classes; keep them in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    set_defaults(spark, PREFERRED_SETTINGS)
    if is_local(spark):
        parallelism = str(spark.sparkContext.defaultParallelism)
        set_defaults(
            spark, LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": parallelism}
        )
    return spark


def require_configured(spark: SparkSession) -> None:
    """Raise ValueError if a required setting has the wrong value. Does not modify the session."""
    for name, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(name) != value:
            raise ValueError(
                f"{name} must be {value}; pass the session to session.configure first"
            )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each of `settings` unless the session already has a value for it."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def create_session(app_name: str = "auditlake") -> SparkSession:
    """Return a configured session. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
