"""Bound streaming state with a watermark while retaining the rows it excludes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import HOUR
from auditlake.storage.tables import BatchTable
from auditlake.streaming.runtime import start


class WatermarkFilter:
    """Persists a stream under `{root}/{name}` and filters out late and future-dated rows.

    Spark silently drops rows behind the watermark, so this filter applies a slightly stricter check
    upstream. A row is `late` if its `time` is at least `lateness` (e.g. "14 days") behind the
    maximum event time accepted in earlier batches. It is `dated_ahead` if its `time` is more than
    `max_lead` after its `arrival`, as it would advance the watermark and make all other rows late.
    Both kinds of excluded rows remain available through `set_aside`.
    """

    def __init__(
        self,
        rows: DataFrame,
        root: str,
        name: str,
        lateness: str,
        time: str = "event_time",
        arrival: str = "ingest_time",
        max_clock_skew: timedelta = HOUR,
    ):
        self._rows = rows.drop("batch")
        self._root = root
        self.name = name
        self._lateness, self._time = lateness, time
        self._is_ahead = F.col(time) > F.col(arrival) + max_clock_skew
        spark = rows.sparkSession
        schema = f"{self._rows.schema.toDDL()}, excluded string"
        self._judged = BatchTable(spark, f"{root}/{name}/rows", schema)
        self._newest = BatchTable(spark, f"{root}/{name}/newest", "newest timestamp")

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start(
            self._rows.writeStream.foreachBatch(self._judge),
            self._root,
            self.name,
            interval,
        )

    def read_stream(self) -> DataFrame:
        """Return the accepted rows as a watermarked stream with no late rows."""
        return _filter_accepted(self._judged.read_stream()).withWatermark(
            self._time, self._lateness
        )

    def read_since(self, batch_id: int) -> DataFrame:
        return _filter_accepted(self._judged.read_since(batch_id))

    def set_aside(self) -> DataFrame:
        """Return the excluded rows, with the reason in the `excluded` column."""
        return self._judged.read().filter(F.col("excluded").isNotNull())

    def _judge(self, rows: DataFrame, batch_id: int) -> None:
        previous_max_df = self._newest.read(as_of=batch_id - 1).select("newest")
        (max_micros,) = previous_max_df.agg(F.unix_micros(F.max("newest"))).first()
        cutoff = F.timestamp_micros(F.lit(max_micros).cast("long")) - F.expr(
            f"INTERVAL {self._lateness}"
        )
        reason = F.when(self._is_ahead, "dated_ahead").when(
            F.col(self._time) <= cutoff, "late"
        )
        self._judged.append(rows.withColumn("excluded", reason), batch_id)
        event_times_df = previous_max_df.union(
            self.read_since(batch_id).select(self._time)
        )
        self._newest.append(
            event_times_df.agg(F.max("newest").alias("newest")),
            batch_id,
            replacing=[""],
        )


def _filter_accepted(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("excluded").isNull()).drop("excluded")
