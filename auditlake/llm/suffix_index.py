"""Incremental suffix index over a corpus, stored as sparse suffix arrays of doubling sizes.

    {path}/batch={n}/part=array/      the level written by batch n, including any merged levels
    {path}/batch={n}/part=matches/    the suffixes for which batch n found a long match
    {path}/batch={n}/_index.json      the settings and the active levels after batch n

Each batch builds its own array, which is merge-scanned against every level and then becomes a new
level. Levels of the same size class are merged, so both the number of levels and the number of
rewrites per suffix are logarithmic (the Bentley-Saxe method).

Suffixes are sorted by their first `depth` bytes. The array stores this prefix, so scans and merges
never read the text. Adjacent suffixes with equal prefixes are a long match. They are written to
the matches and collapsed into one entry with a null location, so frequent passages take no extra
space. All arrays are hash-partitioned by prefix into the same buckets, and a task processes one
bucket at a time.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from auditlake.llm.arrays import run_start_mask
from auditlake.llm.columns import TEXT_KEY
from auditlake.llm.steps import step_settings, stored_meanwhile
from auditlake.llm.suffix_sampling import PASSAGE_COLUMNS, sample_suffixes
from auditlake.storage.folders import SMALL_ROW_GROUPS, Folder, OwnFolder

_LOCATION_TYPE = pa.struct(
    dict.fromkeys(TEXT_KEY, pa.int64()) | dict.fromkeys(PASSAGE_COLUMNS, pa.int32())
)

# Each row holds either one bucket of a suffix array with its `entries` count, or a list of `matches`.
_ARROW_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "bucket": pa.int64(),
        "entries": pa.int64(),
        "array": pa.binary(),
        "matches": pa.list_(_LOCATION_TYPE),
    }
)
_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

# Arrays are already compressed, and by default Parquet buffers 100 of them before closing a page.
_WRITE_OPTIONS = SMALL_ROW_GROUPS | {
    "compression": "none",
    "parquet.page.size.row.check.min": "1",
}
_STATE_FILE = "_index.json"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for finding repeats of `min_bytes`. Use one bucket per few MB of expected text.

    A smaller `depth` gives a smaller index, but more false positives (matches that are too short).
    """

    buckets: int
    min_bytes: int = 200
    depth: int = 48


@dataclass(frozen=True)
class Level:
    batch: int
    entries: int

    @property
    def size_class(self) -> int:
        return self.entries.bit_length()


class SuffixIndex:
    """A suffix index in `folder`. A new index requires `settings`; an existing one loads its own.

    Each batch commits with a single rename, so a failed batch can be retried. Concurrent writers
    are not supported. Merged levels are deleted automatically from an `OwnFolder`; otherwise they
    are left in place and listed by `obsolete_paths`.
    """

    def __init__(self, folder: Folder, settings: IndexSettings | None = None):
        self._folder = folder
        self.batches = folder.last_number("batch") + 1
        self.settings, self.levels = settings, []
        if self.batches:
            state = json.loads(
                folder.read_text(f"batch={self.batches - 1}/{_STATE_FILE}")
            )
            self.settings = IndexSettings(**state["settings"])
            self.levels = [Level(**level) for level in state["levels"]]
        if self.settings is None or settings not in (None, self.settings):
            raise ValueError(
                "an index gets its settings when it starts, and keeps them"
            )

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Index documents in `n_batches` batches, recording long matches against all indexed text."""
        suffixes = sample_suffixes(
            docs, self.settings.min_bytes, self.settings.depth
        ).select(
            F.pmod(F.xxhash64(*TEXT_KEY), F.lit(n_batches)).alias("batch"),
            F.pmod(F.xxhash64("prefix"), F.lit(self.settings.buckets)).alias("bucket"),
            *("prefix", *_LOCATION_TYPE.names),
        )
        sorted_buckets = suffixes.groupBy("batch", "bucket").applyInArrow(
            _sort_bucket, _SCHEMA
        )
        with stored_meanwhile(sorted_buckets, _WRITE_OPTIONS) as arrays:
            sizes = dict(arrays.groupBy("batch").agg(F.sum("entries")).collect())
            for batch in range(n_batches):
                self._insert(arrays.where(F.col("batch") == batch), sizes.get(batch, 0))

    def matches(self) -> DataFrame:
        """Return the text key and passage of each suffix with a shared prefix. Rows may repeat."""
        return self._read("matches", range(self.batches)).select(F.inline("matches"))

    def obsolete_paths(self) -> list[str]:
        """Return the paths of levels that have been merged into others but not yet deleted."""
        active = {f"batch={level.batch}/part=array" for level in self.levels}
        existing = self._folder.glob("batch=*/part=array")
        return [
            f"{self._folder.path}/{name}" for name in existing if name not in active
        ]

    def _insert(self, rows: DataFrame, n_entries: int) -> None:
        retained, new_level = list(self.levels), Level(self.batches, n_entries)
        while retained and retained[-1].size_class <= new_level.size_class:
            new_level = Level(
                new_level.batch, new_level.entries + retained.pop().entries
            )
        retained_ids = {level.batch for level in retained}

        def scan_and_merge(arrays: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _scan_and_merge_levels(arrays, new_level.batch, retained_ids),
                _ARROW_SCHEMA,
            )

        is_array = F.col("entries").isNotNull()
        existing = self._read("array", [level.batch for level in self.levels])
        arrays = (
            rows.where(is_array)
            .withColumn("batch", F.lit(new_level.batch))
            .union(existing)
        )
        merged = arrays.groupBy("bucket").applyInArrow(scan_and_merge, _SCHEMA)
        part = F.when(is_array, "array").otherwise("matches")
        writer = (
            merged.union(rows.where(~is_array))
            .withColumn("part", part)
            .write.options(**_WRITE_OPTIONS)
        )
        levels = [*retained, new_level] if new_level.entries else retained
        state = {"settings": asdict(self.settings), "levels": list(map(asdict, levels))}
        with step_settings(rows.sparkSession), self._folder.publishing(
            f"batch={new_level.batch}"
        ) as staging:
            writer.partitionBy("part").mode("append").parquet(staging.path)
            (staging / "part=matches").create()
            staging.write_text(_STATE_FILE, json.dumps(state))
        self.batches, self.levels = new_level.batch + 1, levels
        if isinstance(self._folder, OwnFolder):
            self._folder.remove(self.obsolete_paths())

    def _read(self, part: str, batches: Sequence[int]) -> DataFrame:
        paths = (f"{self._folder.path}/batch={batch}/part={part}" for batch in batches)
        return self._folder.spark.read.schema(_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )


def _sort_bucket(
    key: tuple[pa.Scalar, ...], chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket, emitting matches per chunk so a task never holds all copies of a passage."""
    batch, bucket = (part.as_py() for part in key)
    accumulated = []
    for chunk in chunks:
        prefixes = chunk["prefix"].cast(pa.binary(len(chunk["prefix"][0].as_py())))
        locations = chunk.select(_LOCATION_TYPE.names).to_struct_array()
        array, matches = _merged(
            [*accumulated, pa.record_batch({"prefix": prefixes, "place": locations})]
        )
        accumulated = [array]
        yield from _match_rows(batch, bucket, matches)
    yield _array_row(batch, bucket, *accumulated)


def _scan_and_merge_levels(
    rows: pa.Table, batch: int, retained_ids: set[int]
) -> Iterator[pa.RecordBatch]:
    """Within one bucket, scan a batch's array against the retained levels and merge the others."""
    bucket = rows["bucket"][0].as_py()
    batches = rows["batch"].to_pylist()
    deserialized = (
        pa.ipc.open_stream(array.as_buffer()).read_next_batch()
        for array in rows["array"]
    )
    arrays = dict(zip(batches, deserialized, strict=True))
    for level in retained_ids.intersection(arrays) if batch in arrays else ():
        yield from _match_rows(
            batch, bucket, _merged([arrays[level], arrays[batch]])[1]
        )
    if to_merge := [
        array for level, array in arrays.items() if level not in retained_ids
    ]:
        array, matches = _merged(to_merge)
        yield from _match_rows(batch, bucket, matches)
        yield _array_row(batch, bucket, array)


def _merged(arrays: Sequence[pa.RecordBatch]) -> tuple[pa.RecordBatch, pa.StructArray]:
    """Return the merged suffix array and the locations of suffixes with duplicate prefixes.

    NumPy's stable sort merges presorted runs in linear time.
    """
    prefixes, locations = pa.concat_batches(arrays).columns
    width = prefixes.type.byte_width
    sort_keys = np.frombuffer(prefixes.buffers()[1], f"S{width}", len(prefixes))
    order = np.argsort(sort_keys, kind="stable")
    is_first = run_start_mask(sort_keys[order])
    is_duplicate = ~(is_first & np.append(is_first[1:], True))
    unmatched_locations = locations.take(
        pa.array(order[is_first], mask=is_duplicate[is_first])
    )
    array = pa.record_batch(
        {"prefix": prefixes.take(order[is_first]), "place": unmatched_locations}
    )
    return array, locations.take(order[is_duplicate]).drop_null()


def _array_row(batch: int, bucket: int, array: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, array.schema, options=options) as writer:
        writer.write_batch(array)
    serialized = sink.getvalue().to_pybytes()
    return pa.record_batch(
        [[batch], [bucket], [len(array)], [serialized], [None]], schema=_ARROW_SCHEMA
    )


def _match_rows(
    batch: int, bucket: int, locations: pa.StructArray
) -> Iterator[pa.RecordBatch]:
    if len(locations):
        matches = pa.ListArray.from_arrays([0, len(locations)], locations)
        yield pa.record_batch(
            [[batch], [bucket], [None], [None], matches], schema=_ARROW_SCHEMA
        )
