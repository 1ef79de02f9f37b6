"""Parquet tables with idempotent appends and copy-on-write updates."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.operators.joins import lookup_join, prefilter_history
from auditlake.session import run_concurrently
from auditlake.storage.folders import COMPRESSION_OPTIONS, Folder, rebalance_by

# Auto-compaction runs once the number of uncompacted batches exceeds this threshold.
MERGE_AFTER_BATCHES = 32

LAYOUT = "_layout/table.json"

_SPANS = "_spans.json"
_MERGED = "_merged"
_GENERATION = "_generation.json"
_SMALL_BYTES = 1024 * 1024

# Maps each partition to the first and last batch that wrote its current rows.
BatchRanges = Mapping[str, Sequence[int]]

# Selects which of the given table folders to compact.
PartitionSelector = Callable[[Collection[str]], Collection[str]]


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], *partition_by: str
) -> DataFrame:
    """Append rows whose key is not yet in a plain Parquet table, and return the full table."""
    spark, columns = df.sparkSession, df.columns
    reader = spark.read.schema(df.schema)
    if Folder(spark, path).exists():
        existing_keys = prefilter_history(reader.parquet(path).select(*keys), df, keys)
        df = df.join(existing_keys, list(keys), "left_anti")
    writer = rebalance_by(df.select(*columns), *partition_by).write.partitionBy(
        *partition_by
    )
    writer.mode("append").parquet(path)
    return reader.parquet(path).select(*columns)


@dataclass(frozen=True)
class Generation:
    """Manifest of the data `files` up to batch `through`, plus any subclass `side_folders`."""

    number: int = -1
    through: int = -1
    spans: BatchRanges = field(default_factory=dict)
    files: Sequence[str] = ()
    side_folders: Sequence[str] = ()

    @property
    def folder(self) -> str:
        return f"{_MERGED}/generation={self.number}"


class BatchTable:
    """A table of numbered, atomically committed batches and the generations that rewrite them.

        {path}/batch={n}/{partitions}
        {path}/_merged/generation={g}/{partitions}

    A batch appends rows and may logically overwrite partitions. A generation rewrites files to
    compact them or purge rows, and lists all active files. Generations use no batch number and are
    hidden from streams, so they affect neither streaming writers nor streaming readers. Files are
    never modified or deleted, and a failed write leaves the table unchanged. Only one writer is
    supported at a time. Partitions are identified by folder name, such as `day=2026-03-01`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)

    def last_batch(self) -> int:
        """Return the latest batch number, or -1 if there are no batches."""
        return self.folder.last_number("batch", self._generation().through + 1)

    def read(
        self, partitions: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, including the `batch` that wrote each row.

        Reads the latest snapshot, or the snapshot after batch `as_of` if given.
        """
        generation, batch_ranges = self._snapshot(as_of)
        if partitions is not None:
            batch_ranges = {
                name: bounds
                for name, bounds in batch_ranges.items()
                if name in partitions
            }
        return self._read(generation, batch_ranges).drop("_file")

    def read_since(self, batch_id: int) -> DataFrame:
        """Read current rows written by `batch_id` or later, skipping earlier batch folders."""
        generation, batch_ranges = self._snapshot()
        recent_ranges = {
            name: (max(first, batch_id), last)
            for name, (first, last) in batch_ranges.items()
        }
        return (
            self._read(generation, recent_ranges)
            .filter(F.col("batch") >= batch_id)
            .drop("_file")
        )

    def read_stream(self) -> DataFrame:
        """Read an unpartitioned, append-only table as a stream with a `batch` column."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        folder = F.try_element_at(F.split("_metadata.file_path", "/"), F.lit(-2))
        batch_id = F.substring_index(folder, "=", -1).cast("long")
        return reader.parquet(self.folder.create().path).withColumn("batch", batch_id)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replacing: Collection[str] = (),
        write_sidecars: Callable[[Folder], None] = lambda _: None,
    ) -> None:
        """Commit `df` as the next batch. Does nothing if `batch_id` is already committed.

        `write_sidecars` may add hidden folders, which commit atomically with the batch.
        """
        next_batch_id = self.last_batch() + 1
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(f"{self.folder.path} lacks batch {next_batch_id}")
        self._describe()
        generation, batch_ranges = self._snapshot(batch_id - 1)
        batch_ranges = dict(batch_ranges) | dict.fromkeys(
            replacing, (batch_id, batch_id)
        )
        with self.folder.publishing(f"batch={batch_id}") as staged:
            run_concurrently(
                self.spark,
                lambda: self._write(df, staged),
                lambda: write_sidecars(staged),
            )
            for name in _list_partitions(staged, len(self.partition_by)):
                batch_ranges[name] = (
                    batch_ranges[name][0] if name in batch_ranges else batch_id,
                    batch_id,
                )
            staged.write_text(_SPANS, json.dumps(batch_ranges))
        if batch_id - generation.through > MERGE_AFTER_BATCHES:
            # If an external compaction commits first, the work is already done.
            with suppress(FileExistsError):
                self._merge(batch_id - 1, self._of_similar_size)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert `df` by `keys`, rewriting the affected partitions.

        A key may be null but must determine its partition. `df` is evaluated more than once.
        """
        affected_partitions = self.partitions_of(df)
        join_key = F.struct(*keys).alias("_key")
        unchanged_df = (
            self.read(affected_partitions)
            .select("*", join_key)
            .join(df.select(join_key), "_key", "left_anti")
        )
        self.append(
            df.unionByName(unchanged_df.select(*df.columns)),
            batch_id,
            replacing=affected_partitions,
        )

    def compact(self, through: int | None = None) -> None:
        """Compact partitions spanning multiple folders, up to batch `through` (default: latest).

        Exclude a stream's latest batch for as long as the stream may still retry it.
        """
        self._merge(
            self.last_batch() if through is None else through, lambda folders: folders
        )

    def purge(self, to_delete: Column | DataFrame) -> None:
        """Delete rows that match a predicate or a materialized DataFrame of keys.

        Only files containing matching rows are rewritten. Nothing is written if no rows match.
        """

        def filter_rows(df: DataFrame, keep: bool) -> DataFrame:
            if isinstance(to_delete, Column):
                return df.filter(to_delete.eqNullSafe(True) != keep)
            return lookup_join(
                df, to_delete, to_delete.columns, "left_anti" if keep else "left_semi"
            )

        last_batch_id = self.last_batch()
        generation, batch_ranges = self._snapshot(last_batch_id)
        matched_df = filter_rows(self._read(generation, batch_ranges), keep=False)
        if stale_files := set(
            map(self._name_of, distinct_values(matched_df, F.col("_file")))
        ):
            retained_df = filter_rows(self._read_files(stale_files), keep=True)
            self._succeed(
                generation,
                last_batch_id,
                batch_ranges,
                stale_files,
                retained_df,
                lambda _: (),
            )

    def changed_after(self, batch_id: int) -> set[str]:
        """Return the partitions appended to or overwritten after `batch_id`."""
        return {
            name for name, (_, last) in self._snapshot()[1].items() if last > batch_id
        }

    def obsolete_folders(self, needed_from: int | None = None) -> list[str]:
        """List superseded folders and individual files that the table owner can safely delete.

        While streams use the table, set `needed_from` to the earliest batch any may still read.
        """
        roots = [
            *self.folder.glob("batch=*"),
            *self.folder.glob(f"{_MERGED}/generation=*"),
        ]
        last_batch_id = self.last_batch()
        generation, batch_ranges = self._snapshot(last_batch_id)
        referenced = {
            *self._files(generation, batch_ranges),
            *self._side_folders(generation, last_batch_id),
        }
        if needed_from is not None:
            referenced |= self._files(
                *self._snapshot(max(last_batch_id - 1, generation.through))
            )
            roots = [root for root in roots if _parse_batch_number(root) < needed_from]
        referenced |= {
            get_folder(name)
            for name in referenced
            for get_folder in (_root_folder, _parent_folder)
        }
        referenced |= {
            generation.folder,
            *(f"batch={n}" for n in range(generation.through, last_batch_id + 1)),
        }

        obsolete = {root for root in roots if root not in referenced}
        for name in (
            self._contents([root for root in roots if root in referenced]) - referenced
        ):
            obsolete.add(
                name if _parent_folder(name) in referenced else _parent_folder(name)
            )
        if last_batch_id >= 0:
            obsolete.update(self.folder.abandoned(f"batch={last_batch_id}/{_SPANS}"))
        if generation.number >= 0:
            manifest_path = f"generation={generation.number}/{_GENERATION}"
            obsolete |= {
                f"{_MERGED}/{name}"
                for name in (self.folder / _MERGED).abandoned(manifest_path)
            }
        return sorted(f"{self.folder.path}/{name}" for name in obsolete)

    def partitions_of(self, df: DataFrame) -> set[str]:
        return distinct_values(df, self.partition())

    def partition(self) -> Column:
        """Return a column expression for each row's partition name."""
        parts = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        )
        return F.concat_ws("/", *parts)

    def _side_folders(self, generation: Generation, last_batch_id: int) -> list[str]:
        """List the active sidecar folders a subclass stores with batches up to `last_batch_id`."""
        return []

    def _merge_side_folders(self, names: Collection[str], staged: Folder) -> str:
        """Compact the given sidecar folders into a new one under `staged` and return its name."""
        raise NotImplementedError

    def _merge(self, through: int, select_folders: PartitionSelector) -> None:
        through = max(through, self._generation().through)
        generation, batch_ranges = self._snapshot(through)
        files = self._files(generation, batch_ranges)
        folders_by_partition = defaultdict(set)
        for name in files:
            folders_by_partition[self._partition_of(name)].add(_parent_folder(name))
        candidate_groups = (
            select_folders(group)
            for group in folders_by_partition.values()
            if len(group) > 1
        )
        folders_to_compact = {
            folder for group in candidate_groups if len(group) > 1 for folder in group
        }
        stale_files = {
            name for name in files if _parent_folder(name) in folders_to_compact
        }
        if (
            stale_files
            or through > generation.through
            or len(select_folders(generation.side_folders)) > 1
        ):
            self._succeed(
                generation,
                through,
                batch_ranges,
                stale_files,
                self._read_files(stale_files),
                select_folders,
            )

    def _of_similar_size(self, folders: Collection[str]) -> list[str]:
        """Select folders to compact, skipping much larger ones to limit write amplification."""
        by_size = sorted(((self.folder / name).size(), name) for name in folders)
        while by_size and by_size[-1][0] > max(
            2 * sum(size for size, _ in by_size[:-1]), _SMALL_BYTES
        ):
            by_size.pop()
        return [name for _, name in by_size]

    def _succeed(
        self,
        previous: Generation,
        through: int,
        batch_ranges: BatchRanges,
        stale_files: set[str],
        df: DataFrame,
        select_folders: PartitionSelector,
    ) -> None:
        """Commit the generation after `previous`, replacing `stale_files` with the rows in `df`."""
        number = previous.number + 1
        folder = Generation(number).folder
        files, sidecars = self._files(
            previous, batch_ranges
        ) - stale_files, self._side_folders(previous, through)
        with (self.folder / _MERGED).publishing(f"generation={number}") as staged:
            if stale_files:
                self._write(
                    df if self.partition_by else df.hint("rebalance"), staged, "batch"
                )
                new_files = staged.glob("*/" * len(self.partition_by) + "part-*")
                files |= {f"{folder}/{name}" for name in new_files}
            if len(sidecars_to_compact := select_folders(sidecars)) > 1:
                compacted_sidecar = (
                    f"{folder}/{self._merge_side_folders(sidecars_to_compact, staged)}"
                )
                sidecars = [
                    *(name for name in sidecars if name not in sidecars_to_compact),
                    compacted_sidecar,
                ]
            new_generation = Generation(
                number, through, batch_ranges, sorted(files), sidecars
            )
            staged.write_text(_GENERATION, json.dumps(asdict(new_generation)))

    def _write(self, df: DataFrame, folder: Folder, *extra_columns: str) -> None:
        writer = rebalance_by(
            df.select(*self.schema.names, *extra_columns), *self.partition_by
        ).write
        writer.partitionBy(*self.partition_by).mode("append").parquet(
            folder.path, **COMPRESSION_OPTIONS
        )

    def _describe(self) -> None:
        """Write the metadata that maintenance jobs need to open the table from its path alone."""
        folder, name = LAYOUT.split("/")
        if not (self.folder / folder).exists():
            layout = {
                "kind": type(self).__name__,
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
            }
            with self.folder.publishing(folder) as staged:
                staged.write_text(name, json.dumps(layout))

    def _read(self, generation: Generation, batch_ranges: BatchRanges) -> DataFrame:
        first_batches_json = json.dumps(
            {name: first for name, (first, _) in batch_ranges.items()}
        )
        is_current = (
            F.col("batch")
            >= F.from_json(F.lit(first_batches_json), "map<string,long>")[
                self.partition()
            ]
        )
        df = self._scan(_batches_after(generation, batch_ranges), self.folder).filter(
            is_current
        )
        generation_files = self._still_current(generation, batch_ranges)
        return df.union(self._read_files(generation_files)) if generation_files else df

    def _read_files(self, names: Collection[str]) -> DataFrame:
        merged_files = {name for name in names if name.startswith(_MERGED)}
        df = self._scan(set(names) - merged_files, self.folder)
        return (
            df.union(self._scan(merged_files, self.folder / _MERGED))
            if merged_files
            else df
        )

    def _scan(self, names: Iterable[str], base: Folder) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        reader = self.spark.read.schema(schema).option("basePath", base.create().path)
        df = reader.parquet(*(f"{self.folder.path}/{name}" for name in sorted(names)))
        return df.select(*schema.names, F.col("_metadata.file_path").alias("_file"))

    def _files(self, generation: Generation, batch_ranges: BatchRanges) -> set[str]:
        recent_files = self._scan(
            _batches_after(generation, batch_ranges), self.folder
        ).inputFiles()
        return self._still_current(generation, batch_ranges) | {
            name
            for name in map(self._name_of, recent_files)
            if _parse_batch_number(name) >= batch_ranges[self._partition_of(name)][0]
        }

    def _still_current(
        self, generation: Generation, batch_ranges: BatchRanges
    ) -> set[str]:
        retained_partitions = {
            name
            for name, (first, _) in batch_ranges.items()
            if first <= generation.through
        }
        return {
            name
            for name in generation.files
            if self._partition_of(name) in retained_partitions
        }

    def _contents(self, roots: Iterable[str]) -> set[str]:
        """List all data files and sidecar folders under `roots`, whether active or obsolete."""
        patterns = "*=*/" * len(self.partition_by) + "part-*", "_*/part-*"
        return {
            f"{root}/{_parent_folder(name) if name.startswith('_') else name}"
            for root in roots
            for pattern in patterns
            for name in (self.folder / root).glob(pattern)
        }

    def _name_of(self, uri: str) -> str:
        name = "/".join(unquote(uri).split("/")[-2 - len(self.partition_by) :])
        return name if name.startswith("batch=") else f"{_MERGED}/{name}"

    def _partition_of(self, file: str) -> str:
        return "/".join(file.split("/")[-1 - len(self.partition_by) : -1])

    def _snapshot(self, as_of: int | None = None) -> tuple[Generation, BatchRanges]:
        last_batch_id = self.last_batch() if as_of is None else as_of
        generation = self._generation(last_batch_id)
        if generation.through == last_batch_id:
            return generation, generation.spans
        return generation, json.loads(
            self.folder.read_text(f"batch={last_batch_id}/{_SPANS}")
        )

    def _generation(self, as_of: int | None = None) -> Generation:
        """Return the latest generation, or the latest that does not extend past batch `as_of`."""
        numbers = (
            int(name.partition("=")[2]) for name in (self.folder / _MERGED).children()
        )
        for number in sorted(numbers, reverse=True):
            manifest_json = self.folder.read_text(
                f"{Generation(number).folder}/{_GENERATION}"
            )
            generation = Generation(**json.loads(manifest_json))
            if as_of is None or generation.through <= as_of:
                return generation
        return Generation()


def distinct_values(df: DataFrame, name: Column) -> set[str]:
    """Collect the distinct values of a partition name or file name column."""
    return {value for (value,) in df.select(name).distinct().collect()}


def _batches_after(generation: Generation, batch_ranges: BatchRanges) -> set[str]:
    return {
        f"batch={batch_id}"
        for first, last in batch_ranges.values()
        for batch_id in range(max(first, generation.through + 1), last + 1)
    }


def _list_partitions(folder: Folder, depth: int) -> list[str]:
    if depth <= 1:
        return folder.children() if depth else [""]
    return [
        f"{name}/{subpath}"
        for name in folder.children()
        for subpath in _list_partitions(folder / name, depth - 1)
    ]


def _parent_folder(name: str) -> str:
    return name.rpartition("/")[0]


def _root_folder(name: str) -> str:
    """Return the batch or generation folder that contains the given path."""
    return "/".join(name.split("/")[: 2 if name.startswith(_MERGED) else 1])


def _parse_batch_number(name: str) -> int:
    return (
        int(_root_folder(name).removeprefix("batch="))
        if name.startswith("batch=")
        else -1
    )
