"""Event store holding each feed's events, ledger, watermark and run history.

    {root}/events/vendor={feed}/run={n}/event_date={date}/   events written by the run
    {root}/events/vendor={feed}/run={n}/_state/run.json      run summary and resulting state
    {root}/events/vendor={feed}/run={n}/_state/ledger/       index of forwarded event ids
    {root}/events/vendor={feed}/run={n}/_state/consumed/     log of parsed landing files
    {root}/events/vendor={feed}/run={n}/_state/backlog/      parsed input needed by later ticks
    {root}/events/vendor={feed}/run={n}/_state/kept.json     earlier files that are still current
    {root}/quarantine/{feed}/                                invalid input

Each run is written to a hidden staging folder and published with a single rename, so events, ledger
and watermark commit atomically. Feeds share no state. Each feed has one writer at a time; a run
cannot commit if a concurrent run has committed first.

A run that compacts, expires or supersedes events rewrites the affected files, after which reads
through this class skip the old ones. Nothing is deleted: `obsolete_paths` lists what the store's
owner can safely remove. Until then, a plain Parquet reader of the folder still sees the old files.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import from_micros, utc
from auditlake.operators.dedupe import ARRIVAL_ORDER, first_copies
from auditlake.session import run_concurrently, configure
from auditlake.storage.file_log import InputFile, write_file_log, read_file_log
from auditlake.storage.folders import COMPRESSION_OPTIONS, Folder, rebalance_by
from auditlake.storage.id_files import IdIndex
from auditlake.storage.tables import distinct_values

_ID_SCHEMA = (
    "event_id string, event_time timestamp, ingest_time timestamp, sequence string"
)
_EVENT_SCHEMA = f"{_ID_SCHEMA}, raw string, masked map<string, bigint>"
_LEDGER_FILES = IdIndex(_ID_SCHEMA, ("event_id",))
_RUN_SCHEMA = (
    "vendor string, run bigint, kind string, status string, run_time timestamp, first_run boolean,"
    " forwarded bigint, skipped_duplicate bigint, oldest_event timestamp, newest_event timestamp,"
    " window_start timestamp, watermark timestamp, error string"
)
_TIMESTAMP_FIELDS = (
    "run_time",
    "oldest_event",
    "newest_event",
    "window_start",
    "watermark",
)
_INHERITED_FIELDS = (
    "watermark",
    "ledger_from",
    "files_from",
    "consumed_from",
    "backlog_run",
    "stream_batch",
)
_RECORD = "_state/run.json"
_KEPT = "_state/kept.json"
_LEDGER = "_state/ledger"
_CONSUMED = "_state/consumed"
_BACKLOG = "_state/backlog"


@dataclass(frozen=True)
class Run:
    """Summary of one run of a feed, and the state carried over to the next run.

    The ledger consists of the ids written from run `ledger_from` onward. Current events are in the
    files written from run `files_from` onward, plus the earlier files that run retained. Landing
    files logged from run `consumed_from` onward are already parsed; rows that later ticks still
    need are stored under `backlog_run`. `stream_batch` is the last committed streaming micro-batch.
    """

    vendor: str
    run: int = -1
    kind: str | None = None
    status: str | None = None
    run_time: datetime | None = None
    first_run: bool = True
    forwarded: int = 0
    skipped_duplicate: int = 0
    oldest_event: datetime | None = None
    newest_event: datetime | None = None
    window_start: datetime | None = None
    error: str | None = None
    watermark: datetime | None = None
    ledger_from: int = 0
    files_from: int = 0
    consumed_from: int | None = None
    backlog_run: int | None = None
    stream_batch: int = -1


# Receives a run's new events before commit. Must raise unless it has accepted all of them.
Sink = Callable[[Run, DataFrame], None]

# Transforms the payloads of a run's new events before they are stored or sent to the sink.
EventTransform = Callable[[Run, DataFrame], DataFrame]


@dataclass(frozen=True)
class RunInput:
    """The landing `files` parsed by a run, and a function from a watermark to its `backlog`."""

    files: Sequence[InputFile]
    backlog: Callable[[datetime], DataFrame]


class EventStore:
    """Stateless handle to the store at `root`. All state is persisted in storage.

    If `sink` is set, a run commits only after the sink has accepted its events. If `prepare` is
    set, it is applied to every payload before it reaches either the store or the sink.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sink: Sink | None = None,
        prepare: EventTransform | None = None,
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.sink = sink
        self.prepare = prepare

    def vendors(self) -> list[str]:
        return [
            name.removeprefix("vendor=") for name in (self.root / "events").children()
        ]

    def state(self, vendor: str) -> Run:
        """Return the feed's latest run, or a default `Run` if it has never run."""
        last_run = self._feed(vendor).last_number("run")
        if last_run < 0:
            return Run(vendor)
        record = json.loads(self._feed(vendor).read_text(f"run={last_run}/{_RECORD}"))
        record = {
            field.name: record[field.name]
            for field in fields(Run)
            if field.name in record
        }
        return Run(
            **record
            | {
                name: utc(record[name])
                for name in _TIMESTAMP_FIELDS
                if record.get(name)
            }
        )

    def ledger(self, vendor: str, among: DataFrame | None = None) -> DataFrame:
        """Return the forwarded event ids recorded in the feed's ledger.

        Given a materialized DataFrame `among`, read only the files that may contain its ids.
        """
        state = self.state(vendor)
        paths = self._parts(state, _LEDGER, state.ledger_from)
        if among is None:
            return _LEDGER_FILES.read(self.spark, paths).withColumn(
                "vendor", F.lit(vendor)
            )
        return _LEDGER_FILES.read_for(among, paths).withColumn("vendor", F.lit(vendor))

    def consumed(self, vendor: str) -> DataFrame | None:
        """Return the log of landing files that the feed's ticks can skip, if there is one."""
        state = self.state(vendor)
        return read_file_log(
            self.spark, self._parts(state, _CONSUMED, state.consumed_from)
        )

    def with_backlog(self, vendor: str, parsed: DataFrame) -> DataFrame:
        """Union rows `parsed` from new landing files with pending rows from consumed files."""
        state = self.state(vendor)
        if state.backlog_run is None:
            return parsed
        return parsed.union(
            self.spark.read.schema(parsed.schema).parquet(self._backlog(state))
        )

    def forwarded(self, vendor: str | None = None) -> DataFrame:
        """Return all current rows, with the runs that forwarded (`run`) and wrote (`stored_by`) them.

        An event is duplicated only if it was forwarded again after its id was dropped from the ledger.
        """
        vendors = [vendor] if vendor else self.vendors()
        return self._read(
            [path for name in vendors for path in self._current(name)]
        ).drop("file")

    def forwarded_by(self, run: Run) -> DataFrame:
        """Return the events that `run` has just committed."""
        df = self._read([f"{self._feed(run.vendor).path}/run={run.run}"])
        return df.filter(F.col("run") == run.run).drop("file")

    def events(self, vendor: str | None = None) -> DataFrame:
        """Return deduplicated events, keeping the earliest arrival of each, even across resets."""
        return first_copies(self.forwarded(vendor))

    def files(self, vendor: str) -> set[str]:
        """The files with a feed's current events, each as `run={n}/event_date={date}/{name}`."""
        return _file_names(self._read(self._current(vendor)))

    def runs(self, selected_runs: Iterable[Run] | None = None) -> DataFrame:
        """Return the stored records of `selected_runs`, defaulting to all runs of all feeds."""
        if selected_runs is None:
            run_keys = [
                (vendor, "*")
                for vendor in self.vendors()
                if self.state(vendor).run >= 0
            ]
        else:
            run_keys = [(run.vendor, run.run) for run in selected_runs]
        paths = [
            f"{self._feed(vendor).path}/run={run}/{_RECORD}" for vendor, run in run_keys
        ]
        return self.spark.read.schema(_RUN_SCHEMA).json(paths)

    def obsolete_paths(self, vendor: str) -> list[str]:
        """List the feed's files and folders that no reader or run references any longer."""
        state = self.state(vendor)
        feed = self._feed(vendor)
        current_files = self.files(vendor)
        active_folders = {name.rpartition("/")[0] for name in current_files}
        replaced = (
            _file_names(self._read([feed.path])) - current_files
            if state.files_from
            else set()
        )
        names = {
            name if (folder := name.rpartition("/")[0]) in active_folders else folder
            for name in replaced
            if _parse_run_number(name) < state.files_from
        }
        start_runs = {
            _LEDGER: state.ledger_from,
            _KEPT: state.files_from,
            _CONSUMED: state.consumed_from,
            _BACKLOG: state.run + 1 if state.backlog_run is None else state.backlog_run,
        }
        for subpath, start_run in start_runs.items():
            names |= {
                name
                for name in feed.glob(f"run=*/{subpath}")
                if _parse_run_number(name) < (start_run or 0)
            }
        if state.run >= 0:
            names.update(feed.abandoned(f"run={state.run}/{_RECORD}"))
        return sorted(f"{feed.path}/{name}" for name in names)

    def quarantine_path(self, vendor: str) -> str:
        return f"{self.root.path}/quarantine/{vendor}"

    @contextmanager
    def running(
        self, vendor: str, kind: str, run_time: datetime | None = None
    ) -> Iterator[Run]:
        """Start the feed's next run. If the block raises, the run is recorded as failed."""
        state = self.state(vendor)
        run = Run(
            vendor,
            run=state.run + 1,
            kind=kind,
            status="success",
            run_time=utc(run_time or datetime.now(UTC)),
            first_run=state.watermark is None,
            **{name: getattr(state, name) for name in _INHERITED_FIELDS},
        )
        try:
            yield run
        except Exception as error:
            if self.state(vendor).run < run.run:
                with self._publishing(run) as staging:
                    _write_run_record(
                        staging, replace(run, status="failed", error=str(error))
                    )
            raise

    def commit(
        self,
        run: Run,
        events: DataFrame,
        candidates: DataFrame,
        watermark_col: Column | str = "event_time",
        intake: RunInput | None = None,
        supersede: bool = False,
        alongside: Sequence[Callable[[], object]] = (),
    ) -> Run:
        """Write and commit `events`, deduplicated from `candidates`, with the ledger and watermark.

        The watermark advances to the maximum of `watermark_col` and never moves backward. Once a
        watermark exists, the same commit marks the `intake` files as consumed. With `supersede`,
        the events replace stored events whose ids match in the ledger. The `alongside` actions run
        concurrently with the write and must also succeed.
        """
        events = self.prepare(run, events) if self.prepare else events
        with self._publishing(run) as staging:
            _, candidate_count, *_ = run_concurrently(
                self.spark,
                lambda: self.write_events(run, events, staging.path),
                candidates.select("event_id", *ARRIVAL_ORDER).distinct().count,
                *alongside,
            )
            written = (
                self.spark.read.schema(_EVENT_SCHEMA)
                .parquet(staging.path)
                .drop("event_date")
            )
            run = _with_run_stats(run, written, candidate_count, watermark_col)
            steps = [
                partial(_write_ids, staging, written, run.forwarded),
                partial(self._pass_on, run, written),
            ]
            if intake and run.watermark:
                steps.append(partial(_write_run_input, staging, intake, run.watermark))
                start_run = run.run if run.consumed_from is None else run.consumed_from
                run = replace(run, consumed_from=start_run, backlog_run=run.run)
            run_concurrently(self.spark, *steps)
            if supersede and run.forwarded and run.run:
                run = self._supersede(run, staging, written.select("event_id"))
            return _write_run_record(staging, run)

    def write_events(self, run: Run, events: DataFrame, path: str) -> None:
        """Write events partitioned by date. This must succeed before the run commits."""
        _write_by_date(events, path)

    def replace_state(
        self, vendor: str, kind: str, watermark: datetime | None, ids: DataFrame | None
    ) -> Run:
        """Commit a run that overwrites the feed's watermark and ledger without forwarding events.

        If the watermark changes, the next tick reprocesses all landing files.
        """
        with self.running(vendor, kind) as run, self._publishing(run) as staging:
            if ids is not None:
                _write_ids(staging, ids)
            updated_run = replace(run, watermark=watermark, ledger_from=run.run)
            if watermark != run.watermark:
                updated_run = replace(updated_run, consumed_from=None, backlog_run=None)
            return _write_run_record(staging, updated_run)

    def compact(self, vendor: str) -> Run:
        """Compact the feed's ledger, file log and any date partitions that span multiple runs.

        Readers then open one set of files per date, plus those of later runs. If there have been
        no runs since the last compaction, return that compaction run without writing anything.
        """
        state = self.state(vendor)
        if state.run < 0 or (state.kind, state.status) == ("compact", "success"):
            return state
        with self.running(vendor, "compact") as run, self._publishing(run) as staging:
            files_by_date = {}
            for name in self.files(vendor):
                files_by_date.setdefault(name.split("/")[1], []).append(name)
            fragmented = (
                names
                for names in files_by_date.values()
                if len(set(map(_parse_run_number, names))) > 1
            )
            updated_run = self._rewrite(
                run, staging, set().union(*fragmented), lambda df: df
            )
            _write_ids(staging, self.ledger(vendor))
            if (consumed := self.consumed(vendor)) is not None:
                consumed.hint("rebalance").write.mode("append").json(
                    (staging / _CONSUMED).path
                )
                updated_run = replace(updated_run, consumed_from=run.run)
            return _write_run_record(staging, replace(updated_run, ledger_from=run.run))

    def expire(self, vendor: str, cutoff: datetime) -> Run:
        """Drop events and backlog rows ingested before `cutoff`, keeping the ledger and watermark.

        Only files containing expired events are rewritten. This is a no-op if nothing has expired.
        """
        state = self.state(vendor)
        is_expired = F.col("ingest_time") < utc(cutoff)
        stale_files = self._files_with(vendor, lambda df: df.filter(is_expired))
        backlog = None
        if state.backlog_run is not None:
            backlog = self.spark.read.parquet(self._backlog(state))
            backlog = (
                None
                if backlog.filter(is_expired).isEmpty()
                else backlog.filter(~is_expired)
            )
        if not stale_files and backlog is None:
            return state
        with self.running(vendor, "expire") as run, self._publishing(run) as staging:
            updated_run = self._rewrite(
                run, staging, stale_files, lambda df: df.filter(~is_expired)
            )
            if backlog is not None:
                backlog.write.parquet((staging / _BACKLOG).path)
                updated_run = replace(updated_run, backlog_run=run.run)
            return _write_run_record(staging, updated_run)

    def _pass_on(self, run: Run, events: DataFrame) -> None:
        if self.sink:
            self.sink(
                run, events.drop("masked").withColumn("vendor", F.lit(run.vendor))
            )

    def _supersede(self, run: Run, staging: Folder, ids: DataFrame) -> Run:
        """Drop stored events matching `ids`, using the ledger to find their date partitions."""
        existing = self.ledger(run.vendor, among=ids).join(ids, "event_id", "left_semi")
        if not (dates := distinct_values(existing, F.to_date("event_time"))):
            return run

        def filter_superseded(df: DataFrame) -> DataFrame:
            return df.filter(F.col("event_date").isin(*dates)).join(
                ids, "event_id", "left_semi"
            )

        stale_files = self._files_with(run.vendor, filter_superseded)
        return self._rewrite(
            run, staging, stale_files, lambda df: df.join(ids, "event_id", "anti")
        )

    def _files_with(
        self, vendor: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        return distinct_values(
            row_filter(self._read(self._current(vendor))), F.col("file")
        )

    def _parts(self, state: Run, subpath: str, start_run: int | None) -> list[str]:
        feed = self._feed(state.vendor)
        runs = () if start_run is None else range(start_run, state.run + 1)
        return [f"{feed.path}/run={run}/{subpath}" for run in runs]

    def _backlog(self, state: Run) -> str:
        return f"{self._feed(state.vendor).path}/run={state.backlog_run}/{_BACKLOG}"

    def _rewrite(
        self,
        run: Run,
        staging: Folder,
        stale_files: Collection[str],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> Run:
        """Stage the filtered rows of `stale_files`, and record all other files as still current."""
        feed_path = self._feed(run.vendor).path
        retained = row_filter(
            self._read([f"{feed_path}/{name}" for name in stale_files])
        )
        _write_by_date(retained, staging.path, F.col("run").alias("origin"))
        staging.write_text(
            _KEPT, json.dumps(sorted(self.files(run.vendor).difference(stale_files)))
        )
        return replace(run, files_from=run.run)

    @contextmanager
    def _publishing(self, run: Run) -> Iterator[Folder]:
        with self._feed(run.vendor).publishing(f"run={run.run}") as staging:
            (staging / _LEDGER).create()
            if run.consumed_from is not None:
                (staging / _CONSUMED).create()
            yield staging

    def _current(self, vendor: str) -> list[str]:
        """Return the paths containing the feed's current events."""
        state = self.state(vendor)
        feed = self._feed(vendor)
        if state.files_from == 0:
            return [feed.path] if state.run >= 0 else []
        retained_files = json.loads(feed.read_text(f"run={state.files_from}/{_KEPT}"))
        run_folders = (f"run={run}" for run in range(state.files_from, state.run + 1))
        return [f"{feed.path}/{name}" for name in (*retained_files, *run_folders)]

    def _read(self, paths: Iterable[str]) -> DataFrame:
        schema = f"{_EVENT_SCHEMA}, origin bigint, vendor string, run bigint, event_date date"
        base_folder = (self.root / "events").create()
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_folder.path)
            .parquet(*paths)
        )
        return df.withColumns(
            {
                "file": F.substring_index("_metadata.file_path", "/", -3),
                "stored_by": F.col("run"),
                "run": F.coalesce("origin", "run"),
            }
        ).drop("origin")

    def _feed(self, vendor: str) -> Folder:
        return self.root / f"events/vendor={vendor}"


def _with_run_stats(
    run: Run, events: DataFrame, candidate_count: int, watermark_col: Column | str
) -> Run:
    time_aggs = F.min("event_time"), F.max("event_time"), F.max(watermark_col)
    count, *time_bounds = events.agg(
        F.count("*"), *map(F.unix_micros, time_aggs)
    ).first()
    oldest, newest, batch_watermark = map(from_micros, time_bounds)
    return replace(
        run,
        forwarded=count,
        skipped_duplicate=candidate_count - count,
        oldest_event=oldest,
        newest_event=newest,
        watermark=max(filter(None, (run.watermark, batch_watermark)), default=None),
    )


def _write_by_date(events: DataFrame, path: str, *extra_cols: Column) -> None:
    date_col = F.to_date("event_time").alias("event_date")
    payload_cols = [name for name in ("raw", "masked") if name in events.columns]
    df = events.select(
        "event_id", "event_time", *ARRIVAL_ORDER, *payload_cols, *extra_cols, date_col
    )
    writer = rebalance_by(df, "event_date").write.partitionBy("event_date")
    writer.mode("append").parquet(path, **COMPRESSION_OPTIONS)


def _write_ids(folder: Folder, ids: DataFrame, count: int | None = None) -> None:
    _LEDGER_FILES.write(ids.drop("vendor", "raw", "masked"), folder / _LEDGER, count)


def _write_run_input(folder: Folder, intake: RunInput, watermark: datetime) -> None:
    write_file_log(folder / _CONSUMED, intake.files)
    intake.backlog(watermark).write.parquet((folder / _BACKLOG).path)


def _write_run_record(folder: Folder, run: Run) -> Run:
    folder.write_text(_RECORD, json.dumps(asdict(run), default=datetime.isoformat))
    return run


def _file_names(df: DataFrame) -> set[str]:
    return {"/".join(path.split("/")[-3:]) for path in df.inputFiles()}


def _parse_run_number(name: str) -> int:
    return int(name.partition("/")[0].removeprefix("run="))
