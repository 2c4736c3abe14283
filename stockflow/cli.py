"""Run stockflow's queries and jobs."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow import catalog
from stockflow.config import ARCHIVE_YEAR, Audit, InboundRules
from stockflow.jobs import archive, extract, load, refresh
from stockflow.jobs.replan import Replanner
from stockflow.plans.summary import inbound_summary
from stockflow.quality.switchover import summary_differences
from stockflow.replanning import edits
from stockflow.session import build_session
from stockflow.sinks.run_log import MAX_MESSAGE_LENGTH, RunLog
from stockflow.sinks.table import WriteResult, Table
from stockflow.sinks.writes import DEFAULT_BUCKETS, append_rows, compact
from stockflow.sources.database import Database
from stockflow.sources.layout import SourceLayout, with_source_tables
from stockflow.sources.schemas import DOCUMENT_TABLES, INBOUND_TABLES, SCHEMAS
from stockflow.sources.shards import ArchiveShards
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import CHECKPOINT_SETTING, Folder
from stockflow.streaming.inbound import InboundTotals
from stockflow.streaming.ingest import PostingIngest
from stockflow.streaming.monitoring import HourlyReceipts, RejectAlerts
from stockflow.streaming.picking import PickMatching
from stockflow.streaming.plan_state import PlanState
from stockflow.streaming.runner import StreamRunner, read_file_stream
from stockflow.streaming.runs import ProductionRuns


@dataclass
class CommandContext:
    """Parsed options and lazily initialized resources for a CLI command."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        checkpoint_conf = (
            {CHECKPOINT_SETTING: self.options.scratch} if self.options.scratch else None
        )
        return build_session(
            f"stockflow {self.options.command}", settings=checkpoint_conf
        )

    @cached_property
    def config(self) -> dict[str, dict]:
        return (
            json.loads(Path(self.options.config).read_text(encoding="utf-8"))
            if self.options.config
            else {}
        )

    @cached_property
    def rules(self) -> InboundRules:
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in self.config.get("rules", {}).items()
        }
        if cutoff := self.options.cutoff or overrides.get("cutoff"):
            overrides["cutoff"] = date.fromisoformat(str(cutoff))
        return InboundRules(**overrides)

    @property
    def summary_settings(self) -> tuple[InboundRules, datetime | None, Audit]:
        return self.rules, self.options.run_time, Audit(**self.config.get("audit", {}))

    @property
    def layout(self) -> SourceLayout:
        return SourceLayout(**self.config.get("layout", {}))

    @property
    def summary(self) -> Table:
        return refresh.summary_table(
            self.spark, self.options.target, self.options.buckets
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return self.open_warehouse()

    def open_warehouse(self) -> Warehouse:
        tables = with_source_tables(
            Warehouse.open(self.spark, self.options.data),
            self.options.data,
            self.layout,
        )
        return (
            self.shards(self.options.shards).attach(tables)
            if self.options.shards
            else tables
        )

    def shards(self, root: str) -> ArchiveShards:
        return ArchiveShards(self.spark, root, self.options.year)

    def show(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=MAX_MESSAGE_LENGTH)


# Maps each streaming job name to its factory and source tables.
STREAMING_JOBS = {
    "ingest": (lambda run, path: PostingIngest(run.spark, path), ["receipt_postings"]),
    "inbound": (
        lambda run, path: InboundTotals(
            run.spark, path, run.open_warehouse, run.options.buckets, run.rules
        ),
        ["receipt_postings", "picks"],
    ),
    "hourly": (lambda run, path: HourlyReceipts(run.spark, path), ["receipt_postings"]),
    "alerts": (
        lambda run, path: RejectAlerts(
            run.spark, path, lambda: run.open_warehouse()["zones"], run.rules
        ),
        ["receipt_postings"],
    ),
    "runs": (lambda run, path: ProductionRuns(run.spark, path), ["receipt_postings"]),
    "picking": (
        lambda run, path: PickMatching(run.spark, path),
        ["dispatch_lines", "picks"],
    ),
    "plans": (
        lambda run, path: PlanState(run.spark, path, buckets=run.options.buckets),
        ["batch_edits"],
    ),
}


def _print_rows_written(result: WriteResult) -> None:
    print(f"{result.rows_written()} rows written to {result.table.folder.path}")


def _list_queries(_: CommandContext) -> None:
    """List the named queries."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:28} {query.__doc__}")


def _run_query(run: CommandContext) -> None:
    """Run a named query."""
    queries = catalog.get_all_queries()
    if run.options.name not in queries:
        raise SystemExit(f"No query is named {run.options.name}; see the list command")
    run.show(queries[run.options.name](run.spark, run.options.data))


def _show_table(run: CommandContext) -> None:
    """Print a stored table, or export it as plain Parquet."""
    run.show(Table.open(run.spark, run.options.source).read())


def _list_unused_folders(run: CommandContext) -> None:
    """List the directories not referenced by a stored table's current version."""
    for folder in Table.open(run.spark, run.options.source).unused_folders():
        print(folder)


def _compact(run: CommandContext) -> None:
    """Compact the small files created by appends to a stored table."""
    _print_rows_written(compact(Table.open(run.spark, run.options.target)))


def _refresh(run: CommandContext) -> None:
    """Rebuild the summary table from the cutoff date onward, and log the run."""
    log = RunLog.at(run.spark, run.options.log)
    _print_rows_written(
        refresh.refresh_summary(run.warehouse, run.summary, log, *run.summary_settings)
    )


def _catch_up(run: CommandContext) -> None:
    """Incrementally refresh the summary table, recomputing only batches with new movements."""
    _print_rows_written(
        refresh.refresh_touched_batches(
            run.warehouse.verified(INBOUND_TABLES), run.summary, *run.summary_settings
        )
    )


def _backfill(run: CommandContext) -> None:
    """Backfill the summary table by appending rows for newly onboarded sites."""
    sites = run.spark.tvf.explode(lit(run.options.sites)).toDF("site")
    _print_rows_written(
        refresh.backfill_sites(
            run.warehouse.verified(INBOUND_TABLES),
            run.summary,
            sites,
            *run.summary_settings,
        )
    )


def _replan(run: CommandContext) -> None:
    """Apply new plan edits to the summary table, recomputing only the edited batches."""
    replanner = Replanner(run.spark, run.options.plans, run.options.buckets)
    _print_rows_written(
        replanner.apply(
            run.warehouse["batch_edits"],
            run.warehouse,
            run.summary,
            *run.summary_settings,
        )
    )


def _reconcile(run: CommandContext) -> None:
    """List the keys whose measures differ between a legacy summary (stored table or Parquet) and the current one."""
    source = run.options.source
    is_versioned = Folder(run.spark, source).has("_versions")
    legacy = (
        Table.open(run.spark, source).read()
        if is_versioned
        else run.spark.read.parquet(source)
    )
    run.show(summary_differences(legacy, inbound_summary(run.warehouse, run.rules)))


def _publish(run: CommandContext) -> None:
    """Incrementally publish a summary table as plain Parquet, partitioned by site and month."""
    summary = Table.open(run.spark, run.options.source).read()
    run.show(
        refresh.publish_summary(
            summary, refresh.summary_publication(run.spark, run.options.target)
        )
    )


def _refresh_database(run: CommandContext) -> None:
    """Extract the source database, and write the refreshed summary and a log row back to it."""
    if "database" not in run.config:
        raise SystemExit("This command needs --config with a database section")
    database = Database(run.spark, **run.config["database"])
    rows_written = extract.refresh_database(
        database, run.options.target, run.layout, *run.summary_settings
    )
    print(f"{rows_written} rows written to {run.layout.summary}")


def _load(run: CommandContext) -> None:
    """Load the document tables, quarantining invalid rows."""
    run.show(load.load_documents(run.warehouse, run.options.target))


def _import_dump(run: CommandContext) -> None:
    """Import one table from a text dump."""
    run.show(
        load.import_dump(
            run.spark, run.options.source, run.options.table, run.options.target
        ).read()
    )


def _shard(run: CommandContext) -> None:
    """Shard the archived documents by table, year and site."""
    shards = run.shards(run.options.target)
    load.write_archive_shards(run.warehouse, shards)
    run.show(load.count_shard_rows(run.warehouse, shards))


def _archive(run: CommandContext) -> None:
    """Move a closed year's documents from stored live tables into the archive shards."""
    live = {
        name: Table.open(run.spark, f"{run.options.data}/{name}")
        for name in DOCUMENT_TABLES
    }
    shards = run.shards(run.options.target)
    archive.archive_year(live, shards, run.warehouse.online_sites())
    run.show(archive.summarize_stores(live, shards))


def _merge_edits(run: CommandContext) -> None:
    """Merge plan edits into the batch plan table, initializing it from the batches on the first run."""
    warehouse = run.warehouse.verified(["batches", "batch_edits"])
    table = edits.plan_table(run.spark, run.options.target, run.options.buckets)
    if table.snapshot().version == 0:
        append_rows(edits.initial_state(edits.base_plan(warehouse["batches"])), table)
    _print_rows_written(edits.merge_edits(warehouse["batch_edits"], table))


def _run_stream(run: CommandContext) -> None:
    """Run a streaming job on the Parquet files that arrive under SOURCE/<table>."""
    options = run.options
    if options.job in ("inbound", "alerts") and not options.data:
        raise SystemExit(f"The {options.job} stream needs --data")
    job_factory, tables = STREAMING_JOBS[options.job]
    job = job_factory(run, options.target)
    streams = [
        read_file_stream(run.spark, f"{options.source}/{name}", name) for name in tables
    ]
    job.start(
        *streams, StreamRunner(f"{options.target}/checkpoint", options.interval)
    ).awaitTermination()
    run.show(job.result())


_OPTIONS = {
    "name": {"help": "the query, as shown by the list command"},
    "job": {"choices": STREAMING_JOBS},
    "table": {"choices": SCHEMAS},
    "sites": {"nargs": "+", "help": "the codes of the sites"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--source": {"required": True, "help": "folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--log": {"required": True, "help": "folder of the run log"},
    "--plans": {
        "required": True,
        "help": "folder that keeps the edited plan between runs",
    },
    "--scratch": {
        "help": "folder for intermediate results (default: the setting spark.checkpoint.dir)"
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "buckets of batches in a new stored table",
    },
    "--shards": {
        "help": "folder with the archive shards, if the archived rows are not in the input tables"
    },
    "--year": {"type": int, "default": ARCHIVE_YEAR, "help": "the year of the shards"},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "the first plan date to compute, as YYYY-MM-DD",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the create_date of new rows (default: now)",
    },
    "--config": {
        "help": "JSON file with any of the sections rules, audit, database and layout"
    },
    "--interval": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when caught up)"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
}
_INPUT = "--data --shards"
_SUMMARY = "--cutoff --run-time --config"
_RESULT = "--output --rows"

# Maps each command to its handler and options. Brackets make a required option optional.
_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], str]] = {
    "list": (_list_queries, ""),
    "query": (_run_query, f"name --data {_RESULT}"),
    "show": (_show_table, f"--source {_RESULT}"),
    "unused": (_list_unused_folders, "--source"),
    "compact": (_compact, "--target"),
    "refresh": (_refresh, f"{_INPUT} --target --buckets --log {_SUMMARY}"),
    "catch-up": (_catch_up, f"{_INPUT} --target --buckets {_SUMMARY}"),
    "backfill": (_backfill, f"sites {_INPUT} --target --buckets {_SUMMARY}"),
    "replan": (_replan, f"{_INPUT} --target --buckets --plans {_SUMMARY}"),
    "reconcile": (_reconcile, f"{_INPUT} --source --cutoff --config {_RESULT}"),
    "publish": (_publish, f"--source --target {_RESULT}"),
    "refresh-database": (_refresh_database, f"--target {_SUMMARY}"),
    "load": (_load, f"--data --target {_RESULT}"),
    "import-dump": (_import_dump, f"table --source --target {_RESULT}"),
    "shard": (_shard, f"--data --target --year --config {_RESULT}"),
    "archive": (_archive, f"--data --target --year --config {_RESULT}"),
    "merge-edits": (_merge_edits, "--data --target --buckets"),
    "stream": (
        _run_stream,
        f"job [--data] --shards --source --target --buckets --interval --cutoff --config {_RESULT}",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockflow", description=__doc__)
    parser.set_defaults(shards=None, config=None, year=ARCHIVE_YEAR)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in [*options.split(), "--scratch"]:
            flag = option.strip("[]")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({"required": False} if flag != option else {})
            )
    options = parser.parse_args(argv)
    options.action(CommandContext(options))
