"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobloom.operators.integrity import ConstraintError
from jobloom.operators.lookup import filter_by_ids
from jobloom.operators.matching import MATCHES_PER_RESUME
from jobloom.operators.search import MAX_COMPANIES_PER_SEARCH
from jobloom.plans import administration, editing, loading
from jobloom.plans.alerts import run_alerts
from jobloom.plans.analysis import run_matching, run_scoring
from jobloom.plans.collection import Collector, run_collection
from jobloom.plans.discovery import run_discovery, run_weekly_discovery
from jobloom.plans.full_run import FullRun
from jobloom.plans.incremental_collection import WeeklyCollection, get_completed_runs
from jobloom.plans.listed_collection import run_listed_collection
from jobloom.platforms import STANDARD_PLATFORMS, Criteria, find_platform
from jobloom.schemas import (
    DESCRIPTIONS,
    JOB_CHANGES,
    JOBS,
    PAYLOADS,
    REQUIRED_TABLES,
    RESUMES,
    SEARCH_PAGES,
    Table,
)
from jobloom.session import build_session
from jobloom.sources.board_folders import read_description_files
from jobloom.sources.files import read_lines
from jobloom.sources.inputs import read_for_parsing
from jobloom.sources.landing import Landing
from jobloom.sources.operation_log import LINE_FORMAT
from jobloom.sources.store import MissingTablesError, Store
from jobloom.streaming import companies, jobs, postings
from jobloom.streaming.sink import run_available_now

TABLES_WITH_IDS = {table.name: table for table in REQUIRED_TABLES}
STREAM_INPUTS = {
    "collection": PAYLOADS,
    "episodes": PAYLOADS,
    "fetch-health": PAYLOADS,
    "discovery": SEARCH_PAGES,
    "scoring": DESCRIPTIONS,
    "job-changes": JOB_CHANGES,
}


class Commands:
    """The commands. Each returns a table to show or save, or a line to print."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.store = Store(spark, options.store)

    def init(self) -> str:
        """Create the missing tables, starting from those of --inputs if given."""
        if self.options.inputs:
            self.store.adopt_inputs(self.options.inputs)
        created = administration.create_tables(self.store)
        return f"created empty: {', '.join(created) or 'nothing'}"

    def load(self) -> DataFrame:
        """Add the companies, jobs and applications of --inputs that keep the constraints."""
        loads = [(table, self._input(table)) for table in REQUIRED_TABLES]
        outcomes = loading.load_valid_rows(self.store, loads, self.options.run_time)
        return outcomes.groupBy("table_name", "accepted", "reason").count()

    def import_descriptions(self) -> str:
        """Make a tree of one Parquet file per job the store's descriptions."""
        files = read_description_files(self.spark, self.options.tree)
        return f"descriptions: {administration.compact(self.store, DESCRIPTIONS, files).count()}"

    def health(self) -> DataFrame:
        """List the tables with their rows; fails if a required one is missing."""
        return administration.check_health(self.store)

    def discover(self) -> DataFrame:
        """Add and refresh companies from saved search pages, with a report and a notice."""
        options = self.options
        pages = self._input(SEARCH_PAGES)
        return run_discovery(
            self.store, pages, options.run_time, options.max_companies
        ).report

    def discover_weeks(self) -> DataFrame:
        """Discover and report, week by week, the completed weeks that the store has not seen."""
        today = self.options.run_time.date()
        pages = self._input(SEARCH_PAGES)
        return run_weekly_discovery(
            self.store, pages, today, self.options.max_companies
        )

    def collect(self) -> str:
        """Insert the unseen wanted postings of saved board responses as jobs."""
        collected = run_collection(self.store, self._input(PAYLOADS), self._collector())
        return f"jobs added: {collected.jobs_added}"

    def collect_weeks(self) -> DataFrame:
        """Collect, week by week, the completed weeks that the store has not seen."""
        today = self.options.run_time.date()
        WeeklyCollection(
            self.store, self._input(PAYLOADS), self._collector(), today
        ).run()
        return get_completed_runs(self.store)

    def collect_listed(self) -> DataFrame:
        """Save the raw wanted postings of the boards in CSV lists."""
        lines = read_lines(self.spark, self.options.lists)
        return run_listed_collection(
            self.store, lines, self._input(PAYLOADS), self._collector()
        )

    def score(self) -> str:
        """Extract keywords for the unscored jobs and score them."""
        return f"jobs scored: {run_scoring(self.store, self.options.run_time).jobs_updated}"

    def full_run(self) -> DataFrame:
        """Check, discover, collect and score. The same --run-time resumes a stopped run."""
        inputs = self._input(SEARCH_PAGES), self._input(PAYLOADS), self._collector()
        return FullRun(
            self.store, *inputs, self.options.run_time, self.options.max_companies
        ).run()

    def match(self) -> DataFrame:
        """Give each résumé its best jobs."""
        return run_matching(self.store, self._input(RESUMES), self.options.matches)

    def alerts(self) -> DataFrame:
        """Collect, and tell each résumé which new jobs beat its saved matches."""
        inputs = self._input(PAYLOADS), self._collector(), self._input(RESUMES)
        return run_alerts(
            self.store, *inputs, self.options.run_time, self.options.matches
        )

    def get(self) -> DataFrame:
        """Show the row with an id; none if the id is unknown."""
        return filter_by_ids(
            self.store.read(TABLES_WITH_IDS[self.options.table]), self.options.id
        )

    def update(self) -> DataFrame:
        """Set columns of the row with an id, given as a JSON object."""
        table = TABLES_WITH_IDS[self.options.table]
        return editing.update(self.store, table, self.options.id, **self.options.values)

    def delete(self) -> str:
        """Delete the row with an id."""
        found = editing.delete(
            self.store, TABLES_WITH_IDS[self.options.table], self.options.id
        )
        return "deleted" if found else "not found"

    def edit_jobs(self) -> DataFrame:
        """Apply update and delete requests in time order, and answer each with its outcome."""
        return editing.edit_jobs(self.store, self._input(JOB_CHANGES))

    def apply_changes(self) -> str:
        """Apply update requests and then delete requests to the jobs."""
        changes = self._input(JOB_CHANGES)
        updated = editing.update_jobs(self.store, changes).jobs_matched
        deletes = changes.filter("change_kind = 'delete'").select("job_id")
        return f"jobs updated: {updated}, deleted: {editing.delete(self.store, JOBS, deletes)}"

    def sql(self) -> DataFrame:
        """Run SQL over the store; --set name=value binds :name."""
        parameters = dict(setting.partition("=")[::2] for setting in self.options.set)
        return administration.run_sql(self.store, self.options.text, parameters)

    def compact(self) -> str:
        """Rewrite a table as few sorted files, and list the folders that are no longer used."""
        tables = {table.name: table for table in self.store.snapshot().tables()}
        if self.options.table not in tables:
            raise MissingTablesError([self.options.table])
        administration.compact(self.store, tables[self.options.table])
        return "\n".join(self.store.unused_folders())

    def stream(self) -> str:
        """Process the files that landed since the stream last ran, or keep running with --every."""
        name, store = self.options.stream, self.store
        writers: dict[str, Callable[[DataFrame, Store], DataStreamWriter]] = {
            "collection": lambda rows, _: postings.collect_stream(
                rows, store, self._collector()
            ),
            "episodes": postings.episode_stream,
            "fetch-health": postings.health_stream,
            "discovery": companies.discovery_stream,
            "scoring": jobs.scoring_stream,
            "job-changes": jobs.change_stream,
        }
        landing = Landing(self.spark, STREAM_INPUTS[name], self.options.landing)
        writer = writers[name](landing.stream(self.options.files_per_batch), store)
        if self.options.every:
            writer.trigger(processingTime=self.options.every).start().awaitTermination()
        else:
            run_available_now(writer)
        return f"{name} is up to date"

    def _inputs(self) -> str:
        if not self.options.inputs:
            raise SystemExit("this command needs --inputs")
        return self.options.inputs

    def _input(self, table: Table) -> DataFrame:
        return read_for_parsing(self.spark, self._inputs(), table)

    def _collector(self) -> Collector:
        options = self.options
        roles = tuple(options.role or Criteria.roles)
        criteria = Criteria(options.country, options.job_type, roles)
        platforms = {
            platform.name: platform
            for platform in options.platform or STANDARD_PLATFORMS
        }
        return Collector.from_inputs(
            self.spark, self._inputs(), criteria, [*platforms.values()]
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable, filters: bool = False, timed: bool = False
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(method=method)
        command.add_argument("--store", required=True, help="root folder of the store")
        command.add_argument(
            "--inputs", help="folder with one <table>.parquet per input table"
        )
        command.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        if filters:
            command.add_argument("--country", default=Criteria.country)
            command.add_argument("--job-type", default=Criteria.job_type)
            command.add_argument(
                "--role", action="append", help="title phrase; may be repeated"
            )
            command.add_argument(
                "--platform",
                action="append",
                type=find_platform,
                help="a platform's name, or module:ATTRIBUTE for your own; may be repeated",
            )
        if timed:
            now = datetime.now(timezone.utc)
            command.add_argument("--run-time", type=datetime.fromisoformat, default=now)
        return command

    for method in (
        Commands.init,
        Commands.health,
        Commands.apply_changes,
        Commands.edit_jobs,
    ):
        add(method)
    for method in (Commands.discover, Commands.discover_weeks, Commands.full_run):
        command = add(method, filters=method is Commands.full_run, timed=True)
        command.add_argument(
            "--max-companies", type=int, default=MAX_COMPANIES_PER_SEARCH
        )
    add(Commands.collect, filters=True)
    add(Commands.collect_weeks, filters=True, timed=True)
    add(Commands.collect_listed, filters=True).add_argument(
        "lists", help="CSV file or folder"
    )
    add(Commands.score, timed=True)
    add(Commands.load, timed=True)
    for command in (
        add(Commands.match),
        add(Commands.alerts, filters=True, timed=True),
    ):
        command.add_argument("--matches", type=int, default=MATCHES_PER_RESUME)
    for method in (Commands.get, Commands.delete, Commands.update):
        command = add(method)
        command.add_argument("table", choices=TABLES_WITH_IDS)
        command.add_argument("id", type=int)
        if method is Commands.update:
            command.add_argument("values", type=json.loads)
    add(Commands.import_descriptions).add_argument(
        "tree", help="folder above the platforms"
    )
    add(Commands.compact).add_argument("table")
    sql = add(Commands.sql)
    sql.add_argument("text")
    sql.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    stream = add(Commands.stream, filters=True)
    stream.add_argument("stream", choices=STREAM_INPUTS)
    stream.add_argument("landing", help="folder in which Parquet files land")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--every", help="interval such as '5 minutes'")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format=LINE_FORMAT)
    logging.getLogger("jobloom").setLevel(logging.INFO)
    try:
        result = options.method(Commands(build_session(), options))
    except (MissingTablesError, ConstraintError) as refusal:
        raise SystemExit(str(refusal)) from refusal
    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
