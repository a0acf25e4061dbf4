"""Command-line interface with one subcommand per scheduled or manual job."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from curricle.jobs import detail, ingest, reporting, restatement
from curricle.jobs.backfill import backfill_nightly
from curricle.jobs.crawl import Crawler, Paths
from curricle.queries import discover_queries, defaults
from curricle.session import build_session
from curricle.sources.database import Database
from curricle.sources.fetch import Client
from curricle.sources.landing import Landing
from curricle.sources.services import HttpTransport, Service
from curricle.streaming import disciplines, health, study_plans
from curricle.streaming.follower import Follower
from curricle.warehouse import Warehouse, tables

_STREAMS = {
    "plan-changes": study_plans.follow_plan_changes,
    "plan-kpis": study_plans.follow_plan_kpis,
    "unit-disciplines": disciplines.follow_unit_disciplines,
    "current-disciplines": disciplines.follow_current_disciplines,
    "fetch-health": health.follow_fetch_health,
}

_OPTIONS = {
    "--landing": {"required": True, "help": "the folder with the landed feeds"},
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--loaded-from": {
        "type": date.fromisoformat,
        "help": "read only rows that arrived on or after this day",
    },
    "--academic-year": {"required": True, "help": "written like 2022/2023"},
    "--intake-year": {"type": int, "required": True},
    "--link-prefix": {
        "required": True,
        "help": "what precedes a discipline's id in the link to it",
    },
    "--bachelors-after": {
        "type": int,
        "default": defaults.LAST_GRADUATED_BACHELORS,
        "metavar": "INTAKE",
    },
    "--masters-after": {
        "type": int,
        "default": defaults.LAST_GRADUATED_MASTERS,
        "metavar": "INTAKE",
    },
    "--replay-days": {
        "action": "store_true",
        "help": "promote as if there had been a run every day",
    },
    "--registry-id": {"type": int, "help": "reload just this plan"},
    "--config": {
        "type": Path,
        "required": True,
        "help": "a JSON file, described in the README",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it the stream ends when it has caught up"
    },
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
    "stream": {"choices": _STREAMS},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curricle").setLevel(logging.INFO)
    args.run(_Run(build_session(), args))


class _Run:
    """Subcommand handlers. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.given = spark, args

    @property
    def landing(self) -> Landing:
        return Landing(
            self.spark, self.given.landing, getattr(self.given, "loaded_from", None)
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.given.warehouse)

    def crawl(self) -> None:
        """Poll the live services and write their responses to the landing zone."""
        config = json.loads(self.given.config.read_text(encoding="utf-8"))
        clients = [
            self._client(name, config.pop(name)) for name in ("curriculum", "registry")
        ]
        Crawler(self.landing, *clients, Paths(**config.pop("paths")), **config).run()

    def ingest(self) -> None:
        """Stage the plan listing, the units, the plan details and the markup."""
        ingest.run_ingestion(self.landing, self.warehouse)
        ingest.summarize_ingestion(self.warehouse).show(truncate=False)

    def stage_registry(self) -> None:
        """Stage the registry's plan descriptions and full records."""
        loader = ingest.Loads(self.landing, self.warehouse)
        loader.plan_descriptions(self.given.registry_id)
        if self.given.registry_id is None:
            loader.plan_blocks()
        else:
            loader.replace_plan_blocks(self.given.registry_id)

    def stage_year(self) -> None:
        """Stage every discipline document seen in the plans for an academic year."""
        ingest.Loads(self.landing, self.warehouse).programs_by_year(
            self.given.academic_year
        )

    def detail(self) -> None:
        """Rebuild the five dimensions and extend the plan and discipline histories."""
        detail.run_detail(self.warehouse, replay_days=self.given.replay_days)

    def mart_inputs(self) -> None:
        """Stage the additional feeds and rebuild the dimension and bridge tables used by the marts."""
        ingest.run_mart_feeds(self.landing, self.warehouse, self.given.academic_year)
        detail.run_mart_inputs(self.warehouse)

    def marts(self) -> None:
        """Refresh the four marts."""
        args = self.given
        reporting.refresh_marts(
            self.warehouse, args.academic_year, args.bachelors_after, args.masters_after
        )

    def reports(self) -> None:
        """Refresh the KPIs, their trends and breakdowns, and the study office's reports."""
        reporting.refresh_reports(
            self.landing, self.warehouse, self.given.intake_year, self.given.link_prefix
        )

    def dashboard(self) -> None:
        """Run the pipeline end to end, from plan polls to the four dashboard KPIs."""
        reporting.run_dashboard(
            self.landing, self.warehouse, self.given.intake_year, daily=True
        )
        self.warehouse.read(tables.DASHBOARD).show(truncate=False)

    def publish(self) -> None:
        """Copy the marts and reports to the dashboard's SQL database."""
        config = json.loads(self.given.config.read_text(encoding="utf-8"))
        database = Database(self.spark, properties=_pop_credentials(config), **config)
        for table in (*tables.MARTS, *tables.REPORTS):
            if self.warehouse.version(table):
                reporting.publish(self.warehouse, table, database)

    def backfill(self) -> None:
        """Backfill late-arriving polls into the three staging history tables."""
        backfill_nightly(self.landing, self.warehouse).show(truncate=False)

    def restate(self) -> None:
        """Restate the daily KPIs with late-arriving polls and show those that changed."""
        diff_df = restatement.restate(
            self.landing, self.warehouse, self.given.intake_year
        )
        diff_df.where(diff_df.change != restatement.SAME).orderBy("day", "kpi").show(
            truncate=False
        )

    def stream(self) -> None:
        """Keep a live table up to date as polls land."""
        runner = Follower(
            self.landing,
            self.warehouse,
            self.given.files_per_batch,
            self.given.interval,
        )
        _STREAMS[self.given.stream](runner).awaitTermination()

    def query(self) -> None:
        """Run a predefined query directly against the landing zone."""
        result = discover_queries()[self.given.query](self.spark, self.given.landing)
        if self.given.output:
            result.write.parquet(self.given.output)
        else:
            result.show()

    def _client(self, name: str, config: dict) -> Client:
        max_in_flight = config.pop("max_in_flight")
        transport = HttpTransport(credentials=_pop_credentials(config), **config)
        return Client(
            Service(transport), f"{self.given.landing}/replies/{name}", max_in_flight
        )


_COMMANDS: dict[Callable, tuple[str, ...]] = {
    _Run.crawl: ("--landing", "--config"),
    _Run.ingest: ("--landing", "--warehouse", "--loaded-from"),
    _Run.stage_registry: ("--landing", "--warehouse", "--loaded-from", "--registry-id"),
    _Run.stage_year: ("--landing", "--warehouse", "--loaded-from", "--academic-year"),
    _Run.detail: ("--warehouse", "--replay-days"),
    _Run.mart_inputs: ("--landing", "--warehouse", "--academic-year"),
    _Run.marts: (
        "--warehouse",
        "--academic-year",
        "--bachelors-after",
        "--masters-after",
    ),
    _Run.reports: ("--landing", "--warehouse", "--intake-year", "--link-prefix"),
    _Run.dashboard: ("--landing", "--warehouse", "--loaded-from", "--intake-year"),
    _Run.publish: ("--warehouse", "--config"),
    _Run.backfill: ("--landing", "--warehouse"),
    _Run.restate: ("--landing", "--warehouse", "--intake-year"),
    _Run.stream: (
        "stream",
        "--landing",
        "--warehouse",
        "--interval",
        "--files-per-batch",
    ),
    _Run.query: ("query", "--landing", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curricle", description="A curriculum warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        if handler is _Run.query:
            subparser.formatter_class, subparser.epilog = (
                argparse.RawDescriptionHelpFormatter,
                _describe_queries(),
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _describe_queries() -> str:
    summaries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return "\n".join(["queries:", *summaries])


def _pop_credentials(config: dict) -> dict[str, str]:
    """Pop `credentials_from_env` from the config and resolve each credential from its environment variable."""
    return {
        field: os.environ[env_var]
        for field, env_var in config.pop("credentials_from_env", {}).items()
    }
