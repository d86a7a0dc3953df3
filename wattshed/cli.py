"""Command-line interface with one subcommand per job, reading input tables into a warehouse."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from wattshed.jobs import (
    dimension,
    incremental,
    maintenance,
    monthly,
    refresh,
    replay,
    revisions,
)
from wattshed.jobs.extract import EmptyExtractError, UnusableResponseError
from wattshed.jobs.fetching import fetch_increment
from wattshed.jobs.publication import NotPublishedError, publish_repaired
from wattshed.jobs.reporting import rebuild_reports
from wattshed.learning.forecasts import forecast_renewables, predict_retirements
from wattshed.plans.models import ENRICHED_TABLE, MODELS, enrich, rebuild_models
from wattshed.plans.observations import build_monthly_observations
from wattshed.quality.fetches import compute_fetch_completeness, summarize_page_attempts
from wattshed.quality.gate import publish_if_valid, read_enriched_rules
from wattshed.schemas import (
    ACCEPTED_CODES_TABLE,
    ACCEPTED_REGIONS_TABLE,
    MAPPING_TABLE,
    PAGES_TABLE,
    RESPONSES_TABLE,
    REVISIONS_TABLE,
    SEED_FILES_TABLE,
)
from wattshed.session import build_session
from wattshed.sinks.facts import get_fact_table
from wattshed.sinks.run_log import RunLog
from wattshed.sinks.warehouse import DEFAULT_NAMESPACE, Warehouse
from wattshed.sources.inputs import (
    register_inputs,
    read_input,
    read_stored_or_input,
    stream_input,
)
from wattshed.sources.paged import (
    DEFAULT_PAGE_SIZE,
    SORT_NEWEST_FIRST,
    HttpRequest,
    LiveTransport,
    land_responses,
)
from wattshed.sources.seed_csv import read_seed_files
from wattshed.streaming.loading import load_stream
from wattshed.streaming.monitors import monitor_fetch_failures, monitor_month_readiness
from wattshed.streaming.revisions import (
    upsert_current_figures,
    update_regional_totals,
    monitor_restatements,
)
from wattshed.streaming.validation import Lookups, route_revisions

logger = logging.getLogger(__name__)


class CommandFailedError(RuntimeError):
    """Raised when a command runs to completion but its result is unsuccessful."""


class Commands:
    """CLI subcommands. Each public method is a command, and its docstring is the help text."""

    def __init__(self, warehouse: Warehouse, options: argparse.Namespace):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._options = options
        self._data_dir = options.input

    def monthly(self) -> None:
        """Load new records, rebuild and test the enriched model, and write notifications."""
        options = self._options
        monthly.run_monthly(
            self._data_dir, self._warehouse, options.run_date, strict=options.strict
        )

    def fetch(self) -> None:
        """Fetch all pages from the source and write the responses to the input landing zone."""
        responses = self._transport(HttpRequest(self._options.url)).attempts()
        land_responses(responses, self._data_dir)
        audit = compute_fetch_completeness(summarize_page_attempts(responses)).first()
        if not audit.is_complete:
            raise CommandFailedError(
                f"The fetch has landed but is incomplete: {audit.asDict()}"
            )

    def fetch_new(self) -> None:
        """Fetch and land pages, newest month first, stopping at the cursor."""
        cursor = RunLog(self._loaded_warehouse()).cursor(self._options.run_date)
        transport = self._transport(HttpRequest(self._options.url, SORT_NEWEST_FIRST))
        pages = fetch_increment(transport, cursor.date, self._data_dir)
        if failed_count := pages.filter("response_id IS NULL").count():
            raise CommandFailedError(
                f"The fetch has landed, but {failed_count} pages never succeeded."
            )

    def load(self) -> None:
        """Append records dated after the cursor, then advance the cursor."""
        incremental.load_increment(
            self._loaded_warehouse(),
            self._input(RESPONSES_TABLE),
            self._options.run_date,
            strict=self._options.strict,
        )

    def load_missed(self) -> None:
        """Append late-arriving records dated on or before the cursor."""
        responses = self._input(RESPONSES_TABLE)
        incremental.load_late_records(
            self._loaded_warehouse(), responses, self._options.run_date
        )

    def replay(self) -> None:
        """Replay one incremental load per landing date into a dedicated warehouse."""
        replay.replay_schedule(self._warehouse, self._input(RESPONSES_TABLE))

    def backfill(self) -> None:
        """Overwrite the fact table with all landed records, using its fixed schema."""
        refresh.replace_facts(
            self._warehouse, self._input(RESPONSES_TABLE), strict=self._options.strict
        )

    def refresh(self) -> None:
        """Backfill, then rebuild the models."""
        self.backfill()
        self.models()

    def refresh_raw(self) -> None:
        """Overwrite the raw table with all landed records, using an inferred schema."""
        responses = self._input(RESPONSES_TABLE)
        refresh.replace_raw_table(
            self._warehouse, responses, strict=self._options.strict
        )

    def merge(self) -> None:
        """Merge the revision feed into the fact table."""
        revisions.merge_revisions(
            self._loaded_warehouse(), self._input(REVISIONS_TABLE)
        )

    def repair(self) -> None:
        """Deduplicate the fact table by code and date, and quarantine the removed rows."""
        maintenance.repair_facts(self._warehouse, self._facts())

    def scrape(self) -> None:
        """Scrape the municipality lists from the web pages into a seed CSV."""
        dimension.scrape_seed(
            self._warehouse,
            self._input(PAGES_TABLE),
            self._input(ACCEPTED_REGIONS_TABLE),
        )

    def seed(self) -> None:
        """Overwrite the mapping table from the seed files."""
        dimension.load_seed(self._warehouse, self._seed_files())

    def merge_seed(self) -> None:
        """Upsert the seed files into the mapping table."""
        dimension.bootstrap_mapping(self._warehouse, self._data_dir)
        dimension.merge_seed(self._warehouse, self._seed_files())

    def models(self) -> None:
        """Rebuild all or selected models without running data tests."""
        get_fact_table(self._loaded_warehouse()).register()
        if (mapping := self._warehouse.table(MAPPING_TABLE)).exists():
            mapping.register()
        else:
            register_inputs(self._warehouse, self._data_dir, MAPPING_TABLE)
        rebuild_models(self._warehouse, self._options.select)

    def test(self) -> None:
        """Rebuild the enriched model, and publish it if it passes the data tests."""
        enriched = enrich(self._facts(), self._mapping())
        rules = read_enriched_rules(self._spark, self._data_dir)
        result = publish_if_valid(self._warehouse, ENRICHED_TABLE, enriched, rules)
        result.report.show(len(rules), truncate=False)
        if result.rules_failed:
            raise CommandFailedError(
                f"{result.rules_failed} of {len(rules)} data tests failed."
            )

    def publish(self) -> None:
        """Merge revisions and seeds, repair the facts, and publish rows that pass validation."""
        publish_repaired(self._loaded_warehouse(), self._data_dir)

    def reports(self) -> None:
        """Rebuild the dashboard, trend and transition tables from the fact table."""
        table_names = rebuild_reports(self._warehouse, self._facts(), self._mapping())
        logger.info("Rebuilt %s", ", ".join(table_names))

    def forecast(self) -> None:
        """Forecast renewable capacity and thermal retirements a year ahead of the origin."""
        observations = build_monthly_observations(self._facts())
        origin = self._options.origin
        forecast_renewables(self._warehouse, observations, origin)
        predict_retirements(self._warehouse, observations, origin)

    def stream_load(self) -> None:
        """Stream newly landed responses into the fact table."""
        load_stream(
            self._loaded_warehouse(),
            self._stream(RESPONSES_TABLE),
            self._options.run_date,
        )

    def stream_monitors(self) -> None:
        """Update the fetch failure alerts and the readiness status of each month."""
        monitor_fetch_failures(self._warehouse, self._stream(RESPONSES_TABLE))
        monitor_month_readiness(
            self._warehouse,
            self._stream(RESPONSES_TABLE),
            self._input(ACCEPTED_CODES_TABLE),
        )

    def stream_revisions(self) -> None:
        """Update the tables derived from the revision feed."""
        warehouse = self._warehouse
        feed = self._stream(REVISIONS_TABLE)
        mapping = self._mapping()
        lookups = Lookups(
            mapping,
            self._input(ACCEPTED_CODES_TABLE),
            self._input(ACCEPTED_REGIONS_TABLE),
        )
        route_revisions(warehouse, feed, lookups)
        upsert_current_figures(warehouse, feed)
        update_regional_totals(warehouse, self._facts(), mapping, feed)
        monitor_restatements(warehouse, feed)

    def query(self) -> None:
        """Run a predefined query on the input tables and save the result under the query's name."""
        query_fn = pkgutil.resolve_name(f"wattshed.{self._options.name}")
        self._warehouse.store(query_fn.__name__, query_fn(self._spark, self._data_dir))

    def _input(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def _transport(self, request: HttpRequest) -> LiveTransport:
        return LiveTransport(
            self._spark, request, self._options.fetch_id, self._options.page_size
        )

    def _seed_files(self) -> DataFrame:
        csv_path = self._options.csv
        return (
            read_seed_files(self._spark, csv_path)
            if csv_path
            else self._input(SEED_FILES_TABLE)
        )

    def _stream(self, name: str) -> DataFrame:
        return stream_input(
            self._spark, self._data_dir, name, self._options.files_per_batch
        )

    def _loaded_warehouse(self) -> Warehouse:
        incremental.bootstrap_load_state(self._warehouse, self._data_dir)
        return self._warehouse

    def _facts(self) -> DataFrame:
        return get_fact_table(self._loaded_warehouse()).read()

    def _mapping(self) -> DataFrame:
        return read_stored_or_input(self._warehouse, self._data_dir, MAPPING_TABLE)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--input", required=True, help="folder of input tables")
    common_parser.add_argument(
        "--output", required=True, help="folder of the warehouse"
    )
    common_parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="its name in the catalog"
    )
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="yyyy-mm-dd; today by default",
    )
    common_parser.add_argument(
        "--strict", action="store_true", help="fail on unusable responses"
    )
    common_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )

    parser = argparse.ArgumentParser(prog="wattshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    command_parsers = {}
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), parents=[common_parser], help=method.__doc__
            )
            subparser.set_defaults(command=method)
            command_parsers[name] = subparser
    for fetch_parser in (command_parsers["fetch"], command_parsers["fetch_new"]):
        fetch_parser.add_argument(
            "--url", required=True, help="address of the paged source"
        )
        fetch_parser.add_argument(
            "--fetch-id", type=int, required=True, help="a new, greater id"
        )
        fetch_parser.add_argument(
            "--page-size", type=int, default=DEFAULT_PAGE_SIZE, help="in records"
        )
    command_parsers["forecast"].add_argument(
        "--origin",
        type=date.fromisoformat,
        required=True,
        help="a day in the last month to use",
    )
    command_parsers["query"].add_argument(
        "name", help="such as plans.transition.transition_ranking"
    )
    for name in ("seed", "merge_seed"):
        command_parsers[name].add_argument(
            "--csv", help="a CSV file or folder to use instead"
        )
    for name in ("models", "refresh"):
        command_parsers[name].add_argument(
            "--select", nargs="+", choices=MODELS, default=list(MODELS)
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the fetch, the extract or a data test failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.output, options.namespace)
    try:
        options.command(Commands(warehouse, options))
    except (
        CommandFailedError,
        EmptyExtractError,
        NotPublishedError,
        UnusableResponseError,
        monthly.DataTestsFailedError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
