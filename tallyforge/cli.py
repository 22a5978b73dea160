"""Command-line interface. Each subcommand is a function whose parameters define its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyforge.catalog import discover_queries
from tallyforge.functions.words import WordRule
from tallyforge.models.forest import Forest
from tallyforge.plans import publishing
from tallyforge.plans.articles import editors, fields, vocabulary
from tallyforge.plans.articles import loading as article_loading
from tallyforge.plans.articles.index import WordIndex
from tallyforge.plans.football import scorers
from tallyforge.plans.football.loading import (
    EventStore,
    find_invalid_events,
    quarantine_invalid_events,
)
from tallyforge.plans.power import datasets, weekend
from tallyforge.plans.power import loading as power_loading
from tallyforge.plans.power.readings import (
    POWER_COLUMNS,
    SENSOR_COLUMNS,
    build_labeled_examples,
)
from tallyforge.plans.sales import loading as sales_loading
from tallyforge.plans.sales import reports
from tallyforge.plans.sales.history import SalesHistory
from tallyforge.session import build_session
from tallyforge.sources.article_files import read_article_files, read_export_files
from tallyforge.sources.sales_csv import read_sales_lines
from tallyforge.sources.scratch import scratch_scope
from tallyforge.sources.tables import read_football_table, read_readings
from tallyforge.streaming import articles, football, power, sales
from tallyforge.streaming.job import StreamJob

Command = Callable[..., DataFrame]

_COMMANDS: list[Command] = []


def _command(function: Command) -> Command:
    _COMMANDS.append(function)
    return function


@_command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against the tables in a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"no query is called {name}; 'tallyforge list' shows them all")
    return queries[name](spark, data_dir)


@_command
def sales_report(
    spark: SparkSession,
    sales_files: str,
    first_year: int = reports.REPORT_YEARS.first,
    last_year: int = reports.REPORT_YEARS.last,
    region: str = reports.REPORT_REGION,
    console: str = reports.REPORT_CONSOLE,
) -> DataFrame:
    """Report yearly totals for the top-selling publisher in a region: jp, na, pal or other."""
    years = reports.Years(first_year, last_year)
    return reports.build_sales_report(spark, sales_files, years, region, console)


@_command
def scorers_report(
    spark: SparkSession,
    events: str,
    players: str,
    season: str | None = None,
    competition: str | None = None,
    places: int = scorers.REPORT_TOP_N,
) -> DataFrame:
    """Report a competition's top scorers; defaults to the Spanish and Italian leagues."""
    competitions = scorers.REPORT_COMPETITIONS if competition is None else [competition]
    return scorers.build_scorers_report(
        spark, events, players, season, competitions, places
    )


@_command
def words_report(
    spark: SparkSession,
    export_files: str,
    count: int = 10,
    whole_word_stop: bool = False,
) -> DataFrame:
    """Report the most frequent words in XML article exports."""
    rule = WordRule(whole_word_stop=whole_word_stop)
    return vocabulary.build_words_report(spark, export_files, count, rule)


@_command
def weekend_report(
    spark: SparkSession,
    readings: str,
    trees: int = Forest.trees,
    depth: int = Forest.depth,
    zone: str = "UTC",
    ignore_weather: bool = False,
) -> DataFrame:
    """Train and evaluate the weekend model; --ignore-weather keeps rows missing weather data."""
    required_columns = POWER_COLUMNS if ignore_weather else SENSOR_COLUMNS
    return weekend.weekend_report(
        spark, readings, Forest(trees, depth), required_columns, zone
    )


@_command
def publish(
    spark: SparkSession,
    sales_files: str,
    events: str,
    players: str,
    export_files: str,
    readings: str,
    reports_dir: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Write the four reports, skipping any that a previous run completed."""
    inputs = publishing.ReportInputs(
        sales_files, events, players, export_files, readings
    )
    return publishing.publish_reports(spark, inputs, reports_dir, stop_after)


@_command
def load_sales(spark: SparkSession, sales_files: str, table: str) -> DataFrame:
    """Overwrite a sales table with the contents of delimited files."""
    return sales_loading.load_sales(spark, sales_files, table)


@_command
def screen_sales(
    spark: SparkSession, sales_files: str, table: str, quarantine: str
) -> DataFrame:
    """Overwrite a sales table with the valid lines of delimited files and quarantine the rest."""
    return sales_loading.load_valid_lines(
        read_sales_lines(spark, sales_files), table, quarantine
    )


@_command
def merge_sales(spark: SparkSession, sales_files: str, table: str) -> DataFrame:
    """Upsert delimited files into a sales table; paths that sort later take precedence."""
    return sales_loading.merge_into_catalogue(
        read_sales_lines(spark, sales_files), table
    )


@_command
def record_sales(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """Load a Parquet table of raw sales lines into the per-game version history."""
    history = SalesHistory(spark, table)
    history.load(spark.read.parquet(lines))
    return history.versions()


@_command
def check_events(
    spark: SparkSession,
    events: str,
    players: str,
    kinds: str,
    tags: str,
    quarantine: str,
) -> DataFrame:
    """Quarantine invalid events and count the violations of each validation rule."""
    tables = (
        read_football_table(spark, path) for path in (events, players, kinds, tags)
    )
    return quarantine_invalid_events(find_invalid_events(*tables), quarantine)


@_command
def load_events(
    spark: SparkSession, events: str, table: str, season: str | None = None
) -> DataFrame:
    """Overwrite the entire event store or a single season."""
    store = EventStore(spark, table)
    events_df = read_football_table(spark, events)
    if season is None:
        store.load(events_df)
    else:
        store.load_season(events_df, season)
    return store.summary()


@_command
def audit_exports(spark: SparkSession, exports: str, quarantine: str) -> DataFrame:
    """Validate a Parquet table of XML exports and quarantine the malformed ones."""
    return article_loading.audit_exports(spark.read.parquet(exports), quarantine)


@_command
def load_articles(spark: SparkSession, export_files: str, table: str) -> DataFrame:
    """Overwrite a flattened article table with the pages from XML exports."""
    return article_loading.load_articles(spark, export_files, table)


@_command
def profile_exports(spark: SparkSession, export_files: str) -> DataFrame:
    """Profile the page fields in XML files, reporting their types and fill rates."""
    return fields.profile_fields(read_export_files(spark, export_files)).orderBy("path")


@_command
def load_editors(
    spark: SparkSession, export_files: str, profile: str, table: str
) -> DataFrame:
    """Load XML pages into a table with an inferred schema and report editor totals."""
    pages_df = editors.load_with_inferred_schema(spark, export_files, profile, table)
    return editors.editor_totals(pages_df)


@_command
def store_pages(spark: SparkSession, pages: str, table: str) -> DataFrame:
    """Initialize a table of latest revisions from a Parquet table of pages."""
    return article_loading.store_pages(spark.read.parquet(pages), table)


@_command
def merge_articles(spark: SparkSession, export_files: str, table: str) -> DataFrame:
    """Upsert XML exports into a table of latest revisions."""
    return article_loading.merge_revisions(
        read_article_files(spark, export_files), table
    )


@_command
def index_words(spark: SparkSession, pages: str, table: str) -> DataFrame:
    """Build a word index from a Parquet table of pages."""
    index = WordIndex(spark, table)
    index.build(spark.read.parquet(pages))
    return index.read()


@_command
def find_word(spark: SparkSession, table: str, word: str) -> DataFrame:
    """Look up a word in a word index."""
    return WordIndex(spark, table).look_up(word)


@_command
def load_readings(spark: SparkSession, table: str, deliveries: list[str]) -> DataFrame:
    """Overwrite a readings table with Parquet inputs, whose timestamps may be timezone-naive."""
    return power_loading.compute_daily_coverage(
        power_loading.load_readings(spark, deliveries, table)
    )


@_command
def sample_readings(spark: SparkSession, readings: str, table: str) -> DataFrame:
    """Write a deterministic 10 percent sample of the complete readings for experiments."""
    return datasets.store_trial_sample(read_readings(spark, readings), table)


@_command
def train_weekend(spark: SparkSession, readings: str, model: str) -> DataFrame:
    """Tune the weekend random forest's size with cross-validation and save the best model."""
    return weekend.tune(read_readings(spark, readings), model)


@_command
def score_weekend(spark: SparkSession, readings: str, model: str) -> DataFrame:
    """Score every complete reading with a saved weekend model."""
    examples_df = build_labeled_examples(read_readings(spark, readings))
    return weekend.predict_weekend(PipelineModel.load(model), examples_df)


@_command
def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    table: str,
    every: str | None = None,
    players: str | None = None,
    model: str | None = None,
    trained_until: str | None = None,
) -> DataFrame:
    """Stream incoming files into a table; without --every, process the available files and stop."""

    def require_option(value: str | None, option: str) -> str:
        if value is None:
            raise SystemExit(f"{job} needs {option}")
        return value

    def build_scoring_job() -> StreamJob:
        cutoff = datetime.fromisoformat(
            require_option(trained_until, "--trained-until")
        )
        cutoff = cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        return power.weekend_scoring(require_option(model, "--model"), cutoff)

    factories = {
        "sales-totals": sales.sales_totals,
        "scorer-counts": lambda: football.build_scorer_counts_job(
            require_option(players, "--players")
        ),
        "scoreboard": football.scoreboard,
        "word-counts": articles.word_counts,
        "hourly-power": power.hourly_power,
        "charging-sessions": power.charging_sessions,
        "weekend-scoring": build_scoring_job,
    }
    if job not in factories:
        raise SystemExit(
            f"no stream is called {job}; choose from {', '.join(factories)}"
        )
    stream_job = factories[job]()
    stream_job.start(spark, inbox, table, every).awaitTermination()
    return stream_job.read(spark, table)


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add a command's required parameters as positional arguments and the rest as options."""
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(
                name, nargs="+" if parameter.annotation == list[str] else None
            )
        elif default is False:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(option, type=arg_type, default=default)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.set_defaults(command=command)


def add_commands(subparsers, commands: Sequence[Command]) -> None:
    """Register functions as argparse subcommands."""
    for command in commands:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )


def run_command(
    command: Command, master: str | None, output: str | None, show: int, **kwargs
) -> None:
    """Run a command, write or print its result, and clean up its scratch directories."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    spark = build_session(master)
    with scratch_scope(spark):
        result_df = command(spark, **kwargs)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(show, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="tallyforge")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    add_commands(subparsers, _COMMANDS)
    args = parser.parse_args(argv)
    if args.command:
        run_command(**vars(args))
        return
    for name, function in discover_queries().items():
        print(f"{name:34}{function.__doc__}")
