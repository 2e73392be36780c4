"""Command-line interface with one subcommand per job. A mart is a folder containing raw, staging, warehouse and runs."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.selectors import BOARD_LAYOUT, Layout
from jobmart.functions.times import today
from jobmart.operators.paging import DEFAULT_PAGE_LIMIT
from jobmart.operators.selector_learning import propose_selectors
from jobmart.operators.star_rows import LoadRules
from jobmart.plans import (
    dimensions,
    exchange,
    loading,
    publishing,
    redesign,
    reporting,
    retention,
    runs,
    scraping,
    validation,
)
from jobmart.plans.staging import stage_raw_files
from jobmart.schemas import TABLES
from jobmart.session import create_session
from jobmart.sources.keyword_store import KeywordStore, raw_store
from jobmart.sources.raw_files import read_raw_files
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import read_parquet, save_report
from jobmart.sources.topic import FolderTopic, KafkaTopic, Topic
from jobmart.streaming import consumer, facts, monitors

Arguments = argparse.Namespace

CLI_OPTIONS = {
    "--mart": {"required": True, "help": "folder of the mart"},
    "--pages": {"required": True, "help": "Parquet table of fetched search pages"},
    "--files": {
        "required": True,
        "help": "a JSON file, a folder of them, or a Parquet archive of them",
    },
    "--output": {"required": True, "help": "folder for what the job writes"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in for the topic",
    },
    "--via": {
        "help": "topic to pass the postings through; without it, or if it is unreachable, they go directly"
    },
    "--warehouse": {"help": "folder of the warehouse (default: <mart>/warehouse)"},
    "--database": {
        "help": "catalog database in which SQL clients find what the job writes"
    },
    "--run-id": {
        "help": "marks what the run writes; give the same one to retry (default: manual_<time>)"
    },
    "--layout": {
        "help": "layout file to read the pages with (default: the board's usual selectors)"
    },
    "--new-pages": {
        "required": True,
        "help": "Parquet table of pages of redesigned front ends",
    },
    "--layouts": {"required": True, "help": "a layout file, or a folder of them"},
    "--page-limit": {"type": int, "help": "pages to take from each search"},
    "--batch-size": {
        "type": int,
        "help": "most Kafka messages, or files of a folder topic, in one batch",
    },
    "--max": {"type": int, "help": "stop after this many messages"},
    "--load-date": {
        "type": date.fromisoformat,
        "help": "date for postings without a valid scrape time",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC day of loads to keep",
    },
    "--store": {"choices": ("raw", "staging"), "required": True},
    "--data-dir": {
        "required": True,
        "help": "folder of <table>.parquet tables, such as a mart's warehouse",
    },
    "--save": {"help": "new folder to write the whole result to"},
    "name": {
        "help": "module and function in jobmart.queries, such as dashboard.top_skills"
    },
    "subject": {"choices": ("progress", "daily-scrapes", "skill-demand")},
}


def daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load fetched pages into the warehouse via the quality gate, the topic and staging."""
    mart = _get_mart(spark, args)
    run_id = args.run_id or loading.manual_run_id()
    topic = _get_topic(spark, args)
    page_limit = args.page_limit or runs.DAILY_PAGE_LIMIT
    runs.run_daily_pipeline(
        _read_result_pages(spark, args),
        mart,
        run_id,
        page_limit,
        topic,
        _build_load_rules(args),
        _resolve_layout(spark, args),
    )
    summaries = mart.summaries()
    return summaries.filter(summaries.run_id == run_id)


def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill runs from their raw files."""
    return runs.backfill_runs(
        read_raw_files(spark, args.files),
        _get_mart(spark, args),
        _build_load_rules(args),
    ).orderBy("run_date")


def scrape(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract job cards from fetched pages and merge them into the raw store."""
    page_limit = args.page_limit or DEFAULT_PAGE_LIMIT
    layout = _resolve_layout(spark, args)
    return scraping.scrape_to_raw_store(
        _read_result_pages(spark, args),
        _get_mart(spark, args).raw_dir,
        page_limit,
        layout,
    ).counters


def propose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer selectors for redesigned pages from pages that still parse, and write them as layout files."""
    proposals = materialize(
        propose_selectors(
            _read_redesigned_pages(spark, args), _read_result_pages(spark, args)
        )
    )
    redesign.write_layouts(proposals, args.output)
    return proposals.orderBy("front_end", "field")


def recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract postings from redesigned pages using each front end's layout file."""
    layouts = redesign.read_layouts(spark, args.layouts)
    return redesign.extract_by_front_end(
        _read_redesigned_pages(spark, args), layouts, args.output
    )


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a data quality report for raw files."""
    return validation.validate_raw_files(spark, args.files, args.output)


def gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the quality gate on raw files, and exit with status 1 if a run fails or no files are found."""
    gate_result = validation.run_file_quality_gate(spark, args.files, args.output)
    gate_result.enforce()
    return gate_result.verdicts


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish postings from raw files to the topic."""
    publishing.publish_raw_files(
        spark, args.files, _get_topic(spark, args), args.output, args.run_id
    )


def consume(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Consume and clean the topic's unread messages, and write them to the staging store."""
    mart = _get_mart(spark, args)
    topic = _get_topic(spark, args)
    staging_consumer = consumer.StagingConsumer(
        topic, mart.staging, mart.consumer_dir(topic)
    )
    staging_consumer.consume(args.max)
    return (
        None
        if args.max is None
        else staging_consumer.last_session().orderBy("message_no")
    )


def stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean raw files and write them directly to the staging store, bypassing the topic."""
    return stage_raw_files(args.files, _get_mart(spark, args).staging).counters


def init(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse's tables, standard labels and views if they do not exist."""
    dimensions.init_warehouse(_get_mart(spark, args).warehouse)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the staging store into the warehouse."""
    mart = _get_mart(spark, args)
    return loading.load_staging_folder(
        mart.warehouse, mart.staging.folder, args.run_id, _build_load_rules(args)
    ).counters()


def stream_load(spark: SparkSession, args: Arguments) -> None:
    """Load the topic's unread messages directly into the warehouse."""
    mart = _get_mart(spark, args)
    topic = _get_topic(spark, args)
    facts.load_facts(
        topic,
        mart.warehouse,
        mart.consumer_dir(topic, "facts"),
        _build_load_rules(args),
    )


def track(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a running aggregate with the topic's new messages."""
    trackers = {
        "progress": monitors.track_progress,
        "daily-scrapes": monitors.track_daily_scrapes,
        "skill-demand": monitors.track_skill_demand,
    }
    return trackers[args.subject](_get_topic(spark, args), args.output)


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the quality gate on raw files that have landed since the last call and show each run's result."""
    return monitors.monitor_raw_files(spark, args.files, args.output)


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the dashboard tables to a database (default: "dashboard") and export the flat postings table."""
    warehouse = _get_mart(spark, args).warehouse
    reporting.export_flat_postings(warehouse, args.output)
    return reporting.refresh_dashboard(
        warehouse, args.output, args.database or "dashboard"
    )


def purge(spark: SparkSession, args: Arguments) -> None:
    """Purge old postings from the warehouse, and print the folders whose files are now safe to delete."""
    cutoff = datetime.combine(args.before, time(), timezone.utc)
    print(
        *retention.purge_old_postings(_get_mart(spark, args).warehouse, cutoff),
        sep="\n",
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a store into a single version, and list the files that are now safe to delete."""
    return save_report(
        _get_keyword_store(spark, args).compact(), f"{args.output}/obsolete_files"
    )


def export_json(spark: SparkSession, args: Arguments) -> None:
    """Export a store as JSON files."""
    exchange.export_json_files(_get_keyword_store(spark, args), args.output)


def import_json(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge JSON files of raw or cleaned postings into the matching store."""
    return exchange.import_json_files(
        _get_keyword_store(spark, args), args.files
    ).counters


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined query."""
    result = pkgutil.resolve_name(f"jobmart.queries.{args.name}")(spark, args.data_dir)
    return result.write.parquet(args.save) if args.save else result


COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    daily: "--pages --mart --via --page-limit --layout --run-id --warehouse --database --load-date",
    catch_up: "--files --mart --warehouse --database --load-date",
    scrape: "--pages --mart --page-limit --layout",
    propose: "--new-pages --pages --output",
    recover: "--new-pages --layouts --output",
    validate: "--files --output",
    gate: "--files --output",
    publish: "--files --topic --output --run-id",
    consume: "--topic --batch-size --mart --max",
    stage: "--files --mart",
    init: "--mart --warehouse --database",
    load: "--mart --run-id --warehouse --database --load-date",
    stream_load: "--topic --batch-size --mart --warehouse --database --load-date",
    track: "subject --topic --batch-size --output",
    watch: "--files --output",
    refresh: "--mart --output --warehouse --database",
    purge: "--mart --before --warehouse --database",
    compact: "--mart --store --output",
    export_json: "--mart --store --output",
    import_json: "--files --mart --store",
    query: "name --data-dir --save",
}


def _get_mart(spark: SparkSession, args: Arguments) -> runs.Mart:
    return runs.Mart.under(spark, args.mart, args.database, args.warehouse)


def _get_keyword_store(spark: SparkSession, args: Arguments) -> KeywordStore:
    mart = _get_mart(spark, args)
    return raw_store(spark, mart.raw_dir) if args.store == "raw" else mart.staging


def _read_result_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.pages, TABLES["result_pages"])


def _read_redesigned_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.new_pages, TABLES["redesigned_pages"])


def _resolve_layout(spark: SparkSession, args: Arguments) -> Layout:
    (layout,) = (
        redesign.read_layouts(spark, args.layout).values()
        if args.layout
        else [BOARD_LAYOUT]
    )
    return layout


def _build_load_rules(args: Arguments) -> LoadRules:
    return LoadRules(load_date=args.load_date or today())


def _get_topic(spark: SparkSession, args: Arguments) -> Topic | None:
    address = args.topic or args.via
    batch_size = args.batch_size
    if not address:
        return None
    if address.startswith("kafka://"):
        return KafkaTopic(
            spark,
            *address.removeprefix("kafka://").split("/", 1),
            max_messages_per_batch=batch_size,
        )
    return FolderTopic(spark, address, max_files_per_batch=batch_size)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its report and return the exit status."""
    parser = argparse.ArgumentParser(prog="jobmart", description=__doc__)
    parser.set_defaults(
        topic=None, via=None, batch_size=None, warehouse=None, database=None
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        report = args.command(spark or create_session(), args)
    except (validation.GateFailure, FileNotFoundError) as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1
    if report is not None:
        report.show(truncate=False)
    return 0
