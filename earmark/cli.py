"""The command line: load feedback into a table and publish reports from it."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from earmark import schema
from earmark.labelling.backends import (
    ChatBackend,
    HttpChat,
    LoggingBackend,
    ReplayBackend,
)
from earmark.labelling.extraction import Labeller
from earmark.plans import corrections, erasure, ingest, publish, scheduled, upkeep
from earmark.reports.issues import issues
from earmark.reports.summary import recent_summaries
from earmark.session import build_session
from earmark.sources.database import FeedbackDatabase
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table, feedback_table, queue_table
from earmark.streaming.ingest import ingest_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; ``earmark --help`` lists them."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "endpoint", None) and not args.model:
        parser.error("--endpoint needs --model")
    spark = SparkSession.getActiveSession() or build_session()
    if getattr(args, "database", None):
        table = FeedbackDatabase(spark, args.database, side_tables=args.table)
    else:
        table = feedback_table(spark, args.table)
    if not args.creates and not table.exists():
        parser.error(f"there is no table at {args.table}")
    args.run(table, args)


def _ingest(table: ingest.Store, args: argparse.Namespace) -> None:
    """Load CSV files, skipping the ids that are stored already."""
    options = ingest.LoadOptions(strict=args.strict)
    print(ingest.ingest_csv(args.path, table, _build_labeller(table, args), options))


def _seed(table: ingest.Store, args: argparse.Namespace) -> None:
    """Create the table, and load CSV files only if it is empty."""
    print(
        ingest.seed_if_empty(args.path, table, _build_labeller(table, args))
        or "nothing to seed"
    )


def _watch(table: Table, args: argparse.Namespace) -> None:
    """Keep loading the CSV files that land in a folder."""
    ingest_folder(args.path, table, _build_labeller(table, args)).start(
        args.every
    ).awaitTermination()


def _drain(table: Table, args: argparse.Namespace) -> None:
    """Load the messages, in a queue table or plain Parquet, that arrived since the last run."""
    queue = queue_table(table.spark, args.path)
    if not queue.exists():
        queue = queue_table(table.spark, Scratch(table.spark).path)
        queue.adopt(args.path)
    result = scheduled.ingest_until(
        args.until, queue, table, _build_labeller(table, args)
    )
    print(result or "that time has been reached already")


def _retry(table: Table, args: argparse.Namespace) -> None:
    """Ask the model again about the failed rows."""
    print(f"recovered: {corrections.retry_failed(table, _build_labeller(table, args))}")


def _review(table: Table, args: argparse.Namespace) -> None:
    """Merge manual reviews, in Parquet, into the table."""
    reviews = table.spark.read.schema(schema.REVIEWS_SCHEMA).parquet(args.path)
    decided = corrections.merge_reviews(reviews, table).dropna(subset="review_id")
    print(f"decided by a review: {decided.count()}")


def _relabel(table: Table, args: argparse.Namespace) -> None:
    """Label the stored rows again with a newer model, except those that a review decided."""
    corrections.relabel(table, _build_labeller(table, args), args.name).groupBy(
        "outcome"
    ).count().show()


def _erase(table: Table, args: argparse.Namespace) -> None:
    """Erase the feedback that requests, in Parquet, name; prints the folders left to delete."""
    requests = table.spark.read.schema(schema.ERASURE_REQUESTS_SCHEMA).parquet(
        args.path
    )
    ids = requests.withColumnRenamed("feedback_id", "id")
    print(*erasure.erase(ids, table, args.exports, args.as_of), sep="\n")


def _rollup(table: Table, args: argparse.Namespace) -> None:
    """Bring the daily count table at the given path up to date."""
    upkeep.refresh_rollup(table, upkeep.rollup_table(table.spark, args.path))


def _compact(table: Table, _args: argparse.Namespace) -> None:
    """Rewrite the table so that reads by date, category or urgency skip most of it."""
    upkeep.optimize_layout(table)


def _export(table: ingest.Store, args: argparse.Namespace) -> None:
    """Write the six standard reports to a folder as JSON."""
    publish.export_reports(table, args.path, args.as_of)


def _show(table: Table, args: argparse.Namespace) -> None:
    """Print the first rows of a standard report."""
    feedback = table.read()
    if args.report == "issues":
        report = issues(feedback, args.urgency, args.category)
    elif args.report == "summary" and args.days:
        report = recent_summaries(table, [args.days], args.as_of)
    else:
        report = publish.served_reports(feedback, args.as_of)[args.report]
    report.show(args.rows, truncate=False)


def _build_labeller(table: Table, args: argparse.Namespace) -> Labeller:
    if args.replay:
        calls = table.spark.read.schema(schema.CALLS_SCHEMA).parquet(
            args.replay, recursiveFileLookup=True
        )
        return Labeller(ReplayBackend(calls), backoff_seconds=0)
    service = HttpChat(args.endpoint, args.key_variable)
    backend = ChatBackend(service, args.model, tasks=args.tasks)
    if args.call_log:
        return Labeller(
            LoggingBackend(
                backend, Table(table.spark, args.call_log, schema.CALLS_SCHEMA)
            )
        )
    return Labeller(backend)


def _build_parser() -> argparse.ArgumentParser:
    model = argparse.ArgumentParser(add_help=False)
    source = model.add_mutually_exclusive_group(required=True)
    source.add_argument("--endpoint", help="URL of a chat-completions service")
    source.add_argument(
        "--replay", help="Parquet log of earlier calls to answer from instead"
    )
    model.add_argument("--model", help="name of the model at the endpoint")
    model.add_argument(
        "--key-variable", help="environment variable that holds the API key"
    )
    model.add_argument(
        "--tasks", type=int, help="number of tasks that call the model at once"
    )
    model.add_argument(
        "--call-log", help="location of a table to which every call is appended"
    )

    path = argparse.ArgumentParser(add_help=False)
    path.add_argument("path")
    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time to take as now"
    )
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--database", help="JDBC URL for the rows; --table then holds side tables"
    )

    parser = argparse.ArgumentParser(prog="earmark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *parents, creates: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        command.add_argument(
            "--table", required=True, help="location of the feedback table"
        )
        command.set_defaults(run=run, creates=creates)
        return command

    load = add(_ingest, path, model, store, creates=True)
    load.add_argument(
        "--strict", action="store_true", help="fail on any unusable record"
    )
    add(_seed, path, model, store, creates=True)
    watch = add(_watch, path, model, creates=True)
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    drain = add(_drain, path, model, creates=True)
    drain.add_argument(
        "--until", type=datetime.fromisoformat, required=True, help="cut-off time"
    )
    add(_retry, model)
    add(_review, path)
    relabel = add(_relabel, model)
    relabel.add_argument(
        "--name", required=True, help="repeat it to resume this backfill"
    )
    erase = add(_erase, path, clock)
    erase.add_argument("--exports", help="folder of exported reports to write anew")
    add(_rollup, path)
    add(_compact)
    add(_export, path, clock, store)
    show = add(_show, clock)
    show.add_argument("report", choices=publish.REPORTS)
    show.add_argument("--urgency", help="for issues: only this urgency")
    show.add_argument("--category", help="for issues: only this category")
    show.add_argument(
        "--days", type=int, help="for summary: look back only this many days"
    )
    show.add_argument("--rows", type=int, default=50, help="how many rows to print")
    return parser
