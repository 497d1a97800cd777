"""Command-line interface for CSV jobs, the job suite, streaming jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starshelf.jobs import ingest, reports, suite
from starshelf.plans.registry import all_queries
from starshelf.session import build_session
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, Export
from starshelf.sources.outputs import StoredTable
from starshelf.sources.tables import load_validated
from starshelf.streaming import catalog, reviewers, scoring
from starshelf.streaming.ingest import start_review_ingest
from starshelf.streaming.runner import FILES_PER_BATCH, stream_table

_CRLF_HELP = "records end in a carriage return and a line feed"

# Command name -> (job function, input exports).
_CSV_JOBS = {
    "ingest-reviews": (ingest.ingest_reviews, [REVIEW_EXPORT]),
    "ingest-products": (ingest.ingest_products, [PRODUCT_EXPORT]),
    "reviewer-report": (reports.reviewer_report, [REVIEW_EXPORT]),
    "quality-report": (reports.quality_report, [REVIEW_EXPORT, PRODUCT_EXPORT]),
}

# Command name -> (start function, streaming table, static tables).
_TABLE_STREAMS = {
    "reviewer-profiles": (reviewers.start_profiles, "reviews", []),
    "latest-ratings": (reviewers.start_latest_ratings, "reviews", []),
    "product-ratings": (catalog.start_product_ratings, "reviews", ["products"]),
    "monthly-ratings": (catalog.start_monthly_ratings, "reviews", ["products"]),
    "review-quality": (catalog.start_review_quality, "reviews", ["products"]),
    "predictions": (scoring.start_scoring, "ml_features_test", ["ml_features_train"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Batch commands show or export their result; streaming commands block until termination."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starshelf").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.export:
        result.write.format(args.format).option("ignoreNullFields", False).save(
            args.export
        )
    else:
        result.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``run(spark, args)`` handler."""
    parser = argparse.ArgumentParser(
        prog="starshelf", description="Review and catalogue analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, exports) in _CSV_JOBS.items():
        _add_csv_job(_add_batch_command(subparsers, name, job), job, exports)
    _add_inferred_ingest(
        _add_batch_command(subparsers, "ingest-csv", ingest.ingest_inferred)
    )
    _add_suite(_add_batch_command(subparsers, "run-all", suite.run_all))
    _add_table_reader(_add_batch_command(subparsers, "table", StoredTable.read))

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        _add_query(_add_batch_command(query_subparsers, name, query), query)

    stream_parser = subparsers.add_parser(
        "stream", help="Run a streaming job on files that arrive in a folder."
    )
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="NAME")
    _add_csv_stream(
        _add_stream_command(stream_subparsers, "ingest-reviews", start_review_ingest)
    )
    for name, (start, source_table, static_tables) in _TABLE_STREAMS.items():
        _add_table_stream(
            _add_stream_command(stream_subparsers, name, start),
            start,
            source_table,
            static_tables,
        )
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _add_batch_command(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    command = _add_command(subparsers, name, function)
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="number of result rows to print",
    )
    command.add_argument(
        "--export", metavar="NEW_FOLDER", help="write all result rows there instead"
    )
    command.add_argument(
        "--format", choices=["parquet", "json"], default="parquet", help="of the export"
    )
    return command


def _add_stream_command(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    command = _add_command(subparsers, name, function)
    command.add_argument("input_dir")
    command.add_argument("output_dir")
    command.add_argument(
        "--interval",
        help="such as '1 minute'; by default the job ends once it has caught up",
    )
    command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return command


def _add_csv_job(
    command: argparse.ArgumentParser, job: Callable, exports: Sequence[Export]
) -> None:
    for export in exports:
        command.add_argument(export.name, help="a file, folder or glob")
    command.add_argument("output_dir")
    _add_layout_options(command)

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        paths = [getattr(args, export.name) for export in exports]
        return job(
            spark,
            *paths,
            args.output_dir,
            *[_apply_layout_options(export, args) for export in exports],
        )

    command.set_defaults(run=run)


def _add_suite(command: argparse.ArgumentParser) -> None:
    _add_table_options(command, suite.INPUT_NAMES)
    command.add_argument("output_dir")
    get_kwargs = _add_keyword_options(command, suite.run_all)
    command.set_defaults(
        run=lambda spark, args: suite.run_all(
            spark, vars(args), args.output_dir, **get_kwargs(args)
        )
    )


def _add_inferred_ingest(command: argparse.ArgumentParser) -> None:
    command.add_argument("csv_path", help="a file, folder or glob")
    command.add_argument("output_dir")
    command.add_argument("--name", default="records", help="of the stored table")
    command.add_argument("--crlf", action="store_true", help=_CRLF_HELP)

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return ingest.ingest_inferred(
            spark,
            args.csv_path,
            args.output_dir,
            args.name,
            "\r\n" if args.crlf else "\n",
        )

    command.set_defaults(run=run)


def _add_table_reader(command: argparse.ArgumentParser) -> None:
    command.add_argument("location", help="a table in a job's output folder")
    command.set_defaults(
        run=lambda spark, args: StoredTable(spark, args.location).read()
    )


def _add_query(command: argparse.ArgumentParser, query: Callable) -> None:
    command.add_argument("data_dir", help="a folder with one <table>.parquet per input")
    get_kwargs = _add_keyword_options(command, query)
    command.set_defaults(
        run=lambda spark, args: query(spark, args.data_dir, **get_kwargs(args))
    )


def _add_keyword_options(
    command: argparse.ArgumentParser, function: Callable
) -> Callable[[argparse.Namespace], dict]:
    """Add a typed option for each parameter with a default. Return a function that maps parsed args to kwargs."""
    parameters = inspect.signature(function).parameters.items()
    defaults = {
        name: param.default
        for name, param in parameters
        if param.default is not param.empty
    }
    for name, default in defaults.items():
        if isinstance(default, bool):
            command.add_argument(_to_cli_flag(name), action="store_true")
        elif isinstance(default, tuple):
            command.add_argument(
                _to_cli_flag(name), nargs="+", type=type(default[0]), default=default
            )
        else:
            command.add_argument(
                _to_cli_flag(name),
                type=str if default is None else type(default),
                default=default,
            )
    return lambda args: {name: getattr(args, name) for name in defaults}


def _add_csv_stream(command: argparse.ArgumentParser) -> None:
    _add_layout_options(command)

    def run(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
        stream_args = (
            args.interval,
            args.files_per_batch,
            _apply_layout_options(REVIEW_EXPORT, args),
        )
        return start_review_ingest(spark, args.input_dir, args.output_dir, *stream_args)

    command.set_defaults(run=run)


def _add_table_stream(
    command: argparse.ArgumentParser,
    start: Callable,
    source: str,
    static_tables: list[str],
) -> None:
    _add_table_options(command, static_tables)

    def run(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
        stream_df = stream_table(spark, args.input_dir, source, args.files_per_batch)
        static_dfs = [
            load_validated(spark, getattr(args, name), name) for name in static_tables
        ]
        return start(stream_df, *static_dfs, args.output_dir, args.interval)

    command.set_defaults(run=run)


def _add_table_options(
    command: argparse.ArgumentParser, table_names: Sequence[str]
) -> None:
    for name in table_names:
        command.add_argument(
            _to_cli_flag(name), required=True, metavar="PATH", help=f"the {name} table"
        )


def _add_layout_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--camel-case", action="store_true", help="the header has names like salesRank"
    )
    command.add_argument("--crlf", action="store_true", help=_CRLF_HELP)


def _apply_layout_options(export: Export, args: argparse.Namespace) -> Export:
    cased_export = export.camel_cased() if args.camel_case else export
    return replace(cased_export, line_end="\r\n") if args.crlf else cased_export


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
