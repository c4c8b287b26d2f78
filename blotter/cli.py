"""The command line: one subcommand per job. Spark settings come from ``spark-submit``."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import blotter
from blotter.functions.months import CALENDAR_MONTH
from blotter.operators.csv_files import IngestRules
from blotter.operators.reports import PERCENT_TOLERANCE
from blotter.operators.staging import MIN_FILE_ROWS
from blotter.operators.trees import MONTH_FOLDER_PATTERN
from blotter.plans.compaction import TARGET_FILE_BYTES, compact_output
from blotter.plans.convert import convert_to_parquet
from blotter.plans.ingest import DeliveryRefused, audit_delivery, ingest
from blotter.plans.merging import export_merged, merge_staged
from blotter.plans.mirror import mirror_folder, find_stale_files
from blotter.plans.publishing import publish
from blotter.plans.runs import Run
from blotter.queries.catalogue import all_queries
from blotter.sources.archives import MIN_ARCHIVE_BYTES, list_archive_files, unzip_files
from blotter.sources.folders import read_tree
from blotter.sources.landing import BYTES_PER_BATCH
from blotter.sources.report_store import write_documents
from blotter.sources.stores import merged_table
from blotter.streaming.files import ingest_new_files
from blotter.workspace import scratch_space

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if a delivery is refused or a report fails its check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("blotter").getOrCreate()
    try:
        with scratch_space(spark):
            return args.command(spark, args) or 0
    except DeliveryRefused as refusal:
        logger.error("Delivery refused. %s", refusal)
        return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest a delivery, merge it and publish the reports."""
    named = {"run_id": args.run_id} if args.run_id else {}
    run = Run(spark, args.output, tolerance=args.tolerance, **named)
    logger.info("Starting run %s", run.run_id)
    publication = run.execute(lambda: _ingest(spark, args)).publication
    return 1 if publication and publication.failed else 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the staged tables from a delivery."""
    _print_counts(
        ingest(_read_delivery(spark, args), args.output, _build_ingest_rules(args)),
        "status",
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a delivery without staging it, and quarantine its bad files."""
    _print_counts(
        audit_delivery(
            _read_delivery(spark, args), args.output, _build_ingest_rules(args)
        ),
        "status",
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the files that have landed in a folder since the last call."""
    rules = IngestRules(args.month_pattern, args.min_rows)
    while True:
        ingest_new_files(spark, args.folder, args.output, rules, args.bytes_per_batch)
        if args.interval is None:
            return
        time.sleep(args.interval)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the staged tables and write the result by district."""
    print(
        json.dumps(
            merge_staged(spark, args.outcomes, args.incidents, args.merged)._asdict()
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work the updates of a merged table into its district folders, where other tools see them."""
    merged_table(spark, args.merged).compact()


def _compact_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the small files of both staged tables into large ones, month by month."""
    months = compact_output(spark, args.output, args.target_bytes)
    totals = [
        f"zeroifnull(sum({name})) AS {name}" for name in ("files_before", "files_after")
    ]
    print(json.dumps(months.selectExpr(*totals).first().asDict()))


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute, check and write the five reports."""
    return 1 if publish(spark, args.merged, args.reports, args.tolerance).failed else 0


def _documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each published report as a JSON document."""
    write_documents(spark, args.reports, args.target)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the merged table to unpartitioned Parquet."""
    export_merged(spark, args.merged, args.target, args.single_file)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert any CSV files to Parquet with inferred types."""
    manifest = convert_to_parquet(read_tree(spark, args.folder), args.output)
    _print_counts(
        manifest.select("file_path", "problem").distinct().fillna("converted"),
        "problem",
    )


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each CSV of a delivery folder as a Parquet file of the same name."""
    _print_counts(mirror_folder(spark, args.folder, args.output), "status")
    for (path,) in find_stale_files(spark, args.output).toLocalIterator():
        print(json.dumps({"stale": path}))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of raw tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _read_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.folder:
        return read_tree(spark, args.folder)
    return unzip_files(list_archive_files(spark, args.archives), args.min_bytes)


def _build_ingest_rules(args: argparse.Namespace) -> IngestRules:
    return IngestRules(
        args.month_pattern, args.min_rows, strict=args.strict, allow_empty=False
    )


def _print_counts(files: DataFrame, column: str) -> None:
    print(json.dumps(dict(files.groupBy(column).count().collect()), sort_keys=True))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=blotter.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *locations: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(location)
        return options

    run = add(_run, "output")
    watch = add(_watch, "folder", "output")
    on_delivery = [run, add(_ingest, "output"), add(_audit, "output")]
    for options in on_delivery:
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--archives", help="a ZIP file, or a folder or pattern of them"
        )
        source.add_argument("--folder", help="an unpacked tree of month folders")
        options.add_argument("--min-bytes", type=int, default=MIN_ARCHIVE_BYTES)
        options.add_argument(
            "--strict", action="store_true", help="stop at any malformed file"
        )
    for options in (*on_delivery, watch):
        options.add_argument("--min-rows", type=int, default=MIN_FILE_ROWS)
        options.add_argument(
            "--calendar-months",
            dest="month_pattern",
            action="store_const",
            const=CALENDAR_MONTH,
            default=MONTH_FOLDER_PATTERN,
            help=f"accept any YYYY-MM folder instead of {MONTH_FOLDER_PATTERN}",
        )
    run.add_argument(
        "--run-id", help="resume the run with this id, or start it if it is new"
    )
    watch.add_argument(
        "--interval", type=float, help="keep running, pausing this many seconds"
    )
    watch.add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)

    add(_merge, "outcomes", "incidents", "merged")
    add(_compact, "merged")
    compact_staged = add(_compact_staged, "output")
    compact_staged.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    for options in (run, add(_publish, "merged", "reports")):
        options.add_argument("--tolerance", type=float, default=PERCENT_TOLERANCE)
    add(_documents, "reports", "target")
    add(_export, "merged", "target").add_argument("--single-file", action="store_true")
    add(_convert, "folder", "output")
    add(_mirror, "folder", "output")

    names = add(_query).add_subparsers(dest="name", required=True, metavar="name")
    for name, query in all_queries().items():
        options = names.add_parser(name, help=query.__doc__, description=query.__doc__)
        options.add_argument("data_dir")
        options.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    return parser
