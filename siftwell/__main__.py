"""Command-line interface. See `python -m siftwell --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from siftwell.functions.segmentation import TOKENIZERS
from siftwell.operators.calls import resolve_tenant_name
from siftwell.plans.json_uploads import add_upload_files, load_upload_files
from siftwell.plans.maintenance import (
    export_index,
    rebuild_index,
    rebuild_tenant,
    restore_index,
)
from siftwell.plans.search_calls import answer_search_file
from siftwell.schema import DEFAULT_TENANT, OBJECT_CHANGES_SCHEMA, STORE_OBJECTS_SCHEMA
from siftwell.sources.dictionary import PersistedDictionary
from siftwell.sources.index import SearchIndex
from siftwell.streaming.feeds import AVAILABLE_NOW_TRIGGER, start_changes_stream

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that are no longer referenced, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans in every micro-batch and need more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps each command to its description and required path arguments.
_COMMANDS = {
    "rebuild": (
        "Index the store's objects anew, for all live apps or for one.",
        "source index",
    ),
    "search": ("Answer JSON-lines files of search calls.", "index files output"),
    "ingest": (
        "Make JSON-lines files of free-form uploads the content of an index.",
        "index files",
    ),
    "append": (
        "Add such files to an index, under the field kinds that it has settled.",
        "index files",
    ),
    "follow": (
        "Apply Parquet files of index and unindex calls as they arrive, resuming after a stop.",
        "index files",
    ),
    "compact": (
        "Fold the changes that lie over the index into its tenant folders.",
        "index",
    ),
    "dictionary": (
        "Write the term dictionary that speeds up patterns, or add the new terms to it.",
        "index",
    ),
    "export": (
        "Write the indexed objects as JSON lines, one folder per tenant.",
        "index output",
    ),
    "restore": ("Create an index from an export, keeping its docids.", "files index"),
    "job": (
        "Run any job, such as tagging.recount_tags, and write its result as Parquet.",
        "source output",
    ),
}
_PATH_ARG_HELP = {
    "source": "folder of the input tables",
    "index": "folder of the index",
    "files": "folder of the files to read",
    "output": "new folder to write to",
}


def _parse_tenant(app: str) -> str:
    if (tenant := resolve_tenant_name(app)) is None:
        raise argparse.ArgumentTypeError("the app must not be blank")
    return tenant


def _resolve_job(name: str) -> Callable:
    module, _, function = name.partition(".")
    package = "streaming" if module == "feeds" else "plans"
    try:
        return getattr(import_module(f"siftwell.{package}.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siftwell", description="Build, maintain and search an index of objects."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    commands = {}
    for name, (description, path_args) in _COMMANDS.items():
        commands[name] = subparsers.add_parser(
            name, help=description, description=description
        )
        for path_arg in path_args.split():
            commands[name].add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )

    commands["rebuild"].add_argument(
        "--app", type=_parse_tenant, help="rebuild only this app"
    )
    for name in ("rebuild", "restore"):
        commands[name].add_argument(
            "--word-rule",
            choices=TOKENIZERS,
            help="how a new index splits texts and queries",
        )
    for name in ("search", "ingest", "append"):
        commands[name].add_argument(
            "--default-tenant",
            type=_parse_tenant,
            default=DEFAULT_TENANT,
            help="if no app is named",
        )
    commands["follow"].add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the backlog is done",
    )
    commands["follow"].add_argument("--files-per-batch", type=int, default=1000)
    commands["dictionary"].add_argument(
        "--anew", action="store_true", help="also drop the terms that are gone"
    )
    commands["job"].add_argument("job", type=_resolve_job, help="module.function")
    commands["job"].add_argument(
        "--index", help="folder of the index, for a job that changes one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. The Spark master is configured through spark-submit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("siftwell").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("siftwell").config(map=SPARK_CONFIG).getOrCreate()
    )

    match args.command:
        case "rebuild" if args.app is None:
            summary = rebuild_index(spark, args.source, args.index, args.word_rule)
            summary.orderBy("tenant").show(1000, truncate=False)
        case "rebuild":
            store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
                f"{args.source}/store_objects.parquet"
            )
            rebuild_tenant(
                SearchIndex(spark, args.index, word_rule=args.word_rule),
                store,
                args.app,
            )
        case "search":
            responses = answer_search_file(
                spark, args.index, args.files, args.output, args.default_tenant
            )
            print(f"Answered {responses.count()} calls.")
        case "ingest":
            statuses = load_upload_files(
                spark, args.files, args.index, args.default_tenant, with_postings=True
            )
            statuses.groupBy("status").count().show()
        case "append":
            statuses = add_upload_files(
                spark, args.files, args.index, args.default_tenant
            )
            statuses.groupBy("status").count().show()
        case "follow":
            reader = spark.readStream.schema(OBJECT_CHANGES_SCHEMA).option(
                "maxFilesPerTrigger", args.files_per_batch
            )
            trigger = (
                {"processingTime": args.interval}
                if args.interval
                else AVAILABLE_NOW_TRIGGER
            )
            start_changes_stream(
                reader.parquet(args.files), SearchIndex(spark, args.index), trigger
            ).awaitTermination()
        case "compact":
            SearchIndex(spark, args.index).compact()
        case "dictionary":
            PersistedDictionary(SearchIndex(spark, args.index)).update(args.anew)
        case "export":
            export_index(SearchIndex(spark, args.index), args.output)
        case "restore":
            restore_index(
                SearchIndex(spark, args.index, word_rule=args.word_rule), args.files
            )
        case "job":
            job_kwargs = {"index_path": args.index} if args.index else {}
            args.job(spark, args.source, **job_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
