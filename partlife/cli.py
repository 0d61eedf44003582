"""Convert, refresh and analyse bike maintenance data on Spark."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from partlife.jobs import cycle, datasets, folder_sync, folders, lookups, repair
from partlife.jobs.archive import FolderArchive
from partlife.jobs.convert import conversion_report, convert, open_relations
from partlife.jobs.publish import publish_to_catalog
from partlife.reports.explore import query_relations
from partlife.session import build_session
from partlife.sources.folders import read_snapshot_folder
from partlife.sources.saves import read_saves
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.folder_copies import write_folders
from partlife.storage.folder_edits import with_edits
from partlife.storage.releases import Release
from partlife.storage.text_files import FORMATS, write_text_files


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("partlife").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    cycle.run(
        spark,
        args.data,
        args.warehouse,
        update=args.update,
        convert=args.convert,
        strict=args.strict,
        run_key=args.run_key,
    )


def _convert_folder(spark: SparkSession, args: Namespace) -> None:
    snapshot = read_snapshot_folder(spark, args.folder)
    release = convert(
        snapshot, cycle.relations_root(args.warehouse), args.strict, args.run_key
    )
    conversion_report(release).show(truncate=False)


def _load_saves(
    spark: SparkSession, args: Namespace, runs: DataFrame | None = None
) -> DataFrame:
    edits = Release.find(spark, args.edits) if args.edits else None
    return with_edits(read_saves(spark, args.root, runs), edits)


def _convert_folders(spark: SparkSession, args: Namespace) -> None:
    saves = _load_saves(spark, args)
    output = cycle.relations_root(args.warehouse)
    release = folders.convert_folders(saves, output, args.strict, args.run_key)
    conversion_report(release).show(truncate=False)


def _convert_changed_folders(spark: SparkSession, args: Namespace) -> None:
    folders.convert_changed_folders(_load_saves(spark, args), args.output)


def _sync_folders(spark: SparkSession, args: Namespace) -> None:
    runs = spark.read.csv(args.runs, "folder STRING, run_id BIGINT", header=True)
    requests = read_table(spark, args.logs, "feed_requests")
    plan = folder_sync.plan_folders(_load_saves(spark, args, runs), requests)
    plan.held_back.show(truncate=False)
    if args.output is None:
        _output_result(plan.actions, args)
        return
    responses = read_table(spark, args.logs, "detail_responses")
    release = folder_sync.sync_folders(
        plan, responses, args.output, as_folders=args.copy
    )
    _output_result(release.read(folder_sync.COUNTERS), args)
    if args.copy:
        print(f"The refreshed folders are under {release.path(folder_sync.FOLDERS)}")


def _repair_folders(spark: SparkSession, args: Namespace) -> None:
    archived_saves = (
        FolderArchive(spark, args.archive).changes() if args.archive else None
    )
    release = repair.repair_folders(
        _load_saves(spark, args), args.output, archived_saves
    )
    _output_result(release.read(repair.REPAIRS), args)


def _archive_folders(spark: SparkSession, args: Namespace) -> None:
    print(
        f"Archived as state {FolderArchive(spark, args.archive).add_state(_load_saves(spark, args))}"
    )


def _restore_folders(spark: SparkSession, args: Namespace) -> None:
    write_folders(
        FolderArchive(spark, args.archive).restore(args.state, args.folder), args.target
    )


def _store_dataset(spark: SparkSession, args: Namespace) -> None:
    release = datasets.store_dataset(read_snapshot(spark, args.data), args.location)
    conversion_report(release).show(truncate=False)


def _open_dataset(spark: SparkSession, args: Namespace) -> None:
    dataset = datasets.open_dataset(spark, args.location)
    _output_result(
        spark.sql(args.sql) if args.sql else datasets.describe_dataset(dataset), args
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    publish_to_catalog(
        Release.current(spark, cycle.relations_root(args.warehouse)), args.namespace
    )


def _run_lookup(spark: SparkSession, args: Namespace) -> None:
    _output_result(
        lookups.find(Release.current(spark, args.folder), args.lookup, args.values),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    release = Release.current(spark, cycle.relations_root(args.warehouse))
    _output_result(query_relations(spark, open_relations(release), args.sql), args)


def _call_function(spark: SparkSession, args: Namespace) -> None:
    options = {"output": args.output} if args.output else {}
    _output_result(args.function(spark, args.data, **options), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.export is None:
        result.show(truncate=False)
    elif args.format == "parquet":
        result.write.parquet(args.export)
    else:
        write_text_files(result, args.export, args.format)


def _resolve_library_function(name: str) -> Callable[..., DataFrame]:
    try:
        return resolve_name(f"partlife.{name}")
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"the library has no {name}") from error


def _build_parser() -> ArgumentParser:
    conversion_options = ArgumentParser(add_help=False)
    conversion_options.add_argument(
        "--strict",
        action="store_true",
        help="fail on a repeated id or a missing required field",
    )
    conversion_options.add_argument(
        "--run-key", help="names the input, so that a restart can resume"
    )

    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--export", help="write all rows to this new folder, not a preview"
    )
    export_options.add_argument(
        "--format", choices=[*FORMATS, "parquet"], default="csv"
    )

    parser = ArgumentParser(prog="partlife", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, options: ArgumentParser, help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[options], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run",
        _run_pipeline,
        conversion_options,
        "update the detail store, or convert from it",
    )
    run_parser.add_argument("data", help="folder of the raw tables")
    run_parser.add_argument(
        "warehouse", help="folder of the detail store and the relations"
    )
    run_parser.add_argument(
        "--update", action="store_true", help="refresh the detail store"
    )
    run_parser.add_argument(
        "--convert", action="store_true", help="rebuild the relations instead"
    )

    convert_folder_parser = add_command(
        "convert-folder",
        _convert_folder,
        conversion_options,
        "convert downloaded JSON files",
    )
    convert_folder_parser.add_argument(
        "folder", help="an account's folder, or a pattern that matches many"
    )
    convert_folder_parser.add_argument("warehouse")

    def add_folders_command(verb: str, *command_args: object) -> ArgumentParser:
        subparser = add_command(f"{verb}-folders", *command_args)
        subparser.add_argument("root", help="folder that holds the accounts' folders")
        subparser.add_argument(
            "--edits", help="the output of syncs and repairs, to lay over them"
        )
        return subparser

    no_options = ArgumentParser(add_help=False)
    convert_all_parser = add_folders_command(
        "convert", _convert_folders, conversion_options, "convert all sound folders"
    )
    convert_all_parser.add_argument("warehouse")

    follow_parser = add_folders_command(
        "follow", _convert_changed_folders, no_options, "convert the changed folders"
    )
    follow_parser.add_argument(
        "output", help="where the relations are kept between runs"
    )

    sync_parser = add_folders_command(
        "sync", _sync_folders, export_options, "plan or run a refresh of the folders"
    )
    sync_parser.add_argument(
        "logs", help="folder of the tables feed_requests and detail_responses"
    )
    sync_parser.add_argument(
        "runs", help="CSV file of each folder's sync run, headed folder,run_id"
    )
    sync_parser.add_argument(
        "--output", help="where the edits go; without it, only plan"
    )
    sync_parser.add_argument(
        "--copy", action="store_true", help="also write a whole refreshed copy"
    )

    repair_parser = add_folders_command(
        "repair", _repair_folders, export_options, "restore or set aside broken files"
    )
    repair_parser.add_argument("output", help="where the edits and the quarantine go")
    repair_parser.add_argument(
        "--archive", help="an archive to take earlier saves from"
    )

    archive_parser = add_folders_command(
        "archive", _archive_folders, no_options, "back up what has changed"
    )
    archive_parser.add_argument("archive")

    restore_parser = add_command(
        "restore-folders", _restore_folders, no_options, "write out an archived state"
    )
    restore_parser.add_argument("archive")
    restore_parser.add_argument("target", help="a new folder")
    restore_parser.add_argument(
        "--state", type=int, help="its number; by default the newest"
    )
    restore_parser.add_argument("--folder", help="only this account's folder")

    store_parser = add_command(
        "store",
        _store_dataset,
        no_options,
        "convert into a dataset that can be copied anywhere",
    )
    store_parser.add_argument("data", help="folder of the raw tables")
    store_parser.add_argument("location")

    open_parser = add_command(
        "open",
        _open_dataset,
        export_options,
        "check a dataset, and describe it or run SQL over it",
    )
    open_parser.add_argument("location")
    open_parser.add_argument("sql", nargs="?")

    publish_parser = add_command(
        "publish", _publish, no_options, "name the converted relations in the catalog"
    )
    publish_parser.add_argument("warehouse")
    publish_parser.add_argument("namespace")

    find_parser = add_command(
        "find", _run_lookup, export_options, "fetch rows through a stored lookup"
    )
    find_parser.add_argument("folder", help="the output of jobs.lookups.lookup_by_key")
    find_parser.add_argument("lookup", choices=lookups.LOOKUPS)
    find_parser.add_argument("values", nargs="+")

    sql_parser = add_command(
        "sql", _run_sql, export_options, "run Spark SQL over the converted relations"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("sql")

    call_parser = add_command(
        "call", _call_function, export_options, "run any job, report, stream or model"
    )
    call_parser.add_argument(
        "function",
        type=_resolve_library_function,
        help="such as reports.lifetimes.survival_curve",
    )
    call_parser.add_argument("data", help="folder of the raw tables")
    call_parser.add_argument(
        "--output", help="where a job or stream keeps its tables between runs"
    )
    return parser
