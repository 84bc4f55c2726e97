"""The command line: run jobs, single stages, streams, or SQL over the stored tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sharetrack.catalog import JOBS, JOBS_BY_CATEGORY
from sharetrack.plans.people.labels import read_name_labels
from sharetrack.plans.publishing.monthly import TABLES
from sharetrack.plans.publishing.stages import run_stage
from sharetrack.session import build_session, local_settings, list_other_scratch_folders
from sharetrack.sources.filesystem import Location
from sharetrack.sources.warehouse import Warehouse
from sharetrack.streaming.directory import (
    ingest_exports,
    track_area_stats,
    track_presence_spells,
)
from sharetrack.streaming.labour import track_labour_shares
from sharetrack.streaming.landing import Landing
from sharetrack.streaming.recruitment import track_applicant_totals

# Streaming jobs, keyed by output table.
STREAMS = {
    "ingested_rows": ingest_exports,
    "area_stats": track_area_stats,
    "presence_spells": track_presence_spells,
    "applicant_totals": track_applicant_totals,
    "labour_shares": track_labour_shares,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sharetrack").setLevel(logging.INFO)
    options.command(parser, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sharetrack", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe = subparsers.add_parser(
        "describe", help="tell what a job does and what it takes"
    )
    describe.set_defaults(command=_describe)
    describe.add_argument("job", choices=JOBS, metavar="JOB")

    run = subparsers.add_parser("run", help="run a job")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder of the stored tables, for jobs that keep any"
    )
    run.add_argument(
        "--params", type=json.loads, default={}, help="further parameters, as JSON"
    )

    stage = subparsers.add_parser(
        "stage", help="run one stage of the monthly chain on stored tables"
    )
    stage.set_defaults(command=_stage)
    stage.add_argument("stage", choices=["load", "clean", "aggregate", "charts"])
    stage.add_argument("--input", required=True, help="folder of the input tables")
    stage.add_argument("--output", required=True, help="folder of the stored tables")

    sql = subparsers.add_parser("sql", help=f"run an SQL file over {', '.join(TABLES)}")
    sql.set_defaults(command=_sql)
    sql.add_argument("file")
    sql.add_argument("--output", required=True, help="folder of the stored tables")

    stream = subparsers.add_parser(
        "stream", help="keep a table current from a landing folder"
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder of the stored tables and progress"
    )
    stream.add_argument(
        "--input", help="folder of the name dictionary and lists, for area_stats"
    )
    stream.add_argument(
        "--every", help="keep running, and look this often, e.g. '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)

    unused = subparsers.add_parser(
        "unused", help="list the folders that housekeeping may remove"
    )
    unused.set_defaults(command=_unused)
    unused.add_argument("--output", required=True, help="folder of the stored tables")
    unused.add_argument(
        "--scratch",
        action="store_true",
        help="add other applications' scratch, also if running",
    )

    for subparser in (run, stage, sql):
        subparser.add_argument(
            "--result", help="new folder for the rows; otherwise some are shown"
        )
    for subparser in (run, stage, sql, stream, unused):
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def _create_session(name: str, options: argparse.Namespace) -> SparkSession:
    settings = local_settings(options.local) if options.local else None
    return build_session(f"sharetrack {name}", settings)


def _list(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _describe(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    category = next(
        category for category, jobs in JOBS_BY_CATEGORY.items() if job in jobs
    )
    print(f"{category}: {job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}\n")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        print(f"{parameter.name} = {parameter.default!r}")


def _run(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    params = dict(options.params)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if "output_dir" in accepted_params:
        if not options.output:
            parser.error(f"{options.job} stores tables, so it needs --output")
        params["output_dir"] = options.output
    elif options.output:
        parser.error(f"{options.job} stores no tables; use --result to write its rows")
    if unknown_params := sorted(set(params) - set(accepted_params)):
        parser.error(
            f"{options.job} has no parameters {unknown_params}; it has {accepted_params}"
        )

    _output_result(
        job(_create_session(options.job, options), options.input, **params), options
    )


def _stage(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    spark = _create_session(options.stage, options)
    _output_result(
        run_stage(spark, options.input, options.output, options.stage), options
    )


def _sql(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    spark = _create_session("sql", options)
    query = Location(spark, options.file).read_file().decode()
    _output_result(Warehouse(spark, options.output).sql(query, TABLES), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)


def _stream(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    needs_labels = options.table == "area_stats"
    if needs_labels and not options.input:
        parser.error("area_stats labels people, so it needs --input")
    spark = _create_session(options.table, options)
    extra_args = [read_name_labels(spark, options.input)] if needs_labels else []
    landing = Landing(options.landing, options.files_per_batch, options.every)
    STREAMS[options.table](
        landing, Warehouse(spark, options.output), *extra_args
    ).awaitTermination()


def _unused(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    spark = _create_session("unused", options)
    for path in Warehouse(spark, options.output).unused_paths():
        print(path)
    for path in list_other_scratch_folders(spark) if options.scratch else ():
        print(path)
