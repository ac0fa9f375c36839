"""Command-line interface; see ``python -m biograph --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from biograph.errors import BiographError
from biograph.feeds.readers import open_feeds
from biograph.incremental.deliveries import merge_curated_reports, upsert_gene_records
from biograph.incremental.releases import diff_curated_releases
from biograph.job_index import JOBS
from biograph.plans.build import Build, BuildOutcome
from biograph.plans.jobs import export_database
from biograph.plans.steps import STAGE_FOLDERS, STEPS
from biograph.session import start_session
from biograph.storage.tables import StoredTable

# Incrementally updated tables, mapped to their source feed and merge function.
_MERGE_TARGETS = {
    "gene_records": ("gene_info", upsert_gene_records),
    "curated_edges": ("biogrid", merge_curated_reports),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 2 on a `BiographError`."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_steps_and_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("biograph").setLevel(logging.INFO)
    try:
        options.run(start_session(master=options.master), options)
    except BiographError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="biograph",
        description="Build and analyse a graph of genes, proteins and diseases.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the steps of the build and the jobs.")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="URI of the input")
        subparser.add_argument(
            "--output", required=True, help="URI of the folder for all results"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        return subparser

    build = add_command("build", _run_build)
    stage = add_command("stage", _run_stage)
    step = add_command("step", _run_step)
    export = add_command("export-database", _export_database)
    job = add_command("job", _run_job)
    merge = add_command("merge", _run_merge)
    diff = add_command("diff", _run_diff)
    build.add_argument(
        "--steps", nargs="+", metavar="STEP", help="run only these steps"
    )
    build.add_argument(
        "--resume", action="store_true", help="keep the tables that are up to date"
    )
    for subparser in (stage, step):
        subparser.add_argument("stage", help=f"one of {', '.join(STAGE_FOLDERS)}")
    step.add_argument("step", help="a step of that stage")
    for subparser in (build, stage, step, export):
        subparser.add_argument(
            "--compat", action="store_true", help="write the legacy rows"
        )
    for subparser in (build, stage, step):
        _add_key_value_option(
            subparser,
            "--files",
            "FEED=GLOB",
            "another place for a feed below the input",
        )
    job.add_argument(
        "name", choices=JOBS, metavar="NAME", help="a job shown by the list command"
    )
    _add_key_value_option(
        job, "--set", "NAME=VALUE", "a further argument of the job, such as limit=5"
    )
    merge.add_argument("table", choices=_MERGE_TARGETS)
    merge.add_argument(
        "--delivery", type=int, required=True, help="its number, counted from 1"
    )
    diff.add_argument(
        "--previous", required=True, help="URI of the earlier release's feeds"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the whole build, or some of its steps."""
    _print_outcomes(
        _create_build(spark, options).run(options.steps, resume=options.resume)
    )


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all steps of one stage."""
    _print_outcomes(_create_build(spark, options).run_stage(options.stage))


def _run_step(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one step."""
    _print_outcomes(_create_build(spark, options).run_step(options.stage, options.step))


def _export_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy every table of the SQLite file given as input to Parquet."""
    profile = export_database(
        spark, options.input, options.output, compat=options.compat
    )
    _write_result(profile, options.output, "export_database")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a check, report, analysis or stream, and store its result under results/NAME."""
    job = JOBS[options.name]
    accepted_params = list(inspect.signature(job).parameters)[2:]
    job_kwargs = (
        {"output_root": options.output} if "output_root" in accepted_params else {}
    )
    for name, raw_value in options.set:
        if name not in accepted_params:
            raise BiographError(
                f"{options.name} has no argument {name!r}; it has: {accepted_params}"
            )
        try:
            job_kwargs[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            job_kwargs[name] = raw_value
    _write_result(job(spark, options.input, **job_kwargs), options.output, options.name)


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one delivery of a feed into the table under current/TABLE."""
    feed, merge_fn = _MERGE_TARGETS[options.table]
    incoming_records = open_feeds(spark, options.input).records(feed)
    path = f"{options.output}/current/{options.table}"
    merge_fn(incoming_records, options.delivery, path)
    print(f"merged delivery {options.delivery} into {path}")


def _run_diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the curated edges that differ between an earlier release and the input."""
    old, new = (
        open_feeds(spark, root).records("biogrid")
        for root in (options.previous, options.input)
    )
    _write_result(
        diff_curated_releases(old, new), options.output, "curated_release_diff"
    )


def _create_build(spark: SparkSession, options: argparse.Namespace) -> Build:
    feeds = open_feeds(spark, options.input, dict(options.files))
    return Build(spark, feeds, options.output, compat=options.compat)


def _print_outcomes(outcomes: Sequence[BuildOutcome]) -> None:
    for outcome in outcomes:
        print(f"{outcome.action} {outcome.stored.path}")


def _write_result(result: DataFrame, output_root: str, name: str) -> None:
    output_table = StoredTable(result.sparkSession, f"{output_root}/results/{name}")
    output_table.write(result)
    print(f"written {output_table.path}")


def _list_steps_and_jobs() -> None:
    print("Steps, by stage:")
    for step in STEPS:
        print(f"  {step.stage:5} {step.name}")
    print("Jobs:")
    for name, job in JOBS.items():
        print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
