"""Command-line interface: ``python -m basketloom JOB --source ... --target ...``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import JOBS
from basketloom.scratch import scratch_scope
from basketloom.session import build_session
from basketloom.sources.database import Database
from basketloom.sources.store import open_store
from basketloom.streaming.runner import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "BASKETLOOM_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketloom").setLevel(logging.INFO)
    with build_session(f"basketloom {args.job}") as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job. If it has no ``target`` parameter, write its output to the ``result`` table."""
    job, target = JOBS[args.job], args.target
    source = _resolve_source(args.source, args)
    with scratch_scope(spark):
        if "target" in inspect.signature(job).parameters:
            job(spark, source, target, **args.settings)
        else:
            result_df = job(spark, source, **args.settings)
            open_store(spark, target, args.job).replace("result", result_df)
    log.info("%s has stored its tables under %s", args.job, target)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line options and collect the job's keyword arguments in ``settings``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = dict(args.set)
    if args.groups:
        settings["groups"] = _resolve_source(args.groups, args)
    if args.publish_to:
        settings["publish_to"] = _build_database(args.publish_to, args)
    if (trigger := TriggerConfig(args.files_per_batch, args.interval)) != AVAILABLE_NOW:
        settings["pace"] = trigger
    try:
        inspect.signature(JOBS[args.job]).bind_partial(**settings)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    args.settings = settings
    return args


def _build_parser() -> argparse.ArgumentParser:
    jobs = "".join(
        f"\n  {name}\n      {_get_job_summary(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="basketloom",
        description="Run a recommendation job.",
        epilog=f"jobs:{jobs}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or JDBC URL"
    )
    parser.add_argument("--target", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--groups", help="folder or JDBC URL of groups to use as the segments"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        metavar="NAME=JSON",
        help="job setting, such as n=20",
        **repeatable,
    )

    database = parser.add_argument_group(
        "database", f"The password is ${PASSWORD_ENV_VAR}."
    )
    database.add_argument(
        "--publish-to", metavar="URL", help="copy the result to this JDBC URL"
    )
    database.add_argument(
        "--db-driver", help="JDBC class name, if the URL does not imply it"
    )
    database.add_argument("--db-user")
    database.add_argument("--db-connections", type=int, default=Database.connections)
    database.add_argument(
        "--db-table",
        type=_parse_key_value,
        metavar="USUAL=ACTUAL",
        help="rename a table",
        **repeatable,
    )

    streams = parser.add_argument_group(
        "streams", "By default they take what is there, and stop."
    )
    streams.add_argument("--files-per-batch", type=int)
    streams.add_argument(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )
    return parser


def _resolve_source(location: str, args: argparse.Namespace) -> str | Database:
    return _build_database(location, args) if location.startswith("jdbc:") else location


def _build_database(url: str, args: argparse.Namespace) -> Database:
    return Database(
        url,
        args.db_driver,
        args.db_user,
        os.environ.get(PASSWORD_ENV_VAR),
        args.db_connections,
        dict(args.db_table),
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, Any]:
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"the value of {name} is not JSON: {value!r}"
        ) from None


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]
