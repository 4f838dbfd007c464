"""Command-line interface: ``python -m tillhouse --help``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse import analytics, exports, monitoring, plans, quality, streaming
from tillhouse.monitoring.run import run_health_checks
from tillhouse.plans.bronze import ingest
from tillhouse.plans.daily import SOURCES, refresh
from tillhouse.plans.gold import build_star
from tillhouse.plans.incremental import catch_up
from tillhouse.plans.mart import build_mart
from tillhouse.plans.order_merge import merge_orders
from tillhouse.plans.silver import clean
from tillhouse.plans.star import GOLD_TABLES
from tillhouse.plans.tables import StoredTables
from tillhouse.session import start_session
from tillhouse.settings import CONF_PREFIX
from tillhouse.sources.schemas import FEEDS
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.run import update_stream_tables

Job = Callable[[SparkSession, str], DataFrame]
JOB_PACKAGES = (analytics, exports, monitoring, plans, quality, streaming)


def available_jobs() -> dict[str, Job]:
    """Discover the public functions in the job packages that take exactly ``(spark, folder)``."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters) == ["spark", "folder"]
            if (
                has_job_params
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    conf = dict(setting.split("=", 1) for setting in arguments.conf)
    spark = start_session(f"tillhouse {arguments.command}", conf)
    as_of = arguments.as_of or spark.conf.get(
        f"{CONF_PREFIX}as_of", datetime.now(UTC).isoformat()
    )
    spark.conf.set(f"{CONF_PREFIX}as_of", as_of)
    return spark


def _open_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        _create_session(arguments), arguments.lake, by_name=arguments.register
    )


def _report_verdict(verdict: dict) -> int:
    print(json.dumps(verdict))
    return 0 if verdict["status"] == "PASS" else 1


def _refresh(arguments: argparse.Namespace) -> int:
    """Rebuild all layers and run health checks; exit with status 1 on a FAIL verdict."""
    lake = _open_lakehouse(arguments)
    verdict = refresh(lake, arguments.source, full=not arguments.incremental)
    if arguments.register:
        lake.register()
    return _report_verdict(verdict)


def _bronze(arguments: argparse.Namespace) -> None:
    """Ingest sources into their bronze tables."""
    ingest(_open_lakehouse(arguments), arguments.source, arguments.only)


def _silver(arguments: argparse.Namespace) -> None:
    """Clean bronze tables into their silver tables."""
    clean(_open_lakehouse(arguments), arguments.only)


def _gold(arguments: argparse.Namespace) -> None:
    """Rebuild dimensions and facts from the silver tables."""
    build_star(_open_lakehouse(arguments), arguments.only)


def _monitor(arguments: argparse.Namespace) -> int:
    """Run lakehouse health checks; exit with status 1 on a FAIL verdict."""
    return _report_verdict(run_health_checks(_open_lakehouse(arguments)))


def _catch_up(arguments: argparse.Namespace) -> None:
    """Incrementally load new feed files into the bronze and silver tables."""
    catch_up(_open_lakehouse(arguments), arguments.source, arguments.only).orderBy(
        "feed"
    ).show()


def _mart(arguments: argparse.Namespace) -> None:
    """Rebuild the sales mart, and update traffic, visits, carts, parcels and passed settlements."""
    lake = _open_lakehouse(arguments)
    build_mart(lake, StoredTables(lake))
    update_stream_tables(lake)


def _merge_orders(arguments: argparse.Namespace) -> None:
    """Upsert a Parquet file or folder of changed source orders into the silver orders."""
    lake = _open_lakehouse(arguments)
    merge_orders(lake, arguments.load, lake.spark.read.parquet(arguments.changes))


def _run(arguments: argparse.Namespace) -> None:
    """Run one job or report, and show its result or write it to a new Parquet folder."""
    job = available_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(f"there is no job {arguments.job!r}; 'list' shows them all")
    result_df = job(_create_session(arguments), arguments.source)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the jobs and reports available to 'run'."""
    for name, job in available_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_choice_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--only",
        nargs="+",
        choices=names,
        default=names,
        metavar="NAME",
        help="any of %(choices)s",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--as-of", help="ISO time that counts as now (default: the clock)"
    )
    session.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lakehouse")
    lake.add_argument(
        "--register", action="store_true", help="publish and read tables by name"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, help="folder of the source tables")

    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh, session, source, lake)
    refresh_cmd.add_argument(
        "--incremental", action="store_true", help="keep the streams' progress"
    )
    add_command("bronze", _bronze, session, source, lake, _build_choice_parser(SOURCES))
    add_command("silver", _silver, session, lake, _build_choice_parser(SOURCES))
    add_command("gold", _gold, session, lake, _build_choice_parser(GOLD_TABLES))
    add_command(
        "catch-up", _catch_up, session, source, lake, _build_choice_parser(tuple(FEEDS))
    )
    add_command("monitor", _monitor, session, lake)
    add_command("mart", _mart, session, lake)
    merge_cmd = add_command("merge-orders", _merge_orders, session, lake)
    merge_cmd.add_argument("--changes", required=True, help="the changed rows")
    merge_cmd.add_argument("--load", required=True, help="a name for this load")
    run_cmd = add_command("run", _run, session, source)
    run_cmd.add_argument("job")
    run_cmd.add_argument("--output", help="Parquet folder to create")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.handler(arguments) or 0
