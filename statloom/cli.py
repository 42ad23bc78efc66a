"""Command-line interface: ``python -m statloom <job> --data <folder> [--warehouse <folder>]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime, timezone

from statloom.jobs import JOBS
from statloom.plans.steps import StepsFailed
from statloom.session import build_session
from statloom.sources.tables import InputError
from statloom.sources.warehouse import ROOT_SETTING, Warehouse

log = logging.getLogger(__name__)

_SHARED_PARAMETERS = ("spark", "data_dir", "warehouse_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    name, data_dir, warehouse_dir, n_rows_to_show = map(
        options.pop, ("job", "data", "warehouse", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)

    job = JOBS[name]
    spark = build_session(f"statloom {name}")
    writes_tables = "warehouse_dir" in inspect.signature(job).parameters
    if writes_tables and not (warehouse_dir or spark.conf.get(ROOT_SETTING, None)):
        log.error("%s stores tables: give --warehouse, or set %s", name, ROOT_SETTING)
        return 2
    try:
        if writes_tables:
            result_df = job(spark, data_dir, warehouse_dir, **options)
        else:
            result_df = job(spark, data_dir, **options)
            if warehouse_dir:
                warehouse = Warehouse(spark, warehouse_dir)
                warehouse.replace(name, result_df)
                result_df = warehouse.read(name)
    except (InputError, StepsFailed) as error:
        log.error("%s: %s", name, error)
        return 1
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="statloom", description="Run a job on public statistics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--warehouse", help="folder of the tables to write")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _SHARED_PARAMETERS:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job-specific parameter, inferring its type from the annotation."""
    value_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    is_list = typing.get_origin(parameter.annotation) is Sequence
    if value_type is bool:
        argument_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        converter = {datetime: _parse_timestamp, date: date.fromisoformat}.get(
            value_type, value_type
        )
        argument_kwargs = {"type": converter, "nargs": "+" if is_list else None}
    default_text = (
        ", ".join(map(str, parameter.default if is_list else [parameter.default]))
        or None
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    subparser.add_argument(
        flag,
        default=parameter.default,
        help=f"default: {default_text}",
        **argument_kwargs,
    )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
