"""Command-line interface: list commands, run a report, job or stream, or launch a load job with retries."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal
from importlib import import_module
from typing import get_args, get_type_hints

from cuadre import jobs, learning, plans, streaming
from cuadre.jobs.launcher import RETRY_DELAYS, launch
from cuadre.jobs.loads import LOAD_JOBS
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.session import build_session
from cuadre.storage import Folder

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def discover_commands() -> dict[str, Callable]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    commands = {}
    for package in (plans, jobs, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(func).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and func.__module__ == module.name
                    and not name.startswith("_")
                ):
                    commands[name] = func
    return commands


def get_parameter_types(func: Callable) -> dict[str, object]:
    """Return the names and types of the scalar parameters and policy fields that ``--set`` can override."""
    hints = get_type_hints(func)
    hints |= get_type_hints(Policy) if "policy" in hints else {}
    scalar_types = [*_TYPE_PARSERS, *(base_type | None for base_type in _TYPE_PARSERS)]
    return {
        name: hint
        for name, hint in hints.items()
        if hint in scalar_types and name not in ("data_dir", "return")
    }


def _parse_settings(func: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse settings such as ``year=2023`` into keyword arguments. An empty value means None for optional types."""
    param_types = get_parameter_types(func)
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in param_types:
            raise SystemExit(
                f"unknown parameter {name}; choose from: {', '.join(param_types) or 'none'}"
            )
        base_type, *optional = get_args(param_types[name]) or [param_types[name]]
        try:
            kwargs[name] = (
                None
                if optional and not raw_value
                else _TYPE_PARSERS[base_type](raw_value)
            )
        except (ValueError, ArithmeticError):
            raise SystemExit(
                f"{name} must be of type {base_type.__name__}, not {raw_value!r}"
            ) from None
    if overrides := {
        field.name: kwargs.pop(field.name)
        for field in fields(Policy)
        if field.name in kwargs
    }:
        kwargs["policy"] = replace(
            inspect.signature(func).parameters["policy"].default, **overrides
        )
    return kwargs


def _list(_: argparse.Namespace) -> int:
    for name, func in discover_commands().items():
        print(f"{name:28} {inspect.getdoc(func).splitlines()[0]}")
    return 0


def _describe(options: argparse.Namespace) -> int:
    func = discover_commands()[options.name]
    print(
        f"{inspect.getdoc(func)}\n\nParameters: {', '.join(get_parameter_types(func)) or 'none'}"
    )
    return 0


def _run(options: argparse.Namespace) -> int:
    func = discover_commands()[options.name]
    kwargs = _parse_settings(func, options.set)
    if "work_dir" in get_parameter_types(func):
        kwargs.setdefault("work_dir", options.work_dir)
    result_df = func(build_session(options.master), options.data_dir, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    return 0


def _launch(options: argparse.Namespace) -> int:
    policy = replace(
        DEFAULT_POLICY,
        discard_tolerance=options.tolerance,
        skip_limit=options.skip_limit,
    )

    def launch_with_policy(policy: Policy = policy) -> int:
        area = Folder(build_session(options.master), options.work_dir)
        result = launch(
            options.job, area, options.data_dir, options.csv_dir, policy, options.waits
        )
        print(json.dumps(result.as_record(), default=str))
        return result.exit_code

    return launch_with_policy(**_parse_settings(launch_with_policy, options.set))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cuadre", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="name and describe everything that can be run"
    ).set_defaults(action=_list)
    describe = commands.add_parser(
        "describe", help="say what one of them does and which parameters it takes"
    )
    describe.set_defaults(action=_describe)
    describe.add_argument("name", choices=discover_commands(), metavar="NAME")

    run = commands.add_parser(
        "run", help="run one report, job, stream or model over the bank tables"
    )
    run.set_defaults(action=_run)
    run.add_argument("name", choices=discover_commands(), metavar="NAME")
    run.add_argument("--data-dir", required=True, help="folder of the bank tables")
    run.add_argument(
        "--work-dir",
        help="where a job or stream keeps its tables; give the same one to resume",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    load = commands.add_parser(
        "launch", help="run a load job, and again after technical faults"
    )
    load.set_defaults(action=_launch)
    load.add_argument("job", choices=LOAD_JOBS)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv-dir", help="folder of legacy CSV files")
    source.add_argument(
        "--data-dir",
        help="folder of the bank tables, to read the job's line table instead",
    )
    load.add_argument(
        "--work-dir",
        required=True,
        help="where the job keeps its tables, error files and history",
    )
    load.add_argument(
        "--tolerance",
        type=Decimal,
        default=DEFAULT_POLICY.discard_tolerance,
        help="share of bad lines",
    )
    load.add_argument(
        "--skip-limit", type=int, help="number of bad lines; unlimited by default"
    )
    load.add_argument(
        "--waits",
        type=float,
        nargs="*",
        default=RETRY_DELAYS,
        help="seconds before each relaunch",
    )
    for command in (run, load):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="see describe",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.action(options)
